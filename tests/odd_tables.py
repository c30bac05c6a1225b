"""Generate small input tables of mostly dirty data. All values are synthetic.

Values are sampled from small sets, so ties, duplicates and near-duplicates are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.functions.stamps import stamp_column
from strata.sources.tables import SCHEMAS, table_path
from strata.spec import LISTING_COLUMNS, STAGES

FEED_NAMES = ["north", "North", "north ", "", 'quo"te}', "süd", "a/b", "x", "y", "z"]
TIMESTAMP_EDGE_CASES = [
    None,
    "",
    " \t",
    "pending",
    "2025-02-30 10:00:00",
    "2025-06-01 24:00:00",
    "2025-6-1 06:00:00",
    " 2025-06-01 06:00:00",
    "2025-06-01 06:00:00\n",
    "2025-06-01 06:00:00.5",
    "2025-06-01T06:00:00",
    "1500-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "2025-05-31 23:59:59",
    "2025-06-01 00:00:00",
    "2025-06-16 00:00:00",
]
COLUMN_EDGE_CASES = {
    "name": [
        None,
        "",
        " ",
        "0",
        "Café 🍺",
        "Cafe\u0301 🍺",
        "Old Mill",
        " old mill",
        "a\nb",
    ],
    "brewery_type": [None, "", "micro", "micro", "Micro", "large"],
    "address_1": [None, "", "1 Mill St", "1 MILL ST ", "call (555) 010-0001"],
    "city": [None, "", "Arn", "ARN", "～", "😀"],
    "state_province": [None, "", "01", "Caldrith"],
    "longitude": [
        None,
        "",
        "0",
        "180",
        "-179.9995",
        "180.01",
        "1,5",
        "NaN",
        "1e1",
        "10.",
        "10\n",
    ],
    "latitude": [
        None,
        "0",
        "-0.0",
        "90",
        "89.9999",
        "10.0005",
        "010",
        "90.5",
        "+1",
        "٣",
    ],
    "phone": [
        None,
        "",
        " ",
        "0",
        "0000000",
        "5550100001",
        "(555) 010-0001",
        "5550100001\n",
    ],
    "website_url": [
        None,
        "",
        "http://oldmill.example",
        "HTTP://X.EXAMPLE",
        "https://a b.example",
    ],
    "street": [None, "", "1 Mill St"],
    "country": [
        None,
        "",
        "Norvath Union",
        "Norvath Union",
        "norvath union ",
        "A/B+c%20=é",
    ],
    "state": [None, "", " ", "Caldrith", "CALDRITH", "01", "1", "d'Or: ${x}"],
}
NON_NULLABLE_COLUMNS = {
    "api_responses": "response_id table_name fetched_at",
    "bronze_objects": "table_name written_at body",
    "brewery_listings": "",
    "listing_history": "record_id table_name snapshot_date received_at",
    "run_parameters": "table_name",
    "run_updates": "seq table_name stage",
    "stage_events": "event_id execution_id table_name stage attempt event_type event_ts logged_at",
    "customer": "c_custkey",
    "lineitem": "l_orderkey",
}


def _random_listing(rng: random.Random, listing_id: str | None) -> dict:
    row = {
        name: rng.choice(COLUMN_EDGE_CASES.get(name, [None, None, "x"]))
        for name in LISTING_COLUMNS
    }
    return {**row, "id": listing_id}


def _random_id(rng: random.Random, cardinality: int) -> str | None:
    return (
        rng.choice([None, "", "a", "A"])
        if rng.random() < 0.1
        else f"id{rng.randrange(cardinality)}"
    )


def _random_response_body(rng: random.Random) -> str:
    records = []
    for _ in range(rng.choice([0, 1, 3, 6])):
        listing = _random_listing(rng, _random_id(rng, 200))
        record = {name: value for name, value in listing.items() if rng.random() < 0.95}
        overrides = [
            {},
            {"phone": 5550100001},
            {"latitude": 0.0005},
            {"name": True},
            {"Phone": "1"},
        ]
        overrides.append({"owner": {"id": 7, "latitude": 1.5}, "tags": ["a"], "": None})
        records.append({**record, **rng.choice(overrides)})
    body = json.dumps(
        records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    # Synthetic payloads that are deliberately malformed.
    malformed = [
        body[:-1],
        body + body,
        body + "]",
        "",
        "null",
        '{"id": "1"}',
        '[{"id": "1"}, 5]',
    ]
    malformed += ["[null]", '["{}"]', "[[]]", "[{'id': '1'}]", "<html></html>"]
    return rng.choice(malformed) if rng.random() < 0.3 else body


def _random_history_rows(rng: random.Random) -> list[dict]:
    rows = []
    for feed in FEED_NAMES:
        listings = {
            f"id{n}": _random_listing(rng, f"id{n}") for n in rng.sample(range(30), 5)
        }
        for day in sorted(rng.sample(range(2, 16), rng.choice([1, 2, 5, 11]))):
            for row in listings.values():
                if rng.random() < 0.3:
                    column = rng.choice(
                        ["brewery_type", "brewery_type", "country", "street"]
                    )
                    row[column] = rng.choice(COLUMN_EDGE_CASES[column])
            snapshot = [row for row in listings.values() if rng.random() < 0.8]
            num_extra_rows = rng.choice([0, 0, 1, 9])
            snapshot += [
                _random_listing(rng, _random_id(rng, 30)) for _ in range(num_extra_rows)
            ]
            if rng.random() < 0.1:
                snapshot = [_random_listing(rng, None)]
            metadata = {"table_name": feed, "snapshot_date": date(2025, 6, day)}
            rows += [
                {**metadata, **row, "received_at": datetime(2025, 6, 20)}
                for row in snapshot
            ]
    rng.shuffle(rows)
    return [{**row, "record_id": record_id} for record_id, row in enumerate(rows)]


def _random_event(rng: random.Random, event_id: int) -> dict:
    execution_id = rng.randrange(40)
    minutes = rng.choice([0, 15, 59, 60, 61, 130, 24 * 60, 50 * 60])
    delay = timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1]))
    event_ts = datetime(2025, 3, 9, 1) + delay
    return {
        "event_id": event_id,
        "execution_id": execution_id,
        "table_name": FEED_NAMES[execution_id % 5] if rng.random() < 0.95 else "z",
        "stage": rng.choice([*STAGES, "gold", "export"]),
        "attempt": rng.choice([0, 1, 1, 1, 2, 4, 7]),
        "event_type": rng.choice(
            ["started", "started", "succeeded", "failed", "FAILED"]
        ),
        "event_ts": event_ts,
        "logged_at": event_ts,
        "error_name": rng.choice([None, "RequestError", "Timeout", "Timeout", ""]),
        "cause": rng.choice([None, "two\nlines"]),
    }


def _random_timestamp(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(TIMESTAMP_EDGE_CASES)
    return f"2025-06-{rng.choice([2, 3, 9, 14, 15]):02d} 0{rng.randrange(3)}:00:0{rng.randrange(2)}"


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    feeds = FEED_NAMES + [f"feed{n}" for n in range(20)]
    return {
        "api_responses": [
            {
                "response_id": response_id,
                "table_name": rng.choice(feeds[:26]),
                "fetched_at": datetime(
                    2025, 6, 1, rng.randrange(2), 0, 0, rng.choice([0, 500])
                ),
                "status_code": rng.choice([200, 200, 200, 200, 503, None]),
                "body": _random_response_body(rng) if rng.random() < 0.95 else None,
            }
            for response_id in rng.sample(range(1000), 80)
        ],
        "bronze_objects": [
            {
                "table_name": feed,
                "written_at": datetime(2025, 5, 31),
                "body": _random_response_body(rng),
            }
            for feed in feeds[2:]
        ],
        "brewery_listings": add_duplicates(
            [_random_listing(rng, _random_id(rng, 900)) for _ in range(400)]
        ),
        "listing_history": add_duplicates(_random_history_rows(rng)),
        "run_parameters": [
            {
                "table_name": feed,
                **{
                    stamp_column(stage): rng.choice(TIMESTAMP_EDGE_CASES)
                    for stage in STAGES
                },
            }
            for feed in [*feeds[1:20], "retired"]
        ],
        "run_updates": [
            {
                "seq": seq,
                "table_name": rng.choice(feeds[:8] + feeds),
                "stage": rng.choice([*STAGES, "GOLD"]),
                "run_ts": _random_timestamp(rng),
            }
            for seq in rng.sample(range(-5, 5000), 400)
        ],
        "stage_events": add_duplicates(
            [_random_event(rng, event_id) for event_id in range(700)]
        ),
        "customer": [
            {
                "c_custkey": key,
                "c_name": rng.choice(COLUMN_EDGE_CASES["name"]),
                "c_nationkey": rng.choice([None, 0, -1, 7]),
                "c_acctbal": rng.choice([None, 1.5, float("nan"), float("inf")]),
                "c_mktsegment": rng.choice(COLUMN_EDGE_CASES["brewery_type"]),
            }
            for key in range(40)
        ],
        "lineitem": [
            {"l_orderkey": rng.randrange(30), "l_linenumber": rng.choice([None, 1, 2])}
            for _ in range(40)
        ],
    }


def generate_null_rows(seed: int) -> dict[str, list[dict]]:
    """Return ``generate_edge_case_rows`` without nullable columns, so they are written as null."""
    return {
        table: [
            {name: row[name] for name in NON_NULLABLE_COLUMNS[table].split()}
            for row in rows
        ]
        for table, rows in generate_edge_case_rows(seed).items()
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables with no rows supplied are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)
