"""Test that the documentation stays in sync with the built-in jobs."""

import inspect
from pathlib import Path

from strata.queries.registry import discover_jobs


def test_every_job_has_detailed_docstring_and_summary_in_docs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in discover_jobs().items():
        summary, _, description = inspect.getdoc(job).partition("\n\n")
        assert description, name
        assert f"| `{name}` | {summary} |" in jobs_doc
