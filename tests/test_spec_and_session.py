"""Tests for table specs, session settings and scratch space."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from strata.session import (
    materialize,
    new_scratch_path,
    session_settings,
    temporary_scratch,
)
from strata.spec import LISTINGS
from tests.support import local


@pytest.mark.parametrize(
    "change",
    [
        {"name": "drop table"},
        {"key": ()},
        {"key": ("absent",)},
        {"sensitive": ("Name",)},
        {"partition_by": ("city",)},
    ],
)
def test_invalid_table_spec_is_rejected(change):
    with pytest.raises(ValueError):
        replace(LISTINGS, **change)


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_scratch_deletes_only_files_written_in_its_context(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with temporary_scratch(spark):
        file = local(materialize(spark.range(1), "inside").inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    assert existing_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")
