"""Tests for warehouse commits, date partitions and shared scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pacemill.session import get_checkpoint_dir, scratch_folder
from pacemill.sources.warehouse import Warehouse
from tests.comparing import assert_rows, get_physical_plan
from tests.made_up import day, make_df

SCHEMA = "on_day date, value int"
ROWS = [(day("04-01"), 1), (day("04-02"), 2), (day("05-01"), 3), (None, 4)]


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    warehouse.write("first", make_df(spark, SCHEMA, ROWS))
    warehouse.write("second", make_df(spark, SCHEMA, []), "on_day")
    warehouse.notes["by"] = "test"
    assert "first" in warehouse and "first" not in warehouse.reopen()

    warehouse.commit()
    reader = warehouse.reopen()
    assert_rows(reader["first"], ROWS)
    assert (
        reader["second"].dtypes == reader["first"].dtypes and reader["second"].isEmpty()
    )
    assert reader.notes == {"by": "test"}


@pytest.mark.parametrize("grain", ["day", "month"])
def test_replace_dates_overwrites_or_clears_only_requested_dates(
    spark, tmp_path, grain
):
    warehouse = Warehouse(spark, str(tmp_path), grain)
    warehouse.write("table", make_df(spark, SCHEMA, ROWS), "on_day")
    original_df = warehouse["table"]
    original_paths = warehouse.paths()["table"]

    updates_df = make_df(spark, SCHEMA, [(day("04-03"), 30), (day("05-01"), 99)])
    warehouse.replace_dates("table", updates_df, "on_day", [day("04-02"), day("04-03")])

    assert_rows(warehouse["table"], [ROWS[0], (day("04-03"), 30), *ROWS[2:]])
    assert_rows(warehouse.read_days("table", [day("04-01"), None]), [ROWS[0], ROWS[3]])
    assert_rows(original_df, ROWS)
    assert {path for path in original_paths if "=2026-04" not in path} < set(
        warehouse.paths()["table"]
    )


def test_append_preserves_existing_files(spark, warehouse):
    warehouse.append("table", make_df(spark, SCHEMA, ROWS), "on_day")
    file_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root).rglob("*.parquet")
    }
    appended_df = warehouse.append("table", make_df(spark, SCHEMA, ROWS[:1]), "on_day")

    assert_rows(appended_df, ROWS[:1])
    assert_rows(warehouse["table"], ROWS + ROWS[:1])
    assert file_mtimes == {path: path.stat().st_mtime_ns for path in file_mtimes}


def test_only_fragmented_partitions_are_compacted(spark, warehouse):
    warehouse.write("table", make_df(spark, SCHEMA, ROWS[1:]), "on_day")
    unfragmented_paths = warehouse.paths()["table"]
    for _ in range(3):
        warehouse.append("table", make_df(spark, SCHEMA, ROWS[:1]))
    warehouse.compact(most_pieces=2)

    assert warehouse.paths()["table"][:-1] == unfragmented_paths
    assert_rows(warehouse["table"], ROWS[:1] * 3 + ROWS[1:])


@pytest.mark.parametrize("date_column", [None, "on_day"])
def test_tables_use_zstd_compression(spark, warehouse, date_column):
    warehouse.write("table", make_df(spark, SCHEMA, ROWS), date_column)
    footers = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}


def test_date_filter_prunes_partitions(spark, warehouse):
    warehouse.write("table", make_df(spark, SCHEMA, ROWS), "on_day")
    plan = get_physical_plan(warehouse["table"].filter(col("on_day") == day("04-01")))
    assert "PartitionFilters: [isnotnull(on_day" in plan


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.write("table", make_df(spark, SCHEMA, ROWS))
    with pytest.raises(ValueError, match="value:string"):
        warehouse.append("table", make_df(spark, "on_day date, value string", []))


def test_stale_writer_cannot_overwrite_commit(warehouse):
    stale_writer = warehouse.reopen()
    warehouse.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
