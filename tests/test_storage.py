"""Tests for partitioned datasets, versioned tables and scratch storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from ratehouse.operators.cleaning import MissingColumnsError
from ratehouse.session import default_settings
from ratehouse.sources import scratch
from ratehouse.sources.files import CommitLog
from ratehouse.sources.lake import publish, read_dataset, replace_partitions
from ratehouse.sources.versioned import VersionedTable
from tests.helpers import (
    assert_rows,
    data_files,
    with_failing_column,
    get_final_plan,
    create_df,
)

DAYS = [date(2024, 1, 1), date(2024, 1, 2), None]


def test_replace_partitions_overwrites_only_partitions_in_batch(spark, tmp_path):
    initial_df = create_df(spark, [(1, day) for day in DAYS], "n int, fecha date")
    replace_partitions(initial_df, str(tmp_path), ["fecha"])
    files_before = data_files(tmp_path / "fecha=2024-01-01")

    evolved_schema = "n int, v string, fecha date"
    updates_df = create_df(spark, [(2, "x", day) for day in DAYS[1:]], evolved_schema)
    for _ in range(2):
        replace_partitions(updates_df, str(tmp_path), ["fecha"])
    stored_df = read_dataset(spark, str(tmp_path))
    assert_rows(stored_df, [(1, None, DAYS[0]), (2, "x", DAYS[1]), (2, "x", None)])
    assert files_before and data_files(tmp_path / "fecha=2024-01-01") == files_before


def test_date_filter_prunes_partitions(spark, tmp_path):
    df = create_df(spark, [(1, day) for day in DAYS], "n int, fecha date")
    replace_partitions(df, str(tmp_path), ["fecha"])
    # This deliberately corrupt file would fail the read if its partition were not pruned.
    (tmp_path / "fecha=2024-01-01" / "part-broken.parquet").write_text("not Parquet")
    filtered_df = read_dataset(spark, str(tmp_path), df.schema).where(
        col("fecha") >= DAYS[1]
    )
    assert "PartitionFilters: [isnotnull(fecha" in get_final_plan(filtered_df)
    assert_rows(filtered_df, [(1, DAYS[1])])


def test_replace_partitions_requires_partition_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="partition column"):
        replace_partitions(spark.range(1), str(tmp_path), [])


def test_publish_overwrites_only_published_data_and_archives_other_apps_output(
    spark, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "input"))
    with pytest.raises(FileExistsError, match="not published"):
        publish(spark.range(5), str(tmp_path / "input"))
    assert_rows(spark.read.parquet(str(tmp_path / "input")), [(0,)])

    published_df = publish(spark.range(1), str(tmp_path / "result"))
    (tmp_path / "result" / "._PUBLISHED_BY.crc").unlink()
    (tmp_path / "result" / "_PUBLISHED_BY").write_text("an earlier application")
    for _ in range(2):
        published_df = publish(
            published_df.selectExpr("id + 1 AS id"), str(tmp_path / "result")
        )
    assert_rows(published_df, [(2,)])
    assert_rows(
        spark.read.parquet(*map(str, (tmp_path / "_retired").iterdir())), [(0,)]
    )


def test_default_settings_persist_until_last_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {"spark.ratehouse.probe": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.ratehouse.probe") == "on"
    assert spark.conf.get("spark.ratehouse.probe", None) is None


def test_commit_log_returns_latest_entry(spark, tmp_path):
    for version in range(1, 20):
        CommitLog(spark, str(tmp_path)).write({"n": version, "text": "ñ"})
        assert CommitLog(spark, str(tmp_path)).latest == {"n": version, "text": "ñ"}


def test_create_does_not_overwrite_existing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()
    table = VersionedTable(spark, str(tmp_path)).create("id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(1))
    assert_rows(
        VersionedTable(spark, str(tmp_path)).create("other string").read(), [(0,)]
    )


def test_table_supports_self_overwrite_and_time_travel(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(table.read(version=1), [(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(spark.range(1), load=1)
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(with_failing_column(spark.range(5), "id"), load=2)
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert_rows(reopened_table.read(), [(0,)])
    assert reopened_table.notes == {"load": 1}


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_writer = VersionedTable(spark, str(tmp_path)).create("id bigint")
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(5))
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), [(0,)])


def test_sealed_rows_are_preserved_across_revisions_and_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.revise(spark.range(4), seal=col("id") < 2, first=True)
    table.revise(spark.range(10, 12), seal=col("id") == 10).append(spark.range(20, 21))
    table.compact()
    assert_rows(table.read_open(), [(11,)])
    assert_rows(table.read_sealed(), [(0,), (1,), (10,), (20,)])
    assert len(table.read_sealed().inputFiles()) == 1
    assert table.notes == {"first": True}


def test_append_conforms_rows_to_table_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).create("id bigint, name string")
    table.append(spark.sql("SELECT 'a' AS name, 1 AS id"))
    with pytest.raises(MissingColumnsError, match="name"):
        table.append(spark.range(1))
    assert_rows(table.read(), [(1, "a")])


def test_superseded_folders_exclude_seed_and_referenced_data(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "seed"))
    table = VersionedTable(spark, str(tmp_path / "table")).adopt(str(tmp_path / "seed"))
    table.revise(spark.range(2), seal=col("id") == 0).revise(
        spark.range(5, 6), seal=lit(False)
    )
    assert table.superseded_folders(keep=2) == []
    assert_rows(spark.read.parquet(*table.superseded_folders()), [(1,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "probe").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
