"""Unit tests for cleaning, selection, constraints, joins and connected components."""

import math
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from ratehouse.operators import cleaning, selection
from ratehouse.operators.components import connected_components
from ratehouse.operators.joins import lookup_join
from tests.helpers import assert_rows, get_final_plan, create_df, settings


def test_project_reports_all_missing_columns(spark):
    with pytest.raises(cleaning.MissingColumnsError, match="casa, venta"):
        cleaning.project(spark.range(1), ["casa", "id", "venta"])


def test_fill_missing_replaces_null_and_nan_in_specified_columns_only(spark):
    values = [(None, None), (math.nan, math.nan), (-1.0, 1.0)]
    df = create_df(spark, values, "`a.b` double, other double")
    filled_df = cleaning.fill_missing(df, {"a.b": 0.0})
    assert_rows(filled_df, [(0.0, None), (0.0, math.nan), (-1.0, 1.0)])


def test_conform_selects_by_name_and_casts(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2024-03-10 23:30:00' AS fecha, 0 AS extra, 7 AS `a.b`"
    )
    conformed_df = cleaning.conform_to_schema(df, "`a.b` bigint, fecha date")
    assert conformed_df.dtypes == [("a.b", "bigint"), ("fecha", "date")]
    assert_rows(conformed_df, [(7, date(2024, 3, 10))])


def test_load_timestamp_preserves_time_in_session_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    result = cleaning.add_date_hour(
        cleaning.add_load_timestamp(spark.range(1), "at", dst_gap_time), "at"
    )
    assert_rows(result, [(0, dst_gap_time, date(2024, 3, 10), 2)])


@pytest.mark.parametrize("size, expected", [(14, range(7, 14)), (3, range(3))])
def test_tail_returns_last_rows_in_order(spark, size, expected):
    tail_df = selection.tail_n(spark.range(size).repartition(3), 7, ["id"])
    assert [row.id for row in tail_df.collect()] == list(expected)


def test_grouped_tail_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("k", col("id") % 2)
    tail_df = selection.tail_n(df, 2, ["id"], per=["k"])
    assert_rows(tail_df, [(96, 0), (98, 0), (97, 1), (99, 1)])
    assert ", 2, Partial" in get_final_plan(tail_df)


def test_latest_per_key_returns_whole_row_and_treats_null_as_oldest(spark):
    df = create_df(
        spark,
        [
            ("a", 1, 1, "old"),
            ("a", 2, 2, "tied"),
            ("a", 2, 3, None),
            ("a", None, 4, "undated"),
        ]
        + [(None, None, 5, "alone")],
        "k string, t int, n int, `v.w` string",
    )
    latest_df = selection.latest_per_key(df, ["k"], ["t", "n"], seen=count("*"))
    assert_rows(latest_df, [("a", 2, 3, None, 4), (None, None, 5, "alone", 1)])


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) k", "md5(hex(id)) v"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
        aggregated_df = joined_df.groupBy("k").agg(
            F.max(length("v") + col("count")).alias("most")
        )
        assert "skew=true" in get_final_plan(aggregated_df.where("most > 100"))


def test_lookup_join_matches_int_and_bigint_keys(spark):
    lookup_df = create_df(spark, [(1, "one")], "id int, name string")
    assert_rows(
        lookup_join(spark.range(2), lookup_df, ["id"], "left"), [(0, None), (1, "one")]
    )


def test_connected_components_resolves_long_chains_across_partitions(spark):
    rng = Random(11)
    nodes = rng.sample(range(-500, 500), 600)
    chains = [nodes[:400], nodes[400:402], nodes[402:450]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(nodes[450], leaf) for leaf in nodes[450:]] + edges[:5] + [(7000, None)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots_df = connected_components(
            create_df(spark, edges, "a long, b long"), "a", "b"
        )
    groups = [*chains, nodes[450:]]
    assert_rows(
        roots_df,
        [(n, min(group)) for group in groups for n in group if n != min(group)],
    )
