"""Tests for the join and running-sum helpers shared by the corpus operators."""

import pytest
from pyspark.sql.functions import col, floor, sqrt

from ratehouse.llm import joins
from ratehouse.llm.joins import null_safe_join, add_running_sums, bloom_filter_join
from tests.helpers import (
    assert_rows,
    create_df,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_bloom_filter_runs_before_shuffle_and_preserves_result(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    left_df = spark.range(300).selectExpr("nullif(id, 9) AS key", "id AS wide")
    right_df = spark.range(0, 300, 9).selectExpr("nullif(id, 9) AS key", "-id AS found")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = bloom_filter_join(left_df, right_df, ["key"], how)
        assert get_physical_plan(joined_df).index("SortMergeJoin") < get_physical_plan(
            joined_df
        ).index("BroadcastHashJoin")
        assert_rows(
            joined_df, to_sorted_tuples(null_safe_join(left_df, right_df, ["key"], how))
        )


def test_running_sums_accumulate_across_buckets(spark):
    df = create_df(
        spark,
        [(key, n) for key in ("a", None) for n in range(50)],
        "key string, n bigint",
    )
    result_df = add_running_sums(df, ["key"], ["n"], floor(sqrt("n")), total=col("n"))
    assert_rows(
        result_df,
        [(key, n, n * (n + 1) // 2) for key in ("a", None) for n in range(50)],
    )
