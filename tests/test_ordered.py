"""Compare sliced windows and the operators built on them with reference implementations."""

import math
import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from ratehouse.operators import ordered
from ratehouse.operators.joins import asof_join
from ratehouse.operators.numbering import add_sequence_id, add_surrogate_keys
from ratehouse.operators.ordered import OrderedGroups
from ratehouse.operators.quantiles import (
    median,
    order_statistics,
    percentile,
    value_count,
)
from tests.helpers import (
    assert_rows,
    get_final_plan,
    create_df,
    settings,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Build two large groups whose keys differ only in null position, plus several small groups."""
    rng = Random(3)
    groups = [("a", None)] * 4 + [(None, "a")] * 3 + [("b", str(n)) for n in range(3)]
    times = [None, 1, 1, 1, 2]
    numbers = [None, 2, 5, -1]
    values = [
        (*rng.choice(groups), rng.choice(times), n, rng.choice(numbers))
        for n in range(400)
    ]
    return create_df(
        spark, values, "k string, l string, t int, n int, v bigint"
    ).cache()


@pytest.mark.parametrize("keys", [["k", "l"], ["l"]])
def test_sliced_window_functions_match_native_window(rows, cut_groups, keys):
    window = Window.partitionBy(*keys).orderBy("t", "n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse_col = when(col("n") % 150 == 0, col("n"))
    expected_df = rows.select(
        "*",
        lag("v").over(window),
        lead("v").over(window),
        row_number().over(window),
        last(sparse_col, True).over(window),
        F.max("v").over(preceding_window),
        zeroifnull(F.sum("v").over(preceding_window)),
        F.max(sparse_col).over(Window.partitionBy(*keys)),
        F.sum("v").over(Window.partitionBy(*keys)),
    )
    sliced = OrderedGroups.of(rows, keys, ["t", "n"]).add(
        a=ordered.lag_value("v"),
        b=ordered.lead_value("v"),
        c=ordered.position(),
        d=ordered.last_non_null(sparse_col),
        e=ordered.max_before("v"),
        f=ordered.sum_before("v"),
        g=ordered.group_max(sparse_col),
        h=ordered.group_sum("v"),
    )
    assert "_slice" in get_final_plan(sliced.rows)
    assert_rows(sliced.rows, to_sorted_tuples(expected_df))


def test_window_functions_span_slices_emptied_by_filter(spark, cut_groups):
    groups = OrderedGroups.of(
        spark.range(500).withColumn("k", expr("id div 999")), ["k"], ["id"]
    )
    filtered = groups.add(was=ordered.position()).where("id IN (3, 250, 499)")
    result = filtered.add(
        now=ordered.position(), before=ordered.lag_value("id")
    ).rows.drop("k")
    assert_rows(result, [(3, 4, 1, None), (250, 251, 2, 3), (499, 500, 3, 250)])


def test_slice_boundaries_from_another_dataframe_do_not_change_result(
    spark, cut_groups
):
    df, sizing_df = (
        spark.range(*bounds).selectExpr("id div 999 k", "id")
        for bounds in [[99], [40, 900]]
    )
    groups = OrderedGroups.of(df, ["k"], ["id"], sized_by=sizing_df)
    assert_rows(
        groups.add(n=ordered.position()).rows, [(0, n, n + 1) for n in range(99)]
    )


def test_balanced_groups_use_native_window(spark, cut_groups):
    df = spark.range(5000).withColumn("k", col("id") % 100)
    plan = get_final_plan(add_sequence_id(df, "n", ["id"], per=["k"]))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_skewed_key_is_split_across_partitions(spark, cut_groups):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS k", "0 AS day"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        numbered_df = add_sequence_id(df, "n", ["day", "id"], per=["k"])
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("n"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 2 * 60_000 / 24
    assert max(max_id for _, _, max_id in partition_stats) == 20_000


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(300).repartition(7)
    expected = [(n, 71 + n) for n in range(300)]
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.files.maxRecordsPerFile": "10",
    }
    for conf in ({}, small_files_conf):
        with settings(spark, conf):
            assert_rows(add_surrogate_keys(df, "key", ["id"], after=70), expected)


def test_asof_join_matches_brute_force_lookup(spark, cut_groups):
    rng = Random(5)

    def generate_events(size):
        keys = ["a", "a", "b", None]
        times = [None, *range(20)]
        return [(rng.choice(keys), rng.choice(times), n) for n in range(size)]

    def lookup_asof(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, n) for k, t, n in history if k == key and t is not None and t <= time
        ]
        return max(candidates)[1] if candidates else None

    probes = generate_events(200)
    history = generate_events(40)
    joined_df = asof_join(
        create_df(spark, probes, "k string, t int, n int"),
        create_df(spark, history, "k string, since int, m int"),
        ["k"],
        at=("t", "n"),
        since=("since", "m"),
        values={"found": col("m")},
    )
    assert_rows(joined_df, [(k, t, n, lookup_asof(k, t)) for k, t, n in probes])


def test_order_statistics_are_exact(spark, cut_groups):
    rng = Random(7)
    groups = {
        "hot": [rng.random() for _ in range(400)],
        "ties": [float(rng.randrange(3)) for _ in range(21)],
        "twenty": [float(n) for n in range(20)],
        None: [4.0],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = create_df(spark, [*values, ("void", None)], "k string, v double")
    result = order_statistics(
        df, ["k"], "v", n=value_count, middle=median, p95=percentile(95)
    )
    expected = [
        (
            key,
            len(group),
            statistics.median(group),
            sorted(group)[math.ceil(len(group) * 0.95) - 1],
        )
        for key, group in groups.items()
    ]
    assert_rows(result, expected)
