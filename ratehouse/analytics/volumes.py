"""Volume and distribution metrics computed in a single pass with mergeable aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    trunc,
    xxhash64,
)

from ratehouse.analytics.quotes import placed, filter_two_sided_quotes
from ratehouse.functions.columns import all_not_null
from ratehouse.functions.prices import spread
from ratehouse.schemas import SERIES_KEYS, UPDATED_AT
from ratehouse.sources.scratch import materialize


def estimate_distinct_counts(quotes: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct series and update counts per feed, by polling day and by month.

    Monthly estimates merge the daily HyperLogLog sketches, so the quotes are scanned once. A sketch
    has ``2 ** precision`` registers; a precision of 14 gives a standard error of 0.8%.
    """
    daily_sketches = (
        placed(quotes)
        .select(
            to_date("run_at").alias("day"),
            "feed",
            xxhash64(*SERIES_KEYS).alias("series"),
            xxhash64(*SERIES_KEYS, UPDATED_AT).alias("updates"),
        )
        .groupBy("day", "feed")
        .agg(
            count("*").alias("quotes"),
            hll_sketch_agg("series", precision).alias("series"),
            hll_sketch_agg("updates", precision).alias("updates"),
        )
    )
    periods_expr = (
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)"
    )
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("feed", "grain", "period_start")
        .agg(
            F.sum("quotes").alias("quotes"),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_estimate"),
            hll_sketch_estimate(hll_union_agg("updates")).alias("updates_estimate"),
        )
    )


def estimate_spread_quantiles(quotes: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate spread quantiles per currency and month (relative rank error <= ``1 / accuracy``)."""
    return (
        filter_two_sided_quotes(quotes.where(all_not_null("moneda", "fecha")))
        .groupBy("moneda", trunc("fecha", "month").alias("month_start"))
        .agg(
            count("*").alias("quotes"),
            percentile_approx(spread(), [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "moneda", "month_start", "quotes", "at[0] p50", "at[1] p90", "at[2] p99"
        )
    )


def find_heavy_hitter_series(quotes: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the series that account for at least ``min_percent`` percent of all quotes.

    The estimate is an exact count: partial aggregation before the shuffle is cheaper than the
    second scan that a frequent-items sketch needs to eliminate false positives.
    """
    counts = quotes.where(all_not_null(*SERIES_KEYS)).groupBy(*SERIES_KEYS).count()
    counts = materialize(
        counts.withColumnRenamed("count", "quotes_estimate"), "series-counts"
    )
    total = counts.agg(F.sum("quotes_estimate")).scalar()
    return counts.withColumn("total_quotes", total).where(
        col("quotes_estimate") * 100 >= col("total_quotes") * min_percent
    )
