"""Jobs that report data quality and volume metrics for the bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import quality, volumes
from ratehouse.sources.lake import publish, read_table
from ratehouse.sources.scratch import output_folder


def bronze_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects that cleaning would mask or a load would reject, per feed and polling day."""
    return quality.count_daily_defects(read_table(spark, data_dir, "bronze_quotes"))


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose prices differ between the listing feed and a single-rate feed."""
    return quality.find_feed_mismatches(read_table(spark, data_dir, "bronze_quotes"))


def series_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Report each series' time since last update and longest gap to detect stale sources."""
    return quality.compute_freshness(
        read_table(spark, data_dir, "bronze_quotes"), checked_at
    )


def late_arrivals_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per bronze date partition and the rows an overwrite would lose."""
    return quality.summarize_late_arrivals(read_table(spark, data_dir, "bronze_quotes"))


def bronze_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's hours with no ingested quotes, to plan backfills."""
    return quality.missing_hours(read_table(spark, data_dir, "bronze_quotes"))


def casa_standard_names(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a lookup table mapping each spelling of an exchange house to its canonical name."""
    name_map = quality.build_canonical_name_map(
        read_table(spark, data_dir, "bronze_quotes")
    )
    return publish(name_map, output_folder(spark, out, "house_names"))


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Flag sell prices far from the daily market rate before they create spurious SCD2 versions."""
    return quality.find_price_outliers(
        read_table(spark, data_dir, "bronze_quotes"), factor
    )


def approx_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct series and update counts per day and month."""
    return volumes.estimate_distinct_counts(
        read_table(spark, data_dir, "bronze_quotes")
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of spreads per currency and month."""
    return volumes.estimate_spread_quantiles(
        read_table(spark, data_dir, "bronze_quotes")
    )


def approx_busiest_series(
    spark: SparkSession, data_dir: str, percent: int = 1
) -> DataFrame:
    """Find the heavy-hitter series in bronze, to tune polling and identify hot keys."""
    return volumes.find_heavy_hitter_series(
        read_table(spark, data_dir, "bronze_quotes"), percent
    )
