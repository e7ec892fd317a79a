"""Jobs that build the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.functions.columns import all_not_null
from ratehouse.layers import silver
from ratehouse.layers.etl import FEEDS, get_tail_sizes
from ratehouse.layers.feeds import overwrite_all_feeds, overwrite_feed_partitions
from ratehouse.schemas import SERIES_KEYS
from ratehouse.sources.lake import publish, read_table
from ratehouse.sources.scratch import output_folder


def bronze_to_silver(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Partition bronze by date, then write each feed's last quotes, cleaned and with sequence IDs."""
    quotes = read_table(spark, data_dir, "bronze_quotes")
    bronze = overwrite_feed_partitions(
        quotes, output_folder(spark, out, "bronze"), "fecha"
    )
    tail_quotes = silver.get_tail_quotes(bronze, get_tail_sizes(FEEDS))
    return overwrite_all_feeds(tail_quotes, output_folder(spark, out, "silver"))


def bronze_to_silver_latest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest quote per feed and series, and quarantine quotes with a null series key."""
    bronze = read_table(spark, data_dir, "bronze_quotes")
    latest = silver.get_latest_quotes(bronze)
    publish(
        bronze.where(~all_not_null(*SERIES_KEYS)),
        output_folder(spark, out, "quotes_without_series"),
    )
    return overwrite_all_feeds(latest, output_folder(spark, out, "silver_latest"))


def silver_full_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all of bronze, cleaned and with per-feed sequence IDs, for backfills and analysis."""
    history = silver.build_full_history(read_table(spark, data_dir, "bronze_quotes"))
    return overwrite_all_feeds(history, output_folder(spark, out, "silver_history"))
