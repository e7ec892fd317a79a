"""Jobs that compute market metrics from bronze quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import market
from ratehouse.sources.lake import publish, read_table
from ratehouse.sources.scratch import output_folder


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) sell prices for each series."""
    return market.daily_candles(read_table(spark, data_dir, "bronze_quotes"))


def daily_rate_calendar(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 2, 29),
) -> DataFrame:
    """Write a rate for every series and date, forward-filling days without quotes."""
    calendar = market.build_rate_calendar(
        read_table(spark, data_dir, "bronze_quotes"), first, last
    )
    return publish(calendar, output_folder(spark, out, "daily_rates"))


def time_weighted_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted average sell prices to avoid bias from bursts of updates."""
    return market.compute_time_weighted_rates(
        read_table(spark, data_dir, "bronze_quotes")
    )


def rolling_rate_stats(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each series' moving average, volatility and ratio to its running peak."""
    return market.compute_rolling_stats(
        read_table(spark, data_dir, "bronze_quotes"), days
    )


def top_daily_movers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Rank the exchange houses with the largest closing price moves per currency and day."""
    return market.find_top_movers(read_table(spark, data_dir, "bronze_quotes"), places)


def best_prices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exchange houses with the lowest sell and highest buy price per currency and hour."""
    return market.find_best_prices(read_table(spark, data_dir, "bronze_quotes"))


def cross_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates from the exchange houses that quote both currencies."""
    return market.compute_cross_rates(read_table(spark, data_dir, "bronze_quotes"))


def spread_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bid-ask spreads in a cube over currency, feed and month."""
    return market.build_spread_cube(read_table(spark, data_dir, "bronze_quotes"))


def gap_to_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's premium over the official rate as of its update time."""
    return market.compute_gap_to_official(read_table(spark, data_dir, "bronze_quotes"))


def convert_amounts_asof(
    spark: SparkSession, data_dir: str, currency: str = "USD"
) -> DataFrame:
    """Convert amounts to local currency at the official and parallel rates as of event time."""
    # Events can be exact duplicates, distinguishable only by their row index in the file.
    events = read_table(spark, data_dir, "events")
    events = events.select("event_id", "ts", "value", "_metadata.row_index")
    quotes = read_table(spark, data_dir, "bronze_quotes")
    return market.convert_amounts(events, quotes, currency, "row_index").drop(
        "row_index"
    )
