"""Data quality reports on bronze quotes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    nanvl,
    struct,
    timestamp_diff,
    to_date,
    when,
)

from ratehouse.analytics.quotes import placed
from ratehouse.functions.columns import alias_columns, all_not_null
from ratehouse.functions.prices import is_missing, is_valid_price
from ratehouse.functions.text import match_key
from ratehouse.functions.times import hour_start, seconds_between, wall_clock
from ratehouse.operators.constraints import too_long
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.ordered import OrderedGroups, lag_value
from ratehouse.operators.quantiles import median, order_statistics
from ratehouse.schemas import LISTING_FEED, PRICES, SERIES_KEYS, TEXT_LIMITS, UPDATED_AT
from ratehouse.sources.scratch import materialize


def count_daily_defects(quotes: DataFrame) -> DataFrame:
    """Count rows with each defect per feed and polling day. A row can have multiple defects."""
    defects = {
        "missing_key": ~all_not_null(*SERIES_KEYS) | expr("casa = '' OR moneda = ''"),
        "long_text": too_long(TEXT_LIMITS),
        "missing_time": isnull(UPDATED_AT),
        "missing_compra": is_missing("compra"),
        "missing_venta": is_missing("venta"),
        "nonpositive_price": expr("compra <= 0 OR venta <= 0"),
        "crossed_prices": expr("venta > 0 AND compra > venta AND NOT isnan(compra)"),
        "future_time": col(UPDATED_AT) > col("run_at"),
    }
    return quotes.groupBy("feed", to_date("run_at").alias("run_date")).agg(
        count("*").alias("quotes"),
        *(count_if(condition).alias(name) for name, condition in defects.items()),
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes across polls, recording occurrence counts and first and last run times."""
    prices = [nanvl(name, lit(None)).alias(name) for name in PRICES]
    unique_quotes = quotes.groupBy("feed", *SERIES_KEYS, *prices, UPDATED_AT).agg(
        F.min("quote_id").alias("quote_id"),
        min_by("fecha", "quote_id").alias("fecha"),
        count("*").alias("sightings"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )
    return unique_quotes.select("quote_id", *unique_quotes.drop("quote_id").columns)


def find_feed_mismatches(quotes: DataFrame) -> DataFrame:
    """Find updates whose latest sell price differs between the listing and single-rate feeds."""
    is_listing = col("feed") == LISTING_FEED
    arrival_order = col("quote_id")
    order_by_side = {
        "listing": when(is_listing, arrival_order),
        "single": when(~is_listing, arrival_order),
    }
    aggregations = {
        "single_feed": max_by("feed", order_by_side["single"]),
        **{f"{side}_quote_id": F.max(order) for side, order in order_by_side.items()},
        **{
            f"{side}_venta": max_by("venta", order)
            for side, order in order_by_side.items()
        },
    }
    return (
        placed(quotes)
        .where(~is_missing("venta"))
        .groupBy(UPDATED_AT, *SERIES_KEYS)
        .agg(*alias_columns(aggregations))
        .where("listing_venta != single_venta")
        .select(*SERIES_KEYS, UPDATED_AT, *aggregations)
    )


def compute_freshness(
    quotes: DataFrame, checked_at: datetime, stale_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return each series' latest update, age and longest gap (whole seconds) at ``checked_at``."""
    now = wall_clock(checked_at)
    update_times = (
        placed(quotes).where(col(UPDATED_AT) <= now).select(*SERIES_KEYS, UPDATED_AT)
    )
    return (
        OrderedGroups.of(
            update_times.distinct(), SERIES_KEYS, [UPDATED_AT], sized_by=update_times
        )
        .add(update_before=lag_value(UPDATED_AT))
        .rows.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("updates"),
            F.max(UPDATED_AT).alias("last_update"),
            seconds_between(F.max(UPDATED_AT), now).alias("age_seconds"),
            F.max(seconds_between("update_before", UPDATED_AT)).alias(
                "longest_gap_seconds"
            ),
        )
        .withColumn("stale", col("age_seconds") > stale_after.total_seconds())
    )


def summarize_late_arrivals(quotes: DataFrame) -> DataFrame:
    """Summarize late arrivals per feed and date, and the rows a partition overwrite would lose."""
    run_counts = (
        quotes.where(all_not_null("fecha")).groupBy("feed", "fecha", "run_at").count()
    )
    return run_counts.groupBy("feed", "fecha").agg(
        expr("sum(count) AS quotes"),
        expr("count(*) AS runs"),
        expr("sum(if(date(run_at) > fecha, count, 0)) AS late_quotes"),
        expr("max(run_at) AS last_run_at"),
        expr("greatest(datediff(date(max(run_at)), fecha), 0) AS max_days_late"),
        expr("sum(count) - max_by(count, run_at) AS lost_on_replace"),
    )


def missing_hours(quotes: DataFrame) -> DataFrame:
    """Find gaps between a feed's runs: ranges of whole clock hours with no ingested quotes."""
    hours = quotes.select("feed", hour_start("run_at").alias("gap_end")).distinct()
    previous_hour = lag("gap_end").over(Window.partitionBy("feed").orderBy("gap_end"))
    return (
        hours.withColumn("gap_start", previous_hour + expr("INTERVAL 1 HOUR"))
        .withColumn("missing_hours", timestamp_diff("HOUR", "gap_start", "gap_end"))
        .where("missing_hours > 0")
        .select("feed", "gap_start", "gap_end", "missing_hours")
    )


def build_canonical_name_map(quotes: DataFrame) -> DataFrame:
    """Map each spelling of a house name to the most frequent spelling with the same match key."""
    counts = (
        quotes.groupBy("casa").agg(count("*").alias("quotes")).where("trim(casa) != ''")
    )
    spellings = materialize(
        counts.withColumn("match_key", match_key("casa")), "spellings"
    )
    most_frequent = min_by("casa", struct(-col("quotes"), "casa")).alias(
        "standard_casa"
    )
    canonical_names = spellings.groupBy("match_key").agg(most_frequent)
    return lookup_join(spellings, canonical_names, ["match_key"]).select(
        "casa", "match_key", "standard_casa", "quotes"
    )


def find_price_outliers(quotes: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find sell prices that deviate from their currency's daily median by more than ``factor``."""
    group_keys = ["moneda", "fecha"]
    prices = quotes.where(all_not_null(*group_keys) & is_valid_price("venta"))
    medians = order_statistics(prices, group_keys, "venta", median_venta=median)
    price = col("venta")
    median_price = col("median_venta")
    return (
        lookup_join(
            prices.select("quote_id", "casa", *group_keys, "venta"), medians, group_keys
        )
        .where((price > median_price * factor) | (price < median_price / factor))
        .withColumn("ratio", price / median_price)
    )
