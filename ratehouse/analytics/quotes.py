"""Base views of bronze quotes shared by reports and models.

A *series* is an exact (exchange house, currency) pair, ordered by update time and then by arrival.
Polling produces duplicates and sources issue corrections, so an *update* is the latest quote for a
given series and update time.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, max_by, to_date, unix_date

from ratehouse.functions.columns import all_not_null
from ratehouse.functions.prices import is_valid_price
from ratehouse.operators.ordered import GroupSplits, OrderedGroups
from ratehouse.operators.selection import latest_per_key
from ratehouse.schemas import QUOTE_ORDER, SERIES_KEYS, UPDATED_AT


def placed(quotes: DataFrame) -> DataFrame:
    """Keep quotes with non-null series keys and update time."""
    return quotes.where(all_not_null(*SERIES_KEYS, UPDATED_AT))


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with series keys, an update time and a valid sell price."""
    return placed(quotes).where(is_valid_price("venta"))


def filter_two_sided_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes whose buy and sell prices are both valid and not crossed."""
    return quotes.where(
        is_valid_price("compra") & is_valid_price("venta") & expr("compra <= venta")
    )


def updates(quotes: DataFrame, *value_cols: str) -> DataFrame:
    """Deduplicate by series and update time, taking ``value_cols`` from the latest quote."""
    return quotes.groupBy(*SERIES_KEYS, UPDATED_AT).agg(
        *(max_by(name, "quote_id").alias(name) for name in value_cols)
    )


def estimate_series_sizes(quotes: DataFrame) -> GroupSplits:
    """Estimate series sizes to reuse across ``build_timelines`` calls on these quotes or subsets."""
    return GroupSplits.of(placed(quotes), SERIES_KEYS, [UPDATED_AT])


def build_timelines(
    quotes: DataFrame,
    *value_cols: str,
    sizes: GroupSplits | None = None,
    by_slice: bool = False
) -> OrderedGroups:
    """Group updates by series in time order, for skew-tolerant window operations."""
    series_updates = updates(quotes, *value_cols)
    if by_slice:
        return OrderedGroups.by_slice(
            series_updates,
            SERIES_KEYS,
            [UPDATED_AT],
            sizes or estimate_series_sizes(quotes),
        )
    return OrderedGroups.of(
        series_updates, SERIES_KEYS, [UPDATED_AT], sized_by=sizes or quotes
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the last valid sell price (``close_venta``) per series and date (``fecha``)."""
    day = to_date(UPDATED_AT).alias("fecha")
    priced_quotes = filter_priced_quotes(quotes).select(
        *SERIES_KEYS, day, *QUOTE_ORDER, col("venta").alias("close_venta")
    )
    return latest_per_key(priced_quotes, [*SERIES_KEYS, "fecha"], QUOTE_ORDER).drop(
        *QUOTE_ORDER
    )


def daily_series_window() -> WindowSpec:
    """Return a per-series window ordered by ``fecha``. At daily grain, partitions stay small."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(unix_date("fecha"))
