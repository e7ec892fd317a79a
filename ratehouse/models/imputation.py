"""Impute missing buy prices.

An exchange house's buy/sell price ratio is fairly stable. The ratio is estimated per series and
shrunk towards the house mean when a series has few quotes. Unknown houses use the market mean.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ratehouse.analytics.quotes import filter_two_sided_quotes
from ratehouse.functions.columns import all_not_null
from ratehouse.functions.prices import is_missing, is_valid_price
from ratehouse.functions.times import wall_clock
from ratehouse.operators.joins import lookup_join
from ratehouse.schemas import SERIES_KEYS
from ratehouse.sources.scratch import materialize

# Buy/sell ratios at or below this are treated as data entry errors and excluded from training.
_MIN_PLAUSIBLE_RATIO = 0.5

# Weight, in quotes, of the house-level prior in each series' estimate.
_PRIOR_QUOTES = 5


def backtest(quotes: DataFrame, train_before: date) -> DataFrame:
    """Impute missing buy prices and, for validation, known ones polled from ``train_before`` on."""
    quotes = quotes.where(all_not_null(*SERIES_KEYS) & is_valid_price("venta"))
    is_train = col("run_at") < wall_clock(train_before)
    has_buy_price = is_valid_price("compra")
    to_impute = quotes.where(is_missing("compra") | (has_buy_price & ~is_train)).select(
        "quote_id",
        *SERIES_KEYS,
        "venta",
        when(has_buy_price, col("compra")).alias("known_compra")
    )
    return predict(to_impute, fit(quotes.where(is_train)))


def fit(quotes: DataFrame) -> DataFrame:
    """Return the count (``n``) and sum (``total``) of plausible buy/sell ratios per series."""
    ratio = try_divide("compra", "venta")
    series_totals = (
        filter_two_sided_quotes(quotes)
        .where(ratio > _MIN_PLAUSIBLE_RATIO)
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("n"), F.sum(ratio).alias("total"))
    )
    return materialize(series_totals, "buy-fractions")


def predict(quotes: DataFrame, series_totals: DataFrame) -> DataFrame:
    """Add ``estimated_compra``, falling back to the sell price if there is no training data."""
    mean_ratio = F.sum("total") / F.sum("n")
    house_ratios = series_totals.groupBy("casa").agg(mean_ratio.alias("house_fraction"))
    prior = coalesce(
        "house_fraction", house_ratios.agg(avg("house_fraction")).scalar(), lit(1.0)
    )
    ratio = (zeroifnull("total") + prior * _PRIOR_QUOTES) / (
        zeroifnull("n") + _PRIOR_QUOTES
    )
    enriched_quotes = lookup_join(
        lookup_join(quotes, series_totals, SERIES_KEYS, "left"),
        house_ratios,
        ["casa"],
        "left",
    )
    return enriched_quotes.select(
        *quotes.columns, (col("venta") * ratio).alias("estimated_compra")
    )
