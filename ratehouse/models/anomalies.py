"""Anomaly scores for quotes that deviate from their series' normal behaviour.

Four signals are scored, each in units of standard deviations:

- ``price``: the premium over the daily market level, relative to the series' typical premium;
- ``spread``: the buy/sell spread, relative to the series' typical spread;
- ``clock``: the age of the update at poll time, relative to the series' typical age;
- ``frozen``: how unlikely it is that the series has gone this many updates without repricing.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnan,
    least,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    struct,
    to_date,
    var_pop,
    when,
    zeroifnull,
)

from ratehouse.functions.columns import first_matching_label, all_not_null
from ratehouse.functions.prices import is_valid_price
from ratehouse.functions.times import SECONDS_PER_DAY, seconds_between
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.ordered import (
    OrderedGroups,
    group_sum,
    last_non_null,
    max_before,
    sum_before,
)
from ratehouse.operators.quantiles import median, order_statistics
from ratehouse.schemas import PRICES, SERIES_KEYS, UPDATED_AT
from ratehouse.sources.scratch import materialize

# Score assigned to impossible values, such as a negative price or an update later than its poll.
MAX_ANOMALY_SCORE = 100.0

_CLOCK_TOLERANCE_SECONDS = 300
_MAX_PLAUSIBLE_AGE_SECONDS = 60 * SECONDS_PER_DAY

# Weight, in quotes, of the metric's prior standard deviation (``usual``) in each series' estimate.
_PRIOR_QUOTES = 10

# Quote kinds, in their sort order among quotes with the same update time.
_PRICED, _PRICED_WITHOUT_ID, _UNPRICED = range(3)


class _MetricSpec(NamedTuple):
    """A metric's plausible range and prior standard deviation (``usual``).

    Baselines use only values from ``low`` to ``high``, so outliers cannot mask anomalies.
    """

    low: float
    high: float
    usual: float


# All three are on a log scale: log(venta / market), log(venta / compra) and log(1 + age in hours).
_METRICS = {
    "price": _MetricSpec(-math.log(3), math.log(3), usual=0.03),
    "spread": _MetricSpec(0.0, math.log(2), usual=0.004),
    "clock": _MetricSpec(0.0, math.log1p(_MAX_PLAUSIBLE_AGE_SECONDS / 3600), usual=2.0),
}


def score_quotes(quotes: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score quotes with non-null series keys, setting ``suspicion`` at or above ``threshold``."""
    columns = ("quote_id", *SERIES_KEYS, *PRICES, UPDATED_AT, "run_at")
    quotes = quotes.where(all_not_null(*SERIES_KEYS)).select(*columns)
    market_levels = materialize(_compute_market_levels(quotes), "market-levels")
    profiles = materialize(
        _compute_series_profiles(_add_metrics(quotes, market_levels)), "profiles"
    )
    enriched_quotes = _add_metrics(
        _add_profile_and_frozen_score(quotes, profiles), market_levels
    )

    invalid_conditions = {
        "price": ~is_valid_price("venta") & ~isnan("venta"),
        "spread": ~is_valid_price("compra") & ~isnan("compra"),
        "clock": col("age") < -_CLOCK_TOLERANCE_SECONDS,
    }
    scores = {
        f"{name}_score": when(invalid_conditions[name], MAX_ANOMALY_SCORE).otherwise(
            _deviation_score(name)
        )
        for name in _METRICS
    }
    scores["frozen_score"] = zeroifnull("frozen_score")
    max_score = col("anomaly_score")
    anomaly_label = first_matching_label(
        {
            "mistyped_price": col("price_score") >= threshold,
            "swapped_prices": (col("spread_score") == max_score) & (col("spread") < 0),
            "odd_spread": col("spread_score") == max_score,
            "wrong_clock": col("clock_score") == max_score,
            "frozen_price": col("frozen_score") == max_score,
        }
    )
    return (
        enriched_quotes.withColumns(scores)
        .withColumn("anomaly_score", greatest(*scores))
        .withColumn("suspicion", when(max_score >= threshold, anomaly_label))
        .select("quote_id", *SERIES_KEYS, *scores, "anomaly_score", "suspicion")
    )


def _log_price(col_name: str) -> Column:
    return when(is_valid_price(col_name), log(col_name))


def _add_age_and_day(quotes: DataFrame) -> DataFrame:
    """Add ``age`` and ``day``, falling back to the poll date if the update time is implausible."""
    valid_updated_at = when(
        col("age").between(0, _MAX_PLAUSIBLE_AGE_SECONDS), col(UPDATED_AT)
    )
    with_age = quotes.withColumn("age", seconds_between(UPDATED_AT, "run_at"))
    return with_age.withColumn("day", to_date(coalesce(valid_updated_at, "run_at")))


def _compute_market_levels(quotes: DataFrame) -> DataFrame:
    """Compute the median log sell price for each currency and day."""
    levels = _add_age_and_day(quotes).withColumn(
        "level", rint(_log_price("venta") * 1000) / 1000
    )
    return order_statistics(levels, ["moneda", "day"], "level", market=median)


def _add_metrics(quotes: DataFrame, market_levels: DataFrame) -> DataFrame:
    """Add the ``price``, ``spread`` and ``clock`` metrics."""
    age = col("age")
    log_sell = _log_price("venta")
    log_buy = _log_price("compra")
    return lookup_join(
        _add_age_and_day(quotes), market_levels, ["moneda", "day"], "left"
    ).withColumns(
        {
            "price": log_sell - col("market"),
            "spread": log_sell - log_buy,
            "clock": when(age >= 0, log1p(age / 3600)),
        }
    )


def _compute_series_profiles(quote_metrics: DataFrame) -> DataFrame:
    """Compute the mean and regularized standard deviation of each metric per series."""
    aggregations = []
    for name, spec in _METRICS.items():
        value = when(col(name).between(spec.low, spec.high), col(name))
        n = count(value)
        sum_of_squares = n * zeroifnull(var_pop(value)) + _PRIOR_QUOTES * spec.usual**2
        scale = greatest(
            sqrt(sum_of_squares / (n + _PRIOR_QUOTES)), lit(spec.usual / 2)
        )
        aggregations += [
            zeroifnull(avg(value)).alias(f"{name}_centre"),
            scale.alias(f"{name}_scale"),
        ]
    return quote_metrics.groupBy(*SERIES_KEYS).agg(*aggregations)


def _deviation_score(name: str) -> Column:
    abs_z_score = expr(f"zeroifnull(abs({name} - {name}_centre) / {name}_scale)")
    return least(abs_z_score, lit(MAX_ANOMALY_SCORE))


def _add_profile_and_frozen_score(quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the series profile and ``frozen_score`` to each quote, shuffling the quotes only once.

    The profile row sorts first in its series, and the last priced quote of an update sorts first
    among quotes with that timestamp, so both can be forward-filled. Quote ids are temporarily
    bitwise-inverted so that the highest id sorts first.
    """
    inverted_ids = {"quote_id": bitwise_not("quote_id")}
    priced_kind = when(all_not_null("quote_id"), _PRICED).otherwise(_PRICED_WITHOUT_ID)
    kind = when(
        all_not_null(UPDATED_AT) & is_valid_price("venta"), priced_kind
    ).otherwise(_UNPRICED)
    profile = struct(*profiles.drop(*SERIES_KEYS).columns).alias("profile")
    timeline = quotes.withColumns({"kind": kind, **inverted_ids}).unionByName(
        profiles.select(*SERIES_KEYS, profile), allowMissingColumns=True
    )

    is_priced = col("kind") != _UNPRICED
    price = when(col("kind") == _PRICED, col("venta"))
    quote = struct(
        UPDATED_AT, bitwise_not("quote_id").alias("id"), price.alias("venta")
    )
    is_same_update = col(f"before.{UPDATED_AT}") == col(UPDATED_AT)
    is_new_update = is_priced & ~is_same_update.eqNullSafe(True)
    is_repriced = is_new_update & ~price.eqNullSafe(col("before.venta"))
    update_number = col("updates_before") + is_new_update.cast("int")
    ordered_series = (
        OrderedGroups.of(timeline, SERIES_KEYS, [UPDATED_AT, "kind", "quote_id"])
        .add(before=max_before(when(is_priced, quote)))
        .add(updates_before=sum_before(is_new_update.cast("int")))
        .add(
            repriced_at=last_non_null(when(is_repriced, update_number)),
            prices=group_sum(is_repriced.cast("int")),
            updates=group_sum(is_new_update.cast("int")),
            profile=last_non_null("profile"),
        )
    )
    neg_log_prob = (update_number - col("repriced_at")) * expr(
        "-log1p(-prices / (updates + 1))"
    )
    score = when(
        is_new_update | is_same_update,
        least(sqrt(2 * neg_log_prob), lit(MAX_ANOMALY_SCORE)),
    )
    return (
        ordered_series.rows.where(all_not_null("kind"))
        .select(*quotes.columns, "profile.*", score.alias("frozen_score"))
        .withColumns(inverted_ids)
    )
