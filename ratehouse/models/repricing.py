"""Predict the probability that a series' next update changes its sell price.

The features are the series' historical change rate and the time since its last update: houses
reprice at different rates, and a change is more likely after a longer interval. The model is the
training change rate for each pair of feature bins. It is fitted with one aggregation and has at
most a few hundred rows, so it also applies to unseen series.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    log1p,
    zeroifnull,
)

from ratehouse.analytics.quotes import filter_priced_quotes, build_timelines
from ratehouse.functions.times import seconds_between, wall_clock
from ratehouse.operators.ordered import position, lag_value, sum_before
from ratehouse.schemas import SERIES_KEYS, UPDATED_AT
from ratehouse.sources.scratch import materialize

_HABIT_BINS = 16
_WAIT_BINS = 16
_BIN_COLUMNS = ["habit", "wait"]

# Pseudo-count that smooths each estimate towards the series' own historical change rate.
_PRIOR_EXAMPLES = 20


def backtest(quotes: DataFrame, train_before: date) -> DataFrame:
    """Train on the updates before ``train_before`` and score the remaining updates."""
    examples = materialize(build_update_examples(quotes), "updates")
    is_training = col(UPDATED_AT) < wall_clock(train_before)
    return predict(examples.where(~is_training), fit(examples.where(is_training)))


def build_update_examples(quotes: DataFrame) -> DataFrame:
    """Build an example labelled ``changed`` for every update except the first of each series.

    The features have no look-ahead: ``habit`` is the series' binned change rate before the update,
    and ``wait`` is the binned log of the seconds since its previous update.
    """
    changed = col("venta") != col("venta_before")
    timelines = (
        build_timelines(filter_priced_quotes(quotes), "quote_id", "venta")
        .add(venta_before=lag_value("venta"), time_before=lag_value(UPDATED_AT))
        .where(changed.isNotNull())
        .add(changes_before=sum_before(changed.cast("int")), number=position())
    )
    # Apply Laplace smoothing over the preceding (number - 1) examples.
    past_change_rate = (col("changes_before") + 1) / (col("number") + 1)
    wait_bin = floor(log1p(seconds_between("time_before", UPDATED_AT)))
    return timelines.rows.select(
        "quote_id",
        *SERIES_KEYS,
        UPDATED_AT,
        changed.alias("changed"),
        floor(past_change_rate * _HABIT_BINS).alias("habit"),
        least(wait_bin, lit(_WAIT_BINS - 1)).alias("wait"),
    )


def fit(examples: DataFrame) -> DataFrame:
    """Count the examples and price changes for each pair of feature bins."""
    return examples.groupBy(*_BIN_COLUMNS).agg(
        count("*").alias("seen"), count_if("changed").alias("changes")
    )


def predict(examples: DataFrame, bin_counts: DataFrame) -> DataFrame:
    """Compute each example's smoothed ``change_probability`` from the fitted bin counts."""
    prior = (col("habit") + 0.5) / _HABIT_BINS
    probability = (zeroifnull("changes") + prior * _PRIOR_EXAMPLES) / (
        zeroifnull("seen") + _PRIOR_EXAMPLES
    )
    return examples.join(broadcast(bin_counts), _BIN_COLUMNS, "left").select(
        "quote_id", *SERIES_KEYS, "changed", probability.alias("change_probability")
    )
