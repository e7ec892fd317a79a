"""Forecast the next close of each series.

Rates are close to a random walk and exchange houses ignore small market moves, so the last close is
a strong baseline. The exception is a series with no updates during a large move, such as a
devaluation: its next close catches up. The model learns the threshold for a large move, the
fraction of it to apply, and the prediction interval widths after large moves and ordinary gaps.
"""

import math
import sys
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from ratehouse.analytics.quotes import get_daily_closes, daily_series_window
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.quantiles import (
    median,
    order_statistics,
    percentile,
    value_count,
)
from ratehouse.schemas import SERIES_KEYS
from ratehouse.sources.scratch import materialize

# Cases 0-3 are gaps of 1, 2-3, 4-7 and 8+ days with no large move; case 4 is a missed large move.
_MISSED_MOVE_CASE = 4
_CATCH_UP_SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]
_LARGE_MOVE_THRESHOLDS = [0.01, 0.02, 0.04, 0.08, 0.16]

# Weight, in examples, of the pooled fit in each case's fit.
_POOLED_WEIGHT = 10

# Moves are log returns. Halving or doubling overnight indicates a misplaced decimal point.
_MAX_PLAUSIBLE_MOVE = math.log(2)
_DEFAULT_HALF_WIDTH = 0.015


class CaseFit(NamedTuple):
    """The fraction of the market move to apply, and the interval half-width on a log scale."""

    catch_up: float
    half_width: float


def backtest(quotes: DataFrame, train_before: date, coverage: int = 80) -> DataFrame:
    """Train on closes before ``train_before`` and forecast the rest with prediction intervals."""
    examples = build_close_examples(quotes)
    is_train = col("fecha") < train_before
    examples = materialize(examples, "examples")
    examples = assign_cases(
        examples, fit_large_move_threshold(examples.where(is_train))
    )
    return predict(examples.where(~is_train), fit(examples.where(is_train), coverage))


def build_close_examples(quotes: DataFrame) -> DataFrame:
    """Build one example per close after a series' first, with features known before its date."""
    series_window = daily_series_window()
    closes = get_daily_closes(quotes).withColumns(
        {
            "previous_venta": lag("close_venta").over(series_window),
            "since": lag("fecha").over(series_window),
        }
    )
    closes = materialize(closes, "closes").withColumns(
        {
            "move": log("close_venta") - log("previous_venta"),
            "silence": datediff("fecha", "since"),
        }
    )
    market_index = _build_market_index(closes)
    closes = lookup_join(
        closes, market_index.select("moneda", "fecha", "opening"), ["moneda", "fecha"]
    )
    previous_levels = market_index.selectExpr("moneda", "fecha AS since", "closing")

    market_move = (col("opening") - col("closing")).alias("market_move")
    return lookup_join(closes, previous_levels, ["moneda", "since"]).select(
        *SERIES_KEYS,
        "fecha",
        "close_venta",
        "previous_venta",
        "move",
        "silence",
        market_move,
    )


def fit_large_move_threshold(examples: DataFrame) -> float:
    """Return the threshold for following market moves that minimizes the median error."""
    candidates = examples.withColumn("size", explode(lit(_LARGE_MOVE_THRESHOLDS)))
    errors = candidates.withColumn(
        "error", _forecast_error((F.abs("market_move") > col("size")).cast("int"))
    )
    median_errors = dict(
        order_statistics(errors, ["size"], "error", usual=median).collect()
    )
    return min(
        reversed(_LARGE_MOVE_THRESHOLDS),
        key=lambda threshold: median_errors.get(threshold, 0.0),
    )


def assign_cases(examples: DataFrame, large_move_threshold: float) -> DataFrame:
    """Add ``case_no`` based on the gap length and whether the market move exceeds the threshold."""
    gap_case = least(length(F.bin("silence")), lit(_MISSED_MOVE_CASE)) - 1
    case = when(
        F.abs("market_move") > large_move_threshold, _MISSED_MOVE_CASE
    ).otherwise(gap_case)
    return examples.withColumn("case_no", case)


def fit(examples: DataFrame, coverage: int = 80) -> list[CaseFit]:
    """Fit the catch-up share and interval half-width for each case.

    The share minimizes the median error, and the half-width is the ``coverage`` percentile of its
    errors. The share is shrunk towards zero and the half-width towards the mean across all cases,
    more strongly for cases with fewer examples.
    """
    shares = when(col("case_no") == _MISSED_MOVE_CASE, lit(_CATCH_UP_SHARES))
    candidates = examples.withColumn("share", explode(shares.otherwise(lit([0.0]))))
    errors = candidates.withColumn("error", _forecast_error(col("share")))
    statistics = {"n": value_count, "usual": median, "wide": percentile(coverage)}
    best_by_case = (
        order_statistics(errors, ["case_no", "share"], "error", **statistics)
        .groupBy("case_no")
        .agg(F.min(struct("usual", "share", "wide", "n")))
    )
    candidates = {case: candidate[1:] for case, candidate in best_by_case.collect()}
    weighted_sum = (
        sum(half_width * n for _, half_width, n in candidates.values())
        + _DEFAULT_HALF_WIDTH
    )
    pooled_half_width = weighted_sum / (sum(n for _, _, n in candidates.values()) + 1)
    fits = []
    for case in range(_MISSED_MOVE_CASE + 1):
        share, half_width, n = candidates.get(case, (0.0, 0.0, 0))
        weight = n / (n + _POOLED_WEIGHT)
        fits.append(
            CaseFit(
                weight * share, weight * half_width + (1 - weight) * pooled_half_width
            )
        )
    return fits


def predict(examples: DataFrame, fits: list[CaseFit]) -> DataFrame:
    """Return the forecast and prediction interval for each example."""
    catch_up, half_width = (get(lit(list(values)), "case_no") for values in zip(*fits))
    expected_move = catch_up * col("market_move")

    def apply_move(move: Column) -> Column:
        price = col("previous_venta") * exp(move)
        return least(greatest(price, lit(math.ulp(0.0))), lit(sys.float_info.max))

    return examples.select(
        *SERIES_KEYS,
        "fecha",
        "close_venta",
        "previous_venta",
        apply_move(expected_move).alias("forecast_venta"),
        apply_move(expected_move - half_width).alias("low_venta"),
        apply_move(expected_move + half_width).alias("high_venta"),
    )


def _forecast_error(share: Column) -> Column:
    """Return the absolute error from applying ``share`` of the market move.

    Errors are rounded up so that near-equal values aggregate together.
    """
    return ceil(F.abs(col("move") - share * col("market_move")) * 1e5) / 1e5


def _build_market_index(closes: DataFrame) -> DataFrame:
    """Build a log-scale index with ``opening`` and ``closing`` levels per currency and date.

    Each day adds the mean overnight move of the currency's series, shrunk towards 0 when there are
    few of them.
    """
    overnight_move = when(
        expr(f"silence = 1 AND abs(move) < {_MAX_PLAUSIBLE_MOVE}"), col("move")
    )
    currency_window = Window.partitionBy("moneda").orderBy("fecha")
    return (
        closes.groupBy("moneda", "fecha")
        .agg(
            (zeroifnull(F.sum(overnight_move)) / (count(overnight_move) + 1)).alias(
                "daily"
            )
        )
        .withColumn("closing", F.sum("daily").over(currency_window))
        .withColumn("opening", lag("closing", 1, 0.0).over(currency_window))
    )
