"""Models of exchange house pricing relative to the market and the official rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, exp, expr, log, regr_r2, regr_slope

from ratehouse.analytics.quotes import get_daily_closes
from ratehouse.operators.joins import lookup_join
from ratehouse.schemas import OFFICIAL, SERIES_KEYS
from ratehouse.sources.scratch import cached, materialize

_MARKET_KEY = ("moneda", "fecha")


def estimate_house_markups(quotes: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each house's markup, controlling for the currencies and days it quotes.

    The log close is modelled as a market level per currency and day plus a markup per house.
    Starting from zero markups, the two are fitted alternately, each as the other's mean residual.
    The closes are shuffled once, by house; each house has at most one per currency and day. Later
    steps exchange only the levels, which Spark broadcasts if their materialized size allows.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    log_closes = get_daily_closes(quotes).select(
        "casa", *_MARKET_KEY, log("close_venta").alias("y")
    )
    markup = expr("avg(y - level)")
    with cached(log_closes.repartition("casa").sortWithinPartitions("casa")) as closes:
        adjusted_closes = closes
        for _ in range(iterations):
            levels = adjusted_closes.groupBy(*_MARKET_KEY).agg(avg("y").alias("level"))
            closes_with_levels = lookup_join(
                closes, materialize(levels, "levels"), _MARKET_KEY
            )
            adjusted_closes = closes_with_levels.withColumn(
                "y", col("y") - markup.over(Window.partitionBy("casa"))
            )
        house_markups = closes_with_levels.groupBy("casa").agg(
            count("*").alias("closes"), exp(markup).alias("markup_factor")
        )
        return materialize(house_markups, "markups")


def estimate_official_pass_through(quotes: DataFrame, min_days: int = 10) -> DataFrame:
    """Estimate each series' elasticity to its currency's official close by log-log regression."""
    is_official = col("casa") == OFFICIAL
    official = get_daily_closes(quotes.where(is_official)).selectExpr(
        *_MARKET_KEY, "ln(close_venta) AS x"
    )
    unofficial = get_daily_closes(quotes.where(~is_official)).withColumn(
        "y", log("close_venta")
    )
    return (
        lookup_join(unofficial, official, _MARKET_KEY)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("paired_days"),
            regr_slope("y", "x").alias("elasticity"),
            regr_r2("y", "x").alias("r_squared"),
            expr("min(x) < max(x) AND min(y) < max(y) AS both_move"),
        )
        .where(col("both_move") & (col("paired_days") >= min_days))
        .drop("both_move")
    )
