"""Market metrics for dashboards and currency conversion."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    substring_index,
    to_date,
    trunc,
    unix_date,
    when,
)

from ratehouse.analytics.quotes import (
    get_daily_closes,
    placed,
    filter_priced_quotes,
    daily_series_window,
    build_timelines,
    filter_two_sided_quotes,
    updates,
)
from ratehouse.functions.columns import all_not_null
from ratehouse.functions.prices import move_factor, spread
from ratehouse.functions.times import (
    MICROS_PER_SECOND,
    day_start,
    hour_start,
    micros_between,
)
from ratehouse.operators.joins import asof_join
from ratehouse.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    lag_value,
)
from ratehouse.operators.quantiles import median, order_statistics, value_count
from ratehouse.operators.selection import latest_per_key
from ratehouse.schemas import (
    OFFICIAL,
    PARALLEL,
    PRICES,
    QUOTE_ORDER,
    SERIES_KEYS,
    UPDATED_AT,
)


def daily_candles(quotes: DataFrame) -> DataFrame:
    """Compute daily OHLC sell prices per series, after applying corrections."""
    return (
        updates(filter_priced_quotes(quotes), "venta")
        .groupBy(*SERIES_KEYS, to_date(UPDATED_AT).alias("fecha"))
        .agg(
            min_by("venta", UPDATED_AT).alias("open_venta"),
            F.max("venta").alias("high_venta"),
            F.min("venta").alias("low_venta"),
            max_by("venta", UPDATED_AT).alias("close_venta"),
            count("*").alias("updates"),
        )
    )


def build_rate_calendar(
    quotes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each series' daily sell price over a date range, forward-filling missing days."""
    closes = get_daily_closes(quotes).where(col("fecha") <= end_date)
    intervals = closes.withColumns(
        {
            "stands_from": greatest("fecha", lit(start_date)),
            "stands_to": least(
                date_sub(lead("fecha").over(daily_series_window()), 1), lit(end_date)
            ),
        }
    )
    return (
        intervals.where("stands_from <= stands_to")
        .withColumn(
            "day", explode(sequence(*map(unix_date, ["stands_from", "stands_to"])))
        )
        .selectExpr(
            *SERIES_KEYS,
            "date_from_unix_date(day) AS fecha",
            "close_venta AS venta",
            "day - unix_date(fecha) AS age_days",
        )
    )


def compute_time_weighted_rates(quotes: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average sell price (TWAP) per series."""
    timelines = build_timelines(filter_priced_quotes(quotes), "venta").add(
        time_before=lag_value(UPDATED_AT),
        venta_before=lag_value("venta"),
        time_after=lead_value(UPDATED_AT),
    )
    midnight = day_start(UPDATED_AT)
    active_micros = micros_between(
        UPDATED_AT, least("time_after", midnight + expr("INTERVAL 1 DAY"))
    )
    # A day's first update also accounts for the previous price, in effect from midnight until then.
    carryover_micros = when(
        col("time_before") < midnight, micros_between(midnight, UPDATED_AT)
    )
    total_micros = expr("sum(stood + zeroifnull(carried))")
    weighted_sum = expr("sum(venta * stood + zeroifnull(venta_before * carried))")
    return (
        timelines.rows.withColumns(
            {"stood": active_micros, "carried": carryover_micros}
        )
        .groupBy(*SERIES_KEYS, to_date(UPDATED_AT).alias("fecha"))
        .agg(
            (weighted_sum / total_micros).alias("avg_venta"),
            (total_micros / MICROS_PER_SECOND).alias("covered_seconds"),
        )
    )


def compute_rolling_stats(quotes: DataFrame, days: int = 7) -> DataFrame:
    """Compute the moving average, volatility and ratio to running peak of each series' closes."""
    series_window = daily_series_window()
    rolling_window = series_window.rangeBetween(1 - days, 0)
    cumulative_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    close = col("close_venta")
    log_return = log(close / lag(close).over(series_window))
    return (
        get_daily_closes(quotes)
        .withColumn("squared_return", log_return * log_return)
        .select(
            *SERIES_KEYS,
            "fecha",
            close,
            count("*").over(rolling_window).alias(f"closes_{days}d"),
            avg(close).over(rolling_window).alias(f"avg_{days}d"),
            sqrt(avg("squared_return").over(rolling_window)).alias(
                f"volatility_{days}d"
            ),
            (close / F.max(close).over(cumulative_window)).alias("share_of_peak"),
        )
    )


def find_top_movers(quotes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the houses with the largest day-over-day change in close, per currency and day."""
    series_window = daily_series_window()
    is_consecutive_day = datediff("fecha", lag("fecha").over(series_window)) == 1
    rank_window = Window.partitionBy("moneda", "fecha").orderBy(
        desc("move_factor"), "casa"
    )
    return (
        get_daily_closes(quotes)
        .withColumn(
            "previous_venta",
            when(is_consecutive_day, lag("close_venta").over(series_window)),
        )
        .where("previous_venta != close_venta")
        .withColumn("move_factor", move_factor("previous_venta", "close_venta"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "moneda",
            "fecha",
            "place",
            "casa",
            "previous_venta",
            "close_venta",
            "move_factor",
        )
    )


def find_best_prices(quotes: DataFrame) -> DataFrame:
    """Find the best bid and ask per currency and hour, using each house's latest quote."""
    two_sided_quotes = filter_two_sided_quotes(placed(quotes)).select(
        *SERIES_KEYS, hour_start(UPDATED_AT).alias("hour_start"), *QUOTE_ORDER, *PRICES
    )
    return (
        latest_per_key(two_sided_quotes, [*SERIES_KEYS, "hour_start"], QUOTE_ORDER)
        .groupBy("hour_start", "moneda")
        .agg(
            count("*").alias("houses"),
            F.min("venta").alias("best_venta"),
            min_by("casa", struct("venta", "casa")).alias("seller"),
            F.max("compra").alias("best_compra"),
            min_by("casa", struct(-col("compra"), "casa")).alias("buyer"),
        )
        .select(
            "moneda",
            "hour_start",
            "houses",
            "best_venta",
            "seller",
            "best_compra",
            "buyer",
        )
    )


def compute_cross_rates(quotes: DataFrame) -> DataFrame:
    """Compute daily cross rates for each currency pair, across houses with a close in both.

    A house has one close per currency and day, so the self-join fan-out is bounded by the number
    of currencies, regardless of quote volume.
    """
    closes = get_daily_closes(quotes)
    base_closes, quote_closes = (
        closes.selectExpr(
            "fecha", "casa", f"moneda AS {side}_moneda", f"close_venta AS {side}"
        )
        for side in ("base", "quote")
    )
    rates = (
        base_closes.join(quote_closes, ["fecha", "casa"])
        .where("base_moneda < quote_moneda")
        .withColumn("rate", col("base") / col("quote"))
    )
    return order_statistics(
        rates,
        ["base_moneda", "quote_moneda", "fecha"],
        "rate",
        houses=value_count,
        min_rate=F.min,
        median_rate=median,
        max_rate=F.max,
    )


def build_spread_cube(quotes: DataFrame) -> DataFrame:
    """Build a cube of spreads by currency, feed and month. Rolled-up dimensions are labeled ALL."""
    dimensions = ["moneda", "feed", "quote_month"]
    # The cube expands each input row into eight, so pre-aggregate to one row per house and cell.
    per_house = (
        filter_two_sided_quotes(quotes.where(all_not_null(*SERIES_KEYS, "fecha")))
        .groupBy(*SERIES_KEYS, "feed", trunc("fecha", "month").alias("month"))
        .agg(
            count("*").alias("n"),
            F.sum(spread()).alias("total"),
            F.max(spread()).alias("top"),
        )
        .withColumn("quote_month", substring_index(col("month").cast("string"), "-", 2))
    )
    cells = per_house.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("n").alias("quotes"),
        count_distinct("casa").alias("houses"),
        (F.sum("total") / F.sum("n")).alias("avg_spread"),
        F.max("top").alias("max_spread"),
    )
    return cells.fillna("ALL", dimensions).select(
        "total_level", *dimensions, "quotes", "houses", "avg_spread", "max_spread"
    )


def compute_gap_to_official(quotes: DataFrame) -> DataFrame:
    """Compare each non-official quote with its currency's official rate as of its update time."""
    quotes = filter_priced_quotes(quotes).select(
        "quote_id", *SERIES_KEYS, UPDATED_AT, "venta"
    )
    # Both sides come from a single scan. Official quotes sort first when timestamps tie.
    timeline = quotes.withColumn("other", col("casa") != OFFICIAL)
    return (
        OrderedGroups.of(timeline, ["moneda"], [UPDATED_AT, "other", "quote_id"])
        .add(
            oficial_at=last_non_null(when(~col("other"), col(UPDATED_AT))),
            oficial_venta=last_non_null(when(~col("other"), col("venta"))),
        )
        .rows.where("other")
        .drop("other")
        .withColumn("gap_ratio", col("venta") / col("oficial_venta"))
    )


def convert_amounts(
    events: DataFrame,
    quotes: DataFrame,
    currency: str = "USD",
    salt_col: str = "event_id",
) -> DataFrame:
    """Add each event's ``value`` in local currency at the official and parallel rates as of ``ts``.

    The integer column ``salt_col`` distributes events with the same timestamp across tasks.
    """
    houses = (OFFICIAL, PARALLEL)
    house, price = col("casa"), col("venta")
    events_with_rates = asof_join(
        events.withColumn("moneda", lit(currency)),
        filter_priced_quotes(quotes).where(
            house.isin(*houses) & (col("moneda") == currency)
        ),
        ["moneda"],
        at=("ts", salt_col),
        since=QUOTE_ORDER,
        values={f"{name}_venta": when(house == name, price) for name in houses},
    )
    amounts = {f"{name}_amount": col("value") * col(f"{name}_venta") for name in houses}
    return events_with_rates.withColumns(amounts).drop("moneda")
