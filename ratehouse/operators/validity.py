"""Point-in-time queries on SCD2 tables.

A version is valid from its start date (inclusive) to its end date (exclusive). A null end is
open-ended, and a version with a null start is never valid. Where versions overlap, the one with the
highest surrogate key takes precedence.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    month,
    sequence,
    year,
    zeroifnull,
)

from ratehouse.functions.columns import all_not_null
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.scd2 import Scd2Spec
from ratehouse.operators.selection import latest_per_key
from ratehouse.sources.scratch import materialize


def is_valid_on(spec: Scd2Spec, day: Column) -> Column:
    """Return a condition that is true for versions valid on ``day``."""
    end = col(spec.valid_to)
    return (col(spec.valid_from) <= day) & (end.isNull() | (day < end))


def versions_as_of(history: DataFrame, spec: Scd2Spec, day: date) -> DataFrame:
    """Return each key's version as of ``day``, counting all matches in ``covering_versions``."""
    valid_versions = history.where(is_valid_on(spec, lit(day)))
    columns = [
        *spec.keys,
        spec.surrogate,
        *spec.attributes,
        spec.valid_from,
        spec.valid_to,
    ]
    return latest_per_key(
        valid_versions.select(*columns),
        spec.keys,
        [spec.surrogate],
        covering_versions=count("*"),
    )


def attach_versions(
    facts: DataFrame,
    history: DataFrame,
    spec: Scd2Spec,
    keys: Sequence[str],
    day: str,
    values: Mapping[str, str],
) -> DataFrame:
    """Add to each fact the surrogate key of the version valid on its ``day``, or null.

    ``values`` maps additional version columns to their output names. Each key's distinct dates are
    joined to its distinct validity periods in monthly buckets, so the cost scales linearly with the
    time span of its history, regardless of how many facts and versions it has.
    """
    period_cols = [*keys, spec.valid_from, spec.valid_to]
    periods = latest_per_key(
        history.where(is_valid_on(spec, col(spec.valid_from))).select(
            *period_cols,
            spec.surrogate,
            *(col(old).alias(new) for old, new in values.items()),
        ),
        period_cols,
        [spec.surrogate],
    )
    dates = materialize(
        facts.where(all_not_null(day)).select(*keys, day).distinct(), "fact-dates"
    )
    date_bounds = dates.groupBy(*keys).agg(
        F.min(day).alias("_first"), F.max(day).alias("_last")
    )
    periods_by_month = (
        lookup_join(periods, date_bounds, keys)
        .withColumn("_from", greatest(spec.valid_from, "_first"))
        .withColumn("_through", least(date_sub(spec.valid_to, 1), "_last"))
        .where("_from <= _through")
        .withColumn("_month", explode(sequence(_month("_from"), _month("_through"))))
    )
    matched_versions = (
        dates.withColumn("_month", _month(day))
        .join(periods_by_month, [*keys, "_month"])
        .where(is_valid_on(spec, col(day)))
        .groupBy(*keys, day)
        .agg(
            F.max(spec.surrogate).alias(spec.surrogate),
            *(max_by(name, spec.surrogate).alias(name) for name in values.values()),
        )
    )
    return lookup_join(facts, matched_versions, [*keys, day], "left")


def effective_days_by_month(
    history: DataFrame, spec: Scd2Spec, value_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return ``value_col``, effective ``days`` and a ``day_bits`` mask per key, month and version.

    Bit *n* represents day *n* + 1 of the month, which avoids a row per day. A month has at most 496
    distinct periods, so the window that resolves overlaps stays small for any key.
    """
    periods = (
        history.where(all_not_null(spec.valid_from))
        .select(
            *spec.keys,
            spec.surrogate,
            value_col,
            greatest(spec.valid_from, lit(start_date)).alias("_from"),
            least(date_sub(spec.valid_to, 1), lit(end_date)).alias("_through"),
        )
        .where("_from <= _through")
    )
    months = expr(
        "explode(sequence(trunc(_from, 'month'), _through, INTERVAL 1 MONTH))"
    )
    coverage_mask = expr("""shiftleft(1L, day(least(_through, last_day(month_start))))
           - shiftleft(1L, day(greatest(_from, month_start)) - 1)""")
    newer_versions_window = (
        Window.partitionBy(*spec.keys, "month_start")
        .orderBy(desc(spec.surrogate))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_mask = zeroifnull(bit_or("_covered").over(newer_versions_window))
    return (
        periods.withColumn("month_start", months)
        .groupBy(*spec.keys, "month_start", coverage_mask.alias("_covered"))
        .agg(
            F.max(spec.surrogate).alias(spec.surrogate),
            max_by(value_col, spec.surrogate).alias(value_col),
        )
        .withColumn(
            "day_bits", col("_covered").bitwiseAND(bitwise_not(superseded_mask))
        )
        .where("day_bits != 0")
        .select(*spec.keys, "month_start", value_col, "day_bits")
        .withColumn("days", bit_count("day_bits"))
    )


def _month(day: str) -> Column:
    return year(day) * 12 + month(day)
