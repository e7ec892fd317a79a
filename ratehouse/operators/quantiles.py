"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead counts each distinct value and uses cumulative counts to locate the requested ranks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from ratehouse.operators.ordered import OrderedGroups, group_sum, sum_before
from ratehouse.sources.scratch import materialize

Statistic = Callable[[Column], Column]


def order_statistics(
    df: DataFrame, keys: Sequence[str], value: str, **statistics: Statistic
) -> DataFrame:
    """Return one row per group with the named statistics of its non-null values.

    Supported statistics are ``median``, ``percentile(p)``, ``value_count``, ``F.min`` and ``F.max``.
    """
    counts = (
        df.where(isnotnull(value))
        .groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
    )
    return (
        OrderedGroups.of(materialize(counts, "value-counts"), keys, [value])
        .add(_below=sum_before("_copies"), _total=group_sum("_copies"))
        .rows.groupBy(*keys)
        .agg(
            *(
                statistic(col(value)).alias(name)
                for name, statistic in statistics.items()
            )
        )
    )


def median(value: Column) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    low = _value_at_rank(value, "(_total + 1) div 2")
    high = _value_at_rank(value, "_total div 2 + 1")
    return when(low == high, low).otherwise(low / 2 + high / 2)


def percentile(percent: int) -> Statistic:
    """Build a nearest-rank percentile: the smallest value >= at least ``percent``% of the values."""
    return lambda value: _value_at_rank(value, f"(_total * {percent:d} + 99) div 100")


def value_count(value: Column) -> Column:
    """Count the values, including duplicates."""
    return F.sum("_copies")


def _value_at_rank(value: Column, rank_expr: str) -> Column:
    return F.min(when(expr(f"_below + _copies >= {rank_expr}"), value))
