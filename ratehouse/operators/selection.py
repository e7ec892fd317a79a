"""Time-based row selection. No operator here processes an entire group in a single task."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from ratehouse.functions.columns import alias_columns, quoted
from ratehouse.functions.times import wall_clock
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.ordered import OrderedGroups, max_before


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus aggregates over the key's rows.

    Nulls sort first, so non-null values take precedence. Select only the columns you need
    beforehand: Spark cannot prune columns inside the aggregate.
    """
    values = [quoted(name) for name in rows.columns if name not in keys]
    # Spark uses sort aggregation for structs; a leading hash avoids most string comparisons.
    return (
        rows.groupBy(xxhash64(*keys), *keys)
        .agg(
            max_by(struct(*values), struct(*order)).alias("_latest"),
            *alias_columns(aggs)
        )
        .select(*keys, "_latest.*", *aggs)
        .select(*map(quoted, rows.columns), *aggs)
    )


def tail_n(
    rows: DataFrame, n: int, order: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``n`` rows, overall or per group. Each task emits only its own last ``n``."""
    desc_order = [desc(name) for name in order]
    if not per:
        return rows.orderBy(*desc_order).limit(n).orderBy(*order)
    row_num = row_number().over(Window.partitionBy(*per).orderBy(*desc_order))
    return (
        rows.withColumn("_from_end", row_num)
        .where(col("_from_end") <= n)
        .drop("_from_end")
    )


def filter_increasing_times(groups: OrderedGroups, time: str) -> OrderedGroups:
    """Keep rows whose ``time`` is later than that of every preceding row in their group."""
    is_newer = isnull("_reached") | (col(time) > col("_reached"))
    return groups.add(_reached=max_before(time)).where(is_newer).drop("_reached")


def newer_than(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Keep rows with a new key, or a ``time`` after the key's high-water mark in ``stored``."""
    watermarks = stored.groupBy(*keys).agg(F.max(time).alias("_mark"))
    is_newer = isnull("_mark") | (col(time) > col("_mark"))
    return lookup_join(rows, watermarks, keys, "left").where(is_newer).drop("_mark")


def split_at(rows: DataFrame, time: str, *cutoffs: date) -> list[DataFrame]:
    """Split rows into time ranges at ascending cutoffs. Each cutoff belongs to the later range."""
    bounds = [
        lit(True),
        *(col(time) >= wall_clock(cutoff) for cutoff in cutoffs),
        lit(False),
    ]
    return [rows.where(start & ~end) for start, end in pairwise(bounds)]
