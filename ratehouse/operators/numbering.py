"""Gap-free row numbers and surrogate keys."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from ratehouse.operators.ordered import OrderedGroups, position
from ratehouse.sources.scratch import materialize


def add_sequence_id(
    df: DataFrame, output_col: str, order: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers in ``order``, globally or within each ``per`` group."""
    if not per:
        return add_surrogate_keys(df, output_col, order)
    return OrderedGroups.of(df, per, order).add(**{output_col: position()}).rows


def add_surrogate_keys(
    df: DataFrame, output_col: str, order: Sequence[str], after: Column | int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``after + 1``, like a database sequence.

    Rows are sorted in parallel and materialized with their partition ID and row number within the
    partition. Each key is that row number offset by the sizes of the preceding partitions, so keys
    are deterministic across task retries and reruns. Only the partition sizes are collected.
    """
    row_number = monotonically_increasing_id() % 2**33 + 1
    sorted_df = df.orderBy(*order).withColumns(
        {"_task": spark_partition_id(), output_col: row_number}
    )
    materialized = materialize(sorted_df, "sorted-rows")
    partition_offset = lit(0)
    if len(materialized.inputFiles()) > 1:
        sizes = Counter(dict(materialized.groupBy("_task").count().collect()))
        offsets = accumulate(
            (sizes[partition] for partition in range(max(sizes, default=0))), initial=0
        )
        partition_offset = get(
            expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_task"
        )
    return materialized.withColumn(
        output_col, col(output_col) + partition_offset + after
    ).drop("_task")


def max_key_subquery(df: DataFrame, key_col: str) -> Column:
    """Return a scalar subquery for the maximum key, or 0 if there are no keys."""
    return df.agg(zeroifnull(F.max(key_col))).scalar()
