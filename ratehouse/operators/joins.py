"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ratehouse.functions.columns import alias_columns, all_not_null, quoted
from ratehouse.operators.ordered import OrderedGroups, last_non_null

_ROUTE_COLUMN = "_route"


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with possibly skewed join keys to a lookup table with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if the join shares no shuffle with an adjacent aggregate or window.
    Adding a hash of the keys to the join keys forces dedicated shuffles, so this always applies.
    """
    schema = df.schema
    key_casts = (
        f"try_cast({quoted(key)} AS {schema[key].dataType.simpleString()})"
        for key in keys
    )
    key_hash = expr(f"xxhash64({', '.join(key_casts)})")
    joined = df.withColumn(_ROUTE_COLUMN, key_hash).join(
        lookup.withColumn(_ROUTE_COLUMN, key_hash), [_ROUTE_COLUMN, *keys], how
    )
    lookup_cols = [
        name
        for name in joined.columns
        if name != _ROUTE_COLUMN and name not in schema.names
    ]
    return joined.selectExpr(*map(quoted, [*schema.names, *lookup_cols]))


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    at: tuple[str, str],
    since: tuple[str, str],
    values: dict[str, Column],
) -> DataFrame:
    """Add the latest non-null ``values`` from ``history`` at or before each row's timestamp.

    ``at`` and ``since`` name the (timestamp, ID) columns of ``df`` and ``history`` respectively.
    Timestamp ties in ``history`` resolve to the highest ID; the ID in ``df`` only helps distribute
    rows with equal timestamps. Both sides are unioned into one timeline per key and forward-filled,
    so the cost is a sort regardless of history length. Null keys and timestamps never match.
    """

    def build_sort_columns(side: int, time_col: str, id_col: str) -> list[Column]:
        return [
            col(time_col).alias("_time"),
            lit(side).alias("_side"),
            col(id_col).alias("_id"),
        ]

    valid_history = history.where(all_not_null(*keys, since[0]))
    valid_history = valid_history.select(
        *keys, *build_sort_columns(0, *since), *alias_columns(values)
    )
    timeline = df.select("*", *build_sort_columns(1, *at)).unionByName(
        valid_history, allowMissingColumns=True
    )
    return (
        OrderedGroups.of(timeline, keys, ["_time", "_side", "_id"])
        .add(**{name: last_non_null(name) for name in values})
        .rows.where("_side = 1")
        .select(*map(quoted, df.columns), *values)
    )
