"""Helpers for naming and combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Schema = StructType | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through."""
    return col(value) if isinstance(value, str) else value


def as_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a ``StructType``, passing an existing ``StructType`` through."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def pushdown_barrier(value: Column) -> Column:
    """Wrap a ``withColumn`` expression in a generator to block predicate pushdown.

    The value is unchanged. Spark pushes a filter below a projection by inlining the projected
    expressions, which re-evaluates an expensive one, such as parsing, for every reference.
    """
    return explode(array(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def row_fingerprint(*names: str) -> Column:
    """Hash the columns to a decimal wide enough to sum into an order-independent checksum."""
    columns = [col(quoted(name)) for name in names]
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")


def first_matching_label(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    matches = [when(condition, label) for label, condition in rules.items()]
    return coalesce(*matches, lit(None).cast("string"))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching conditions as an array."""
    matches = [when(condition, label) for label, condition in rules.items()]
    return array_except(array(*matches), array(lit(None).cast("string")))
