"""Row-level cleaning transformations that require no shuffle."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, to_date

from ratehouse.functions.columns import Schema, as_struct_type, quoted
from ratehouse.functions.times import wall_clock


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, or raise ``MissingColumnsError`` listing all missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df.selectExpr(*map(quoted, columns))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN values in the given columns, leaving other columns unchanged."""
    return (
        df.fillna({quoted(name): value for name, value in values.items()})
        if values
        else df
    )


def add_date_hour(
    df: DataFrame, time_col: str, date_col: str = "fecha", hour_col: str = "hora"
) -> DataFrame:
    """Add date and hour columns derived from a timestamp column."""
    return df.withColumns({date_col: to_date(time_col), hour_col: hour(time_col)})


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of a schema by name and cast them to its types."""
    schema = as_struct_type(schema)
    df = project(df, schema.names)
    casts = {
        expected.name: col(quoted(expected.name)).cast(expected.dataType)
        for actual, expected in zip(df.schema, schema)
        if actual.dataType != expected.dataType
    }
    return df.withColumns(casts)


def add_load_timestamp(df: DataFrame, output_col: str, load_at: datetime) -> DataFrame:
    """Add the load timestamp as a literal, so it is deterministic across retries and reruns."""
    return df.withColumn(output_col, wall_clock(load_at))
