"""Provision warehouse tables before the first load and describe their contents."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.types import StructType

from ratehouse.functions.columns import alias_columns
from ratehouse.layers.warehouse import CURRENT_RATES, RATE_HISTORY
from ratehouse.schemas import STAGING, TEXT_LIMITS
from ratehouse.sources.lake import empty_frame
from ratehouse.sources.versioned import VersionedTable

# Each table's relative path, as expected by the loads, and the SCD spec that defines its schema.
TABLES = {
    "staging": ("staging", None),
    "scd1": ("rates_scd1/table", CURRENT_RATES),
    "scd2_blue": ("rates_scd2/table", RATE_HISTORY),
    "scd2_oficial": ("rates_scd2_oficial/table", RATE_HISTORY),
}


def ensure(
    spark: SparkSession, root: str, name: str, seed_path: str | None = None
) -> VersionedTable:
    """Get or create a warehouse table. A new table is empty unless ``seed_path`` is given.

    An existing table's rows and files are not modified. The primary key and text length limits
    are stored in the table's ``notes`` metadata.
    """
    relative_path, spec = TABLES[name]
    schema = StructType.fromDDL(STAGING)
    schema = spec.table_schema(schema) if spec else schema
    table = VersionedTable(spark, f"{root}/{relative_path}")
    metadata = {"primary_key": schema.names[:1], "text_limits": TEXT_LIMITS}
    if table.version:
        return (
            table if metadata.keys() <= table.notes.keys() else table.note(**metadata)
        )
    if seed_path:
        return table.adopt(seed_path, seeded=True, **metadata)
    return table.replace(empty_frame(spark, schema), **metadata)


def describe(tables: Mapping[str, VersionedTable]) -> DataFrame:
    """Return one row per table column with its definition, table row count and null count."""
    return reduce(
        DataFrame.unionByName, (_columns(name, table) for name, table in tables.items())
    )


def _columns(name: str, table: VersionedTable) -> DataFrame:
    df, metadata = table.read(), table.notes
    profiles = [
        {
            "table_name": lit(name),
            "column_name": lit(column),
            "column_no": lit(position),
            "data_type": lit(data_type),
            "primary_key": lit(column in metadata["primary_key"]),
            "max_length": lit(metadata["text_limits"].get(column)).cast("int"),
            "table_rows": count("*"),
            "null_values": count_if(isnull(column)),
        }
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    profile_array = array(*(struct(*alias_columns(profile)) for profile in profiles))
    return df.agg(profile_array.alias("columns")).select(inline("columns"))
