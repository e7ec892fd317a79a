"""Type 1 slowly changing dimensions (SCD1): one row per key, overwritten by the latest load."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from ratehouse.operators.cleaning import add_load_timestamp
from ratehouse.operators.selection import latest_per_key


@dataclass(frozen=True)
class Scd1Spec:
    """Specification of an SCD1 table, which holds the staging columns plus a load timestamp.

    A staged row overwrites the entire target row, even with nulls, and updates the load timestamp
    even if nothing else changed. Staged keys must be non-null and unique within a load; see
    ``Constraints``.
    """

    keys: tuple[str, ...]
    loaded_at: str = "fecha_actualizacion_dwh"

    def table_schema(self, staging_schema: StructType) -> StructType:
        """Return the target schema: the staging schema plus the load timestamp column."""
        return StructType(
            [*staging_schema, StructField(self.loaded_at, TimestampNTZType())]
        )

    def merge(
        self, target: DataFrame, staging_df: DataFrame, load_at: datetime
    ) -> DataFrame:
        """Return ``target`` with one staged load upserted."""
        return self._upsert(
            target, add_load_timestamp(staging_df, self.loaded_at, load_at)
        )

    def replay(self, target: DataFrame, loads: DataFrame) -> DataFrame:
        """Upsert multiple loads, identified by ``load_at``, in a single pass over ``target``."""
        latest_df = latest_per_key(loads, self.keys, ["load_at"])
        return self._upsert(
            target, latest_df.withColumnRenamed("load_at", self.loaded_at)
        )

    def _upsert(self, target: DataFrame, source: DataFrame) -> DataFrame:
        unmatched_df = target.join(source, list(self.keys), "left_anti")
        return unmatched_df.unionByName(source).select(*target.columns)
