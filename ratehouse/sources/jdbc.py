"""Atomic loads into relational database tables over JDBC.

Spark commits each task separately, so a failed load would leave a partial batch and a retried task
would write duplicates. Instead, executors write to a staging table in parallel, and a single
database transaction then inserts its distinct rows into the target table.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import DoubleType, StringType, StructField

from ratehouse.functions.columns import Schema, as_struct_type
from ratehouse.operators.cleaning import conform_to_schema
from ratehouse.operators.constraints import Constraints
from ratehouse.sources.scratch import is_local

# Config prefix for the database: ``url``, ``schema`` and connection properties such as ``user``.
SETTINGS_PREFIX = "spark.ratehouse.jdbc."

# Maps non-string Spark types to standard SQL types.
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_DEFAULT_TEXT_LIMIT = 4000


@dataclass(frozen=True)
class Database:
    """JDBC connection config. The repr omits ``properties`` (credentials and TLS options)."""

    url: str = field(repr=False)
    schema: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    batch_size: int = 5000

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Build the config from ``spark.ratehouse.jdbc.*``, defaulting to an embedded database."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return cls.embedded(spark)
        connections = int(settings.pop("connections", cls.connections))
        return cls(
            settings.pop("url"), settings.pop("schema", None), settings, connections
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Configure a new schema in an in-memory Derby database, visible only to this process."""
        if not is_local(spark):
            raise ValueError(
                f"executors cannot share this process; set {SETTINGS_PREFIX}url"
            )
        jvm_props = spark._jvm.System.getProperties()
        jvm_props.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:ratehouse;create=true", f"s_{uuid.uuid4().hex}")

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, which sizes text in UTF-16 units and rejects NaN and infinity."""
        return self.url.startswith("jdbc:derby:")


class DatabaseTable:
    """A database table with a primary key, created on initialization if it does not exist.

    Each batch is validated against the constraints in Spark before it is written. Callers that
    have already validated it can pass ``validate=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: Schema,
        constraints: Constraints,
    ):
        self._spark = spark
        self._database = database
        self._name = name
        self._schema = as_struct_type(schema)
        self.constraints = constraints
        # Derby doubles must be finite, so NaN and infinity are stored in a companion string column.
        self._companions = {
            column.name: f"{column.name}_not_finite"
            for column in self._schema
            if database.is_derby and isinstance(column.dataType, DoubleType)
        }
        companions = [
            StructField(name, StringType()) for name in self._companions.values()
        ]
        self._columns = {
            _quote_identifier(column.name): self._sql_type(column)
            for column in [*self._schema, *companions]
        }
        if not self._exists(name):
            columns = ", ".join(
                f"{name} {sql_type}" for name, sql_type in self._columns.items()
            )
            key = ", ".join(map(_quote_identifier, constraints.key))
            self._execute(
                f"CREATE TABLE {self._full(name)} ({columns}, PRIMARY KEY ({key}))"
            )

    def append(self, df: DataFrame, validate: bool = True) -> None:
        """Append rows, matching columns by name. A primary key conflict rolls back the batch."""
        self._load(df, validate)

    def reload(self, df: DataFrame, validate: bool = True) -> None:
        """Overwrite all rows, keeping the table definition. A failure leaves the table as is."""
        self._load(df, validate, f"DELETE FROM {self._full(self._name)}")

    def read(self) -> DataFrame:
        """Read the table, in parallel key ranges if the first key column is an integer."""
        df = self._spark.read.jdbc(
            self._database.url,
            self._full(self._name),
            predicates=self._key_ranges(),
            properties={
                "fetchsize": str(self._database.batch_size),
                "preferTimestampNTZ": "true",
                **self._database.properties,
            },
        )
        restored_columns = {
            name: coalesce(name, col(companion).cast("double"))
            for name, companion in self._companions.items()
        }
        return conform_to_schema(df.withColumns(restored_columns), self._schema)

    def _key_ranges(self) -> list[str] | None:
        """Return one range predicate per connection, each able to use the primary key index."""
        name = self.constraints.key[0]
        num_ranges = self._database.connections
        if num_ranges < 2 or self._schema[name].dataType.simpleString() not in (
            "int",
            "bigint",
        ):
            return None
        key = _quote_identifier(name)
        with self._transaction() as connection:
            query = f"SELECT MIN({key}), MAX({key}) FROM {self._full(self._name)}"
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            min_key = result_set.getLong(1)
            max_key = result_set.getLong(2)
        bounds = [
            min_key + (max_key - min_key) * i // num_ranges
            for i in range(1, num_ranges)
        ]
        inner_ranges = [
            f"{key} > {start} AND {key} <= {end}" for start, end in pairwise(bounds)
        ]
        return [f"{key} <= {bounds[0]}", *inner_ranges, f"{key} > {bounds[-1]}"]

    def _load(self, df: DataFrame, validate: bool, *pre_statements: str) -> None:
        df = conform_to_schema(df, self._schema)
        if validate:
            self.constraints.enforce(df)
        for name, companion in self._companions.items():
            value = col(name)
            is_finite = F.abs(value) < float("inf")
            df = df.withColumns(
                {
                    name: when(is_finite, value),
                    companion: when(~is_finite, value.cast("string")),
                }
            )

        staging_table = f"incoming_{uuid.uuid4().hex}"
        # Casting to the column's declared length would truncate long strings instead of failing.
        select_list = ", ".join(
            (
                f"CAST({name} AS VARCHAR(32000))"
                if sql_type.startswith("VARCHAR")
                else name
            )
            for name, sql_type in self._columns.items()
        )
        options = {
            "numPartitions": str(self._database.connections),
            "batchsize": str(self._database.batch_size),
            **self._database.properties,
        }
        try:
            df.write.jdbc(
                self._database.url, self._full(staging_table), properties=options
            )
            self._execute(
                *pre_statements,
                f"INSERT INTO {self._full(self._name)} ({', '.join(self._columns)}) "
                f"SELECT DISTINCT {select_list} FROM {self._full(staging_table)}",
            )
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {self._full(staging_table)}")

    def _sql_type(self, column: StructField) -> str:
        if not isinstance(column.dataType, StringType):
            return _SQL_TYPES[column.dataType.simpleString()]
        max_length = self.constraints.text_limits.get(column.name, _DEFAULT_TEXT_LIMIT)
        return f"VARCHAR({max_length * 2 if self._database.is_derby else max_length})"

    def _full(self, name: str) -> str:
        return ".".join(
            _quote_identifier(part) for part in (self._database.schema, name) if part
        )

    def _exists(self, name: str) -> bool:
        with self._transaction() as connection:
            schema = self._database.schema or connection.getSchema()
            tables = connection.getMetaData().getTables(None, schema, name, None)
            # getTables treats an underscore as a wildcard, so check for an exact match.
            while tables.next():
                candidate = tables.getString("TABLE_SCHEM"), tables.getString(
                    "TABLE_NAME"
                )
                if candidate == (schema, name):
                    return True
            return False

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._database.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
