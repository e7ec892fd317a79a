"""Read and write plain Parquet datasets that any tool can consume."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratehouse.functions.columns import Schema, as_struct_type, quoted
from ratehouse.session import SMALL_PARTITION_CONF, default_settings
from ratehouse.sources import files

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker file holding the ID of the application that published a dataset. Readers ignore it.
_PUBLISHER_MARKER = "_PUBLISHED_BY"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    null_struct = lit(None).cast(as_struct_type(schema)).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def read_dataset(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a folder, recovering partition columns from the names of its subfolders.

    With a schema, a dataset that holds nothing yet is empty, and a column that older files lack is
    null. Without one, the schemas of all files are merged.
    """
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(path)
    if not files.exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_date_partitions(
    path: str, df: DataFrame, partition_by: Sequence[str], date_col: str
) -> DataFrame:
    """Read the partitions for the dates in ``df``, without listing files for any other date.

    ``date_col`` is a partition column of dates or day numbers, so its cardinality is low enough to
    collect to the driver.
    """
    spark = df.sparkSession
    date_rows = df.select(col(date_col).cast("string")).distinct().collect()
    dates = ",".join(value or _NULL_PARTITION for (value,) in date_rows)
    pattern = (
        f"{path}/{'*=*/' * list(partition_by).index(date_col)}{date_col}={{{dates}}}"
    )
    if not files.matches(spark, pattern):
        return empty_frame(spark, df.schema.toNullable())
    return spark.read.schema(df.schema).option("basePath", path).parquet(pattern)


def publish(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True
) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df`` and read it back.

    Data is written to a staging directory and swapped in when complete, so ``df`` may be derived
    from the old dataset, and a failed write leaves that dataset intact. The old dataset is moved to
    ``_retired`` in the same parent directory, and deleted only if this application wrote it. Data
    not written by ``publish`` is never overwritten.
    """
    spark = df.sparkSession
    app_id = df.sparkSession.sparkContext.applicationId.encode()
    is_published = files.exists(spark, f"{path}/{_PUBLISHER_MARKER}")
    has_data = files.matches(spark, f"{path}/*") or not files.is_folder(spark, path)
    if files.exists(spark, path) and has_data and not is_published:
        raise FileExistsError(f"{path} holds data that was not published there")

    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    dir_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_path = f"{parent}/_drafts/{dir_name}"
    backup_path = f"{parent}/_retired/{dir_name}"
    if partition_by:
        write_partitions(df, staging_path, partition_by, "error", gather)
    else:
        df.write.parquet(staging_path)
    files.write_bytes(spark, f"{staging_path}/{_PUBLISHER_MARKER}", app_id)

    if files.exists(spark, path):
        files.move(spark, path, backup_path)
    files.move(spark, staging_path, path)
    if (
        is_published
        and files.read_bytes(spark, f"{backup_path}/{_PUBLISHER_MARKER}") == app_id
    ):
        files.remove(spark, backup_path)
    return read_dataset(spark, path, df.schema).select(*map(quoted, df.columns))


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    write_partitions(df, path, partition_by, "overwrite", gather)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    gather: bool = True,
) -> None:
    """Write partitioned Parquet, with one subdirectory per partition value.

    With ``gather``, a rebalance shuffle coalesces each small partition into one file and splits
    large ones across tasks. Disable it when there are few enough partitions for every task to
    write to all of them.
    """
    if not partition_by:
        raise ValueError("name at least one partition column")
    if gather:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    with default_settings(df.sparkSession, SMALL_PARTITION_CONF):
        writer.partitionBy(*partition_by).parquet(path)
