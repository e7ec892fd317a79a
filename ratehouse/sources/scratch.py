"""Materialize and cache intermediate results in a way that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratehouse.session import SMALL_PARTITION_CONF, default_settings
from ratehouse.sources.files import remove, remove_at_exit

# Let AQE coalesce cached partitions, but keep enough of them to use every core.
_CACHE_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **SMALL_PARTITION_CONF,
}

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, grouped by application ID to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/ratehouse-{app_id}/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, or a new scratch path if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back.

    This truncates the lineage and gives Spark accurate size statistics for join planning. The files
    are kept until the enclosing ``scratch_scope`` or the application exits.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.mode("errorifexists").parquet(path)
    remove_at_exit(rows.sparkSession, path)
    _materialized_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything the current thread materialized inside the block."""
    paths = []
    token = _materialized_paths.set(paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in paths:
            remove(spark, path)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediates it materialized."""
    with scratch_scope(spark):
        result_df = materialize(build_df(), label)
        path = _materialized_paths.get().pop()
    _materialized_paths.get([]).append(path)
    return result_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _CACHE_COALESCE_CONF):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
