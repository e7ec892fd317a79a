"""Spark session creation, configuration and concurrent execution of actions."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# An object with duplicate keys is valid JSON, but Spark needs this setting to accept it.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A run repeats its query plans for every feed, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    ALLOW_DUPLICATE_KEYS: "true",
}
_CONCURRENT_ACTIONS = 4

# For steps that are expensive relative to their input size, such as parsing JSON or creating files.
SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8KB"}

# Target number of input rows per task within ``bounded_tasks``.
ROWS_PER_TASK = "spark.ratehouse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Number of active contexts that rely on a temporary setting, per session and config key.
_conf_ref_counts: Counter[tuple[str, str]] = Counter()
_conf_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ratehouse")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULTS | dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set explicitly.

    Contexts may overlap across threads; a setting is unset when the last one using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    acquired_keys = []
    with _conf_ref_counts_lock:
        for key, value in settings.items():
            if _conf_ref_counts[session_id, key] or spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _conf_ref_counts[session_id, key] += 1
                acquired_keys.append(key)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    del _conf_ref_counts[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        # Each action gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale the partition count with the input row count to limit rows per task.

    Spark splits scans by compressed size, so one Parquet split can contain millions of rows.
    A high-cardinality aggregation then holds nearly all of them in a single task's memory.
    """
    num_tasks = (
        rows // int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK))) + 1
    )
    scan_partitions = max(num_tasks, spark.sparkContext.defaultParallelism)
    shuffle_partitions = get_shuffle_partitions(spark)
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(scan_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_tasks, shuffle_partitions)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    }
    with default_settings(spark, partition_conf):
        yield
