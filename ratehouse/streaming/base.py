"""Shared components for streaming jobs: file sources, triggers and exactly-once commits."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratehouse.session import default_settings, get_shuffle_partitions
from ratehouse.sources.files import is_folder
from ratehouse.sources.scratch import scratch_scope
from ratehouse.sources.versioned import VersionedTable

# No job drops late data, so state is unbounded. RocksDB keeps it on disk instead of on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BYTES_PER_TASK = 64 * 1024 * 1024

# Config key for the approximate number of rows per commit in jobs that require ordered input.
ROWS_PER_COMMIT = "spark.ratehouse.rowsPerCommit"
_ROWS_PER_TASK = 2_000_000


def target_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size in bytes that uses full parallelism while keeping tasks short."""
    return get_shuffle_partitions(spark) * _BYTES_PER_TASK


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None = None
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream.

    ``max_bytes`` splits a backlog into micro-batches, oldest files first. Omit it for jobs that
    require ordered input, unless the files were written in that order.
    """
    # By default, Spark would skip a new file whose modification time is over a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source requires a plain path to be a directory, but a glob can match a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and output under ``root`` and resumes on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with default_settings(self.spark, _STATE_STORE_CONF):
            return writer.trigger(**trigger).start()

    def drain(self, stream: DataFrame) -> Self:
        """Process all available data and block until the query terminates."""
        self.start(stream).awaitTermination()
        return self

    def follow(
        self, stream: DataFrame, interval: str, timeout: float | None = None
    ) -> Self:
        """Trigger every ``interval``, indefinitely or for ``timeout`` seconds after the first batch."""
        query = self.start(stream, interval)
        try:
            while not query.lastProgress and not query.awaitTermination(0.2):
                pass
            query.awaitTermination(timeout)
        finally:
            query.stop()
        return self

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class TableJob(StreamJob):
    """A job that streams into a versioned table, committing each batch ID to skip replays."""

    schema: str

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = VersionedTable(spark, f"{root}/table").create(self.schema)

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table in one commit, recording ``batch_id`` in its notes."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._prepare(stream).writeStream.foreachBatch(self._apply)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.notes.get("batch_id", -1):
            with scratch_scope(self.spark):
                self._commit(batch, batch_id)


class OrderedJob(TableJob):
    """A job that must process rows in ascending order of the ``ordered_by`` column.

    Pending files have no guaranteed order, so they are read as one micro-batch. A large batch is
    committed in ascending ranges and, after a failure, resumes from the first uncommitted range.
    """

    ordered_by: str

    @abstractmethod
    def _merge(self, df: DataFrame, **notes) -> None:
        """Merge the next ordered range of rows into the table, in one commit with ``notes``."""

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        def is_after(bound: str) -> Column:
            return col(self.ordered_by) > lit(bound).cast(
                batch.schema[self.ordered_by].dataType
            )

        partial_batch_id, committed_bound = self.table.notes.get(
            "reached", (None, None)
        )
        if partial_batch_id == batch_id:
            batch = batch.where(is_after(committed_bound))
        for bound in self._bounds(batch):
            with scratch_scope(self.spark):
                self._merge(batch.where(~is_after(bound)), reached=(batch_id, bound))
            batch = batch.where(is_after(bound))
        self._merge(batch, batch_id=batch_id)

    def _bounds(self, batch: DataFrame) -> list[str]:
        """Return the inclusive upper bound of every range except the last."""
        default = get_shuffle_partitions(self.spark) * _ROWS_PER_TASK
        num_ranges = -(
            -batch.count() // int(self.spark.conf.get(ROWS_PER_COMMIT, str(default)))
        )
        if num_ranges < 2:
            return []
        bounds = percentile_approx(
            self.ordered_by, [i / num_ranges for i in range(1, num_ranges)]
        )
        return batch.agg(array_distinct(bounds).cast("array<string>")).first()[0]
