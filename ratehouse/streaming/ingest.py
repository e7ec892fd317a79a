"""Streaming ingestion jobs: HTTP polling, response decoding and overdue request detection."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    timestamp_add,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from ratehouse.functions.columns import all_not_null
from ratehouse.functions.times import EPOCH, wall_clock
from ratehouse.layers.bronze import Bronze
from ratehouse.layers.quarantine import INVALID_TIME_RULES
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.records import is_successful_response
from ratehouse.sources.http import (
    FETCHED,
    Transport,
    fetch,
    http_get,
    build_run_requests,
)
from ratehouse.sources.lake import read_dataset
from ratehouse.streaming.base import StreamJob, TableJob


def recurring_requests(
    spark: SparkSession, base_url: str, endpoints: Mapping[str, str]
) -> DataFrame:
    """Return a stream that emits one run of requests to the feed endpoints on each trigger."""
    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    now = unix_micros(current_timestamp())
    runs_df = ticks_df.select(
        timestamp_add("MICROSECOND", now, wall_clock(EPOCH)).alias("run_at")
    )
    return build_run_requests(runs_df, base_url, endpoints)


class Poller(StreamJob):
    """Sends queued or recurring requests and writes the raw responses, partitioned by run date.

    An interrupted batch resends its requests, but its responses are committed exactly once.
    """

    _SCHEMA = f"{FETCHED}, run_date date"

    def __init__(
        self, spark: SparkSession, root: str, transport: Transport = http_get, **options
    ):
        """``options`` (timeout and concurrency limits) are passed through to ``fetch``."""
        super().__init__(spark, root)
        self.path = f"{root}/responses"
        self._transport = transport
        self._options = options

    def read(self) -> DataFrame:
        return read_dataset(self.spark, self.path, self._SCHEMA)

    def read_stream(self) -> DataFrame:
        """Read the committed responses as a stream for ``BronzeIngest``. Start the poller first."""
        return self.spark.readStream.schema(self._SCHEMA).parquet(self.path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        responses_df = fetch(stream, self._transport, **self._options)
        output_df = responses_df.withColumn("run_date", to_date("run_at"))
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("run_date")
            .option("path", self.path)
        )


class BronzeIngest(TableJob):
    """Decodes incoming responses into bronze, dropping duplicates however late they arrive.

    The table tracks ingested response IDs, and each batch scans only those at or above its own
    minimum ID. Each batch is one idempotent bronze load, and its IDs are recorded only after the
    load completes.
    """

    schema = "response_id bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bronze = Bronze(spark, root, quarantine_if=INVALID_TIME_RULES)

    def read(self) -> DataFrame:
        return self.bronze.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("request_id", "attempt", "received_at", "elapsed_ms")

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        min_response_id = batch.agg(F.min("response_id")).scalar()
        ingested_ids_df = self.table.read().where(col("response_id") >= min_response_id)
        new_responses_df = lookup_join(
            batch, ingested_ids_df, ["response_id"], "left_anti"
        )
        self.bronze.ingest(new_responses_df, f"batch-{batch_id}")
        self.table.append(
            new_responses_df.select("response_id").distinct(), batch_id=batch_id
        )


def union_request_events(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Union requests and successful responses into one stream for ``OverdueRequests``."""
    successful_df = responses_df.where(is_successful_response()).select(
        "request_id", "received_at"
    )
    sent_df = requests_df.select("request_id", "feed", "base_url", "run_at")
    return sent_df.unionByName(successful_df, allowMissingColumns=True)


class OverdueRequests(TableJob):
    """Reports, once, each request with no successful response within ``timeout`` of its run.

    Pending requests, and responses that arrive before their request, are buffered in the table's
    open rows. A request is overdue only when an on-time response can no longer arrive: after
    ``finish``, or, if the logs are known to lag by at most ``max_lag``, once the watermark passes
    its deadline. A stream-stream join would drop late rows and miss the final requests.
    """

    schema = """
        request_id bigint, feed string, base_url string, run_at timestamp_ntz,
        deadline timestamp_ntz, received_at timestamp_ntz
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timeout: timedelta = timedelta(minutes=10),
        max_lag: timedelta | None = None,
    ):
        super().__init__(spark, root)
        self._allowed = timeout
        self._max_lag = max_lag

    def read(self) -> DataFrame:
        return self.table.read_sealed().drop("received_at")

    def read_waiting(self) -> DataFrame:
        """Read the pending requests, which become overdue unless an on-time response arrives."""
        return (
            self.table.read_open().where(all_not_null("deadline")).drop("received_at")
        )

    def finish(self) -> Self:
        """Signal the end of both streams, marking all pending requests as overdue."""
        self.table.revise(
            self.table.read_open().where(all_not_null("deadline")), seal=lit(True)
        )
        return self

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("deadline", col("run_at") + lit(self._allowed))

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        events_df = self.table.read_open().unionByName(batch)
        requests_df = events_df.where(all_not_null("deadline"))
        responses_df = lookup_join(
            events_df.where(all_not_null("received_at")).select(
                "request_id", "received_at"
            ),
            requests_df.select("request_id", "run_at", "deadline"),
            ["request_id"],
            "left",
        )
        on_time_df = responses_df.where(
            "received_at BETWEEN run_at AND deadline"
        ).select("request_id")
        unanswered_df = requests_df.join(
            on_time_df.distinct(), "request_id", "left_anti"
        )
        unmatched_df = responses_df.where("deadline IS NULL").distinct()

        is_overdue = lit(False)
        if watermark := self._complete_until(batch):
            is_overdue = col("deadline") < wall_clock(watermark)
            unmatched_df = unmatched_df.where(
                col("received_at") >= wall_clock(watermark)
            )
        pending_df = unanswered_df.unionByName(unmatched_df, allowMissingColumns=True)
        self.table.revise(pending_df, seal=is_overdue, batch_id=batch_id)

    def _complete_until(self, batch: DataFrame) -> datetime | None:
        """Return the watermark (the batch's max event time minus ``max_lag``), if known."""
        if self._max_lag is None:
            return None
        max_event_time = batch.agg(F.max(coalesce("received_at", "run_at"))).first()[0]
        return max_event_time and max_event_time - self._max_lag
