"""Jobs that read tables as file streams, process all available data and return the output.

Rerunning a job with the same ``out`` processes only the files that arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import (
    PRICES,
    QUOTES,
    REQUESTS,
    RESPONSES,
    SERIES_KEYS,
    UPDATED_AT,
)
from ratehouse.sources.http import Transport, play_back, with_recorded_responses
from ratehouse.sources.lake import read_table, table_path
from ratehouse.sources.scratch import output_folder
from ratehouse.streaming.base import target_batch_bytes, read_file_stream
from ratehouse.streaming.ingest import (
    BronzeIngest,
    OverdueRequests,
    Poller,
    recurring_requests,
    union_request_events,
)
from ratehouse.streaming.quotes import (
    CurrentRates,
    DistinctUpdates,
    HourlyCandles,
    JumpAlerts,
    PriceHistory,
)

_SCHEMAS = {
    "api_requests": REQUESTS,
    "api_responses": RESPONSES,
    "bronze_quotes": QUOTES,
}


def poll_live_endpoints(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    transport: Transport = play_back,
    every: str | None = None,
    seconds: float | None = None,
    base_url: str = "",
    endpoints: tuple[str, ...] = (),
) -> DataFrame:
    """Send the requests queued since the last call, and land the raw responses by run date.

    If ``every`` is set (e.g. ``"1 hour"``), poll at that interval for ``seconds`` or indefinitely.
    If ``endpoints`` is set (``feed=path`` entries relative to ``base_url``), poll those instead of
    reading the queue. Responses are replayed from the log; pass ``http_get`` to use the network.
    """
    if endpoints:
        paths = dict(endpoint.split("=", 1) for endpoint in endpoints)
        requests = recurring_requests(spark, base_url, paths)
    else:
        requests = _read_input_stream(spark, data_dir, "api_requests")
    if transport is play_back:
        requests = with_recorded_responses(
            requests, read_table(spark, data_dir, "api_responses")
        )
    poller = Poller(spark, output_folder(spark, out, "polling"), transport)
    responses = (
        poller.follow(requests, every, seconds) if every else poller.drain(requests)
    ).read()
    return responses.select(
        "run_date",
        "run_at",
        "request_id",
        "feed",
        "url",
        "http_status",
        "error_text",
        "payload",
    )


def stream_ingest_bronze(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode incoming responses into bronze, writing each record exactly once."""
    job = BronzeIngest(spark, output_folder(spark, out, "streamed_lake"))
    bronze = job.drain(_read_input_stream(spark, data_dir, "api_responses")).read()
    return bronze.select(
        "response_id", "pos", "feed", *SERIES_KEYS, *PRICES, UPDATED_AT, "fecha", "hora"
    )


def stream_overdue_requests(
    spark: SparkSession, data_dir: str, out: str | None = None, ended: bool = False
) -> DataFrame:
    """Return the requests that so far have no successful response within the ten-minute deadline.

    They stay pending under ``out``, so an on-time response that is ingested late still clears its
    request. Set ``ended`` once no more input can arrive to finalize the result.
    """
    requests = _read_input_stream(spark, data_dir, "api_requests")
    responses = _read_input_stream(spark, data_dir, "api_responses")
    job = OverdueRequests(spark, output_folder(spark, out, "overdue"))
    job.drain(union_request_events(requests, responses))
    return job.finish().read() if ended else job.read().unionByName(job.read_waiting())


def stream_distinct_updates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate quote updates across polls and feeds."""
    job = DistinctUpdates(spark, output_folder(spark, out, "distinct_updates"))
    return job.drain(_read_input_stream(spark, data_dir, "bronze_quotes")).read()


def stream_hourly_candles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain hourly OHLC candles per series, updating them when late quotes arrive."""
    job = HourlyCandles(spark, output_folder(spark, out, "hourly_candles"))
    return job.drain(_read_input_stream(spark, data_dir, "bronze_quotes")).read()


def stream_scd1_current_rates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain an SCD1 table of current rates; late quotes never overwrite newer ones."""
    job = CurrentRates(spark, output_folder(spark, out, "current_rates"))
    return job.drain(_read_input_stream(spark, data_dir, "bronze_quotes")).read()


def stream_scd2_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain an SCD2 price history, treating each polling run as one load."""
    job = PriceHistory(spark, output_folder(spark, out, "rate_history"))
    return job.drain(
        _read_input_stream(spark, data_dir, "bronze_quotes", in_order=True)
    ).read()


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, factor: float = 1.05
) -> DataFrame:
    """Emit an alert when a series' sell price jumps relative to its last known value."""
    job = JumpAlerts(spark, output_folder(spark, out, "jump_alerts"), factor)
    return job.drain(
        _read_input_stream(spark, data_dir, "bronze_quotes", in_order=True)
    ).read()


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str, in_order: bool = False
) -> DataFrame:
    """Stream a table's files. Their order is undefined, so ``in_order`` reads them in one batch."""
    max_bytes = None if in_order else target_batch_bytes(spark)
    return read_file_stream(
        spark, table_path(data_dir, name), _SCHEMAS[name], max_bytes
    )
