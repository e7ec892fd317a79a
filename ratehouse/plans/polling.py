"""Jobs that poll the API, monitor its health and parse response payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, isnotnull, isnull, when

from ratehouse.analytics import payloads, polling
from ratehouse.functions import times
from ratehouse.operators import records
from ratehouse.operators.flatten import (
    declared_fields,
    fields_for,
    flatten_records,
    member_types,
)
from ratehouse.schemas import RECORD, UPDATED_AT
from ratehouse.sources.http import Transport, fetch, play_back, with_recorded_responses
from ratehouse.sources.lake import publish, read_table
from ratehouse.sources.scratch import output_folder

_NESTED_RECORD = """
    casa string, moneda string, venta double, etiquetas array<string>,
    fuente struct<zona string, cupo struct<minimo double, maximo double>>
"""


def rest_fetch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    transport: Transport = play_back,
) -> DataFrame:
    """Send every request and write the responses, including failures.

    Replays the response log by default. Pass ``http_get`` as the transport to send live requests.
    """
    requests = read_table(spark, data_dir, "api_requests")
    if transport is play_back:
        requests = with_recorded_responses(
            requests, read_table(spark, data_dir, "api_responses")
        )
    responses = publish(
        fetch(requests, transport), output_folder(spark, out, "responses")
    )
    return responses.select(
        "request_id", "feed", "url", "http_status", "error_text", "payload"
    )


def fetch_failures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write responses partitioned by outcome and return the rejected ones with their reasons."""
    responses = records.deduplicate_responses(
        read_table(spark, data_dir, "api_responses")
    )
    outcome = when(isnull("reason"), "usable").otherwise("rejected")
    classified = (
        records.decode(responses).drop("records").withColumn("outcome", outcome)
    )
    path = output_folder(spark, out, "sifted_responses")
    rejected = publish(classified, path, ["outcome"], gather=False).where(
        "outcome = 'rejected'"
    )
    return rejected.select(
        "response_id", "request_id", "feed", "attempt", "http_status", "reason"
    )


def refetch_backlog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the requests that still lack a valid response so they can be retried."""
    backlog = polling.backlog(*_read_api_logs(spark, data_dir))
    return publish(backlog, output_folder(spark, out, "backlog")).select(
        "request_id",
        "feed",
        "run_at",
        "base_url",
        "endpoint",
        "attempts",
        "last_status",
        "last_received_at",
    )


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report availability, retries and latency per host, feed and day."""
    return polling.compute_daily_health(*_read_api_logs(spark, data_dir))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's outages (consecutive failed runs) and their recovery times."""
    return polling.find_outages(*_read_api_logs(spark, data_dir))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid JSON object or array into rows with all declared and inferred fields."""
    raw_records = _read_json_records(spark, data_dir)
    known_fields = declared_fields(RECORD)
    fields = fields_for(
        member_types(raw_records), known_fields, reserved=raw_records.columns
    )
    extra_fields = [field for field in fields if field not in known_fields]
    return flatten_records(raw_records, known_fields + extra_fields).drop("record")


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's nested source struct into columns, keeping its tags as an array."""
    flattened = flatten_records(
        _read_json_records(spark, data_dir), declared_fields(_NESTED_RECORD)
    )
    valid_tags = when(forall("etiquetas", isnotnull), col("etiquetas"))
    flattened = flattened.withColumn("etiquetas", valid_tags).drop("record")
    return flattened.toDF(*(name.replace(".", "_") for name in flattened.columns))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's fields and JSON types over time to detect schema drift."""
    return payloads.profile_payload_fields(read_table(spark, data_dir, "api_responses"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid update time string with its parsed wall-clock timestamp."""
    raw_times = payloads.extract_update_times(
        read_table(spark, data_dir, "api_responses")
    ).drop("written_at")
    return raw_times.withColumn(UPDATED_AT, times.parse_timestamp("fechaActualizacion"))


def update_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert update times to UTC and flag those whose date changes."""
    return payloads.extract_utc_update_times(
        read_table(spark, data_dir, "api_responses")
    )


def _read_api_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_requests"), read_table(
        spark, data_dir, "api_responses"
    )


def _read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.json_records(
        read_table(spark, data_dir, "api_responses"), "response_id"
    )
