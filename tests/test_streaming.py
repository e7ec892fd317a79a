"""Tests that streaming results are unaffected by input batching, restarts and redelivery."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct

from ratehouse.plans import streams, streams_sql
from ratehouse.schemas import QUOTES, REQUESTS, RESPONSES
from ratehouse.sources.http import HttpResponse
from ratehouse.streaming.base import ROWS_PER_COMMIT, read_file_stream
from ratehouse.streaming.ingest import (
    BronzeIngest,
    OverdueRequests,
    Poller,
    union_request_events,
)
from ratehouse.streaming.quotes import (
    CurrentRates,
    HourlyCandles,
    JumpAlerts,
    PriceHistory,
)
from tests import awkward
from tests.helpers import assert_matches_sql, data_files, settings

TABLES = awkward.tables(seed=2)


def write_input_file(input_dir: Path, table_name: str, rows: pa.Table) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows,
        table_dir / f"part-{len(data_files(table_dir))}.parquet",
        write_statistics=False,
    )


def split_round_robin(table_name: str) -> list[pa.Table]:
    table = TABLES[table_name]
    return [table.take(list(range(start, table.num_rows, 3))) for start in range(3)]


def split_by_run(table_name: str, *cutoffs: datetime) -> list[pa.Table]:
    bounds = [datetime.min, *cutoffs, datetime.max]
    run_at = pc.field("run_at")
    return [
        TABLES[table_name].filter((run_at >= start) & (run_at < end))
        for start, end in pairwise(bounds)
    ]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch output and commit."""
    last_commit = max(
        output_dir.glob("*/checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


ORDERED_QUOTE_BATCHES = split_by_run(
    "bronze_quotes", datetime(2024, 1, 25, 1), datetime(2024, 2, 15)
)
STREAM_INPUTS = {
    "stream_ingest_bronze": ("api_responses", split_round_robin("api_responses")),
    "stream_distinct_updates": ("bronze_quotes", split_round_robin("bronze_quotes")),
    "stream_hourly_candles": ("bronze_quotes", split_round_robin("bronze_quotes")),
    "stream_scd1_current_rates": ("bronze_quotes", split_round_robin("bronze_quotes")),
    "stream_scd2_history": ("bronze_quotes", ORDERED_QUOTE_BATCHES),
    "stream_price_jump_alerts": ("bronze_quotes", ORDERED_QUOTE_BATCHES),
}


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_restarts_and_batch_replay_preserve_results(spark, tmp_path, name):
    table_name, batches = STREAM_INPUTS[name]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    for batch_index, batch in enumerate(batches):
        write_input_file(input_dir, table_name, batch)
        result_df = getattr(streams, name)(spark, str(input_dir), str(output_dir))
        if batch_index == 1:
            delete_last_commit(output_dir)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), str(input_dir))


def test_max_bytes_splits_backlog_into_micro_batches(spark, tmp_path):
    for batch in split_round_robin("bronze_quotes"):
        write_input_file(tmp_path, "bronze_quotes", batch)
    quotes_df = read_file_stream(
        spark, f"{tmp_path}/bronze_quotes.parquet", QUOTES, max_bytes=1
    )
    job = HourlyCandles(spark, str(tmp_path / "out")).drain(quotes_df)
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]*"))) == 3
    assert_matches_sql(job.read(), streams_sql.STREAM_HOURLY_CANDLES, str(tmp_path))


@pytest.mark.parametrize(
    "name, job",
    [("stream_scd2_history", PriceHistory), ("stream_price_jump_alerts", JumpAlerts)],
)
def test_ordered_backlog_resumes_after_last_committed_range(
    spark, tmp_path, monkeypatch, name, job
):
    for batch in split_round_robin("bronze_quotes"):
        write_input_file(tmp_path, "bronze_quotes", batch)
    original_merge = job._merge

    def merge_once_then_fail(self, df, **metadata):
        if "reached" in self.table.notes:
            raise InterruptedError("stopped after one range")
        original_merge(self, df, **metadata)

    with settings(spark, {ROWS_PER_COMMIT: str(TABLES["bronze_quotes"].num_rows // 4)}):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="after one range"
        ):
            patch.setattr(job, "_merge", merge_once_then_fail)
            getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "out"))
        result_df = getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), str(tmp_path))


def test_redelivered_updates_are_deduplicated_after_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    for _ in range(2):
        write_input_file(input_dir, "bronze_quotes", TABLES["bronze_quotes"])
        result_df = streams.stream_distinct_updates(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert_matches_sql(result_df, streams_sql.STREAM_DISTINCT_UPDATES, str(input_dir))


def test_invalid_quotes_are_quarantined(spark, awkward_dir, tmp_path):
    streams.stream_scd1_current_rates(spark, awkward_dir, str(tmp_path))
    rejected_df = CurrentRates(spark, str(tmp_path / "current_rates")).read_quarantine()
    invalid_quotes_sql = """
        SELECT quote_id FROM bronze_quotes
        WHERE (length(casa) <= 50 AND length(moneda) <= 50) IS NOT TRUE
           OR fecha_actualizacion IS NULL
    """
    assert_matches_sql(rejected_df.select("quote_id"), invalid_quotes_sql, awkward_dir)


def test_polling_sends_each_queued_request_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_input_file(input_dir, "api_responses", TABLES["api_responses"])
    for batch in split_round_robin("api_requests"):
        write_input_file(input_dir, "api_requests", batch)
        responses_df = streams.poll_live_endpoints(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert_matches_sql(responses_df, streams_sql.POLL_LIVE_ENDPOINTS, str(input_dir))


def test_bronze_ingest_ignores_uncommitted_poller_files(spark, tmp_path):
    body = '{"casa": "blue", "fechaActualizacion": "2024-03-04T10:00:00"}'
    write_input_file(tmp_path, "api_requests", TABLES["api_requests"].slice(0, 5))
    poller = Poller(
        spark,
        f"{tmp_path}/polled",
        lambda request, timeout: HttpResponse(200, None, body),
    )
    poller.drain(read_file_stream(spark, f"{tmp_path}/api_requests.parquet", REQUESTS))
    # Simulate a partial file left by a task that failed mid-write.
    next(iter(data_files(poller.path))).with_name("part-dead.parquet").write_text(
        "PAR1"
    )

    sources = {
        "own": poller.read_stream(),
        "folder": read_file_stream(spark, poller.path, RESPONSES),
    }
    for name, responses_df in sources.items():
        bronze_df = BronzeIngest(spark, str(tmp_path / name)).drain(responses_df).read()
        assert bronze_df.where("casa = 'blue'").count() == 5


def test_recurring_requests_poll_every_endpoint_at_each_trigger(spark, tmp_path):
    responses_df = streams.poll_live_endpoints(
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        transport=lambda request, timeout: HttpResponse(200, None, "{}"),
        every="1 second",
        seconds=12,
        base_url="https://rates.example",
        endpoints=("blue=b", "oficial=o"),
    )
    runs = responses_df.groupBy("run_at").agg(count_distinct("request_id")).collect()
    now = datetime.now(UTC).replace(tzinfo=None)
    assert len(runs) >= 2
    assert all(
        request_count == 2 and abs(now - run_at) < timedelta(minutes=30)
        for run_at, request_count in runs
    )


def run_overdue_requests(
    spark, tmp_path: Path, requests: pa.Table, responses: pa.Table, **options
):
    input_dir = tmp_path / "inbox"
    write_input_file(input_dir, "api_requests", requests)
    write_input_file(input_dir, "api_responses", responses)
    events_df = union_request_events(
        read_file_stream(spark, f"{input_dir}/api_requests.parquet", REQUESTS),
        read_file_stream(spark, f"{input_dir}/api_responses.parquet", RESPONSES),
    )
    return OverdueRequests(spark, str(tmp_path / "out"), **options).drain(events_df)


def test_requests_match_out_of_order_responses_across_restarts(spark, tmp_path):
    for batches in zip(
        split_round_robin("api_requests"), split_round_robin("api_responses")
    ):
        job = run_overdue_requests(spark, tmp_path, *batches)
    assert job.read().isEmpty()
    overdue_df = job.finish().finish().read()
    assert_matches_sql(
        overdue_df, streams_sql.STREAM_OVERDUE_REQUESTS, str(tmp_path / "inbox")
    )


def test_max_lag_emits_overdue_requests_before_streams_finish(spark, tmp_path):
    cutoff = datetime(2024, 3, 6)
    overdue_counts = []
    for batches in zip(
        split_by_run("api_requests", cutoff), split_by_run("api_responses", cutoff)
    ):
        job = run_overdue_requests(
            spark, tmp_path, *batches, max_lag=timedelta(hours=2)
        )
        overdue_counts.append(job.read().count())
    overdue_df = job.finish().read()
    assert 0 < overdue_counts[0] < overdue_counts[1] < overdue_df.count()
    assert_matches_sql(
        overdue_df, streams_sql.STREAM_OVERDUE_REQUESTS, str(tmp_path / "inbox")
    )
