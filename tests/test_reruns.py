"""Tests for rerunning jobs against the same ``out`` directory with unchanged or changed input."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.layers import provisioning
from ratehouse.layers.warehouse import RejectedBatches
from ratehouse.plans import loads, polling, polling_sql, silver, steps, streams
from ratehouse.schemas import QUOTES, REQUESTS, RESPONSES, SILVER, STAGING
from tests import awkward
from tests.helpers import assert_matches_sql, assert_rows, data_files
from tests.test_jobs import JOBS, sql_of

TABLE_SCHEMAS = {
    "api_requests": REQUESTS,
    "api_responses": RESPONSES,
    "bronze_quotes": QUOTES,
    "silver_batches": f"{SILVER}, load_at timestamp_ntz",
    "staging_rates": STAGING,
    "rates_scd1": f"{STAGING}, fecha_actualizacion_dwh timestamp_ntz",
    "rates_scd2": """
        id_scd2 bigint, id bigint, casa string, moneda string, compra double, venta double,
        fecha_inicio date, fecha_fin date, es_actual boolean
    """,
}
JOBS_WITH_OUTPUT = [
    name for name, job in JOBS.items() if "out" in inspect.signature(job).parameters
]

POLLED_AT = datetime(2024, 3, 1)
MONDAY_RECORD = {"fechaActualizacion": "2024-03-04T10:00:00Z"}


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes input tables from dicts. Omitted columns are null; omitted tables are empty."""
    part_counter = count()

    def write_tables(dir_name: str | None = None, **rows_by_table: list[dict]) -> str:
        part_number = next(part_counter)
        input_dir = tmp_path / (dir_name or f"input-{part_number}")
        for name, ddl in TABLE_SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
            pq.write_table(
                table, input_dir / f"{name}.parquet" / f"part-{part_number}.parquet"
            )
        return str(input_dir)

    return write_tables


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def make_response(row_id: int, body: object, **overrides) -> dict:
    payload = body if isinstance(body, str) else json.dumps(body)
    defaults = dict(
        response_id=row_id, request_id=row_id, attempt=1, feed="blue", http_status=200
    )
    return (
        defaults
        | dict(run_at=POLLED_AT, received_at=POLLED_AT, payload=payload)
        | overrides
    )


def quote(row_id: int, run_at: datetime = POLLED_AT, **overrides) -> dict:
    defaults = dict(
        feed="oficial", casa="oficial", moneda="USD", fecha_actualizacion=run_at
    )
    return (
        defaults | dict(quote_id=row_id, run_at=run_at, venta=float(row_id)) | overrides
    )


def rate(rate_id: int | None, venta: float, day: int = 2, **overrides) -> dict:
    return dict(id=rate_id, venta=venta, load_at=datetime(2024, 3, day)) | overrides


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    """Run each selected job on the earlier input rows, then twice on the full input."""
    full_tables = awkward.tables(seed=3)
    run_at = pc.field("run_at")
    load_at = pc.field("load_at")
    initial_load_filters = {
        "api_requests": run_at < datetime(2024, 3, 6),
        "api_responses": run_at < datetime(2024, 3, 6),
        "bronze_quotes": run_at < datetime(2024, 2, 15),
        "silver_batches": load_at < datetime(2024, 3, 4),
    }

    def verify_reruns(name: str, root) -> None:
        for run_index in range(3):
            for table_name, table in full_tables.items():
                in_initial_load = initial_load_filters.get(table_name, pc.scalar(True))
                (root / "in" / f"{table_name}.parquet").mkdir(
                    parents=True, exist_ok=True
                )
                if run_index < 2:
                    path = (
                        root
                        / "in"
                        / f"{table_name}.parquet"
                        / f"part-{run_index}.parquet"
                    )
                    batch = table.filter(
                        ~in_initial_load if run_index else in_initial_load
                    )
                    pq.write_table(batch, path, write_statistics=False)
            result_df = JOBS[name](spark, str(root / "in"), out=str(root / "out"))
            if run_index:
                assert_matches_sql(result_df, sql_of(name), str(root / "in"))

    items = (item for item in request.session.items if "reruns" in item.fixturenames)
    job_names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(verify_reruns, name, tmp_path_factory.mktemp("rerun"))
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(sql_of, JOBS_WITH_OUTPUT)))
def test_job_handles_incremental_input_and_is_idempotent(reruns, name):
    reruns[name].result()


def test_json_records_orders_declared_fields_first(spark, awkward_dir):
    records_df = polling.json_records(spark, awkward_dir)
    assert {"fuente.cupo.minimo", "etiquetas"} <= set(records_df.columns)
    declared_df = records_df.select(records_df.columns[:9])
    assert_matches_sql(declared_df, polling_sql.DECLARED_RECORD_FIELDS, awkward_dir)


@pytest.mark.parametrize(
    "job, name",
    [
        (loads.scd1_replay_batches, "rates_scd1"),
        (loads.scd2_replay_batches, "rates_scd2"),
    ],
)
def test_late_batch_is_quarantined_with_rejection_reason(spark, tables, out, job, name):
    newer_row = rate(1, 3.0, day=3)
    late_row = rate(1, 2.0, day=2)
    for batches in ([newer_row], [late_row, newer_row], [late_row, newer_row]):
        stored_df = job(spark, tables(silver_batches=batches), out)
    assert_rows(stored_df.select("venta"), [(3.0,)])
    rejected_df = RejectedBatches(spark, f"{out}/{name}/rejected").read()
    assert_rows(rejected_df.select("venta", "reasons"), [(2.0, ["older_than_table"])])


def test_completed_run_raises_on_different_responses(spark, tables, out):
    loads.etl_run_by_series(spark, tables(), out)
    with pytest.raises(ValueError, match="has moved past"):
        loads.etl_run_by_series(
            spark, tables(api_responses=[make_response(1, MONDAY_RECORD)]), out
        )


def test_on_time_responses_ingested_in_later_run_clear_overdue_requests(
    spark, tables, out
):
    requests = [
        dict(request_id=request_id, feed="blue", run_at=POLLED_AT)
        for request_id in (1, 2, 3)
    ]
    late_response = make_response(
        3, "{}", received_at=POLLED_AT + timedelta(minutes=11)
    )
    input_dir = tables(
        "inbox", api_requests=requests, api_responses=[make_response(1, "{}")]
    )
    assert_rows(
        streams.stream_overdue_requests(spark, input_dir, out).select("request_id"),
        [(2,), (3,)],
    )
    tables("inbox", api_responses=[make_response(2, "{}"), late_response])
    for input_ended in (False, True, True):
        overdue_df = streams.stream_overdue_requests(spark, input_dir, out, input_ended)
        assert_rows(overdue_df.select("request_id"), [(3,)])


def test_rerun_completes_partial_snapshot_and_preserves_duplicates(spark, tables, out):
    batch = [rate(1, 1.0), rate(None, float("nan")), rate(1, 1.0), rate(2, 2.0)]
    for rows in (batch[:2], batch, batch):
        stored_df = steps.load_snapshot(spark, tables(silver_batches=rows), out)
    assert_rows(stored_df.select("id"), [(None,), (1,), (1,), (2,)])


@pytest.mark.parametrize(
    "job", [silver.bronze_to_silver_latest, silver.silver_full_history]
)
def test_feed_without_input_rows_is_removed_from_silver(spark, tables, out, job):
    job(spark, tables(bronze_quotes=[quote(1), quote(2, feed="blue")]), out)
    assert_rows(
        job(spark, tables(bronze_quotes=[quote(1)]), out).select("feed"), [("oficial",)]
    )


def test_invalid_batch_is_rejected_before_staging(spark, tables, out):
    batches = [rate(1, 1.0), rate(2, 2.0, day=3), rate(3, 3.0, day=4, casa="x" * 51)]
    for _ in range(2):
        staged_df = steps.truncate_reload(spark, tables(silver_batches=batches), out)
    assert_rows(staged_df.select("id"), [(2,)])
    rejected_df = RejectedBatches(spark, f"{out}/staging_rejected").read()
    assert_rows(rejected_df.select("id", "reasons"), [(3, ["casa_too_long"])])


def test_ensure_table_creates_missing_tables_empty_and_preserves_existing(
    spark, tables, out, tmp_path
):
    loads.load_scd1(spark, tables(staging_rates=[rate(1, 1.0)]), out)
    files_before = data_files(f"{out}/rates_scd1")
    summary_df = steps.ensure_table(spark, str(tmp_path / "no tables here"), out)
    assert_rows(
        summary_df.select("table_name", "table_rows"),
        [("staging", 0), ("scd1", 1), ("scd2_blue", 0), ("scd2_oficial", 0)],
    )
    assert data_files(f"{out}/rates_scd1") == files_before
    created_table = provisioning.ensure(spark, out, "scd2_oficial")
    assert created_table.read().schema == StructType.fromDDL(
        TABLE_SCHEMAS["rates_scd2"]
    )
    assert (created_table.version, created_table.notes["primary_key"]) == (
        1,
        ["id_scd2"],
    )


def test_mart_load_updates_only_affected_partitions_and_load_timestamps(
    spark, tables, out
):
    days = [datetime(2024, 1, day) for day in (1, 2)]
    initial_quotes = [
        quote(1, days[0]),
        quote(2, days[1]),
        quote(3, days[1], moneda="EUR"),
        quote(4, casa=None),
    ]
    loads.load_star_schema(
        spark, tables(bronze_quotes=initial_quotes), out, load_at=datetime(2024, 3, 1)
    )
    unchanged_partition = (
        f"{out}/mart/fact_quotes/date_key={(days[0].date() - date(1970, 1, 1)).days}"
    )
    files_before = data_files(unchanged_partition)

    late_quotes = [
        quote(5, fecha_actualizacion=days[1]),
        quote(6, moneda=None),
        initial_quotes[2],
    ]
    loads.load_star_schema(
        spark, tables(bronze_quotes=late_quotes), out, load_at=datetime(2024, 3, 2)
    )
    assert files_before and data_files(unchanged_partition) == files_before
    assert_rows(
        pq.read_table(
            f"{out}/mart/fact_quotes", columns=["series_key", "quote_id", "loaded_at"]
        ),
        [
            (2, 1, datetime(2024, 3, 1)),
            (1, 3, datetime(2024, 3, 1)),
            (2, 5, datetime(2024, 3, 2)),
        ],
    )
    assert_rows(
        pq.read_table(f"{out}/mart/quarantine", columns=["quote_id"]), [(4,), (6,)]
    )
