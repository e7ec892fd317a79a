"""Test writes and failure recovery in the bronze, extract, silver and warehouse layers."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, lit

from ratehouse.layers import extracts, silver
from ratehouse.layers.warehouse import CURRENT_RATES, RATE_HISTORY, Dimension
from ratehouse.operators.cleaning import MissingColumnsError, add_load_timestamp
from ratehouse.operators.selection import split_at
from ratehouse.plans import bronze_sql, loads, loads_sql, polling
from ratehouse.plans.silver import bronze_to_silver_latest
from ratehouse.schemas import RATE, STAGING
from ratehouse.sources.lake import read_table, table_path
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    data_files,
    with_failing_column,
    create_df,
    stored_columns,
)

MONDAY_RECORD = {"fechaActualizacion": "2024-03-04T10:00:00Z"}
TUESDAY_RECORD = {"fechaActualizacion": "2024-03-05T10:00:00Z"}


def test_each_valid_or_rejected_response_is_stored_exactly_once(
    spark, awkward_dir, tmp_path
):
    polling.fetch_failures(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "sifted_responses")).drop(
        "reason", "outcome"
    )
    assert_matches_sql(stored_df, "SELECT DISTINCT * FROM api_responses", awkward_dir)


def test_empty_or_failed_full_extract_preserves_previous_data(spark, tmp_path):
    path = str(tmp_path / "extract")
    extracts.write_full_extract(spark.range(2), path)
    with pytest.raises(PySparkException, match="disk full"):
        extracts.write_full_extract(with_failing_column(spark.range(9), "id"), path)
    assert_rows(pq.read_table(path), [(0,), (1,)])
    assert_rows(extracts.write_full_extract(spark.range(0), path), [(0,), (1,)])


def test_incremental_append_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    quotes = read_table(spark, awkward_dir, "bronze_quotes").where("feed = 'blue'")
    quotes = quotes.drop("feed", "nombre", "fecha", "hora")
    files = {}
    for batch_df in [
        *split_at(quotes, "run_at", date(2024, 1, 25), date(2024, 2, 15)),
        quotes,
    ]:
        stored_df = extracts.append_incremental(batch_df, str(tmp_path / "blue"))
        assert files.items() <= data_files(tmp_path).items()
        files = data_files(tmp_path)
    assert_matches_sql(stored_df, bronze_sql.EXTRACT_INCREMENTAL_APPEND, awkward_dir)


def test_snapshots_append_runs_in_same_hour_without_duplicates(spark, tmp_path):
    runs = [(1, datetime(2024, 3, 10, 2, 0)), (1, datetime(2024, 3, 10, 2, 40))]
    schema = "n int, run_at timestamp_ntz"
    extracts.append_snapshots(create_df(spark, runs[:1], schema), str(tmp_path))
    files = data_files(tmp_path / "run_date=2024-03-10" / "run_hour=2")
    stored_df = extracts.append_snapshots(create_df(spark, runs, schema), str(tmp_path))
    assert_rows(stored_df, [(*run, date(2024, 3, 10), 2) for run in runs])
    assert files and files.items() <= data_files(tmp_path).items()


def test_snapshot_append_completes_partially_written_run(spark, tmp_path):
    run_df = add_load_timestamp(spark.range(4), "run_at", datetime(2024, 3, 1))
    extracts.append_snapshots(run_df.where("id < 2"), str(tmp_path), row_id="id")
    stored_df = extracts.append_snapshots(run_df, str(tmp_path), row_id="id")
    assert_rows(stored_df.select("id"), [(n,) for n in range(4)])


def test_silver_raises_on_missing_required_column(spark, awkward_dir):
    with pytest.raises(MissingColumnsError, match="venta"):
        silver.get_tail_quotes(
            read_table(spark, awkward_dir, "bronze_quotes").drop("venta"), {}
        )


def test_tail_quotes_span_dates_and_include_null_dates(spark):
    days = [date(2024, 1, 2), None, date(2024, 1, 1), None]
    bronze_df = create_df(
        spark,
        [
            ("general", "blue", "USD", None, 1.0, day, n, n)
            for n, day in enumerate(days)
        ],
        f"feed string, {RATE}, quote_id int",
    )
    tail_df = silver.get_tail_quotes(bronze_df, {"general": 3})
    assert_rows(
        tail_df.select("id", "hora", "compra"), [(2, 3, 0.0), (3, 2, 0.0), (4, 0, 0.0)]
    )


def test_silver_partitions_by_feed_and_quarantines_null_series_keys(
    spark, small_dir, tmp_path
):
    bronze_to_silver_latest(spark, small_dir, str(tmp_path))
    columns = {"id", "casa", "moneda", "compra", "venta", "fecha", "hora"}
    assert stored_columns(tmp_path / "silver_latest" / "feed=oficial") == columns
    quarantine_df = spark.read.parquet(str(tmp_path / "quotes_without_series"))
    null_keys_sql = "FROM bronze_quotes WHERE casa IS NULL OR moneda IS NULL"
    assert_matches_sql(quarantine_df, null_keys_sql, small_dir)


def batch(spark, *prices: tuple):
    rows = [
        (key, "blue", "USD", 0.0, price, date(2024, 1, 1), 9) for key, price in prices
    ]
    return create_df(spark, rows, STAGING)


def test_load_is_idempotent_and_does_not_rewrite_closed_versions(spark, tmp_path):
    dimension = Dimension(spark, str(tmp_path), RATE_HISTORY)
    for day in (1, 2):
        dimension.load(batch(spark, (1, float(day))), datetime(2024, 1, day))
    existing_files = data_files(tmp_path / "table")
    for day in (3, 2):
        dimension.load(batch(spark, (1, float(day))), datetime(2024, 1, day))

    new_files = data_files(tmp_path / "table").keys() - existing_files.keys()
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2
    versions_df = dimension.read().select("id_scd2", "venta", "es_actual")
    assert_rows(versions_df, [(1, 1.0, False), (2, 2.0, False), (3, 3.0, True)])


def test_later_loads_account_for_closed_seed_versions(spark, tmp_path):
    day = date(2023, 1, 1)
    # ID 1 has no current version. ID 2 has two; the one with the max surrogate key will be closed.
    seed_rows = [(1, 1, 5.0, False), (2, 2, 6.0, True), (9, 2, 7.0, True)]
    schema = "id_scd2 bigint, id bigint, venta double, es_actual boolean"
    constants = dict(
        casa="blue", moneda="USD", compra=0.0, fecha_inicio=day, fecha_fin=day
    )
    seed_df = create_df(spark, seed_rows, schema).withColumns(
        {k: lit(v) for k, v in constants.items()}
    )
    seed_df.write.parquet(str(tmp_path / "seed"))

    root = str(tmp_path / "history")
    seeded_dim = Dimension(spark, root, RATE_HISTORY, seed=str(tmp_path / "seed"))
    seeded_dim.load(batch(spark, (2, 6.0)), datetime(2024, 2, 1))
    reopened_dim = Dimension(spark, root, RATE_HISTORY)
    reopened_dim.load(batch(spark, (1, 5.0)), datetime(2024, 2, 2))
    current_df = (
        reopened_dim.read().where("es_actual").select("id_scd2", "id", "fecha_inicio")
    )
    assert_rows(current_df, [(2, 2, day), (10, 1, date(2024, 2, 2))])


@pytest.mark.parametrize(
    "name, rules, job, sql",
    [
        (
            "rates_scd1",
            CURRENT_RATES,
            loads.scd1_replay_batches,
            loads_sql.SCD1_REPLAY_BATCHES,
        ),
        (
            "rates_scd2",
            RATE_HISTORY,
            loads.scd2_replay_batches,
            loads_sql.SCD2_REPLAY_BATCHES,
        ),
    ],
    ids=["type 1", "type 2"],
)
def test_catch_up_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch, name, rules, job, sql
):
    interrupted_dim = Dimension(
        spark, str(tmp_path / name), rules, seed=table_path(awkward_dir, name)
    )
    original_replay = type(rules).replay

    def fail_after_first_commit(*args, **kwargs):
        if "loads" in interrupted_dim.table.notes:
            raise InterruptedError
        return original_replay(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(rules), "replay", fail_after_first_commit)
        interrupted_dim.catch_up(
            read_table(spark, awkward_dir, "silver_batches"), batches_per_commit=2
        )
    assert len(interrupted_dim.loads()) == 2

    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)
    resumed_dim = Dimension(spark, str(tmp_path / name), rules)
    assert len(resumed_dim.loads()) == 5
    rejected_df = resumed_dim.rejected.read().groupBy("reasons").agg(count("*") <= 51)
    assert_rows(
        rejected_df,
        [([reason], True) for reason in ("null_id", "duplicate_id", "moneda_too_long")],
    )


def test_audit_log_has_one_entry_per_batch_after_rerun(spark, awkward_dir, tmp_path):
    loads.load_audit_log(spark, awkward_dir, str(tmp_path))
    assert loads.load_audit_log(spark, awkward_dir, str(tmp_path)).count() == 8
