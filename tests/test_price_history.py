"""Tests for price histories built from bronze: edge-case results and scan counts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ratehouse.analytics import price_history
from ratehouse.analytics.quotes import placed
from ratehouse.functions.columns import row_fingerprint
from ratehouse.operators.ordered import WHOLE_GROUP_ROWS_CONF
from ratehouse.plans import history, history_sql
from ratehouse.schemas import PRICES, QUOTE_ORDER, QUOTES, SERIES_KEYS, UPDATED_AT
from ratehouse.sources.versioned import VersionedTable
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    create_df,
    settings,
    measure_stage_rows,
    to_sorted_tuples,
)

HOURS = [datetime(2024, 3, 10) + timedelta(hours=hour) for hour in range(5)]


def quote(
    quote_id: int, casa: str | None, hour: int, venta: float | None, delay: int = 0
) -> dict:
    timestamps = dict(
        fecha_actualizacion=HOURS[hour], run_at=HOURS[hour] + timedelta(hours=delay)
    )
    return timestamps | dict(quote_id=quote_id, casa=casa, moneda="USD", venta=venta)


# Synthetic data: duplicates, a reused ID, and missing keys, timestamps and prices.
EDGE_CASE_QUOTES = [
    *[quote(1, "a", 0, 1.0)] * 2,
    quote(2, "a", 2, 2.0),
    *[quote(3, "a", 1, 2.0, delay=25)] * 2,
    quote(4, "a", 3, float("nan")) | {"run_at": None},
    quote(1, "", 0, None),
    quote(5, "", 1, 7.0, delay=24),
    quote(6, "", 2, 8.0) | {"run_at": None},
    quote(7, "only late", 0, 3.0, delay=30),
    quote(8, None, 0, 4.0, delay=30),
    quote(9, "a", 4, 5.0) | {"fecha_actualizacion": None},
]


def test_restatement_scans_bronze_four_times(spark, busy_dir, cut_groups):
    def run_restatement() -> None:
        report_df = history.scd2_restate_late_quotes(spark, busy_dir)
        assert_matches_sql(report_df, history_sql.SCD2_RESTATE_LATE_QUOTES, busy_dir)

    quote_count = spark.read.parquet(f"{busy_dir}/bronze_quotes.parquet").count()
    assert (
        sum(
            stage.scanned >= quote_count
            for stage in measure_stage_rows(spark, run_restatement)
        )
        == 4
    )


@pytest.mark.parametrize("whole_group_rows", ["1", "1000"])
def test_restatement_handles_edge_cases_and_preserves_unaffected_series(
    spark, tmp_path, whole_group_rows
):
    create_df(spark, EDGE_CASE_QUOTES, QUOTES).write.parquet(
        f"{tmp_path}/bronze_quotes.parquet"
    )
    for expected_version in (2, 3):
        with settings(spark, {WHOLE_GROUP_ROWS_CONF: whole_group_rows}):
            report_df = history.scd2_restate_late_quotes(
                spark, str(tmp_path), str(tmp_path)
            )
        assert_rows(
            report_df.drop("moneda"),
            [
                ("a", HOURS[0], "corrected", 1.0, 1.0, HOURS[2], HOURS[1]),
                ("a", HOURS[1], "inserted", None, 2.0, None, HOURS[3]),
                ("a", HOURS[2], "withdrawn", 2.0, None, None, None),
                ("a", HOURS[3], "inserted", None, 0.0, None, None),
                ("only late", HOURS[0], "inserted", None, 3.0, None, None),
            ],
        )
        table = VersionedTable(spark, f"{tmp_path}/price_versions")
        assert (table.version, table.notes["base"]) == (expected_version, 1)
        restated_rows = [
            ("a", 1, 1.0),
            ("a", 2, 2.0),
            ("a", 3, 0.0),
            ("only late", 1, 3.0),
        ]
        stored_df = table.read().select("casa", "version_no", "venta")
        assert_rows(stored_df, [("", 1, 0.0), ("", 2, 7.0), *restated_rows])


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_QUOTES, EDGE_CASE_QUOTES[:3], EDGE_CASE_QUOTES[3:5], []]
)
def test_checksum_covers_exactly_the_on_time_quotes(spark, rows):
    quotes_df = create_df(spark, rows, QUOTES)
    is_late = price_history.is_late()
    checksum_df = quotes_df.where(~is_late).agg(
        F.sum(row_fingerprint(*SERIES_KEYS, *PRICES, *QUOTE_ORDER))
    )
    late_series_df, checksum = price_history.summarize_late_and_on_time_quotes(
        quotes_df, is_late
    )
    assert checksum == str(checksum_df.first()[0])
    assert_rows(
        late_series_df,
        to_sorted_tuples(
            placed(quotes_df)
            .where(is_late)
            .groupBy(*SERIES_KEYS)
            .agg(F.min(UPDATED_AT))
        ),
    )


def test_backfill_processes_updates_in_single_pass(spark, busy_dir, cut_groups):
    def run_backfill() -> None:
        stored_df = history.scd2_backfill(spark, busy_dir)
        assert_matches_sql(stored_df, history_sql.SCD2_BACKFILL, busy_dir)

    update_count = placed(
        spark.read.parquet(f"{busy_dir}/bronze_quotes.parquet")
    ).count()
    stages = measure_stage_rows(spark, run_backfill)
    # Sampling and aggregation each scan bronze; aggregation and windowing each read a shuffle.
    assert sum(stage.scanned >= update_count for stage in stages) == 2
    assert sum(stage.shuffled >= update_count for stage in stages) == 2


def test_backfill_merges_versions_across_slice_boundaries(spark, tmp_path, cut_groups):
    # Synthetic prices: constant across slices, changing every row, recurring, or equal once normalized.
    prices = [1.0] * 40 + [2.0, 1.0] * 20 + [0.0, None, -0.0, float("nan")] * 8
    prices += [3.0, 3.0, 3.0, 4.0, 4.0] * 12 + [5.0] * 30
    timestamps = (HOURS[0] + timedelta(minutes=minute) for minute in range(len(prices)))
    hot_key_quotes = [
        quote(quote_id, "busy", 0, price)
        | {UPDATED_AT: updated_at, "compra": float(quote_id)}
        for quote_id, (updated_at, price) in enumerate(
            zip(timestamps, prices), start=100
        )
    ]
    create_df(spark, EDGE_CASE_QUOTES + hot_key_quotes, QUOTES).write.parquet(
        f"{tmp_path}/bronze_quotes.parquet"
    )
    stored_df = history.scd2_backfill(spark, str(tmp_path))
    assert_matches_sql(stored_df, history_sql.SCD2_BACKFILL, str(tmp_path))
