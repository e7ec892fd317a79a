"""Test scan counts and edge-case quote handling in mart loads."""

from datetime import datetime

from ratehouse.layers import mart
from ratehouse.schemas import QUOTES
from tests.helpers import (
    assert_rows,
    data_files,
    create_df,
    get_physical_plan,
    measure_stage_rows,
)


def test_load_scans_quotes_twice_and_lists_date_partitions_without_join(
    spark, busy_dir, tmp_path, monkeypatch
):
    date_plans = []
    original_upsert_dates = mart.upsert_dates

    def spy_upsert_dates(df, path, partition_by, *args, **kwargs):
        date_plans.append(
            get_physical_plan(df.select(df[partition_by[-1]].cast("string")).distinct())
        )
        original_upsert_dates(df, path, partition_by, *args, **kwargs)

    monkeypatch.setattr(mart, "upsert_dates", spy_upsert_dates)
    quotes = spark.read.parquet(f"{busy_dir}/bronze_quotes.parquet")
    stages = measure_stage_rows(
        spark, lambda: mart.Mart(spark, str(tmp_path)).load(quotes, 1)
    )
    assert [stage.scanned for stage in stages].count(quotes.count()) == 2
    assert ["Join" in plan for plan in date_plans] == [False, False]


def test_edge_case_quotes_are_loaded_as_facts_or_quarantined(spark, tmp_path):
    def make_quote(quote_id: int, **overrides) -> dict:
        timestamps = dict.fromkeys(
            ["run_at", "fecha_actualizacion"], datetime(2024, 3, 10, 2, 30)
        )
        return (
            dict(quote_id=quote_id, casa="a", moneda="USD", venta=1.0)
            | timestamps
            | overrides
        )

    # Synthetic edge cases: duplicate rows, a reused ID, and missing keys, timestamps and prices.
    first_batch = [
        make_quote(1),
        make_quote(1, casa="", venta=None),
        make_quote(2, casa=None),
    ] * 2
    second_batch = [
        make_quote(3, casa="b", venta=float("nan")),
        make_quote(4, moneda=None, run_at=None),
        make_quote(5, fecha_actualizacion=None),
    ]
    scratch_files = data_files(spark.conf.get("spark.checkpoint.dir"))
    data_mart = mart.Mart(spark, str(tmp_path))
    for load_id, rows in enumerate([[], first_batch, second_batch]):
        data_mart.load(create_df(spark, rows, QUOTES), load_id)

    facts_df = data_mart.read().select(
        "series_key", "casa", "series_load", "quote_id", "venta"
    )
    assert_rows(
        facts_df, [(1, "", 1, 1, 0.0), (2, "a", 1, 1, 1.0), (3, "b", 2, 3, 0.0)]
    )
    assert data_mart.table("fact_quotes").count() == 3
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("quote_id", "reason"),
        [
            (2, "missing_casa"),
            (4, "missing_moneda"),
            (5, "missing_fecha_actualizacion"),
        ],
    )
    assert data_files(spark.conf.get("spark.checkpoint.dir")) == scratch_files
