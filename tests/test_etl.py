"""End-to-end ETL tests, from API requests to warehouse tables."""

from datetime import date, datetime

import pytest

from ratehouse.layers.etl import FeedConfig, KeyedEtl, PositionalEtl
from ratehouse.layers.warehouse import Dimension
from ratehouse.plans import loads, loads_sql
from ratehouse.sources.jdbc import Database
from tests.helpers import assert_matches_sql, assert_rows, responses


def quote(casa: str | None, compra: float, venta: float, hour: int = 10) -> dict:
    updated_at = f"2024-03-04T{hour}:00:00Z"
    return dict(
        casa=casa,
        moneda="USD",
        compra=compra,
        venta=venta,
        fechaActualizacion=updated_at,
    )


def test_run_interrupted_between_merges_resumes_to_same_result(
    spark, small_dir, tmp_path, monkeypatch
):
    original_merge = Dimension.merge

    def interrupt_blue_merge(dimension, staging_df, validation, load_at):
        if "rates_blue" in dimension.table.path and load_at == loads.RUN_TIMES[1]:
            raise InterruptedError
        original_merge(dimension, staging_df, validation, load_at)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dimension, "merge", interrupt_blue_merge)
        loads.etl_run_by_series(spark, small_dir, str(tmp_path))
    resumed_df = loads.etl_run_by_series(spark, small_dir, str(tmp_path))
    assert_matches_sql(resumed_df, loads_sql.ETL_RUN_BY_SERIES, small_dir)


def test_keyed_etl_supports_custom_feeds_keys_and_jdbc_export(spark, tmp_path):
    etl = KeyedEtl(
        spark, str(tmp_path), {"blue": FeedConfig(tracked=("compra",))}, keys=["casa"]
    )
    first_batch = [
        quote("sur", 1, 2),
        quote("norte", 1, 2),
        quote(None, 1, 2),
        quote("x" * 51, 1, 2),
    ]
    etl.run(responses(spark, first_batch), datetime(2024, 3, 5))
    second_batch = [quote("sur", 1, 3, hour=11), quote("norte", 2, 2, hour=11)]
    etl.run(responses(spark, second_batch, first_id=1), datetime(2024, 3, 6))

    reasons_df = etl.quarantined(datetime(2024, 3, 5)).select("reason")
    assert_rows(reasons_df, [("missing_casa",), ("casa_too_long",)])
    database = Database.embedded(spark)
    etl.export(database)
    exported_df = spark.read.jdbc(database.url, f'"{database.schema}"."rates_blue"')
    for table in (etl.read_warehouse(), exported_df):
        assert_rows(
            table.select("casa", "compra", "venta", "fecha_fin"),
            [
                ("sur", 1.0, 2.0, None),
                ("norte", 1.0, 2.0, date(2024, 3, 6)),
                ("norte", 2.0, 2.0, None),
            ],
        )


def test_length_violation_skips_merge_for_affected_feed_only(spark, tmp_path):
    etl = PositionalEtl(spark, str(tmp_path))
    general_df = responses(
        spark, [quote(f"c{n}", 1, 2) for n in range(9)], feed="general"
    )
    responses_df = general_df.union(responses(spark, quote("x" * 51, 1, 2), first_id=1))
    assert etl.run(responses_df, datetime(2024, 3, 5)) == {"blue": ["casa_too_long"]}
    stored_df = etl.read_warehouse().select("feed", "id", "fecha_actualizacion_dwh")
    assert_rows(stored_df, [("general", n, datetime(2024, 3, 5)) for n in range(3, 10)])


def test_reopening_root_with_different_keys_raises(spark, tmp_path):
    KeyedEtl(spark, str(tmp_path)).run(responses(spark), datetime(2024, 3, 5))
    with pytest.raises(ValueError, match="keyed by casa, moneda"):
        PositionalEtl(spark, str(tmp_path))
