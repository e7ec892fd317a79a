"""Check that data read per load and commit size stay bounded as history grows."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, date_add, lit

from ratehouse.layers import extracts
from ratehouse.layers.warehouse import CURRENT_RATES, RATE_HISTORY, Dimension
from ratehouse.operators import validity
from ratehouse.schemas import STAGING
from tests.helpers import assert_rows, data_files, get_final_plan, create_df

DAYS = [datetime(2024, 1, 1) + timedelta(days=offset) for offset in range(20)]


def commit_sizes(table_dir) -> list[int]:
    return [path.stat().st_size for path in sorted(table_dir.glob("_commits/*.json"))]


def test_incremental_append_reads_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    captured_watermarks = []
    original_newer_than = extracts.newer_than

    def spy_newer_than(df, watermarks_df, *args):
        captured_watermarks.append(watermarks_df)
        return original_newer_than(df, watermarks_df, *args)

    monkeypatch.setattr(extracts, "newer_than", spy_newer_than)
    for day in DAYS:
        schema = "k string, t timestamp_ntz, run timestamp_ntz"
        df = create_df(spark, [(key, day, day) for key in "abc"], schema)
        stored_df = extracts.append_incremental(df, str(tmp_path), ["k"], ["t"], "run")
    assert stored_df.count() == 60
    for watermarks_df in (captured_watermarks[1], captured_watermarks[19]):
        assert (watermarks_df.count(), len(watermarks_df.inputFiles())) == (3, 1)
    assert commit_sizes(tmp_path)[20] < commit_sizes(tmp_path)[6]


def test_dimension_loads_keep_commit_size_stable_and_clean_up_scratch_files(
    spark, tmp_path
):
    def make_batch(price: int):
        return create_df(spark, [{"id": 1, "venta": float(price)}], STAGING)

    rates = Dimension(spark, str(tmp_path / "rates"), CURRENT_RATES)
    for i in (*range(8), 0, 3):
        rates.load(make_batch(i), DAYS[i])
    assert rates.loads() == DAYS[:8]
    sizes = commit_sizes(tmp_path / "rates" / "table")
    assert len(sizes) == 9 and abs(sizes[-1] - sizes[1]) < 5

    scratch_files = data_files(spark.conf.get("spark.checkpoint.dir"))
    Dimension(spark, str(tmp_path / "history"), RATE_HISTORY).load(
        make_batch(0), DAYS[0]
    )
    assert data_files(spark.conf.get("spark.checkpoint.dir")) == scratch_files


def test_version_range_join_is_binned_by_month(spark):
    day = date_add(lit(date(2000, 1, 1)), col("id").cast("int"))
    days_df = spark.range(4000).select(
        col("id").alias("n"), lit("a").alias("k"), day.alias("day")
    )
    history_df = days_df.selectExpr(
        "n AS id_scd2", "k", "day AS fecha_inicio", "day + 1 AS fecha_fin"
    )
    joined_df = validity.attach_versions(
        days_df, history_df, RATE_HISTORY, ["k"], "day", {}
    )
    range_joins = [
        line
        for line in get_final_plan(joined_df).splitlines()
        if "Join" in line and "<=" in line
    ]
    assert any("_month" in line for line in range_joins)
    assert_rows(joined_df.select("n", "id_scd2"), [(n, n) for n in range(4000)])
