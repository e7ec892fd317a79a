"""Compare every job with its reference SQL on sample, edge-case and empty tables."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ratehouse.operators.ordered import WHOLE_GROUP_ROWS_CONF
from ratehouse.plans.catalog import all_jobs
from tests.helpers import assert_matches_sql, get_physical_plan, settings

JOBS = all_jobs()

# Run the edge-case tables through the large-data code paths: sliced groups and shuffle joins.
SETTINGS = {
    "small_dir": {},
    "awkward_dir": {
        WHOLE_GROUP_ROWS_CONF: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}


def sql_of(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None
    )


def check(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    if sql := sql_of(name):
        assert_matches_sql(result, sql, data_dir)
    else:
        result.toArrow().validate()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.fixture(scope="module", params=SETTINGS)
def checks(request, spark):
    """Run the selected jobs' checks concurrently, since a single small job leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
        and item.callspec.params["checks"] == request.param
    ]
    with settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check, spark, name, data_dir) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("daily_candles", "GreaterThan(venta,0.0)", "compra"),
        ("top_daily_movers", "GreaterThan(venta,0.0)", "nombre"),
        ("convert_amounts_asof", "EqualTo(moneda,USD)", "props"),
        ("fetch_outages", "LessThan(http_status,400)", "payload"),
        ("scd1_scd2_reconcile", "EqualTo(es_actual,true)", "compra"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = "".join(
            re.findall("FileScan.*", get_physical_plan(JOBS[name](spark, small_dir)))
        )
    assert pushed in scans and unread not in scans


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in guide] == []


def test_only_estimation_and_schema_inference_jobs_lack_reference_sql():
    assert {name for name in JOBS if not sql_of(name)} == {
        "approx_distinct_updates",
        "approx_spread_quantiles",
        "forecast_next_close",
        "impute_buy_price",
        "json_records",
        "predict_price_change",
        "quote_anomaly_scores",
        "series_segments",
    }
