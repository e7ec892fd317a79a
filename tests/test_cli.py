"""Tests for the command-line interface."""

import json
from datetime import timedelta

import pytest

from ratehouse import cli
from ratehouse.functions.times import utc_now
from ratehouse.layers.etl import KeyedEtl
from ratehouse.sources import http
from tests.helpers import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_list_prints_job_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert (
        "scd2_as_of_date               Read the type 2 table" in capsys.readouterr().out
    )


def test_run_passes_typed_parameters_and_saves_result(spark, small_dir, tmp_path):
    parameters = ["first=2024-02-01", "last=2024-02-02", f"out={tmp_path}"]
    cli.main(
        [
            "run",
            "daily_rate_calendar",
            small_dir,
            *parameters,
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/saved").select("fecha").distinct().count() == 2
    )
    assert (tmp_path / "daily_rates").is_dir()


def test_load_timestamp_defaults_to_now(spark, small_dir, tmp_path):
    cli.main(["run", "audit_stamp", small_dir, "--save", f"{tmp_path}/saved"])
    load_timestamp = (
        spark.read.parquet(f"{tmp_path}/saved").first().fecha_actualizacion_dwh
    )
    assert abs(utc_now() - load_timestamp) < timedelta(minutes=30)


@pytest.mark.parametrize(
    "parameter, complaint", [("m=1", "takes n"), ("n=x", "not a valid value")]
)
def test_run_reports_invalid_parameter(small_dir, parameter, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["run", "tail_n", small_dir, parameter])


def test_poll_loads_successful_feeds_and_reports_failures(
    spark, tmp_path, monkeypatch, capsys
):
    updated_at = "2024-03-04T10:00:00"
    body = json.dumps(
        {"casa": "blue", "moneda": "USD", "venta": 9, "fechaActualizacion": updated_at}
    )
    responses = {
        "blue": http.HttpResponse(200, None, body),
        "oficial": http.HttpResponse(503, None, ""),
    }
    monkeypatch.setattr(
        http, "http_get", lambda request, timeout: responses[request["feed"]]
    )
    command = [
        "poll",
        str(tmp_path),
        "https://rates.example",
        "blue=/blue",
        "oficial=/oficial",
    ]

    assert cli.main([*command, "--at", "2024-03-04T11:00"]) == 1
    assert "oficial: no usable response (http_status)" in capsys.readouterr().out
    warehouse_df = KeyedEtl(spark, str(tmp_path)).read_warehouse()
    assert_rows(
        warehouse_df.select("feed", "compra", "venta", "es_actual"),
        [("blue", 0.0, 9.0, True)],
    )


def test_poll_repeats_at_an_interval(tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        http, "http_get", lambda request, timeout: http.HttpResponse(200, None, "[]")
    )
    command = ["poll", str(tmp_path), "https://rates.example", "blue=/blue"]
    assert cli.main([*command, "--every", "0.5", "--runs", "2"]) == 0
    assert (
        capsys.readouterr().out.count("finished")
        == len(list((tmp_path / "raw").iterdir()))
        == 2
    )
