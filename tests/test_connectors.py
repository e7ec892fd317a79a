"""Tests for the HTTP connector (stubbed network) and JDBC connector (embedded database)."""

import io
import math
import urllib.error
import urllib.request
import urllib.response
from datetime import date, datetime
from email import message_from_string

import pytest

from ratehouse.analytics.polling import backlog
from ratehouse.layers.warehouse import STAGING_CONSTRAINTS, stage_in_database
from ratehouse.operators.cleaning import add_load_timestamp
from ratehouse.schemas import REQUESTS, STAGING
from ratehouse.sources import http
from ratehouse.sources.http import HttpResponse, fetch, http_get, build_run_requests
from ratehouse.sources.jdbc import SETTINGS_PREFIX, Database, DatabaseTable
from ratehouse.sources.lake import read_table
from tests.helpers import assert_rows, create_df, settings

URL = "https://rates.example/v2"


def test_failed_request_is_recorded_and_can_be_retried(spark):
    def fake_transport(request, timeout):
        if request["feed"] == "down":
            raise ConnectionResetError
        assert timeout == 2.5
        return HttpResponse(200, None, "{}")

    run_df = add_load_timestamp(spark.range(1), "run_at", datetime(2024, 3, 1))
    requests_df = build_run_requests(run_df, f"{URL}/", {"up": "/a", "down": "b"})
    responses_df = fetch(requests_df, fake_transport, timeout=2.5, tasks=2)
    assert_rows(
        responses_df.select("url", "http_status", "error_text", "payload"),
        [
            (f"{URL}/a", 200, None, "{}"),
            (f"{URL}/b", None, "ConnectionResetError", None),
        ],
    )

    retried_df = fetch(backlog(requests_df, responses_df), fake_transport)
    assert_rows(retried_df.select("feed", "attempt"), [("down", 2)])
    assert responses_df.union(retried_df).select("response_id").distinct().count() == 3


def test_response_ids_are_unique_for_large_request_ids_and_attempt_counts(spark):
    request_attempts = [(1, 0), (2**54 + 1, 0), (-(2**63) + 1, 0), (0, 1024), (1, 1024)]
    rows = [
        dict(request_id=request_id, attempts=attempts, base_url=URL, endpoint="a")
        for request_id, attempts in request_attempts
    ]
    requests_df = create_df(spark, rows, f"{REQUESTS}, attempts int")
    responses_df = fetch(
        requests_df, lambda request, timeout: HttpResponse(200, None, "{}"), tasks=1
    )
    assert len({row.response_id for row in responses_df.collect()}) == len(
        request_attempts
    )


def test_oversized_body_is_rejected_instead_of_truncated(monkeypatch):
    def fake_urlopen(request, timeout):
        return urllib.response.addinfourl(
            io.BytesIO(b"[1, 2]"), message_from_string(""), URL, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(http, "_MAX_BODY_BYTES", 5)
    assert http_get({"url": URL}, 3) == HttpResponse(200, "body exceeds 5 bytes", None)


def test_http_get_decodes_body_with_declared_charset(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_method(), timeout) == (URL, "GET", 3)
        headers = message_from_string("Content-Type: application/json; charset=latin-1")
        return urllib.response.addinfourl(
            io.BytesIO('"ñ"'.encode("latin-1")), headers, URL, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get({"url": URL}, 3) == HttpResponse(200, None, '"ñ"')


def test_http_error_preserves_status_and_body(monkeypatch):
    def fake_urlopen(request, timeout):
        headers = message_from_string("")
        raise urllib.error.HTTPError(URL, 503, "busy", headers, io.BytesIO(b"later"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get({"url": URL}, 3) == HttpResponse(503, None, "later")


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_get({"url": "file:///etc/hostname"}, 3)


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def rates(spark, *rows):
    """Build a rates DataFrame with reversed column order, since loads match columns by name."""
    batch_df = create_df(
        spark, rows, "id bigint, casa string, venta double, fecha date"
    )
    return batch_df.select(*reversed(batch_df.columns))


def test_valid_batches_are_staged_in_order(spark, database, awkward_dir):
    table = DatabaseTable(spark, database, "staging", STAGING, STAGING_CONSTRAINTS)
    batches_df = read_table(spark, awkward_dir, "silver_batches")
    staged = []
    rejected = stage_in_database(table, batches_df, staged.append)
    assert len(staged) == 5 and staged == sorted(staged)
    assert list(rejected.values()) == [
        ["null_id"],
        ["duplicate_id"],
        ["moneda_too_long"],
    ]


def test_database_reads_spark_conf_and_hides_password_in_repr(spark):
    # Dummy URL and password.
    options = {
        "url": "jdbc:postgresql://db.example/dwh",
        "schema": "rates",
        "password": "made-up",
    }
    with settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        database = Database.of(spark)
    assert database == Database(options["url"], "rates", {"password": "made-up"})
    assert "made-up" not in repr(database)
