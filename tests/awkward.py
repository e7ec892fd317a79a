"""Small input tables with many ties, nulls, numeric and text edge cases, and one skewed key.

All data here is synthetic, including the corrupted payloads.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

EXCHANGE_HOUSES = ["blue"] * 8 + ["oficial"] * 5 + ["norte"] * 3 + ["sur"] * 2
EDGE_CASE_HOUSES = [
    None,
    "",
    " ",
    "Blue",
    " blue  ",
    "peña",
    "pen\N{COMBINING TILDE}a",
    "ALL",
    "ｚ",
]
LONG_HOUSE_NAMES = ["😀" * 50, "x" * 51]
CURRENCIES = ["USD"] * 12 + ["KRV"] * 5 + ["usd", "ALL", "", None]
FEEDS = ["general"] * 5 + ["blue"] * 3 + ["oficial"] * 2 + ["007", "a/b c", ""]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0, 1000.0, 9.5]

TIMESTAMP_STRINGS = [
    "2024-03-10T02:30:00",
    "2024-03-04T23:59:59.999999-03:00",
    "2024-03-05T00:10:00.5+05:30",
    "2024-03-05T00:10:00-00:30",
    "2024-02-29T12:00:00Z",
    "2024-03-07T09:00:00.000Z",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    1709550000,
    "2023-02-29T12:00:00Z",
    "2024-03-04T24:00:00",
    "2024-03-04T10:00:60",
    "2024-03-04 10:00:00",
    "2024-03-04T10:00:00.1234567Z",
    "2024-03-04T10:00:00Z\n",
    "2024-03-04T10:00:00+0300",
    "1500-01-01T00:00:00",
    {"at": "2024-03-04T10:00:00"},
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    '"ok"',
    "7",
    "[]",
    "{}",
    "[{}, 1]",
    "[[{}]]",
    "[null]",
]
MALFORMED_PAYLOADS = [
    "<html>",
    '{"casa": "bl',
    "{} {}",
    "{},{}",
    "{}]",
    "{'casa': 1}",
    '{"a": 01}',
]

_TYPES = {
    pa.int64(): "request_id response_id quote_id id id_scd2 event_id",
    pa.int32(): "attempt elapsed_ms http_status hora",
    pa.float64(): "compra venta value",
    pa.string(): "feed base_url endpoint error_text payload casa moneda nombre",
    pa.bool_(): "es_actual",
    pa.date32(): "fecha fecha_inicio fecha_fin",
    pa.timestamp(
        "us"
    ): "run_at received_at fecha_actualizacion fecha_actualizacion_dwh load_at ts",
    pa.list_(pa.struct({"param": pa.string(), "val": pa.string()})): "params",
}


def tables(seed: int) -> dict[str, pa.Table]:
    """Generate all input tables deterministically from ``seed``."""
    rng = Random(seed)
    requests = _generate_requests(rng)
    batches = _table(_generate_batches(rng))
    fecha_timestamps = batches["fecha"].cast(pa.timestamp("us"))
    return {
        "api_requests": _table(requests),
        "api_responses": _table(_generate_responses(rng, requests)),
        "bronze_quotes": _table(_generate_quotes(rng)),
        "silver_batches": batches.set_column(
            batches.schema.names.index("fecha"), "fecha", fecha_timestamps
        ),
        "staging_rates": _table(
            [_generate_rate(rng, key) for key in rng.sample(range(-3, 70), 50)]
        ),
        "rates_scd1": _table(_generate_current_rates(rng)),
        "rates_scd2": _table(_generate_versions(rng)),
        "events": _table(_generate_events(rng)),
    }


def write(tables_by_name: dict[str, pa.Table], folder: Path) -> str:
    """Write each table to a Parquet file in ``folder`` and return the folder's path."""
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def _table(rows: list[dict]) -> pa.Table:
    column_types = {
        name: dtype for dtype, names in _TYPES.items() for name in names.split()
    }
    return pa.Table.from_pylist(
        rows, pa.schema({name: column_types[name] for name in rows[0]})
    )


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_quote_values(rng: Random) -> dict:
    return {
        "casa": _maybe_edge_case(
            rng, rng.choice(EXCHANGE_HOUSES), EDGE_CASE_HOUSES + LONG_HOUSE_NAMES
        ),
        "moneda": rng.choice(CURRENCIES),
        "compra": _maybe_edge_case(
            rng, rng.choice([90.0, 95.5, 100.0]), EDGE_CASE_PRICES
        ),
        "venta": _maybe_edge_case(
            rng, rng.choice([100.0, 100.0, 105.0, 110.25]), EDGE_CASE_PRICES, 0.25
        ),
    }


def _generate_timestamp(rng: Random) -> datetime:
    day = rng.choice([0, 1, *range(20, 32), 35, *range(43, 49), 59, 60])
    minute = rng.choice([0, 0, 1, 30, 60, 200, 1439])
    return datetime(2024, 1, 1) + timedelta(days=day, minutes=minute)


def _generate_quotes(rng: Random) -> list[dict]:
    rows, wrong_dates = [], [None, date(2024, 1, 22)]
    for quote_id, run_at in enumerate(
        sorted(_generate_timestamp(rng) for _ in range(900)), start=-5
    ):
        age = timedelta(hours=rng.choice([0, 0, 0.5, 1, 24, 25, 240, -3]))
        updated_at = run_at - age - timedelta(microseconds=rng.choice([0, 0, 1]))
        updated_at = _maybe_edge_case(
            rng, updated_at, [None, datetime(1970, 1, 1)], 0.05
        )
        rows.append(
            {"quote_id": quote_id, "feed": rng.choice(FEEDS), "run_at": run_at}
            | _generate_quote_values(rng)
            | {
                "nombre": rng.choice(["Calle", None]),
                "fecha_actualizacion": updated_at,
                "fecha": _maybe_edge_case(
                    rng, updated_at and updated_at.date(), wrong_dates, 0.1
                ),
                "hora": updated_at and updated_at.hour,
            }
        )
    return rng.sample(rows, len(rows))


def _generate_events(rng: Random) -> list[dict]:
    rows = [
        {
            "event_id": rng.randrange(40),
            "ts": _maybe_edge_case(
                rng, _generate_timestamp(rng), [None, datetime(1960, 1, 1)]
            ),
            "value": _maybe_edge_case(rng, 12.5, EDGE_CASE_PRICES),
        }
        for _ in range(100)
    ]
    return rows + rows[:1] * 40


def _generate_requests(rng: Random) -> list[dict]:
    param_strings = ["a", "", None, "a b", "*~-._", "ñ/&=+%😀"]
    return [
        {
            "request_id": request_id,
            "run_at": datetime(2024, 3, rng.choice([1, 5, 6, 10]), rng.randrange(4)),
            "feed": rng.choice(FEEDS),
            "base_url": rng.choice(["https://a.example", "https://a.example//", ""]),
            "endpoint": rng.choice(["/v2/rates", "v2/rates/", "//x", ""]),
            "params": _maybe_edge_case(
                rng,
                [
                    {
                        "param": rng.choice(param_strings),
                        "val": rng.choice(param_strings),
                    }
                    for _ in range(2)
                ],
                [None, [], [None]],
            ),
        }
        for request_id in range(120)
    ]


def _generate_record(rng: Random) -> dict:
    record = {
        "casa": _maybe_edge_case(
            rng,
            rng.choice(EXCHANGE_HOUSES),
            [17, ["blue"], *EDGE_CASE_HOUSES, *LONG_HOUSE_NAMES],
        ),
        "moneda": rng.choice(CURRENCIES),
        "nombre": rng.choice(['dice "hola"\n', "Calle", False]),
        "compra": rng.choice([90, 95.5, None, "s/d", 1e-7, 10**20]),
        "venta": rng.choice([100, 100.0, 105.25, 1e300, None, "100", "NaN", True]),
        "fechaActualizacion": _maybe_edge_case(
            rng, rng.choice(TIMESTAMP_STRINGS), EDGE_CASE_TIMESTAMPS, 0.25
        ),
        "variacion": rng.choice([0.25, -1, "0"]),
        "etiquetas": rng.choice(
            [[], ["a", "b"], ["a", 1], ["a", None], [None], "a", [["a"]]]
        ),
        "fuente": rng.choice(
            [None, "manual", {}, [{"zona": "x"}], {"zona": 1, "cupo": 5}]
            + [
                {
                    "zona": "Sur",
                    "cupo": {"minimo": 1, "maximo": "2", "mas": {"hondo": None}},
                }
            ]
            * 3
        ),
    }
    record |= _maybe_edge_case(
        rng, {}, [{"Casa": "x"}, {"feed": 1}, {"a.b c`": [1]}, {"fecha": "hoy"}]
    )
    sampled_fields = rng.sample(list(record), len(record) - rng.choice([0, 0, 1, 2]))
    return {name: record[name] for name in sampled_fields}


def _generate_responses(rng: Random, requests: list[dict]) -> list[dict]:
    rows = []
    unknown_request = requests[0] | {"request_id": -1}
    for response_id, request in enumerate(
        rng.choices([*requests, unknown_request], k=220)
    ):
        records = [_generate_record(rng) for _ in range(rng.choice([1, 1, 2, 5]))]
        body = json.dumps(
            records if len(records) > 1 else records[0],
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        delay = timedelta(seconds=rng.choice([-1, 0, 5, 600, 600.000001]))
        rows.append(
            {
                "response_id": response_id,
                "request_id": request["request_id"],
                "attempt": rng.choice([1, 1, 2]),
                "feed": request["feed"],
                "run_at": request["run_at"],
                "received_at": request["run_at"] + delay,
                "elapsed_ms": _maybe_edge_case(rng, rng.randrange(5), [None], 0.3),
                "http_status": _maybe_edge_case(rng, 200, [None, 399, 400, 503]),
                "error_text": _maybe_edge_case(rng, None, ["", "read timed out"], 0.08),
                "payload": _maybe_edge_case(
                    rng, body, EDGE_CASE_PAYLOADS + MALFORMED_PAYLOADS, 0.3
                ),
            }
        )
    return rows + rng.choices(rows, k=30) + rows[:1] * 60


def _day(rng: Random) -> date | None:
    offset = rng.choice([-200, -93, -40, -1, 0, 10, 29, 30, 31, 45, 59, 60, 90])
    return _maybe_edge_case(rng, date(2024, 1, 1) + timedelta(days=offset), [None])


def _generate_rate(rng: Random, key: int | None) -> dict:
    return {"id": key} | _generate_quote_values(rng) | {"fecha": _day(rng), "hora": 9}


def _generate_current_rates(rng: Random) -> list[dict]:
    return [
        _generate_rate(rng, key)
        | {"fecha_actualizacion_dwh": datetime(2024, 2, rng.choice([1, 2]))}
        for key in rng.sample(range(60), 45)
    ]


def _generate_versions(rng: Random) -> list[dict]:
    rows = []
    for surrogate_key in rng.sample(range(1000), 300):
        key = _maybe_edge_case(rng, rng.randrange(55), [1], 0.35)
        series_override = {
            "casa": f"casa {key + rng.choice([0, 0, 1])}",
            "moneda": "USD",
        }
        rows.append(
            {"id_scd2": surrogate_key, "id": key}
            | _generate_quote_values(rng)
            | (series_override if key > 15 else {})
            | {
                "fecha_inicio": _day(rng),
                "fecha_fin": _day(rng),
                "es_actual": rng.random() < 0.3,
            }
        )
    return rows


def _generate_batches(rng: Random) -> list[dict]:
    rows = []
    defects = [
        None,
        None,
        {"id": None},
        None,
        {},
        None,
        None,
        {"id": 99, "moneda": "m" * 51},
    ]
    for batch_index, defect in enumerate(defects):
        batch = [_generate_rate(rng, key) for key in rng.sample(range(-3, 80), 50)]
        batch = [row for row in batch if len(row["casa"] or "") <= 50]
        if defect is not None:
            batch.append(batch[0] | defect)
        load_at = datetime(2024, 3, 9, 2, 30) + timedelta(hours=8 * batch_index)
        rows += [row | {"load_at": load_at} for row in batch]
    return rows
