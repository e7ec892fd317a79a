"""Expected results of the streaming jobs after processing all available input, in DuckDB SQL."""

from ratehouse.plans.common_sql import DECODED, FILLED, PRICED
from ratehouse.plans.polling_sql import REST_FETCH

POLL_LIVE_ENDPOINTS = f"""
SELECT run_at::DATE AS run_date, run_at, fetched.*
FROM ({REST_FETCH}) fetched JOIN api_requests USING (request_id)
"""

STREAM_INGEST_BRONZE = f"""
WITH {DECODED}
SELECT response_id, pos, feed, casa, moneda, compra, venta, fecha_actualizacion, fecha, hora
FROM decoded WHERE fecha_actualizacion IS NOT NULL
"""

STREAM_OVERDUE_REQUESTS = """
SELECT request_id, feed, base_url, run_at, run_at + INTERVAL 10 MINUTE AS deadline
FROM api_requests q
WHERE NOT EXISTS (
    FROM api_responses r
    WHERE r.request_id = q.request_id AND error_text IS NULL AND http_status < 400
      AND received_at BETWEEN q.run_at AND q.run_at + INTERVAL 10 MINUTE
)
"""

STREAM_DISTINCT_UPDATES = f"""
WITH {FILLED}
SELECT DISTINCT casa, moneda, fecha_actualizacion, compra, venta FROM usable
"""

STREAM_HOURLY_CANDLES = f"""
WITH {PRICED}
SELECT casa, moneda, date_trunc('hour', fecha_actualizacion) AS hour_start,
       first(venta ORDER BY fecha_actualizacion, quote_id) AS open_venta,
       max(venta) AS high_venta, min(venta) AS low_venta,
       last(venta ORDER BY fecha_actualizacion, quote_id) AS close_venta, count(*) AS quotes
FROM priced GROUP BY 1, 2, 3
"""

STREAM_SCD1_CURRENT_RATES = f"""
WITH {FILLED}
SELECT casa, moneda, quote_id, compra, venta, fecha_actualizacion
FROM usable WHERE length(casa) <= 50 AND length(moneda) <= 50
QUALIFY row_number() OVER (
    PARTITION BY casa, moneda ORDER BY fecha_actualizacion DESC, quote_id DESC
) = 1
"""

STREAM_SCD2_HISTORY = f"""
WITH {FILLED},
offers AS (
    FROM usable QUALIFY row_number() OVER (
        PARTITION BY casa, moneda, run_at ORDER BY fecha_actualizacion DESC, quote_id DESC
    ) = 1
),
fresh AS (
    FROM offers QUALIFY coalesce(fecha_actualizacion > max(fecha_actualizacion) OVER (
        PARTITION BY casa, moneda ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
openers AS (
    FROM fresh
    QUALIFY venta IS DISTINCT FROM lag(venta) OVER (PARTITION BY casa, moneda ORDER BY run_at)
)
SELECT casa, moneda, row_number() OVER by_run AS version_no, quote_id, compra, venta,
       if(version_no = 1, fecha_actualizacion, run_at)::DATE AS fecha_inicio,
       (lead(run_at) OVER by_run)::DATE AS fecha_fin, fecha_fin IS NULL AS es_actual
FROM openers WINDOW by_run AS (PARTITION BY casa, moneda ORDER BY run_at)
"""

STREAM_PRICE_JUMP_ALERTS = f"""
WITH {PRICED},
fresh AS (
    FROM priced QUALIFY coalesce(fecha_actualizacion > max(fecha_actualizacion) OVER (
        PARTITION BY casa, moneda ORDER BY quote_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT quote_id, casa, moneda, fecha_actualizacion,
       lag(venta) OVER (PARTITION BY casa, moneda ORDER BY quote_id) AS previous_venta,
       venta, venta / previous_venta AS ratio
FROM fresh QUALIFY greatest(venta, previous_venta) / least(venta, previous_venta) > 1.05
"""
