"""DuckDB reference queries for the market jobs."""

from ratehouse.plans.common_sql import CLOSES, PRICED

# ``updates`` CTE: the latest priced quote per series and update time.
UPDATES = f"""{PRICED},
updates AS (
    FROM priced
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY casa, moneda, fecha_actualizacion)
)"""

DAILY_CANDLES = f"""
WITH {UPDATES}
SELECT casa, moneda, fecha_actualizacion::DATE AS fecha,
       first(venta ORDER BY fecha_actualizacion) AS open_venta,
       max(venta) AS high_venta, min(venta) AS low_venta,
       last(venta ORDER BY fecha_actualizacion) AS close_venta, count(*) AS updates
FROM updates GROUP BY 1, 2, 3
"""

DAILY_RATE_CALENDAR = f"""
WITH {CLOSES},
days AS (
    SELECT casa, moneda,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT casa, moneda FROM closes)
)
SELECT c.casa, c.moneda, d AS fecha, close_venta AS venta, (d - c.fecha)::INT AS age_days
FROM days ASOF JOIN closes c ON c.casa = days.casa AND c.moneda = days.moneda AND c.fecha <= d
"""

TIME_WEIGHTED_DAILY_RATE = f"""
WITH {PRICED},
spans AS (
    SELECT casa, moneda, venta, fecha_actualizacion AS since,
           lead(fecha_actualizacion, 1, TIMESTAMP 'infinity') OVER (
               PARTITION BY casa, moneda ORDER BY fecha_actualizacion, quote_id
           ) AS till
    FROM priced
),
pieces AS (
    SELECT *, epoch_us(least(till, fecha + INTERVAL 1 DAY))
                  - epoch_us(greatest(since, fecha::TIMESTAMP)) AS micros
    FROM spans JOIN (SELECT DISTINCT casa, moneda, since::DATE AS fecha FROM spans)
        USING (casa, moneda)
)
SELECT casa, moneda, fecha, sum(venta * micros) / sum(micros) AS avg_venta,
       sum(micros) / 1e6 AS covered_seconds
FROM pieces WHERE micros > 0 GROUP BY 1, 2, 3
"""

ROLLING_RATE_STATS = f"""
WITH {CLOSES},
moves AS (
    SELECT *, ln(close_venta / lag(close_venta) OVER series) AS r
    FROM closes WINDOW series AS (PARTITION BY casa, moneda ORDER BY fecha)
)
SELECT casa, moneda, fecha, close_venta, count(*) OVER recent AS closes_7d,
       avg(close_venta) OVER recent AS avg_7d, sqrt(avg(r * r) OVER recent) AS volatility_7d,
       close_venta / max(close_venta) OVER (PARTITION BY casa, moneda ORDER BY fecha)
           AS share_of_peak
FROM moves WINDOW recent AS (
    PARTITION BY casa, moneda ORDER BY fecha RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
)
"""

TOP_DAILY_MOVERS = f"""
WITH {CLOSES},
moves AS (
    SELECT b.*, a.close_venta AS previous_venta,
           greatest(a.close_venta, b.close_venta) / least(a.close_venta, b.close_venta)
               AS move_factor
    FROM closes a JOIN closes b ON a.casa = b.casa AND a.moneda = b.moneda AND a.fecha + 1 = b.fecha
    WHERE a.close_venta != b.close_venta
)
SELECT moneda, fecha,
       row_number() OVER (PARTITION BY moneda, fecha ORDER BY move_factor DESC, casa)::INT AS place,
       casa, previous_venta, close_venta, move_factor
FROM moves QUALIFY place <= 5
"""

BEST_PRICES_HOURLY = f"""
WITH {PRICED},
offers AS (
    SELECT *, date_trunc('hour', fecha_actualizacion) AS hour_start
    FROM priced WHERE compra > 0 AND compra <= venta
    QUALIFY row_number() OVER (
        PARTITION BY casa, moneda, hour_start ORDER BY fecha_actualizacion DESC, quote_id DESC
    ) = 1
)
SELECT moneda, hour_start, count(*) AS houses,
       min(venta) AS best_venta, first(casa ORDER BY venta, casa) AS seller,
       max(compra) AS best_compra, first(casa ORDER BY compra DESC, casa) AS buyer
FROM offers GROUP BY 1, 2
"""

CROSS_RATES_DAILY = f"""
WITH {CLOSES},
rates AS (
    SELECT a.moneda AS base_moneda, b.moneda AS quote_moneda, fecha,
           a.close_venta / b.close_venta AS rate
    FROM closes a JOIN closes b USING (casa, fecha) WHERE a.moneda < b.moneda
)
SELECT base_moneda, quote_moneda, fecha, count(*) AS houses,
       min(rate) AS min_rate, median(rate) AS median_rate, max(rate) AS max_rate
FROM rates GROUP BY 1, 2, 3
"""

SPREAD_CUBE = """
WITH spreads AS (
    SELECT casa, moneda AS m, feed AS f, strftime(fecha, '%Y-%m') AS q,
           (venta - compra) / venta AS spread
    FROM bronze_quotes
    WHERE casa IS NOT NULL AND moneda IS NOT NULL AND fecha IS NOT NULL
      AND isfinite(venta) AND compra > 0 AND compra <= venta
)
SELECT grouping(m, f, q)::INT AS total_level, coalesce(m, 'ALL') AS moneda,
       coalesce(f, 'ALL') AS feed, coalesce(q, 'ALL') AS quote_month, count(*) AS quotes,
       count(DISTINCT casa) AS houses, avg(spread) AS avg_spread, max(spread) AS max_spread
FROM spreads GROUP BY CUBE (m, f, q) HAVING count(*) > 0
"""

GAP_TO_OFFICIAL = f"""
WITH {UPDATES}
SELECT q.quote_id, q.casa, q.moneda, q.fecha_actualizacion, q.venta,
       o.fecha_actualizacion AS oficial_at, o.venta AS oficial_venta, q.venta / o.venta AS gap_ratio
FROM (FROM priced WHERE casa != 'oficial') q
ASOF LEFT JOIN (FROM updates WHERE casa = 'oficial') o
    ON o.moneda = q.moneda AND o.fecha_actualizacion <= q.fecha_actualizacion
"""

CONVERT_AMOUNTS_ASOF = f"""
WITH {UPDATES}
SELECT event_id, ts, value, o.venta AS oficial_venta, b.venta AS blue_venta,
       value * o.venta AS oficial_amount, value * b.venta AS blue_amount
FROM events
ASOF LEFT JOIN (FROM updates WHERE casa = 'oficial' AND moneda = 'USD') o
    ON o.fecha_actualizacion <= ts
ASOF LEFT JOIN (FROM updates WHERE casa = 'blue' AND moneda = 'USD') b
    ON b.fecha_actualizacion <= ts
"""
