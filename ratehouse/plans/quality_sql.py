"""Expected results of the data quality reports, in DuckDB SQL."""

from ratehouse.plans.common_sql import PRICED

BRONZE_QUALITY_DAILY = """
SELECT feed, run_at::DATE AS run_date, count(*) AS quotes,
       count(*) FILTER (coalesce(casa, '') = '' OR coalesce(moneda, '') = '') AS missing_key,
       count(*) FILTER (length(casa) > 50 OR length(moneda) > 50) AS long_text,
       count(*) FILTER (fecha_actualizacion IS NULL) AS missing_time,
       count(*) FILTER (compra IS NULL OR isnan(compra)) AS missing_compra,
       count(*) FILTER (venta IS NULL OR isnan(venta)) AS missing_venta,
       count(*) FILTER (compra <= 0 OR venta <= 0) AS nonpositive_price,
       count(*) FILTER (
           compra > 0 AND venta > 0 AND NOT isnan(compra) AND NOT isnan(venta) AND compra > venta
       ) AS crossed_prices,
       count(*) FILTER (fecha_actualizacion > run_at) AS future_time
FROM bronze_quotes GROUP BY 1, 2
"""

FEED_DISAGREEMENTS = f"""
WITH {PRICED},
sides AS (
    FROM placed WHERE NOT isnan(venta) QUALIFY quote_id = max(quote_id) OVER (
        PARTITION BY casa, moneda, fecha_actualizacion, feed = 'general'
    )
)
SELECT casa, moneda, fecha_actualizacion, b.feed AS single_feed,
       a.quote_id AS listing_quote_id, b.quote_id AS single_quote_id,
       a.venta AS listing_venta, b.venta AS single_venta
FROM sides a JOIN sides b USING (casa, moneda, fecha_actualizacion)
WHERE a.feed = 'general' AND b.feed != 'general' AND a.venta != b.venta
"""

SERIES_FRESHNESS = f"""
WITH {PRICED},
steps AS (
    SELECT casa, moneda, t, lag(t) OVER (PARTITION BY casa, moneda ORDER BY t) AS earlier
    FROM (SELECT DISTINCT casa, moneda, fecha_actualizacion AS t FROM placed)
    WHERE t <= TIMESTAMP '2024-03-01'
)
SELECT casa, moneda, count(*) AS updates, max(t) AS last_update,
       (epoch_us(TIMESTAMP '2024-03-01') - epoch_us(max(t))) // 1000000 AS age_seconds,
       max(epoch_us(t) - epoch_us(earlier)) // 1000000 AS longest_gap_seconds,
       age_seconds > 86400 AS stale
FROM steps GROUP BY 1, 2
"""

LATE_ARRIVALS_BY_PARTITION = """
SELECT feed, fecha, count(*) AS quotes, count(DISTINCT run_at) AS runs,
       count(*) FILTER (run_at::DATE > fecha) AS late_quotes, last_run_at,
       greatest(last_run_at::DATE - fecha, 0)::INT AS max_days_late,
       count(*) FILTER (run_at < last_run_at) AS lost_on_replace
FROM (SELECT *, max(run_at) OVER (PARTITION BY feed, fecha) AS last_run_at FROM bronze_quotes)
WHERE fecha IS NOT NULL
GROUP BY feed, fecha, last_run_at
"""

BRONZE_MISSING_HOURS = """
SELECT feed, covered + INTERVAL 1 HOUR AS gap_start,
       lead(covered) OVER (PARTITION BY feed ORDER BY covered) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (SELECT DISTINCT feed, date_trunc('hour', run_at) AS covered FROM bronze_quotes)
QUALIFY missing_hours > 0
"""

CASA_STANDARD_NAMES = """
WITH spellings AS (
    SELECT casa, count(*) AS quotes,
           regexp_replace(trim(lower(nfc_normalize(casa)), ' '), ' +', ' ', 'g') AS match_key
    FROM bronze_quotes GROUP BY casa
)
SELECT casa, match_key,
       first(casa) OVER (PARTITION BY match_key ORDER BY quotes DESC, casa) AS standard_casa, quotes
FROM spellings WHERE match_key != ''
"""

PRICE_OUTLIERS = """
SELECT quote_id, casa, moneda, fecha, venta,
       median(venta) OVER (PARTITION BY moneda, fecha) AS median_venta,
       venta / median_venta AS ratio
FROM bronze_quotes
WHERE moneda IS NOT NULL AND fecha IS NOT NULL AND isfinite(venta) AND venta > 0
QUALIFY venta > 2 * median_venta OR venta < median_venta / 2
"""

APPROX_BUSIEST_SERIES = """
SELECT casa, moneda, count(*) AS quotes_estimate, (sum(count(*)) OVER ())::BIGINT AS total_quotes
FROM bronze_quotes WHERE casa IS NOT NULL AND moneda IS NOT NULL
GROUP BY casa, moneda QUALIFY 100 * quotes_estimate >= total_quotes
"""

# Exact baselines for the two sketch-based approximations.

EXACT_DISTINCT_UPDATES = f"""
WITH {PRICED}
SELECT feed, grain, date_trunc(grain, run_at)::DATE AS period_start, count(*) AS quotes,
       count(DISTINCT (casa, moneda)) AS series,
       count(DISTINCT (casa, moneda, fecha_actualizacion)) AS updates
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM placed)
GROUP BY 1, 2, 3
"""

SORTED_SPREADS = """
SELECT moneda, date_trunc('month', fecha)::DATE AS month_start,
       list_sort(list((venta - compra) / venta)) AS spreads
FROM bronze_quotes
WHERE moneda IS NOT NULL AND fecha IS NOT NULL
  AND isfinite(venta) AND compra > 0 AND compra <= venta
GROUP BY 1, 2
"""
