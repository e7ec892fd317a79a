"""DuckDB reference queries for the model outputs that can be reproduced exactly."""

from ratehouse.plans.common_sql import CLOSES, PRICED
from ratehouse.plans.market_sql import UPDATES

HOUSE_MARKUPS = f"""
WITH RECURSIVE {CLOSES},
fits AS (
    SELECT 0 AS step, casa, count(*) AS n, 0::DOUBLE AS markup FROM closes GROUP BY casa
    UNION ALL
    SELECT step + 1, casa, count(*), avg(ln(close_venta) - market)
    FROM (
        SELECT *, avg(ln(close_venta) - markup) OVER (PARTITION BY moneda, fecha) AS market
        FROM closes JOIN fits USING (casa) WHERE step < 10
    )
    GROUP BY step, casa
)
SELECT casa, n AS closes, exp(markup) AS markup_factor FROM fits WHERE step = 10
"""

OFFICIAL_PASS_THROUGH = f"""
WITH {CLOSES},
pairs AS (
    SELECT c.casa, moneda, ln(c.close_venta) AS y, ln(o.close_venta) AS x
    FROM closes c JOIN closes o USING (moneda, fecha)
    WHERE c.casa != 'oficial' AND o.casa = 'oficial'
)
SELECT casa, moneda, count(*) AS paired_days, regr_slope(y, x) AS elasticity,
       corr(y, x) ** 2 AS r_squared
FROM pairs GROUP BY 1, 2
HAVING count(*) >= 10 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
"""

# Expected output rows for the ML models, excluding prediction columns.

HELD_OUT_CLOSES = f"""
WITH {CLOSES}
SELECT *, lag(close_venta) OVER (PARTITION BY casa, moneda ORDER BY fecha) AS previous_venta
FROM closes QUALIFY fecha >= '2024-02-15' AND previous_venta IS NOT NULL
"""

HELD_OUT_UPDATES = f"""
WITH {UPDATES}
SELECT quote_id, casa, moneda,
       venta != lag(venta) OVER (PARTITION BY casa, moneda ORDER BY fecha_actualizacion) AS changed
FROM updates QUALIFY fecha_actualizacion >= '2024-02-15' AND changed IS NOT NULL
"""

BUY_PRICES_TO_ESTIMATE = """
SELECT quote_id, casa, moneda, venta, if(isnan(compra), NULL, compra) AS known_compra
FROM bronze_quotes
WHERE casa IS NOT NULL AND moneda IS NOT NULL AND isfinite(venta) AND venta > 0
  AND (known_compra IS NULL OR isfinite(compra) AND compra > 0 AND run_at >= '2024-02-15')
"""

SERIES_STYLES = f"""
WITH {PRICED},
kept AS (
    FROM priced WHERE compra > 0 AND compra <= venta
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY casa, moneda, fecha_actualizacion)
),
steps AS (
    SELECT *, venta != lag(venta) OVER (PARTITION BY casa, moneda ORDER BY fecha_actualizacion)
                  AS changed
    FROM kept
)
SELECT casa, moneda, median((venta - compra) / venta) AS median_spread,
       avg(changed::INT) AS change_share
FROM steps GROUP BY 1, 2 HAVING count(*) >= 10
"""
