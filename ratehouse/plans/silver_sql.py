"""Expected results of the silver jobs, in DuckDB SQL."""

from ratehouse.plans.common_sql import FILLED

SILVER_FULL_HISTORY = f"""
WITH {FILLED},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY fecha NULLS FIRST, quote_id) AS id
    FROM filled
)
SELECT feed, id, casa, moneda, compra, venta, fecha::TIMESTAMP AS fecha, hora FROM numbered
"""

BRONZE_TO_SILVER = f"""{SILVER_FULL_HISTORY}
QUALIFY id > max(id) OVER (PARTITION BY feed) - if(feed = 'general', 7, 1)
"""

BRONZE_TO_SILVER_LATEST = f"""{SILVER_FULL_HISTORY}
WHERE casa IS NOT NULL AND moneda IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, casa, moneda ORDER BY fecha_actualizacion DESC NULLS LAST, quote_id DESC
) = 1
"""
