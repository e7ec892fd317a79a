"""Expected results of the individual load steps, in DuckDB SQL."""

from ratehouse.plans.bronze_sql import INCREMENTAL_QUOTES
from ratehouse.plans.common_sql import ACCEPTED, FILLED
from ratehouse.plans.loads_sql import LOAD_SCD1, MERGED, WAREHOUSE_PROVISION

PARQUET_SCAN = "SELECT * FROM silver_batches"

PARQUET_OVERWRITE = f"""
WITH {FILLED}
SELECT feed, casa, moneda, compra, venta, fecha, hora, quote_id FROM filled
"""

PARQUET_WRITE_PARTITIONED = "SELECT *, run_at::DATE AS run_date FROM api_responses"

PARQUET_SCAN_PARTITIONED = """
SELECT fecha, count(*) AS quotes, max(quote_id) AS last_quote_id FROM bronze_quotes GROUP BY fecha
"""

LOAD_INCREMENTAL = f"""
WITH {INCREMENTAL_QUOTES}
SELECT quote_id, feed, run_at, casa, moneda, compra, venta, fecha_actualizacion FROM advancing
"""

LOAD_SNAPSHOT = """
SELECT *, load_at::DATE AS run_date, hour(load_at)::INT AS run_hour FROM silver_batches
"""

PROJECT_COLUMNS = "SELECT casa, moneda, compra, venta, fecha, hora FROM bronze_quotes"

FILL_MISSING = f"WITH {FILLED} SELECT quote_id, casa, moneda, compra, venta FROM filled"

DERIVE_DATE_HOUR = """
SELECT quote_id, fecha_actualizacion, fecha_actualizacion::DATE AS fecha,
       hour(fecha_actualizacion)::INT AS hora
FROM bronze_quotes
"""

CONFORM_TYPES = """
SELECT load_at, id, casa, moneda, compra, venta, fecha::DATE AS fecha, hora FROM silver_batches
"""

AUDIT_STAMP = """
SELECT *, TIMESTAMP '2024-03-01 12:00:00' AS fecha_actualizacion_dwh FROM staging_rates
"""

SEQUENCE_ID = """
SELECT quote_id, fecha, row_number() OVER (ORDER BY fecha NULLS FIRST, quote_id) AS id
FROM bronze_quotes
"""

SURROGATE_KEY = f"WITH {MERGED} SELECT id, id_scd2 FROM opened"

TAIL_N = (
    "SELECT * FROM bronze_quotes ORDER BY fecha DESC NULLS LAST, quote_id DESC LIMIT 7"
)

LATEST_PER_KEY = """
SELECT casa, moneda, fecha_actualizacion, quote_id, compra, venta FROM bronze_quotes
QUALIFY row_number() OVER (
    PARTITION BY casa, moneda ORDER BY fecha_actualizacion DESC NULLS LAST, quote_id DESC
) = 1
"""

ENSURE_TABLE = f"""
SELECT table_name, string_agg(column_name || ' ' || data_type, ', ' ORDER BY column_no) AS layout,
       table_rows
FROM ({WAREHOUSE_PROVISION}) GROUP BY table_name, table_rows
"""

TRUNCATE_RELOAD = f"""
WITH {ACCEPTED}
SELECT * EXCLUDE (load_at) FROM accepted QUALIFY load_at = max(load_at) OVER ()
UNION ALL
SELECT * FROM staging_rates WHERE NOT EXISTS (FROM accepted)
"""

JDBC_APPEND = "SELECT *, TIMESTAMP '2024-03-01 12:00:00' AS load_at FROM staging_rates"

SCD1_UPSERT = LOAD_SCD1

SCD2_CLOSE_CHANGED = f"WITH {MERGED} SELECT * FROM stored"

SCD2_INSERT_NEW = f"""
WITH {MERGED}
SELECT * EXCLUDE (id_scd2) FROM opened WHERE id NOT IN (SELECT id FROM rates_scd2)
"""

SCD2_MERGE = f"WITH {MERGED} FROM stored UNION ALL BY NAME FROM opened"
