"""DuckDB reference queries for the warehouse load jobs."""

from ratehouse.plans.common_sql import ACCEPTED, DECODED, FILLED

# ``landed`` CTE: records with a valid timestamp, tagged with the number of the run that loads them.
_LANDED = f"""{DECODED},
runs(run, load_date) AS (VALUES (1, DATE '2024-03-06'), (2, DATE '2024-03-11')),
landed AS (
    SELECT feed, response_id, pos, casa, moneda, coalesce(compra, 0) AS compra,
           coalesce(venta, 0) AS venta, fecha_actualizacion, fecha,
           if(run_at < '2024-03-06', 1, 2) AS landed_in
    FROM decoded WHERE fecha IS NOT NULL
)"""


def _warehouse_cte(merge_keys: str) -> str:
    """Build the ``warehouse`` CTE, which merges ``staged`` on ``merge_keys`` in run order."""
    return f"""
    kept AS (
        FROM staged WINDOW by_run AS (PARTITION BY feed, {merge_keys} ORDER BY run)
        QUALIFY if(feed = 'general', lead(run) OVER by_run IS NULL,
                   venta IS DISTINCT FROM lag(venta) OVER by_run)
    ),
    warehouse AS (
        SELECT * REPLACE (if(row_number() OVER by_run = 1, fecha, load_date) AS fecha),
               row_number() OVER by_run AS version_no, lead(load_date) OVER by_run AS fecha_fin,
               if(feed = 'general', NULL, lead(run) OVER by_run IS NULL) AS es_actual
        FROM kept WINDOW by_run AS (PARTITION BY feed, {merge_keys} ORDER BY run)
    )"""


ETL_RUN_ALL_FEEDS = f"""
WITH {_LANDED},
bronze AS (
    FROM landed JOIN runs ON landed_in <= run
    QUALIFY landed_in = max(landed_in) OVER (PARTITION BY run, feed, fecha)
),
silver AS (
    SELECT *, row_number() OVER (PARTITION BY run, feed ORDER BY fecha, response_id, pos) AS id
    FROM bronze QUALIFY id > count(*) OVER (PARTITION BY run, feed) - if(feed = 'general', 7, 1)
),
staged AS (
    FROM silver QUALIFY
        count(*) FILTER (length(casa) > 50 OR length(moneda) > 50) OVER (PARTITION BY run, feed) = 0
),
{_warehouse_cte("id")}
SELECT feed, id, casa, moneda, compra, venta, fecha, fecha_fin, es_actual FROM warehouse
"""

ETL_RUN_BY_SERIES = f"""
WITH {_LANDED},
staged AS (
    FROM landed JOIN runs ON landed_in <= run
    WHERE length(casa) <= 50 AND length(moneda) <= 50
    QUALIFY row_number() OVER (
        PARTITION BY run, feed, casa, moneda
        ORDER BY fecha_actualizacion DESC, response_id DESC, pos DESC
    ) = 1
),
{_warehouse_cte("casa, moneda")}
SELECT feed, casa, moneda, version_no, compra, venta, fecha, fecha_fin, es_actual FROM warehouse
"""

LOAD_SCD1 = """
SELECT *, TIMESTAMP '2024-03-01 12:00:00' AS fecha_actualizacion_dwh FROM staging_rates
UNION ALL BY NAME
FROM rates_scd1 WHERE id NOT IN (SELECT id FROM staging_rates)
"""

# ``stored`` CTE: existing versions, with superseded ones closed. ``opened`` CTE: inserted versions.
MERGED = """
stored AS (
    SELECT v.* REPLACE (
        if(v.es_actual AND s.venta != v.venta, DATE '2024-03-01', v.fecha_fin) AS fecha_fin,
        if(s.venta != v.venta, false, v.es_actual) AS es_actual
    )
    FROM rates_scd2 v LEFT JOIN staging_rates s ON s.id = v.id
),
opened AS (
    SELECT (SELECT coalesce(max(id_scd2), 0) FROM rates_scd2) + row_number() OVER (ORDER BY id)
               AS id_scd2,
           id, casa, moneda, compra, venta,
           if(id IN (SELECT id FROM rates_scd2), DATE '2024-03-01', fecha) AS fecha_inicio,
           NULL::DATE AS fecha_fin, true AS es_actual
    FROM staging_rates WHERE id NOT IN (SELECT id FROM stored WHERE es_actual)
)"""

LOAD_SCD2 = f"""
WITH {MERGED}
SELECT id_scd2, id, row_number() OVER (PARTITION BY id ORDER BY id_scd2) AS version_no,
       casa, moneda, compra, venta, fecha_inicio, fecha_fin, es_actual
FROM (FROM stored UNION ALL BY NAME FROM opened)
"""

SCD1_REPLAY_BATCHES = f"""
WITH {ACCEPTED}
SELECT * RENAME (load_at AS fecha_actualizacion_dwh) FROM accepted
QUALIFY load_at = max(load_at) OVER (PARTITION BY id)
UNION ALL BY NAME
FROM rates_scd1 WHERE id NOT IN (SELECT id FROM accepted)
"""

SCD2_REPLAY_BATCHES = f"""
WITH RECURSIVE {ACCEPTED},
loads AS (SELECT *, dense_rank() OVER (ORDER BY load_at) AS step FROM accepted),
states AS (
    SELECT 0::BIGINT AS step, id_scd2, id, casa, moneda, compra, venta, fecha_inicio, fecha_fin,
           es_actual, 0::BIGINT AS opened_in
    FROM rates_scd2
    UNION ALL
    SELECT step, NULL, id, casa, moneda, compra, venta, fecha, NULL, true, step
    FROM loads WHERE id NOT IN (SELECT id FROM rates_scd2)
    QUALIFY step = min(step) OVER (PARTITION BY id)
    UNION ALL (
        WITH stored AS (
            SELECT v.* REPLACE (
                v.step + 1 AS step,
                if(v.es_actual AND s.venta != v.venta, s.load_at::DATE, v.fecha_fin) AS fecha_fin,
                if(s.venta != v.venta, false, v.es_actual) AS es_actual
            )
            FROM states v LEFT JOIN loads s ON s.id = v.id AND s.step = v.step + 1
            WHERE v.step < (SELECT max(step) FROM loads)
        )
        FROM stored
        UNION ALL
        SELECT step, NULL, id, casa, moneda, compra, venta, load_at::DATE, NULL, true, step
        FROM loads JOIN (
            SELECT id, step FROM stored GROUP BY id, step HAVING NOT bool_or(es_actual)
        ) USING (id, step)
    )
),
keyed AS (
    SELECT * REPLACE (coalesce(
        id_scd2,
        (SELECT coalesce(max(id_scd2), 0) FROM rates_scd2)
            + row_number() OVER (PARTITION BY opened_in = 0 ORDER BY opened_in, id)
    ) AS id_scd2)
    FROM states WHERE step = (SELECT coalesce(max(step), 0) FROM loads)
)
SELECT id_scd2, id, row_number() OVER (PARTITION BY id ORDER BY id_scd2) AS version_no,
       casa, moneda, compra, venta, fecha_inicio, fecha_fin, es_actual
FROM keyed
"""

CHECK_CONSTRAINTS = """
SELECT load_at, id, violation, count(*) AS bad_rows
FROM (
    SELECT load_at, id, 'null_id' AS violation FROM silver_batches WHERE id IS NULL
    UNION ALL
    SELECT load_at, id, 'duplicate_id' FROM silver_batches
    QUALIFY count(id) OVER (PARTITION BY load_at, id) > 1
    UNION ALL
    SELECT load_at, id, 'casa_too_long' FROM silver_batches WHERE length(casa) > 50
    UNION ALL
    SELECT load_at, id, 'moneda_too_long' FROM silver_batches WHERE length(moneda) > 50
)
GROUP BY 1, 2, 3
"""

LOAD_AUDIT_LOG = f"""
WITH {ACCEPTED},
insertions AS (
    FROM accepted WHERE id NOT IN (SELECT id FROM rates_scd1)
    QUALIFY load_at = min(load_at) OVER (PARTITION BY id)
),
loads AS (
    SELECT *, (SELECT count(*) FROM insertions i WHERE i.load_at = v.load_at) AS inserted
    FROM verdicts v
)
SELECT load_at, accepted, batch_rows, inserted, if(accepted, batch_rows - inserted, 0) AS updated,
       ((SELECT count(*) FROM rates_scd1) + sum(inserted) OVER (ORDER BY load_at))::BIGINT
           AS table_rows
FROM loads
"""

STAGING_DATABASE_RELOAD = f"""
WITH {ACCEPTED}
SELECT * EXCLUDE (load_at) FROM accepted QUALIFY load_at = max(load_at) OVER ()
"""

MERGE_CLASSIFY = """
SELECT coalesce(s.id, v.id) AS id,
       CASE WHEN count(s.id) = 0 THEN 'target_only'
            WHEN count(v.id) = 0 THEN 'new'
            WHEN NOT bool_or(es_actual) THEN 'reopened'
            WHEN bool_or(es_actual AND s.venta != v.venta) THEN 'changed'
            ELSE 'unchanged' END AS outcome,
       first(s.venta) AS staged_venta,
       last(v.venta ORDER BY id_scd2) FILTER (es_actual) AS current_venta,
       count(*) FILTER (es_actual) AS current_versions
FROM staging_rates s FULL JOIN rates_scd2 v ON s.id = v.id
GROUP BY 1
"""

HISTORY_DIFF_JOIN = """
SELECT id_scd2, id, s.casa, s.moneda, s.venta AS staged_venta, v.venta AS closed_venta,
       fecha_inicio, fecha_fin
FROM staging_rates s JOIN rates_scd2 v USING (id)
WHERE NOT es_actual AND s.venta != v.venta
"""

SCD2_CHANGE_SET_BOTH_PRICES = """
WITH compared AS (
    SELECT v.*, coalesce(s.compra != v.compra OR s.venta != v.venta, false) AS outdated
    FROM rates_scd2 v JOIN staging_rates s ON s.id = v.id WHERE es_actual
)
SELECT 'close' AS change_type, id_scd2 AS closed_id_scd2, id, casa, moneda, compra, venta,
       fecha_inicio, DATE '2024-03-01' AS fecha_fin
FROM compared WHERE outdated
UNION ALL
SELECT 'new', NULL, id, casa, moneda, compra, venta, fecha, NULL
FROM staging_rates WHERE id NOT IN (SELECT id FROM rates_scd2)
UNION ALL
SELECT 'successor', NULL, id, casa, moneda, compra, venta, DATE '2024-03-01', NULL
FROM staging_rates
WHERE id IN (SELECT id FROM rates_scd2) AND id NOT IN (SELECT id FROM compared WHERE NOT outdated)
"""

WAREHOUSE_PROVISION = """
WITH rate(head) AS (
    SELECT ['id bigint', 'casa string', 'moneda string', 'compra double', 'venta double']
),
layouts(table_name, layout) AS (
    SELECT 'staging', head || ['fecha date', 'hora int'] FROM rate
    UNION ALL
    SELECT 'scd1', head || ['fecha date', 'hora int', 'fecha_actualizacion_dwh timestamp_ntz']
    FROM rate
    UNION ALL
    SELECT unnest(['scd2_blue', 'scd2_oficial']), ['id_scd2 bigint'] || head
           || ['fecha_inicio date', 'fecha_fin date', 'es_actual boolean']
    FROM rate
),
defined AS (
    SELECT table_name, split_part(item, ' ', 1) AS column_name, column_no,
           split_part(item, ' ', 2) AS data_type
    FROM (
        SELECT table_name, unnest(layout) AS item, generate_subscripts(layout, 1)::INT AS column_no
        FROM layouts
    )
),
counts AS (
    SELECT 'scd1' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM rates_scd1
    UNION ALL BY NAME
    SELECT 'scd2_blue' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM rates_scd2
),
filled AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE given
)
SELECT defined.*, column_no = 1 AS primary_key,
       CASE WHEN column_name IN ('casa', 'moneda') THEN 50 END AS max_length,
       coalesce(filled.table_rows, 0) AS table_rows,
       coalesce(filled.table_rows - given, 0) AS null_values
FROM defined LEFT JOIN filled USING (table_name, column_name)
"""

LOAD_STAR_SCHEMA = f"""
WITH {FILLED},
loaded AS (
    SELECT *,
           min(if(run_at < DATE '2024-02-15', 1, 2)) OVER (PARTITION BY casa, moneda) AS series_load
    FROM usable
)
SELECT dense_rank() OVER (ORDER BY series_load, casa, moneda) AS series_key, casa, moneda,
       series_load, (fecha_actualizacion::DATE - DATE '1970-01-01')::INT AS date_key,
       fecha_actualizacion::DATE AS fecha, hour(fecha_actualizacion)::INT AS hora,
       fecha_actualizacion, quote_id, compra, venta
FROM loaded
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY casa, moneda, fecha_actualizacion)
"""
