"""DuckDB reference queries for the bronze jobs."""

from ratehouse.plans.common_sql import DECODED, PRICED, RECORDS, json_string

INGEST_API_TO_BRONZE = f"""
WITH {DECODED}
SELECT response_id, pos, feed, casa, moneda, nombre, compra, venta, fecha_actualizacion, fecha, hora
FROM decoded
WHERE fecha_actualizacion IS NOT NULL
   OR coalesce(json_type(record, '$.fechaActualizacion'), 'NULL') = 'NULL'
"""

INGEST_OUTCOMES_DAILY = f"""
WITH {DECODED},
outcomes AS (
    SELECT feed, run_at, reason AS outcome FROM sifted WHERE reason IS NOT NULL
    UNION ALL
    SELECT feed, run_at,
           CASE WHEN fecha_actualizacion IS NOT NULL THEN 'landed'
                WHEN json_type(record, '$.fechaActualizacion') != 'NULL' THEN 'malformed_time'
                ELSE 'missing_time' END
    FROM decoded
)
SELECT feed, run_at::DATE AS run_date, outcome, count(*) AS items FROM outcomes GROUP BY 1, 2, 3
"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH {DECODED}
SELECT response_id, pos, if(run_at < '2024-03-06', 1, 2) AS load_no, casa, moneda, venta, variacion
FROM decoded
"""

BRONZE_REPLACE_PARTITIONS = """
SELECT quote_id, feed, fecha, run_at, casa, moneda, compra, venta, fecha_actualizacion
FROM bronze_quotes
QUALIFY run_at >= '2024-02-15' OR max(run_at) OVER (PARTITION BY feed, fecha) < '2024-02-15'
"""

BRONZE_SCAN_DATES = """
SELECT quote_id, feed, casa, moneda, compra, venta, fecha_actualizacion, fecha, hora
FROM bronze_quotes WHERE fecha BETWEEN '2024-01-22' AND '2024-01-28'
"""

BRONZE_COMPACT = """
SELECT min(quote_id) AS quote_id, feed, casa, moneda,
       if(isnan(compra), NULL, compra) AS compra, if(isnan(venta), NULL, venta) AS venta,
       fecha_actualizacion, first(fecha ORDER BY quote_id) AS fecha, count(*) AS sightings,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM bronze_quotes GROUP BY 2, 3, 4, 5, 6, 7
"""

EXTRACT_FULL_OVERWRITE = """
WITH extracts AS (
    SELECT *, (run_at >= '2024-02-01')::INT + (run_at >= '2024-02-15')::INT AS extract_no
    FROM bronze_quotes WHERE feed = 'oficial'
)
SELECT quote_id, run_at, casa, moneda, compra, venta, fecha_actualizacion, fecha, hora
FROM extracts QUALIFY extract_no = max(extract_no) OVER ()
"""

# ``advancing``: each run's latest quote per feed and series, if newer than those of earlier runs.
INCREMENTAL_QUOTES = f"""{PRICED},
offers AS (
    FROM placed QUALIFY row_number() OVER (
        PARTITION BY feed, casa, moneda, run_at ORDER BY fecha_actualizacion DESC, quote_id DESC
    ) = 1
),
advancing AS (
    FROM offers QUALIFY coalesce(fecha_actualizacion > max(fecha_actualizacion) OVER (
        PARTITION BY feed, casa, moneda ORDER BY run_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)"""

EXTRACT_INCREMENTAL_APPEND = f"""
WITH {INCREMENTAL_QUOTES}
SELECT quote_id, run_at, casa, moneda, compra, venta, fecha_actualizacion
FROM advancing WHERE feed = 'blue'
"""

EXTRACT_RUN_SNAPSHOTS = """
SELECT quote_id, run_at::DATE AS run_date, hour(run_at)::INT AS run_hour, run_at, casa, moneda,
       compra, venta, fecha_actualizacion
FROM bronze_quotes WHERE feed = 'general'
"""

INGEST_INFERRED_SCHEMA = f"""
WITH RECURSIVE {RECORDS},
nodes AS (
    SELECT response_id, pos, feed, '' AS path, '' AS field, record AS item FROM records
    UNION ALL
    SELECT response_id, pos, feed, path || child.step, field || child.plain, child.item
    FROM (
        SELECT * EXCLUDE (item), unnest(CASE json_type(item)
            WHEN 'OBJECT' THEN [
                {{'step': '.' || pair.key, 'plain': '.' || pair.key, 'item': pair.value}}
                FOR pair IN map_entries(item::MAP(VARCHAR, JSON))
            ]
            WHEN 'ARRAY' THEN list_transform(json_extract(item, '$[*]'), lambda one, place: {{
                'step': '[' || (place - 1) || ']', 'plain': '[]', 'item': one
            }})
        END) AS child
        FROM nodes
    )
),
leaves AS (
    SELECT *, item ->> '$' AS content, CASE
        WHEN json_type(item) = 'VARCHAR' THEN 'string'
        WHEN json_type(item) = 'BOOLEAN' THEN 'boolean'
        WHEN json_type(item) != 'DOUBLE' AND try_cast(content AS BIGINT) IS NOT NULL THEN 'bigint'
        ELSE 'double'
    END AS own_type
    FROM nodes WHERE json_type(item) NOT IN ('OBJECT', 'ARRAY', 'NULL')
),
widened AS (
    SELECT *, if(
        own_type = 'bigint' AND bool_or(own_type = 'double') OVER (PARTITION BY feed, field),
        'double', own_type
    ) AS value_type
    FROM leaves
)
SELECT response_id, pos, feed, path[2:] AS value_path, value_type,
       CASE value_type WHEN 'string' THEN content END AS string_value,
       CASE value_type WHEN 'boolean' THEN content::BOOLEAN END AS boolean_value,
       CASE value_type WHEN 'bigint' THEN content::BIGINT END AS bigint_value,
       CASE value_type WHEN 'double' THEN content::DOUBLE END AS double_value
FROM widened
"""


def _recovered_price(field_name: str) -> str:
    text = json_string(field_name)
    return rf"""coalesce({field_name}, CASE
        WHEN regexp_full_match({text}, '\d+(\.\d+)?') THEN {text}
        WHEN regexp_full_match({text}, '(\d+|\d{{1,3}}(\.\d{{3}})+),\d+')
            THEN replace(replace({text}, '.', ''), ',', '.')
    END::DOUBLE)"""


QUARANTINE_RECOVERY = rf"""
WITH {DECODED},
recovered AS (
    SELECT *, {_recovered_price("compra")} AS new_compra, {_recovered_price("venta")} AS new_venta,
        coalesce(fecha_actualizacion, CASE
            WHEN regexp_full_match(fechaActualizacion, '\d\d/\d\d/\d{{4}} \d\d:\d\d')
                THEN try_strptime(fechaActualizacion, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match((record -> '$.fechaActualizacion')::VARCHAR, '\d{{10}}')
                THEN make_timestamp((record ->> '$.fechaActualizacion')::BIGINT * 1000000)
        END) AS new_time,
        len([
            1 FOR kind IN json_type(record, ['$.compra', '$.venta', '$.fechaActualizacion'])
            IF kind != 'NULL'
        ]) AS given
    FROM decoded
)
SELECT response_id, pos, feed, new_compra AS compra, new_venta AS venta,
       new_time AS fecha_actualizacion,
       list_count([new_compra, new_venta, epoch(new_time)]) = given AS released
FROM recovered
WHERE list_count([recovered.compra, recovered.venta, epoch(recovered.fecha_actualizacion)]) < given
"""
