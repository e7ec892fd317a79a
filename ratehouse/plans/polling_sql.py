"""DuckDB reference queries for the API polling and payload parsing jobs."""

from ratehouse.plans.common_sql import DECODED, RECORDS, json_number, json_string

REST_FETCH = """
WITH answers AS (
    FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
),
requests AS (
    SELECT *, [
        replace(url_encode(p.param) || '=' || url_encode(p.val), '%20', '+')
        FOR p IN params IF p.param IS NOT NULL AND p.val IS NOT NULL
    ] AS pairs
    FROM api_requests
)
SELECT request_id, requests.feed,
       rtrim(base_url, '/') || '/' || ltrim(endpoint, '/')
           || if(len(pairs) > 0, '?' || array_to_string(pairs, '&'), '') AS url,
       http_status, if(response_id IS NULL, 'no response', error_text) AS error_text, payload
FROM requests LEFT JOIN answers USING (request_id)
"""

FETCH_FAILURES = f"""
WITH {RECORDS}
SELECT response_id, request_id, feed, attempt, http_status, reason
FROM sifted WHERE reason IS NOT NULL
"""

REFETCH_BACKLOG = f"""
WITH {RECORDS}
SELECT request_id, q.feed, q.run_at, base_url, endpoint, count(response_id) AS attempts,
       last(http_status ORDER BY attempt, response_id) AS last_status,
       last(received_at ORDER BY attempt, response_id) AS last_received_at
FROM api_requests q LEFT JOIN sifted USING (request_id)
GROUP BY 1, 2, 3, 4, 5
HAVING count(response_id) FILTER (reason IS NULL) = 0
"""

FETCH_HEALTH_DAILY = """
SELECT base_url, q.feed, q.run_at::DATE AS run_date,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (error_text IS NULL AND http_status < 400) AS succeeded,
       count(*) FILTER (response_id IS NULL) AS unanswered,
       count(response_id) AS attempts,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100]
           AS p95_elapsed_ms
FROM api_requests q LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id)
GROUP BY 1, 2, 3
"""

FETCH_OUTAGES = """
WITH runs AS (
    SELECT base_url, run_at, count(*) AS requests, bool_or(request_id IN (
        SELECT request_id FROM api_responses WHERE error_text IS NULL AND http_status < 400
    )) AS up
    FROM api_requests GROUP BY 1, 2
),
down AS (
    SELECT *, (
        SELECT min(run_at) FROM runs later
        WHERE later.up AND later.base_url = runs.base_url AND later.run_at > runs.run_at
    ) AS recovered_at
    FROM runs WHERE NOT up
)
SELECT base_url, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS runs,
       sum(requests)::BIGINT AS requests, recovered_at
FROM down GROUP BY base_url, recovered_at
"""

# Leading columns shared by all record tables. The remaining columns are inferred from the payloads.
DECLARED_RECORD_FIELDS = f"""
WITH {DECODED}
SELECT response_id, pos, casa, moneda, nombre, compra, venta, fechaActualizacion, variacion
FROM decoded
"""

JSON_FLATTEN = f"""
WITH {DECODED}
SELECT response_id, pos, casa, moneda, venta,
       CASE WHEN json_type(record, '$.etiquetas') = 'ARRAY'
             AND len([1 FOR kind IN json_type(record, '$.etiquetas[*]') IF kind != 'VARCHAR']) = 0
            THEN record ->> '$.etiquetas[*]' END AS etiquetas,
       {json_string("fuente.zona")} AS fuente_zona,
       {json_number("fuente.cupo.minimo")} AS fuente_cupo_minimo,
       {json_number("fuente.cupo.maximo")} AS fuente_cupo_maximo
FROM decoded
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE {RECORDS},
members AS (
    SELECT feed, run_at, []::VARCHAR[] AS names, record AS item FROM records
    UNION ALL
    SELECT feed, run_at, list_append(names, member.key), member.value
    FROM members, json_each(item) AS member
    WHERE json_type(item) = 'OBJECT'
)
SELECT feed, array_to_string(names, '.') AS field_path,
       CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(item) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(item), 'null')) END AS json_type,
       count(*) AS occurrences, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM members WHERE len(names) > 0
GROUP BY 1, 2, 3
"""

PARSE_TIMESTAMP = f"""
WITH {DECODED}
SELECT response_id, pos, fechaActualizacion, fecha_actualizacion
FROM decoded WHERE fecha_actualizacion IS NOT NULL
"""

UPDATE_TIMES_TO_UTC = f"""
WITH {DECODED},
times AS (
    SELECT response_id, pos, fecha_actualizacion AS written_at, fechaActualizacion AS t
    FROM decoded WHERE fecha_actualizacion IS NOT NULL
)
SELECT response_id, pos, written_at,
       CASE WHEN t[-1] = 'Z' THEN 0
            WHEN t[-6] = '+' THEN t[-5:-4]::INT * 60 + t[-2:]::INT
            WHEN t[-6] = '-' THEN -(t[-5:-4]::INT * 60 + t[-2:]::INT) END AS offset_minutes,
       written_at - to_minutes(coalesce(offset_minutes, 0)) AS utc_at,
       written_at::DATE != utc_at::DATE AS date_differs
FROM times
"""
