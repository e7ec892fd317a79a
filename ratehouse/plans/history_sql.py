"""DuckDB reference queries for the warehouse history jobs."""

from ratehouse.plans.common_sql import FILLED

SCD2_AS_OF_DATE = """
SELECT id, id_scd2, casa, moneda, compra, venta, fecha_inicio, fecha_fin,
       count(*) OVER (PARTITION BY id) AS covering_versions
FROM rates_scd2
WHERE fecha_inicio <= '2024-01-31' AND (fecha_fin IS NULL OR fecha_fin > '2024-01-31')
QUALIFY id_scd2 = max(id_scd2) OVER (PARTITION BY id)
"""

SCD2_VERSION_LOOKUP = """
WITH winners AS (
    SELECT quote_id, casa, moneda, fecha, (
        SELECT max(id_scd2) FROM rates_scd2 v
        WHERE v.casa = q.casa AND v.moneda = q.moneda
          AND fecha_inicio <= q.fecha AND (fecha_fin IS NULL OR q.fecha < fecha_fin)
    ) AS id_scd2
    FROM bronze_quotes q
)
SELECT winners.*, v.venta AS version_venta
FROM winners LEFT JOIN rates_scd2 v ON v.id_scd2 = winners.id_scd2
"""

SCD2_MONTHLY_RATES = """
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-10-01', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS d
),
daily AS (
    SELECT id, d, last(venta ORDER BY id_scd2) AS venta
    FROM rates_scd2 JOIN days ON fecha_inicio <= d AND (fecha_fin IS NULL OR d < fecha_fin)
    GROUP BY id, d
)
SELECT id, date_trunc('month', d)::DATE AS month_start, count(*) AS priced_days,
       avg(venta) AS avg_venta, last(venta ORDER BY d) AS closing_venta
FROM daily WHERE isfinite(venta) AND venta > 0
GROUP BY 1, 2
"""

SCD2_PRICE_CHANGES = """
WITH steps AS (
    SELECT *, lag(venta) OVER (PARTITION BY id ORDER BY id_scd2) AS previous_venta
    FROM rates_scd2 WHERE isfinite(venta) AND venta > 0
    QUALIFY venta IS DISTINCT FROM previous_venta
)
SELECT id_scd2, id, casa, moneda, fecha_inicio, venta, previous_venta,
       venta / previous_venta AS ratio,
       (fecha_inicio - lag(fecha_inicio) OVER (PARTITION BY id ORDER BY id_scd2))::INT AS days_held
FROM steps QUALIFY previous_venta IS NOT NULL
"""

SCD2_INTEGRITY_AUDIT = """
WITH versions AS (
    SELECT *, lead(fecha_inicio) OVER (PARTITION BY id ORDER BY id_scd2) AS next_start,
           id_scd2 = max(id_scd2) OVER (PARTITION BY id) AS is_last,
           count(*) FILTER (es_actual) OVER (PARTITION BY id) AS currents,
           count(*) FILTER (es_actual) OVER (PARTITION BY id ORDER BY id_scd2) AS currents_so_far
    FROM rates_scd2
),
checks AS (
    SELECT id_scd2, unnest([
        if(es_actual AND currents_so_far < currents, 'extra_current', NULL),
        if(is_last AND currents = 0, 'no_current', NULL),
        if(fecha_inicio IS NULL, 'missing_start', NULL),
        if(fecha_fin < fecha_inicio, 'ends_before_start', NULL),
        if(es_actual != (fecha_fin IS NULL), 'flag_mismatch', NULL),
        if(next_start < coalesce(fecha_fin, DATE 'infinity'), 'overlap', NULL),
        if(next_start > fecha_fin, 'gap', NULL)
    ]) AS problem, id
    FROM versions
)
FROM checks WHERE problem IS NOT NULL
"""

SCD1_SCD2_RECONCILE = """
WITH newest AS (
    FROM rates_scd2 WHERE es_actual QUALIFY id_scd2 = max(id_scd2) OVER (PARTITION BY id)
)
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'only_scd1'
            WHEN a.id IS NULL THEN 'only_scd2'
            WHEN a.casa IS DISTINCT FROM b.casa OR a.moneda IS DISTINCT FROM b.moneda
                THEN 'other_series'
            WHEN a.venta IS DISTINCT FROM b.venta THEN 'other_venta' END AS finding,
       a.venta AS scd1_venta, b.venta AS scd2_venta
FROM rates_scd1 a FULL JOIN newest b ON a.id = b.id
WHERE finding IS NOT NULL
"""

TANGLED_ID_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT id, casa, moneda FROM rates_scd2 WHERE casa IS NOT NULL AND moneda IS NOT NULL
),
links AS (SELECT a.id AS near, b.id AS far FROM uses a JOIN uses b USING (casa, moneda)),
reach AS (
    SELECT id, id AS reached FROM rates_scd2
    UNION
    SELECT id, far FROM reach JOIN links ON near = reached
)
SELECT reach.id, min(reached) AS group_id, count(DISTINCT reached) AS group_ids,
       count(DISTINCT (casa, moneda)) FILTER (casa IS NOT NULL) AS group_series
FROM reach LEFT JOIN uses ON uses.id = reached
GROUP BY reach.id
"""

SCD2_REPAIR_HISTORY = """
WITH marked AS (
    SELECT *, row_number() OVER by_key = 1 OR venta IS DISTINCT FROM lag(venta) OVER by_key AS kept,
           bool_or(es_actual) OVER (PARTITION BY id) AS had_current
    FROM rates_scd2 WINDOW by_key AS (PARTITION BY id ORDER BY id_scd2)
),
stretches AS (
    SELECT *, count(*) FILTER (kept) OVER (PARTITION BY id ORDER BY id_scd2) AS stretch FROM marked
),
merged AS (
    SELECT *, count(*) OVER same AS merged_versions, max(fecha_fin) OVER same AS last_end
    FROM stretches WINDOW same AS (PARTITION BY id, stretch) QUALIFY kept
)
SELECT id_scd2, id, casa, moneda, compra, venta, fecha_inicio,
       CASE WHEN lead(id) OVER by_key IS NOT NULL THEN lead(fecha_inicio) OVER by_key
            WHEN NOT had_current THEN last_end END AS fecha_fin,
       lead(id) OVER by_key IS NULL AND had_current AS es_actual, merged_versions
FROM merged WINDOW by_key AS (PARTITION BY id ORDER BY id_scd2)
"""

SCD1_REKEY_BY_SERIES = """
SELECT casa, moneda, id, compra, venta, fecha, hora, fecha_actualizacion_dwh,
       count(*) OVER (PARTITION BY casa, moneda) AS merged_ids
FROM rates_scd1 WHERE casa IS NOT NULL AND moneda IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY casa, moneda ORDER BY fecha_actualizacion_dwh DESC, id DESC
) = 1
"""

SCD2_REKEY_BY_SERIES = """
WITH days AS (
    SELECT casa, moneda, unnest(generate_series(
        min(fecha_inicio), max(greatest(fecha_inicio, fecha_fin)), INTERVAL 1 DAY
    ))::DATE AS d
    FROM rates_scd2 GROUP BY casa, moneda
),
daily AS (
    SELECT days.*, id_scd2 IS NOT NULL AS covered, compra, venta
    FROM days LEFT JOIN rates_scd2 v ON v.casa = days.casa AND v.moneda = days.moneda
        AND fecha_inicio <= d AND d < coalesce(fecha_fin, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY days.casa, days.moneda, d ORDER BY id_scd2 DESC) = 1
),
stretches AS (
    SELECT *, lead(d) OVER (PARTITION BY casa, moneda ORDER BY d) AS fecha_fin
    FROM (
        FROM daily WINDOW by_day AS (PARTITION BY casa, moneda ORDER BY d)
        QUALIFY covered IS DISTINCT FROM lag(covered) OVER by_day
             OR venta IS DISTINCT FROM lag(venta) OVER by_day
    )
)
SELECT row_number() OVER (ORDER BY d, casa, moneda) AS id_scd2, casa, moneda, compra, venta,
       d AS fecha_inicio, fecha_fin, fecha_fin IS NULL AS es_actual
FROM stretches WHERE covered
"""


def _versions(condition: str) -> str:
    """Build SQL that derives price versions from the ``usable`` quotes matching ``condition``."""
    return f"""
    SELECT casa, moneda, row_number() OVER by_time AS version_no, compra, venta,
           fecha_actualizacion AS valid_from, lead(fecha_actualizacion) OVER by_time AS valid_to
    FROM (
        FROM (
            FROM usable WHERE {condition}
            QUALIFY quote_id = max(quote_id) OVER (PARTITION BY casa, moneda, fecha_actualizacion)
        )
        QUALIFY venta IS DISTINCT FROM
            lag(venta) OVER (PARTITION BY casa, moneda ORDER BY fecha_actualizacion)
    )
    WINDOW by_time AS (PARTITION BY casa, moneda ORDER BY fecha_actualizacion)"""


SCD2_BACKFILL = f"""
WITH {FILLED}
SELECT row_number() OVER (ORDER BY valid_from, casa, moneda) AS id_scd2, *,
       valid_to IS NULL AS es_actual
FROM ({_versions("true")})
"""

SCD2_RESTATE_LATE_QUOTES = f"""
WITH {FILLED},
punctual AS ({_versions("run_at <= fecha_actualizacion + INTERVAL 24 HOUR")}),
complete AS ({_versions("true")})
SELECT casa, moneda, valid_from,
       CASE WHEN a.version_no IS NULL THEN 'inserted'
            WHEN b.version_no IS NULL THEN 'withdrawn'
            WHEN a.venta != b.venta OR a.valid_to IS DISTINCT FROM b.valid_to THEN 'corrected'
       END AS change_type,
       a.venta AS old_venta, b.venta AS new_venta,
       a.valid_to AS old_valid_to, b.valid_to AS new_valid_to
FROM punctual a FULL JOIN complete b USING (casa, moneda, valid_from)
WHERE change_type IS NOT NULL
"""

SNAPSHOT_DAILY_DIFF = f"""
WITH {FILLED},
snapshots AS (
    SELECT run_at::DATE AS run_date, casa, moneda, last(venta ORDER BY run_at, quote_id) AS venta
    FROM filled WHERE feed = 'general' AND casa IS NOT NULL AND moneda IS NOT NULL
    GROUP BY 1, 2, 3
),
carried AS (
    SELECT (SELECT min(run_date) FROM snapshots t WHERE t.run_date > s.run_date) AS run_date,
           casa, moneda, venta
    FROM snapshots s
)
SELECT run_date, casa, moneda,
       CASE WHEN a.venta IS NULL THEN 'added' WHEN b.venta IS NULL THEN 'removed'
            ELSE 'repriced' END AS change_type,
       a.venta AS old_venta, b.venta AS new_venta
FROM carried a FULL JOIN snapshots b USING (run_date, casa, moneda)
WHERE run_date IS NOT NULL AND a.venta IS DISTINCT FROM b.venta
"""
