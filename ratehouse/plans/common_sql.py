"""Common table expressions shared by the DuckDB reference queries."""

# ``sifted``: deduplicated responses with any rejection reason. ``records``: valid responses' items.
RECORDS = """
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM (SELECT DISTINCT * FROM api_responses)
),
listed AS (
    SELECT *, CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' ELSE [body] END AS items
    FROM parsed
),
sifted AS (
    SELECT *, CASE
        WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'connection'
        WHEN http_status >= 400 THEN 'http_status'
        WHEN body IS NULL THEN 'not_json'
        WHEN len([1 FOR item IN items IF json_type(item) = 'OBJECT']) < len(items) THEN 'bad_shape'
    END AS reason
    FROM listed
),
records AS (
    SELECT response_id, feed, run_at, unnest(range(len(items)))::INT AS pos, unnest(items) AS record
    FROM sifted WHERE reason IS NULL
)"""


def json_string(path: str) -> str:
    """Build SQL that extracts a field of ``record`` if it is a JSON string, otherwise null."""
    return f"CASE WHEN json_type(record, '$.{path}') = 'VARCHAR' THEN record ->> '$.{path}' END"


def json_number(path: str) -> str:
    """Build SQL that extracts a field of ``record`` if it is a JSON number, otherwise null."""
    is_number = f"json_type(record, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (record ->> '$.{path}')::DOUBLE END"


# ``decoded``: records with typed fields and, if well-formed, their timestamp (UTC offset ignored).
DECODED = rf"""{RECORDS},
typed AS (
    SELECT *,
        {json_string("casa")} AS casa,
        {json_string("moneda")} AS moneda,
        {json_string("nombre")} AS nombre,
        {json_number("compra")} AS compra,
        {json_number("venta")} AS venta,
        {json_string("fechaActualizacion")} AS fechaActualizacion,
        {json_number("variacion")} AS variacion
    FROM records
),
decoded AS (
    SELECT *,
        try_cast(regexp_extract(
            fechaActualizacion,
            '^(\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?)(Z|[+-]\d\d:\d\d)?$', 1
        ) AS TIMESTAMP) AS fecha_actualizacion,
        fecha_actualizacion::DATE AS fecha,
        hour(fecha_actualizacion)::INT AS hora
    FROM typed
)"""

# ``placed``: quotes with series keys and a timestamp.
# ``priced``: those with a finite, positive sell price.
PRICED = """
placed AS (
    FROM bronze_quotes
    WHERE casa IS NOT NULL AND moneda IS NOT NULL AND fecha_actualizacion IS NOT NULL
),
priced AS (FROM placed WHERE isfinite(venta) AND venta > 0)"""

# ``closes``: the last valid sell price per series and date.
CLOSES = f"""{PRICED},
closes AS (
    SELECT casa, moneda, fecha_actualizacion::DATE AS fecha,
           last(venta ORDER BY fecha_actualizacion, quote_id) AS close_venta
    FROM priced GROUP BY 1, 2, 3
)"""

# ``filled``: quotes with null or NaN prices as 0. ``usable``: those with series keys and timestamp.
FILLED = """
filled AS (
    SELECT * REPLACE (
        if(compra IS NULL OR isnan(compra), 0, compra) AS compra,
        if(venta IS NULL OR isnan(venta), 0, venta) AS venta
    ) FROM bronze_quotes
),
usable AS (
    FROM filled WHERE casa IS NOT NULL AND moneda IS NOT NULL AND fecha_actualizacion IS NOT NULL
)"""

# ``verdicts``: the validation result per silver batch. ``accepted``: the rows of valid batches.
ACCEPTED = """
verdicts AS (
    SELECT load_at, count(*) AS batch_rows,
           count(DISTINCT id) = count(*)
               AND count(*) FILTER (length(casa) > 50 OR length(moneda) > 50) = 0 AS accepted
    FROM silver_batches GROUP BY load_at
),
accepted AS (
    SELECT id, casa, moneda, compra, venta, fecha::DATE AS fecha, hora, load_at
    FROM silver_batches JOIN verdicts USING (load_at) WHERE verdicts.accepted
)"""
