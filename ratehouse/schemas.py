"""Column names and table schemas for exchange rate quotes.

Column names follow the source's Spanish: ``casa`` is the quoting house or rate type, ``moneda`` the
currency, ``compra`` and ``venta`` the buy and sell price, ``fecha`` and ``hora`` the date and hour.
"""

SERIES_KEYS = ("casa", "moneda")
PRICES = ("compra", "venta")
UPDATED_AT = "fecha_actualizacion"
QUOTE_ORDER = (UPDATED_AT, "quote_id")

# The feed that lists all rates, and the two benchmark houses, each with a feed of the same name.
LISTING_FEED = "general"
OFFICIAL = "oficial"
PARALLEL = "blue"

# Maximum string lengths in the warehouse (in characters), and fill values for missing prices.
TEXT_LIMITS = {"casa": 50, "moneda": 50}
PRICE_FILL = {"compra": 0.0, "venta": 0.0}

REQUESTS = """
    request_id bigint, run_at timestamp_ntz, feed string, base_url string, endpoint string,
    params array<struct<param string, val string>>
"""
RESPONSES = """
    response_id bigint, request_id bigint, attempt int, feed string, run_at timestamp_ntz,
    received_at timestamp_ntz, elapsed_ms int, http_status int, error_text string, payload string
"""
QUOTES = """
    quote_id bigint, feed string, run_at timestamp_ntz, casa string, moneda string, nombre string,
    compra double, venta double, fecha_actualizacion timestamp_ntz, fecha date, hora int
"""

# Payload fields with fixed types. Any other field's type is inferred from its first occurrence.
RECORD = """
    casa string, moneda string, nombre string, compra double, venta double,
    fechaActualizacion string, variacion double
"""

SILVER = """
    id bigint, casa string, moneda string, compra double, venta double,
    fecha timestamp_ntz, hora int
"""
RATE = "casa string, moneda string, compra double, venta double, fecha date, hora int"
STAGING = f"id bigint, {RATE}"
