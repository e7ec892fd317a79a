"""Parse HTTP responses into JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ratehouse.functions.columns import pushdown_barrier, first_matching_label
from ratehouse.session import ALLOW_DUPLICATE_KEYS


def is_successful_response() -> Column:
    """Return a predicate for responses with no connection or HTTP error, regardless of payload."""
    return expr("error_text IS NULL AND http_status IS NOT NULL AND http_status < 400")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses caused by at-least-once delivery."""
    return responses.dropDuplicates(["response_id"])


def decode(responses: DataFrame) -> DataFrame:
    """Parse each payload into ``records`` (an array of ``VARIANT``) or set a failure ``reason``.

    The reason is the first match among ``connection``, ``http_status``, ``not_json`` (anything
    but exactly one valid JSON value) and ``bad_shape`` (not an object or an array of objects).
    Duplicate JSON keys resolve to the last value. ``build_session`` allows duplicate keys; if the
    option is unset, it is enabled here for the session, since Spark reads it at execution time.
    """
    if responses.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS, None) is None:
        responses.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")

    # Spark's parser ignores content after the first value. To detect it, wrap the payload in an
    # array with its hash as a sentinel, which is the second element only if nothing is in between.
    sentinel = xxhash64("payload")
    wrapped_payload = concat(
        lit("["), "payload", lit(","), sentinel.cast("string"), lit("]")
    )
    parsed = when(is_successful_response(), try_parse_json(wrapped_payload))

    def get_payload(data_type: str) -> Column:
        return try_variant_get("_json", "$[0]", data_type)

    is_object = get_payload("struct<>").isNotNull()
    is_object_array = forall(get_payload("array<struct<>>"), isnotnull).eqNullSafe(True)
    reason = first_matching_label(
        {
            "connection": expr("error_text IS NOT NULL OR http_status IS NULL"),
            "http_status": ~is_successful_response(),
            "not_json": ~try_variant_get("_json", "$[1]", "bigint").eqNullSafe(
                sentinel
            ),
            "bad_shape": ~(is_object | is_object_array),
        }
    )
    records = when(is_object, array(get_payload("variant"))).otherwise(
        get_payload("array<variant>")
    )
    return (
        responses.withColumn("_json", pushdown_barrier(parsed))
        .withColumn("reason", reason)
        .withColumn("records", when(isnull("reason"), records))
        .drop("_json")
    )


def explode_records(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode decoded responses into one row per ``record``, with its 0-based index ``pos``."""
    # With plain posexplode, Spark would check the array's size first and so build the array twice.
    exploded = posexplode_outer("records").alias("pos", "record")
    return decoded.select(*passthrough_cols, exploded).where("pos IS NOT NULL")


def json_records(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract records from deduplicated successful responses, keeping ``passthrough_cols``."""
    return explode_records(
        decode(deduplicate_responses(responses.where(is_successful_response()))),
        *passthrough_cols
    )
