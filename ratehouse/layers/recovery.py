"""Recover records whose prices or update time use a non-standard format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    regexp_replace,
    size,
    struct,
    to_date,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from ratehouse.functions import variants
from ratehouse.functions.columns import all_matching_labels, any_of, alias_columns
from ratehouse.functions.times import EPOCH, wall_clock, parse_iso_local_time
from ratehouse.layers.bronze import RECORD_KEY, Bronze
from ratehouse.operators.records import json_records
from ratehouse.schemas import PRICES, UPDATED_AT
from ratehouse.session import run_concurrently
from ratehouse.sources.dated import upsert_dates
from ratehouse.sources.lake import read_dataset
from ratehouse.sources.scratch import cached

# Supported fallback formats: 612.50, 1.204,50, 03/25/2024 14:05, and ten-digit Unix seconds.
_DECIMAL_POINT_PATTERN = r"\A\d+(\.\d+)?\z"
_DECIMAL_COMMA_PATTERN = r"\A(\d+|\d{1,3}(\.\d{3})+),\d+\z"
_MONTH_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_EPOCH_SECONDS_RANGE = (10**9, 10**10 - 1)

_VALUE_COLUMNS = (*PRICES, UPDATED_AT)


def find_malformed_records(responses: DataFrame) -> DataFrame:
    """Return records with a price that is not a JSON number or with a malformed update time.

    The ``recovered`` struct holds the parsed values and lists unrecoverable fields in
    ``still_faulty``.
    """
    parsers = {name: (name, _parse_price) for name in PRICES}
    parsers[UPDATED_AT] = ("fechaActualizacion", _time)
    malformed, unrecoverable, values = {}, {}, {}
    for column, (field, parse) in parsers.items():
        raw_value = variants.member(col("record"), [field])
        strict_value, values[column] = parse(raw_value)
        malformed[field] = variants.is_given(raw_value) & strict_value.isNull()
        unrecoverable[field] = variants.is_given(raw_value) & values[column].isNull()
    recovered = struct(
        *alias_columns(values), all_matching_labels(unrecoverable).alias("still_faulty")
    )
    return (
        json_records(responses, "response_id", "feed", "run_at")
        .where(any_of(malformed.values()))
        .withColumn("recovered", recovered)
    )


def recover_malformed_records(
    responses: DataFrame, bronze: Bronze, quarantine_path: str
) -> DataFrame:
    """Quarantine all malformed records and release the fully recovered ones to bronze.

    Return all quarantined records, including those from earlier calls, with their ``original`` JSON.
    """
    spark = responses.sparkSession
    is_recovered = size("recovered.still_faulty") == 0
    with cached(find_malformed_records(responses)) as malformed_df:
        quarantine_df = malformed_df.select(
            *RECORD_KEY,
            "feed",
            "recovered.*",
            is_recovered.alias("released"),
            to_json("record").alias("original"),
            to_date("run_at").alias("run_date"),
        )
        values = {name: col("recovered")[name] for name in _VALUE_COLUMNS}
        run_concurrently(
            spark,
            lambda: upsert_dates(
                quarantine_df, quarantine_path, ["run_date"], RECORD_KEY
            ),
            lambda: bronze.correct(
                malformed_df.where(is_recovered), "recovered", values
            ),
        )
    return read_dataset(spark, quarantine_path, quarantine_df.schema)


def _parse_price(given: Column) -> tuple[Column, Column]:
    """Parse a price as ``(strict, lenient)``, where lenient also accepts the fallback formats."""
    strict_value = variants.typed(given, DoubleType())
    text = variants.typed(given, StringType())
    normalized = when(text.rlike(_DECIMAL_POINT_PATTERN), text).when(
        text.rlike(_DECIMAL_COMMA_PATTERN), translate(text, ",.", ".")
    )
    return strict_value, coalesce(strict_value, normalized.try_cast("double"))


def _time(given: Column) -> tuple[Column, Column]:
    """Parse a timestamp as ``(strict, lenient)``, where lenient also accepts the fallback formats."""
    text = variants.typed(given, StringType())
    seconds = variants.typed(given, LongType())
    parsed_time = parse_iso_local_time(
        regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2T$4:00")
    )
    epoch_offset = when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds) * expr(
        "INTERVAL 1 SECOND"
    )
    return parse_iso_local_time(text), coalesce(
        parsed_time, wall_clock(EPOCH) + epoch_offset
    )
