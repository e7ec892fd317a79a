"""Profiling of raw source payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, timestamp_add, to_date, zeroifnull

from ratehouse.functions.columns import pushdown_barrier, all_not_null
from ratehouse.functions.times import offset_minutes, parse_iso_local_time
from ratehouse.operators.flatten import (
    declared_fields,
    flatten_records,
    record_members,
    record_shapes,
)
from ratehouse.operators.records import json_records


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Count occurrences per feed, field and JSON type, with first and last seen run times."""
    shapes = record_shapes(
        json_records(responses, "feed", "run_at"),
        "feed",
        alike=count("*"),
        first=F.min("run_at"),
        last=F.max("run_at"),
    )
    return (
        record_members(shapes)
        .groupBy("feed", array_join("path", ".").alias("field_path"), "json_type")
        .agg(
            F.sum("alike").alias("occurrences"),
            F.min("first").alias("first_run_at"),
            F.max("last").alias("last_run_at"),
        )
    )


def extract_update_times(responses: DataFrame) -> DataFrame:
    """Parse each record's ``fechaActualizacion`` into ``written_at``, dropping unparseable rows."""
    records = json_records(responses, "response_id")
    raw_timestamps = flatten_records(
        records, declared_fields("fechaActualizacion string")
    ).drop("record")
    local_time = pushdown_barrier(parse_iso_local_time("fechaActualizacion"))
    return raw_timestamps.withColumn("written_at", local_time).where(
        all_not_null("written_at")
    )


def extract_utc_update_times(responses: DataFrame) -> DataFrame:
    """Return each valid update time in source local time and UTC. A missing offset implies UTC."""
    utc_offset = zeroifnull("offset_minutes")
    return (
        extract_update_times(responses)
        .withColumn("offset_minutes", offset_minutes("fechaActualizacion"))
        .withColumn("utc_at", timestamp_add("MINUTE", -utc_offset, "written_at"))
        .withColumn("date_differs", to_date("written_at") != to_date("utc_at"))
        .drop("fechaActualizacion")
    )
