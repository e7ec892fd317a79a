"""Wall-clock timestamp helpers that are independent of the session time zone.

Several built-ins, including ``date_trunc`` and ``unix_micros``, convert a ``timestamp_ntz`` through
the session time zone, which shifts times around DST transitions. These functions avoid them.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    lit,
    raise_error,
    regexp_extract,
    timestamp_add,
    timestamp_diff,
    when,
)

from ratehouse.functions.columns import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# ISO 8601 timestamp: group 1 is the local date and time, group 2 the optional UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def wall_clock(moment: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def day_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the day."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(timestamp), day_start(timestamp))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds between two timestamps."""
    return timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds between two timestamps."""
    return timestamp_diff("SECOND", start, end)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Cast a string to ``timestamp_ntz``, preserving nulls and raising on unparseable input."""
    text = as_column(text)
    parse_error = raise_error(concat(lit("not a timestamp: "), text))
    return when(text.isNotNull(), coalesce(text.try_cast("timestamp_ntz"), parse_error))


def parse_iso_local_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp as local time, ignoring its offset; null if malformed."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def offset_minutes(text: ColumnOrName) -> Column:
    """Extract a well-formed ISO 8601 timestamp's signed UTC offset in minutes; null if absent."""
    offset = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    minutes = offset.substr(2, 2).try_cast("int") * 60 + offset.substr(5, 2).try_cast(
        "int"
    )
    return (
        when(offset == "Z", 0).when(offset.startswith("-"), -minutes).otherwise(minutes)
    )
