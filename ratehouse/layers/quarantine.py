"""Quarantine rules mapping each rejection reason to a SQL condition. Combine them with ``|``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratehouse.functions.columns import first_matching_label, quoted
from ratehouse.schemas import TEXT_LIMITS, UPDATED_AT

MALFORMED_TIME_RULES = {"malformed_time": f"""{UPDATED_AT} IS NULL
        AND try_variant_get(record, '$.fechaActualizacion', 'string') IS NOT NULL"""}
INVALID_TIME_RULES = MALFORMED_TIME_RULES | {"missing_time": f"{UPDATED_AT} IS NULL"}
TEXT_LENGTH_RULES = {
    f"{name}_too_long": f"length({name}) > {limit}"
    for name, limit in TEXT_LIMITS.items()
}


def missing(*names: str) -> dict[str, str]:
    """Build rules that quarantine quotes with a null in any of the given columns."""
    return {f"missing_{name}": f"{quoted(name)} IS NULL" for name in names}


def quarantine_reason(rules: Mapping[str, str]) -> Column:
    """Return the first matching quarantine reason for a row, or null if none match."""
    return first_matching_label(
        {reason: expr(condition) for reason, condition in rules.items()}
    )
