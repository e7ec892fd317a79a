"""Price validation checks and metrics."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnan, isnull, try_divide

from ratehouse.functions.columns import ColumnOrName, as_column


def is_valid_price(value: ColumnOrName) -> Column:
    """Check that a value is finite and positive. Spark orders NaN above infinity, so NaN fails."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value is null or NaN."""
    return isnull(value) | isnan(value)


def spread(buy: ColumnOrName = "compra", sell: ColumnOrName = "venta") -> Column:
    """Compute the bid-ask spread as a fraction of the sell price."""
    return try_divide(as_column(sell) - as_column(buy), sell)


def move_factor(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Divide the larger price by the smaller, so increases and decreases are comparable."""
    return greatest(try_divide(after, before), try_divide(before, after))
