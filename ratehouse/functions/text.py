"""URL building and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    concat_ws,
    lit,
    nullif,
    pandas_udf,
    regexp_replace,
    replace,
    transform,
    trim,
    url_encode,
)

from ratehouse.functions.columns import ColumnOrName


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text for a query string, keeping only RFC 3986's unreserved characters."""
    # The built-in follows an older standard, which keeps the asterisk and encodes the tilde.
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def build_request_url(
    base_url: ColumnOrName, endpoint: ColumnOrName, params: ColumnOrName
) -> Column:
    """Join host and path with one slash and append ``(param, val)`` pairs that contain no null."""
    host = regexp_replace(base_url, r"/+\z", "")
    path = regexp_replace(endpoint, r"\A/+", "")
    pairs = array_compact(
        transform(
            params,
            lambda pair: concat(
                percent_encode(pair["param"]), lit("="), percent_encode(pair["val"])
            ),
        )
    )
    query = nullif(array_join(pairs, "&"), lit(""))
    return concat_ws("?", concat(host, lit("/"), path), query)


def match_key(name: ColumnOrName) -> Column:
    """Normalise a name's case, spacing and Unicode composition for matching.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalize_names(regexp_replace(trim(name), " +", " "))
