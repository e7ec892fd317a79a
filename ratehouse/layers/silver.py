"""Silver layer: bronze quotes projected to the warehouse columns, with missing prices filled.

A quote's ``id`` is its row number in its feed's full bronze history, ordered by date, then arrival.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number, when

from ratehouse.functions.columns import all_not_null
from ratehouse.operators.cleaning import conform_to_schema, fill_missing, project
from ratehouse.operators.numbering import add_sequence_id
from ratehouse.operators.selection import latest_per_key, tail_n
from ratehouse.schemas import PRICE_FILL, PRICES, QUOTE_ORDER, SERIES_KEYS, SILVER

_REQUIRED_COLUMNS = ("feed", *SERIES_KEYS, *PRICES, "fecha", "hora")
_SILVER_WITH_FEED_SCHEMA = f"feed string, {SILVER}"


def clean(bronze_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the warehouse columns plus ``extra_cols``, and fill missing prices with 0."""
    return fill_missing(
        project(bronze_df, [*_REQUIRED_COLUMNS, *extra_cols]), PRICE_FILL
    )


def build_full_history(
    bronze_df: DataFrame, arrival_order: Sequence[str] = ("quote_id",)
) -> DataFrame:
    """Clean all quotes and assign sequential ids within each feed."""
    return conform_to_schema(
        _add_sequence_id(clean(bronze_df, *arrival_order), arrival_order),
        _SILVER_WITH_FEED_SCHEMA,
    )


def get_latest_quotes(bronze_df: DataFrame) -> DataFrame:
    """Return the most recently updated quote per feed and series, excluding null series keys."""
    numbered_df = _add_sequence_id(clean(bronze_df, *QUOTE_ORDER), ["quote_id"]).where(
        all_not_null(*SERIES_KEYS)
    )
    return conform_to_schema(
        latest_per_key(numbered_df, ["feed", *SERIES_KEYS], QUOTE_ORDER),
        _SILVER_WITH_FEED_SCHEMA,
    )


def get_tail_quotes(
    bronze_df: DataFrame,
    tail_sizes: Mapping[str, int],
    arrival_order: Sequence[str] = ("quote_id",),
) -> DataFrame:
    """Return the last N quotes per feed, where N comes from ``tail_sizes`` and defaults to 1.

    Ids are derived from the feed's row count to avoid sorting the full history. For a
    date-partitioned dataset, only the file footers and the latest partitions are read.
    """
    df = clean(bronze_df, *arrival_order)
    max_tail_size = max([1, *tail_sizes.values()])
    tail_size = coalesce(
        *(when(col("feed") == feed, n) for feed, n in tail_sizes.items()), lit(1)
    )

    daily_counts_df = df.groupBy("feed", "fecha").count()
    date_desc_window = Window.partitionBy("feed").orderBy(desc("fecha"))
    cumulative_df = daily_counts_df.withColumn(
        "later", F.sum("count").over(date_desc_window) - col("count")
    )
    cutoff_row = cumulative_df.where(col("later") < tail_size).orderBy("fecha").first()
    if cutoff_row and cutoff_row.fecha:
        df = df.where(col("fecha") >= cutoff_row.fecha)

    order = ["fecha", *arrival_order]
    reverse_row_number = row_number().over(
        Window.partitionBy("feed").orderBy(*map(desc, order))
    )
    tail_df = (
        tail_n(df, max_tail_size, order, per=["feed"])
        .withColumn("from_end", reverse_row_number)
        .where(col("from_end") <= tail_size)
        .join(
            daily_counts_df.groupBy("feed").agg(F.sum("count").alias("total")), "feed"
        )
        .withColumn("id", expr("total - from_end + 1"))
    )
    return conform_to_schema(tail_df, _SILVER_WITH_FEED_SCHEMA)


def _add_sequence_id(df: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    return add_sequence_id(df, "id", ["fecha", *arrival_order], per=["feed"])
