"""Datasets partitioned by feed, with all partitions written in a single Spark job."""

from pyspark.sql import DataFrame

from ratehouse.sources.lake import publish, read_dataset, replace_partitions


def overwrite_feed_partitions(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Overwrite the feed and date partitions present in ``df`` and return the full dataset."""
    replace_partitions(df, path, ["feed", date_col])
    return fill_null_feed(read_dataset(df.sparkSession, path, df.schema)).select(
        *df.columns
    )


def overwrite_all_feeds(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole dataset, removing feeds absent from ``df``, and read it back."""
    return fill_null_feed(publish(df, path, ["feed"], gather=False))


def fill_null_feed(df: DataFrame) -> DataFrame:
    """Restore empty feed names: Spark reads empty partition values as null, but no feed is null."""
    return df.fillna({"feed": ""})
