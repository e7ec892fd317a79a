"""Column expressions and DataFrame helpers shared by the document operators."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from ratehouse.llm.joins import bloom_filter_join
from ratehouse.sources.scratch import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

DOC_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns. The hash only disambiguates rows that share an id."""
    return [col("doc_id").cast("bigint"), xxhash64(text_or_empty()).alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, replacing null text with an empty string."""
    return docs.select(*doc_key_columns(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(), struct("*").alias("row"))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{WHITESPACE}]+")).cast("bigint")


def assign_fold(num_folds: int) -> Column:
    """Assign each row a deterministic fold: the CRC-32 of its decimal id, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so that boundary cases use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a threshold must lie above 0 and at most at 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def meets_threshold(count: Column, total: Column, threshold: float) -> Column:
    """Return whether ``count`` is at least ``threshold`` times ``total``."""
    fraction = to_fraction(threshold)
    return (
        count.cast("bigint") * fraction.denominator
        >= total.cast("bigint") * fraction.numerator
    )


def survivors(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated by document key.

    ``decisions_df`` must have one row for each row of ``docs``.
    """
    flagged_keys_df = materialize(
        decisions_df.groupBy(*DOC_KEY)
        .agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
        .where("rows > 1 OR NOT kept"),
        "doubtful-rows",
    )
    keyed_df = select_keyed_rows(docs)
    deduplicated_df = bloom_filter_join(
        keyed_df, flagged_keys_df.where("kept"), DOC_KEY, "semi"
    ).dropDuplicates(DOC_KEY)
    return (
        bloom_filter_join(keyed_df, flagged_keys_df, DOC_KEY, "anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )
