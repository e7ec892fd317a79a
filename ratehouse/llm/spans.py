"""Utilities for arrays of half-open spans, each a struct of ``start`` and ``end``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from ratehouse.functions.columns import pushdown_barrier
from ratehouse.llm.documents import DOC_KEY


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's (``start``, ``end``) rows into a sorted array of maximal ``spans``.

    Overlapping or adjacent spans are merged. Each span is only compared with its neighbors, so no
    span may end before one that starts earlier. Runs of fixed-length windows satisfy this.
    """
    spans = col("spans")

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier.end < later.start, lit(True))

    first_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    merged = zip_with(
        first_spans,
        last_spans,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )
    return (
        spans_df.groupBy(*DOC_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .withColumn("spans", pushdown_barrier(sort_array(spans)))
        .select(*DOC_KEY, merged.alias("spans"))
    )
