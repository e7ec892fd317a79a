"""Line-level deduplication of boilerplate such as navigation, notices and quoted passages.

Each sliding window of consecutive lines is hashed, and an aggregation finds the first occurrence of
every duplicated window. Partial aggregation reduces even a heavily skewed window to one row per
task. Lines covered by later occurrences are merged into spans and removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    isnull,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from ratehouse.functions.columns import pushdown_barrier
from ratehouse.llm.documents import DOC_KEY, WHITESPACE, select_keyed_texts
from ratehouse.llm.joins import null_safe_join, bloom_filter_join
from ratehouse.llm.spans import merge_spans
from ratehouse.sources.scratch import materialize, materialize_with_cleanup

_DIGEST_BYTES = 16


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate windows of ``window_lines`` consecutive lines after their first occurrence.

    Lines are split on line feeds and trimmed before comparison. Occurrences are ordered by id
    (nulls last) and then by line number, so repeats within a document are also removed. All-blank
    windows are ignored, and documents with too few lines have no windows. Identical rows are
    treated as one document and get the same result. An empty text has no lines.

    Returns each row's ``doc_id``, ``n_lines``, ``n_removed``, ``removed_spans`` (zero-based line
    numbers, ``start`` inclusive and ``end`` exclusive) and the remaining ``text``.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    texts_df = select_keyed_texts(docs)
    spans_df = materialize_with_cleanup(
        docs.sparkSession,
        "line-spans",
        lambda: _find_duplicate_spans(texts_df, window_lines),
    )
    return _remove_marked_lines(bloom_filter_join(texts_df, spans_df, DOC_KEY, "left"))


def _find_duplicate_spans(texts_df: DataFrame, window_lines: int) -> DataFrame:
    """Return the line spans covered by duplicate windows, omitting documents that have none."""
    windows_df = materialize(_hash_line_windows(texts_df, window_lines), "line-windows")
    position = struct(isnull("doc_id").alias("nameless"), *DOC_KEY, "line")
    first_seen_df = (
        windows_df.groupBy("window")
        .agg(F.min(position).alias("first_place"), count("*").alias("places"))
        .where("places > 1")
    )
    duplicates_df = null_safe_join(windows_df, first_seen_df, ["window"]).where(
        position != col("first_place")
    )
    return merge_spans(
        duplicates_df.withColumns(
            {"start": col("line"), "end": col("line") + window_lines}
        )
    )


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _hash_line_windows(texts_df: DataFrame, window_lines: int) -> DataFrame:
    """Return the digest and starting line number of each non-blank window."""
    trimmed_lines = transform(_split_lines(), lambda line: btrim(line, lit(WHITESPACE)))
    content = concat_ws(
        "\n", *(get("lines", col("line") + offset) for offset in range(window_lines))
    )
    digest = unhex(substring(sha2("content", 256), 1, 2 * _DIGEST_BYTES))
    return (
        texts_df.select(*DOC_KEY, pushdown_barrier(trimmed_lines).alias("lines"))
        .where(size("lines") >= window_lines)
        .withColumn("line", explode(sequence(lit(0), size("lines") - window_lines)))
        .withColumn("content", content)
        .where(octet_length("content") >= window_lines)
        .select(*DOC_KEY, "line", digest.alias("window"))
    )


def _remove_marked_lines(marked_df: DataFrame) -> DataFrame:
    spans = coalesce("spans", array())
    removed_indices = flatten(
        transform(spans, lambda span: sequence(span.start, span.end - 1))
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    return marked_df.withColumn("lines", pushdown_barrier(_split_lines())).select(
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        size(removed_indices).cast("bigint").alias("n_removed"),
        spans.alias("removed_spans"),
        when(isnull("spans"), col("text")).otherwise(deduped_text).alias("text"),
    )
