"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A global suffix array would be many times the size of the corpus, so suffixes are sorted per bucket,
and only in buckets that hashing alone cannot resolve.

1. Each window of the minimum length selects a long anchor q-gram based only on its own content.
   Equal windows select equal q-grams and hash to the same bucket. Consecutive windows with the same
   anchor are grouped into one *segment*, initially shuffled as just a position and two hashes.
2. A bucket with a single segment has no repeats, and identical segments are full duplicates.
3. For buckets with several distinct segments, one copy of each is fetched and their suffixes are
   sorted by bucket-pointer refinement to find exactly which windows repeat.
4. A bucket too large for one task, such as the boundary of a passage shared by many documents, is
   split recursively by treating its segments as a new corpus, with longer q-grams.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from ratehouse.llm.arrays import RaggedArray, is_run_start
from ratehouse.llm.documents import DOC_KEY, select_keyed_texts
from ratehouse.llm.joins import null_safe_join, bloom_filter_join
from ratehouse.llm.spans import merge_spans
from ratehouse.llm.suffix_buckets import anchors, find_repeated_suffixes
from ratehouse.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    limit_arrow_batch_size,
)
from ratehouse.session import default_settings, get_shuffle_partitions
from ratehouse.sources.scratch import materialize, materialize_with_cleanup

_KIND = ("bucket", "content")
_SEGMENT_COLUMNS = (*_KIND, "start", "windows", "copies")
_SEGMENTS = ", ".join(f"{name} bigint" for name in (*DOC_KEY, *_SEGMENT_COLUMNS))
_REPEATS = "bucket bigint, content bigint, first bigint, last bigint"

_BYTES_AT_A_TIME = 1 << 16
_LONGEST_MINIMUM = 1 << 16
_LARGEST_BUCKET = 1 << 20
_NARROWING = 16

# By default the Parquet reader decodes 4,096 rows into one buffer, regardless of text length.
_FEW_TEXTS_AT_A_TIME = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = _LARGEST_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents, so texts shorter than ``min_bytes`` are unchanged. Duplicate rows
    count as repeats. ``bucket_bytes`` limits how much a task sorts at once and does not affect the
    result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed_spans`` as
    UTF-8 byte offsets (``start`` inclusive, ``end`` exclusive) and the remaining bytes in ``kept``,
    which may begin or end in the middle of a character.
    """
    if not (0 < min_bytes <= _LONGEST_MINIMUM and 0 < bucket_bytes <= _LARGEST_BUCKET):
        raise ValueError(
            f"sizes must be positive, up to {_LONGEST_MINIMUM} and {_LARGEST_BUCKET}"
        )
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))

    def find_spans() -> DataFrame:
        windows = _find_repeated_windows(
            texts, min_bytes, (min_bytes + 1) // 2, bucket_bytes
        )
        span_bounds = {"start": col("first"), "end": col("last") + min_bytes}
        return merge_spans(windows.withColumns(span_bounds))

    spark = docs.sparkSession
    with limit_arrow_batch_size(spark), default_settings(spark, _FEW_TEXTS_AT_A_TIME):
        repeated_spans = materialize_with_cleanup(spark, "byte-spans", find_spans)
    texts_with_spans = bloom_filter_join(texts, repeated_spans, DOC_KEY, "left")
    size = octet_length("text").cast("bigint")
    spans = coalesce("spans", array())

    def remove_spans(text: Column) -> Column:
        retained_slices = zip_with(
            array_prepend(spans["end"], lit(0).cast("bigint")),
            array_append(spans["start"], octet_length(text).cast("bigint")),
            lambda start, end: _slice(text, start, end - start).cast("string"),
        )
        return array_join(retained_slices, "").cast("binary")

    deduped_text = when(isnull("spans"), col("text")).otherwise(
        _apply_to_text(remove_spans)
    )
    return texts_with_spans.select(
        "doc_id",
        size.alias("n_bytes"),
        spans.alias("removed_spans"),
        deduped_text.alias("kept"),
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, reach: int, bucket_bytes: int
) -> DataFrame:
    """Return each text's runs of repeated windows as ``first`` and ``last`` window start offsets.

    A window's anchor q-gram starts within its first ``reach`` bytes. When ``reach`` is 1, the
    q-gram is the entire window.
    """
    segment_fn = partial(_segment_batches, length=length, reach=reach)
    segments = materialize(map_batches(texts, segment_fn, _SEGMENTS), "segments")
    buckets = (
        segments.groupBy("bucket")
        .agg(F.sum("copies").alias("members"))
        .where("members > 1")
    )
    buckets = materialize(buckets.select("bucket"), "shared-buckets")
    candidates = materialize(
        bloom_filter_join(segments, buckets, ["bucket"], "semi"), "shared-segments"
    )
    distinct_segments = materialize(
        _deduplicate_segments(candidates, length), "distinct-segments"
    )

    duplicates = distinct_segments.where("copies > 1").selectExpr(
        *_KIND, "0L AS first", "windows - 1 AS last"
    )
    to_sort = distinct_segments.where("bucket_kinds > 1 AND bucket_has_single")
    is_oversized = (col("bucket_size") > bucket_bytes) & lit(reach > 1)
    by_bucket = (
        _fetch_segment_bytes(texts, to_sort.where(~is_oversized))
        .repartition(get_shuffle_partitions(texts.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
    )
    repeats = map_batches(by_bucket, partial(_sort_suffixes, length=length), _REPEATS)
    if not to_sort.where(is_oversized).isEmpty():
        sub_corpus = (
            _fetch_segment_bytes(texts, to_sort.where(is_oversized))
            .select(*_KIND, "text")
            .toDF(*DOC_KEY, "text")
        )
        next_reach = max(reach // _NARROWING, 1)
        sub_repeats = _find_repeated_windows(
            materialize(sub_corpus, "pieces"), length, next_reach, bucket_bytes
        )
        repeats = repeats.unionByName(
            null_safe_join(
                sub_repeats.toDF(*repeats.columns), duplicates, _KIND, "anti"
            )
        )
    return null_safe_join(
        candidates, duplicates.unionByName(repeats), _KIND
    ).selectExpr(
        *DOC_KEY,
        "start + first AS first",
        "start + last + windows * (copies - 1) AS last",
    )


def _deduplicate_segments(segments: DataFrame, length: int) -> DataFrame:
    """Return each distinct segment with its copy count, one location and its bucket's totals."""
    location = struct(*DOC_KEY, "start", "windows")
    distinct_segments = (
        segments.groupBy(*_KIND)
        .agg(F.sum("copies").alias("copies"), F.min(location).alias("place"))
        .select(*_KIND, "copies", "place.*")
        .withColumn("size", col("windows") + length - 1)
    )
    bucket_stats = distinct_segments.groupBy("bucket").agg(
        count("*").alias("bucket_kinds"),
        F.sum("size").alias("bucket_size"),
        (F.min("copies") == 1).alias("bucket_has_single"),
    )
    return null_safe_join(distinct_segments, bucket_stats, ["bucket"])


def _fetch_segment_bytes(texts: DataFrame, distinct_segments: DataFrame) -> DataFrame:
    """Extract the bytes of each distinct segment from its source text."""
    segment = struct(*_KIND, "copies", "start", "size")
    segments_by_doc = distinct_segments.groupBy(*DOC_KEY).agg(
        collect_list(segment).alias("wanted")
    )

    def slice_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField("text", _slice(text, seg.start, seg["size"])),
        )

    fetched = bloom_filter_join(texts, segments_by_doc, DOC_KEY).select(
        inline(_apply_to_text(slice_segments))
    )
    return fetched.select(*_KIND, "copies", "text")


def _apply_to_text(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the ``text`` column, copying the value only once per row.

    Array functions copy a binary column for every element, but do not copy a lambda variable.
    """
    return transform(array("text"), func)[0]


def _slice(text: Column, start: Column, size: Column) -> Column:
    return text.substr((start + 1).cast("int"), size.cast("int"))


def _segment_text(text: bytes, length: int, reach: int) -> list[list[int]]:
    """Split a text into segments, run-length encoding identical ones (as in periodic text)."""
    segments = []
    previous = None
    qgram_size = length - reach + 1
    for block_start in range(0, len(text) - length + 1, _BYTES_AT_A_TIME):
        block = text[block_start : block_start + _BYTES_AT_A_TIME + length - 1]
        anchor_offsets = anchors(np.frombuffer(block, np.uint8), length, reach)
        starts = np.flatnonzero(is_run_start(anchor_offsets)).tolist()
        for start, end, anchor in zip(
            starts, [*starts[1:], len(anchor_offsets)], anchor_offsets[starts].tolist()
        ):
            content = block[start : end + length - 1]
            if content == previous:
                segments[-1][-1] += 1
                continue
            bucket = xxh3_64_intdigest(block[anchor : anchor + qgram_size], 1)
            segments.append(
                [
                    bucket,
                    xxh3_64_intdigest(content),
                    block_start + start,
                    end - start,
                    1,
                ]
            )
            previous = content
    return segments


def _segment_batches(batches: Batches, length: int, reach: int) -> Batches:
    for batch in split_batches(batches, _BYTES_AT_A_TIME * min(reach, 16)):
        segments_by_text = [
            _segment_text(text, length, reach) for text in batch["text"].to_pylist()
        ]
        doc_keys = batch.select(DOC_KEY).take(
            np.arange(len(batch)).repeat(list(map(len, segments_by_text)))
        )
        table = np.array(
            [row for segments in segments_by_text for row in segments], np.uint64
        )
        columns = table.view(np.int64).reshape(-1, len(_SEGMENT_COLUMNS)).T.copy()
        yield pa.record_batch(
            [*doc_keys.columns, *columns], [*DOC_KEY, *_SEGMENT_COLUMNS]
        )


def _batch_buckets(batches: Batches) -> Iterator[list[tuple]]:
    """Group the segments of consecutive buckets into chunks large enough to sort efficiently."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    chunk, chunk_bytes = [], 0
    for _, bucket in groupby(rows, itemgetter(0)):
        for row in bucket:
            chunk.append(row)
            chunk_bytes += len(row[-1])
        if chunk_bytes >= _BYTES_AT_A_TIME:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _sort_suffixes(batches: Batches, length: int) -> Batches:
    """Yield the runs of repeated windows in each segment that has no exact duplicate."""
    for chunk in _batch_buckets(batches):
        buckets, content_hashes, copies, texts = zip(*chunk)
        segments = RaggedArray.of_sizes(
            np.frombuffer(b"".join(texts), np.uint8), list(map(len, texts))
        )
        repeats = find_repeated_suffixes(segments, length)
        segment_indices = np.searchsorted(segments.offsets, repeats, "right") - 1
        is_unique = np.array(copies)[segment_indices] == 1
        segment_indices, starts = (
            segment_indices[is_unique],
            (repeats - segments.offsets[segment_indices])[is_unique],
        )
        run_start_mask = is_run_start(segment_indices, starts - np.arange(len(starts)))
        yield pa.record_batch(
            {
                "bucket": np.array(buckets)[segment_indices[run_start_mask]],
                "content": np.array(content_hashes)[segment_indices[run_start_mask]],
                "first": starts[run_start_mask],
                "last": starts[np.roll(run_start_mask, -1)],
            }
        )
