"""Tests for substring deduplication against a reference that counts every byte window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ratehouse.llm import jobs, substring_dedup
from ratehouse.llm.substring_dedup import remove_repeated_substrings
from tests.helpers import assert_rows
from tests.llm.corpus import edge_case_rows, generate_text, read_stored_rows, table


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's document ID, byte length, removed span count and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        n_spans = int((np.diff(removed_mask, prepend=0) == 1).sum())
        results.append(
            (
                doc_id,
                len(text),
                n_spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], length: int, **options) -> None:
    result_df = remove_repeated_substrings(table(spark, rows), length, **options)
    result_df = result_df.selectExpr("doc_id", "n_bytes", "size(removed_spans)", "kept")
    assert_rows(result_df, reference_substring_dedup(rows, length))


def allocated_bytes(spark) -> int:
    """Return the cumulative heap bytes allocated by the Spark JVM, including freed memory."""
    java_lang = spark._jvm.java.lang
    thread_bean_class = java_lang.Class.forName("com.sun.management.ThreadMXBean")
    method = thread_bean_class.getMethod("getTotalThreadAllocatedBytes", None)
    return method.invoke(java_lang.management.ManagementFactory.getThreadMXBean(), None)


def test_min_length_boundary_within_and_across_documents(spark):
    at_threshold, below_threshold, split_text = (
        random.Random(n).randbytes(200).hex() for n in range(3)
    )
    rows = [
        (1, f"{generate_text(1, 50)}<{at_threshold}>{generate_text(2, 50)}"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold[:399]}>{generate_text(3, 50)}"),
        (4, f"[{below_threshold[:399]}]"),
        (5, split_text[:200]),
        (6, split_text[200:]),
        (7, split_text),
        (
            8,
            f"{generate_text(8, 90)} | {generate_text(9, 20)} / {generate_text(8, 90)}",
        ),
        (9, "ab" * 201),
        (10, "cd" * 200),
        # The duplicate ends mid-character: both final characters have the same UTF-8 leading byte.
        (11, generate_text(11, 90) + "é"),
        (12, generate_text(11, 90) + "è"),
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), 400)


def test_splitting_skewed_buckets_preserves_result(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 14)

    def generate_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    rows = [
        (n, generate_padding() + passage[rng.randrange(3) * 20 :] + generate_padding())
        for n in range(200)
    ]
    assert_matches_reference(spark, rows, 64, bucket_bytes=150)


def test_long_text_is_not_copied_per_segment_or_span(spark):
    passages = [random.Random(n).randbytes(25).hex() for n in range(20_000)]
    rows = [(1, "<".join(passages)), (2, ">".join(passages))]
    allocated_before = allocated_bytes(spark)
    result_df = remove_repeated_substrings(table(spark, rows), 40)
    assert_rows(
        result_df.selectExpr("doc_id", "size(removed_spans)", "kept"),
        [(1, 20_000, b"<" * 19_999), (2, 20_000, b">" * 19_999)],
    )
    naive_copy_bytes = sum(len(text) for _, text in rows) * len(passages)
    assert allocated_bytes(spark) - allocated_before < naive_copy_bytes / 4


def test_limits_parquet_reader_batch_size_and_restores_it(spark, monkeypatch):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []
    original_materialize = substring_dedup.materialize
    original_batch_size = spark.conf.get(conf_key)

    def spy_materialize(df, label):
        batch_sizes.append(int(spark.conf.get(conf_key)))
        return original_materialize(df, label)

    monkeypatch.setattr(substring_dedup, "materialize", spy_materialize)
    assert_matches_reference(
        spark, [(1, generate_text(1, 90)), (2, generate_text(1, 90))], 400
    )
    assert max(batch_sizes) <= 128
    assert spark.conf.get(conf_key) == original_batch_size


def test_job_reports_sha256_of_remaining_bytes(spark, small_dir):
    expected = reference_substring_dedup(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    assert any(n_spans for _, _, n_spans, _ in expected)
    assert_rows(
        jobs.substring_dedup(spark, small_dir),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                n_spans,
                hashlib.sha256(remaining).hexdigest(),
            )
            for doc_id, n_bytes, n_spans, remaining in expected
        ],
    )


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(table(spark, []), min_bytes=0)
