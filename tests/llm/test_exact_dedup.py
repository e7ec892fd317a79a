"""Tests for sort-based exact deduplication."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql.functions import length

from ratehouse.llm.documents import text_or_empty
from ratehouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows, settings
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, generate_text, table


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        content = re.sub(r"[ \t-\r]", "", text or "").encode()
        groups[content].append((-len(text or ""), doc_id is None, doc_id))
    return [
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


def test_groups_duplicates_across_partition_and_batch_boundaries(spark):
    duplicate_text = generate_text("common", 20)
    shared_prefix = generate_text("lead", 30)
    rows = edge_case_rows() + [(i, duplicate_text + " " * (i % 3)) for i in range(300)]
    rows += [(1000 + i, f"{shared_prefix} {i % 40}") for i in range(100)]
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf_overrides):
        result_df = find_exact_duplicates(
            table(spark, rows), preference=length(text_or_empty())
        )
        assert_rows(result_df.drop("text_hash"), reference_exact_dedup(rows))


def test_keeps_one_row_with_smallest_id_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "ab"),
        (2, "ab"),
        (None, "a\nb"),
        (5, "AB"),
        (7, None),
        (8, " "),
    ]
    deduplicated_df = drop_exact_duplicates(table(spark, rows))
    assert_rows(
        deduplicated_df,
        [
            (2, "ab", *CONFLICTING_COLUMNS),
            (5, "AB", *CONFLICTING_COLUMNS),
            (7, None, *CONFLICTING_COLUMNS),
        ],
    )
