"""Tests for deduplicating sliding windows of lines, keeping the first occurrence."""

import random
from itertools import groupby

from ratehouse.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_rows
from tests.llm.corpus import edge_case_rows, table


def reference_line_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(
                line.strip(" \t\x0b\x0c\r")
                for line in lines[start : start + window_size]
            )
            if any(window) and window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        n_spans = sum(
            is_removed
            for is_removed, _ in groupby(
                range(len(lines)), removed_indices.__contains__
            )
        )
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed_indices),
            n_spans,
            deduped_text,
        )
    return [results[row] for row in rows]


def test_removes_duplicate_windows_and_merges_overlapping_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n a\nb\r\nc\nd\nmore\nb\nc\nd"),
        (3, "a\nb"),
        (4, "\n\n\n\n\n\n"),
        (None, "a\nb\nc"),
    ]
    results_by_id = {
        row.doc_id: row for row in remove_repeated_lines(table(spark, rows)).collect()
    }
    texts = {doc_id: row.text for doc_id, row in results_by_id.items()}
    assert texts == dict(rows) | {2: "new\nmore", None: ""}
    assert list(map(tuple, results_by_id[2].removed_spans)) == [(1, 5), (6, 9)]


def test_matches_reference_on_random_lines(spark):
    rng = random.Random(0)
    lines = ["a", "b", "c", " c", "d", "é", "", " "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(80)]
    rows += [
        *edge_case_rows(),
        rows[5],
        (500, "\n".join(str(n % 9000) for n in range(20_000))),
    ]
    result_df = remove_repeated_lines(table(spark, rows))
    result_df = result_df.selectExpr(
        "doc_id", "n_lines", "n_removed", "size(removed_spans)", "text"
    )
    assert_rows(result_df, reference_line_dedup(rows, 3))
