"""Tests for benchmark decontamination, checked against brute-force pairwise containment."""

import random

import regex

from ratehouse.llm.decontamination import Decontaminator
from tests.helpers import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    generate_text,
    make_shingles,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_benchmark_leaks(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def build_shingle_sets(rows: list[tuple]) -> list[tuple]:
        tokenized_texts = (
            regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
            for _, text in set(rows)
        )
        return [
            (row[0], make_shingles(words, 5))
            for row, words in zip(set(rows), tokenized_texts)
        ]

    item_shingle_sets = build_shingle_sets(items)
    return [
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in build_shingle_sets(docs)
        for item_id, item in item_shingle_sets
        if item and 5 * len(item & doc) >= 4 * len(item)
    ]


def test_matches_reference_across_item_sizes_and_overlaps(spark):
    rng = random.Random(0)
    items = [
        (size, generate_text(size, size))
        for size in (3, 5, 6, 9, 14, 20, 21, 36, 37, 59, 140, 300)
    ]
    docs = []
    for size, text in items:
        for fraction in (1, 0.9, 0.85, 0.82, 0.8, 0.7):
            prefix = " ".join(text.split()[: round(size * fraction)])
            docs.append(
                f"{generate_text(fraction, rng.randrange(300))} {prefix}\n{generate_text(-fraction, 9)}"
            )
        docs.append(text.upper().replace(" ", ",\n"))
    docs.append(
        f"{generate_text('before', 20_000)} {items[4][1]} {items[9][1]} {generate_text('after', 20_000)}"
    )
    docs = list(enumerate(docs)) + edge_case_rows()
    items += [
        items[4],
        (None, generate_text("nameless", 30)),
        (1, None),
        (2, "?!"),
        (4, generate_text("repeated", 40)),
    ]

    matches_df = Decontaminator().matches(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    expected = reference_benchmark_leaks(docs, items)
    assert {0.8, 1.0} <= {row[-1] for row in expected}
    assert_rows(matches_df.drop("text_hash"), expected)


def test_clean_preserves_uncontaminated_rows(spark):
    item = generate_text("item", 30)
    clean_rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (2, None),
        (None, item[: len(item) // 2]),
    ]
    docs = table(spark, [*clean_rows, (1, f"so {item}"), (None, item)])
    clean_df = Decontaminator().clean(docs, table(spark, [(0, item)], ITEMS_SCHEMA))
    assert_rows(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])
