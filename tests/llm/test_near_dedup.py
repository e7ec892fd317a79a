"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

import random
from itertools import combinations

from ratehouse.llm import jobs
from ratehouse.llm.components import find_connected_components
from ratehouse.llm.near_dedup import NearDuplicates
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    generate_text,
    make_shingles,
    read_stored_rows,
    table,
    words_of,
)


def reference_near_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, make_shingles(words_of(text), shingle_size)) for doc_id, text in rows
    ]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        if (
            None not in (left_id, right_id)
            and overlap
            and 5 * overlap >= 4 * len(left_set | right_set)
        ):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return [
        (
            doc_id,
            len(shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_matches_reference_on_chains_large_clusters_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(900)]
    original = generate_text("original", 150)
    passage = generate_text("passage", 60)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [apply_random_edits(original, seed, seed % 7) for seed in range(120)]
    # Near-duplicate pairs that share LSH buckets with the large cluster but are too dissimilar to join it.
    texts += [
        apply_random_edits(original, 500 + seed // 2, 7) + " end" * (seed % 2)
        for seed in range(40)
    ]
    texts += [f"{passage} {generate_text(seed, 4 + seed % 12)}" for seed in range(120)]
    # Jaccard similarities of exactly 80 / 100 and 79 / 100.
    texts += [" ".join(words[500:end]) for end in (583, 603)]
    texts += [" ".join(words[700:end]) for end in (782, 803)]
    texts += ["Few Words", "few\twords\n", "few words more", "ÉTÉ", "été"]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows()
    groups_df = NearDuplicates(shingle_words=4).groups(table(spark, rows))
    assert_rows(groups_df.drop("text_hash"), reference_near_dedup(rows, 4))


def test_finds_duplicate_pairs_not_involving_bucket_representative(spark):
    """With one single-row band, all documents share a bucket but only match within their pair."""
    passage = " ".join(f"w{n}" for n in range(4000))
    rows = [(n, f"{passage} a{n // 2} b{n // 2} c{n // 2} own{n}") for n in range(12)]
    deduplicator = NearDuplicates(
        shingle_words=1, threshold=0.999, bands=1, band_rows=1
    )
    groups_df = deduplicator.groups(table(spark, rows)).select("doc_id", "component_id")
    assert_rows(groups_df, [(n, n - n % 2) for n in range(12)])


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text("text", 200)
    other_text = generate_text("other", 200)
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    deduped_df = NearDuplicates().drop(table(spark, rows))
    assert_rows(deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in rows[2:]])


def test_connected_components_maps_shuffled_chain_to_min_node(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = create_df(
        spark, [*zip(nodes, nodes[1:]), (100, 101), (102, 102)], "a bigint, b bigint"
    )
    assert_rows(
        find_connected_components(edges_df),
        [(101, 100), *((node, 0) for node in range(1, 40))],
    )


def test_job_matches_reference(spark, sample_dir):
    expected = reference_near_dedup(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 4
    )
    assert_rows(jobs.near_dedup(spark, sample_dir), expected)
