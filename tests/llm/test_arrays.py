"""Tests for the NumPy routines that run inside tasks, checked against plain Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehouse.llm import range_coder
from ratehouse.llm.arrays import (
    RaggedArray,
    distinct,
    hash_tuples,
    mix,
    hash_shingles,
    argsort_rows,
    hash_words,
)
from ratehouse.llm.hash_arrays import MappedTable, TableLayout, write_shard
from ratehouse.llm.suffix_buckets import anchors, find_repeated_suffixes
from ratehouse.llm.tasks import split_batches
from tests.llm.corpus import make_shingles, words_of

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "a", "A", "é", "É", "\x00", " ", "abcdefgh"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)
NUMBERS = st.sampled_from([0, 1, 255, 2**63, 2**63 + 1, 2**64 - 1]) | st.integers(
    0, 2**64 - 1
)
fast_settings = settings(deadline=None, max_examples=60, database=None)


def to_ragged_bytes(texts: list) -> RaggedArray:
    """Build a RaggedArray from a sliced Arrow array, mimicking the batches that a task receives."""
    return RaggedArray.of_bytes(
        pa.array(["before", *texts, "after"], pa.string()).slice(1, len(texts))
    )


@fast_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    hashes = hash_words(to_ragged_bytes(texts))
    words = list(map(words_of, texts))
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(hashes.values.tolist(), sum(words, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@fast_settings
@given(TEXTS, st.integers(1, 5))
def test_distinct_shingle_counts_match_reference(texts, width):
    shingle_sets, _ = distinct(hash_shingles(hash_words(to_ragged_bytes(texts)), width))
    assert shingle_sets.sizes.tolist() == [
        len(make_shingles(words_of(text), width)) for text in texts
    ]


@fast_settings
@given(
    st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=40),
    st.lists(st.sampled_from(["u1", "u2", "u4", "u8"]), min_size=1, max_size=3),
)
def test_argsort_rows_is_stable_for_any_row_width(rows, dtypes):
    values = np.array(rows * 2, np.uint64).reshape(-1, 3).T
    columns = [column.astype(dtype) for column, dtype in zip(values, dtypes)]
    keys = list(zip(*(column.tolist() for column in columns)))
    assert argsort_rows(*columns).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_row_hash_is_independent_of_position_in_large_array():
    first, second = np.arange(100_000, dtype=np.uint32).reshape(2, -1)
    reversed_hashes = hash_tuples([second[::-1]], hash_tuples([first[::-1]]))
    assert np.array_equal(hash_tuples([first, second]), reversed_hashes[::-1])
    assert len(set(reversed_hashes.tolist())) == len(first)


@fast_settings
@given(TEXTS, st.integers(1, 40))
def test_split_batches_bounds_size_and_preserves_row_order(texts, max_bytes):
    batches = list(
        split_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        RaggedArray.of_bytes(batch["text"]).offsets[-2] < max_bytes for batch in batches
    )


@fast_settings
@given(
    st.lists(st.text("ab\x00", max_size=70), min_size=1, max_size=5), st.integers(1, 21)
)
def test_find_repeated_suffixes_matches_brute_force(texts, length):
    chunks = to_ragged_bytes([*texts, texts[0][3:]])
    content = chunks.values.tobytes()
    windows = {
        start: content[start : start + length]
        for chunk_start, chunk_end in zip(chunks.offsets, chunks.offsets[1:])
        for start in range(chunk_start, chunk_end - length + 1)
    }
    counts = Counter(windows.values())
    expected = [start for start, window in windows.items() if counts[window] > 1]
    assert find_repeated_suffixes(chunks, length).tolist() == expected


@fast_settings
@given(st.binary(min_size=30, max_size=80), st.integers(1, 30), st.integers(1, 30))
def test_anchor_depends_only_on_window_content(content, length, anchor_range):
    content, anchor_range = np.frombuffer(content, np.uint8), min(anchor_range, length)
    starts = range(len(content) - length + 1)
    expected = [
        start + anchors(content[start : start + length], length, anchor_range)[0]
        for start in starts
    ]
    assert anchors(content, length, anchor_range).tolist() == expected


@settings(fast_settings, max_examples=25)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, range_coder.MAX_VOCABULARY - 1), max_size=60
    )
)
def test_range_coder_round_trips_short_blocks(token_ids):
    assert (
        range_coder.decode(range_coder.encode(np.array(token_ids, np.uint32))).tolist()
        == token_ids
    )


def test_range_coder_round_trips_max_vocabulary_and_rejects_larger():
    token_ids = (
        np.random.default_rng(0)
        .permutation(range_coder.MAX_VOCABULARY)
        .astype(np.uint32)
    )
    assert np.array_equal(range_coder.decode(range_coder.encode(token_ids)), token_ids)
    with pytest.raises(ValueError):
        range_coder.encode(token_ids + 1)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_range_coder_compresses_at_each_context_order(order):
    """Compress 5-bit token ids, 90% of which are determined by the preceding ``order`` ids."""
    rng = np.random.default_rng(order)
    token_ids = rng.integers(32, size=100_000).tolist()
    transitions = rng.permutation(32).tolist()
    for index in np.flatnonzero(rng.random(len(token_ids)) < 0.9)[2:].tolist():
        token_ids[index] = transitions[sum(token_ids[index - order : index]) % 32]
    block = range_coder.encode(np.array(token_ids, np.uint32))
    assert range_coder.decode(block).tolist() == token_ids
    assert 8 * len(block) / len(token_ids) < 2.6


def test_lookup_returns_stored_counts_and_zeros_for_missing_keys(tmp_path):
    hashes = mix(np.arange(60_000, dtype=np.uint64))
    counts = np.array([np.arange(50_000) % 7 + 1, np.arange(50_000) << 20], np.uint64)
    layout = TableLayout("counts", width=2, shards=3, filled=(0, 1, 2))
    for shard, indices in enumerate(layout.by_shard(hashes[:50_000]).rows()):
        write_shard(
            f"{tmp_path}/{layout.file(shard)}",
            hashes[indices],
            list(counts[:, indices]),
        )
    actual = MappedTable(str(tmp_path), layout).lookup(hashes)
    assert np.array_equal(actual, np.pad(counts, ((0, 0), (0, 10_000))))
