"""Count a corpus's words and n-grams into hash arrays, with the statistics for Kneser-Ney smoothing.

Each task pre-aggregates its input, and Spark shuffles the partial counts by the hash of the full
n-gram. This avoids skew: a frequent n-gram produces one row per batch, and the successors of a
frequent word are evenly distributed. The rows for each shard are shuffled as a block of compressed
columns, at a few bytes per row.

Only the highest order is counted from the text. The task that reduces a shard of one order writes
it and emits continuation counts for the next lower order: each n-gram adds one distinct predecessor
to its suffix and one distinct successor to its prefix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from ratehouse.llm.arrays import (
    RaggedArray,
    factorize,
    gather,
    hash_tuples,
    downcast_unsigned,
    is_run_start,
    argsort_rows,
    hash_words,
)
from ratehouse.llm.hash_arrays import MappedTable, TableLayout, write_shard
from ratehouse.llm.tasks import Batches, split_batches, map_batches
from ratehouse.session import default_settings, get_shuffle_partitions

# Word ids: 0 is the unknown word, 1 is the start-of-text token, and the vocabulary follows.
START_ID = 1
_END_HASH = np.uint64(1)

# A vocabulary entry holds a word's id and frequency. An n-gram entry holds its adjusted count, the
# sum of its continuations' adjusted counts, and how many of those counts are 1, 2, and 3 or more.
_VOCABULARY_WIDTH, _GRAM_WIDTH = 2, 5

_TEXT_BATCH_BYTES = 10 << 20
_TOKENS_PER_SHARD = 1 << 20

# Tokenization makes many passes over the text, which are cheap as long as it fits in the CPU cache.
_TEXT_BYTES_IN_CACHE = 1 << 17

# Shuffle files are not needed once the tables are written, but Spark would keep them for 30 minutes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each row is either a block of partial counts for a shard or a written shard's stats (``note``).
_SHUFFLE_SCHEMA = (
    "shard int, size int, planes array<array<binary>>, table string, note array<bigint>"
)
_SHUFFLE_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "size": pa.int32(),
        "planes": pa.list_(pa.list_(pa.binary())),
        "table": pa.string(),
        "note": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class CountTableStats:
    """A stored table's layout, total count, number of nonzero counts and counts of counts 1 to 4."""

    layout: TableLayout
    total: int
    distinct: int
    rarest: tuple[int, ...]


@dataclass(frozen=True)
class _KeyedCounts:
    """Unsigned key columns and the value columns to sum by key."""

    keys: list[np.ndarray]
    amounts: list[np.ndarray]

    def take(self, rows: np.ndarray) -> Self:
        return _KeyedCounts(
            [key[rows] for key in self.keys], [amount[rows] for amount in self.amounts]
        )

    def summed(self) -> Self:
        """Sum the amounts by key, returning one row per key in ascending order."""
        order = argsort_rows(*self.keys)
        keys = [gather(key, order) for key in self.keys]
        is_group_start = is_run_start(*keys)
        group_starts = np.flatnonzero(is_group_start)
        duplicates = np.flatnonzero(~is_group_start)
        group_ids = duplicates - np.arange(1, len(duplicates) + 1)
        sums = []
        first_rows = gather(order, group_starts)
        duplicate_rows = gather(order, duplicates)
        for amount in self.amounts:
            total = gather(amount, first_rows).astype(np.int64)
            np.add.at(total, group_ids, gather(amount, duplicate_rows).astype(np.int64))
            sums.append(downcast_unsigned(total))
        return _KeyedCounts([gather(key, group_starts) for key in keys], sums)

    def parcels(self, layout: TableLayout) -> pa.RecordBatch:
        """Sum by key and serialize one block per shard, compressing each byte plane separately."""
        aggregated = _KeyedCounts(
            [layout.shard_of(hash_tuples(self.keys)), *self.keys], self.amounts
        ).summed()
        shards, *columns = *aggregated.keys, *aggregated.amounts
        starts = np.flatnonzero(is_run_start(shards)).tolist()
        codec = pa.Codec("zstd")
        rows = []
        for start, end in pairwise([*starts, len(shards)]):
            first_key, *other_columns = (column[start:end] for column in columns)
            first_key[1:] = np.diff(first_key)
            planes = [
                [
                    codec.compress(plane, asbytes=True)
                    for plane in _to_byte_planes(column)
                ]
                for column in (first_key, *other_columns)
            ]
            rows.append(
                {"shard": int(shards[start]), "size": end - start, "planes": planes}
            )
        return pa.RecordBatch.from_pylist(rows, _SHUFFLE_ARROW_SCHEMA)

    @classmethod
    def of_parcels(cls, blocks: list[dict], keys: int) -> Self:
        """Deserialize all blocks for one shard and sum them by the first ``keys`` columns."""
        sizes = [block["size"] for block in blocks]
        planes_by_column = zip(*(block["planes"] for block in blocks))
        deltas, *other_columns = (
            _from_byte_planes(planes, sizes) for planes in planes_by_column
        )
        first_key_chunks = [
            downcast_unsigned(np.cumsum(row))
            for row in RaggedArray.of_sizes(deltas, sizes).rows()
        ]
        columns = [np.concatenate(first_key_chunks), *other_columns]
        return cls(columns[:keys], columns[keys:]).summed()


def tokens(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, followed by the hash of the end token."""
    hashes = [np.zeros(0, np.uint64)]
    sizes = [np.zeros(0, np.int64)]
    for batch in split_batches(
        [pa.record_batch({"text": texts})], _TEXT_BYTES_IN_CACHE
    ):
        words = hash_words(RaggedArray.of_bytes(batch["text"]))
        hashes.append(np.insert(words.values, words.offsets[1:], _END_HASH))
        sizes.append(words.sizes + 1)
    return RaggedArray.of_sizes(np.concatenate(hashes), np.concatenate(sizes))


def count_words(texts: DataFrame, folder: str) -> CountTableStats:
    """Write the vocabulary table of token ids and frequencies. Frequent tokens get small ids."""
    layout = TableLayout(
        "words", _VOCABULARY_WIDTH, get_shuffle_partitions(texts.sparkSession)
    )
    blocks = map_batches(
        texts, partial(_count_batch_words, layout=layout), _SHUFFLE_SCHEMA
    )
    stats_df = _reduce_by_shard(
        blocks, layout, partial(_write_word_shard, folder=folder, layout=layout), keys=1
    )
    return _merge_shard_stats(layout, _collect_shard_stats(stats_df))


def count_ngrams(
    texts: DataFrame,
    folder: str,
    mapped: Callable[[], str],
    words: CountTableStats,
    order: int,
) -> list[CountTableStats]:
    """Write the tables for orders 1 to ``order``. Tasks call ``mapped`` to locate the vocabulary."""
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession), -(-words.total // _TOKENS_PER_SHARD)
    )
    layouts = [
        TableLayout(f"order-{size}", _GRAM_WIDTH if size < order else 1, num_shards)
        for size in range(1, order + 1)
    ]
    count_fn = partial(
        _count_batch_ngrams,
        mapped=mapped,
        words=words.layout,
        order=order,
        layout=layouts[-1],
    )
    df = map_batches(texts, count_fn, _SHUFFLE_SCHEMA)
    for size, layout in reversed(list(enumerate(layouts, 1))):
        df = _reduce_by_shard(
            df, layout, partial(_write_ngram_shard, folder=folder, layout=layout), size
        )
    shard_stats = _collect_shard_stats(df)
    return [_merge_shard_stats(layout, shard_stats) for layout in layouts]


def _collect_shard_stats(stats_df: DataFrame) -> list[Row]:
    """Run the job that counts and writes the shards, collecting only one stats row per shard."""
    with default_settings(stats_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # The setting only applies to DataFrames created while it is enabled.
        return stats_df.select("shard", "table", "note").collect()


def _reduce_by_shard(
    df: DataFrame,
    layout: TableLayout,
    finalize: Callable[[int, _KeyedCounts], Batches],
    keys: int,
) -> DataFrame:
    """Merge each shard's partial counts in its own task, passing earlier stats rows through."""

    def reduce_partition(batches: Batches) -> Batches:
        blocks = []
        for batch in batches:
            yield batch.filter(batch["note"].is_valid()).cast(_SHUFFLE_ARROW_SCHEMA)
            blocks += batch.filter(batch["note"].is_null()).to_pylist()
        if blocks:
            yield from finalize(
                blocks[0]["shard"], _KeyedCounts.of_parcels(blocks, keys)
            )

    return map_batches(
        df.repartitionById(layout.shards, "shard"), reduce_partition, _SHUFFLE_SCHEMA
    )


def _count_batch_words(batches: Batches, layout: TableLayout) -> Batches:
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        hashes, counts = np.unique(tokens(batch["text"]).values, return_counts=True)
        yield _KeyedCounts([hashes], [counts]).parcels(layout)


def _write_word_shard(
    shard: int, tally: _KeyedCounts, folder: str, layout: TableLayout
) -> Batches:
    (counts,) = tally.amounts
    ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
    ids = (START_ID + 1 + ranks * layout.shards + shard).view(np.uint64)
    write_shard(
        f"{folder}/{layout.file(shard)}", hash_tuples(tally.keys), [ids, counts]
    )
    yield _build_shard_stats(layout, shard, counts)


def _count_batch_ngrams(
    batches: Batches,
    mapped: Callable[[], str],
    words: TableLayout,
    order: int,
    layout: TableLayout,
) -> Batches:
    vocabulary = MappedTable(mapped(), words)
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        hashes = tokens(batch["text"])
        unique_hashes, inverse = factorize(hashes.values)
        ids = gather(
            downcast_unsigned(vocabulary.lookup(hash_tuples([unique_hashes]))[0]),
            inverse,
        )
        padded = np.insert(ids, hashes.offsets[:-1].repeat(order - 1), START_ID)
        ends = np.flatnonzero(padded != START_ID)
        ngrams = [padded[ends - lag] for lag in reversed(range(order))]
        yield _KeyedCounts(ngrams, [np.ones(len(ends), np.uint8)]).parcels(layout)


def _write_ngram_shard(
    shard: int, tally: _KeyedCounts, folder: str, layout: TableLayout
) -> Batches:
    """Write one n-gram shard, then emit its stats and the counts for the next lower order.

    An n-gram that begins with two start ids is not stored; its count is passed on to its suffix.
    """
    ids, counts = tally.keys, tally.amounts[0]
    should_store = ids[1] != START_ID if len(ids) > 1 else np.ones(len(counts), bool)
    stored = tally.take(should_store)
    if should_store.any():
        write_shard(
            f"{folder}/{layout.file(shard)}", hash_tuples(stored.keys), stored.amounts
        )
        yield _build_shard_stats(layout, shard, stored.amounts[0])
    if len(ids) > 1:
        stored_counts = stored.amounts[0]
        continuation_stats = (
            stored_counts,
            stored_counts == 1,
            stored_counts == 2,
            stored_counts > 2,
        )
        keys = [
            np.concatenate(key_parts) for key_parts in zip(ids[1:], stored.keys[:-1])
        ]
        amounts = [
            np.pad(np.where(should_store, 1, counts), (0, len(stored_counts))),
            *(np.pad(amount, (len(counts), 0)) for amount in continuation_stats),
        ]
        yield _KeyedCounts(keys, amounts).parcels(layout)


def _to_byte_planes(column: np.ndarray) -> Iterator[np.ndarray]:
    for shift in range(0, int(column.max()).bit_length(), 8):
        yield (column >> shift).astype(np.uint8)


def _from_byte_planes(blocks: tuple[list[bytes], ...], sizes: list[int]) -> np.ndarray:
    """Decode one column across blocks, given each block's compressed byte planes and row count."""
    dtype = np.min_scalar_type(256 ** max(map(len, blocks)) - 1).newbyteorder("<")
    buffer = np.zeros((sum(sizes), dtype.itemsize), np.uint8)
    codec = pa.Codec("zstd")
    for planes, rows in zip(blocks, RaggedArray.of_sizes(buffer, sizes).rows()):
        for byte_index, plane in enumerate(planes):
            rows[:, byte_index] = np.frombuffer(
                codec.decompress(plane, len(rows)), np.uint8
            )
    return buffer.view(dtype)[:, 0]


def _build_shard_stats(
    layout: TableLayout, shard: int, counts: np.ndarray
) -> pa.RecordBatch:
    stats = [
        counts.sum(),
        np.count_nonzero(counts),
        *((counts == k).sum() for k in range(1, 5)),
    ]
    row = {"shard": shard, "table": layout.name, "note": list(map(int, stats))}
    return pa.RecordBatch.from_pylist([row], _SHUFFLE_ARROW_SCHEMA)


def _merge_shard_stats(layout: TableLayout, shard_stats: list[Row]) -> CountTableStats:
    table_stats = [row for row in shard_stats if row["table"] == layout.name]
    total, distinct, *counts_of_counts = (
        sum(row["note"][i] for row in table_stats) for i in range(6)
    )
    non_empty_shards = tuple(sorted(row["shard"] for row in table_stats))
    return CountTableStats(
        replace(layout, filled=non_empty_shards),
        total,
        distinct,
        tuple(counts_of_counts),
    )
