"""Vectorised tokenisation and hashing of text batches stored as flat NumPy arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Sized so that a chunk of hashes and the temporary arrays used to mix it fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Self:
        """Build from the bytes of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Build from flat values and row lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one per value) by row. Empty rows sum to 0."""
        is_nonempty = self.sizes > 0
        nonempty_sums = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        totals = np.zeros(len(self), nonempty_sums.dtype)
        totals[is_nonempty] = nonempty_sums
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[..., indices]`` at a third of the cost. Indices must be in bounds."""
    return table.take(indices, axis=-1, mode="wrap")


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of unsigned columns in lexicographic order.

    NumPy's sort is several times faster than its argsort, so each row's leading bits are packed
    with its index into one sort key. The remaining bits are only used to break ties.
    """
    num_rows = len(columns[0])
    index_bits = num_rows.bit_length()
    packed = np.zeros(num_rows, np.uint64)
    free_bits = 64 - index_bits
    remaining = []
    for column in columns:
        width = int(column.max(initial=0)).bit_length()
        if used_bits := min(width, free_bits):
            packed <<= used_bits
            packed |= column >> width - used_bits
            free_bits -= used_bits
        if used_bits < width:
            remaining.append((column, (1 << width - used_bits) - 1))
    packed <<= index_bits
    packed |= np.arange(num_rows, dtype=np.min_scalar_type(num_rows))
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    if remaining:
        packed >>= index_bits
        is_start = is_run_start(packed)
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        rows = gather(order, tied)
        run_ids = np.cumsum(gather(is_start, tied), dtype=np.uint64)
        tiebreakers = (gather(column, rows) & mask for column, mask in remaining)
        order[tied] = gather(rows, argsort_rows(run_ids, *tiebreakers))
    return order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_tuples(columns: list[np.ndarray], hashes: np.ndarray | int = 0) -> np.ndarray:
    """Return a 64-bit hash per row of unsigned columns, seeded with earlier columns' ``hashes``."""
    hashes = np.full(len(columns[0]), hashes, np.uint64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        chunk = slice(start, start + _HASH_CHUNK_SIZE)
        for column in columns:
            hashes[chunk] = mix(column[chunk] + _GOLDEN_GAMMA + hashes[chunk])
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte slice. Slices may have any length."""
    windows = sliding_uint64(data)
    hashes = windows[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    hashes += sizes.view(np.uint64) * _GOLDEN_GAMMA
    long_ids = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_ids] - 1) // 8
    slice_ids = np.repeat(long_ids, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_ids), extra_blocks)
    blocks = windows[starts[slice_ids] + offsets] & _LOW_BYTE_MASKS.take(
        sizes[slice_ids] - offsets, mode="clip"
    )
    blocks = mix(blocks + offsets.view(np.uint64) * _GOLDEN_GAMMA)
    hashes[long_ids] += np.add.reduceat(blocks, np.cumsum(extra_blocks) - extra_blocks)
    return mix(hashes)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def split(
    texts: RaggedArray, is_separator: np.ndarray, also_before: np.ndarray | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Split on separator bytes. Return non-empty tokens' start offsets by text, and their sizes."""
    is_boundary = np.concatenate(
        [[True], is_separator[1:] | is_separator[:-1], [True]]
    )[: len(is_separator) + 1]
    is_boundary[texts.offsets] = True
    if also_before is not None:
        is_boundary[also_before] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
    ends = np.flatnonzero(is_boundary[1:] & ~is_separator)
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        ends - starts + 1,
    )


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Hash the words of each text, splitting on ASCII whitespace and lowercasing A-Z."""
    words, sizes = split(texts, is_whitespace(texts.values))
    lowercased = texts.values | is_between(texts.values, "A", "Z").view(
        np.uint8
    ) * np.uint8(32)
    return RaggedArray(hash_slices(lowercased, words.values, sizes), words.offsets)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. A shorter non-empty text yields a single shingle."""
    counts = words.sizes
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, counts)] = words.values
    rolling_hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return RaggedArray.of_sizes(
        mix(rolling_hashes[concat_ranges(starts, sizes)]), sizes
    )


def distinct(items: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their counts within the row."""
    sorted_items = RaggedArray(items.values.copy(), items.offsets)
    for row in sorted_items.rows():
        row.sort()
    is_start = is_run_start(sorted_items.values)
    is_start[items.offsets[:-1][items.sizes > 0]] = True
    starts = np.flatnonzero(is_start)
    unique_items = RaggedArray(
        sorted_items.values[starts], np.searchsorted(starts, items.offsets)
    )
    return unique_items, np.diff(starts, append=len(is_start))
