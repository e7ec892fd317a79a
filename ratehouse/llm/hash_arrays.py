"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

Tables are sharded by hash. Within a shard, a directory indexed by the leading bits points to a
small bucket of entries, each keyed by the next 32 bits of its hash. The false positive rate is
about 1 in 400 million regardless of table size. Rows of counts are dictionary-encoded.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratehouse.llm.arrays import (
    RaggedArray,
    factorize,
    gather,
    hash_tuples,
    downcast_unsigned,
    argsort_rows,
)
from ratehouse.llm.tasks import resolve_filesystem

_ENTRIES_PER_SLOT_BITS = 4


@dataclass(frozen=True)
class TableLayout:
    """Table metadata: name, number of count columns, shard count and non-empty shard ids."""

    name: str
    width: int
    shards: int
    filled: tuple[int, ...] = ()

    def file(self, shard_id: int) -> str:
        """Return the file name of a shard."""
        return f"{self.name}-{shard_id:06d}.arrow"

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash."""
        return downcast_unsigned(hashes - hashes // self.shards * self.shards)

    def by_shard(self, hashes: np.ndarray) -> RaggedArray:
        """Group the indices of ``hashes`` by shard, in ascending order within each shard."""
        shard_ids = self.shard_of(hashes)
        shard_sizes = np.bincount(shard_ids, minlength=self.shards)
        return RaggedArray.of_sizes(np.argsort(shard_ids, kind="stable"), shard_sizes)


def write_shard(uri: str, hashes: np.ndarray, counts: list[np.ndarray]) -> None:
    """Write a shard atomically. The write is idempotent, so task retries are safe."""
    sort_order = argsort_rows(hashes)
    bucket_bits = max(len(hashes).bit_length() - _ENTRIES_PER_SLOT_BITS, 1)
    buckets, keys = _split_hashes(gather(hashes, sort_order), bucket_bits)
    uniques, codes = factorize(hash_tuples(counts))
    unique_indices = np.zeros(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    arrays = {
        "directory": np.searchsorted(buckets, np.arange((1 << bucket_bits) + 1)).astype(
            np.uint32
        ),
        "keys": keys,
        "codes": gather(downcast_unsigned(codes), sort_order),
        **{
            f"count_{i}": downcast_unsigned(column[unique_indices])
            for i, column in enumerate(counts)
        },
    }
    batch = pa.record_batch(
        {
            name: RaggedArray.of_sizes(array, [len(array)]).to_arrow()
            for name, array in arrays.items()
        }
    )
    fs, path = resolve_filesystem(uri)
    tmp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(tmp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(tmp_path, path)


class MappedTable:
    """A table memory-mapped from a local or mounted folder. Workers on a node share its pages."""

    def __init__(self, folder: str, layout: TableLayout):
        self._layout = layout
        self._shards = {}
        for shard_id in layout.filled:
            with pa.memory_map(f"{folder}/{layout.file(shard_id)}") as file:
                columns = pa.ipc.open_file(file).get_batch(0).columns
            self._shards[shard_id] = [column.values.to_numpy() for column in columns]
        dtypes = {
            column.dtype for arrays in self._shards.values() for column in arrays[3:]
        }
        self._count_type = np.result_type(np.uint8, *dtypes)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return (width, n_hashes) counts in the table's downcast unsigned dtype, 0 if missing."""
        shard_indices = self._layout.by_shard(hashes)
        hashes = gather(hashes, shard_indices.values)
        counts = np.zeros((self._layout.width, len(hashes)), self._count_type)
        for shard_id, (directory, keys, codes, *columns) in self._shards.items():
            shard_slice = slice(*shard_indices.offsets[shard_id : shard_id + 2])
            if shard_slice.start < shard_slice.stop:
                positions, is_found = _binary_search(
                    directory, keys, hashes[shard_slice]
                )
                matched_codes = gather(codes, positions).astype(np.int64)
                for output, column in zip(counts, columns):
                    output[shard_slice] = gather(column, matched_codes) * is_found
        inverse_order = np.empty_like(shard_indices.values)
        inverse_order[shard_indices.values] = np.arange(len(inverse_order))
        return gather(counts, inverse_order)


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 64 - bucket_bits).view(np.int64), (
        hashes >> 32 - bucket_bits
    ).astype(np.uint32)


def _binary_search(
    directory: np.ndarray, keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search each hash's bucket. Return the positions and a mask of the hashes found."""
    buckets, search_keys = _split_hashes(hashes, len(directory).bit_length() - 1)
    low = gather(directory, buckets).astype(np.int64)
    high = gather(directory[1:], buckets).astype(np.int64) - 1
    positions = low.copy()
    for bit in reversed(range(int((high - low).max()).bit_length())):
        candidates = np.minimum(positions + (1 << bit), high)
        positions += (gather(keys, candidates) <= search_keys).astype(np.int64) << bit
    np.minimum(positions, high, out=positions)
    return positions, (low <= high) & (gather(keys, positions) == search_keys)
