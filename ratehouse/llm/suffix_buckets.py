"""NumPy routines for substring deduplication: anchor selection and suffix sorting."""

import numpy as np

from ratehouse.llm.arrays import (
    RaggedArray,
    mix,
    sliding_uint64,
    concat_ranges,
    is_run_start,
)

# One sort key packs two bucket pointers and a position, which limits the bytes sorted at a time.
_PACKED_FIELD_BITS = 21
_PACKED_FIELD_MASK = (1 << _PACKED_FIELD_BITS) - 1
MAX_BYTES = _PACKED_FIELD_MASK

_GRAM_BYTES = 8


def anchors(content: np.ndarray, length: int, reach: int) -> np.ndarray:
    """Return the anchor (minimizer) position of each window of ``length`` bytes.

    The anchor has the lowest hash among the window's first ``reach`` positions. It depends only on
    the window's bytes, and adjacent windows usually share it.
    """
    qgrams = _encode_qgrams(content, length - reach + 1)[
        : len(content) - length + reach
    ]
    min_keys = mix(qgrams) << _PACKED_FIELD_BITS | np.arange(
        len(qgrams), dtype=np.uint64
    )
    width = 1
    while width < reach:
        step = min(width, reach - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return (min_keys & _PACKED_FIELD_MASK).view(np.int64)


def find_repeated_suffixes(segments: RaggedArray, length: int) -> np.ndarray:
    """Return the sorted start positions of repeated ``length``-byte substrings.

    Substrings never cross a segment boundary.

    Builds the suffix array to depth ``length`` by bucket-pointer refinement (Schürmann and Stoye,
    2007). Suffixes are first bucketed by their leading q-gram, and a suffix's pointer is the index
    where its bucket starts. A bucket sorted to a given depth is refined by sorting on the pointers
    of the suffixes at that offset. Pointers are updated in place, so each pass builds on all
    earlier ones and doubles the depth. Suffixes in singleton buckets are resolved; those that still
    share a bucket at full depth are the repeats.
    """
    if len(segments.values) > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at a time")
    suffix_lengths = -concat_ranges(-segments.sizes, segments.sizes)
    depth = min(_GRAM_BYTES, length)
    qgrams = _encode_qgrams(segments.values, length)
    suffixes = np.argsort(qgrams)
    suffixes = suffixes[suffix_lengths[suffixes] >= depth]
    is_bucket_start = is_run_start(qgrams[suffixes])
    ranks = np.arange(len(suffixes))
    pointers = np.zeros(len(suffix_lengths), np.int64)
    while True:
        pointers[suffixes] = buckets = np.maximum.accumulate(ranks * is_bucket_start)
        is_unresolved = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        if depth == length or not is_unresolved.any():
            return np.sort(suffixes[is_unresolved])

        offset = min(depth, length - depth)
        depth += offset
        active_indices = np.flatnonzero(
            is_unresolved & (suffix_lengths[suffixes] >= depth)
        )
        suffixes = suffixes[active_indices]
        ranks = ranks[active_indices]
        keys = (
            buckets[active_indices] << _PACKED_FIELD_BITS | pointers[suffixes + offset]
        )
        keys = np.sort(keys << _PACKED_FIELD_BITS | suffixes)
        suffixes = keys & _PACKED_FIELD_MASK
        is_bucket_start = is_run_start(keys >> _PACKED_FIELD_BITS)


def _encode_qgrams(content: np.ndarray, max_bytes: int) -> np.ndarray:
    """Encode the q-gram at each position as an integer that preserves lexicographic order."""
    return sliding_uint64(content)[:-1].view(">u8") >> 8 * max(
        _GRAM_BYTES - max_bytes, 0
    )
