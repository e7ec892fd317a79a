"""Encode batches of texts as token ids with a ``tokenizers`` vocabulary."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers import Tokenizer

from ratehouse.llm.arrays import (
    RaggedArray,
    gather,
    hash_slices,
    is_between,
    is_whitespace,
    concat_ranges,
    split,
)

# Per-worker word cache: 32 MB of slots and, for most vocabularies, 16 MB of token ids.
_CACHE_SLOT_BITS = 21
_CACHE_IDS = 1 << 23
_WORDS_PER_CALL = 128

# Punctuation cached separately from the preceding letters, giving far fewer distinct words.
_MARKS = ".,;:!?#$%&*"
_IS_MARK = np.isin(np.arange(256), list(_MARKS.encode()))

_PROBE = " One,  two's\tthree\r\n\nfour 5 " + " ".join(
    f"a{mark}b{mark * 3}" for mark in _MARKS
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized with each task, and its end-of-text id.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and uses no context across
    whitespace or letter-to-punctuation boundaries. Each distinct word is then tokenized once and
    cached, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> Self:
        """Load a tokenizer definition from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        return cls(definition, end_id, by_word)

    def encoder(self) -> "Encoder":
        """Return the process-wide encoder, whose word cache is reused across tasks."""
        return _get_shared_encoder(self)


class Encoder:
    """Encodes whole texts, without truncation, padding or special tokens other than end-of-text."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = _load_tokenizer(vocabulary.definition)
        self._end_id = vocabulary.end_id
        self._words = _WordCache(self._tokenizer) if vocabulary.by_word else None
        probe = RaggedArray.of_sizes(
            np.frombuffer(_PROBE.encode(), np.uint8), [len(_PROBE)]
        )
        if self.encode(probe).values[:-1].tolist() != _encode_text(
            self._tokenizer, _PROBE
        ):
            raise ValueError(
                "this tokenizer looks across words and cannot be applied word by word"
            )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, followed by the end-of-text id."""
        if self._words:
            ids = self._words.encode(texts)
        else:
            rows = [
                np.array(_encode_text(self._tokenizer, _decode_utf8(row)), np.uint32)
                for row in texts.rows()
            ]
            ids = RaggedArray.of_sizes(np.concatenate(rows), [len(row) for row in rows])
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.sizes + 1
        )


class _WordCache:
    """Caches token ids per word. Each slot holds a 64-bit word hash and a pointer into a pool."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocab = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        for token, token_id in vocab.items():
            self._ends_word[token_id] = bool(suffix) and token.endswith(suffix)
        self._clear()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        if self._used > _CACHE_IDS:
            self._clear()
        is_letter = is_between(texts.values | np.uint8(32), "a", "z")
        letter_run_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        punctuation_starts = letter_run_ends[
            gather(_IS_MARK, gather(texts.values, letter_run_ends))
        ]
        word_starts, sizes = split(
            texts, is_whitespace(texts.values), also_before=punctuation_starts
        )
        hashes = hash_slices(texts.values, word_starts.values, sizes).view(np.int64)
        slots = hashes & (1 << _CACHE_SLOT_BITS) - 1
        cached_hashes, pointers = self._slots.take(slots, axis=0).T

        misses = np.flatnonzero(cached_hashes != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        content = texts.values.tobytes()
        bounds = zip(
            word_starts.values[unique_misses].tolist(), sizes[unique_misses].tolist()
        )
        new_pointers = self._learn(
            [_decode_utf8(content[start : start + size]) for start, size in bounds]
        )
        self._slots[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], new_pointers]
        )
        pointers[misses] = new_pointers[inverse]

        counts = pointers & 0xFFFFFFFF
        ids = gather(self._pool, concat_ranges(pointers >> 32, counts)).astype(
            np.uint32
        )
        return RaggedArray.of_sizes(ids, word_starts.sums(counts))

    def _learn(self, words: list[str]) -> np.ndarray:
        """Add the words' token ids to the pool and return pointers (``offset << 32 | count``)."""
        is_alpha = np.array([word.isalpha() for word in words], bool)
        pointers = np.zeros(len(words), np.int64)
        for selected, tokenize in (
            (is_alpha, self._together),
            (~is_alpha, self._apart),
        ):
            selected = np.flatnonzero(selected).tolist()
            for start in range(0, len(selected), _WORDS_PER_CALL):
                batch_indices = selected[start : start + _WORDS_PER_CALL]
                pointers[batch_indices] = self._store(
                    *tokenize([words[index] for index in batch_indices])
                )
        return pointers

    def _apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pretokenized words and return their token ids and per-word token counts."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_indices = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int64), np.bincount(
            word_indices, minlength=len(words)
        )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string, giving the same result as ``_apart`` at half the cost.

        Falls back to ``_apart`` if the number of end-of-word tokens differs from the word count.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int64)
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._apart(words)
        )

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.pad(
                self._pool, (0, self._used - len(self._pool) + _CACHE_IDS // 16)
            )
        self._pool[start : self._used] = ids
        return (start + np.cumsum(counts) - counts) << 32 | counts

    def _clear(self) -> None:
        self._slots = np.zeros((1 << _CACHE_SLOT_BITS, 2), np.int64)
        self._pool, self._used = (
            np.zeros(_CACHE_IDS, np.min_scalar_type(len(self._ends_word))),
            0,
        )


@lru_cache(maxsize=1)
def _get_shared_encoder(vocabulary: Vocabulary) -> Encoder:
    # Each task has one core, so disable the tokenizer's own multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _decode_utf8(content: bytes | np.ndarray) -> str:
    return str(content, "utf-8", "replace")
