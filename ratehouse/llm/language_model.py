"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Training writes unpruned n-gram counts to a folder of sorted hash arrays. Scoring needs no shuffle:
workers memory-map the arrays, either directly from a mounted folder or from a local copy that
Spark distributes to each node. The model must therefore fit on a single node's disk.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratehouse.llm.arrays import factorize, gather, hash_tuples
from ratehouse.llm.documents import text_or_empty
from ratehouse.llm.hash_arrays import MappedTable, TableLayout
from ratehouse.llm.ngram_counts import (
    START_ID,
    CountTableStats,
    count_ngrams,
    count_words,
    tokens,
)
from ratehouse.llm.tasks import Batches, split_batches, map_batches, mounted_path
from ratehouse.sources.files import exists, qualify_path, read_bytes, write_bytes

_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)
_TEXT_BYTES_AT_A_TIME = 2 << 20
_TOKENS_IN_CACHE = 1 << 13

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def discounts(count_of_counts: tuple[int, ...]) -> tuple[float, ...]:
    """Estimate an order's three discounts from the number of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """A persisted Kneser-Ney language model.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token, so an empty
    text has only that token. All out-of-vocabulary words map to a single unknown token, so a model
    trained on an empty corpus assigns probability 1 to every text.
    """

    folder: str
    version: str
    words: CountTableStats
    orders: tuple[CountTableStats, ...]

    @classmethod
    def train(cls, docs: DataFrame, folder: str, order: int = 3) -> Self:
        """Train on all rows, including duplicates, and save to a folder with no existing model."""
        spark = docs.sparkSession
        folder = qualify_path(spark, folder)
        version = uuid.uuid4().hex
        if order < 1:
            raise ValueError("the order must be at least 1")
        if exists(spark, f"{folder}/model.json"):
            raise FileExistsError(f"{folder} holds a model already")
        texts_df = docs.select(text_or_empty().alias("text"))
        word_stats = count_words(texts_df, f"{folder}/words-{version}")
        vocab_resolver = _make_local_path_resolver(
            spark, f"{folder}/words-{version}", word_stats
        )
        ngram_stats = count_ngrams(
            texts_df, f"{folder}/ngrams-{version}", vocab_resolver, word_stats, order
        )
        # Write the manifest last, so an interrupted run leaves no model and is safe to retry.
        manifest = {
            "version": version,
            "tables": [asdict(table) for table in (word_stats, *ngram_stats)],
        }
        write_bytes(spark, f"{folder}/model.json", json.dumps(manifest).encode())
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that ``train`` saved to ``folder``."""
        manifest = json.loads(read_bytes(spark, f"{folder}/model.json"))
        word_stats, *ngram_stats = (
            CountTableStats(**table | {"layout": TableLayout(**table["layout"])})
            for table in manifest["tables"]
        )
        return cls(
            qualify_path(spark, folder),
            manifest["version"],
            word_stats,
            tuple(ngram_stats),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the text's log10
        probability as ``score``, its ``perplexity``, and a baseline ``unigram_score`` computed from
        word frequencies with add-one smoothing.
        """
        vocab_resolver, ngram_resolver = (
            _make_local_path_resolver(
                docs.sparkSession, f"{self.folder}/{prefix}-{self.version}", self.words
            )
            for prefix in ("words", "ngrams")
        )
        texts_df = docs.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        scores_df = map_batches(
            texts_df,
            partial(self._score, words=vocab_resolver, ngrams=ngram_resolver),
            _SCORES,
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _score(
        self, batches: Batches, words: Callable[[], str], ngrams: Callable[[], str]
    ) -> Batches:
        vocabulary = MappedTable(words(), self.words.layout)
        tables = [MappedTable(ngrams(), stats.layout) for stats in self.orders]
        smoothed_total = self.words.total + self.words.distinct + 1
        for batch in split_batches(batches, _TEXT_BYTES_AT_A_TIME):
            doc_tokens = tokens(batch["text"])
            unique_tokens, codes = factorize(doc_tokens.values)
            ids, counts = vocabulary.lookup(hash_tuples([unique_tokens])).astype(
                np.int64
            )
            token_indices = np.insert(codes, doc_tokens.offsets[:-1], len(ids))
            ngram_counts = _lookup_ngram_counts(
                np.append(ids, START_ID).view(np.uint64), token_indices, tables
            )
            probs = self._probabilities(ngram_counts, len(token_indices))[
                token_indices < len(ids)
            ]
            unigram_log_probs = np.log10((counts + 1) / smoothed_total)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": doc_tokens.sizes,
                    "n_known": doc_tokens.sums(gather(counts > 0, codes)),
                    "unigram_score": doc_tokens.sums(gather(unigram_log_probs, codes)),
                    "score": doc_tokens.sums(np.log10(probs)),
                }
            )

    def _probabilities(self, stored: Iterator[np.ndarray], size: int) -> np.ndarray:
        """Compute token probabilities, interpolating from uniform up through each n-gram order."""
        unigram_stats = self.orders[0]
        n1, n2 = unigram_stats.rarest[:2]
        empty_context = [
            [unigram_stats.total],
            [n1],
            [n2],
            [unigram_stats.distinct - n1 - n2],
        ]
        context_counts = np.broadcast_to(empty_context, (4, size))
        probs = np.full(size, 1 / (self.words.distinct + 1))
        for stats, counts in zip(self.orders, stored):
            order_discounts = discounts(stats.rarest)
            for start in range(0, size, _TOKENS_IN_CACHE):
                chunk = slice(start, start + _TOKENS_IN_CACHE)
                chunk_counts = counts[0, chunk].astype(np.int64)
                chunk_probs = probs[chunk]
                total, *successor_counts = context_counts[:, chunk]
                backoff_mass = sum(
                    discount * n
                    for discount, n in zip(order_discounts, successor_counts)
                )
                discounted_counts = chunk_counts - np.array([0, *order_discounts]).take(
                    chunk_counts, mode="clip"
                )
                np.divide(
                    discounted_counts + backoff_mass * chunk_probs,
                    total,
                    out=chunk_probs,
                    where=total > 0,
                )
            context_counts = np.roll(counts[1:], 1, axis=1)
        return probs


def _lookup_ngram_counts(
    ids: np.ndarray, token_indices: np.ndarray, tables: list[MappedTable]
) -> Iterator[np.ndarray]:
    """Yield, per order, the counts of the n-gram ending at each token of ``ids[token_indices]``.

    Stored n-grams only have a start id in first position, so matches never cross documents.
    """
    hashes = hash_tuples([ids])
    yield gather(tables[0].lookup(hashes), token_indices)
    ids = gather(ids, token_indices)
    hashes = gather(hashes, token_indices)
    for table in tables[1:]:
        hashes = hash_tuples([ids], np.roll(hashes, 1))
        yield table.lookup(hashes)


def _make_local_path_resolver(
    spark: SparkSession, folder: str, words: CountTableStats
) -> Callable[[], str]:
    """Return a function that resolves a model folder to its local path on an executor."""
    if path := mounted_path(folder):
        return partial(str, path)
    if words.total:
        spark.sparkContext.addFile(folder, recursive=True)
    return partial(SparkFiles.get, folder.rpartition("/")[2])
