"""A document quality classifier that uses only text features.

Executors extract features from the full text of each document. An additive model is fitted on a
bounded sample of labeled documents, and its lookup tables then score the corpus in a single pass
without a shuffle.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, isnotnull, xxhash64

from ratehouse.functions.columns import pushdown_barrier
from ratehouse.llm.additive_model import AdditiveModel, BoostingParams
from ratehouse.llm.arrays import (
    RaggedArray,
    distinct,
    hash_slices,
    is_whitespace,
    is_run_start,
    hash_shingles,
    split,
)
from ratehouse.llm.documents import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from ratehouse.llm.joins import bloom_filter_join
from ratehouse.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    ship_library,
    limit_arrow_batch_size,
)
from ratehouse.sources.scratch import materialize

_TEXT_BATCH_BYTES = 1 << 18

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "whitespace": string.whitespace.encode(),
    "beyond_ascii": bytes(range(128, 256)),
}


def extract_features(texts: RaggedArray) -> dict[str, np.ndarray]:
    """Compute length, character class, word shape and repetition features. Empty texts get zeros."""
    histogram = np.array([np.bincount(row, minlength=256) for row in texts.rows()])
    byte_ratios = histogram / np.maximum(texts.sizes, 1)[:, None]

    starts, word_lengths = split(texts, is_whitespace(texts.values))
    words = RaggedArray(
        hash_slices(texts.values, starts.values, word_lengths), starts.offsets
    )
    vocabulary, word_counts = distinct(words)
    trigrams = hash_shingles(words, 3)

    starts, line_lengths = split(texts, texts.values == ord("\n"))
    lines = RaggedArray(line_lengths, starts.offsets)
    last_bytes = texts.values[starts.values + line_lengths - 1]

    def normalize(totals: np.ndarray, items: RaggedArray) -> np.ndarray:
        return totals / np.maximum(items.sizes, 1)

    return {
        "log_bytes": np.log1p(texts.sizes),
        **{
            name: byte_ratios[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_ratios * np.log2(np.where(byte_ratios > 0, byte_ratios, 1))
        ).sum(axis=1),
        "word_length": normalize(words.sums(word_lengths), words),
        "short_words": normalize(words.sums(word_lengths <= 3), words),
        "long_words": normalize(words.sums(word_lengths >= 20), words),
        "distinct_words": normalize(vocabulary.sizes, words),
        "word_concentration": normalize(
            normalize(vocabulary.sums(word_counts * (word_counts - 1)), words), words
        ),
        "doubled_words": normalize(
            words.sums(~is_run_start(words.values, words.owners())), words
        ),
        "repeated_triples": normalize(
            trigrams.sizes - distinct(trigrams)[0].sizes, trigrams
        ),
        "words_per_line": normalize(words.sizes, lines),
        "finished_lines": normalize(
            lines.sums(np.isin(last_bytes, list(b'.!?"'))), lines
        ),
    }


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts from 0 to 1. The model takes the output of ``extract_features``, in order."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 50_000,
        boosting: BoostingParams = BoostingParams(),
    ) -> Self:
        """Train on the documents whose ``doc_id`` is labeled 0 or 1 in ``label_col``.

        At most ``max_examples`` documents are sampled, by a hash of the id; only their features are
        collected to the driver. Rows with a null id or any other label are ignored, and labels for
        duplicate ids are averaged. With no training examples, every score is 0.5.
        """
        sample_order = [xxhash64("doc_id"), "doc_id"]
        sample = (
            labels.where(isnotnull("doc_id") & col(label_col).cast("double").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg(col(label_col).cast("double")).alias("label"))
            .orderBy(*sample_order)
            .limit(max_examples)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        texts = texts.join(broadcast(sample), "doc_id")
        training_df = map_batches(
            texts, _build_training_examples, "label double, values array<double>"
        )
        with limit_arrow_batch_size(docs.sparkSession):
            examples = (
                training_df.orderBy(xxhash64("values"), "label")
                .limit(max_examples)
                .toArrow()
            )
        features = examples["values"].combine_chunks().flatten().to_numpy()
        features = features.reshape(
            len(examples), len(features) // max(len(examples), 1)
        )
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy(), boosting))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each row's quality score as ``output_col``, replacing any column with that name."""
        ship_library(docs.sparkSession)

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            batches = split_batches(
                [pa.record_batch({"text": texts})], _TEXT_BATCH_BYTES
            )
            return pa.array(
                np.concatenate(
                    [
                        self.model.predict(_build_feature_matrix(batch))
                        for batch in batches
                    ]
                )
            )

        return docs.withColumn(
            output_col, pushdown_barrier(predict_quality(text_or_empty()))
        )

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all their columns."""

        def find_rejected_keys(batches: Batches) -> Batches:
            for batch in split_batches(batches, _TEXT_BATCH_BYTES):
                yield batch.select(DOC_KEY).filter(
                    self.model.predict(_build_feature_matrix(batch)) < threshold
                )

        rejected = map_batches(
            select_keyed_texts(docs),
            find_rejected_keys,
            "doc_id bigint, text_hash bigint",
        )
        with limit_arrow_batch_size(docs.sparkSession):
            rejected = materialize(rejected.distinct(), "rejected")
        return bloom_filter_join(
            select_keyed_rows(docs), rejected, DOC_KEY, "anti"
        ).select("row.*")


def _build_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return one feature row per text, rounded so that summation order cannot affect binning."""
    return np.column_stack(
        list(extract_features(RaggedArray.of_bytes(batch["text"])).values())
    ).round(9)


def _build_training_examples(batches: Batches) -> Batches:
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        features = _build_feature_matrix(batch)
        rows = RaggedArray.of_sizes(
            features.ravel(), np.full(len(features), features.shape[1])
        )
        yield pa.record_batch({"label": batch["label"], "values": rows.to_arrow()})
