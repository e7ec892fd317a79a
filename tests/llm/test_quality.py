"""Tests for the quality classifier and its additive model on held-out data."""

import zlib

import numpy as np
from pyspark.sql.functions import col, when

from ratehouse.llm import jobs
from ratehouse.llm.additive_model import AdditiveModel, BoostingParams
from ratehouse.llm.quality import QualityClassifier
from ratehouse.sources.lake import read_table
from tests.helpers import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).random((6000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(params: BoostingParams) -> float:
        model = AdditiveModel.fit(features[:4000], labels[:4000], params)
        return ((model.predict(features[4000:]) > 0.5) == labels[4000:]).mean()

    assert compute_accuracy(BoostingParams(pairs=0)) < 0.6
    assert compute_accuracy(BoostingParams(pairs=1)) > 0.95


def test_scores_are_calibrated_under_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 3))
    true_probs = np.where(abs(features[:, 0] - 0.5) < 0.2, 0.9, 0.2)
    model = AdditiveModel.fit(
        features, (rng.random(len(true_probs)) < true_probs).astype(float)
    )
    assert abs(model.predict(features) - true_probs).mean() < 0.03


def test_holdout_predictions_match_labels(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = jobs.score_document_quality(spark, sample_dir).collect()
    assert len(scored_rows) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    holdout_results = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in holdout_results
                    if true_label == label
                ]
            )
            > 0.8
        )


def test_holdout_labels_and_extra_columns_do_not_affect_scores(
    spark, small_dir, tmp_path
):
    flipped_label = when(jobs.is_quality_holdout(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    docs_df = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        jobs.score_document_quality(spark, str(tmp_path)),
        to_sorted_tuples(jobs.score_document_quality(spark, small_dir)),
    )


def test_scores_edge_cases_and_preserves_columns_when_filtering(spark):
    high_quality = [(n, generate_text(n, 40 + n)) for n in range(60)]
    # Synthetic low-quality documents: all caps with exclamation marks between words.
    low_quality = [
        (100 + n, generate_text(n, 40 + n).upper().replace(" ", "!! "))
        for n in range(60)
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in high_quality[10:] + low_quality[10:]
    ]
    labels += [(None, 0), (1, None), (2, 7), (9001, 0), labels[0]]
    docs_df = table(spark, high_quality + low_quality + edge_case_rows())
    classifier = QualityClassifier.fit(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_examples=80
    )

    scores = [row.score for row in classifier.score(docs_df).collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    filtered_df = classifier.keep(
        table(spark, high_quality[:10] + low_quality[:10]), 0.3
    )
    assert_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in high_quality[:10]]
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    docs_df = table(spark, [(1, "text"), (2, None)])
    classifier = QualityClassifier.fit(docs_df, table(spark, [], LABELS_SCHEMA))
    assert_rows(
        classifier.score(docs_df).select("doc_id", "score"), [(1, 0.5), (2, 0.5)]
    )
