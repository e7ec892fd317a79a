"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from ratehouse.llm.mixing import Mixture, assign_cyclic_weights, heuristic_quality_score
from tests.helpers import assert_rows, create_df, to_sorted_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, generate_text, table

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_caps_targets_at_max_epochs_and_redistributes_excess(spark):
    doc_counts = {"small": 20, "middle": 150, None: 600, "unweighted": 30}
    sources = [source for source, n_docs in doc_counts.items() for _ in range(n_docs)]
    docs_df = table(
        spark,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        SOURCE_DOCS_SCHEMA,
    )
    weights_df = create_df(
        spark,
        [("small", 5.0), ("middle", 1.0), (None, 3.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixture = Mixture(volume=1.25, max_epochs=2)
    plan_df = mixture.plan(docs_df, weights_df, lit(1))

    # "small" is capped at 400 of the 10,000-word budget; the remaining 9,600 are split 1:3.
    assert_rows(
        plan_df.groupBy("source", "target", "copies").count(),
        [
            ("small", 400.0, 2, 20),
            ("middle", 2400.0, 2, 90),
            ("middle", 2400.0, 1, 60),
            (None, 7200.0, 2, 120),
            (None, 7200.0, 1, 480),
            ("unweighted", 0.0, 0, 30),
        ],
    )
    assert_rows(
        mixture.plan(docs_df.repartition(5), weights_df, lit(1)),
        to_sorted_tuples(plan_df),
    )


def test_sampling_is_weighted_by_quality(spark):
    docs_df = table(
        spark, [(n, "word", "web") for n in range(9000)], SOURCE_DOCS_SCHEMA
    )
    quality = get(lit([1.0, 3.0, float("nan")]), (col("doc_id") % 3).cast("int"))
    plan_df = Mixture(volume=0.1).plan(
        docs_df, create_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA), quality
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan_df.where("copies = 1").collect()
    )
    assert sample_counts.total() == 900 and sample_counts[2] == 0
    # With exponential sampling keys, tripling the quality cubes the probability of exclusion.
    assert 1 - sample_counts[1] / 3000 == pytest.approx(
        (1 - sample_counts[0] / 3000) ** 3, abs=0.05
    )


def test_resampling_handles_edge_cases_and_preserves_columns(spark):
    rows = [(*row, "odd") for row in edge_case_rows()] + [
        (1, None, "silent"),
        (2, "a b", None),
    ]
    rows += [(n, generate_text(n, n), "web") for n in range(10, 60)]
    docs_df = table(spark, rows, SOURCE_DOCS_SCHEMA)
    mixture = Mixture(volume=1.5, max_epochs=2)
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    assert_rows(weights_df, [("odd", 3.0), ("silent", 1.0), ("web", 2.0), (None, 3.0)])

    plan_rows = mixture.plan(docs_df, weights_df, heuristic_quality_score()).collect()
    rows_by_source = defaultdict(list)
    assert Counter(row.doc_id for row in plan_rows) == Counter(row[0] for row in rows)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        deviation = (
            sum(row["size"] * row.copies for row in source_rows) - source_rows[0].target
        )
        assert abs(deviation) <= max(row["size"] for row in source_rows) / 2

    mixed_rows = to_sorted_tuples(
        mixture.apply(docs_df, weights_df, heuristic_quality_score())
    )
    assert set(mixed_rows) <= {(*row, *CONFLICTING_COLUMNS) for row in rows}
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
