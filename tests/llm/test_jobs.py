"""Tests for the corpus jobs and pipeline, run against complete dataset directories."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ratehouse.llm import jobs, jobs_sql
from ratehouse.sources.lake import read_table
from ratehouse.sources.scratch import materialize
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, generate_text
from tests.llm.test_token_files import expected_report

JOBS_WITH_SQL = [
    jobs.benchmark_leaks,
    jobs.line_dedup,
    jobs.exact_dedup,
    jobs.chat_format,
]


def name_of(job) -> str:
    return job.__name__


@pytest.fixture(scope="module")
def no_rows_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "labels", "benchmark", "conversations"):
        empty_table = pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0)
        pq.write_table(empty_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=name_of)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), getattr(jobs_sql, job.__name__.upper()), sample_dir
    )


def test_mix_sources_meets_reference_sql_targets(spark, sample_dir):
    mix_df = jobs.mix_sources(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        mix_df
    ) and "Arrow" not in get_physical_plan(mix_df)
    mix_df = materialize(mix_df, "mix")
    assert_matches_sql(
        mix_df.select(*mix_df.columns[:4]), jobs_sql.MIX_TARGETS, sample_dir
    )
    totals_df = mix_df.groupBy("source", "target").agg(
        {"taken": "sum", "size": "max", "copies": "max"}
    )
    for row in totals_df.collect():
        assert abs(row["sum(taken)"] - row.target) <= row["max(size)"] / 2
        assert row["max(copies)"] <= 2


@pytest.mark.parametrize(
    "job",
    [*JOBS_WITH_SQL, jobs.substring_dedup, jobs.perplexity_scores, corpus_pipeline.run],
    ids=name_of,
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, job):
    assert job(spark, no_rows_dir).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean = [(n, generate_text(n, 80 + n)) for n in range(60)]
    # Synthetic low-quality, near-duplicate and benchmark-contaminated documents.
    low_quality = [
        (100 + n, generate_text(n, 80 + n).upper().replace(" ", "!! "))
        for n in range(30)
    ]
    near_duplicates = [(200 + n, f"{text} ra") for n, text in clean[:10]]
    contaminated = [
        (300 + n, f"{generate_text(-n - 1, 90)} {benchmark_text}") for n in range(5)
    ]
    ids, texts = zip(
        *clean, *low_quality, *near_duplicates, *contaminated, *edge_case_rows()
    )
    sources = [("a", "b", "b", "b", None)[(doc_id or 0) % 5] for doc_id in ids]
    extra_columns = {name: [name] * len(ids) for name in CONFLICTING_COLUMNS}
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": sources, **extra_columns},
        "labels": {"doc_id": ids[:90], "quality": [1] * 60 + [0] * 30},
        "benchmark": {"item_id": [0], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    docs_df, id_counts = read_table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == list(tables["documents"])
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.where("doc_id BETWEEN 0 AND 999").collect()
        )
    assert id_counts["quality"] == Counter(
        dict(clean + near_duplicates + contaminated).keys()
    )
    assert id_counts["near_dedup"] == Counter(dict(clean + contaminated).keys())
    assert id_counts["decontamination"] == Counter(dict(clean).keys())
    assert (
        id_counts["mixing"].keys() <= dict(clean).keys()
        and max(id_counts["mixing"].values()) == 2
    )

    exported_df = corpus_pipeline.export_tokens(spark, docs_df, str(tmp_path))
    assert exported_df.count() == docs_df.count()
    mixed_rows = to_sorted_tuples(
        docs_df.where("doc_id < 999").select("doc_id", "text")
    )
    assert_rows(exported_df.where("doc_id < 999"), expected_report(mixed_rows))
