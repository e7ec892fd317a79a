"""Tests that partition-dependent and file-writing operators recover from lost shuffle outputs."""

from ratehouse.llm import jobs, jobs_sql
from tests.helpers import assert_matches_sql, assert_rows, settings
from tests.llm.corpus import read_stored_rows
from tests.llm.test_token_files import expected_report

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_range_partitions_are_recomputed_deterministically(
    spark, small_dir, losing_shuffles
):
    with settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(
            jobs.exact_dedup(spark, small_dir), jobs_sql.EXACT_DEDUP, small_dir
        )


def test_task_retries_do_not_duplicate_tokens(spark, small_dir, losing_shuffles):
    with settings(spark, NO_COALESCE_CONF):
        report = jobs.export_tokens(spark, small_dir).toArrow()
    assert_rows(
        report,
        expected_report(read_stored_rows(small_dir, "documents", "doc_id", "text")),
    )


def test_task_retries_do_not_double_count_words(spark, small_dir, losing_shuffles):
    result_df = jobs.perplexity_scores(spark, small_dir).drop("score", "perplexity")
    assert_matches_sql(result_df, jobs_sql.UNIGRAM_BASELINE, small_dir)
