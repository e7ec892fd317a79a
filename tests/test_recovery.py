"""Tests that job results are unchanged when shuffle output is lost, as on executor failure."""

import pytest

from ratehouse.plans import history, history_sql, loads, loads_sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (loads.scd2_replay_batches, loads_sql.SCD2_REPLAY_BATCHES),
        (history.scd2_backfill, history_sql.SCD2_BACKFILL),
        (history.tangled_id_groups, history_sql.TANGLED_ID_GROUPS),
    ],
    ids=["replay", "backfill", "components"],
)
def test_stage_recomputation_preserves_results(
    spark, awkward_dir, cut_groups, losing_shuffles, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
