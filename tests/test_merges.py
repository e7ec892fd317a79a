"""Test SCD1 and SCD2 merges with examples and property-based checks against a reference model."""

import math
from datetime import date, datetime, timedelta

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ratehouse.operators import integrity
from ratehouse.operators.scd1 import Scd1Spec
from ratehouse.operators.scd2 import Scd2Spec
from ratehouse.sources.scratch import materialize
from tests.helpers import assert_rows, create_df, to_sorted_tuples

STAGING_SCHEMA = "id bigint, compra double, venta double, fecha date"
HISTORY_SCHEMA = """
    id_scd2 bigint, id bigint, compra double, venta double,
    fecha_inicio date, fecha_fin date, es_actual boolean
"""
SELL_PRICE_SPEC = Scd2Spec(("id",), ("compra", "venta"), tracked=("venta",))
BOTH_PRICES_SPEC = Scd2Spec(("id",), ("compra", "venta"), tracked=("compra", "venta"))
QUOTE_DATE = date(2023, 12, 31)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def run_scd2_merge(spark, history: list[tuple], staging_rows: list[tuple]):
    dfs = create_df(spark, history, HISTORY_SCHEMA), create_df(
        spark, staging_rows, STAGING_SCHEMA
    )
    return SELL_PRICE_SPEC.merge(*dfs, datetime(2024, 1, 9, 12))


def test_scd1_upserts_whole_rows_and_refreshes_timestamp_on_unchanged_matches(spark):
    previous_load_at = datetime(2024, 1, 1)
    load_at = datetime(2024, 1, 2)
    target_df = create_df(
        spark,
        [(key, 1.0, 2.0, QUOTE_DATE, previous_load_at) for key in (1, 2, 3)],
        f"{STAGING_SCHEMA}, at timestamp_ntz",
    )
    staging_rows = [
        (1, 1.0, 2.0, QUOTE_DATE),
        (2, None, 3.0, None),
        (4, 5.0, 6.0, QUOTE_DATE),
    ]
    result = Scd1Spec(("id",), "at").merge(
        target_df, create_df(spark, staging_rows, STAGING_SCHEMA), load_at
    )
    assert_rows(
        result,
        [(*row, load_at) for row in staging_rows]
        + [(3, 1.0, 2.0, QUOTE_DATE, previous_load_at)],
    )


def test_scd2_adds_version_per_price_change_and_keeps_one_current(spark):
    history = []
    for load_day, price in enumerate(
        [100.0, 100.0, 110.0, 110.0, 120.0, 100.0], start=1
    ):
        staging_df = create_df(spark, [(1, 0.0, price, QUOTE_DATE)], STAGING_SCHEMA)
        history_df = create_df(spark, history, HISTORY_SCHEMA)
        history = to_sorted_tuples(
            SELL_PRICE_SPEC.merge(history_df, staging_df, datetime(2024, 1, load_day))
        )
    assert history == [
        (1, 1, 0.0, 100.0, QUOTE_DATE, day(3), False),
        (2, 1, 0.0, 110.0, day(3), day(5), False),
        (3, 1, 0.0, 120.0, day(5), day(6), False),
        (4, 1, 0.0, 100.0, day(6), None, True),
    ]


def test_scd2_ignores_untracked_changes_nulls_and_matching_nans(spark):
    stored_prices = [100.0, 100.0, None, math.nan, 100.0]
    staged_prices = [100.0, None, 100.0, math.nan]
    history = [
        (key, key, 1.0, price, QUOTE_DATE, None, True)
        for key, price in enumerate(stored_prices)
    ]
    staging_rows = [
        (key, 2.0, price, day(8)) for key, price in enumerate(staged_prices)
    ]
    assert_rows(run_scd2_merge(spark, history, staging_rows), history)


def test_inconsistent_history_gets_new_version_only_if_none_remains_current(spark):
    history = [
        (1, 1, 0.0, 100.0, day(1), day(2), False),
        (2, 1, 0.0, 110.0, day(2), day(3), False),
        (3, 2, 0.0, 100.0, day(1), None, True),
        (4, 2, 0.0, 120.0, day(1), None, True),
    ]
    result = run_scd2_merge(
        spark, history, [(1, 0.0, 120.0, QUOTE_DATE), (2, 0.0, 120.0, QUOTE_DATE)]
    )
    closed_version = (3, 2, 0.0, 100.0, day(1), day(9), False)
    new_version = (5, 1, 0.0, 120.0, day(9), None, True)
    assert_rows(result, [*history[:2], closed_version, history[3], new_version])


def test_tracked_columns_must_be_stored():
    with pytest.raises(ValueError, match="tracked"):
        Scd2Spec(("id",), ("venta",), tracked=("hora",))


def reference_scd2_merge(
    history: list[tuple], loads: dict[datetime, dict]
) -> list[tuple]:
    """Apply SCD2 merges row by row in pure Python, tracking both prices."""

    def has_changed(stored, staged):
        return any(
            None not in (a, b) and str(a) != str(b) for a, b in zip(stored, staged)
        )

    table = [list(version) for version in history]
    for load_at, batch in sorted(loads.items()):
        for key, prices in sorted(batch.items()):
            versions = [version for version in table if version[1] == key]
            for version in versions:
                if version[6] and has_changed(version[2:4], prices):
                    version[5:] = load_at.date(), False
            if not any(version[6] for version in versions):
                start = load_at.date() if versions else QUOTE_DATE
                table.append([len(table) + 1, key, *prices, start, None, True])
    return [tuple(version) for version in table]


keys = st.integers(0, 11)
price_pairs = st.tuples(*[st.sampled_from([1.0, 2.0, None, math.nan])] * 2)


@settings(max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    stored=st.lists(
        st.tuples(keys, price_pairs, st.booleans()), min_size=12, max_size=20
    ),
    batches=st.lists(
        st.dictionaries(keys, price_pairs, min_size=6), min_size=3, max_size=6
    ),
)
def test_backlog_replay_matches_sequential_merges(spark, stored, batches):
    history = [
        (surrogate_key, key, *pair, QUOTE_DATE, None, is_current)
        for surrogate_key, (key, pair, is_current) in enumerate(stored, start=1)
    ]
    loads = {
        datetime(2024, 1, 1) + timedelta(hours=9 * n): rows
        for n, rows in enumerate(batches)
    }
    backlog_df = create_df(
        spark,
        [
            (key, *pair, QUOTE_DATE, load_at)
            for load_at, batch in loads.items()
            for key, pair in batch.items()
        ],
        f"{STAGING_SCHEMA}, load_at timestamp_ntz",
    )
    replayed_df = BOTH_PRICES_SPEC.replay(
        create_df(spark, history, HISTORY_SCHEMA), backlog_df
    )
    assert_rows(replayed_df, reference_scd2_merge(history, loads))


@pytest.fixture(scope="module")
def unsound(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/rates_scd2.parquet").drop(
        "casa", "moneda"
    )


def test_scd2_merge_is_idempotent(spark, unsound, awkward_dir):
    staging_df = spark.read.parquet(f"{awkward_dir}/staging_rates.parquet")
    merged_df = materialize(
        BOTH_PRICES_SPEC.merge(unsound, staging_df, datetime(2024, 3, 1)), "once"
    )
    assert merged_df.count() > unsound.count()
    assert BOTH_PRICES_SPEC.change_set(
        merged_df, staging_df, datetime(2024, 3, 2)
    ).isEmpty()


def test_repair_remaps_every_dropped_version_and_is_idempotent(unsound):
    repair = integrity.repair_history(unsound, SELL_PRICE_SPEC)
    repaired_df = materialize(repair.table.drop("merged_versions"), "repaired")
    retained_keys = {row[0] for row in to_sorted_tuples(repaired_df)}
    key_map = dict(to_sorted_tuples(repair.key_map))
    assert sorted([*retained_keys, *key_map]) == [
        row[0] for row in to_sorted_tuples(unsound)
    ]
    assert key_map and set(key_map.values()) <= retained_keys

    rerun_df = integrity.repair_history(repaired_df, SELL_PRICE_SPEC).table.drop(
        "merged_versions"
    )
    assert_rows(rerun_df, to_sorted_tuples(repaired_df))
    problems = {
        row.problem
        for row in integrity.audit_history(repaired_df, SELL_PRICE_SPEC).collect()
    }
    assert not problems & {"extra_current", "overlap", "gap"}


def test_rekey_maps_old_ids_to_most_recently_loaded_id(spark):
    df = create_df(
        spark,
        [(1, "blue", 2), (2, "blue", 2), (3, "blue", 1), (4, "sur", 1)],
        "id int, casa string, at int",
    )
    migration = integrity.rekey(df, Scd1Spec(("id",), "at"), ["casa"])
    assert_rows(migration.key_map, [(1, 2), (2, 2), (3, 2), (4, 4)])
