"""Integrity checks, repairs and key migrations for warehouse tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ratehouse.functions.columns import all_matching_labels, all_not_null
from ratehouse.operators.components import connected_components
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.numbering import add_surrogate_keys
from ratehouse.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_max,
    last_non_null,
    lag_value,
)
from ratehouse.operators.scd1 import Scd1Spec
from ratehouse.operators.scd2 import Scd2Spec
from ratehouse.operators.selection import latest_per_key
from ratehouse.operators.validity import attach_versions
from ratehouse.sources.scratch import materialize


class Migration(NamedTuple):
    """A rebuilt table and the mapping from its old keys to the surviving keys."""

    table: DataFrame
    key_map: DataFrame


def audit_history(history: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return one row per SCD2 version and detected ``problem``, or no rows for a valid table."""
    key = col(spec.surrogate)
    is_current = col(spec.current)
    start = col(spec.valid_from)
    end = col(spec.valid_to)
    versions = OrderedGroups.of(history, spec.keys, [spec.surrogate]).add(
        next_key=lead_value(key),
        next_start=lead_value(start),
        last_current=group_max(when(is_current, key)),
    )
    next_start = col("next_start")
    violations = {
        "extra_current": is_current & (key < col("last_current")),
        "no_current": isnull("next_key") & isnull("last_current"),
        "missing_start": start.isNull(),
        "ends_before_start": end < start,
        "flag_mismatch": is_current == end.isNotNull(),
        "overlap": next_start.isNotNull() & (end.isNull() | (next_start < end)),
        "gap": next_start > end,
    }
    return versions.rows.select(
        key, explode(all_matching_labels(violations)).alias("problem"), *spec.keys
    )


def repair_history(history: DataFrame, spec: Scd2Spec) -> Migration:
    """Merge consecutive versions with equal tracked values and make validity ranges contiguous.

    Only the last version of a business key is marked current, and only if any of its versions was.
    ``merged_versions`` counts the input versions merged into each output version, including itself.
    """
    key = col(spec.surrogate)
    tracked = struct(*spec.tracked)
    survivor_col = f"kept_{spec.surrogate}"
    groups = (
        OrderedGroups.of(history, spec.keys, [spec.surrogate])
        .add(
            _before=lag_value(tracked),
            _next=lead_value(struct(spec.valid_from)),
            _had_current=group_max(spec.current),
        )
        .add(
            **{
                survivor_col: last_non_null(
                    when(~tracked.eqNullSafe(col("_before")), key)
                )
            }
        )
    )
    versions = materialize(groups.rows.drop("_before"), "versions")
    runs = versions.groupBy(*spec.keys, survivor_col).agg(
        min_by(struct(*spec.attributes, spec.valid_from), key).alias("_kept"),
        max_by("_next", key).alias("_next"),
        F.max("_had_current").alias("_had_current"),
        F.max(spec.valid_to).alias("_last_end"),
        count("*").alias("merged_versions"),
    )
    is_last = isnull("_next")
    had_current = col("_had_current")
    end = when(~is_last, col("_next")[spec.valid_from]).when(
        ~had_current, col("_last_end")
    )
    repaired = runs.select(
        col(survivor_col).alias(spec.surrogate),
        *spec.keys,
        "_kept.*",
        end.alias(spec.valid_to),
        (is_last & had_current).alias(spec.current),
        "merged_versions",
    )
    return Migration(
        repaired, versions.where(key != col(survivor_col)).select(key, survivor_col)
    )


def rekey(df: DataFrame, spec: Scd1Spec, new_keys: Sequence[str]) -> Migration:
    """Rekey an SCD1 table, keeping the last loaded row per new key. New keys must be non-null."""
    survivors = materialize(
        latest_per_key(
            df, new_keys, [spec.loaded_at, *spec.keys], merged_ids=count("*")
        ),
        "survivors",
    )
    survivor_keys = survivors.select(
        *new_keys, *(col(key).alias(f"kept_{key}") for key in spec.keys)
    )
    key_map = lookup_join(
        df.select(*spec.keys, *new_keys), survivor_keys, new_keys
    ).drop(*new_keys)
    return Migration(survivors, key_map)


def rekey_history(
    history: DataFrame, spec: Scd2Spec, new_keys: Sequence[str]
) -> DataFrame:
    """Rekey an SCD2 table, resolving versions that overlap or repeat under the new keys.

    For every date, the new table has the tracked values that ``attach_versions`` finds in the old
    one. New versions don't overlap, and each takes the attributes of the old version in effect at
    its start. The effective version can change only at a validity boundary, so only those dates are
    looked up.
    """
    attributes = [name for name in spec.attributes if name not in new_keys]
    boundaries = history.select(
        *new_keys, explode(array(spec.valid_from, spec.valid_to))
    )
    boundaries = (
        boundaries.toDF(*new_keys, "_day")
        .where(all_not_null(*new_keys, "_day"))
        .distinct()
    )
    effective_versions = attach_versions(
        boundaries, history, spec, new_keys, "_day", {name: name for name in attributes}
    )
    window = Window.partitionBy(*new_keys).orderBy("_day")
    state = when(isnotnull(spec.surrogate), struct(*spec.tracked))
    versions = (
        effective_versions.withColumn(
            "_turns", ~state.eqNullSafe(lag(state).over(window))
        )
        .where("_turns")
        .withColumn(spec.valid_to, lead("_day").over(window))
        .where(state.isNotNull())
        .select(
            *new_keys, *attributes, col("_day").alias(spec.valid_from), spec.valid_to
        )
        .withColumn(spec.current, isnull(spec.valid_to))
    )
    keyed_versions = add_surrogate_keys(
        versions, spec.surrogate, [spec.valid_from, *new_keys]
    )
    return keyed_versions.select(spec.surrogate, *versions.columns)


def group_linked_keys(
    history: DataFrame, key: str, identity_cols: Sequence[str]
) -> DataFrame:
    """Group keys that have ever shared the same ``identity_cols`` values, directly or transitively.

    Each key is returned with its group's minimum key (``group_id``), key count (``group_keys``) and
    identity count (``group_identities``). Keys are linked to each identity's minimum key to avoid
    generating pairwise edges.
    """
    key_identities = materialize(
        history.select(key, *identity_cols).distinct(), "key-uses"
    )
    min_keys = (
        key_identities.where(all_not_null(*identity_cols))
        .groupBy(*identity_cols)
        .agg(F.min(key).alias("anchor"))
    )
    roots = connected_components(
        lookup_join(key_identities, min_keys, identity_cols), key, "anchor"
    )

    identity_counts = min_keys.groupBy(col("anchor").alias(key)).agg(
        count("*").alias("identities")
    )
    members = (
        key_identities.select(key)
        .distinct()
        .join(identity_counts, key, "left")
        .join(roots.withColumnRenamed("node", key), key, "left")
        .withColumn("group_id", coalesce("root", key))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_keys"),
        zeroifnull(F.sum("identities")).alias("group_identities"),
    )
    return lookup_join(members.select(key, "group_id"), group_sizes, ["group_id"])
