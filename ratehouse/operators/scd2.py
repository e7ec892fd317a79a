"""Slowly changing dimension (SCD) Type 2 operations, with one row per version of a key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from ratehouse.functions.columns import any_of, first_matching_label
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.numbering import (
    max_key_subquery,
    add_sequence_id,
    add_surrogate_keys,
)
from ratehouse.sources.scratch import materialize


@dataclass(frozen=True)
class Scd2Spec:
    """Column names and merge logic for an SCD2 table.

    A load closes, at the load date, every current version whose ``tracked`` values differ from the
    staged ones. A null on either side does not count as a change, and NaN equals NaN. Each staged
    key left without a current version gets exactly one, starting at the row's ``source_date`` if
    the key is new and at the load date otherwise. Loads are therefore idempotent. End dates are
    exclusive, and two changes on the same day produce a zero-length version.

    Staged keys must be non-null and unique within a load; see ``Constraints``. The target table may
    be inconsistent, with multiple current versions of a key or none.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    source_date: str = "fecha"
    surrogate: str = "id_scd2"
    valid_from: str = "fecha_inicio"
    valid_to: str = "fecha_fin"
    current: str = "es_actual"

    def __post_init__(self):
        if not self.tracked or not set(self.tracked) <= set(self.attributes):
            raise ValueError("tracked must name one or more of the attributes")

    @property
    def columns(self) -> list[str]:
        """The table's column names in schema order."""
        validity_cols = [self.valid_from, self.valid_to, self.current]
        return [self.surrogate, *self.keys, *self.attributes, *validity_cols]

    def table_schema(self, staging_schema: StructType) -> StructType:
        """Derive the target table schema from the staging schema."""
        return StructType(
            [
                StructField(self.surrogate, LongType()),
                *(staging_schema[name] for name in (*self.keys, *self.attributes)),
                StructField(self.valid_from, DateType()),
                StructField(self.valid_to, DateType()),
                StructField(self.current, BooleanType()),
            ]
        )

    def merge(
        self,
        history: DataFrame,
        staging: DataFrame,
        load_at: datetime,
        last_key: int | None = None,
    ) -> DataFrame:
        """Merge one load into the history, using a single comparison to close and insert versions.

        If the maximum surrogate key is known, pass it as ``last_key`` to avoid computing it.
        """
        compared = self._ends(history, staging, load_at)
        if history.inputFiles():
            compared = materialize(compared, "compared")
        inserts = self._opened(history, staging, compared, load_at)
        keyed_inserts = self._keyed(inserts, self.keys, history, last_key)
        return self._close(history, compared, col("_ends")).unionByName(keyed_inserts)

    def close_changed(
        self, history: DataFrame, staging: DataFrame, load_at: datetime
    ) -> DataFrame:
        """Return the history with changed versions closed. Already closed rows bypass the join."""
        return self._close(history, self._ends(history, staging, load_at), col("_ends"))

    def openings(
        self, history: DataFrame, staging: DataFrame, load_at: datetime
    ) -> DataFrame:
        """Return the versions to insert, without surrogate keys. ``is_first`` flags new keys."""
        return self._opened(
            history, staging, self._ends(history, staging, load_at), load_at
        )

    def change_set(
        self, history: DataFrame, staging: DataFrame, load_at: datetime
    ) -> DataFrame:
        """Return only a load's changes, with a ``change_type`` of close, new or successor."""
        value_cols = [*self.keys, *self.attributes, self.valid_from]
        updates = (
            self._against(history.where(self.current), staging, "inner")
            .where("_differs")
            .select(
                lit("close").alias("change_type"),
                col(self.surrogate).alias(f"closed_{self.surrogate}"),
                *value_cols,
                lit(load_at.date()).alias(self.valid_to),
            )
        )
        inserts = self.openings(history, staging, load_at).select(
            when(col("is_first"), "new").otherwise("successor").alias("change_type"),
            *value_cols,
        )
        return updates.unionByName(inserts, allowMissingColumns=True)

    def replay(
        self, history: DataFrame, loads: DataFrame, last_key: int | None = None
    ) -> DataFrame:
        """Merge multiple loads, identified by ``load_at``, in a single pass over the history.

        Equivalent to merging them in chronological order. Each key's staged rows are collected into
        an array with at most one element per load, so pass a bounded number of loads at a time.
        """
        row = struct(
            "load_at", to_date(self.source_date).alias("_date"), *self.attributes
        )
        staged = loads.groupBy(*self.keys).agg(
            sort_array(collect_list(row)).alias("_offers")
        )
        staged = materialize(staged, "offers")

        changes = F.filter("_offers", lambda x: self._differ(x, struct(*self.tracked)))
        compared = lookup_join(
            history.where(self.current), staged, self.keys, "left"
        ).withColumn("_ends", get(changes, 0)["load_at"])
        inserts = self._chain(self._vacant(staged, history, compared))
        return self._close(history, compared, to_date("_ends")).unionByName(
            self._keyed(inserts, ["load_at", *self.keys], history, last_key)
        )

    def classify(self, history: DataFrame, staging: DataFrame) -> DataFrame:
        """Classify each key's load outcome as new, reopened, changed, unchanged or target_only.

        Versions are aggregated to one row per key before the join: some current version differs
        from a staged value if and only if the minimum or maximum current value does.
        """
        is_current = col(self.current)
        agg_exprs = [count_if(is_current).alias("_currents")]
        change_conditions = []
        for name in self.tracked:
            current_value = when(is_current, col(name))
            staged = col(f"staged_{name}")
            agg_exprs += [
                max_by(name, when(is_current, col(self.surrogate))).alias(
                    f"current_{name}"
                ),
                F.min(current_value).alias(f"_low_{name}"),
                F.max(current_value).alias(f"_high_{name}"),
            ]
            change_conditions += [
                staged != col(f"_low_{name}"),
                staged != col(f"_high_{name}"),
            ]
        source = staging.select(
            *self.keys,
            *(col(name).alias(f"staged_{name}") for name in self.tracked),
            lit(True).alias("_staged"),
        )
        outcome = first_matching_label(
            {
                "target_only": isnull("_staged"),
                "new": isnull("_currents"),
                "reopened": col("_currents") == 0,
                "changed": any_of(change_conditions),
                "unchanged": lit(True),
            }
        )
        target_summary = history.groupBy(*self.keys).agg(*agg_exprs)
        return source.join(target_summary, list(self.keys), "full").select(
            *self.keys,
            outcome.alias("outcome"),
            *(
                f"{side}_{name}"
                for name in self.tracked
                for side in ("staged", "current")
            ),
            zeroifnull("_currents").alias("current_versions"),
        )

    def differing_closed_versions(
        self, history: DataFrame, staging: DataFrame
    ) -> DataFrame:
        """Return closed versions that differ from their key's staged row, added as ``staged``."""
        compared = self._against(history.where(~col(self.current)), staging, "inner")
        return compared.where("_differs").drop("_differs")

    def anchors(self, history: DataFrame) -> DataFrame:
        """Return the surrogate keys of versions that later loads need even when they are closed.

        A load needs each key's latest version to know that the key exists and which surrogate keys
        are in use. If that is the key's only current version, it is never closed without a
        successor, so only the latest versions of the remaining, inconsistent keys are returned.
        """
        key = col(self.surrogate)
        valid = F.max(key).eqNullSafe(F.min(when(col(self.current), key)))
        latest = history.groupBy(*self.keys).agg(
            F.max(key).alias(self.surrogate), valid.alias("_ok")
        )
        return latest.where("NOT _ok").select(self.surrogate)

    def number_versions(self, history: DataFrame) -> DataFrame:
        """Add ``version_no``, numbering each key's versions from 1."""
        return add_sequence_id(history, "version_no", [self.surrogate], per=self.keys)

    def _differ(self, left: Column, right: Column) -> Column:
        return any_of(left[name] != right[name] for name in self.tracked).eqNullSafe(
            True
        )

    def _against(self, versions: DataFrame, staging: DataFrame, how: str) -> DataFrame:
        """Join versions to staging, adding the ``staged`` attributes and a ``_differs`` flag."""
        staged = staging.select(*self.keys, struct(*self.attributes).alias("staged"))
        has_changed = self._differ(col("staged"), struct(*self.tracked))
        return lookup_join(versions, staged, self.keys, how).withColumn(
            "_differs", has_changed
        )

    def _ends(
        self, history: DataFrame, staging: DataFrame, load_at: datetime
    ) -> DataFrame:
        """Return current versions, with ``_ends`` set to the load date on those to be closed."""
        compared = self._against(history.where(self.current), staging, "left")
        return compared.select(
            *self.columns, when(col("_differs"), load_at.date()).alias("_ends")
        )

    def _opened(
        self,
        history: DataFrame,
        staging: DataFrame,
        compared: DataFrame,
        load_at: datetime,
    ) -> DataFrame:
        start = when(col("is_first"), to_date(self.source_date)).otherwise(
            load_at.date()
        )
        return self._vacant(staging, history, compared).select(
            *self.keys,
            *self.attributes,
            start.alias(self.valid_from),
            lit(None).cast("date").alias(self.valid_to),
            lit(True).alias(self.current),
            "is_first",
        )

    def _close(
        self, history: DataFrame, current_versions: DataFrame, end: Column
    ) -> DataFrame:
        """Return the history with current versions closed wherever ``end`` is not null."""
        updated = current_versions.withColumns(
            {self.valid_to: coalesce(end, self.valid_to), self.current: end.isNull()}
        )
        closed = history.where(~col(self.current))
        return closed.select(*self.columns).union(updated.select(*self.columns))

    def _vacant(
        self, staging: DataFrame, history: DataFrame, compared: DataFrame
    ) -> DataFrame:
        """Return staged rows whose key has no current version left, and when the last one closes.

        ``compared`` holds current versions with their closing time in ``_ends``, or null if they
        remain open.
        """
        current_versions = compared.select(
            *self.keys, "_ends", isnull("_ends").alias("_stays")
        )
        closed = history.where(~col(self.current)).selectExpr(
            *self.keys, "false AS _stays"
        )
        key_status = (
            current_versions.unionByName(closed, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                bool_or("_stays").alias("_stays"), F.max("_ends").alias("_vacant_from")
            )
        )
        return (
            staging.join(key_status, list(self.keys), "left")
            .where("_stays IS NOT TRUE")
            .withColumn("is_first", isnull("_stays"))
        )

    def _chain(self, candidates: DataFrame) -> DataFrame:
        """Build consecutive versions from a key's staged rows, each ending as the next starts."""

        def append_if_changed(acc: Column, row: Column) -> Column:
            is_before_close = (row["load_at"] < col("_vacant_from")).eqNullSafe(True)
            previous = try_element_at(acc, lit(-1))
            is_new_version = ~is_before_close & (
                previous.isNull() | self._differ(row, previous)
            )
            return when(is_new_version, array_append(acc, row)).otherwise(acc)

        empty = F.slice("_offers", 1, 0)
        versions = candidates.withColumn(
            "_chain", aggregate("_offers", empty, append_if_changed)
        )
        start = expr("if(is_first AND _index = 0, _link._date, date(_link.load_at))")
        end = expr("date(get(_chain, _index + 1).load_at)")
        return versions.select(
            "*", posexplode("_chain").alias("_index", "_link")
        ).select(
            *self.keys,
            "_link.*",
            start.alias(self.valid_from),
            end.alias(self.valid_to),
            end.isNull().alias(self.current),
        )

    def _keyed(
        self,
        inserts: DataFrame,
        order: Sequence[str],
        history: DataFrame,
        last_key: int | None,
    ) -> DataFrame:
        max_key = (
            max_key_subquery(history, self.surrogate) if last_key is None else last_key
        )
        return add_surrogate_keys(inserts, self.surrogate, order, max_key).select(
            *self.columns
        )
