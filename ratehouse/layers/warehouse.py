"""Warehouse layer: SCD Type 1 and Type 2 tables loaded through a validated staging table."""

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when, zeroifnull
from pyspark.sql.types import StructType

from ratehouse.functions.columns import all_matching_labels
from ratehouse.functions.times import wall_clock
from ratehouse.operators.cleaning import conform_to_schema
from ratehouse.operators.constraints import ConstraintError, Constraints
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.scd1 import Scd1Spec
from ratehouse.operators.scd2 import Scd2Spec
from ratehouse.schemas import PRICES, SERIES_KEYS, STAGING, TEXT_LIMITS
from ratehouse.sources.jdbc import DatabaseTable
from ratehouse.sources.scratch import materialize, scratch_scope
from ratehouse.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

# Specs for the two rate tables: the latest quote per id, and its sell price history.
CURRENT_RATES = Scd1Spec(keys=("id",))
RATE_HISTORY = Scd2Spec(
    keys=("id",), attributes=(*SERIES_KEYS, *PRICES), tracked=("venta",)
)
STAGING_CONSTRAINTS = Constraints(key=("id",), text_limits=TEXT_LIMITS)

# Rejection reason for a late-arriving batch, whose load time precedes the latest applied load.
LATE_BATCH_REASON = "older_than_table"


class RejectedBatches:
    """Quarantine table that stores each rejected batch once, with its rejection ``reasons``."""

    def __init__(self, spark: SparkSession, path: str, staging_schema: str = STAGING):
        self._table = VersionedTable(spark, path)
        validation_schema = "reasons array<string>, digest string"
        self._schema = f"{staging_schema}, load_at timestamp_ntz, {validation_schema}"

    def read(self) -> DataFrame:
        """Return all rejected rows."""
        return self._table.create(self._schema).read()

    def others(self, validation_df: DataFrame) -> DataFrame:
        """Return the validation results for batches that are not already quarantined."""
        join_keys = ["load_at", "digest"]
        return validation_df.join(
            self.read().select(*join_keys).distinct(), join_keys, "left_anti"
        )

    def add(self, batches: DataFrame, validation_df: DataFrame) -> None:
        """Append batches to the quarantine table with their validation results."""
        reasons_df = validation_df.select("load_at", "reasons", "digest")
        self._table.create(self._schema).append(
            lookup_join(batches, reasons_df, ["load_at"])
        )
        _log.warning("rejected batches went to %s", self._table.path)


class Dimension:
    """A dimension table under ``root``, with its staging and quarantine tables.

    Missing tables are created automatically. The dimension starts from the Parquet dataset
    ``seed``, which is neither copied nor modified, or empty if there is no seed. Each commit
    records the timestamp and digest of its loads. An already applied batch is skipped, a different
    batch with the latest load time is merged, and any other older batch is rejected. Versions
    closed by an SCD Type 2 load are sealed, so later loads neither read nor rewrite them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scd_spec: Scd1Spec | Scd2Spec,
        *,
        staging_schema: str = STAGING,
        text_limits: Mapping[str, int] = TEXT_LIMITS,
        seed: str | None = None,
    ):
        self.rules = scd_spec
        self._spark = spark
        self._root = root
        self._constraints = Constraints(scd_spec.keys, text_limits)
        self._staging_schema = staging_schema
        self.staging = VersionedTable(spark, f"{root}/staging")
        self.rejected = RejectedBatches(spark, f"{root}/rejected", staging_schema)
        self.table = VersionedTable(spark, f"{root}/table")
        if seed:
            self.table.adopt(seed, seeded=True)
        else:
            schema = scd_spec.table_schema(StructType.fromDDL(staging_schema))
            self.table.create(
                schema, known={"last_key": 0} if isinstance(scd_spec, Scd2Spec) else {}
            )

    def read(self) -> DataFrame:
        """Return the full dimension table."""
        return self.table.read()

    def loads(self) -> list[datetime]:
        """Return the timestamps of all applied loads in ascending order."""
        load_times = {
            ts
            for metadata in self.table.past_notes()
            for ts in metadata.get("loads", ())
        }
        return sorted(map(datetime.fromisoformat, load_times))

    def load(self, batch: DataFrame, load_at: datetime) -> None:
        """Stage and merge a batch. Raise ``ConstraintError`` if it is invalid or late."""
        staged_df = self.staging.replace(
            conform_to_schema(batch, self._staging_schema)
        ).read()
        self.merge(staged_df, self._constraints.verdicts(staged_df).first(), load_at)

    def merge(self, staged_df: DataFrame, validation: Row, load_at: datetime) -> None:
        """Run the merge step of ``load``, given a staged batch and its validation result."""
        if self._contains(load_at, validation.digest):
            _log.info("%s already contains this load of %s", self.table.path, load_at)
        elif reasons := validation.reasons + [LATE_BATCH_REASON] * (
            load_at < self._newest_load()
        ):
            raise ConstraintError(reasons)
        else:
            with scratch_scope(self._spark):
                merged_df = self.rules.merge(
                    self.table.read_open(), staged_df, load_at, **self._known
                )
                self._commit(merged_df, {load_at: validation.digest})

    def catch_up(self, batches: DataFrame, batches_per_commit: int = 64) -> None:
        """Apply unprocessed batches, identified by ``load_at``, in chronological order.

        Invalid and late batches go to the ``rejected`` table. Valid batches are merged in groups,
        one commit per group, which is equivalent to merging them one at a time but much cheaper.
        """
        batches = conform_to_schema(
            batches, f"{self._staging_schema}, load_at timestamp_ntz"
        )
        late_reasons = all_matching_labels(
            {LATE_BATCH_REASON: col("load_at") < wall_clock(self._newest_load())}
        )
        validation_df = self._constraints.verdicts(batches, ["load_at"])
        validation_df = self.rejected.others(
            validation_df.withColumn("reasons", concat("reasons", late_reasons))
        )
        with scratch_scope(self._spark):
            validation_df = materialize(validation_df, "verdicts")
            sorted_results = validation_df.orderBy("load_at").toLocalIterator()
            pending = (
                row
                for row in sorted_results
                if not self._contains(row.load_at, row.digest)
            )
            for group in batched(pending, batches_per_commit):
                if invalid_loads := [row.load_at for row in group if row.reasons]:
                    self.rejected.add(
                        _filter_by_loads(batches, invalid_loads), validation_df
                    )
                if valid_loads := {
                    row.load_at: row.digest for row in group if not row.reasons
                }:
                    target_df, source_df = self.table.read_open(), _filter_by_loads(
                        batches, valid_loads
                    )
                    self._commit(
                        self.rules.replay(target_df, source_df, **self._known),
                        valid_loads,
                    )

    @property
    def _known(self) -> dict:
        """Table statistics from the last commit, which let the next merge avoid a scan."""
        return self.table.notes.get("known", {})

    def _newest_load(self) -> datetime:
        return max(_parse_load_digests(self.table.notes), default=datetime.min)

    def _contains(self, load_at: datetime, digest: str) -> bool:
        if load_at > self._newest_load():
            return False
        commit_metadata = self.table.last_notes_where(
            lambda metadata: min(_parse_load_digests(metadata), default=load_at)
            <= load_at
        )
        return _parse_load_digests(commit_metadata).get(load_at) == digest

    def _commit(self, df: DataFrame, digests: Mapping[datetime, str]) -> None:
        loads = {load_at.isoformat(): digest for load_at, digest in digests.items()}
        if isinstance(self.rules, Scd1Spec):
            self.table.replace(df, loads=loads)
            return
        should_seal = ~col(self.rules.current)
        # Loads keep each key's history consistent, so only a seed can contain closed versions that
        # later merges still need (anchors). These are computed once and persisted.
        if self.table.notes.get("seeded"):
            anchors = VersionedTable(self._spark, f"{self._root}/anchors")
            if not anchors.version:
                anchors.replace(self.rules.anchors(self.table.read_open()))
            is_anchor = col(self.rules.surrogate).isin(anchors.read())
            should_seal = when(is_anchor, False).otherwise(should_seal)
        write_metrics = Observation()
        df = df.observe(
            write_metrics, zeroifnull(F.max(self.rules.surrogate)).alias("last_key")
        )
        self.table.revise(
            df, seal=should_seal, loads=loads, known=lambda: write_metrics.get
        )


def stage_latest_batch(
    staging: VersionedTable, rejected: RejectedBatches, batches: DataFrame
) -> None:
    """Overwrite staging with the latest valid batch, if any, and quarantine invalid batches."""
    batches = conform_to_schema(batches, f"{STAGING}, load_at timestamp_ntz")
    with scratch_scope(staging.spark):
        validation_df = materialize(
            STAGING_CONSTRAINTS.verdicts(batches, ["load_at"]), "verdicts"
        )
        invalid_df = rejected.others(validation_df.where("NOT accepted"))
        if not invalid_df.isEmpty():
            rejected.add(batches, invalid_df)
        if (
            latest_load_at := validation_df.where("accepted")
            .agg(F.max("load_at"))
            .first()[0]
        ):
            staging.replace(
                conform_to_schema(
                    _filter_by_loads(batches, [latest_load_at]), staging.read().schema
                )
            )


def stage_in_database(
    table: DatabaseTable,
    batches: DataFrame,
    on_staged: Callable[[datetime], None] | None = None,
) -> dict[datetime, list[str]]:
    """Reload a database table from each valid batch in chronological order.

    ``on_staged`` is called with a batch's ``load_at`` while the table holds that batch, so it can
    trigger an in-database merge. Returns the rejection reasons for invalid batches by load time.
    """
    rejection_reasons = {}
    validation_df = table.constraints.verdicts(batches, ["load_at"])
    for result in validation_df.orderBy("load_at").toLocalIterator():
        if not result.accepted:
            _log.warning(
                "the batch of %s was rejected: %s", result.load_at, result.reasons
            )
            rejection_reasons[result.load_at] = result.reasons
            continue
        table.reload(_filter_by_loads(batches, [result.load_at]), validate=False)
        if on_staged:
            on_staged(result.load_at)
    return rejection_reasons


def _parse_load_digests(metadata: dict) -> dict[datetime, str]:
    return {
        datetime.fromisoformat(ts): digest
        for ts, digest in metadata.get("loads", {}).items()
    }


def _filter_by_loads(batches: DataFrame, load_times: Iterable[datetime]) -> DataFrame:
    return batches.where(col("load_at").isin(*map(wall_clock, load_times)))
