"""End-to-end ETL: load responses through bronze and silver into one warehouse table per feed."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from ratehouse.layers import silver
from ratehouse.layers.bronze import Bronze, batch_name
from ratehouse.layers.feeds import overwrite_all_feeds, fill_null_feed
from ratehouse.layers.quarantine import TEXT_LENGTH_RULES, INVALID_TIME_RULES, missing
from ratehouse.layers.warehouse import Dimension
from ratehouse.operators.cleaning import conform_to_schema
from ratehouse.operators.constraints import ConstraintError, Constraints
from ratehouse.operators.scd1 import Scd1Spec
from ratehouse.operators.scd2 import Scd2Spec
from ratehouse.operators.selection import latest_per_key
from ratehouse.schemas import (
    LISTING_FEED,
    PRICES,
    RATE,
    SERIES_KEYS,
    STAGING,
    TEXT_LIMITS,
    UPDATED_AT,
)
from ratehouse.session import run_concurrently
from ratehouse.sources.files import CommitLog
from ratehouse.sources.http import Transport, fetch, http_get
from ratehouse.sources.jdbc import Database, DatabaseTable
from ratehouse.sources.lake import empty_frame, publish
from ratehouse.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_ARRIVAL_ORDER = ("response_id", "pos")


@dataclass(frozen=True)
class FeedConfig:
    """Load configuration for one feed.

    Changes to the ``tracked`` columns are kept in an SCD Type 2 table; a feed with no tracked
    columns uses SCD Type 1. ``tail_rows`` is the number of quotes that a positional run stages.
    """

    tracked: tuple[str, ...] = ("venta",)
    tail_rows: int = 1


# The listing feed has seven rates and keeps no history. Other feeds default to ``FeedConfig()``.
FEEDS = {LISTING_FEED: FeedConfig(tracked=(), tail_rows=7)}


def get_tail_sizes(feeds: Mapping[str, FeedConfig]) -> dict[str, int]:
    """Return the number of trailing quotes that silver retains for each configured feed."""
    return {name: config.tail_rows for name, config in feeds.items()}


def _format_load_id(load_at: datetime) -> str:
    return f"{load_at:%Y%m%dT%H%M%S%f}"


class Etl(ABC):
    """Base pipeline for the data lake and warehouse under one storage ``root``.

    Every step is idempotent, so an interrupted run can be retried with the same responses and
    load time. A run that already completed with these responses is skipped. Otherwise runs must
    be in chronological order, and one older than the latest raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: Mapping[str, FeedConfig],
        keys: Sequence[str],
        staging_schema: str,
        bronze: Bronze,
    ):
        self._spark = spark
        self._root = root
        self._feeds = feeds
        self._keys = tuple(keys)
        self._staging_schema = staging_schema
        self._journal = CommitLog(spark, f"{root}/_runs")
        self.bronze = bronze
        if self._state["keys"] != list(keys):
            raise ValueError(f"{root} is keyed by {', '.join(self._state['keys'])}")

    def poll(
        self,
        requests: DataFrame,
        run_at: datetime,
        transport: Transport = http_get,
        **options,
    ) -> dict[str, list[str]]:
        """Send a run's requests, store the raw responses, and load them with ``run``.

        A retried run reuses the stored responses. ``options`` are passed to ``fetch``.
        """
        raw_table = VersionedTable(
            self._spark, f"{self._root}/raw/{_format_load_id(run_at)}"
        )
        if not raw_table.version:
            raw_table.replace(fetch(requests, transport, **options))
        return self.run(raw_table.read(), run_at)

    def run(self, responses: DataFrame, load_at: datetime) -> dict[str, list[str]]:
        """Load one run's responses. Return the feeds whose merge was cancelled, with reasons."""
        run_id = _format_load_id(load_at)
        batch_id = batch_name(responses)
        last_entry = (
            self._journal.last_where(lambda entry: entry["run"] <= run_id) or {}
        )
        if (last_entry.get("run"), last_entry.get("batch")) == (run_id, batch_id):
            _log.info("the run of %s has already finished", load_at)
            return last_entry["cancelled"]
        if run_id < self._state["run"]:
            if responses.isEmpty():
                return {}
            raise ValueError(
                f"{self._root} has moved past {load_at}; load these responses later"
            )

        # From here on silver may contain this run's quotes, so block earlier runs from merging it.
        self._journal.write(self._state | dict(run=run_id, batch=None, cancelled={}))
        with self.bronze.landing(responses, f"{run_id}-{batch_id}") as ingested_df:
            silver_df = self._refresh_silver(ingested_df)
        violations_by_feed = self._merge(silver_df, load_at)
        cancelled = {
            feed: reasons for feed, reasons in violations_by_feed.items() if reasons
        }
        feeds = sorted({*self._state["feeds"], *violations_by_feed})
        self._journal.write(
            self._state
            | dict(feeds=feeds, run=run_id, batch=batch_id, cancelled=cancelled)
        )
        return cancelled

    def quarantined(self, load_at: datetime) -> DataFrame:
        """Return the responses and records quarantined by one run."""
        return self.bronze.read_quarantine().where(
            col("load_id").startswith(_format_load_id(load_at))
        )

    def dimension(self, feed: str) -> Dimension:
        """Return the warehouse dimension table for a feed."""
        tracked = self._feeds.get(feed, FeedConfig()).tracked
        attributes = tuple(
            name for name in (*SERIES_KEYS, *PRICES) if name not in self._keys
        )
        spec = (
            Scd2Spec(self._keys, attributes, tracked)
            if tracked
            else Scd1Spec(self._keys)
        )
        path = f"{self._root}/warehouse/rates_{quote(feed, safe='')}"
        return Dimension(self._spark, path, spec, staging_schema=self._staging_schema)

    def read_warehouse(self) -> DataFrame:
        """Union all feed tables into a common schema.

        ``fecha`` is a version's start date. SCD Type 1 rows are version 1, with a null end date
        and current flag.
        """
        version_ddl = "version_no bigint, fecha_fin date, es_actual boolean"
        combined_df = empty_frame(
            self._spark, f"feed string, {self._staging_schema}, {version_ddl}"
        )
        for feed in self._state["feeds"]:
            dimension = self.dimension(feed)
            spec = dimension.rules
            df = dimension.read().withColumn("feed", lit(feed))
            if isinstance(spec, Scd2Spec):
                df = spec.number_versions(df).withColumnRenamed(
                    spec.valid_from, "fecha"
                )
            else:
                df = df.withColumn("version_no", lit(1))
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        return combined_df

    def export(self, database: Database) -> None:
        """Export each feed's table to a relational database as ``rates_<feed>``."""
        for feed in self._state["feeds"]:
            dimension = self.dimension(feed)
            spec, df = dimension.rules, dimension.read()
            primary_key = (spec.surrogate,) if isinstance(spec, Scd2Spec) else spec.keys
            constraints = Constraints(primary_key, TEXT_LIMITS)
            target = DatabaseTable(
                self._spark, database, f"rates_{feed}", df.schema, constraints
            )
            target.reload(df)

    @abstractmethod
    def _refresh_silver(self, ingested_df: DataFrame) -> DataFrame:
        """Overwrite silver after a batch is ingested into bronze, and return it for all feeds."""

    @property
    def _state(self) -> dict:
        return self._journal.latest or {
            "keys": list(self._keys),
            "feeds": [],
            "run": "",
        }

    def _merge(self, silver_df: DataFrame, load_at: datetime) -> dict[str, list[str]]:
        """Stage and validate all feeds at once, then merge each. Return violations by feed."""
        staged_df = conform_to_schema(silver_df, f"feed string, {self._staging_schema}")
        staged_df = publish(staged_df, f"{self._root}/warehouse/staging")
        validations = (
            Constraints(self._keys, TEXT_LIMITS)
            .verdicts(staged_df, per=["feed"])
            .collect()
        )

        def merge_feed(validation: Row) -> tuple[str, list[str]]:
            feed_df = staged_df.where(col("feed") == validation.feed).drop("feed")
            try:
                self.dimension(validation.feed).merge(feed_df, validation, load_at)
            except ConstraintError as error:
                _log.warning(
                    "the merge of feed %r was cancelled: %s", validation.feed, error
                )
                return validation.feed, error.reasons
            return validation.feed, []

        return dict(
            run_concurrently(
                self._spark, *(partial(merge_feed, row) for row in validations)
            )
        )


class KeyedEtl(Etl):
    """Pipeline for tables keyed by business key, supporting any number of series.

    Bronze retains every load. Silver holds the latest quote per key and is updated incrementally
    from the new load, so a run's cost does not grow with the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: Mapping[str, FeedConfig] = FEEDS,
        keys: Sequence[str] = SERIES_KEYS,
    ):
        bronze = Bronze(
            spark,
            root,
            quarantine_if=INVALID_TIME_RULES | missing(*keys) | TEXT_LENGTH_RULES,
        )
        super().__init__(spark, root, feeds, keys, RATE, bronze)

    def _refresh_silver(self, ingested_df: DataFrame) -> DataFrame:
        order = [UPDATED_AT, *_ARRIVAL_ORDER]
        ingested_df = silver.clean(ingested_df, *order)
        table = VersionedTable(self._spark, f"{self._root}/silver").create(
            ingested_df.schema
        )
        candidates_df = ingested_df.unionByName(fill_null_feed(table.read()))
        table.replace(
            latest_per_key(candidates_df, ["feed", *self._keys], order), ["feed"]
        )
        return fill_null_feed(table.read())


class PositionalEtl(Etl):
    """Pipeline for existing warehouses whose tables are keyed by a quote's position in bronze.

    A run overwrites the bronze date partitions in its batch and stages each feed's last rows. A
    series' ids change as bronze grows, so prefer ``KeyedEtl`` for a new warehouse.
    """

    def __init__(
        self, spark: SparkSession, root: str, feeds: Mapping[str, FeedConfig] = FEEDS
    ):
        bronze = Bronze(
            spark, root, quarantine_if=INVALID_TIME_RULES, replace_dates=True
        )
        super().__init__(spark, root, feeds, ["id"], STAGING, bronze)

    def _refresh_silver(self, ingested_df: DataFrame) -> DataFrame:
        tail_df = silver.get_tail_quotes(
            self.bronze.read(), get_tail_sizes(self._feeds), _ARRIVAL_ORDER
        )
        return overwrite_all_feeds(tail_df, f"{self._root}/silver")
