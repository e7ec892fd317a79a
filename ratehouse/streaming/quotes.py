"""Streaming jobs over bronze quotes. None uses a watermark, so late quotes are not dropped.

Jobs that process a series in quote order keep their state in a table. A stateful per-key Python
function would send all quotes of a skewed series through a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by, struct, to_date
from pyspark.sql.streaming import DataStreamWriter

from ratehouse.analytics.quotes import placed, filter_priced_quotes
from ratehouse.functions.columns import all_not_null
from ratehouse.functions.prices import move_factor
from ratehouse.functions.times import hour_start
from ratehouse.layers.quarantine import TEXT_LENGTH_RULES, missing, quarantine_reason
from ratehouse.operators.cleaning import fill_missing
from ratehouse.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_max,
    position,
    lag_value,
)
from ratehouse.operators.selection import filter_increasing_times, latest_per_key
from ratehouse.schemas import PRICE_FILL, PRICES, QUOTE_ORDER, SERIES_KEYS, UPDATED_AT
from ratehouse.sources.dated import upsert_dates
from ratehouse.sources.lake import (
    read_dataset,
    read_date_partitions,
    replace_partitions,
)
from ratehouse.sources.scratch import cached, materialize, scratch_scope
from ratehouse.streaming.base import OrderedJob, StreamJob, TableJob


class DistinctUpdates(StreamJob):
    """Appends quote updates to a dataset, deduplicated by series, update time and prices.

    The output doubles as the deduplication state: each batch is anti-joined against the rows that
    earlier batches wrote for the same dates. A replayed batch overwrites its own partitions.
    """

    _SCHEMA = f"casa string, moneda string, {UPDATED_AT} timestamp_ntz, compra double, venta double"
    _PARTITION_BY = ("fecha", "batch_id")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.path = f"{root}/updates"

    def read(self) -> DataFrame:
        return read_dataset(self.spark, self.path, self._SCHEMA).drop(
            *self._PARTITION_BY
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        updates = fill_missing(placed(stream), PRICE_FILL).select(
            *SERIES_KEYS, UPDATED_AT, *PRICES
        )
        return updates.writeStream.foreachBatch(self._append)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        partition_columns = {"fecha": to_date(UPDATED_AT), "batch_id": lit(batch_id)}
        incoming_df = batch.distinct().withColumns(partition_columns)
        existing_df = read_date_partitions(
            self.path, batch.withColumns(partition_columns), self._PARTITION_BY, "fecha"
        )
        new_df = incoming_df.join(
            existing_df.where(col("batch_id") < batch_id), batch.columns, "left_anti"
        )
        replace_partitions(new_df, self.path, self._PARTITION_BY)


class HourlyCandles(StreamJob):
    """Maintains hourly OHLC candles per series, rewriting only the affected date partitions."""

    _SCHEMA = """
        casa string, moneda string, hour_start timestamp_ntz, open_venta double, high_venta double,
        low_venta double, close_venta double, quotes bigint
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.path = f"{root}/candles"

    def read(self) -> DataFrame:
        return read_dataset(self.spark, self.path, self._SCHEMA).drop("fecha")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        sort_key = struct(*QUOTE_ORDER)
        candles = (
            filter_priced_quotes(stream)
            .groupBy(*SERIES_KEYS, hour_start(UPDATED_AT).alias("hour_start"))
            .agg(
                min_by("venta", sort_key).alias("open_venta"),
                F.max("venta").alias("high_venta"),
                F.min("venta").alias("low_venta"),
                max_by("venta", sort_key).alias("close_venta"),
                count("*").alias("quotes"),
            )
        )
        return candles.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the changed candles. Idempotent, as batches contain full candles, not deltas."""
        with scratch_scope(self.spark):
            candles = materialize(
                batch.withColumn("fecha", to_date("hour_start")), "candles"
            )
            upsert_dates(candles, self.path, ["fecha"], [*SERIES_KEYS, "hour_start"])


class CurrentRates(TableJob):
    """Maintains the most recently updated quote per series. Invalid quotes are quarantined."""

    schema = f"""
        casa string, moneda string, quote_id bigint, compra double, venta double,
        {UPDATED_AT} timestamp_ntz
    """

    def read(self) -> DataFrame:
        return self.table.read()

    def read_quarantine(self) -> DataFrame:
        """Return the rejected quotes, each with its ``reason``."""
        schema = f"{self.schema}, reason string, batch_id bigint"
        return read_dataset(self.spark, f"{self.root}/quarantine", schema)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        reason = quarantine_reason(
            missing(*SERIES_KEYS, UPDATED_AT) | TEXT_LENGTH_RULES
        )
        return stream.select(
            *SERIES_KEYS, "quote_id", *PRICES, UPDATED_AT, reason.alias("reason")
        )

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        rejected_df = batch.where(all_not_null("reason")).withColumn(
            "batch_id", lit(batch_id)
        )
        replace_partitions(rejected_df, f"{self.root}/quarantine", ["batch_id"])
        valid_df = fill_missing(
            batch.where("reason IS NULL").drop("reason"), PRICE_FILL
        )
        candidates = self.table.read().unionByName(valid_df)
        self.table.replace(
            latest_per_key(candidates, SERIES_KEYS, QUOTE_ORDER), batch_id=batch_id
        )


class PriceHistory(OrderedJob):
    """Maintains an SCD Type 2 history of sell prices, treating each polling run as one load.

    Runs must arrive complete and in order; a batch may contain any number of them. A run's quote
    applies only if it is newer than all earlier quotes of its series, so each current version
    stores the latest update time seen. Closed versions are sealed.
    """

    schema = """
        casa string, moneda string, version_no bigint, quote_id bigint, compra double, venta double,
        fecha_inicio date, fecha_fin date, es_actual boolean, latest_offer timestamp_ntz
    """
    ordered_by = "run_at"

    def read(self) -> DataFrame:
        return self.table.read().drop("latest_offer")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        quotes = fill_missing(placed(stream), PRICE_FILL)
        return quotes.select(*SERIES_KEYS, "run_at", *QUOTE_ORDER, *PRICES)

    def _merge(self, df: DataFrame, **metadata) -> None:
        # Existing versions have a null run_at, so they sort before the incoming quotes.
        existing_df = self.table.read_open().withColumnRenamed(
            "latest_offer", UPDATED_AT
        )
        incoming_df = latest_per_key(df, [*SERIES_KEYS, "run_at"], QUOTE_ORDER)
        with cached(
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
        ) as combined_df:
            versions = (
                filter_increasing_times(
                    OrderedGroups.of(combined_df, SERIES_KEYS, ["run_at"]), UPDATED_AT
                )
                .add(
                    venta_before=lag_value("venta"),
                    latest_offer=group_max(UPDATED_AT),
                    stored_no=group_max("version_no"),
                )
                .where("venta IS DISTINCT FROM venta_before")
                .add(step=position(), next_run=lead_value("run_at"))
                .rows.selectExpr(
                    *SERIES_KEYS,
                    "coalesce(stored_no, 1) + step - 1 AS version_no",
                    "quote_id",
                    *PRICES,
                    f"nvl(fecha_inicio, date(if(step = 1, {UPDATED_AT}, run_at))) AS fecha_inicio",
                    "date(next_run) AS fecha_fin",
                    "next_run IS NULL AS es_actual",
                    "latest_offer",
                )
            )
            self.table.revise(versions, seal=~col("es_actual"), **metadata)


class JumpAlerts(OrderedJob):
    """Emits an alert when a fresh quote moves a series' sell price by more than ``factor``.

    Quotes must arrive in ``quote_id`` order. A quote is fresh if its update time is the latest seen
    for its series. The table stores latest prices as open rows and alerts as sealed rows, so both
    are committed atomically.
    """

    schema = f"""
        quote_id bigint, casa string, moneda string, {UPDATED_AT} timestamp_ntz,
        previous_venta double, venta double
    """
    ordered_by = "quote_id"

    def __init__(self, spark: SparkSession, root: str, factor: float = 1.05):
        super().__init__(spark, root)
        self._factor = factor

    def read(self) -> DataFrame:
        return self.table.read_sealed().withColumn(
            "ratio", expr("venta / previous_venta")
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_priced_quotes(stream).select(
            "quote_id", *SERIES_KEYS, UPDATED_AT, "venta"
        )

    def _merge(self, df: DataFrame, **metadata) -> None:
        quotes = self.table.read_open().drop("previous_venta").unionByName(df)
        fresh_quotes = filter_increasing_times(
            OrderedGroups.of(quotes, SERIES_KEYS, ["quote_id"]), UPDATED_AT
        ).add(venta_before=lag_value("venta"), next_id=lead_value("quote_id"))
        # Each quote produces an alert row, a latest-price row, both or neither.
        stack_expr = "stack(2, jumped, venta_before, next_id IS NULL, NULL) AS (kept, previous_venta)"
        df = (
            fresh_quotes.rows.withColumn(
                "jumped", move_factor("venta_before", "venta") > self._factor
            )
            .selectExpr("quote_id", *SERIES_KEYS, UPDATED_AT, stack_expr, "venta")
            .where("kept")
            .drop("kept")
        )
        self.table.revise(df, seal=all_not_null("previous_venta"), **metadata)
