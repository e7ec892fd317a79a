"""Star-schema data mart: a quotes fact table with series and date dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    hour,
    lit,
    month,
    to_date,
    unix_date,
    weekday,
    year,
)

from ratehouse.analytics.quotes import placed, updates
from ratehouse.functions.times import utc_now
from ratehouse.layers.quarantine import missing, quarantine_reason
from ratehouse.operators.cleaning import (
    conform_to_schema,
    fill_missing,
    add_load_timestamp,
)
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.numbering import max_key_subquery, add_surrogate_keys
from ratehouse.schemas import PRICE_FILL, PRICES, SERIES_KEYS, UPDATED_AT
from ratehouse.session import run_concurrently
from ratehouse.sources.dated import upsert_dates
from ratehouse.sources.lake import publish, read_dataset
from ratehouse.sources.scratch import materialize, scratch_scope

_LAYOUTS = {
    "dim_series": """
        series_key bigint, casa string, moneda string, series_load int, loaded_at timestamp_ntz
    """,
    "dim_date": """
        date_key int, fecha date, year int, month int, weekday int, loaded_at timestamp_ntz
    """,
    "fact_quotes": f"""
        series_key bigint, hora int, {UPDATED_AT} timestamp_ntz, quote_id bigint, compra double,
        venta double, loaded_at timestamp_ntz, date_key int
    """,
}


class Mart:
    """Three plain Parquet tables under ``root``, plus a ``quarantine`` for rejected quotes.

    The fact grain is one row per series and update time, keeping the quote with the highest id.
    Facts are partitioned by ``date_key`` (days since the Unix epoch). Series surrogate keys are
    stable across loads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def table(self, name: str) -> DataFrame:
        """Read ``dim_series``, ``dim_date`` or ``fact_quotes``."""
        return read_dataset(self._spark, f"{self._root}/{name}", _LAYOUTS[name])

    def read(self) -> DataFrame:
        """Return the fact table joined to both dimensions."""
        facts_df = self.table("fact_quotes")
        for name, key in (("dim_series", "series_key"), ("dim_date", "date_key")):
            facts_df = lookup_join(facts_df, self.table(name).drop("loaded_at"), [key])
        return facts_df

    def load(
        self, quotes_df: DataFrame, number: int, load_at: datetime | None = None
    ) -> None:
        """Upsert a batch of quotes, stamping new and updated rows with ``load_at`` (default: now).

        Dimensions are written before the facts that reference them, and every step is idempotent,
        so a load can be replayed or retried after a failure.
        """
        load_at = load_at or utc_now()
        reason = quarantine_reason(missing(*SERIES_KEYS, UPDATED_AT))
        rejected_df = quotes_df.withColumns(
            {"reason": reason, "run_date": to_date("run_at")}
        )
        rejected_df = rejected_df.where("reason IS NOT NULL")
        deduped_df = updates(
            fill_missing(placed(quotes_df), PRICE_FILL), "quote_id", *PRICES
        )
        time_columns = {
            "date_key": unix_date(to_date(UPDATED_AT)),
            "hora": hour(UPDATED_AT),
        }
        with scratch_scope(self._spark):
            staged_df = materialize(
                add_load_timestamp(
                    deduped_df.withColumns(time_columns), "loaded_at", load_at
                ),
                "facts",
            )
            run_concurrently(
                self._spark,
                lambda: self._add_series(staged_df, number),
                lambda: self._add_dates(staged_df),
                lambda: self._quarantine(rejected_df),
            )
            keys_df = self.table("dim_series").select(*SERIES_KEYS, "series_key")
            # Every series has a surrogate key by now. Use a left join because, unlike an inner
            # join, Spark can eliminate it when the upsert only queries the distinct dates.
            upsert_dates(
                conform_to_schema(
                    lookup_join(staged_df, keys_df, SERIES_KEYS, "left"),
                    _LAYOUTS["fact_quotes"],
                ),
                f"{self._root}/fact_quotes",
                partition_by=["date_key"],
                keys=["series_key", UPDATED_AT],
                order=["quote_id"],
            )

    def _quarantine(self, rejected_df: DataFrame) -> None:
        """Quarantine rejected rows, materializing them first because the upsert reads them twice."""
        with scratch_scope(self._spark):
            materialized_df = materialize(rejected_df, "refused")
            upsert_dates(
                materialized_df, f"{self._root}/quarantine", ["run_date"], ["quote_id"]
            )

    def _add_series(self, staged_df: DataFrame, number: int) -> None:
        new_df = self._unknown(staged_df, "dim_series", *SERIES_KEYS).withColumn(
            "series_load", lit(number)
        )
        max_key = max_key_subquery(self.table("dim_series"), "series_key")
        with scratch_scope(self._spark):
            self._extend(
                "dim_series",
                add_surrogate_keys(new_df, "series_key", SERIES_KEYS, after=max_key),
            )

    def _add_dates(self, staged_df: DataFrame) -> None:
        day = date_from_unix_date("date_key")
        date_parts = {
            "fecha": day,
            "year": year(day),
            "month": month(day),
            "weekday": weekday(day) + 1,
        }
        self._extend(
            "dim_date",
            self._unknown(staged_df, "dim_date", "date_key").withColumns(date_parts),
        )

    def _unknown(self, staged_df: DataFrame, dimension: str, *key: str) -> DataFrame:
        members_df = staged_df.select(*key, "loaded_at").distinct()
        return members_df.join(self.table(dimension), list(key), "left_anti")

    def _extend(self, dimension: str, new: DataFrame) -> None:
        combined_df = self.table(dimension).unionByName(
            conform_to_schema(new, _LAYOUTS[dimension])
        )
        publish(combined_df, f"{self._root}/{dimension}")
