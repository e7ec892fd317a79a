"""Jobs that query, audit, repair or rebuild the warehouse history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import price_history, warehouse
from ratehouse.analytics.quotes import estimate_series_sizes
from ratehouse.functions.columns import all_not_null
from ratehouse.layers.warehouse import CURRENT_RATES, RATE_HISTORY
from ratehouse.operators import integrity, validity
from ratehouse.schemas import LISTING_FEED, PRICES, SERIES_KEYS
from ratehouse.sources.lake import publish, read_table
from ratehouse.sources.scratch import output_folder
from ratehouse.sources.versioned import VersionedTable


def scd2_as_of_date(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 31)
) -> DataFrame:
    """Read the SCD2 table as of the given date."""
    return validity.versions_as_of(
        read_table(spark, data_dir, "rates_scd2"), RATE_HISTORY, day
    )


def scd2_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each quote the surrogate key and price of its series' version on the quote date."""
    return validity.attach_versions(
        read_table(spark, data_dir, "bronze_quotes").select(
            "quote_id", *SERIES_KEYS, "fecha"
        ),
        read_table(spark, data_dir, "rates_scd2"),
        RATE_HISTORY,
        keys=SERIES_KEYS,
        day="fecha",
        values={"venta": "version_venta"},
    )


def scd2_monthly_rates(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 10, 1),
    last: date = date(2024, 2, 29),
) -> DataFrame:
    """Derive each id's monthly average and month-end sell price from its versions."""
    return warehouse.compute_monthly_rates(
        read_table(spark, data_dir, "rates_scd2"), first, last
    )


def scd2_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recorded price changes with their size and how long the previous price was in effect."""
    return warehouse.compute_price_changes(read_table(spark, data_dir, "rates_scd2"))


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, inconsistent dates and extra or missing current versions."""
    return integrity.audit_history(
        read_table(spark, data_dir, "rates_scd2"), RATE_HISTORY
    )


def scd1_scd2_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches by id between the SCD1 and SCD2 tables, which commit separately."""
    return warehouse.find_scd_mismatches(
        read_table(spark, data_dir, "rates_scd1"),
        read_table(spark, data_dir, "rates_scd2"),
    )


def tangled_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of ids that have shared a series and must be rebuilt together."""
    groups = integrity.group_linked_keys(
        read_table(spark, data_dir, "rates_scd2"), "id", SERIES_KEYS
    )
    return groups.toDF("id", "group_id", "group_ids", "group_series")


def scd2_repair_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD2 table without redundant versions, and a mapping for dropped surrogate keys."""
    repair = integrity.repair_history(
        read_table(spark, data_dir, "rates_scd2"), RATE_HISTORY
    )
    publish(repair.key_map, output_folder(spark, out, "dropped_versions"))
    return publish(repair.table, output_folder(spark, out, "repaired"))


def scd1_rekey_by_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD1 table with one row per series, and a mapping from old to surviving ids."""
    rates = read_table(spark, data_dir, "rates_scd1")
    has_series = all_not_null(*SERIES_KEYS)
    migration = integrity.rekey(rates.where(has_series), CURRENT_RATES, SERIES_KEYS)
    publish(rates.where(~has_series), output_folder(spark, out, "rates_without_series"))
    publish(migration.key_map, output_folder(spark, out, "id_map"))
    columns = [
        *SERIES_KEYS,
        "id",
        *PRICES,
        "fecha",
        "hora",
        CURRENT_RATES.loaded_at,
        "merged_ids",
    ]
    return publish(
        migration.table.select(*columns), output_folder(spark, out, "rekeyed")
    )


def scd2_rekey_by_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD2 table with one timeline per series, merging all ids the series has had."""
    history = read_table(spark, data_dir, "rates_scd2")
    rekeyed = integrity.rekey_history(history, RATE_HISTORY, SERIES_KEYS)
    return publish(rekeyed, output_folder(spark, out, "rekeyed_history"))


def scd2_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild every series' price history from bronze, with exact validity timestamps."""
    history = price_history.backfill(read_table(spark, data_dir, "bronze_quotes"))
    return publish(history, output_folder(spark, out, "price_history"))


def scd2_restate_late_quotes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge late-arriving quotes into the history of on-time quotes and return the changes."""
    quotes = read_table(spark, data_dir, "bronze_quotes")
    is_late = price_history.is_late()
    history = VersionedTable(spark, output_folder(spark, out, "price_versions"))
    on_time_quotes = quotes.where(~is_late)
    late_quotes, digest = price_history.summarize_late_and_on_time_quotes(
        quotes, is_late
    )
    sizes = estimate_series_sizes(quotes)
    if history.notes.get("punctual") != digest:
        base_versions = price_history.price_versions(on_time_quotes, sizes)
        history.replace(base_versions, punctual=digest, base=history.version + 1)
    return price_history.restate_history(
        history, history.notes["base"], quotes, late_quotes, sizes
    )


def snapshot_daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the listing's daily snapshots to find added, removed and repriced series."""
    quotes = read_table(spark, data_dir, "bronze_quotes")
    return price_history.compute_daily_changes(
        quotes.where(quotes.feed == LISTING_FEED)
    ).drop("feed")
