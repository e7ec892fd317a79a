"""Jobs that load the warehouse, preview changes and audit loads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics.warehouse import simulate_batch_loads
from ratehouse.layers import provisioning
from ratehouse.layers.etl import Etl, KeyedEtl, PositionalEtl
from ratehouse.layers.mart import Mart
from ratehouse.layers.warehouse import (
    CURRENT_RATES,
    RATE_HISTORY,
    STAGING_CONSTRAINTS,
    Dimension,
    stage_in_database,
)
from ratehouse.operators.scd1 import Scd1Spec
from ratehouse.operators.scd2 import Scd2Spec
from ratehouse.operators.selection import split_at
from ratehouse.schemas import PRICES, SERIES_KEYS, STAGING, UPDATED_AT
from ratehouse.sources.files import exists
from ratehouse.sources.jdbc import Database, DatabaseTable
from ratehouse.sources.lake import publish, read_table, table_path
from ratehouse.sources.scratch import new_scratch_path, output_folder
from ratehouse.sources.versioned import VersionedTable

# Default load timestamps for the staged batch and the two ETL runs over the response log.
STAGED_AT = datetime(2024, 3, 1, 12)
RUN_TIMES = (datetime(2024, 3, 6), datetime(2024, 3, 11))

_VALIDITY = ("fecha_fin", "es_actual")

# Maps each seeded warehouse table to its input table.
_SEEDS = {"scd1": "rates_scd1", "scd2_blue": "rates_scd2"}


def etl_run_all_feeds(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_times: tuple[datetime, ...] = RUN_TIMES,
) -> DataFrame:
    """Load responses through bronze and silver into tables keyed by quote position."""
    etl = PositionalEtl(spark, output_folder(spark, out, "by_position"))
    rates = _run_etl_batches(
        etl, read_table(spark, data_dir, "api_responses"), run_times
    )
    return rates.select("feed", "id", *SERIES_KEYS, *PRICES, "fecha", *_VALIDITY)


def etl_run_by_series(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_times: tuple[datetime, ...] = RUN_TIMES,
) -> DataFrame:
    """Load responses through bronze and silver into tables keyed by exchange house and currency."""
    etl = KeyedEtl(spark, output_folder(spark, out, "by_series"))
    rates = _run_etl_batches(
        etl, read_table(spark, data_dir, "api_responses"), run_times
    )
    return rates.select(
        "feed", *SERIES_KEYS, "version_no", *PRICES, "fecha", *_VALIDITY
    )


def warehouse_provision(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create any missing warehouse tables and return column metadata for every table."""
    return provisioning.describe(warehouse_tables(spark, data_dir, out))


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    split: date = date(2024, 2, 15),
    load_at: datetime | None = None,
) -> DataFrame:
    """Load quotes into the fact table and both dimensions in two batches divided at ``split``."""
    mart = Mart(spark, output_folder(spark, out, "mart"))
    batches = split_at(read_table(spark, data_dir, "bronze_quotes"), "run_at", split)
    for load_number, quotes in enumerate(batches, start=1):
        mart.load(quotes, load_number, load_at)
    dimension_columns = ["series_key", *SERIES_KEYS, "series_load", "date_key", "fecha"]
    return mart.read().select(
        *dimension_columns, "hora", UPDATED_AT, "quote_id", *PRICES
    )


def load_scd1(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    load_at: datetime = STAGED_AT,
) -> DataFrame:
    """Upsert the staged batch into the SCD1 table, revalidating only the batch's key."""
    rates = _open_dimension(
        spark, data_dir, out, "rates_scd1", CURRENT_RATES, text_limits={}
    )
    rates.load(read_table(spark, data_dir, "staging_rates"), load_at)
    return rates.read()


def load_scd2(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    load_at: datetime = STAGED_AT,
) -> DataFrame:
    """Merge the staged batch into the SCD2 table, revalidating only the batch's key."""
    history = _open_dimension(
        spark, data_dir, out, "rates_scd2", RATE_HISTORY, text_limits={}
    )
    history.load(read_table(spark, data_dir, "staging_rates"), load_at)
    return _read_numbered_versions(history)


def scd1_replay_batches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply pending batches to the SCD1 table, quarantining invalid batches."""
    rates = _open_dimension(spark, data_dir, out, "rates_scd1", CURRENT_RATES)
    rates.catch_up(read_table(spark, data_dir, "silver_batches"))
    return rates.read()


def scd2_replay_batches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply pending batches to the SCD2 table, preserving every intermediate version."""
    history = _open_dimension(spark, data_dir, out, "rates_scd2", RATE_HISTORY)
    history.catch_up(read_table(spark, data_dir, "silver_batches"))
    return _read_numbered_versions(history)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null ids, duplicate ids and string length violations in each pending batch."""
    batches = read_table(spark, data_dir, "silver_batches")
    return STAGING_CONSTRAINTS.violations(batches, per=["load_at"])


def load_audit_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an audit log of each pending batch's validation result and SCD1 row counts."""
    audit_log = simulate_batch_loads(
        read_table(spark, data_dir, "rates_scd1"),
        read_table(spark, data_dir, "silver_batches"),
        STAGING_CONSTRAINTS,
    )
    return publish(audit_log, output_folder(spark, out, "load_log"))


def staging_database_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the JDBC staging table from each valid pending batch and return its final contents.

    The ``spark.ratehouse.jdbc.*`` settings select the database. Defaults to an embedded database.
    """
    table = DatabaseTable(
        spark, Database.of(spark), "staging_rates", STAGING, STAGING_CONSTRAINTS
    )
    stage_in_database(table, read_table(spark, data_dir, "silver_batches"))
    return table.read()


def merge_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the outcome for each id of merging the staged batch into the SCD2 table."""
    return RATE_HISTORY.classify(*read_history_and_staging(spark, data_dir))


def history_diff_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged quote to closed versions with the same id and a different sell price."""
    return RATE_HISTORY.differing_closed_versions(
        *read_history_and_staging(spark, data_dir)
    ).selectExpr(
        "id_scd2",
        "id",
        "staged.casa",
        "staged.moneda",
        "staged.venta AS staged_venta",
        "venta AS closed_venta",
        "fecha_inicio",
        "fecha_fin",
    )


def scd2_change_set_both_prices(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    load_at: datetime = STAGED_AT,
    tracked: tuple[str, ...] = PRICES,
) -> DataFrame:
    """Write only the SCD2 rows to close and insert, tracking both prices by default."""
    spec = Scd2Spec(RATE_HISTORY.keys, RATE_HISTORY.attributes, tracked)
    changes = spec.change_set(*read_history_and_staging(spark, data_dir), load_at)
    return publish(changes, output_folder(spark, out, "change_set"))


def read_history_and_staging(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the SCD2 table and its staged batch."""
    return read_table(spark, data_dir, "rates_scd2"), read_table(
        spark, data_dir, "staging_rates"
    )


def warehouse_tables(
    spark: SparkSession, data_dir: str, out: str | None
) -> dict[str, VersionedTable]:
    """Open or create all warehouse tables under ``out``, using any seed tables in ``data_dir``."""
    root = out or new_scratch_path(spark, "warehouse")
    paths = {name: table_path(data_dir, source) for name, source in _SEEDS.items()}
    seed_paths = {name: path for name, path in paths.items() if exists(spark, path)}
    return {
        name: provisioning.ensure(spark, root, name, seed_paths.get(name))
        for name in provisioning.TABLES
    }


def _run_etl_batches(
    etl: Etl, responses: DataFrame, run_times: tuple[datetime, ...]
) -> DataFrame:
    """Run the ETL in batches split at ``run_times``; the last run gets all remaining responses."""
    for batch, load_at in zip(
        split_at(responses, "run_at", *run_times[:-1]), run_times
    ):
        etl.run(batch, load_at)
    return etl.read_warehouse()


def _open_dimension(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    name: str,
    rules: Scd1Spec | Scd2Spec,
    **options
) -> Dimension:
    root = output_folder(spark, out, name)
    return Dimension(spark, root, rules, seed=table_path(data_dir, name), **options)


def _read_numbered_versions(history: Dimension) -> DataFrame:
    return RATE_HISTORY.number_versions(history.read()).select(
        "id_scd2", "id", "version_no", *SERIES_KEYS, *PRICES, "fecha_inicio", *_VALIDITY
    )
