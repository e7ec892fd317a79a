"""Individual load steps as standalone jobs, for inspecting or benchmarking them in isolation."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date

from ratehouse.layers import extracts, provisioning, silver
from ratehouse.layers.feeds import overwrite_feed_partitions
from ratehouse.layers.warehouse import (
    CURRENT_RATES,
    RATE_HISTORY,
    RejectedBatches,
    stage_latest_batch,
)
from ratehouse.operators import cleaning, numbering, selection
from ratehouse.operators.constraints import Constraints
from ratehouse.plans.loads import STAGED_AT, read_history_and_staging, warehouse_tables
from ratehouse.schemas import (
    PRICE_FILL,
    PRICES,
    QUOTE_ORDER,
    SERIES_KEYS,
    STAGING,
    UPDATED_AT,
)
from ratehouse.sources.jdbc import Database, DatabaseTable
from ratehouse.sources.lake import (
    read_dataset,
    read_table,
    replace_partitions,
    table_path,
)
from ratehouse.sources.scratch import new_scratch_path, output_folder


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpartitioned silver batches."""
    return read_dataset(spark, table_path(data_dir, "silver_batches"))


def parquet_overwrite(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite an unpartitioned dataset with the cleaned quotes."""
    cleaned = silver.clean(read_table(spark, data_dir, "bronze_quotes"), "quote_id")
    return extracts.write_full_extract(cleaned, output_folder(spark, out, "cleaned"))


def parquet_write_partitioned(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive the raw response log by feed and run date, overwriting only matching partitions."""
    responses = read_table(spark, data_dir, "api_responses").withColumn(
        "run_date", to_date("run_at")
    )
    return overwrite_feed_partitions(
        responses, output_folder(spark, out, "raw_responses"), "run_date"
    )


def parquet_scan_partitioned(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Partition the quotes by date and summarize each partition, reading its date from the path."""
    quotes = read_table(spark, data_dir, "bronze_quotes")
    path = output_folder(spark, out, "bronze_by_date")
    replace_partitions(quotes, path, ["fecha"])
    return (
        read_dataset(spark, path, quotes.schema)
        .groupBy("fecha")
        .agg(count("*").alias("quotes"), F.max("quote_id").alias("last_quote_id"))
    )


def load_incremental(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    split: date = date(2024, 2, 15),
) -> DataFrame:
    """Load each feed's quotes incrementally in two batches, the second resuming from the first."""
    quotes = read_table(spark, data_dir, "bronze_quotes")
    quotes = quotes.select(
        "quote_id", "feed", "run_at", *SERIES_KEYS, *PRICES, UPDATED_AT
    )
    path = output_folder(spark, out, "increments")
    for batch in selection.split_at(quotes, "run_at", split):
        stored = extracts.append_incremental(batch, path, keys=["feed", *SERIES_KEYS])
    return stored


def load_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append each silver batch as a full snapshot, partitioned by load date and hour."""
    batches = read_table(spark, data_dir, "silver_batches")
    return extracts.append_snapshots(
        batches, output_folder(spark, out, "batches"), run="load_at"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bronze columns that the warehouse needs; fail if one is missing."""
    quotes = read_table(spark, data_dir, "bronze_quotes")
    return cleaning.project(quotes, [*SERIES_KEYS, *PRICES, "fecha", "hora"])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and NaN prices with 0, leaving other nulls unchanged."""
    quotes = read_table(spark, data_dir, "bronze_quotes").select(
        "quote_id", *SERIES_KEYS, *PRICES
    )
    return cleaning.fill_missing(quotes, PRICE_FILL)


def derive_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each quote's date and hour from its update time."""
    quotes = read_table(spark, data_dir, "bronze_quotes").select("quote_id", UPDATED_AT)
    return cleaning.add_date_hour(quotes, UPDATED_AT)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the silver batches to the staging table's types."""
    batches = read_table(spark, data_dir, "silver_batches")
    return cleaning.conform_to_schema(batches, f"load_at timestamp_ntz, {STAGING}")


def audit_stamp(
    spark: SparkSession, data_dir: str, load_at: datetime = STAGED_AT
) -> DataFrame:
    """Add the load timestamp to the staged rows."""
    staging = read_table(spark, data_dir, "staging_rates")
    return cleaning.add_load_timestamp(staging, CURRENT_RATES.loaded_at, load_at)


def sequence_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all quotes consecutive IDs starting at 1, ordered by date and arrival."""
    quotes = read_table(spark, data_dir, "bronze_quotes").select("quote_id", "fecha")
    return numbering.add_sequence_id(quotes, "id", ["fecha", "quote_id"])


def surrogate_key(
    spark: SparkSession, data_dir: str, load_at: datetime = STAGED_AT
) -> DataFrame:
    """Return the surrogate key assigned to each new SCD2 version from the staged batch."""
    history, staging = read_history_and_staging(spark, data_dir)
    new_versions = RATE_HISTORY.openings(history, staging, load_at).select("id")
    max_key = numbering.max_key_subquery(history, "id_scd2")
    return numbering.add_surrogate_keys(new_versions, "id_scd2", ["id"], after=max_key)


def tail_n(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Return the last ``n`` bronze quotes by date and arrival order."""
    return selection.tail_n(
        read_table(spark, data_dir, "bronze_quotes"), n, ["fecha", "quote_id"]
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated quote for each series across all feeds."""
    quotes = read_table(spark, data_dir, "bronze_quotes").select(
        *SERIES_KEYS, *QUOTE_ORDER, *PRICES
    )
    return selection.latest_per_key(quotes, SERIES_KEYS, QUOTE_ORDER)


def ensure_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create any missing warehouse tables and return each table's schema and row count."""
    tables = {
        name: table.read()
        for name, table in warehouse_tables(spark, data_dir, out).items()
    }
    summaries = [
        df.agg(
            lit(name).alias("table_name"),
            lit(", ".join(map(" ".join, df.dtypes))).alias("layout"),
            count("*").alias("table_rows"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def truncate_reload(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite staging with the latest valid silver batch, and quarantine invalid batches."""
    root = out or new_scratch_path(spark, "warehouse")
    staging = provisioning.ensure(
        spark, root, "staging", table_path(data_dir, "staging_rates")
    )
    rejected = RejectedBatches(spark, f"{root}/staging_rejected")
    stage_latest_batch(staging, rejected, read_table(spark, data_dir, "silver_batches"))
    return staging.read()


def jdbc_append(
    spark: SparkSession, data_dir: str, load_at: datetime = STAGED_AT
) -> DataFrame:
    """Append the staged batch to the ``loaded_rates`` JDBC table, and read the table back.

    The ``spark.ratehouse.jdbc.*`` settings configure the database; the default is an embedded one.
    """
    batch = cleaning.add_load_timestamp(
        read_table(spark, data_dir, "staging_rates"), "load_at", load_at
    )
    constraints = Constraints(("id", "load_at"))
    table = DatabaseTable(
        spark, Database.of(spark), "loaded_rates", batch.schema, constraints
    )
    table.append(batch)
    return table.read()


def scd1_upsert(
    spark: SparkSession, data_dir: str, load_at: datetime = STAGED_AT
) -> DataFrame:
    """Return the SCD1 table with the staged batch upserted, without writing it."""
    rates = read_table(spark, data_dir, "rates_scd1")
    return CURRENT_RATES.merge(
        rates, read_table(spark, data_dir, "staging_rates"), load_at
    )


def scd2_close_changed(
    spark: SparkSession, data_dir: str, load_at: datetime = STAGED_AT
) -> DataFrame:
    """Return the existing SCD2 versions after closing those whose sell price changed."""
    return RATE_HISTORY.close_changed(
        *read_history_and_staging(spark, data_dir), load_at
    )


def scd2_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial versions of staged IDs that are not yet in the SCD2 table."""
    new_versions = RATE_HISTORY.openings(
        *read_history_and_staging(spark, data_dir), STAGED_AT
    )
    return new_versions.where("is_first").drop("is_first")


def scd2_merge(
    spark: SparkSession, data_dir: str, load_at: datetime = STAGED_AT
) -> DataFrame:
    """Return the SCD2 table with the staged batch merged in, without writing it."""
    return RATE_HISTORY.merge(*read_history_and_staging(spark, data_dir), load_at)
