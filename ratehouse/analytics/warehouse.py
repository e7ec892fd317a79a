"""Reports on the SCD Type 1 and Type 2 rate tables and their pending loads."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, equal_null, expr, isnull, struct

from ratehouse.functions.columns import first_matching_label, all_not_null
from ratehouse.functions.prices import is_valid_price
from ratehouse.layers.warehouse import RATE_HISTORY
from ratehouse.operators.constraints import Constraints
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.ordered import OrderedGroups, lag_value
from ratehouse.operators.selection import latest_per_key
from ratehouse.operators.validity import effective_days_by_month
from ratehouse.schemas import SERIES_KEYS
from ratehouse.sources.scratch import materialize


def simulate_batch_loads(
    target: DataFrame, batches: DataFrame, constraints: Constraints
) -> DataFrame:
    """Dry-run the upsert of each pending batch into an SCD Type 1 table and report row counts.

    A key is inserted by the first accepted batch that contains it, unless already in the target.
    """
    key_cols = list(constraints.key)
    validation_results = materialize(
        constraints.verdicts(batches, ["load_at"]), "verdicts"
    )
    insert_counts = (
        lookup_join(
            batches, validation_results.where("accepted"), ["load_at"], "left_semi"
        )
        .groupBy(*key_cols)
        .agg(F.min("load_at").alias("load_at"))
        .join(target, key_cols, "left_anti")
        .groupBy("load_at")
        .agg(count("*").alias("inserted"))
    )
    loads = validation_results.join(insert_counts, "load_at", "left").fillna(
        {"inserted": 0}
    )
    target_count = target.agg(count("*")).scalar()
    # This unpartitioned window only processes one row per batch.
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("load_at"))
    return loads.select(
        "load_at",
        "accepted",
        "batch_rows",
        "inserted",
        expr("if(accepted, batch_rows - inserted, 0) AS updated"),
        (target_count + cumulative_inserts).alias("table_rows"),
    )


def find_scd_mismatches(current: DataFrame, history: DataFrame) -> DataFrame:
    """Find ids where the SCD Type 1 row and the latest current Type 2 version differ."""

    def select_comparison_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "id", struct(*SERIES_KEYS).alias(side), expr(f"venta AS {side}_venta")
        )

    versions = history.where("es_actual").select("id", "id_scd2", *SERIES_KEYS, "venta")
    mismatch_type = first_matching_label(
        {
            "only_scd1": isnull("scd2"),
            "only_scd2": isnull("scd1"),
            "other_series": ~equal_null("scd1", "scd2"),
            "other_venta": ~equal_null("scd1_venta", "scd2_venta"),
        }
    )
    return (
        select_comparison_columns(current, "scd1")
        .join(
            select_comparison_columns(
                latest_per_key(versions, ["id"], ["id_scd2"]), "scd2"
            ),
            "id",
            "full",
        )
        .select("id", mismatch_type.alias("finding"), "scd1_venta", "scd2_venta")
        .where(all_not_null("finding"))
    )


def compute_price_changes(history: DataFrame) -> DataFrame:
    """Return each change between valid sell prices, with its ratio and the old price's duration."""
    changes = (
        OrderedGroups.of(history.where(is_valid_price("venta")), ["id"], ["id_scd2"])
        .add(previous_venta=lag_value("venta"))
        .where("venta IS DISTINCT FROM previous_venta")
        .add(held_since=lag_value("fecha_inicio"))
    )
    return changes.rows.where(all_not_null("previous_venta")).selectExpr(
        "id_scd2",
        "id",
        *SERIES_KEYS,
        "fecha_inicio",
        "venta",
        "previous_venta",
        "venta / previous_venta AS ratio",
        "datediff(fecha_inicio, held_since) AS days_held",
    )


def compute_monthly_rates(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the day-weighted mean and last valid sell price per id and month in a date range."""
    return (
        effective_days_by_month(history, RATE_HISTORY, "venta", start_date, end_date)
        .where(is_valid_price("venta"))
        .groupBy("id", "month_start")
        .agg(
            expr("sum(days) AS priced_days"),
            expr("sum(venta * days) / sum(days) AS avg_venta"),
            expr("max_by(venta, day_bits) AS closing_venta"),
        )
    )
