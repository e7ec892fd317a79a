"""Price histories and change feeds derived directly from the bronze layer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, lead, lit, to_date, when

from ratehouse.analytics.quotes import placed, build_timelines
from ratehouse.functions.columns import (
    row_fingerprint,
    first_matching_label,
    all_not_null,
)
from ratehouse.operators.cleaning import fill_missing
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.numbering import add_surrogate_keys
from ratehouse.operators.ordered import GroupSplits, lead_value, position, lag_value
from ratehouse.operators.selection import latest_per_key
from ratehouse.schemas import PRICE_FILL, PRICES, QUOTE_ORDER, SERIES_KEYS, UPDATED_AT
from ratehouse.sources.scratch import materialize
from ratehouse.sources.versioned import VersionedTable


def price_versions(quotes: DataFrame, sizes: GroupSplits | None = None) -> DataFrame:
    """Collapse a series' consecutive updates at the same sell price into contiguous versions."""
    versions = (
        build_timelines(
            fill_missing(placed(quotes), PRICE_FILL),
            *PRICES,
            sizes=sizes,
            by_slice=True,
        )
        .add(venta_before=lag_value("venta"))
        .where("venta IS DISTINCT FROM venta_before")
        .drop("venta_before")
        .add(version_no=position(), valid_to=lead_value(UPDATED_AT))
        .join_stretches("venta", number="version_no", until="valid_to")
    )
    return versions.selectExpr(
        *SERIES_KEYS,
        "version_no",
        *PRICES,
        f"{UPDATED_AT} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS es_actual",
    )


def backfill(quotes: DataFrame) -> DataFrame:
    """Build price versions with surrogate keys, ready to load into an SCD Type 2 table."""
    versions = price_versions(quotes)
    keyed_versions = add_surrogate_keys(
        versions, "id_scd2", ["valid_from", *SERIES_KEYS]
    )
    return keyed_versions.select("id_scd2", *versions.columns)


def is_late(allowed_lateness: timedelta = timedelta(hours=24)) -> Column:
    """Return whether a quote was polled more than ``allowed_lateness`` after its update time."""
    return col("run_at") - col(UPDATED_AT) > lit(allowed_lateness)


def summarize_late_and_on_time_quotes(
    quotes: DataFrame, late_condition: Column
) -> tuple[DataFrame, str]:
    """Compute each series' earliest late update and a digest of the on-time quotes in one pass."""
    late_flag = col("_late")
    late_series_keys = [when(late_flag, col(name)).alias(name) for name in SERIES_KEYS]
    on_time_fingerprint = when(
        ~late_flag, row_fingerprint(*SERIES_KEYS, *PRICES, *QUOTE_ORDER)
    )
    # On-time quotes share one group, which each task partially aggregates before the shuffle.
    groups = quotes.withColumn("_late", late_condition).groupBy(*late_series_keys)
    totals = groups.agg(
        F.min(UPDATED_AT).alias(UPDATED_AT), F.sum(on_time_fingerprint).alias("digest")
    )
    totals = materialize(totals, "late-totals")
    return placed(totals).drop("digest"), str(totals.agg(F.sum("digest")).first()[0])


def restate_history(
    history: VersionedTable,
    base_version: int,
    quotes: DataFrame,
    late_quotes: DataFrame,
    sizes: GroupSplits | None = None,
) -> DataFrame:
    """Merge ``late_quotes`` into ``history`` at ``base_version``; return changed price versions.

    ``quotes`` is the full bronze table, including the late quotes. Only affected series are rebuilt.
    The base version stays readable, so the call is idempotent: reruns give the same table and diff.
    """
    affected_series = materialize(
        placed(late_quotes).select(*SERIES_KEYS).distinct(), "late-series"
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected_series, SERIES_KEYS, "left_semi")

    base_history = history.read(base_version)
    unaffected_history = lookup_join(
        base_history, affected_series, SERIES_KEYS, "left_anti"
    )
    history.replace_parts(
        price_versions(filter_affected(quotes), sizes), sealed=unaffected_history
    )
    return diff_versions(filter_affected(base_history), history.read_open())


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the versions inserted, withdrawn or corrected between two price histories."""
    join_keys = ["valid_from", *SERIES_KEYS]
    old, new = (
        versions.selectExpr(
            *join_keys, f"venta AS {side}_venta", f"valid_to AS {side}_valid_to"
        )
        for side, versions in (("old", old), ("new", new))
    )
    change_type = first_matching_label(
        {
            "inserted": isnull("old_venta"),
            "withdrawn": isnull("new_venta"),
            "corrected": expr(
                "NOT (old_venta = new_venta AND old_valid_to <=> new_valid_to)"
            ),
        }
    )
    value_cols = ["old_venta", "new_venta", "old_valid_to", "new_valid_to"]
    return (
        old.join(new, join_keys, "full")
        .select(
            *SERIES_KEYS, "valid_from", change_type.alias("change_type"), *value_cols
        )
        .where(all_not_null("change_type"))
    )


def compute_daily_changes(quotes: DataFrame) -> DataFrame:
    """Return the series each feed added, removed or repriced between consecutive polling days."""
    cleaned_quotes = fill_missing(
        quotes.where(all_not_null(*SERIES_KEYS)), PRICE_FILL
    ).select(
        "feed",
        *SERIES_KEYS,
        to_date("run_at").alias("day"),
        "run_at",
        "quote_id",
        "venta",
    )
    snapshots = latest_per_key(
        cleaned_quotes, ["feed", *SERIES_KEYS, "day"], ["run_at", "quote_id"]
    )
    # Partitions of both windows hold at most one row per day.
    feed_window = Window.partitionBy("feed").orderBy("day")
    series_window = Window.partitionBy(*SERIES_KEYS, "feed").orderBy("day")
    polling_days = materialize(
        cleaned_quotes.select("feed", "day").distinct(), "polling-days"
    )
    polling_days = polling_days.withColumns(
        {
            "day_before": lag("day").over(feed_window),
            "day_after": lead("day").over(feed_window),
        }
    )

    price = col("venta")
    in_previous_snapshot = lag("day").over(series_window) == col("day_before")
    in_next_snapshot = lead("day").over(series_window).eqNullSafe(col("day_after"))
    transitions = lookup_join(snapshots, polling_days, ["feed", "day"]).withColumns(
        {
            "venta_before": when(in_previous_snapshot, lag(price).over(series_window)),
            "removed_on": when(~in_next_snapshot, col("day_after")),
        }
    )
    change_rows_expr = """stack(2, day, venta_before, venta, removed_on, venta, NULL)
                        AS (run_date, old_venta, new_venta)"""
    change_type = first_matching_label(
        {
            "added": isnull("old_venta"),
            "removed": isnull("new_venta"),
            "repriced": expr("old_venta != new_venta"),
        }
    )
    return (
        transitions.selectExpr("feed", *SERIES_KEYS, change_rows_expr)
        .select(
            "feed",
            "run_date",
            *SERIES_KEYS,
            change_type.alias("change_type"),
            "old_venta",
            "new_venta",
        )
        .where(all_not_null("run_date", "change_type"))
    )
