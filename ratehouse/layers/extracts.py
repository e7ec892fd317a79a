"""Write strategies for polled data: full refresh, incremental append and snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratehouse.functions.columns import all_not_null
from ratehouse.operators.cleaning import add_date_hour
from ratehouse.operators.joins import lookup_join
from ratehouse.operators.ordered import OrderedGroups
from ratehouse.operators.selection import (
    filter_increasing_times,
    latest_per_key,
    newer_than,
)
from ratehouse.schemas import QUOTE_ORDER, SERIES_KEYS
from ratehouse.sources.files import exists
from ratehouse.sources.lake import (
    publish,
    read_dataset,
    read_date_partitions,
    write_partitions,
)
from ratehouse.sources.versioned import VersionedTable


def write_full_extract(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a plain Parquet dataset with the extract and return the stored data.

    An empty extract (e.g. after a failed poll) or a failed write leaves existing data unchanged.
    """
    if exists(df.sparkSession, path) and df.isEmpty():
        return read_dataset(df.sparkSession, path, df.schema)
    return publish(df, path)


def append_incremental(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = QUOTE_ORDER,
    run: str = "run_at",
) -> DataFrame:
    """Append each run's latest row per key if its update time advanced; return the stored data.

    ``order`` is the update time followed by its tie-breakers. Multiple runs are processed in one
    pass, as if applied chronologically. Replaying a stored run adds no rows. The latest row per
    key is committed with the append and is the only stored state that a load reads.
    """
    time_col = order[0]
    df = df.where(all_not_null(*keys, time_col))
    table = VersionedTable(df.sparkSession, path).create(df.schema)
    candidates_df = newer_than(
        latest_per_key(df, [*keys, run], order), table.read_open(), keys, time_col
    )
    new_df = filter_increasing_times(
        OrderedGroups.of(candidates_df, keys, [run], sized_by=df), time_col
    ).rows
    return table.append(
        new_df, lambda state_df: latest_per_key(state_df, keys, order)
    ).read_sealed()


def append_snapshots(
    df: DataFrame, path: str, run: str = "run_at", row_id: str | None = None
) -> DataFrame:
    """Append each run's rows, partitioned by ``run_date`` and ``run_hour``; return the stored data.

    Existing files are never modified. Only missing rows are appended, so replaying a run is a
    no-op and retrying a partially written run completes it. Rows are matched on ``row_id`` if
    given, otherwise on all columns, preserving duplicate counts.
    """
    partition_by = ["run_date", "run_hour"]
    df = add_date_hour(df, run, *partition_by)
    existing_df = read_date_partitions(path, df, partition_by, "run_date")
    if not existing_df.inputFiles():
        new_df = df
    elif row_id:
        new_df = lookup_join(
            df, existing_df.select(run, row_id).distinct(), [run, row_id], "left_anti"
        )
    else:
        new_df = df.exceptAll(existing_df.select(*df.columns))
    write_partitions(new_df, path, partition_by, "append")
    return read_dataset(df.sparkSession, path, df.schema)
