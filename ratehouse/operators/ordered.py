"""Window functions over skewed groups that may be too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a hot key can hold a third of a
table. ``OrderedGroups`` salts such groups by range: it splits each into contiguous slices, runs the
window within each slice, and carries state between slices through a summary table with one row per
slice. Split points are sampled, but they only affect load balancing: no rows are dropped, and the
result does not depend on them. If no group is oversized, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    equal_null,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from ratehouse.functions.columns import ColumnOrName, all_of, quoted
from ratehouse.session import get_shuffle_partitions
from ratehouse.sources.scratch import cached, materialize

# Groups with up to this many rows are never split, however small the table is.
WHOLE_GROUP_ROWS_CONF = "spark.ratehouse.wholeGroupRows"
_DEFAULT_WHOLE_GROUP_ROWS = 20_000

# Number of samples and slices per partition of the target size.
_SAMPLES_PER_SHARE = 128
_SLICES_PER_SHARE = 4

# Group size estimation keeps this many rows per partition, then samples at a decreasing rate.
_FULLY_SAMPLED_ROWS = 2048

_SLICE = "_slice"
_FIRST_SLICE = "_first_slice"
_TASK = "_task"
_CUTS = "_cuts"


@dataclass(frozen=True)
class WindowColumn:
    """A window function decomposed into three phases so it can be evaluated per slice.

    ``summarize`` aggregates one slice, given the sort key. ``carry`` derives each slice's carried
    state from the summaries, given a window over the group's slices. ``finish`` computes the result
    from a window over the slice and the carried state, which is null for unsplit groups.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[WindowSpec, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _lag_or_lead(function_name: str, value: ColumnOrName, default: Column) -> Column:
    """Call ``lag`` or ``lead`` by name, as their Python wrappers accept only a constant default."""
    return call_function(function_name, value, lit(1), default)


def lag_value(value: ColumnOrName) -> WindowColumn:
    """Return the previous row's value, or null for the first row of a group."""
    return WindowColumn(
        lambda sort_key: max_by(value, sort_key),
        lambda last, summary_window: lag(last).over(summary_window),
        lambda window, carried: _lag_or_lead("lag", value, carried).over(window),
    )


def lead_value(value: ColumnOrName) -> WindowColumn:
    """Return the next row's value, or null for the last row of a group."""
    return WindowColumn(
        lambda sort_key: min_by(value, sort_key),
        lambda first, summary_window: lead(first).over(summary_window),
        lambda window, carried: _lag_or_lead("lead", value, carried).over(window),
    )


def position() -> WindowColumn:
    """Return the 1-based row number within the group as a ``bigint``."""
    return WindowColumn(
        lambda sort_key: F.count("*"),
        lambda slice_size, summary_window: F.sum(slice_size).over(
            _before(summary_window)
        ),
        lambda window, carried: row_number().over(window)
        + zeroifnull(carried.cast("bigint")),
    )


def last_non_null(value: ColumnOrName) -> WindowColumn:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowColumn(
        lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        lambda last, summary_window: F.last(last, True).over(_before(summary_window)),
        lambda window, carried: coalesce(
            F.last(value, True).over(_so_far(window)), carried
        ),
    )


def max_before(value: ColumnOrName) -> WindowColumn:
    """Return the running maximum over the preceding rows."""
    return WindowColumn(
        lambda sort_key: F.max(value),
        lambda slice_max, summary_window: F.max(slice_max).over(
            _before(summary_window)
        ),
        lambda window, carried: greatest(F.max(value).over(_before(window)), carried),
    )


def sum_before(value: ColumnOrName) -> WindowColumn:
    """Return the running sum over the preceding rows, or 0 for the first row of a group."""
    return WindowColumn(
        lambda sort_key: F.sum(value),
        lambda slice_sum, summary_window: F.sum(slice_sum).over(
            _before(summary_window)
        ),
        lambda window, carried: (
            zeroifnull(F.sum(value).over(_before(window))) + zeroifnull(carried)
        ),
    )


def group_max(value: ColumnOrName) -> WindowColumn:
    """Return the maximum over the entire group."""
    return _group_total(F.max, value)


def group_sum(value: ColumnOrName) -> WindowColumn:
    """Return the sum over the entire group."""
    return _group_total(F.sum, value)


def _group_total(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> WindowColumn:
    return WindowColumn(
        lambda sort_key: agg_func(value),
        lambda partial, summary_window: agg_func(partial).over(
            _unbounded_frame(summary_window)
        ),
        lambda window, carried: coalesce(
            carried, agg_func(value).over(_unbounded_frame(window))
        ),
    )


def _slice_boundary_state(value_col: str, start_col: str, until: str) -> WindowColumn:
    """Compute the state needed to merge runs of equal ``value_col`` across slice boundaries.

    ``continues`` is true if the slice's first run extends the previous slice's last run, ``shift``
    is the offset for its run numbers, and ``next_start`` is the start of the next new run, where
    the slice's last run ends.
    """

    def summarize(sort_key: Column) -> Column:
        first_run = (
            min_by(name, sort_key).alias(name) for name in (value_col, start_col, until)
        )
        return struct(
            *first_run,
            max_by(value_col, sort_key).alias("_last"),
            F.count("*").alias("_size"),
        )

    def carry(summary: Column, summary_window: WindowSpec) -> Column:
        previous = lag(summary).over(summary_window)
        continues = previous.isNotNull() & previous["_last"].eqNullSafe(
            summary[value_col]
        )
        cumulative_runs = F.sum(summary["_size"] - continues.cast("int")).over(
            _so_far(summary_window)
        )
        new_run_start = when(continues, summary[until]).otherwise(summary[start_col])
        return struct(
            continues.alias("continues"),
            (cumulative_runs - summary["_size"]).alias("shift"),
            F.min(new_run_start)
            .over(_before(summary_window.orderBy(desc(_SLICE))))
            .alias("next_start"),
        )

    return WindowColumn(summarize, carry, lambda window, carried: carried)


@dataclass(frozen=True)
class _SplitPoints:
    """Sorted split ``points`` per large group, their maximum count (``most``) and the task count."""

    points: DataFrame
    most: int
    tasks: int


@dataclass(frozen=True)
class GroupSplits:
    """Split points for a table's large groups, reusable for any rows derived from that table."""

    cuts: _SplitPoints | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Compute split points by sampling the key and order columns in one pass."""
        return cls(_find_split_points(df, keys, order))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Chained operations share one shuffle."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cuts: _SplitPoints | None
    _shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | GroupSplits | None = None,
    ) -> Self:
        """Group by ``keys`` and sort by ``order`` (ascending, nulls first), which must have no ties.

        This samples the key and order columns in one pass. If ``df`` is expensive to compute, pass
        the cheaper DataFrame it is aggregated or filtered from as ``sized_by``. ``df`` is then
        computed only once, and materialized if slicing has to read it again. ``sized_by`` also
        accepts precomputed ``GroupSplits`` for the same keys and order, which skips the sampling.
        """
        if not keys:
            raise ValueError("name at least one key column")
        if isinstance(sized_by, GroupSplits):
            splits = sized_by.cuts
        else:
            splits = _find_split_points(
                df if sized_by is None else sized_by, keys, order
            )
        if splits:
            df = _assign_slices(df, keys, order, splits)
            if sized_by is not None:
                df = materialize(df, "slices")
        return cls(df, tuple(keys), tuple(order), splits)

    @classmethod
    def by_slice(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        group_splits: GroupSplits,
    ) -> Self:
        """Like ``of``, but treat each slice as a separate group until ``join_stretches`` is called.

        No state is carried between slices, so the input is read once and not materialized.
        """
        if splits := group_splits.cuts:
            df = _assign_slices(df, keys, order, splits).repartitionById(
                splits.tasks, _TASK
            )
            keys = (_SLICE, *keys, _TASK, _FIRST_SLICE)
        return cls.of(df, keys, order, sized_by=GroupSplits(cuts=None))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slicing columns."""
        return self._rows.drop(_SLICE, _FIRST_SLICE, _TASK)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows. Window columns added later see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def drop(self, *names: str) -> Self:
        """Drop the given columns, which must not be key or order columns."""
        return replace(self, _rows=self._rows.drop(*names))

    def add(self, **columns: WindowColumn) -> Self:
        """Add window columns under the given names."""
        df, partition_cols = self._rows, self._keys
        carried = dict.fromkeys(columns, lit(None))
        if self._cuts:
            if not self._shuffled:
                df = df.repartitionById(self._cuts.tasks, _TASK)
            df = df.join(broadcast(self._carried(columns)), _SLICE, "left")
            carried = {name: col(_carried_name(name)) for name in columns}
            # The last two columns are determined by the others. Including them lets Spark reuse
            # the shuffle, and lets the next summary filter out unsplit groups before sorting.
            partition_cols = (_SLICE, *partition_cols, _TASK, _FIRST_SLICE)
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        results = {
            name: column.finish(window, carried[name])
            for name, column in columns.items()
        }
        df = df.withColumns(results).drop(*map(_carried_name, columns))
        return replace(self, _rows=df, _shuffled=True)

    def join_stretches(self, value_col: str, number: str, until: str) -> DataFrame:
        """Merge runs of equal ``value_col`` across the slice boundaries created by ``by_slice``.

        Each row starts a run and holds its run ``number`` and the next run's start, ``until``, both
        local to its slice. The rows are materialized and then corrected using one summary per
        slice, with no full-table sort or shuffle. The sort key must be a single non-null column.
        """
        if _SLICE not in self._keys:
            return self.rows
        (start_col,) = self._order
        materialized = replace(
            self, _rows=materialize(self._rows.drop(_TASK), "stretches")
        )
        boundaries = materialized._carried(
            {"joint": _slice_boundary_state(value_col, start_col, until)}
        )
        boundary = col(_carried_name("joint"))
        corrected_cols = {
            number: col(number) + zeroifnull(boundary["shift"]),
            until: coalesce(until, boundary["next_start"]),
        }
        return (
            materialized._rows.join(broadcast(boundaries), _SLICE, "left")
            .where((col(number) > 1) | ~boundary["continues"].eqNullSafe(True))
            .withColumns(corrected_cols)
            .select(*map(quoted, self.rows.columns))
        )

    def _carried(self, columns: dict[str, WindowColumn]) -> DataFrame:
        """Return one row per slice of a split group, with the state carried from other slices."""
        columns_by_alias = {
            _carried_name(name): column for name, column in columns.items()
        }
        sort_key = struct(*self._order)
        summaries = (
            self._rows.where(isnotnull(_FIRST_SLICE))
            .groupBy(_SLICE)
            .agg(
                F.max(_FIRST_SLICE).alias(_FIRST_SLICE),
                *(
                    column.summarize(sort_key).alias(name)
                    for name, column in columns_by_alias.items()
                ),
            )
        )
        summary_window = Window.partitionBy(_FIRST_SLICE).orderBy(_SLICE)
        carried = [
            column.carry(col(name), summary_window).alias(name)
            for name, column in columns_by_alias.items()
        ]
        return summaries.select(_SLICE, *carried)


def _carried_name(name: str) -> str:
    return f"_carried_{name}"


def _find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SplitPoints | None:
    """Choose split points for large groups and number their slices consecutively from 1.

    Return ``None`` unless some group exceeds the target partition size. The row count is not known
    in advance, so each sampled row is weighted by the number of rows it represents. The size of the
    sorted sample and the number of slices are fixed multiples of the shuffle partition count.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df.sparkSession)
    split_threshold = int(
        spark.conf.get(WHOLE_GROUP_ROWS_CONF, str(_DEFAULT_WHOLE_GROUP_ROWS))
    )
    index_in_partition = monotonically_increasing_id() % 2**33
    weight = greatest(index_in_partition / _FULLY_SAMPLED_ROWS, lit(1.0)).alias(
        "_weight"
    )
    with cached(
        df.select(*keys, *order, weight).where("rand(0) * _weight < 1")
    ) as sample:
        estimated_rows = round(sample.agg(F.sum("_weight")).first()[0] or 0)
        target_size = max(
            split_threshold, estimated_rows // num_partitions, _SLICES_PER_SHARE
        )
        if estimated_rows <= target_size:
            return None

        min_weight = target_size / _SAMPLES_PER_SHARE
        slice_size = target_size / _SLICES_PER_SHARE
        cumulative_weight = F.sum("_weight").over(
            _so_far(Window.partitionBy(*keys).orderBy(*order))
        )
        splits_df = (
            sample.where(rand(2**32) * min_weight < col("_weight"))
            .withColumn("_weight", greatest("_weight", lit(min_weight)))
            .withColumn("_so_far", cumulative_weight)
            .where(col("_so_far") % slice_size < col("_weight"))
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order))).alias(_CUTS))
        )
        splits_table = splits_df.toArrow()
    split_counts = [len(points) for points in splits_table[_CUTS]]
    if max(split_counts, default=0) < _SLICES_PER_SHARE:
        return None
    first_slice_ids = accumulate((count + 1 for count in split_counts[:-1]), initial=1)
    numbered_splits = splits_table.append_column(
        _FIRST_SLICE, pa.array(first_slice_ids, pa.int32())
    )
    schema = StructType([*splits_df.schema, StructField(_FIRST_SLICE, IntegerType())])
    num_tasks = min(num_partitions, estimated_rows * _SLICES_PER_SHARE // target_size)
    return _SplitPoints(
        spark.createDataFrame(numbered_splits, schema), max(split_counts), num_tasks
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], splits: _SplitPoints
) -> DataFrame:
    """Find each row's slice by binary search and assign slices to tasks round-robin.

    Unsplit groups use a negative hash as their slice ID, which matches no summary and sorts cheaply.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        equal_null(key, alias) for key, alias in key_aliases.items()
    )
    points = broadcast(splits.points.withColumnsRenamed(key_aliases))
    df = (
        df.join(points, join_condition, "left")
        .drop(*key_aliases.values())
        .withColumn(_SLICE, lit(0))
    )

    sort_key = f"struct({', '.join(map(quoted, order))})"
    for bit in reversed(range(splits.most.bit_length())):
        candidate = f"{_SLICE} + {2**bit}"
        step = f"if(try_element_at({_CUTS}, {candidate}) < {sort_key}, {candidate}, {_SLICE})"
        df = df.withColumn(_SLICE, expr(step))

    slice_id = coalesce(
        col(_FIRST_SLICE) + col(_SLICE), F.hash(*keys).bitwiseOR(-(2**31))
    )
    return (
        df.withColumn(_SLICE, slice_id)
        .withColumn(_TASK, pmod(_SLICE, splits.tasks))
        .drop(_CUTS)
    )
