"""Test helpers for building inputs, comparing results and inspecting query plans."""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.schemas import RESPONSES


class StageRowCounts(NamedTuple):
    """The number of rows that a stage read from files and from shuffles."""

    scanned: int
    shuffled: int


def create_df(
    spark: SparkSession, rows: list[tuple] | list[dict], schema: str
) -> DataFrame:
    """Create a local DataFrame, which unlike a parallelized list needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def responses(
    spark: SparkSession, *payloads: object, feed: str = "blue", first_id: int = 0
) -> DataFrame:
    """Build a log with one successful response per payload, serializing dicts and lists as JSON."""
    run_at = datetime(2024, 3, 1)
    texts = [
        json.dumps(body) if isinstance(body, dict | list) else body for body in payloads
    ]
    rows = [
        (response_id, response_id, 1, feed, run_at, run_at, 10, 200, None, text)
        for response_id, text in enumerate(texts, first_id)
    ]
    return create_df(spark, rows, RESPONSES)


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that can be counted but raises an error when ``column`` is evaluated."""
    failing_expr = when(isnotnull(column), raise_error("disk full")).otherwise(
        col(column)
    )
    return df.withColumn(column, failing_expr)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows into a sorted list of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match in any order; NaN equals NaN and floats must agree to nine digits."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert (
            is_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert _layout(actual_table) == _layout(
        expected_table
    ), f"{_layout(actual_table)} is not {_layout(expected_table)}"
    assert_rows(actual_table, to_sorted_tuples(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's current physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def measure_stage_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageRowCounts]:
    """Run ``action`` and return the input and shuffle read row counts for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark quickly evicts skipped stages from the status store.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = map(store.lastStageAttempt, retained_stage_ids)
    return [
        StageRowCounts(stage.inputRecords(), stage.shuffleReadRecords())
        for stage in stages
    ]


def data_files(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet data file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def stored_columns(folder: Path | str) -> set[str]:
    """Return the column names stored in the Parquet files under ``folder``."""
    return {name for path in data_files(folder) for name in pq.read_schema(path).names}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype) or pa.types.is_large_list(dtype):
            return f"list<{format_type(dtype.value_type)}>"
        return str(dtype).removeprefix("large_")

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact_keys = [
        (value is not None, value) if type(value) is not float else (True,)
        for value in row
    ]
    float_keys = [
        (True, 0) if math.isnan(x) else (False, x) for x in row if type(x) is float
    ]
    return exact_keys, float_keys


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
