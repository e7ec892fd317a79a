"""Helpers for running this package's NumPy code on executors and accessing shared files."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from threading import Lock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ratehouse.session import default_settings
from ratehouse.sources.files import remove_at_exit, write_bytes
from ratehouse.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_ARCHIVE_NAME = "ratehouse-tasks.zip"
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library in case executors lack it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to 4 MB.

    Spark holds several off-heap copies of each batch, and by default a batch can reach 64 MB.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
    )


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, if not already shipped."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive distributed by spark-submit.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        staging_dir = new_scratch_path(spark, "library")
        write_bytes(spark, f"{staging_dir}/{_ARCHIVE_NAME}", _zip_package(package_dir))
        remove_at_exit(spark, staging_dir)
        sc.addPyFile(f"{staging_dir}/{_ARCHIVE_NAME}")


def split_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches so each holds about ``target_bytes`` of ``text``, plus at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def mounted_path(uri: str) -> str | None:
    """Return the local filesystem path for a URI, or None if the URI is not local."""
    parts = urlparse(uri)
    return parts.path if parts.scheme in ("", "file") else None


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path of a shared file, for use inside a task."""
    path = mounted_path(uri)
    return (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(uri)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
