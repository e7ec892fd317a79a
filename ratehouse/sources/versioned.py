"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, which loses data if the write reads from the same
table or fails. Instead, each write goes to a new directory, and a small commit file then lists the
directories that make up the table. Files are never modified or deleted.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratehouse.functions.columns import Schema, as_struct_type
from ratehouse.operators.cleaning import conform_to_schema
from ratehouse.sources.files import CommitLog, exists, qualify_path
from ratehouse.sources.lake import empty_frame, write_partitions

_log = logging.getLogger(__name__)

_SEALED_COLUMN = "is_sealed"
_DATA_PREFIX = "data/"

# Maximum sealed directories listed per commit. The rest are referenced via an earlier commit.
_MAX_LISTED_FOLDERS = 16


class VersionedTable:
    """A table of *open* rows, which commits rewrite, and *sealed* rows, which are append-only.

    Extra keyword arguments to the write methods are stored as *notes*: JSON commit metadata, such
    as the loads applied so far. Notes are committed atomically with the data, so an interrupted job
    can resume exactly where it stopped. Pass a callable for a note that depends on the write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = CommitLog(spark, f"{path}/_commits")

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist."""
        return self._commits.number

    @property
    def notes(self) -> dict:
        """The commit metadata, with the latest value of each note."""
        return self._head["notes"]

    def past_notes(self) -> Iterator[dict]:
        """Iterate over the notes of every version, oldest first."""
        return (self._commits.entry(i + 1)["notes"] for i in range(self.version))

    def last_notes_where(self, predicate: Callable[[dict], bool]) -> dict:
        """Return the latest notes matching ``predicate``. All earlier versions must match too."""
        commit = self._commits.last_where(lambda entry: predicate(entry["notes"]))
        return commit["notes"] if commit else {}

    def note(self, **notes) -> Self:
        """Record notes in a metadata-only commit."""
        return self._commit(notes)

    def create(self, schema: Schema, **notes) -> Self:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._commit(notes, as_struct_type(schema))
        return self

    def adopt(self, dataset_path: str, **notes) -> Self:
        """Create the table from a Parquet dataset, without copying it, unless the table exists."""
        if not self.version:
            schema = self.spark.read.parquet(dataset_path).schema
            self._commit(notes, schema, open=[qualify_path(self.spark, dataset_path)])
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of ``version`` (default: latest). Later commits do not affect it."""
        commit = self._head if version is None else self._commits.entry(version)
        open_df = self._scan(commit, "open")
        return (
            open_df.unionByName(self._scan(commit, "sealed"))
            if commit["sealed"]
            else open_df
        )

    def read_open(self) -> DataFrame:
        """Read the open rows, which the next ``revise`` replaces."""
        return self._scan(self._head, "open")

    def read_sealed(self) -> DataFrame:
        """Read the sealed rows, which ``revise`` and ``append`` never rewrite."""
        return self._scan(self._head, "sealed")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = (), **notes) -> Self:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        folder = self._write(df, partition_by)
        return self._commit(notes, df.schema, open=[folder], sealed=[], earlier=None)

    def replace_parts(self, open_df: DataFrame, sealed: DataFrame, **notes) -> Self:
        """Overwrite the open and sealed rows in one commit. Each part can be read separately."""
        open_df = self._in_layout(open_df)
        sealed = self._in_layout(sealed)
        folders = {"open": [self._write(open_df)], "sealed": [self._write(sealed)]}
        return self._commit(notes, open_df.schema, **folders, earlier=None)

    def append(
        self,
        df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame] | None = None,
        **notes,
    ) -> Self:
        """Append sealed rows. ``summarize`` maps ``df`` plus the open rows to the new open rows."""
        df = self._in_layout(df)
        folder = self._write(df)
        open_folders = self._head["open"]
        if summarize:
            combined_df = self._scan(
                self._head | {"open": [*open_folders, folder]}, "open"
            )
            open_folders = [self._write(self._in_layout(summarize(combined_df)))]
        return self._commit(
            notes, df.schema, open=open_folders, **self._sealing([folder])
        )

    def revise(self, df: DataFrame, seal: Column, **notes) -> Self:
        """Overwrite the open rows with ``df``, sealing those that match the ``seal`` condition."""
        df, folder = self._in_layout(df), _new_data_path()
        flagged_df = df.withColumn(_SEALED_COLUMN, seal.eqNullSafe(True))
        flagged_df.write.partitionBy(_SEALED_COLUMN).parquet(self._resolve(folder))

        def find_partition(flag: str) -> list[str]:
            partition_path = f"{folder}/{_SEALED_COLUMN}={flag}"
            return (
                [partition_path]
                if exists(self.spark, self._resolve(partition_path))
                else []
            )

        return self._commit(
            notes,
            df.schema,
            open=find_partition("false"),
            **self._sealing(find_partition("true")),
        )

    def compact(self) -> Self:
        """Compact the sealed rows of many small commits into one directory of well-sized files."""
        sealed_df = self.read_sealed().hint("rebalance")
        return self._commit({}, sealed=[self._write(sealed_df)], earlier=None)

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """List the table-managed directories not referenced by the last ``keep`` versions.

        This does not delete them. Expire them once no reader can still be using an older version.
        """
        last_used = {}
        for version in range(1, self.version + 1):
            commit = self._commits.entry(version)
            last_used |= dict.fromkeys(
                commit["open"] + self._folders(commit, "sealed"), version
            )
        stale = [
            folder
            for folder, last in last_used.items()
            if last <= self.version - max(keep, 1)
        ]
        return [
            self._resolve(folder) for folder in stale if folder.startswith(_DATA_PREFIX)
        ]

    @property
    def _head(self) -> dict:
        return self._commits.latest or {
            "schema": None,
            "open": [],
            "sealed": [],
            "notes": {},
        }

    def _in_layout(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema so it can be read together with existing data."""
        return (
            conform_to_schema(df, StructType.fromJson(self._head["schema"]))
            if self.version
            else df
        )

    def _resolve(self, folder: str) -> str:
        """Return the full path. Table-managed paths are relative so the table can be moved."""
        return f"{self.path}/{folder}" if folder.startswith(_DATA_PREFIX) else folder

    def _scan(self, commit: dict, part: str) -> DataFrame:
        if commit["schema"] is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        if not commit[part]:
            return empty_frame(self.spark, schema)
        paths = map(self._resolve, self._folders(commit, part))
        return self.spark.read.schema(schema).parquet(*paths).to(schema)

    def _folders(self, commit: dict, part: str) -> list[str]:
        folders = list(commit[part])
        while part == "sealed" and commit.get("earlier"):
            commit = self._commits.entry(commit["earlier"])
            folders += commit["sealed"]
        return folders

    def _sealing(self, folders: list[str]) -> dict:
        """Return the commit fields that add ``folders`` to the sealed data."""
        if folders and len(self._head["sealed"]) >= _MAX_LISTED_FOLDERS:
            return {"sealed": folders, "earlier": self.version}
        return {"sealed": self._head["sealed"] + folders}

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = _new_data_path()
        if partition_by:
            write_partitions(df, self._resolve(folder), partition_by, "error")
        else:
            df.write.parquet(self._resolve(folder))
        return folder

    def _commit(self, notes: dict, schema: StructType | None = None, **changes) -> Self:
        if schema is not None:
            changes["schema"] = schema.toNullable().jsonValue()
        notes = {
            key: value() if callable(value) else value for key, value in notes.items()
        }
        self._commits.write(self._head | changes | {"notes": self.notes | notes})
        _log.info("committed version %d of %s", self.version, self.path)
        return self


def _new_data_path() -> str:
    return _DATA_PREFIX + uuid.uuid4().hex
