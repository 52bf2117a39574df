"""A Parquet table with atomic, idempotent writes.

Each write goes to a new versioned directory and is committed only once its marker file exists, so readers never
see a partial write. A streaming job passes its batch number as the version, which makes a replayed batch
a no-op. Directories are never rewritten or deleted; those before the latest snapshot may be archived.
Only one writer at a time is supported.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from twinsift.sources import files

COMMIT_MARKER = "_COMMITTED"
CHANGES, SNAPSHOT = "changes", "snapshot"

DataFrameCheck = Callable[[DataFrame], object]


class _Write(NamedTuple):
    version: int
    kind: str
    folder: str


class VersionedTable:
    """A table that appends rows, or upserts on ``keys``. ``precedence`` lists sort orders applied before recency."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        precedence: Sequence[Column] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.precedence = precedence
        self.compact_after = compact_after
        self._schema: StructType | None = None
        self._written: int | None = None

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there are no commits."""
        commits = self._live_writes()
        return commits[-1].version if commits else None

    @property
    def next_version(self) -> int:
        """The lowest writable version. Needs no file listing after this instance's first write."""
        latest = self.version if self._written is None else self._written
        return 0 if latest is None else latest + 1

    def replace(self, df: DataFrame, check: DataFrameCheck | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``check`` validates the written rows before they become visible; if it raises, nothing is committed.
        """
        self._write(df, self.next_version, SNAPSHOT, check)
        return self.read()

    def add(self, df: DataFrame, version: int) -> None:
        """Append or upsert rows, one per key, unless ``version`` is already committed."""
        if version < self.next_version:
            return
        self._write(df, version, CHANGES)
        if self.keys and len(self._live_writes()) > self.compact_after:
            self._write(self.read(), version, SNAPSHOT)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        commits = self._live_writes()
        if not self.keys or len(commits) <= 1:
            return self._scan(commits)
        commit_dfs = [
            self._scan([commit]).withColumn("_version", lit(commit.version))
            for commit in commits
        ]
        # A key has at most one row per active commit, so window partitions stay small.
        window = Window.partitionBy(*self.keys).orderBy(
            *self.precedence, desc("_version")
        )
        ranked = reduce(DataFrame.unionByName, commit_dfs).withColumn(
            "_rank", row_number().over(window)
        )
        return ranked.filter("_rank = 1").drop("_rank", "_version")

    def read_with_replaced(self) -> DataFrame:
        """Read the table including rows superseded since the last snapshot, which avoids a shuffle."""
        return self._scan(self._live_writes())

    def stream(self) -> DataFrame:
        """Return a stream that emits the rows of the latest commit once."""
        return self.spark.readStream.schema(self.read().schema).parquet(
            self._live_writes()[-1].folder
        )

    def _scan(self, commits: Sequence[_Write]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"No finished write in table {self.path}")
        self._schema = (
            self._schema or self.spark.read.parquet(commits[-1].folder).schema
        )
        return self.spark.read.schema(self._schema).parquet(
            *[commit.folder for commit in commits]
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        check: DataFrameCheck | None = None,
    ) -> None:
        folder = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        if check:
            check(self.spark.read.schema(df.schema).parquet(folder))
        files.write_text(self.spark, f"{folder}/{COMMIT_MARKER}", "")
        self._schema, self._written = df.schema, version

    def _live_writes(self) -> list[_Write]:
        """List the active commits, one per version: the latest snapshot and the changes after it."""
        commits: dict[int, _Write] = {}
        for marker in files.glob(self.spark, f"{self.path}/*/{COMMIT_MARKER}"):
            folder = marker.rpartition("/")[0]
            version, kind, _ = folder.rpartition("/")[2].split("-")
            if kind == SNAPSHOT:
                commits.clear()
            commits[int(version)] = _Write(int(version), kind, folder)
        return list(commits.values())
