"""Parquet output tables for the jobs.

Each write goes to a new directory and becomes visible only once its commit marker exists in `_commits`. As a result,
data is never overwritten, readers never see a partial write, and a batch replayed after a crash can detect
that it was already committed. A table has a single writer at a time, but allows concurrent reads and compaction.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from tillstream.operators.ranking import get_latest_per_key
from tillstream.operators.skew import MAX_BROADCAST_ROWS, group_hash, prefilter_by_keys
from tillstream.sources import files
from tillstream.sources.scratch import write_parquet

VERSION = "_version"
TOMBSTONE_COLUMN = "_removed"
NUM_BUCKETS = 32


class TableUnavailable(RuntimeError):
    """Raised when a table is missing or unreadable."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema.

    If `key` is set, rows are deduplicated by key, keeping the highest `precedence` and breaking ties by latest write.
    If `bucket_by` is set, the table is hash-partitioned on that column, and lookups scan only the matching buckets.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    precedence: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None

    @property
    def schema(self) -> str:
        return _ddl(self.columns)


def _ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.select(*(col(name).cast(dtype) for name, dtype in columns.items()))


class _Commit(NamedTuple):
    """A committed directory holding one write's rows (a delta) or, if `is_base`, a full snapshot as of that write."""

    number: int
    is_base: bool
    rows: int
    folder: str
    label: str

    @classmethod
    def parse(cls, marker: str) -> Self:
        number, commit_type, row_count, folder, label = marker.split("-", 4)
        return cls(int(number), commit_type == "base", int(row_count), folder, label)

    @property
    def marker(self) -> str:
        return f"{self.number:012d}-{'base' if self.is_base else 'add'}-{self.rows}-{self.folder}-{self.label}"


class ParquetTable:
    """Base class for append-only and keyed tables, providing versioned, labelled commits."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{folder.rstrip('/')}/{spec.name}"

    def __str__(self) -> str:
        return self.path

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._last().number

    def holds(self, label: str) -> bool:
        """Return whether the latest labelled commit has this label. A stream only ever replays its last batch."""
        return bool(label) and self._last().label == label

    def compact(self) -> None:
        """Rewrite the table into a single directory, dropping superseded and deleted rows."""
        commits = self._commits()
        if len(commits) > 1:
            self._write(
                self._current(commits),
                commits[-1].number,
                commits[-1].label,
                is_base=True,
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories for a retention policy to delete once too old to be in use."""
        referenced = {commit.folder for commit in self._commits()} | {"_commits"}
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name not in referenced
        ]

    def _stored_columns(self) -> Mapping[str, str]:
        return self.spec.columns

    def _current(self, commits: list[_Commit]) -> DataFrame:
        return self._scan(commits)

    def _commits(self) -> list[_Commit]:
        """Return the latest base snapshot and all subsequent commits."""
        commits = sorted(
            map(_Commit.parse, files.list_names(self.spark, f"{self.path}/_commits"))
        )
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.is_base),
                default=0,
            ) :
        ]

    def _last(self) -> _Commit:
        return max(self._commits(), default=_Commit(0, True, 0, "", ""))

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.spec.bucket_by), lit(NUM_BUCKETS)).alias("bucket")

    def _scan(
        self,
        commits: list[_Commit],
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        if paths and among is not None and self.spec.bucket_by in among.columns:
            buckets = {
                f"bucket={row.bucket}"
                for row in among.select(self._bucket()).distinct().collect()
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in buckets & {*files.list_names(self.spark, path)}
            ]
        reader = self.spark.read.schema(_ddl(self._stored_columns())).option(
            "recursiveFileLookup", "true"
        )
        rows = reader.parquet(*paths)
        if not paths:
            return rows.limit(0)
        rows = rows if where is None else rows.where(where)
        return rows if among is None else prefilter_by_keys(rows, among)

    def _add(self, rows: DataFrame, label: str, is_base: bool = False) -> int:
        last_commit = self._last()
        if label and label == last_commit.label:
            return 0
        number = last_commit.number + 1
        return self._write(
            rows.withColumn(VERSION, lit(number)),
            number,
            label or last_commit.label,
            is_base,
        )

    def _write(self, rows: DataFrame, number: int, label: str, is_base: bool) -> int:
        folder_name = uuid.uuid4().hex
        observation = Observation()
        folder = f"{self.path}/{folder_name}"
        output = conform_to_schema(rows, self._stored_columns())
        partition_cols = []
        if self.spec.bucket_by:
            output = output.select("*", self._bucket()).hint("rebalance", "bucket")
            partition_cols = ["bucket"]
        files.make_folder(self.spark, folder)
        write_parquet(
            output.observe(observation, count("*").alias("rows")),
            folder,
            *partition_cols,
        )
        commit = _Commit(number, is_base, observation.get["rows"], folder_name, label)
        if commit.rows or (is_base and number > 1):
            files.make_marker(self.spark, f"{self.path}/_commits/{commit.marker}")
            self._drop_superseded_markers()
        else:
            files.remove_if_owned(self.spark, folder)
        return commit.rows

    def _drop_superseded_markers(self) -> None:
        """Keep a long-running job's commit log short by deleting its own superseded markers, whoever ran compaction."""
        markers = set(files.list_names(self.spark, f"{self.path}/_commits"))
        for marker in markers - {commit.marker for commit in self._commits()}:
            files.remove_if_owned(self.spark, f"{self.path}/_commits/{marker}")


class AppendTable(ParquetTable):
    """A table without a primary key."""

    def append(self, rows: DataFrame, label: str = "") -> int:
        """Append rows and return the number written. Skip empty input or a label that matches the latest commit."""
        return self._add(rows, label)

    def replace(self, rows: DataFrame) -> int:
        """Replace the table's contents with `rows`."""
        return self._add(rows, "", is_base=True)

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to rows that satisfy `where` and match a row in `among`."""
        return self._scan(self._commits(), where, among)

    def read_last_write(self) -> DataFrame:
        return self._scan(self._commits()[-1:])


class KeyedTable(ParquetTable):
    """A merge-on-read table with one row per key. Each write stores only its own rows.

    Reads deduplicate the keys written since the base snapshot and return the remaining base rows unchanged.
    """

    def upsert(
        self, rows: DataFrame, label: str = "", remove_if: Column | None = None
    ) -> int:
        """Upsert whole rows, deleting the keys of those matching `remove_if`, and return the number of rows written.

        Duplicate input keys are allowed only if the table has a precedence. The first write becomes the base snapshot.
        """
        rows = rows.withColumn(
            TOMBSTONE_COLUMN, lit(False) if remove_if is None else remove_if
        )
        is_first_write = self.is_new()
        if is_first_write and self.spec.precedence:
            rows = get_latest_per_key(rows, self.spec.key, list(self.spec.precedence))
        return self._add(rows, label, is_base=is_first_write)

    def accumulate(
        self, changes: DataFrame, label: str, **aggregates: Callable[[str], Column]
    ) -> int:
        """Merge changes into an aggregate table, summing each value column unless overridden in `aggregates`.

        Writes a full snapshot, so the next update reads no history. The label prevents double counting on replay.
        """
        value_cols = (name for name in self.spec.columns if name not in self.spec.key)
        agg_exprs = [
            aggregates.get(name, F.sum)(name).alias(name) for name in value_cols
        ]
        combined = self.read().unionByName(
            conform_to_schema(changes, self.spec.columns)
        )
        return self.replace(combined.groupBy(*self.spec.key).agg(*agg_exprs), label)

    def replace(self, rows: DataFrame, label: str = "") -> int:
        """Replace the table's contents with `rows`, which must be unique by key. Later upserts take precedence."""
        null_precedence = {name: lit(None) for name in self.spec.precedence}
        return self._add(
            rows.withColumns({**null_precedence, TOMBSTONE_COLUMN: lit(False)}),
            label,
            is_base=True,
        )

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, applying any filters before deduplication.

        `among` contains key column values. If `where` matches a row, it must also match later versions of that key.
        """
        return self.read_versioned(where, among).drop(VERSION)

    def read_versioned(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but include the version at which each row was written."""
        return self._current(self._commits(), where, among).select(
            *self.spec.columns, VERSION
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return the current rows written after `version`. Unchanged keys are filtered out before the shuffle."""
        if not version:
            return self.read()
        is_newer = col(VERSION) > version
        changes = self._scan(
            [commit for commit in self._commits() if commit.number > version], is_newer
        )
        return (
            self.read_versioned(among=changes.select(*self.spec.key))
            .where(is_newer)
            .drop(VERSION)
        )

    def _stored_columns(self) -> Mapping[str, str]:
        return {
            **self.spec.columns,
            **self.spec.precedence,
            VERSION: "bigint",
            TOMBSTONE_COLUMN: "boolean",
        }

    def _current(
        self,
        commits: list[_Commit],
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        base, deltas = commits[:1], commits[1:]
        if not deltas:
            rows = self._scan(base, where, among)
        elif (
            among is None
            and sum(commit.rows for commit in deltas) <= MAX_BROADCAST_ROWS
        ):
            rows = self._patched(self._scan(base, where), self._scan(deltas, where))
        else:
            rows = self._winners(self._scan(commits, where, among))
        return rows.where(~col(TOMBSTONE_COLUMN))

    def _patched(self, base: DataFrame, later: DataFrame) -> DataFrame:
        """Merge deltas into the base snapshot, shuffling only the base rows whose key hash matches a delta row."""
        key_hash = group_hash(self.spec.key)
        delta_hashes = broadcast(later.select(key_hash.alias("_touched")))
        matched, unmatched = (
            base.join(delta_hashes, key_hash == col("_touched"), how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self._winners(matched.unionByName(later)))

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.spec.key, [*self.spec.precedence, VERSION])
