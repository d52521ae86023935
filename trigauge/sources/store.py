"""Datasets with atomic commits on a plain file system.

Every write goes to a new ``_store/commit=N`` folder and becomes visible only once it has a marker
under ``_commits``. Replacing an output adds a commit that supersedes the earlier ones; no data is
overwritten or deleted. Concurrent writers are not supported.

Spark and Hadoop skip names that begin with an underscore, so outputs meant for external tools are
*published*: superseded commits move back into ``_store``, then the completed commit moves to
``commit=N`` under the root. Reading the folder directly never exposes superseded or partial data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract
from pyspark.sql.types import IntegerType, StructField, StructType

from trigauge.plans.ordered import last_row_per_group
from trigauge.plans.scratch import create_local_table
from trigauge.plans.skew import SHARD_COL, HotKeys, lookup
from trigauge.sources.filesystem import Location

SHARDS_PER_FILE = 10

_COMMIT_MARKERS_FOLDER = "_commits"
_HIDDEN_STORE_FOLDER = "_store"
_COMMIT_PREFIX = "commit="
_DEFAULT_LABEL = "write"
# Commit number assigned to files that existed at a path before its first commit.
_PREEXISTING_FILES_COMMIT = 0


class Commit(NamedTuple):
    """A single write, which supersedes earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    label: str
    root: str

    @property
    def path(self) -> str:
        """The write path, where the data remains unless the commit is published."""
        return f"{self.root}/{_HIDDEN_STORE_FOLDER}/{_commit_folder_name(self.number)}"

    @property
    def published_path(self) -> str:
        """The data path while the commit is published."""
        return f"{self.root}/{_commit_folder_name(self.number)}"

    @property
    def span(self) -> int:
        """The number of commits this one covers, including itself."""
        return self.number - self.since + 1


class Output:
    """A folder of commits in any file format. If the path is a file, ``<file>.d`` is used.

    Markers are looked up by commit number rather than listed, so read and write costs do not grow
    with the number of superseded commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        if self._root.exists() and not self._root.is_folder():
            self._root = Location(spark, f"{self._root}.d")
        self.path = str(self._root)
        self._finished: dict[int, Commit] = {}
        self._started = 0

    def started(self) -> int:
        """Return the number of started commits, which are numbered consecutively from 1."""
        step = 1
        while step:
            if self._markers(self._started + step).exists():
                self._started, step = self._started + step, 2 * step
            else:
                step //= 2
        return self._started

    def history(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(filter(None, map(self._if_finished, range(1, self.started() + 1))))

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        active_commits, number = [], self.started()
        while number > 0:
            if commit := self._if_finished(number):
                active_commits.append(commit)
            number = (commit.since if commit else number) - 1
        return active_commits[::-1]

    def superseded(self) -> list[str]:
        """Return superseded and incomplete commit folders, which a retention policy may delete."""
        active_paths = {commit.path for commit in self.current()}
        paths = (
            f"{self.path}/{_HIDDEN_STORE_FOLDER}/{name}"
            for name in self._at(_HIDDEN_STORE_FOLDER).names()
        )
        return [path for path in paths if path not in active_paths]

    def folders(self) -> list[str]:
        """Return the data paths of the :meth:`current` commits."""
        root_entries = set(self._root.names())
        return [
            (
                commit.published_path
                if _commit_folder_name(commit.number) in root_entries
                else commit.path
            )
            for commit in self.current()
        ]

    @contextmanager
    def commit(
        self,
        label: str = _DEFAULT_LABEL,
        since: int | None = None,
        publish: bool = False,
    ) -> Iterator[Commit]:
        """Yield a new commit and mark it complete if the block does not raise.

        Appends by default. If ``since`` is set, supersedes all commits from that number onward.
        """
        number = self.started() + 1
        commit = Commit(number, number if since is None else since, label, self.path)
        self._markers(number).create_folder()
        yield commit
        (self._markers(number) / f"{commit.since}.{label}").create_marker()
        if publish:
            self._publish(commit)

    def replacement(self, publish: bool = False) -> AbstractContextManager[Commit]:
        """Return a :meth:`commit` context that replaces the entire output."""
        return self.commit(since=_PREEXISTING_FILES_COMMIT, publish=publish)

    def _publish(self, commit: Commit) -> None:
        for name in self._root.names() if commit.span > 1 else ():
            match = re.fullmatch(f"{_COMMIT_PREFIX}([0-9]+)", name)
            if match and commit.since <= int(match[1]) < commit.number:
                self._at(name).rename(self._at(_HIDDEN_STORE_FOLDER, name))
        Location(self.spark, commit.path).rename(
            Location(self.spark, commit.published_path)
        )

    def _if_finished(self, number: int) -> Commit | None:
        if number not in self._finished:
            for marker in self._markers(number).names():
                since, label = marker.split(".", 1)
                self._finished[number] = Commit(number, int(since), label, self.path)
        return self._finished.get(number)

    def _markers(self, number: int) -> Location:
        return self._at(_COMMIT_MARKERS_FOLDER, number)

    def _at(self, *segments: object) -> Location:
        return Location(self.spark, "/".join([self.path, *map(str, segments)]))


def resolve_read_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current commit folders if ``path`` is an :class:`Output`, else the path itself."""
    output = Output(spark, path)
    folders = output.folders()
    if not folders and output.started():
        raise FileNotFoundError(f"no write to {path} has finished")
    return folders or [str(Location(spark, path))]


def resolve_paths_with_preexisting_files(spark: SparkSession, path: str) -> list[str]:
    """Like :func:`resolve_read_paths`, but prepend any pre-existing files not yet superseded."""
    location = Location(spark, path)
    output = Output(spark, path)
    if not output.started() or any(
        c.since == _PREEXISTING_FILES_COMMIT for c in output.current()
    ):
        return resolve_read_paths(spark, path)
    names = [
        name
        for name in location.names()
        if not name.startswith(("_", ".", _COMMIT_PREFIX))
    ]
    preexisting = (
        [f"{output.path}/{name}" for name in names]
        if location.is_folder()
        else [str(location)]
    )
    return (
        preexisting + output.folders()
        if preexisting
        else resolve_read_paths(spark, path)
    )


def commit_sort_key(file_path: Column | str) -> Column:
    """Return a key that sorts file paths by commit, with files outside any commit first."""
    return concat_ws(
        " ",
        regexp_extract(file_path, f"/{_COMMIT_PREFIX}([0-9]+)/[^/]*$", 1),
        file_path,
    )


class Table(Output):
    """A Parquet output with an explicit schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)

    def append(self, df: DataFrame) -> Commit:
        """Atomically append ``df`` to the table."""
        return self._write(df, self.commit())

    def replace(self, df: DataFrame) -> Commit:
        """Atomically replace the table's contents with ``df``."""
        return self._write(df, self.replacement())

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_commits(self.current()).drop("commit")

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by ``commits``, adding a ``commit`` number column."""
        schema = StructType([*self.schema, StructField("commit", IntegerType())])
        if not commits:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{_HIDDEN_STORE_FOLDER}"
        )
        return reader.parquet(*(commit.path for commit in commits)).select(
            *schema.names
        )

    def _write(
        self, df: DataFrame, transaction: AbstractContextManager[Commit]
    ) -> Commit:
        df = df.select(*(col(f.name).cast(f.dataType) for f in self.schema))
        with transaction as commit:
            writer = repartition_for_write(df, self._partition_by).write
            writer.parquet(commit.path, partitionBy=self._partition_by or None)
        return commit


class KeyedTable(Table):
    """A table with one row per key and last-write-wins semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, df: DataFrame) -> Commit:
        """Atomically upsert ``df``, which must not contain duplicate keys."""
        return self.append(df)

    def read(self) -> DataFrame:
        df = self.read_commits(commits := self.current())
        latest_df = (
            last_row_per_group(df, self.keys, ["commit"]) if len(commits) > 1 else df
        )
        return latest_df.select(*self.schema.names)


class GraphTable:
    """A table partitioned by graph, where each write replaces only the specified graphs.

    A catalogue maps each graph to its current commit. New rows become visible only once the
    catalogue references them, so replacement is atomic and a graph may have no rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._rows = Table(spark, f"{path}/rows", schema, partition_by=["graph_id"])
        self._catalogue = KeyedTable(
            spark, f"{path}/catalogue", "graph_id long, version int", ["graph_id"]
        )

    def put(self, graph_ids_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows of the graphs in ``graph_ids_df`` with ``df``."""
        commit = self._rows.append(df)
        self._catalogue.upsert(
            graph_ids_df.select("graph_id", lit(commit.number).alias("version"))
        )

    def ids(self) -> DataFrame:
        """Return the ``graph_id`` of every stored graph."""
        return self._catalogue.read().select("graph_id")

    def read(self) -> DataFrame:
        """Return the current rows of all graphs."""
        versions_df = self._catalogue.read().withColumnRenamed("version", "commit")
        df = self._rows.read_commits(self._rows.current())
        return lookup(df, versions_df, ["graph_id", "commit"], "left_semi").drop(
            "commit"
        )


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace the table at ``path`` with ``df``, publish it, and read it back."""
    with Output(df.sparkSession, path).replacement(publish=True) as commit:
        df.write.options(**(options or {})).parquet(commit.path)
    return df.sparkSession.read.schema(df.schema).parquet(commit.published_path)


def read_written_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table written to ``path`` by :func:`write_table`."""
    return spark.read.parquet(*resolve_read_paths(spark, path))


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by output partition to avoid small files, salting large partitions across tasks."""
    if not partition_cols:
        return df
    hot_keys = HotKeys(df.select(*partition_cols), coarseness=SHARDS_PER_FILE)
    return (
        hot_keys.scatter(df, partition_cols)
        .hint("rebalance", *partition_cols, SHARD_COL)
        .drop(SHARD_COL)
    )


def _commit_folder_name(number: int) -> str:
    # Zero-pad the number so that paths sort in commit order.
    return f"{_COMMIT_PREFIX}{number:08d}"
