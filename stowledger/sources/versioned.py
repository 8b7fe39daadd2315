"""A versioned, file-based table with atomic commits.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses data. Instead,
each write goes to a new folder under `data/`. It becomes visible when a numbered commit file in
`_commits/`, listing the table's current data folders, is renamed into place. Nothing is overwritten,
so concurrent readers are unaffected and orphan files from failed writes are ignored.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from stowledger.operators.joins import (
    PruningFilter,
    broadcast_ids_if_small,
    is_large,
    lookup,
)
from stowledger.session import create_empty_df
from stowledger.sources.filesystem import Location, OwnedFolder
from stowledger.sources.scratch import WIDE_ROW_OPTIONS

# Small Parquet pages let a filter on the sort columns skip most of a file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}

# Data folders written and committed by this process, keyed by table path.
_owned_committed_folders: dict[str, list[OwnedFolder]] = defaultdict(list)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this write had read the table."""


class ExpiredVersionError(RuntimeError):
    """The requested version has expired, and its data may have been deleted."""


class StreamBatch(NamedTuple):
    """Identifies a micro-batch so that a table can detect replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table version.

    Records the data folders (oldest first), the number of incremental writes since the table was last
    replaced, and the last committed batch ID of each stream that writes to it.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    additions: int = 0
    batches: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: StreamBatch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)


# A DataFrame to write, or a function that derives one from the table's current contents.
RowsOrTransform = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VersionedTable:
    """A table with atomic writes. It reads as empty until the first commit.

    With a `key`, added rows are upserted. A new row that matches the SQL condition `removed_if` is a
    tombstone and deletes the existing row with the same key.

    Each incremental write gets its own folder, so small changes stay cheap. Compaction is tiered: every
    `merge_every` folders in one tier are compacted into a single folder in the next.
    Both the folder count and write amplification therefore grow only logarithmically.

    Files are sorted by `sort_by`, defaulting to the key, and compacted folders are also range-partitioned.
    Range filters on those columns can then skip most other data, regardless of the length of the history.

    Set `wide_rows` when rows are much larger than their keys. This enables stronger compression, and full
    table reads count the added keys and broadcast them if there are few, to avoid shuffling the older rows.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    removed_if: str | None = None
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    merge_every: int = 8
    wide_rows: bool = False

    def version(self, number: int | None = None) -> Version:
        """Return a committed, unexpired version, defaulting to the latest."""
        if number is None:
            number = self._latest_number()
        elif 0 < number < self._oldest_number():
            raise ExpiredVersionError(f"version {number} of {self.path} has expired")
        return (
            Version(**json.loads(self._commit_file(number).read_text()))
            if number
            else Version()
        )

    def versions(self) -> list[Version]:
        """Return all unexpired versions, oldest first."""
        return [
            self.version(number)
            for number in range(self._oldest_number(), self._latest_number() + 1)
        ]

    def read(
        self,
        version: Version | None = None,
        pruning_filter: PruningFilter | None = None,
    ) -> DataFrame:
        """Read the table at a version, defaulting to the latest. Later writes do not affect the result.

        `pruning_filter` is applied to each scan. If it keeps a row, it must keep all later rows with the same key.
        """
        folders = (version or self.version()).folders
        if not folders:
            return create_empty_df(self.spark, self.schema)
        prune = pruning_filter or (lambda df: df)
        if self.key and len(folders) > 1:
            base_df = prune(self._scan(folders[:1]))
            updates_df = self._latest_rows(folders[1:], prune)
            if self.wide_rows and pruning_filter is None and is_large(base_df):
                updated_keys = self._scan(folders[1:]).select(*self.key)
                df = lookup(
                    base_df,
                    broadcast_ids_if_small(updated_keys, updated_keys.count()),
                    self.key,
                    "left_anti",
                ).unionByName(updates_df)
            else:
                df = self._overlay(base_df, updates_df)
        else:
            df = prune(self._scan(folders))
        return df.filter(f"({self.removed_if}) IS NOT TRUE") if self.removed_if else df

    def replace(
        self, source: RowsOrTransform, before_commit: Callable[[], None] | None = None
    ) -> None:
        """Atomically replace the table's contents with `source`."""
        base = self.version()
        folder = self._write(source(self.read(base)) if callable(source) else source)
        if before_commit:
            before_commit()
        self._commit(Version(base.number + 1, [folder.name], 0, base.batches), folder)

    def add(
        self,
        source: RowsOrTransform,
        batch: StreamBatch | None = None,
        pruning_filter: PruningFilter | None = None,
    ) -> None:
        """Append rows, or upsert them if the table has a key. An already committed `batch` is skipped.

        Incoming keys must be unique. If `source` is a function, its input is read with `pruning_filter`.
        """
        base = self.version()
        if base.includes(batch):
            return
        updates_df = (
            source(self.read(base, pruning_filter)) if callable(source) else source
        )
        num_retained = len(base.folders)
        carry = base.additions + 1
        while carry % self.merge_every == 0:
            num_retained = num_retained - (self.merge_every - 1)
            carry = carry // self.merge_every
        if folders_to_compact := base.folders[num_retained:]:
            updates_df = self._merged(folders_to_compact, updates_df)
        folder = self._write(updates_df)
        batches = base.batches | ({batch.stream: batch.number} if batch else {})
        self._commit(
            Version(
                base.number + 1,
                [*base.folders[:num_retained], folder.name],
                base.additions + 1,
                batches,
            ),
            folder,
        )

    def expire(self, versions_kept: int) -> list[str]:
        """Expire all but the latest `versions_kept` versions and delete unreferenced data. Idempotent.

        Only folders written by this process are deleted, so no argument or stored file can supply a path to
        delete. Unreferenced folders from earlier processes are returned for the table's owner to clean up.
        """
        if versions_kept < 1:
            raise ValueError("the latest version must be kept")
        owned_folders = list(_owned_committed_folders[self.path])
        oldest_retained = self._latest_number() - versions_kept + 1
        if oldest_retained > self._oldest_number():
            self._root.child("_oldest").create_text(
                _commit_file_name(oldest_retained), "{}"
            )
        referenced = {name for version in self.versions() for name in version.folders}
        for folder in owned_folders:
            if folder.name not in referenced:
                folder.remove()
                _owned_committed_folders[self.path].remove(folder)
        return self.unused_folders(versions_kept)

    def unused_folders(self, versions_kept: int) -> list[str]:
        """Return data folders unreferenced by the latest versions. Delete them only while no job is writing."""
        latest = self._latest_number()
        version_numbers = range(
            max(latest - versions_kept + 1, self._oldest_number()), latest
        )
        referenced = {
            folder
            for number in (*version_numbers, latest)
            for folder in self.version(number).folders
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._root.child("data").names()
            if name not in referenced
        ]

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _order(self) -> Sequence[str]:
        return self.sort_by or self.key

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return lookup(
            base_df, updates_df.select(*self.key), self.key, "left_anti"
        ).unionByName(updates_df)

    def _merged(self, folders: Sequence[str], updates_df: DataFrame) -> DataFrame:
        df = (
            self._overlay(self._latest_rows(folders), updates_df)
            if self.key
            else self._scan(folders).unionByName(updates_df)
        )
        return df.repartitionByRange(*self._order) if self._order else df

    def _latest_rows(
        self, folders: Sequence[str], pruning_filter: PruningFilter = lambda df: df
    ) -> DataFrame:
        layers = [pruning_filter(self._scan([folder])) for folder in folders]
        if len(layers) == 1:
            return layers[0]
        layers = [
            df.withColumn("_layer", lit(index)) for index, df in enumerate(layers)
        ]
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_layer"))
        )
        return (
            reduce(DataFrame.union, layers)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_layer", "_age")
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        if self.partition_by:
            # Spark's partition discovery supports only one root path at a time.
            return reduce(DataFrame.unionByName, map(reader.load, paths))
        return reader.load(paths)

    def _write(self, df: DataFrame) -> OwnedFolder:
        folder = OwnedFolder(self._root.child("data"))
        writer = (
            df.sortWithinPartitions(*self._order).write.options(**_SMALL_PAGE_OPTIONS)
            if self._order
            else df.write
        )
        if self.wide_rows:
            writer = writer.options(**WIDE_ROW_OPTIONS)
        writer.format(self.file_format).partitionBy(*self.partition_by).save(
            folder.location.path
        )
        return folder

    def _commit(self, version: Version, data_folder: OwnedFolder) -> None:
        try:
            self._root.child("_commits").create_text(
                _commit_file_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed during the write; nothing was committed"
            ) from error
        _owned_committed_folders[self.path].append(data_folder)

    def _oldest_number(self) -> int:
        markers = [
            name.removesuffix(".json") for name in self._root.child("_oldest").names()
        ]
        return max(map(int, filter(str.isdigit, markers)), default=1)

    def _commit_file(self, number: int) -> Location:
        return self._root.child(f"_commits/{_commit_file_name(number)}")

    def _latest_number(self) -> int:
        # Commit numbers are contiguous, so exponential search finds the latest in O(log n) existence checks.
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._commit_file(mid).exists() else (low, mid)
        return low


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"
