"""Parquet tables with atomic commits and idempotent batch writes.

Overwriting a Parquet directory deletes the old rows first, so a failed job would leave nothing to
read. Instead, each write goes to a new directory, and a numbered commit file then lists the
directories that make up the table.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import (
    split_by_bloom_filter,
    prepare_for_skew_join,
    union_all,
)
from starmart.sources.files import PARQUET_OPTIONS, Folder
from starmart.sources.specs import (
    Layout,
    TableSpec,
    conform_to_schema,
    to_ddl,
    enforce_required,
)

PARTITION_GROUP_BYTES = 32 * 2**20


class MissingTableError(LookupError):
    """Raised when a table is read before its first commit."""


class Batch(NamedTuple):
    """A writer name and its increasing batch ID, used to make writes idempotent."""

    writer: str
    number: int


class PartitionGroup(NamedTuple):
    """The same partitions in two table versions, with their combined size in bytes."""

    before: DataFrame
    after: DataFrame
    size: int


@dataclass(frozen=True)
class Commit:
    """Metadata for one committed table version.

    `folders` maps each Parquet directory to its partition, and `origin` is the commit number of
    the last full overwrite.
    """

    number: int = 0
    origin: int = 1
    run: int | None = None
    layout: Layout | None = None
    folders: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    primary_key: list[str] = field(default_factory=list)
    foreign_keys: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at `path`.

    Each commit records `run` and passes its new directories to `on_commit`. A new table uses its
    spec's partition layout and keeps it until `overwrite` is given another. Pass `clustered=True`
    to write without a shuffle when each task already holds only a few table partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        run: int | None = None,
        on_commit: Callable[[Table, Collection[str]], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._run = run
        self._on_commit = on_commit
        self._commits = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._commits.holds("1.json")

    def last_commit(self, offset: int = 0) -> Commit:
        """Return the commit `offset` versions before the latest, or an empty commit 0 if none."""
        version = self._commits.last_number(".json") - offset
        if version < 1:
            return Commit(layout=self.spec.layout)
        commit = Commit(**self._commits.read_json(f"{version}.json"))
        return replace(commit, layout=commit.layout and Layout(*commit.layout))

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, is already committed."""
        if batch is None:
            return False
        return batch.number <= self.last_commit().last_batches.get(batch.writer, -1)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only `partitions`, as a snapshot unaffected by later writes."""
        commit = self.last_commit()
        if not commit.number:
            raise MissingTableError(f"{self.spec.name} is not stored at {self.path}")
        return self._read(commit, partitions)

    def sections_since(
        self, base_commit: Commit, most_bytes: int = PARTITION_GROUP_BYTES
    ) -> Iterator[PartitionGroup]:
        """Yield aligned partition groups for comparing `base_commit` with the current version.

        Identical rows always fall in the same group. Small partitions are packed together up to
        `most_bytes`. If the two versions have different layouts, a single group is yielded.
        """
        commits = base_commit, self.last_commit()
        root = Folder(self.spark, self.path)
        partition_sizes = Counter()
        for commit in commits:
            for folder, partition in commit.folders.items():
                partition_sizes[partition] += root.size(folder)
        same_layout = commits[0].layout == commits[1].layout
        group, group_bytes = [], 0
        for partition, size in sorted(partition_sizes.items()):
            if same_layout and group and group_bytes + size > most_bytes:
                yield PartitionGroup(
                    *(self._read(commit, group) for commit in commits), group_bytes
                )
                group, group_bytes = [], 0
            group.append(partition)
            group_bytes += size
        yield PartitionGroup(
            *(self._read(commit, group) for commit in commits), group_bytes
        )

    def _read(self, commit: Commit, partitions: Collection[int] | None) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folder, partition in commit.folders.items()
            if partitions is None or partition in partitions
        ]
        return self.spark.read.schema(to_ddl(self.spec.columns)).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the rows or keys in `df`."""
        partition_sql = _build_partition_value_sql(self.last_commit().layout)
        return [row[0] for row in df.selectExpr(partition_sql).distinct().collect()]

    def create_if_absent(
        self,
        build_initial_df: Callable[[], DataFrame] | None = None,
        clustered: bool = False,
    ) -> Table:
        """Create the table if it does not exist, populating it from `build_initial_df` if given."""
        if not self.exists():
            self._commit(
                self.last_commit(),
                build_initial_df() if build_initial_df else None,
                clustered,
            )
        return self

    def overwrite(
        self, df: DataFrame, layout: Layout | None = None, clustered: bool = False
    ) -> DataFrame:
        """Overwrite the table, optionally with a new partition layout, and read it back."""
        latest = self.last_commit()
        base_commit = Commit(
            latest.number, latest.number + 1, layout=layout or latest.layout
        )
        self._commit(base_commit, df, clustered)
        return self.read()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` to the table, unless `batch` is already committed."""
        self.overwrite_partitions(df, (), batch)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        batch: Batch | None = None,
        clustered: bool = False,
    ) -> None:
        """Atomically drop `partitions` and append `df`, without rewriting other partitions."""
        if self.has_taken(batch):
            return
        latest = self.last_commit()
        retained = {
            folder: value
            for folder, value in latest.folders.items()
            if value not in partitions
        }
        layout = latest.layout if retained else latest.layout or self.spec.layout
        last_batches = latest.last_batches | dict([batch] if batch else [])
        base_commit = replace(
            latest, folders=retained, layout=layout, last_batches=last_batches
        )
        self._commit(base_commit, df, clustered)

    def merge(
        self,
        keys_df: DataFrame,
        updates_df: DataFrame,
        partitions: Collection[int] | None = None,
        batch: Batch | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace all rows matching `keys_df` with `updates_df`, rewriting only their partitions.

        `partitions` is required if it cannot be derived from the keys, and must then cover both
        the old and the new rows. Existing rows that cannot match are copied without a shuffle.
        """
        if partitions is None:
            partitions = self.partitions_of(keys_df)
        if not partitions:
            return
        latest = self.last_commit()
        updates_df = conform_to_schema(updates_df, self.spec.columns)
        if set(partitions).isdisjoint(latest.folders.values()):
            self.overwrite_partitions(updates_df, partitions, batch, clustered)
            return
        candidates_df, unmatched_df = split_by_bloom_filter(
            self.read(partitions), keys_df
        )
        retained_df = candidates_df.join(
            prepare_for_skew_join(keys_df), keys_df.columns, "left_anti"
        )
        clustered_dfs, unclustered_dfs = (
            ([unmatched_df, updates_df], [retained_df])
            if clustered
            else ([unmatched_df], [retained_df, updates_df])
        )
        merged_df = union_all(
            [
                *clustered_dfs,
                _cluster_by_partition(union_all(unclustered_dfs), latest.layout),
            ]
        )
        self.overwrite_partitions(
            merged_df, partitions, batch, clustered=latest.layout is not None
        )

    def compact(self, most_folders: int = 32) -> None:
        """Compact partitions that appends have split over more than `most_folders` directories."""
        folder_counts = Counter(self.last_commit().folders.values())
        fragmented = [
            partition
            for partition, count in folder_counts.items()
            if count > most_folders
        ]
        if fragmented:
            self.overwrite_partitions(self.read(fragmented), fragmented)

    def _write(
        self, df: DataFrame, base_commit: Commit, clustered: bool
    ) -> dict[str, int]:
        folder = f"data-{base_commit.number + 1}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{folder}"
        df = enforce_required(conform_to_schema(df, self.spec.columns), self.spec)
        if base_commit.layout is None:
            sorted_df = (
                df.sortWithinPartitions(*self.spec.sort_by) if self.spec.sort_by else df
            )
            sorted_df.write.options(**PARQUET_OPTIONS).parquet(path)
            return {folder: 0}
        partition_col = base_commit.layout.name
        df = df if clustered else _cluster_by_partition(df, base_commit.layout)
        df = df.withColumn(
            partition_col, F.expr(_build_partition_value_sql(base_commit.layout))
        )
        sorted_df = df.sortWithinPartitions(partition_col, *self.spec.sort_by)
        sorted_df.write.options(**PARQUET_OPTIONS).partitionBy(partition_col).parquet(
            path
        )
        partition_folders = Folder(self.spark, path).names(f"{partition_col}=*")
        return {
            f"{folder}/{name}": int(name.partition("=")[2])
            for name in partition_folders
        }

    def _commit(
        self, base_commit: Commit, df: DataFrame | None, clustered: bool = False
    ) -> None:
        """Write `df`, if given, and commit a new version on top of `base_commit`."""
        new_folders = {} if df is None else self._write(df, base_commit, clustered)
        commit = replace(
            base_commit,
            number=base_commit.number + 1,
            run=self._run,
            folders=base_commit.folders | new_folders,
            primary_key=list(self.spec.primary_key),
            foreign_keys=dict(self.spec.foreign_keys),
        )
        self._commits.create_json(f"{commit.number}.json", asdict(commit))
        if self._on_commit:
            self._on_commit(self, new_folders)


def _cluster_by_partition(df: DataFrame, layout: Layout | None) -> DataFrame:
    """Rebalance `df` by partition value if the layout is clustered."""
    if not (layout and layout.clustered):
        return df
    with_partition_df = df.withColumn(
        "_partition", F.expr(_build_partition_value_sql(layout))
    )
    # Unlike repartition, the rebalance hint splits a skewed partition across multiple tasks.
    return with_partition_df.hint("rebalance", "_partition").drop("_partition")


def _build_partition_value_sql(layout: Layout | None) -> str:
    return f"coalesce(CAST({layout.value if layout else 0} AS BIGINT), -1)"
