"""Manage a target directory's tables, run log and SQL catalog namespace."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.session import apply_defaults, run_concurrently, new_scratch_path
from starmart.sources.files import Folder
from starmart.sources.specs import TableSpec
from starmart.sources.tables import MissingTableError, Table

NAMESPACE_FILE = "_namespace.json"
SPARE_EXPORTS = "_exports"


class TargetBusyError(RuntimeError):
    """Raised when another run holds the lock on the target."""


class Warehouse:
    """The tables under one target directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, target: str | None = None) -> None:
        apply_defaults(spark)
        self.spark = spark
        self._root = Folder(spark, target or new_scratch_path(spark, "warehouse"))
        self.location = self._root.path
        self._runs = Folder(spark, f"{self.location}/_runs")
        self._run: int | None = None
        self._written: dict[str, set[str]] = defaultdict(set)

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, f"{self.location}/{spec.name}", spec, self._run, self._committed
        )

    def _committed(self, table: Table, folders: Collection[str]) -> None:
        self._written[table.spec.name].update(folders)
        self.expose(table)

    def names(self) -> list[str]:
        """List the names of the tables, exports and models in the target."""
        return self._root.names("[^_]*")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def overwrite_all(self, *tables: tuple[TableSpec, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently and read them back."""
        writes = [partial(self.table(spec).overwrite, df) for spec, df in tables]
        return run_concurrently(self.spark, *writes)

    def export(self, df: DataFrame, name: str, partition_col: str) -> DataFrame:
        """Export `df` as plain partitioned Parquet for external tools and read it back.

        The output is staged and then moved into place, so readers never see a partial export.
        Any previous export is archived rather than deleted.
        """
        work_path = f"{self.location}/{SPARE_EXPORTS}/{name}-{uuid.uuid4().hex[:8]}"
        staging = Folder(self.spark, f"{work_path}/draft")
        df.write.partitionBy(partition_col).parquet(f"{staging.path}/{name}")
        if self._root.holds(name):
            self._root.move(name, Folder(self.spark, f"{work_path}/replaced"))
        staging.move(name, self._root)
        return self.spark.read.schema(df.schema).parquet(f"{self.location}/{name}")

    def unused_folders(self) -> list[str]:
        """List directories from failed or superseded writes, safe to delete while no job runs."""
        exports = Folder(self.spark, f"{self.location}/{SPARE_EXPORTS}")
        non_empty_exports = (
            name for name in exports.names() if exports.names(f"{name}/*/*")
        )
        unused = [f"{exports.path}/{name}" for name in non_empty_exports]
        for table in (self.table(TableSpec(name, {})) for name in self.names()):
            referenced = set(table.last_commit().folders)
            partitioned_roots = {
                _get_write_root(folder) for folder in referenced
            } - referenced
            written = (
                set(Folder(self.spark, table.path).names("data-*")) - partitioned_roots
            )
            for root in partitioned_roots:
                partition_folders = Folder(self.spark, f"{table.path}/{root}").names(
                    "*=*"
                )
                written.update(f"{root}/{name}" for name in partition_folders)
            unused += [
                f"{table.path}/{folder}" for folder in sorted(written - referenced)
            ]
        return unused

    def discard_superseded(self, earlier_states: int = 2) -> None:
        """Vacuum directories written by this instance that their tables no longer reference.

        The previous `earlier_states` versions are retained for in-flight readers. Directories
        written by other jobs are never deleted; use `unused_folders` to list them.
        """
        for name, written in list(self._written.items()):
            # Copy first so directories committed concurrently by another stream are never deleted.
            candidates = set(written)
            table = self.table(TableSpec(name, {}))
            commits = map(table.last_commit, range(earlier_states + 1))
            referenced = {folder for commit in commits for folder in commit.folders}
            referenced_roots = set(map(_get_write_root, referenced))
            to_delete = {
                (
                    folder
                    if _get_write_root(folder) in referenced_roots
                    else _get_write_root(folder)
                )
                for folder in candidates - referenced
            }
            for folder in to_delete:
                self._root.delete(f"{name}/{folder}")
            written -= candidates - referenced

    @contextmanager
    def run(self) -> Iterator[Warehouse]:
        """Lock the target for a new run, raising `TargetBusyError` if it is already locked."""
        last_run_id = self._runs.last_number(".started")
        if last_run_id and not self._runs.holds(f"{last_run_id}.ended"):
            raise TargetBusyError(
                f"run {last_run_id} holds {self.location}; if it died, release it"
            )
        run_id = last_run_id + 1
        try:
            self._runs.create_json(
                f"{run_id}.started", self.spark.sparkContext.applicationId
            )
        except FileExistsError as exc:
            raise TargetBusyError(f"run {run_id} holds {self.location}") from exc
        self._run, status = run_id, "failed"
        try:
            yield self
            status = "succeeded"
        finally:
            self._run = None
            self._runs.create_json(f"{run_id}.ended", status)

    def release(self) -> None:
        """Release the stale lock left by a run whose process was killed."""
        last_run_id = self._runs.last_number(".started")
        if last_run_id and not self._runs.holds(f"{last_run_id}.ended"):
            self._runs.create_json(f"{last_run_id}.ended", "released")

    def record_stage(self, stage: str, settings: str) -> None:
        """Persist a marker that the current run completed `stage` with these settings."""
        self._runs.create_json(f"{self._run}.{stage}", settings)

    def previous_run_finished(self, stage: str, settings: str) -> bool:
        """Return whether the previous run completed `stage` with the same settings."""
        marker_file = f"{self._run - 1}.{stage}"
        return (
            self._runs.holds(marker_file)
            and self._runs.read_json(marker_file) == settings
        )

    @property
    def namespace(self) -> str | None:
        """The target's SQL catalog namespace, or None if it has not been set up."""
        return (
            self._root.read_json(NAMESPACE_FILE)
            if self._root.holds(NAMESPACE_FILE)
            else None
        )

    def is_attached(self) -> bool:
        """Return whether the target's namespace exists in this session's catalog."""
        namespace = self.namespace
        return namespace is not None and self.spark.catalog.databaseExists(namespace)

    def create_namespace(self, name: str | None = None) -> str:
        """Create the target's catalog namespace if it does not exist, and return its name.

        The name cannot change once set. The default is derived from the target's location.
        """
        existing_name = self.namespace
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        name = name or existing_name or f"starmart_{digest[:12]}"
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(f"not a namespace name: {name!r}")
        if existing_name is None:
            self._root.create_json(NAMESPACE_FILE, name)
        elif existing_name != name:
            raise ValueError(f"{self.location} is already set up as {existing_name}")
        location = _quote_sql_string(f"{self.location}/_catalog")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")
        return name

    def expose(self, table: Table) -> None:
        """Create or replace catalog views of the table's current version, if the namespace exists.

        A partitioned table also gets a `<name>_partitioned` view, equivalent to `read_partitioned`.
        """
        if not self.is_attached():
            return
        namespace, spec = self.namespace, table.spec
        views = {spec.name: _build_table_scan_sql(table, with_partition=False)}
        if table.last_commit().layout:
            views[f"{spec.name}_partitioned"] = _build_table_scan_sql(
                table, with_partition=True
            )
        statements = (
            f"CREATE OR REPLACE VIEW {namespace}.{name} COMMENT {_quote_sql_string(spec.description)}"
            f" TBLPROPERTIES (primary_key = {_quote_sql_string(json.dumps(spec.primary_key))},"
            f" foreign_keys = {_quote_sql_string(json.dumps(dict(spec.foreign_keys)))}) AS {query}"
            for name, query in views.items()
        )
        run_concurrently(
            self.spark, *(partial(self.spark.sql, stmt) for stmt in statements)
        )

    def read_partitioned(self, spec: TableSpec) -> DataFrame:
        """Read a table with its partition column, so filters on it enable partition pruning."""
        table = self.table(spec)
        if not table.exists():
            raise MissingTableError(f"{spec.name} is not stored at {table.path}")
        return self.spark.sql(_build_table_scan_sql(table, with_partition=True))


def overwrite_table(
    df: DataFrame, spec: TableSpec, target: str | None = None, clustered: bool = False
) -> DataFrame:
    """Overwrite a single table in its own run and read it back."""
    with Warehouse(df.sparkSession, target).run() as warehouse:
        return warehouse.table(spec).overwrite(df, clustered=clustered)


def _get_write_root(folder: str) -> str:
    """Return the top-level write directory that contains a partition directory."""
    return folder.partition("/")[0]


def _build_table_scan_sql(table: Table, with_partition: bool) -> str:
    commit = table.last_commit()
    columns = table.spec.columns
    partition_col = commit.layout.name if with_partition and commit.layout else None
    if not commit.folders:
        schema = {**columns, partition_col: "int"} if partition_col else columns
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    if partition_col is None:
        return f"SELECT * FROM parquet.`{table.path}/{{{','.join(commit.folders)}}}`"
    partitions_by_root = defaultdict(list)
    for folder, partition in commit.folders.items():
        partitions_by_root[_get_write_root(folder)].append(str(partition))
    return " UNION ALL ".join(
        f"SELECT * FROM parquet.`{table.path}/{root}` WHERE {partition_col} IN ({', '.join(values)})"
        for root, values in partitions_by_root.items()
    )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
