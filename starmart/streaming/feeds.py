"""File-based streaming sources, with support for backfilling from stored extracts."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.session import is_local
from starmart.sources.arrivals import ArrivalLog
from starmart.sources.extracts import SCHEMAS, Sources
from starmart.sources.files import PARQUET_OPTIONS, Folder
from starmart.sources.specs import to_ddl
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

DEFAULT_SLICES = 3
LIVE_FILE = "live.json"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_inbox_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Read the Parquet files under `inbox` as a stream, using the source table's schema."""
    Folder(spark, inbox).create()
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
    return reader.parquet(inbox, recursiveFileLookup=True)


def build_checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    """Build a stream writer for `df` that resumes from the job's checkpoint in the target."""
    return df.writeStream.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{job_name}"
    )


def process_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available input, then stop the query."""
    with _local_state_partitions(spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _reuse_streaming_query(
    spark: SparkSession, writer: DataStreamWriter
) -> Iterator[Callable[[], None]]:
    """Yield a function like `process_available` that reuses one query, which is stopped on exit.

    This avoids restarts, which rebuild state by replaying the changelog of earlier micro-batches.
    """
    query = None

    def process_pending() -> None:
        nonlocal query
        if query is None:
            with _local_state_partitions(spark):
                query = writer.trigger(processingTime="100 milliseconds").start()
        # The first call can return early if a file listing began before the latest files arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        yield process_pending
    finally:
        if query is not None:
            query.stop()


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, give new queries one state partition per core unless configured otherwise.

    Spark cannot coalesce state partitions, and each one writes several files per micro-batch.
    """
    if not is_local(spark) or spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


class Feeds:
    """A streaming job's input: either a live `inbox` or a backfill from the extracts.

    Both modes use one directory per source table and share the job's checkpoint, so a job can be
    backfilled and then switched to live input. Backfilling after going live is rejected, because
    the extracts may by then contain rows already ingested from the inbox.
    """

    def __init__(
        self, warehouse: Warehouse, job_name: str, inbox: str | None, *names: str
    ) -> None:
        self._warehouse = warehouse
        self._job = job_name
        self._backfill = Folder(
            warehouse.spark, f"{warehouse.location}/_backfills/{job_name}"
        )
        self.is_live = inbox is not None
        self.folders = {
            name: f"{inbox or self._backfill.path}/{name}" for name in names
        }

    def require_new(self, table: Table) -> None:
        """Reject an initial backfill into an existing table, which would duplicate rows."""
        if not self.is_live and table.exists() and not self._backfill.names():
            raise ValueError(f"{table.path} was not written by this backfill")

    def streams(self) -> list[DataFrame]:
        spark = self._warehouse.spark
        return [
            read_inbox_stream(spark, folder, name)
            for name, folder in self.folders.items()
        ]

    def arrivals(self, sources: Sources) -> ArrivalLog:
        """Return the log that tracks backfill progress through the extracts."""
        return ArrivalLog(self._warehouse, self._job, sources.open(*self.folders))

    def catch_up(
        self,
        writer: DataStreamWriter,
        sources: Sources,
        slices: int,
        max_rows: float = math.inf,
        finalize: Callable[[], None] | None = None,
    ) -> None:
        """Run `writer` over all unprocessed input.

        A backfill splits new extract rows into about `slices` ranges of `loaded_at`, oldest first,
        to bound micro-batch and state size. More slices are used if they would average over
        `max_rows` rows. After the last slice, `finalize` may write end-of-stream markers.
        """
        spark = self._warehouse.spark
        if self._backfill.holds(LIVE_FILE):
            if not self.is_live:
                raise ValueError(
                    f"{self._job} is fed from an inbox and takes no further backfill"
                )
        elif self.is_live:
            self._backfill.create_json(LIVE_FILE, True)
        else:
            log = self.arrivals(sources)
            loads = log.loads(
                log.even_cutoffs(max(slices, math.ceil(log.new_rows / max_rows)))
            )
            with _reuse_streaming_query(spark, writer) as process_pending:
                for slice_number, slice_dfs in enumerate(loads, 1):
                    if self._add(slice_dfs, f"slice-{slice_number}"):
                        process_pending()
                if finalize:
                    process_pending()
                    finalize()
                    process_pending()
        process_available(spark, writer)

    def _add(self, slice_dfs: tuple[DataFrame, ...], slice_name: str) -> bool:
        """Stage a slice and move it into each source directory so no partial write is visible.

        Return False if the slice already exists in every directory.
        """
        spark, pending_moves = self._warehouse.spark, []
        for path, df in zip(self.folders.values(), slice_dfs, strict=True):
            folder = Folder(spark, path)
            if not folder.holds(slice_name):
                staging = Folder(
                    spark, f"{self._backfill.path}/draft-{uuid.uuid4().hex[:8]}"
                )
                df.write.options(**PARQUET_OPTIONS).parquet(
                    f"{staging.path}/{slice_name}"
                )
                pending_moves.append((staging, folder))
        for staging, folder in pending_moves:
            staging.move(slice_name, folder)
        return bool(pending_moves)
