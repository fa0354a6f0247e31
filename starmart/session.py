"""Spark session settings, shared scratch space and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import PARQUET_OPTIONS, Folder

T = TypeVar("T")

LIBRARY_ARCHIVE = "starmart-library.zip"

SQL_DEFAULTS = {
    # Without this, Spark skips skew join optimization if the next step groups by the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Measured in compressed bytes. Sorting and aggregating facts takes over 10x as much memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # By default one task handles up to 256 MB of a hot join key, which takes gigabytes of memory
    # to sort and aggregate.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # Listing ten years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

EXTRACT_DEFAULTS = {
    **SQL_DEFAULTS,
    # A task that sorts, or shuffles to over 200 partitions, buffers its entire input. Order lines
    # take 5x their Parquet size in memory, and the default input split is up to 128 MB.
    "spark.sql.files.maxPartitionBytes": "32m",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 8 * 2**20
_shuffle_sizing_lock = threading.Lock()

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Refreshes and micro-batches reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "starmart", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `overrides` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(overrides or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> None:
    """Apply the SQL settings that the jobs rely on, without overriding explicitly set values."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the size of the Parquet input.

    Adaptive execution coalesces small partitions but only splits skewed ones, so with a fixed
    count the rows per task would grow with the input. The count is never lowered.
    """
    required_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    with _shuffle_sizing_lock:
        default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        if required_partitions > int(
            spark.conf.get(INITIAL_PARTITIONS, None) or default_partitions
        ):
            spark.conf.set(INITIAL_PARTITIONS, required_partitions)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session, whose executors share one disk, may leave that setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installing it."""
    sc = spark.sparkContext
    if any(path.endswith(LIBRARY_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.create_file(LIBRARY_ARCHIVE, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{LIBRARY_ARCHIVE}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Prefer this to `materialize` for the smaller side of a join.

    Spark knows the size of a Parquet table at planning time. If it is small, Spark broadcasts the
    table and avoids shuffling the other side.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `materialize_as_parquet`, but delete the files on exit.

    Use this for steps that repeat indefinitely, where scratch files would otherwise accumulate.
    """
    folder = Folder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    name = f"temporary-{uuid.uuid4().hex}"
    try:
        yield _write_and_read(rows, f"{folder.path}/{name}")
    finally:
        folder.delete(name)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
