"""Helpers for comparing DataFrames with expected rows or SQL definitions, and injecting faults."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from starmart.definitions import build_sql_definition
from starmart.sources.files import Folder
from starmart.sources.specs import TableSpec

# Compatible Spark types for each DuckDB type. DuckDB implicitly widens sums and date parts.
SPARK_TYPES = {
    **dict.fromkeys(["INTEGER", "BIGINT", "HUGEINT"], ("int", "bigint")),
    "VARCHAR": ("string",),
    "TIMESTAMP": ("timestamp_ntz",),
    **{name.upper(): (name,) for name in ("boolean", "date", "decimal", "double")},
}


def get_data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


class Outage(Exception):
    """A simulated failure injected by a test."""


@contextmanager
def failing_commit(
    spec: TableSpec, number: int = 1, when: str = "before"
) -> Iterator[None]:
    """Raise `Outage` just before or just after the table's commit `number` is published."""
    original_create_json = Folder.create_json

    def failing_create_json(folder: Folder, name: str, value: object) -> None:
        is_target_commit = f"{folder.path}/{name}".endswith(
            f"/{spec.name}/_commits/{number}.json"
        )
        if not is_target_commit or when == "after":
            original_create_json(folder, name, value)
        if is_target_commit:
            raise Outage(f"{when} commit {number} of {spec.name}")

    with mock.patch.object(Folder, "create_json", failing_create_json):
        yield


def parse_decimals(amounts: str) -> list[Decimal]:
    return [Decimal(amount) for amount in amounts.split()]


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `source`."""
    conn = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return conn


def query(source: str, sql: str, *definition_names: str) -> list[tuple]:
    """Run `sql` in DuckDB against the source tables and named definitions, and return its rows."""
    ctes = ", ".join(
        f"{name} AS ({build_sql_definition(name)})" for name in definition_names
    )
    with connect_duckdb(source) as conn:
        return conn.execute(
            f"WITH {ctes} FROM ({sql})" if definition_names else sql
        ).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, plus the final AQE plan if `df` has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call `inspect` with the physical plan before each Parquet write or checkpoint."""
    original_write = DataFrameWriter.parquet
    original_checkpoint = ClassicDataFrame.checkpoint

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        inspect(get_physical_plan(writer._df))
        original_write(writer, path)

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        inspect(get_physical_plan(df))
        return original_checkpoint(df)

    with (
        mock.patch.object(DataFrameWriter, "parquet", spy_write),
        mock.patch.object(ClassicDataFrame, "checkpoint", spy_checkpoint),
    ):
        yield


@dataclass
class ShuffleMetrics:
    """Shuffle and memory metrics aggregated across Spark stages.

    Attributes:
        shuffled: Total shuffle records written.
        task_rows: Mean shuffle records read per task, in the stage where that mean is highest.
        fullest_task: Maximum shuffle records read by a single task.
        task_memory: Peak execution memory of any task (sorts, joins, aggregations), in bytes.
    """

    shuffled: int = 0
    task_rows: float = 0
    fullest_task: int = 0
    task_memory: float = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield a `ShuffleMetrics` that is populated on exit from all stages run during the block."""
    sc, metrics = spark.sparkContext, ShuffleMetrics()

    def get_next_stage_id() -> int:
        return sc._jsc.sc().dagScheduler().nextStageId()

    def iter_records_read(stage_id: int, attempt_id: int) -> Iterator[int]:
        tasks = (
            sc._jsc.sc()
            .statusStore()
            .taskList(stage_id, attempt_id, 2**31 - 1)
            .iterator()
        )
        while tasks.hasNext():
            yield tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead()

    def get_peak_memory(stage_id: int, attempt_id: int) -> float:
        quantiles = sc._gateway.new_array(sc._jvm.double, 1)
        quantiles[0] = 1.0
        summary = (
            sc._jsc.sc().statusStore().taskSummary(stage_id, attempt_id, quantiles)
        )
        return summary.get().peakExecutionMemory().head() if summary.isDefined() else 0

    first_stage_id = get_next_stage_id()
    yield metrics
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, get_next_stage_id()):
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage.shuffleWriteRecords()
            rows_per_task = stage.shuffleReadRecords() / max(
                stage.numCompleteTasks(), 1
            )
            metrics.task_rows = max(metrics.task_rows, rows_per_task)
            if stage.shuffleReadRecords() > metrics.fullest_task:
                metrics.fullest_task = max(
                    metrics.fullest_task,
                    *iter_records_read(stage_id, stage.attemptId()),
                )
            if stage.peakExecutionMemory() > metrics.task_memory:
                metrics.task_memory = max(
                    metrics.task_memory, get_peak_memory(stage_id, stage.attemptId())
                )


def get_rewritten_partitions(before: DataFrame, after: DataFrame) -> set[str]:
    """Return the names of partition directories whose files differ between two table snapshots."""
    return {
        Path(file).parent.name
        for file in set(before.inputFiles()) ^ set(after.inputFiles())
    }


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_nulls_first_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    with connect_duckdb(source) as conn:
        result = conn.execute(sql)
        expected_columns = [column[0] for column in result.description]
        assert df.columns == expected_columns, f"{df.columns} != {expected_columns}"
        for (name, spark_type), (_, duckdb_type, *_) in zip(
            df.dtypes, result.description, strict=True
        ):
            allowed_types = SPARK_TYPES[str(duckdb_type).partition("(")[0]]
            assert (
                spark_type.partition("(")[0] in allowed_types
            ), f"{name} is {spark_type}, not {duckdb_type}"
        assert_rows(df, result.fetchall())


def assert_matches_definition(df: DataFrame, definition_name: str, source: str) -> None:
    assert_matches_sql(df, build_sql_definition(definition_name), source)


def _nulls_first_sort_key(row: Sequence[object]) -> list[tuple]:
    return [(0,) if value is None else (1, value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
