"""Assign documents a total order and isolate their passthrough columns from corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import (
    apply_defaults,
    materialize_as_parquet,
    settings,
    ship_library,
)

DOC_KEY = ["id", "tie"]
MAX_ID = 2**63 - 1
LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Corpus:
    """Documents normalized to the internal schema used by corpus operators.

    `rows` has `doc_id`, `text`, the other input columns under positional names, any derived
    columns, and the non-null `DOC_KEY` columns, which identify and order documents.
    """

    def __init__(self, docs: DataFrame, **derived_columns: Column) -> None:
        self.spark = docs.sparkSession
        self._names: dict[str, str] = {}
        for position, name in enumerate(docs.columns):
            is_required = name.lower() in {"doc_id", "text"} - self._names.keys()
            self._names[name.lower() if is_required else f"_{position}"] = name
        self.text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        renamed = docs.select("*", *derived_columns.values()).toDF(
            *self._names, *derived_columns
        )
        self.rows = renamed.withColumns(
            {
                "id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)),
                "tie": F.xxhash64(self.text),
            }
        )
        apply_defaults(self.spark)
        ship_library(self.spark)

    @property
    def texts(self) -> DataFrame:
        """Each row's document key and its `text` as non-null UTF-8 bytes."""
        return self.rows.select(*DOC_KEY, self.text.cast("binary").alias("text"))

    def restore(self, rows: DataFrame, **result_columns: Column) -> DataFrame:
        """Restore input columns on a DataFrame derived from `self.rows`; add `result_columns`."""
        replaced = {
            name.lower() for name in self._names.values()
        } & result_columns.keys()
        return rows.select(
            *(
                (
                    result_columns[name.lower()].alias(name.lower())
                    if name.lower() in replaced
                    else F.col(internal_name).alias(name)
                )
                for internal_name, name in self._names.items()
            ),
            *(
                column.alias(name)
                for name, column in result_columns.items()
                if name not in replaced
            ),
        )

    def restore_edited(self, rows: DataFrame, is_edited: Column) -> DataFrame:
        """Like `restore`, but recompute `n_chars` for edited rows if the input has that column."""
        updated_lengths = {
            internal_name: F.when(
                is_edited, F.length("text").cast(rows.schema[internal_name].dataType)
            ).otherwise(F.col(internal_name))
            for internal_name, name in self._names.items()
            if name == "n_chars"
        }
        return self.restore(rows.withColumns(updated_lengths))

    def restore_fields(self, rows: DataFrame, result: Column) -> DataFrame:
        """Like `restore`, but expand the fields of the `result` struct into result columns."""
        rows = rows.withColumn("result", result)
        fields = rows.schema["result"].dataType.names
        return self.restore(rows, **{name: F.col("result")[name] for name in fields})


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files.

    Later steps survive executor loss, and a job only needs local disk for one step at a time.
    """
    with settings(df.sparkSession, LOW_DISK_CONF):
        return materialize_as_parquet(df)
