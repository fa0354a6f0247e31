"""Table specifications and schema enforcement."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns from its declared schema."""


class Layout(NamedTuple):
    """A table's partitioning scheme, with one `<name>=<value>` directory per partition.

    `value` is an integer-valued SQL expression over the table's columns; null maps to -1.
    Each task writes one file per partition it has rows for, which is cheapest with few partitions.
    With many, set `clustered` to repartition rows by partition value before writing.
    """

    name: str
    value: str
    clustered: bool = False

    @classmethod
    def hashed(cls, key: str, num_buckets: int) -> Layout:
        return cls("bucket", f"pmod(xxhash64({key}), {num_buckets})", clustered=True)


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and physical layout of a stored table.

    `columns` maps names to SQL types, in table order. A null in a `required` column fails the
    write. Primary and foreign keys are declarative and validated by the key checks; `foreign_keys`
    maps a column to the dimension it references. With a `layout`, individual partitions can be
    overwritten without affecting the rest.
    """

    name: str
    columns: Mapping[str, str]
    description: str = ""
    required: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    layout: Layout | None = None
    sort_by: tuple[str, ...] = ()


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def conform_to_schema(
    df: DataFrame,
    columns: Mapping[str, str],
    *,
    optional: Collection[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Select the declared columns by name, in order, and cast them to their declared types.

    Missing `optional` columns are filled with null; any other missing column raises an error.
    With `lenient`, values that cannot be cast become null instead of failing the job.
    """
    input_cols = set(df.columns)
    missing_cols = [
        name for name in columns if name not in input_cols and name not in optional
    ]
    if missing_cols:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_cols)}")
    cast_fn = "try_cast" if lenient else "cast"
    source_exprs = {
        name: f"`{name}`" if name in input_cols else "NULL" for name in columns
    }
    return df.selectExpr(
        *(
            f"{cast_fn}({source_exprs[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )


def enforce_required(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add NOT NULL checks that fail the job on the first null in a required column."""

    def build_not_null_sql(name: str) -> str:
        error_sql = f"raise_error('{spec.name}.{name} is required but holds a null')"
        return f"coalesce(`{name}`, {error_sql}) AS `{name}`"

    return df.selectExpr(
        *(
            build_not_null_sql(name) if name in spec.required else f"`{name}`"
            for name in spec.columns
        )
    )
