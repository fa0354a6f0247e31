"""Star joins: join facts to dimensions and aggregate measures by dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import sum_measures


@dataclass(frozen=True)
class Lookup:
    """A dimension lookup on one foreign key. `attributes` maps output names to dimension columns.

    Only `bounded` dimensions get a broadcast hint; otherwise Spark picks a join strategy by size.
    """

    foreign_key: str
    dimension: DataFrame
    attributes: Mapping[str, str]
    bounded: bool = False


def lookup(
    foreign_key: str, dimension_df: DataFrame, /, *columns: str, **aliases: str
) -> Lookup:
    """Create a lookup on a dimension that grows with the data, optionally aliasing its columns."""
    return Lookup(
        foreign_key, dimension_df, {**{name: name for name in columns}, **aliases}
    )


def date_role(foreign_key: str, calendar_dim: DataFrame, /, **aliases: str) -> Lookup:
    """Create a role-playing calendar lookup, such as `ship_year="year"` for `ship_date_key`."""
    return Lookup(foreign_key, calendar_dim, aliases, bounded=True)


def join_dimensions(facts_df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join dimension attributes onto the facts; unmatched foreign keys yield nulls."""
    for dim_lookup in lookups:
        dimension_df = dim_lookup.dimension.selectExpr(
            f"key AS {dim_lookup.foreign_key}",
            *(f"{column} AS {name}" for name, column in dim_lookup.attributes.items()),
        )
        dimension_df = F.broadcast(dimension_df) if dim_lookup.bounded else dimension_df
        facts_df = facts_df.join(dimension_df, dim_lookup.foreign_key, "left")
    return facts_df


def star_query(
    facts_df: DataFrame,
    lookups: Sequence[Lookup],
    by: Sequence[str],
    measures: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Sum additive measures by any combination of dimension attributes and fact columns.

    Each fact is counted exactly once, and `count_as` names an optional row count column. Facts are
    pre-aggregated by foreign key before each large dimension is joined, so a hot customer or part
    key does not skew the join.
    """
    agg_exprs = sum_measures(*measures)
    df = join_dimensions(
        facts_df, *(dim_lookup for dim_lookup in lookups if dim_lookup.bounded)
    )
    if count_as:
        df = df.withColumn(count_as, F.lit(1))
        agg_exprs.insert(0, F.expr(f"coalesce(sum({count_as}), 0) AS {count_as}"))
    pending_lookups = [dim_lookup for dim_lookup in lookups if not dim_lookup.bounded]
    while pending_lookups:
        unresolved_cols = {
            name for dim_lookup in pending_lookups for name in dim_lookup.attributes
        }
        grain = [name for name in by if name not in unresolved_cols]
        grain += [dim_lookup.foreign_key for dim_lookup in pending_lookups]
        df = join_dimensions(
            df.groupBy(*dict.fromkeys(grain)).agg(*agg_exprs), pending_lookups.pop(0)
        )
    return df.groupBy(*by).agg(*agg_exprs)
