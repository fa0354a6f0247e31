"""Driver analysis: attribute the change in net sales between two years to a few segments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import year_from_key
from starmart.functions.measures import TOTAL_TYPE, safe_divide, sum_measures
from starmart.operators.star import lookup, star_query
from starmart.plans.star import StarSource, open_star
from starmart.session import materialize

CUSTOMER_ATTRIBUTES = ("region", "nation")
PART_ATTRIBUTES = ("manufacturer", "brand", "type")
COMPARISON_MEASURES = ("base_net_sales", "net_sales")

# A segment's excess change is divided by its size raised to this exponent. Values near 0 favor
# large segments; values near 0.5 favor small, volatile segments with little impact.
SIZE_DISCOUNT = 0.25

Segment = dict[str, str | None]


def sales_change_drivers(
    spark: SparkSession,
    source: StarSource,
    base_year: int = 1997,
    year: int = 1998,
    segments: int = 5,
    max_attributes: int = 3,
) -> DataFrame:
    """Find the customer and part segments that best explain the change from `base_year` to `year`.

    Years are based on the order date. See `explain_change` for the output.
    """
    star = open_star(spark, source)
    facts = (
        star.sales_facts.withColumn("year", year_from_key("order_date_key"))
        .filter(f"year IN ({base_year}, {year})")
        .selectExpr(
            "customer_key",
            "part_key",
            f"IF(year = {base_year}, net_sales, 0) AS base_net_sales",
            f"IF(year = {year}, net_sales, 0) AS net_sales",
        )
    )
    lookups = [
        lookup("customer_key", star.customers_dim, *CUSTOMER_ATTRIBUTES),
        lookup("part_key", star.parts_dim, *PART_ATTRIBUTES),
    ]
    attributes = CUSTOMER_ATTRIBUTES + PART_ATTRIBUTES
    sales = star_query(facts, lookups, attributes, COMPARISON_MEASURES)
    drivers = explain_change(sales, attributes, segments, max_attributes).orderBy(
        "position"
    )
    return drivers.selectExpr(f"{base_year} AS base_year", f"{year} AS year", "*")


def explain_change(
    sales: DataFrame, attributes: Sequence[str], segments: int, max_attributes: int
) -> DataFrame:
    """Decompose the change from `base_net_sales` to `net_sales` into top segments and a remainder.

    Segments are selected greedily from the unassigned sales. Each step picks the segment whose
    change deviates most from the growth of the rest, adjusted for size. No sale is double counted,
    so `change` sums to the total change. `excess_change` is the part of a row's change that the
    overall growth rate does not account for.
    """
    sales = materialize(sales)
    position, label = F.lit(None), F.lit(None)
    segment_count = 0
    while segment_count < segments:
        segment = _find_top_driver_segment(
            sales.filter(position.isNull()), attributes, max_attributes
        )
        if segment is None:
            break
        segment_count += 1
        position = F.coalesce(
            position, F.when(_build_segment_filter(segment), segment_count)
        )
        label = F.coalesce(
            label, F.when(_build_segment_filter(segment), _describe(segment))
        )
    segment_totals = sales.groupBy(
        F.coalesce(position, F.lit(segment_count + 1)).alias("position"),
        F.coalesce(label, F.lit("all other sales")).alias("segment"),
    ).agg(*sum_measures(*COMPARISON_MEASURES))
    growth_factor = F.coalesce(
        safe_divide("sum(net_sales) OVER ()", "sum(base_net_sales) OVER ()"), F.lit(1)
    )
    return segment_totals.withColumn(
        "change", F.expr("net_sales - base_net_sales")
    ).withColumns(
        {
            "growth": safe_divide("change", "base_net_sales"),
            "share_of_change": safe_divide("change", "sum(change) OVER ()"),
            "excess_change": (
                F.col("net_sales") - F.col("base_net_sales") * growth_factor
            ).cast(TOTAL_TYPE),
        }
    )


def _find_top_driver_segment(
    sales: DataFrame, attributes: Sequence[str], max_attributes: int
) -> Segment | None:
    """Return the segment with the largest size-adjusted change not explained by overall growth.

    The effect is capped at the actual change, so a flat segment is never selected as a driver.
    """
    weighted = sales.selectExpr(
        *attributes,
        "CAST(net_sales - base_net_sales AS DOUBLE) AS change",
        "CAST(abs(net_sales) + abs(base_net_sales) AS DOUBLE) AS weight",
    )
    aggregations = [F.sum("change").alias("change"), F.sum("weight").alias("weight")]
    grouping_sets = [
        list(subset)
        for size in range(1, max_attributes + 1)
        for subset in combinations(attributes, size)
    ]
    grouping_flags = F.array(*(F.grouping(name) for name in attributes)).alias(
        "left_out"
    )
    excess = "change - try_divide(whole.change * weight, whole.weight)"
    # Cast to single precision so equivalent segments tie and the one with fewest attributes wins.
    score = (
        f"float(effect / pow(weight * (1 - weight / whole.weight), {SIZE_DISCOUNT}))"
    )
    top_row = (
        weighted.groupingSets(grouping_sets, *attributes)
        .agg(grouping_flags, *aggregations)
        .withColumn("whole", weighted.select(F.struct(*aggregations)).scalar())
        .withColumn("effect", F.expr(f"least(sign(change) * ({excess}), abs(change))"))
        .filter("effect >= 0.01 AND weight < whole.weight")
        .orderBy(
            F.expr(score).desc(),
            F.expr("size(array_remove(left_out, 1))"),
            "left_out",
            *attributes,
        )
        .first()
    )
    if top_row is None:
        return None
    return {
        name: top_row[name]
        for i, name in enumerate(attributes)
        if not top_row.left_out[i]
    }


def _build_segment_filter(segment: Segment) -> Column:
    condition = F.lit(True)
    for name, value in segment.items():
        condition &= F.col(name).eqNullSafe(value)
    return condition


def _describe(segment: Segment) -> str:
    return " and ".join(
        f"{name} is missing" if value is None else f"{name} = {value!r}"
        for name, value in segment.items()
    )
