"""Special date dimension members, so all fact dates resolve and missing dates have a reason."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import all_keys_known
from starmart.functions.measures import count_rows, sum_measures
from starmart.operators.calendars import Calendar
from starmart.operators.frames import union_all
from starmart.plans.dimensions import build_date_members
from starmart.plans.facts import build_fact_rows
from starmart.plans.model import (
    DATE_DIM,
    DATE_ROLES,
    DEFAULT_CALENDAR,
    DIMENSION_FOREIGN_KEYS,
    SALES_FACTS,
)
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.warehouse import Warehouse

NOT_APPLICABLE = -2
PENDING = -3
OUTSIDE_CALENDAR = -4
SPECIAL_MEMBERS = {
    NOT_APPLICABLE: "Not Applicable",
    PENDING: "Pending",
    OUTSIDE_CALENDAR: "Outside Calendar",
}
# Return flag for a line item that has been neither accepted nor returned.
OPEN_RETURN_FLAG = "N"

SPECIAL_DATE_DIM = replace(
    DATE_DIM,
    name="date_dim_with_special_members",
    columns={**DATE_DIM.columns, "member_kind": "string"},
)
RESOLVED_FACTS = replace(
    SALES_FACTS,
    name="sales_facts_with_special_dates",
    foreign_keys=DIMENSION_FOREIGN_KEYS
    | dict.fromkeys(DATE_ROLES, SPECIAL_DATE_DIM.name),
)


def with_special_members(date_dim: DataFrame) -> DataFrame:
    """Add the `SPECIAL_MEMBERS` rows and a `member_kind` column to the date dimension."""
    map_entries = ", ".join(
        f"{key}L, '{kind}'" for key, kind in SPECIAL_MEMBERS.items()
    )
    special_df = date_dim.sparkSession.sql(
        f"SELECT explode(map({map_entries})) AS (key, member_kind)"
    )
    member_kind = F.when(all_keys_known("key"), "Day").otherwise("Unknown")
    return union_all([date_dim.withColumn("member_kind", member_kind), special_df])


def with_resolved_dates(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Map date keys to special members where applicable. `facts` must include `l_returnflag`.

    Missing ship and receipt dates on open lines map to `NOT_APPLICABLE`. A missing receipt date on
    a fulfilled line not yet accepted or returned maps to `PENDING`. Other missing dates stay
    unknown, and out-of-range dates map to `OUTSIDE_CALENDAR`.
    """
    is_open = F.col("is_fulfilled") == 0
    is_pending = F.col("l_returnflag") == OPEN_RETURN_FLAG
    missing_date_rules = {
        "ship_date_key": F.when(is_open, NOT_APPLICABLE),
        "receipt_date_key": F.when(is_open, NOT_APPLICABLE).when(is_pending, PENDING),
    }

    def resolve_date_key(role: str) -> Column:
        fallback_key = F.coalesce(missing_date_rules.get(role, F.lit(None)), role)
        in_range_key = F.when(calendar.holds(role), F.col(role))
        return in_range_key.when(all_keys_known(role), OUTSIDE_CALENDAR).otherwise(
            fallback_key
        )

    return facts.withColumns({role: resolve_date_key(role) for role in DATE_ROLES})


def calendar_special_members(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write the date dimension and facts with resolved dates; return totals by role and member."""
    line_items, orders = Sources.at(spark, source).open("src_lineitem", "src_orders")
    base_facts = build_fact_rows(line_items, orders, ["l_returnflag"])
    with Warehouse(spark, target).run() as warehouse:
        date_dim, facts = warehouse.overwrite_all(
            (
                SPECIAL_DATE_DIM,
                with_special_members(build_date_members(spark, calendar)),
            ),
            (RESOLVED_FACTS, with_resolved_dates(base_facts, calendar)),
        )
    role_cols = [
        F.col(role).alias(role.removesuffix("_date_key")) for role in DATE_ROLES
    ]
    return (
        facts.unpivot("net_sales", role_cols, "date_role", "date_key")
        .groupBy("date_role", "date_key")
        .agg(count_rows().alias("fact_count"), *sum_measures("net_sales"))
        .join(
            F.broadcast(date_dim.selectExpr("key AS date_key", "member_kind")),
            "date_key",
            "left",
        )
        .select("date_role", "date_key", "member_kind", "fact_count", "net_sales")
    )
