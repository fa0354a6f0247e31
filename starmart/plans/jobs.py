"""Jobs that write the full warehouse or individual tables.

Each job reads the extracts in the `source` directory, writes under `target`, and returns rows or a
summary read back from storage. If no target is given, a new directory in the shared scratch space
is used. The snapshot jobs also accept an existing warehouse as their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY, year_from_key, parent_period_key
from starmart.functions.measures import count_rows, total, sum_measures
from starmart.operators.calendars import Calendar
from starmart.operators.frames import union_all
from starmart.plans.dimensions import build_date_members
from starmart.plans.facts import (
    RETURNED,
    build_conformed_fact_rows,
    daily_rows,
    monthly_rows,
    roll_up_to_years,
)
from starmart.plans.model import (
    CUSTOMERS_DIM,
    DAILY_SNAPSHOT,
    DATE_DIM,
    DEFAULT_CALENDAR,
    FACT_TABLES,
    MONTH_DIM,
    MONTHLY_SNAPSHOT,
    PARTS_DIM,
    SALES_FACTS,
    SALES_MEASURES,
    TABLES,
    YEARLY_SNAPSHOT,
)
from starmart.plans.stages import (
    build_dimensions,
    build_facts,
    build_warehouse,
    extend_calendar,
    set_up_catalog,
)
from starmart.plans.star import DerivedStar, StarSource, StoredStar, open_star
from starmart.sources.extracts import Extracts, Sources, read_parquet
from starmart.sources.specs import TableSpec
from starmart.sources.warehouse import Warehouse, overwrite_table


def warehouse_build(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    namespace: str | None = None,
    partition_by: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the full star schema and return each table's row count and totals."""
    warehouse = Warehouse(spark, target)
    sources = Sources.at(spark, source)
    build_warehouse(
        warehouse,
        sources,
        calendar,
        namespace=namespace,
        partition_by=partition_by,
        resume=resume,
    )
    return summarize_tables(warehouse).drop("written_in_run")


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, totals (fact tables only) and the run that wrote it."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        return table.read().select(
            F.lit(spec.name).alias("table_name"),
            count_rows().alias("row_count"),
            *(sum_measures(*SALES_MEASURES) if spec in FACT_TABLES else []),
            F.lit(table.last_commit().run).cast("int").alias("written_in_run"),
        )

    summaries = union_all(map(summarize_table, TABLES))
    return summaries.select(
        "table_name", "row_count", *SALES_MEASURES, "written_in_run"
    )


def run_warehouse_setup(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the namespace and its SQL functions, then use them to aggregate line items by day."""
    with Warehouse(spark, target).run() as warehouse:
        namespace = set_up_catalog(warehouse, namespace)
    line_sales = spark.sql(
        f"""SELECT {namespace}.date_key(l_receiptdate) AS receipt_date_key,
                   {namespace}.net_sales(
                       l_extendedprice, l_discount, l_tax, IF(l_returnflag = '{RETURNED}', 1, 0)
                   ) AS net_sales
            FROM {{lines}}""",
        lines=Sources.at(spark, source)["src_lineitem"],
    )
    return line_sales.groupBy("receipt_date_key").agg(
        count_rows().alias("line_count"),
        count_rows("net_sales IS NULL").alias("unpriced_lines"),
        *sum_measures("net_sales"),
    )


def dimensions_build(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run only the dimension stage and return the members of all four dimensions."""
    with Warehouse(spark, target).run() as warehouse:
        build_dimensions(warehouse, Sources.at(spark, source), calendar)
    label_cols = [
        (CUSTOMERS_DIM, "name"),
        (PARTS_DIM, "name"),
        (DATE_DIM, "day_of_week_name"),
        (MONTH_DIM, "month_name"),
    ]
    members = union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "key", f"{label} AS label"
        )
        for spec, label in label_cols
    )
    return members.selectExpr("*", f"key = {UNKNOWN_KEY} AS is_unknown")


def run_facts_build(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Run only the fact stage and return totals by receipt year for its three tables.

    An explicit target must already contain `date_dim`. A scratch target is first seeded with the
    default calendar.
    """
    with Warehouse(spark, target).run() as warehouse:
        if target is None:
            warehouse.table(DATE_DIM).overwrite(
                build_date_members(spark, DEFAULT_CALENDAR)
            )
        build_facts(warehouse, Sources.at(spark, source))
    year_exprs = [
        (SALES_FACTS, year_from_key("receipt_date_key")),
        (DAILY_SNAPSHOT, year_from_key("receipt_date_key")),
        (MONTHLY_SNAPSHOT, parent_period_key("receipt_month_key").cast("int")),
    ]
    return union_all(
        warehouse.read(spec)
        .groupBy(F.lit(spec.name).alias("table_name"), year_expr.alias("receipt_year"))
        .agg(count_rows().alias("row_count"), *sum_measures(*SALES_MEASURES))
        for spec, year_expr in year_exprs
    )


def run_calendar_extension(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Extend the calendar so the snapshots cover all sales, and return a summary by month."""
    with Warehouse(spark, target).run() as warehouse:
        star = DerivedStar(Sources.at(spark, source))
        warehouse.table(SALES_FACTS).create_if_absent(lambda: star.sales_facts)
        extend_calendar(warehouse, calendar)
    daily_df = warehouse.read(DAILY_SNAPSHOT).select(
        parent_period_key("receipt_date_key").alias("month_key"),
        F.lit("day").alias("grain"),
    )
    monthly_df = warehouse.read(MONTHLY_SNAPSHOT).selectExpr(
        "receipt_month_key AS month_key", "'month' AS grain", "net_sales"
    )
    in_original_range = f"BETWEEN {calendar.first_month} AND {calendar.last_month}"
    return (
        union_all([daily_df, monthly_df])
        .groupBy("month_key")
        .agg(
            F.expr(
                f"month_key <> {UNKNOWN_KEY} AND month_key NOT {in_original_range}"
            ).alias("is_added"),
            count_rows("grain = 'day'").alias("daily_rows"),
            count_rows("grain = 'month'").alias("monthly_rows"),
            total("net_sales").alias("net_sales"),
        )
    )


def customers_dim(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Write the customer dimension, denormalized with nation and region."""
    return overwrite_table(
        DerivedStar(Sources.at(spark, source)).customers_dim, CUSTOMERS_DIM, target
    )


def parts_dim(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Write the part dimension."""
    return overwrite_table(
        DerivedStar(Sources.at(spark, source)).parts_dim, PARTS_DIM, target
    )


def sales_facts(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Write the sales fact table at order line grain."""
    return overwrite_table(
        DerivedStar(Sources.at(spark, source)).sales_facts, SALES_FACTS, target
    )


def daily_sales_snapshot(
    spark: SparkSession,
    source: StarSource,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write sales by receipt day, customer and part, zero-filling days with no sales."""
    star = open_star(spark, source, calendar)
    return overwrite_table(
        daily_rows(star.sales_facts, star.date_dim), DAILY_SNAPSHOT, target
    )


def monthly_sales_snapshot(
    spark: SparkSession,
    source: StarSource,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write sales by receipt month, customer and part, rolled up from the daily snapshot."""
    star = open_star(spark, source, calendar)
    is_stored = isinstance(star, StoredStar)
    monthly_df = monthly_rows(star.daily_sales_snapshot, clustered=is_stored)
    return overwrite_table(monthly_df, MONTHLY_SNAPSHOT, target, clustered=is_stored)


def yearly_sales_snapshot(
    spark: SparkSession, source: StarSource, target: str | None = None
) -> DataFrame:
    """Write sales by receipt year, customer and part, rolled up from the monthly snapshot."""
    star = open_star(spark, source)
    is_stored = isinstance(star, StoredStar)
    yearly_df = roll_up_to_years(star.monthly_sales_snapshot, clustered=is_stored)
    return overwrite_table(yearly_df, YEARLY_SNAPSHOT, target, clustered=is_stored)


def sales_facts_conformed(spark: SparkSession, source: str) -> DataFrame:
    """Build sales facts in the declared schema from loosely typed `lineitem` and `orders`."""
    line_items, orders = (
        read_parquet(spark, source, name) for name in ("lineitem", "orders")
    )
    return build_conformed_fact_rows(line_items, orders)
