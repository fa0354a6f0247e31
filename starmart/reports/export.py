"""Denormalized sales export for reporting tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import coalesce_unknown_key
from starmart.operators.star import date_role, lookup, join_dimensions
from starmart.plans.model import SALES_MEASURES
from starmart.plans.star import StarSource, open_star
from starmart.sources.warehouse import Warehouse

EXPORT_NAME = "sales_wide"
LABEL_COLUMNS = ("customer_name", "nation", "region", "part_name", "brand")
DATE_COLUMNS = ("order_date", "commit_date", "ship_date", "receipt_date")


def sales_wide_export(
    spark: SparkSession, source: StarSource, target: str | None = None
) -> DataFrame:
    """Export every fact with its dimension attributes, partitioned by receipt year.

    `<target>/sales_wide` is a plain Parquet directory that each export fully overwrites.
    """
    star = open_star(spark, source)
    denormalized = join_dimensions(
        star.sales_facts,
        lookup(
            "customer_key", star.customers_dim, "nation", "region", customer_name="name"
        ),
        lookup("part_key", star.parts_dim, "brand", part_name="name"),
        *(
            date_role(f"{role}_key", star.date_dim, **{role: "date"})
            for role in DATE_COLUMNS
        ),
    )
    year = coalesce_unknown_key(F.year("receipt_date")).alias("receipt_year")
    output = denormalized.select(
        "order_num",
        "line_item_num",
        *LABEL_COLUMNS,
        *DATE_COLUMNS,
        *SALES_MEASURES,
        year,
    )
    with Warehouse(spark, target).run() as warehouse:
        return warehouse.export(output, EXPORT_NAME, "receipt_year")
