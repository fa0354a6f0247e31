"""Registration of the warehouse's shared functions as SQL UDFs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.functions.keys import DATE_KEY_SQL
from starmart.functions.measures import MONEY_TYPE, NET_SALES_SQL

SQL_FUNCTIONS = {
    "date_key": (
        "(input_date DATE) RETURNS BIGINT",
        "The date_dim key of a day: its digits as the number yyyyMMdd",
        DATE_KEY_SQL.format(day="input_date"),
    ),
    "net_sales": (
        f"(price {MONEY_TYPE}, discount {MONEY_TYPE}, tax {MONEY_TYPE}, is_returned INT) RETURNS {MONEY_TYPE}",
        "What a line earns, in cents, once discounted and taxed; 0 if it was returned",
        NET_SALES_SQL.format(
            price="price", discount="discount", tax="tax", is_returned="is_returned"
        ),
    ),
}


def register_sql_functions(spark: SparkSession, namespace: str | None = None) -> None:
    """Create or replace `date_key` and `net_sales` in `namespace`, or as temporary functions.

    They use the same SQL as the column functions, and Spark inlines them into each query.
    """
    for name, (signature, comment, body) in SQL_FUNCTIONS.items():
        function = (
            f"FUNCTION {namespace}.{name}"
            if namespace
            else f"TEMPORARY FUNCTION {name}"
        )
        spark.sql(
            f"CREATE OR REPLACE {function}{signature} COMMENT '{comment}' RETURN {body}"
        )
