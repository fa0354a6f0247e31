"""Exact decimal arithmetic for monetary values, and aggregates shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Apply the return flag first, so a returned line is 0 even if the other factors would overflow.
NET_SALES_SQL = (
    "try_cast(try_multiply((1 - {is_returned}) * {price} * (1 - {discount}), 1 + {tax})"
    f" AS {MONEY_TYPE})"
)


def net_sales(price: str, discount: str, tax: str, is_returned: str = "0") -> Column:
    """Compute the price after discount and tax, rounded once to cents, or 0 for a returned line.

    Ties round away from zero. The result is null if any argument is null or if it overflows
    `MONEY_TYPE`.
    """
    return F.expr(
        NET_SALES_SQL.format(
            price=f"CAST({price} AS {MONEY_TYPE})",
            discount=f"CAST({discount} AS {MONEY_TYPE})",
            tax=f"CAST({tax} AS {MONEY_TYPE})",
            is_returned=f"({is_returned})",
        )
    )


def flag_equals(column: str, code: str) -> Column:
    """Return 1 where the column equals `code` and 0 otherwise, including for nulls."""
    return F.equal_null(column, F.lit(code)).cast("int")


def total(measure: str, where: str | None = None) -> Column:
    """Return the exact sum of a measure, optionally filtered, or 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(coalesce(sum({measure}){filter_clause}, 0) AS {TOTAL_TYPE})")


def sum_measures(*measures: str) -> list[Column]:
    """Return the `total` of each measure, aliased to the measure name."""
    return [total(measure).alias(measure) for measure in measures]


def count_rows(where: str | None = None) -> Column:
    """Count all rows, or only those matching `where`."""
    return F.expr(f"count_if({where})" if where else "count(*)")


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide in double precision, returning null if the divisor is 0 or null."""
    return F.expr(f"try_divide(CAST({dividend} AS DOUBLE), CAST({divisor} AS DOUBLE))")
