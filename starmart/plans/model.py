"""Table definitions for the sales star schema."""

from __future__ import annotations

from starmart.functions.measures import MONEY_TYPE, TOTAL_TYPE
from starmart.operators.calendars import Calendar
from starmart.sources.specs import Layout, TableSpec

DEFAULT_CALENDAR = Calendar.of_years(1992, 1998)

CUSTOMERS_DIM = TableSpec(
    name="customers_dim",
    description="One row per customer, as they are today, with nation and region",
    columns={
        "key": "bigint",
        "name": "string",
        "address": "string",
        "nation": "string",
        "region": "string",
        "phone": "string",
    },
    required=("key",),
    primary_key=("key",),
)

PARTS_DIM = TableSpec(
    name="parts_dim",
    description="One row per catalog part, as it is today",
    columns={
        "key": "bigint",
        "name": "string",
        "manufacturer": "string",
        "brand": "string",
        "type": "string",
        "size": "int",
        "container": "string",
        "price": MONEY_TYPE,
    },
    required=("key",),
    primary_key=("key",),
)

DATE_DIM = TableSpec(
    name="date_dim",
    description="One row per day, keyed yyyyMMdd; day_of_week 1 is Sunday, weeks are ISO weeks",
    columns={
        "key": "bigint",
        "date": "date",
        "day_of_week_name": "string",
        "day_of_week": "int",
        "day_of_month": "int",
        "day_of_year": "int",
        "week_of_year": "int",
        "month_name": "string",
        "month_number": "int",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
    required=("key",),
    primary_key=("key",),
)

MONTH_DIM = TableSpec(
    name="month_dim",
    description="One row per month, keyed yyyyMM, with its first day and its length",
    columns={
        "key": "bigint",
        "date": "date",
        "month_name": "string",
        "month_number": "int",
        "quarter": "int",
        "year": "int",
        "num_days": "int",
    },
    required=("key",),
    primary_key=("key",),
)

# Labels for each dimension's unknown member. Attributes not listed here are null.
UNKNOWN_LABELS = {
    "customers_dim": {
        "name": "unknown name",
        "address": "unknown address",
        "nation": "unknown nation",
        "region": "unknown region",
        "phone": "unknown phone number",
    },
    "parts_dim": {
        "name": "unknown part",
        "manufacturer": "unknown manufacturer",
        "brand": "unknown brand",
        "type": "unknown type",
        "container": "unknown container",
    },
    "date_dim": {
        "day_of_week_name": "unknown day of week",
        "month_name": "unknown month",
    },
    "month_dim": {"month_name": "unknown month"},
}

DIMENSION_FOREIGN_KEYS = {
    "customer_key": CUSTOMERS_DIM.name,
    "part_key": PARTS_DIM.name,
}
DIMENSION_KEY_COLUMNS = tuple(DIMENSION_FOREIGN_KEYS)

# The fact table's four role-playing date keys, mapped to their source columns.
DATE_ROLES = {
    "order_date_key": "o_orderdate",
    "commit_date_key": "l_commitdate",
    "receipt_date_key": "l_receiptdate",
    "ship_date_key": "l_shipdate",
}

SALES_MEASURES = ("num_parts", "gross_sales", "net_sales")
SNAPSHOT_MEASURES = (
    "num_parts",
    "num_parts_returned",
    "gross_sales",
    "sales_returned",
    "net_sales",
)

PERIOD_DIGITS = {"year": 4, "month": 6, "day": 8}
KEY_DIGITS = {"receipt_year_key": 4, "receipt_month_key": 6, "receipt_date_key": 8}


def build_receipt_layout(key_col: str, period: str) -> Layout:
    """Build a partition layout by receipt `year`, `month` or `day`, no finer than `key_col`."""
    if period not in PERIOD_DIGITS:
        raise ValueError(
            f"facts are partitioned by year, month or day, not by {period}"
        )
    partition_digits = min(PERIOD_DIGITS[period], KEY_DIGITS[key_col])
    grain = next(
        name for name, digits in PERIOD_DIGITS.items() if digits == partition_digits
    )
    divisor = 10 ** (KEY_DIGITS[key_col] - partition_digits)
    return Layout(
        f"receipt_{grain}", f"{key_col} div {divisor}", clustered=grain != "year"
    )


SALES_FACTS = TableSpec(
    name="sales_facts",
    description="One row per order line and matching header; a returned line has net sales of 0",
    columns={
        "order_num": "bigint",
        "line_item_num": "int",
        "customer_key": "bigint",
        "part_key": "bigint",
        "num_parts": MONEY_TYPE,
        "gross_sales": MONEY_TYPE,
        "discount": MONEY_TYPE,
        "tax": MONEY_TYPE,
        "net_sales": MONEY_TYPE,
        "is_fulfilled": "int",
        "is_returned": "int",
        **dict.fromkeys(DATE_ROLES, "bigint"),
    },
    required=("order_num", "line_item_num"),
    primary_key=("order_num", "line_item_num"),
    foreign_keys=DIMENSION_FOREIGN_KEYS | dict.fromkeys(DATE_ROLES, DATE_DIM.name),
    layout=build_receipt_layout("receipt_date_key", "month"),
)


def _build_snapshot_spec(
    name: str,
    description: str,
    period: str,
    calendar_dim: TableSpec | None,
    sum_type: str = TOTAL_TYPE,
) -> TableSpec:
    columns = {
        **dict.fromkeys(DIMENSION_KEY_COLUMNS, "bigint"),
        **{
            col: sum_type if col in SALES_MEASURES else TOTAL_TYPE
            for col in SNAPSHOT_MEASURES
        },
        period: "bigint",
    }
    return TableSpec(
        name=name,
        description=description,
        columns=columns,
        required=tuple(columns),
        primary_key=(period, *DIMENSION_KEY_COLUMNS),
        foreign_keys=DIMENSION_FOREIGN_KEYS
        | ({period: calendar_dim.name} if calendar_dim else {}),
        layout=build_receipt_layout(period, "month"),
        sort_by=(period, *DIMENSION_KEY_COLUMNS),
    )


DAILY_SNAPSHOT = _build_snapshot_spec(
    "daily_sales_snapshot",
    "Sales per receipt day, customer and part, with one zero row for each day without any",
    period="receipt_date_key",
    calendar_dim=DATE_DIM,
    sum_type="decimal(28,2)",
)

MONTHLY_SNAPSHOT = _build_snapshot_spec(
    "monthly_sales_snapshot",
    "The daily snapshot summed per receipt month, customer and part",
    period="receipt_month_key",
    calendar_dim=MONTH_DIM,
)

YEARLY_SNAPSHOT = _build_snapshot_spec(
    "yearly_sales_snapshot",
    "The monthly snapshot summed per receipt year, customer and part",
    period="receipt_year_key",
    calendar_dim=None,
)

DIMENSIONS = (CUSTOMERS_DIM, PARTS_DIM, DATE_DIM, MONTH_DIM)
FACT_TABLES = (SALES_FACTS, DAILY_SNAPSHOT, MONTHLY_SNAPSHOT)
TABLES = DIMENSIONS + FACT_TABLES
