"""Source tables for the tests. All companies, addresses and phone numbers are fictitious."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.functions.measures import MONEY_TYPE
from starmart.sources.extracts import (
    CUSTOMER_SCHEMA,
    CDC_FEEDS,
    LINE_SCHEMA,
    NATION_SCHEMA,
    PART_SCHEMA,
    REGION_SCHEMA,
    SCHEMAS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}
STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY_TYPE: Decimal,
}

Rows = list[dict]


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to Parquet using the source table's schema.

    Missing values are written as null. Dates, timestamps and amounts may be passed as strings.
    """
    columns = {}
    for column, sql_type in SCHEMAS[table_name].items():
        values = [row.get(column) for row in rows]
        if sql_type in STRING_PARSERS:
            values = [
                None if v is None else STRING_PARSERS[sql_type](str(v)) for v in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[sql_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_sources(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def rows_to_dicts(columns: Sequence[str], *rows: tuple) -> Rows:
    return [dict(zip(columns, row, strict=False)) for row in rows]


def header(
    order_key: int | None, customer_key: int | None = 1, day="1996-02-01", **overrides
) -> dict:
    row = {"o_orderkey": order_key, "o_custkey": customer_key, "o_orderdate": day}
    return {**row, "loaded_at": "1996-02-01T12:00", **overrides}


def line(
    order_key: int | None,
    number: int | None,
    part: int | None = 10,
    price=10,
    **overrides,
) -> dict:
    row = {
        "l_orderkey": order_key,
        "l_linenumber": number,
        "l_partkey": part,
        "l_extendedprice": price,
    }
    defaults = {
        "l_quantity": 1,
        "l_discount": 0,
        "l_tax": 0,
        "l_returnflag": "N",
        "l_linestatus": "F",
    }
    dates = {
        "l_shipdate": "1996-02-20",
        "l_commitdate": "1996-02-25",
        "l_receiptdate": "1996-02-29",
    }
    return {**row, **defaults, **dates, "loaded_at": "1996-03-01T12:00", **overrides}


def change(
    change_id: int, op: str, changed_at: str, row: dict, loaded_at: str | None = None
) -> dict:
    timestamps = {"changed_at": changed_at, "loaded_at": loaded_at or changed_at}
    return {**row, "change_id": change_id, "op": op, **timestamps}


def make_example_tables() -> dict[str, Rows]:
    half_cent = {"price": "0.25", "l_discount": "0.50", "l_receiptdate": "1996-02-28"}
    customers = rows_to_dicts(
        CUSTOMER_SCHEMA,
        (1, "Ash Ltd", "1 First St", 0, "10-100"),
        (2, "Birch SA", None, 1, "20-200"),
        (3, "Cedar Inc", "3 Third St", 2, "30-300"),
        (4, "Elm plc", "4 Fourth St", None, "40-400"),
    )
    return {
        "src_region": rows_to_dicts(REGION_SCHEMA, (0, "AFRICA"), (1, "EUROPE")),
        "src_nation": rows_to_dicts(
            NATION_SCHEMA, (0, "KENYA", 0), (1, "FRANCE", 1), (2, "NOWHERE", 9)
        ),
        "src_customer": customers,
        "src_part": rows_to_dicts(
            PART_SCHEMA,
            (10, "bolt", "M1", "B1", "STEEL", 5, "BOX", "9.99"),
            (20, "nut", None, "B2", "BRASS", None, "BAG", "1.50"),
        ),
        "src_orders": [
            header(100),
            header(200, None, None),
            header(300, 3),
            header(400, 2),
        ],
        "src_lineitem": [
            line(100, 1, price=100, l_quantity=2, l_discount="0.10", l_tax="0.05"),
            line(100, 2, price=50, l_returnflag="R"),
            line(100, 3, l_returnflag="A", l_linestatus="O", **half_cent),
            line(100, 4, l_returnflag="A", l_linestatus="O", **half_cent),
            line(
                100,
                5,
                part=77,
                l_tax="0.08",
                l_linestatus="O",
                l_receiptdate="1996-03-01",
            ),
            *rows_to_dicts(
                [*LINE_SCHEMA, "loaded_at"],
                (200, 1, None, 3, 30, *[None] * 7, "1996-03-01T12:00"),
            ),
            line(300, 1, part=20, price=40, l_quantity=4, l_receiptdate="1999-01-05"),
            line(999, 1, price=1),
            line(100, None, price=1),
        ],
        "cdc_customer": [
            change(1, "U", "1997-01-01T00:00", customers[0] | {"c_nationkey": 1}),
            change(2, "D", "1997-01-01T00:00", {"c_custkey": 2}),
            change(
                3,
                "I",
                "1997-01-01T00:00",
                {"c_custkey": 5, "c_name": "Fir", "c_nationkey": 0},
            ),
        ],
    }


def generate_dirty_tables(seed: int) -> dict[str, Rows]:
    return _DirtyDataGenerator(seed).tables()


class _DirtyDataGenerator:
    """Generate random rows with low-cardinality values to force duplicates and key collisions."""

    EDGE_DAYS = (
        "1900-01-01 1969-12-31 1991-12-31 1992-01-01 1993-01-01 1995-01-01 1996-01-01 1996-02-29"
        " 1996-03-06 1996-04-07 1996-12-31 1997-01-01 1997-06-30 1997-07-01 1997-12-31 1998-01-01"
        " 1998-12-31 1999-01-01 2099-12-31"
    ).split()
    CUSTOMERS = [0, *range(2**33, 2**33 + 39)]
    PARTS = [0, *range(2**34, 2**34 + 23)]
    ORDERS = [0, *range(2**35, 2**35 + 119)]

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values: object) -> object:
        """Return a random choice from `values`, or None with 8% probability."""
        return None if self.random.random() < 0.08 else self.random.choice(values)

    def key(self, keys: Sequence[int]) -> int:
        """Sample a key with skew: the first key a third of the time, otherwise a uniform choice."""
        return keys[0] if self.random.random() < 1 / 3 else self.random.choice(keys)

    def day(self) -> date:
        if self.random.random() < 0.4:
            return date.fromisoformat(self.random.choice(self.EDGE_DAYS))
        return date(1996, 11, 1) + timedelta(self.random.randrange(500))

    def instant(self) -> datetime:
        time_of_day = self.random.choice(
            [time(0), time(0), time(0, 0, 0, 1), time(2, 30), time.max]
        )
        return datetime.combine(self.day(), time_of_day)

    def customer(self, key: int) -> dict:
        name = self.pick(
            "Ash Ltd", " ASH  ltd", "Éclat", "éclat", "", " ", f"Firm {key}"
        )
        address = self.pick(
            "1 First St", "1  first st ", 'A "B"|\nC', "", f"{key} Long Rd"
        )
        phone = self.pick(
            "000-000-0000", "n/a", "123456", f"+99 555 01{key % 15:02}", str(key)
        )
        nation = self.pick(0, 0, 1, 1, 2, 3, 4, 5, 6, 9)
        return rows_to_dicts(
            CUSTOMER_SCHEMA,
            (key, name, address, nation, phone, self.pick(-1, 5), "retail"),
        )[0]

    def part(self, key: int) -> dict:
        attributes = [
            self.pick(*choices) for choices in ("ab", "MN", ["B", "b", "B ", ""], "ST")
        ]
        price = self.pick(0, "9.99", 10)
        return rows_to_dicts(
            PART_SCHEMA, (key, *attributes, self.pick(1, 2), self.pick("box"), price)
        )[0]

    def header(self, order_key: int | None) -> dict:
        return header(
            order_key,
            self.pick(self.key(self.CUSTOMERS)),
            self.pick(self.day()),
            o_totalprice=self.pick(0, 10, 20),
            o_orderpriority=self.pick("rush", "normal"),
            loaded_at=self.instant(),
        )

    def line(self, order_key: int | None, number: int | None) -> dict:
        amounts = [
            self.pick(1, 2, "0.5", 0, -1),
            self.pick(10, 10, "0.25", "-0.25", 0, "98765.43"),
        ]
        rates = [self.pick(0, 0, "0.05", "0.5", 1, "1.5", "-0.05") for _ in range(2)]
        codes = [self.pick("R", "N", "N", "A", "r", "R ", ""), self.pick("F", "O", "f")]
        dates = [self.pick(self.day()) for _ in range(3)]
        row = (
            order_key,
            number,
            self.pick(self.key(self.PARTS)),
            *amounts,
            *rates,
            *codes,
            *dates,
        )
        text_fields = {
            "l_shipmode": self.pick("van", "barge"),
            "l_comment": self.pick("ok", "🔩"),
        }
        return (
            rows_to_dicts(LINE_SCHEMA, row)[0]
            | text_fields
            | {"loaded_at": self.instant()}
        )

    def feed(
        self, extract_name: str, count: int, row_factory: Callable[[], dict]
    ) -> Rows:
        key_columns = CDC_FEEDS[extract_name][1]
        changes, last_row_by_key = [], {}
        for change_id in self.random.sample(range(count), count):
            row, op = row_factory(), self.random.choice("IUUUD")
            row_key = tuple(row[column] for column in key_columns)
            if self.random.random() < 0.4:
                row = last_row_by_key.get(row_key, row)
            last_row_by_key[row_key] = row
            payload = (
                {column: row[column] for column in key_columns} if op == "D" else row
            )
            changes.append(
                change(change_id, op, self.instant(), payload, self.instant())
            )
        return changes + self.random.sample(changes, count // 10)

    def tables(self) -> dict[str, Rows]:
        rng = self.random
        headers = [
            self.header(self.pick(key)) for key in self.ORDERS[:100] + self.ORDERS[:12]
        ]
        order_keys = [self.key(self.ORDERS) for _ in range(500)] + self.ORDERS[1:5] * 60
        lines = [
            self.line(self.pick(key), self.pick(*range(1, 8))) for key in order_keys
        ]
        redelivered = [
            row | {"loaded_at": self.instant()} for row in rng.sample(lines, 30)
        ]
        corrected = [
            row | {"l_tax": self.pick("0.07")} for row in rng.sample(lines, 30)
        ]
        raw_records = [
            "|".join(str(row[column] or "") for column in LINE_SCHEMA)
            for row in lines[:50]
        ]
        return {
            "src_region": rows_to_dicts(
                REGION_SCHEMA, (0, "NORTH"), (1, "SOUTH"), (2, None), (3, "VOID")
            ),
            "src_nation": rows_to_dicts(
                NATION_SCHEMA,
                *[
                    (0, "ALDA", 0),
                    (1, "ALDA", 1),
                    (2, None, 1),
                    (3, "BÉRU", 2),
                    (4, "ALDA", 0),
                ],
                *[(5, "LOST", 8), (6, "ADRIFT", None)],
            ),
            "src_customer": [self.customer(key) for key in self.CUSTOMERS[:32]],
            "src_part": [self.part(key) for key in [*self.PARTS[:20], 7]],
            "src_orders": headers + rng.sample(headers, 8),
            "src_lineitem": lines + rng.sample(lines, 30) + redelivered + corrected,
            "cdc_customer": self.feed(
                "src_customer", 120, lambda: self.customer(self.key(self.CUSTOMERS))
            ),
            "cdc_part": self.feed(
                "src_part", 90, lambda: self.part(self.key(self.PARTS))
            ),
            "cdc_orders": self.feed(
                "src_orders", 30, lambda: self.header(rng.choice(self.ORDERS))
            ),
            "cdc_lineitem": self.feed(
                "src_lineitem",
                60,
                lambda: self.line(self.key(self.ORDERS), rng.randint(5, 9)),
            ),
            "landing_lineitem": [
                {"record_id": record_id, "file_name": "depot.txt", "raw_text": record}
                for record_id, record in enumerate(raw_records)
            ],
        }
