"""Strict parsing of delimited text records against a declared schema.

Spark's CSV reader accepts quotes, signs, exponents, extra decimals and partial dates, and does
not report why a record failed. Warehouse loads need strict formats and an explicit reject reason.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Regex that a raw field value must match, by SQL type.
TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "decimal(18,2)": "-?[0-9]+([.][0-9]{1,2})?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_records(
    records_df: DataFrame,
    text_col: str,
    fields: Mapping[str, str],
    key_cols: Sequence[str],
    delimiter: str = "|",
) -> DataFrame:
    """Parse unquoted delimited text in `text_col`, adding `reject_reason` and the typed `fields`.

    Values are trimmed, and empty values become null. The reject reason is the first that applies
    of `field_count`, `bad_value` and `missing_key`, or null for a valid record. Rejected records
    have null in all parsed fields. Malformed records never fail the job.
    """
    # The split limit collects any number of extra fields into a single trailing token.
    tokens = F.split(text_col, re.escape(delimiter), len(fields) + 1)
    raw_df = records_df.withColumn("_pieces", tokens).selectExpr(
        "*",
        *(
            f"nullif(trim(get(_pieces, {index})), '') AS _{name}"
            for index, name in enumerate(fields)
        ),
    )
    typed_df = raw_df.selectExpr(
        "*",
        *(
            f"{_build_cast_sql(f'_{name}', sql_type)} AS {name}"
            for name, sql_type in fields.items()
        ),
    )
    has_bad_value = " OR ".join(
        f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in fields
    )
    has_missing_key = " OR ".join(f"{name} IS NULL" for name in key_cols)
    reason = f"""CASE WHEN size(_pieces) <> {len(fields)} THEN 'field_count'
                      WHEN {has_bad_value} THEN 'bad_value' WHEN {has_missing_key} THEN 'missing_key' END"""
    return typed_df.withColumn("reject_reason", F.expr(reason)).selectExpr(
        *records_df.columns,
        "reject_reason",
        *(f"IF(reject_reason IS NULL, {name}, NULL) AS {name}" for name in fields),
    )


def _build_cast_sql(field: str, sql_type: str) -> str:
    if sql_type == "string":
        return field
    return rf"IF({field} RLIKE r'\A{TYPE_PATTERNS[sql_type]}\z', try_cast({field} AS {sql_type}), NULL)"
