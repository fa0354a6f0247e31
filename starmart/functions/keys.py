"""Dimension key helpers and conversions between dates and yyyyMMdd or yyyyMM calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1

# Arithmetic is several times cheaper than formatting the date as a string and parsing it back.
DATE_KEY_SQL = "CAST(year({day}) AS BIGINT) * 10000 + month({day}) * 100 + day({day})"


def coalesce_unknown_key(key: Column | str) -> Column:
    """Replace a null key with the unknown member key."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def all_keys_known(*keys: str) -> Column:
    """Return true where none of the keys references the unknown member."""
    return F.expr(" AND ".join(f"{key} <> {UNKNOWN_KEY}" for key in keys))


def date_key(date_expr: str) -> Column:
    """Convert a date to a yyyyMMdd integer key, preserving nulls."""
    return F.expr(DATE_KEY_SQL.format(day=date_expr))


def month_key(date_expr: str) -> Column:
    """Convert a date to a yyyyMM integer key, preserving nulls."""
    return F.expr(f"CAST(year({date_expr}) AS BIGINT) * 100 + month({date_expr})")


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd key to a date, or null for the unknown key."""
    return F.expr(
        f"IF({key} = {UNKNOWN_KEY}, NULL,"
        f" make_date({key} div 10000, {key} div 100 % 100, {key} % 100))"
    )


def year_from_key(key: str) -> Column:
    """Extract the year from a yyyyMMdd key, preserving the unknown key."""
    return F.expr(
        f"CAST(IF({key} = {UNKNOWN_KEY}, {UNKNOWN_KEY}, {key} div 10000) AS INT)"
    )


def parent_period_key(key: str) -> Column:
    """Roll up a date key to its month key or a month key to its year; preserve the unknown key."""
    return F.expr(f"IF({key} = {UNKNOWN_KEY}, {UNKNOWN_KEY}, {key} div 100)")


def days_between(start_key: str, end_key: str) -> Column:
    """Return the number of days from `start_key` to `end_key`, or null if either is unknown."""
    return F.datediff(date_from_key(end_key), date_from_key(start_key))


def month_index(key: str) -> Column:
    """Convert a yyyyMM key to a sequential index in which consecutive months differ by one."""
    return F.expr(f"CAST(({key}) div 100 * 12 + ({key}) % 100 - 1 AS INT)")


def month_key_from_index(index: str) -> Column:
    """Convert a `month_index` back to a yyyyMM key."""
    return F.expr(f"({index}) div 12 * 100 + ({index}) % 12 + 1")
