"""Date ranges for generating date spines and filtering on date keys."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `start` to `end`.

    Its size is independent of data volume, so its DataFrames are always safe to broadcast.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the calendar starts on {self.start}, after its end {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def of_years(cls, start_year: int, end_year: int) -> Calendar:
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    @classmethod
    def spanning(cls, df: DataFrame) -> Calendar:
        """Create a calendar from the minimum to the maximum `date` in `df`."""
        return cls(*df.selectExpr("min(date)", "max(date)").first())

    @property
    def first_key(self) -> int:
        return self.start.year * 10000 + self.start.month * 100 + self.start.day

    @property
    def last_key(self) -> int:
        return self.end.year * 10000 + self.end.month * 100 + self.end.day

    @property
    def first_month(self) -> int:
        return self.first_key // 100

    @property
    def last_month(self) -> int:
        return self.last_key // 100

    def holds(self, *date_keys: str) -> Column:
        """Return a predicate that checks whether all given yyyyMMdd keys are within the range."""
        bounds = f"BETWEEN {self.first_key} AND {self.last_key}"
        return F.expr(" AND ".join(f"{key} {bounds}" for key in date_keys))

    def all_days(self) -> Column:
        """Return an array column of every date in the range."""
        return F.expr(f"sequence(DATE'{self.start}', DATE'{self.end}')")

    def all_months(self) -> Column:
        """Return an array column of the first day of every month that overlaps the range."""
        month_diff = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        start_month_expr = f"DATE'{self.start.replace(day=1)}'"
        return F.expr(
            f"transform(sequence(0, {month_diff}), n -> add_months({start_month_expr}, n))"
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, in the `date` column."""
        return spark.range(1, numPartitions=1).select(
            F.explode(self.all_days()).alias("date")
        )

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with its first day in the `date` column."""
        return spark.range(1, numPartitions=1).select(
            F.explode(self.all_months()).alias("date")
        )
