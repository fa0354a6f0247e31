"""Persistent high-water mark tracking for a job's sources, based on `loaded_at`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.changes import split_by_arrival
from starmart.operators.frames import union_all
from starmart.sources.files import Folder
from starmart.sources.warehouse import Warehouse


class ArrivalLog:
    """Splits growing sources into incremental loads whose boundaries are immutable once recorded.

    The high-water mark is the end of the last recorded load. New rows with an earlier `loaded_at`
    would belong to a closed load, so they raise an error instead of being silently skipped.
    """

    def __init__(
        self, warehouse: Warehouse, job_name: str, sources: Sequence[DataFrame]
    ) -> None:
        self._sources = sources
        self._folder = Folder(
            warehouse.spark, f"{warehouse.location}/_arrivals/{job_name}"
        )
        self._version = self._folder.last_number(".json")
        end_times, recorded_count = (
            self._folder.read_json(f"{self._version}.json")
            if self._version
            else ([], 0)
        )
        self._ends = [datetime.fromisoformat(end) for end in end_times]
        self._is_new = (
            f"loaded_at >= TIMESTAMP_NTZ'{end_times[-1]}'" if end_times else "true"
        )
        arrivals_df = union_all(source.select("loaded_at") for source in sources)
        self._rows, self.new_rows, self._latest = arrivals_df.selectExpr(
            "count(*)", f"count_if({self._is_new})", "max(loaded_at)"
        ).first()
        if self._rows - self.new_rows > recorded_count:
            raise ValueError(
                f"{job_name} has read up to {end_times[-1]}, but earlier rows were added since"
            )

    def even_cutoffs(self, num_loads: int) -> list[date]:
        """Return dates that split the first source's new rows into about `num_loads` even loads."""
        if num_loads < 2 or not self.new_rows:
            return []
        load_date = F.col("loaded_at").cast("date")
        quantiles = [i / num_loads for i in range(1, num_loads)]
        new_rows_df = self._sources[0].filter(self._is_new)
        end_dates = new_rows_df.select(
            F.percentile_approx(load_date, quantiles, 100)
        ).first()[0]
        return [end_date + timedelta(days=1) for end_date in end_dates or []]

    def loads(self, cutoffs: Sequence[date] = ()) -> list[tuple[DataFrame, ...]]:
        """Record loads for the new rows, then return every load so far as one DataFrame per source.

        Each cutoff starts a load. Cutoffs before the high-water mark must match a recorded boundary.
        """
        new_cutoffs = sorted(
            {datetime.fromisoformat(str(cutoff)) for cutoff in cutoffs} - {*self._ends}
        )
        if new_cutoffs and self._ends and new_cutoffs[0] < self._ends[-1]:
            raise ValueError(
                f"the cutoff {new_cutoffs[0]} lies inside a load that is already recorded"
            )
        if new_cutoffs or self.new_rows or not self._ends:
            exclusive_end = (self._latest or datetime.min) + timedelta(microseconds=1)
            self._ends += [*new_cutoffs, max([*new_cutoffs, exclusive_end])]
            self._version, self.new_rows = self._version + 1, 0
            log_entry = [[end.isoformat() for end in self._ends], self._rows]
            self._folder.create_json(f"{self._version}.json", log_entry)
        loads_by_source = (
            split_by_arrival(source, self._ends)[:-1] for source in self._sources
        )
        return list(zip(*loads_by_source, strict=True))
