"""Tracking of the line and header changes already merged into the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.maintenance.members import DEFAULT_BUCKETS
from starmart.operators.changes import CHANGE_ORDER, get_latest_changes
from starmart.plans.facts import FACT_HEADER
from starmart.plans.model import SALES_FACTS
from starmart.session import materialize_as_parquet
from starmart.sources.extracts import CDC_FIELDS, CDC_FEEDS, LINE_SCHEMA, Sources
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.warehouse import Warehouse

FACT_SOURCES = {"src_lineitem": LINE_SCHEMA, "src_orders": FACT_HEADER}


class MergedChangeStore:
    """Stores the latest merged change per key for one extract, alongside the fact table.

    This allows CDC feeds to be incremental and to arrive out of order. Entries remain valid until
    the fact table is next rebuilt from extracts.
    """

    def __init__(
        self, warehouse: Warehouse, extract: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self._feed, self.key = CDC_FEEDS[extract]
        self._columns = CDC_FIELDS | FACT_SOURCES[extract]
        spec = TableSpec(
            f"merged_{self._feed}",
            self._columns | {"fact_origin": "int"},
            layout=Layout.hashed(self.key[0], buckets),
        )
        self._table = warehouse.table(spec).create_if_absent()
        self._origin = warehouse.table(SALES_FACTS).last_commit().origin

    def stored(self, order_keys: DataFrame) -> DataFrame:
        """Read the recorded changes from the buckets that the given order keys hash to."""
        changes = self._table.read(
            self._table.partitions_of(order_keys.toDF(self.key[0]))
        )
        return changes.filter(F.col("fact_origin") == self._origin).select(
            *self._columns
        )

    def news(self, sources: Sources) -> DataFrame:
        """Return the feed's latest change per key, if it is newer than any recorded change."""
        feed = sources[self._feed].select(*self._columns)
        sequence_expr = f"struct({', '.join(CHANGE_ORDER)})"
        last_applied = self.stored(feed.select(self.key[0])).selectExpr(
            *self.key, f"{sequence_expr} AS decided"
        )
        joined = get_latest_changes(feed, self.key).join(
            last_applied, list(self.key), "left"
        )
        new_changes = joined.filter(f"decided IS NULL OR {sequence_expr} > decided")
        return materialize_as_parquet(new_changes.select(*self._columns))

    def record(self, new_changes: DataFrame) -> None:
        entries = new_changes.withColumn("fact_origin", F.lit(self._origin))
        self._table.merge(entries.select(*self.key), entries)
