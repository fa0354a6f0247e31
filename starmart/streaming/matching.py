"""Stream-stream join of order lines to order headers within an event-time window."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.keys import coalesce_unknown_key
from starmart.functions.measures import MONEY_TYPE
from starmart.operators.frequencies import find_heavy_hitters
from starmart.plans.facts import HAS_LINE_KEY
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.files import Folder
from starmart.sources.specs import TableSpec
from starmart.sources.tables import Batch
from starmart.sources.warehouse import Warehouse
from starmart.streaming.feeds import DEFAULT_SLICES, Feeds, build_checkpointed_writer

MATCHED_LINES = TableSpec(
    name="matched_lines",
    description="Each line with every header that arrived in time, or once without a header",
    columns={
        "order_num": "bigint",
        "line_item_num": "int",
        "customer_key": "bigint",
        "gross_sales": MONEY_TYPE,
        "line_loaded_at": "timestamp_ntz",
        "header_loaded_at": "timestamp_ntz",
    },
    required=("order_num", "line_item_num"),
)

SALTS_FILE = "_salts.json"
HOT_ORDERS_FILE = "_hot_orders.json"
CLOSED_FILE = "_closed.json"

HOT_SHARE = 0.001
# Spark adds every row of a micro-batch to the state store before evicting any.
MOST_SLICE_ROWS = 12_000_000

# Watermarks need a zoned timestamp and start in 1970, so event time counts from an earlier epoch.
EVENT_TIME = (
    "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1800-01-01', loaded_at))"
)
END_OF_STREAM_TIMESTAMP = "TIMESTAMP_NTZ'2200-01-01'"


class FeedsClosedError(RuntimeError):
    """Raised on an attempt to process new rows after the join's input streams were closed."""


def order_match_writer(
    warehouse: Warehouse,
    lines: DataFrame,
    headers: DataFrame,
    days_before: int = 90,
    days_after: int = 7,
    watermark_delay: str = "1 day",
    num_salts: int = 8,
    salt_expr: str = "_metadata.row_index",
    is_closing: bool = False,
    hot_orders: Sequence[int] | None = None,
) -> DataStreamWriter:
    """Build a writer that left-joins order lines to their headers within a time window.

    A header matches if it was loaded from `days_before` days before to `days_after` days after
    the line. An unmatched line is emitted and evicted from state once both watermarks pass its
    join window. Rows may arrive up to `watermark_delay` late.

    Any order may become a hot key, so each order's lines are salted into `num_salts` buckets and
    its header is replicated to each. `salt_expr` selects the bucket and must be deterministic
    across retries; the default, the row index within the file, also distributes exact duplicates.
    If `hot_orders` is given, only those orders are salted and other headers are stored once.
    Checkpointed state depends on `num_salts` and `hot_orders`, so the values from the first run
    are persisted and later values are ignored.

    After `close_feeds`, any new row would be dropped as late, so this raises `FeedsClosedError`
    unless `is_closing` is set.
    """
    table = warehouse.table(MATCHED_LINES).create_if_absent()
    if not is_closing:
        _require_feeds_open(warehouse)
    metadata = _get_metadata_folder(warehouse)
    if not metadata.holds(SALTS_FILE):
        metadata.create_json(SALTS_FILE, num_salts)
        if hot_orders is not None:
            metadata.create_json(HOT_ORDERS_FILE, list(hot_orders))

    salted_lines = lines.filter(HAS_LINE_KEY).selectExpr(
        "l_orderkey AS order_num",
        "l_linenumber AS line_item_num",
        "l_extendedprice AS gross_sales",
        "loaded_at AS line_loaded_at",
        f"{EVENT_TIME} AS line_time",
        f"pmod(xxhash64({salt_expr}), {_build_salt_count_sql('l_orderkey', metadata)}) AS salt",
    )
    salted_headers = headers.filter("o_orderkey IS NOT NULL").selectExpr(
        "o_orderkey",
        "o_custkey",
        "loaded_at AS header_loaded_at",
        f"{EVENT_TIME} AS header_time",
        f"explode(sequence(0, {_build_salt_count_sql('o_orderkey', metadata)} - 1L)) AS header_salt",
    )
    # DST can shift zoned day intervals by an hour, so the event-time bounds only limit state size.
    join_condition = f"""
        order_num = o_orderkey AND salt = header_salt
        AND header_time >= line_time - INTERVAL {days_before + 1} DAYS
        AND header_time <= line_time + INTERVAL {days_after + 1} DAYS
        AND header_loaded_at >= line_loaded_at - INTERVAL {days_before} DAYS
        AND header_loaded_at <= line_loaded_at + INTERVAL {days_after} DAYS"""
    joined = salted_lines.withWatermark("line_time", watermark_delay).join(
        salted_headers.withWatermark("header_time", watermark_delay),
        F.expr(join_condition),
        "left",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(MATCHED_LINES.name, batch_id)
        if table.has_taken(batch):
            # A replayed batch must still be fully consumed for Spark to commit the join state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(
                batch_df.withColumn("customer_key", coalesce_unknown_key("o_custkey")),
                batch,
            )

    return build_checkpointed_writer(
        joined, warehouse, MATCHED_LINES.name
    ).foreachBatch(append_batch)


def _build_salt_count_sql(order_key_col: str, metadata: Folder) -> str:
    """Return a SQL expression for an order's number of salt buckets."""
    num_salts = metadata.read_json(SALTS_FILE)
    if not metadata.holds(HOT_ORDERS_FILE):
        return str(num_salts)
    hot_keys_sql = ", ".join(f"{key}L" for key in metadata.read_json(HOT_ORDERS_FILE))
    return (
        f"IF({order_key_col} IN ({hot_keys_sql}), {num_salts}, 1)"
        if hot_keys_sql
        else "1"
    )


def _hot_orders(lines: DataFrame) -> list[int]:
    """Return the order keys with at least `HOT_SHARE` of all lines (at most `1 / HOT_SHARE` keys)."""
    heavy_hitters = find_heavy_hitters(lines, ["l_orderkey"], HOT_SHARE)
    return sorted(
        order_key for (order_key,) in heavy_hitters.select("key_value").collect()
    )


def close_feeds(warehouse: Warehouse, line_inbox: str, header_inbox: str) -> None:
    """Write end-of-stream markers to both streams to flush unmatched lines from the join state.

    Spark only advances a watermark when it sees a later row. The two markers have negative keys
    that match nothing, and no watermark ever passes them, so they never reach the output.
    """
    spark = warehouse.spark
    metadata = _get_metadata_folder(warehouse)
    if not metadata.holds(CLOSED_FILE):
        metadata.create_json(CLOSED_FILE, True)
    marker_keys = {
        line_inbox: ["-1L AS l_orderkey", "0 AS l_linenumber"],
        header_inbox: ["-2L AS o_orderkey"],
    }
    for inbox, key_exprs in marker_keys.items():
        marker = spark.range(1, numPartitions=1).selectExpr(
            *key_exprs, f"{END_OF_STREAM_TIMESTAMP} AS loaded_at"
        )
        marker.write.mode("append").parquet(f"{inbox}/end")


def stream_order_line_match(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
    keep_open: bool = False,
) -> DataFrame:
    """Run the streaming join and return each line with any headers matched in its join window.

    By default, a backfill closes the streams permanently, flushing the remaining unmatched lines.
    Set `keep_open` to resume later with another backfill or from an inbox.
    """
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        feeds = Feeds(
            warehouse, MATCHED_LINES.name, inbox, "src_lineitem", "src_orders"
        )
        is_closing = not (feeds.is_live or keep_open)
        if is_closing and feeds.arrivals(sources).new_rows:
            _require_feeds_open(warehouse)
        # No lines arrive after a closing backfill, so all hot keys can be identified up front.
        hot_orders = _hot_orders(sources["src_lineitem"]) if is_closing else None
        writer = order_match_writer(
            warehouse, *feeds.streams(), is_closing=is_closing, hot_orders=hot_orders
        )
        close_callback = (
            partial(close_feeds, warehouse, *feeds.folders.values())
            if is_closing
            else None
        )
        feeds.catch_up(writer, sources, slices, MOST_SLICE_ROWS, close_callback)
    return warehouse.read(MATCHED_LINES)


def _get_metadata_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, warehouse.table(MATCHED_LINES).path)


def _require_feeds_open(warehouse: Warehouse) -> None:
    if _get_metadata_folder(warehouse).holds(CLOSED_FILE):
        raise FeedsClosedError(
            f"the streams of {_get_metadata_folder(warehouse).path} have ended for good"
        )
