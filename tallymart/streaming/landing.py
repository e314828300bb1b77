"""Append-only streams: deduplicated order lines and the sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from tallymart.functions.dates import month_start
from tallymart.incremental.fact import FactLoader
from tallymart.sources import Source, load_sources
from tallymart.storage.loads import AppendTable
from tallymart.storage.ranges import KeyRanges
from tallymart.streaming.feed import StreamHandle, start_query


def stream_line_dedup(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamHandle:
    """Append each order line exactly once, no matter how late a duplicate arrives.

    The table is range-partitioned by line id, and each batch reads only the ranges of its own ids.
    """
    lines = lines.withColumn("entry_month", month_start("modified_date"))
    key = "sales_order_detail_id"
    table = AppendTable(lines.sparkSession, path, lines.schema, range_key=key)

    def append_new_lines(batch_id: int, batch_df: DataFrame) -> None:
        existing_lines = table.read_ranges(KeyRanges(batch_df, key))
        table.write(
            batch_id, batch_df.distinct().join(existing_lines, key, "left_anti")
        )

    return StreamHandle(start_query(lines, table, append_new_lines, every), table.read)


def stream_fact_sales(
    headers: DataFrame,
    lines: DataFrame,
    source: Source,
    path: str,
    every: str | None = None,
) -> StreamHandle:
    """Load the sales fact table from separate header and line streams, keeping duplicate lines.

    A stream-stream join without a watermark would keep every line in state indefinitely. Instead,
    the two streams are unioned, and only lines whose header has not yet arrived are buffered.
    """
    events = headers.select(struct("*").alias("header")).unionByName(
        lines.select(struct("*").alias("line")), allowMissingColumns=True
    )

    def create_loader() -> FactLoader:
        return FactLoader(
            load_sources(lines.sparkSession, source), path, keep_repeats=True
        )

    def load_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_headers = batch_df.where(isnotnull("header")).select("header.*")
        new_lines = batch_df.where(isnotnull("line")).select("line.*")
        create_loader().apply(batch_id, new_headers, new_lines)

    fact = create_loader().fact
    return StreamHandle(
        start_query(events, fact, load_batch, every),
        lambda: fact.read().drop("load_number"),
    )
