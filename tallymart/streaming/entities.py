"""Streaming aggregates per product or customer. Each batch upserts only the keys it changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallymart.functions.money import round_to_cents
from tallymart.model.costing import compute_profit_from_lines
from tallymart.operators.joins import skew_join
from tallymart.sources import Source, load_sources
from tallymart.storage.loads import UpsertTable
from tallymart.streaming.feed import StreamHandle, lookup_order_dates, start_query

PROFIT_SCHEMA = (
    "product_id bigint, units bigint, sales decimal(38,6), cost decimal(38,4)"
)
RUNS_SCHEMA = """
    customer_id bigint, first_order_date timestamp_ntz, last_order_date timestamp_ntz,
    order_count bigint
"""


def stream_product_profit(
    lines: DataFrame, source: Source, path: str, every: str | None = None
) -> StreamHandle:
    """Maintain running sales and profit per product, using the cost as of each order date.

    The table stores exact sums and rounds them on read, so rounding errors never accumulate.
    """
    table = UpsertTable(lines.sparkSession, path, PROFIT_SCHEMA, "product_id")

    def upsert_products(batch_id: int, batch_df: DataFrame) -> None:
        src = load_sources(table.spark, source)
        dated_lines = skew_join(
            batch_df, lookup_order_dates(batch_df, src), "sales_order_id"
        )
        table.add(
            batch_id,
            compute_profit_from_lines(dated_lines, src),
            ["units", "sales", "cost"],
        )

    def read_profit() -> DataFrame:
        return table.read().select(
            "product_id",
            col("units").alias("units_sold"),
            round_to_cents("sales").alias("total_sales"),
            round_to_cents("cost").alias("total_cost"),
            round_to_cents(col("sales") - col("cost")).alias("net_profit"),
        )

    return StreamHandle(start_query(lines, table, upsert_products, every), read_profit)


def stream_customer_order_runs(
    headers: DataFrame, path: str, every: str | None = None, gap_days: int = 30
) -> StreamHandle:
    """Sessionize each customer's orders into runs of activity to track churn and reactivation.

    A run ends when the next order is more than `gap_days` later, and a late-arriving order may
    merge two runs. Orders in the same tumbling window of that length always share a run, so each
    batch is pre-aggregated by customer and window. The number of windows then bounds the rows per
    customer, regardless of order volume.
    """
    table = UpsertTable(headers.sparkSession, path, RUNS_SCHEMA, "customer_id")

    def upsert_runs(batch_id: int, batch_df: DataFrame) -> None:
        windows = batch_df.groupBy(
            "customer_id", F.window("order_date", f"{gap_days} days")
        ).agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            count("*").alias("order_count"),
        )
        spans = windows.drop("window")
        table.merge(
            batch_id,
            spans,
            lambda old, new: _merge_spans(old.unionByName(new), gap_days),
        )

    return StreamHandle(start_query(headers, table, upsert_runs, every), table.read)


def _merge_spans(spans: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's date spans that overlap or are at most `gap_days` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_order_date")
    max_prev_end = F.max("last_order_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = col("first_order_date") - max_prev_end > timedelta(days=gap_days)
    return (
        spans.withColumn("after_gap", is_new_run)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("customer_id", "run")
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("order_count").alias("order_count"),
        )
    )
