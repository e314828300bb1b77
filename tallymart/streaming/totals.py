"""Streaming aggregates per time period.

Each batch is aggregated and added to the stored totals, whose size the number of periods bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, month, to_date, weekday

from tallymart.functions.labels import payment_label
from tallymart.model.lookups import get_product_subcategories
from tallymart.model.rollups import order_year, sum_lines
from tallymart.operators.joins import skew_join
from tallymart.reports.periods import select_best_months
from tallymart.sources import Source, load_sources
from tallymart.storage.loads import PartitionOverwriteTable
from tallymart.streaming.feed import StreamHandle, lookup_order_dates, start_query

MONTHS_SCHEMA = "year int, month int, sales decimal(38,6)"
BEST_MONTHS_SCHEMA = "year int, month_name string, total_sales decimal(38,2)"
DEMAND_SCHEMA = """
    product_subcategory_id bigint, window_start date, line_count bigint, units_sold bigint
"""
PAYMENTS_SCHEMA = """
    order_day date, card_type string, payment_method string, transaction_count bigint
"""


def stream_best_month(
    lines: DataFrame, source: Source, path: str, every: str | None = None
) -> StreamHandle:
    """Maintain the best sales month per year. Late-arriving lines can change a past year's result.

    Exact sales totals for all months are stored alongside the output, in `<path>/_state/months`.
    """
    spark = lines.sparkSession
    monthly_sales = PartitionOverwriteTable(
        spark, f"{path}/_state/months", MONTHS_SCHEMA
    )
    best_months = PartitionOverwriteTable(spark, path, BEST_MONTHS_SCHEMA)

    def update_months(batch_id: int, batch_df: DataFrame) -> None:
        headers = lookup_order_dates(batch_df, load_sources(spark, source))
        orders = sum_lines(batch_df, "sales_order_id").join(headers, "sales_order_id")
        new_sales = orders.select(
            order_year(), month("order_date").alias("month"), "sales"
        )
        monthly_sales.add(batch_id, new_sales, ["sales"])
        best_months.write(batch_id, select_best_months(monthly_sales.read()))

    return StreamHandle(
        start_query(lines, best_months, update_months, every), best_months.read
    )


def stream_restock_demand(
    lines: DataFrame, source: Source, path: str, every: str | None = None
) -> StreamHandle:
    """Maintain line and unit counts per subcategory in 28-day sliding windows starting each Monday.

    Lines are assigned to windows by entry time (`modified_date`), so no header join is needed.
    """
    table = PartitionOverwriteTable(lines.sparkSession, path, DEMAND_SCHEMA)
    week_start = to_date("modified_date") - weekday("modified_date")
    window_starts = array(*[col("week") - days for days in (0, 7, 14, 21)])

    def add_demand(batch_id: int, batch_df: DataFrame) -> None:
        subcategories = get_product_subcategories(load_sources(table.spark, source))
        enriched_df = skew_join(batch_df, subcategories, "product_id")
        windows = sum_lines(
            enriched_df, "product_subcategory_id", week_start.alias("week")
        ).select(
            "product_subcategory_id",
            explode(window_starts).alias("window_start"),
            "line_count",
            col("units").alias("units_sold"),
        )
        table.add(batch_id, windows, ["line_count", "units_sold"])

    return StreamHandle(start_query(lines, table, add_demand, every), table.read)


def stream_payment_usage(
    headers: DataFrame, source: Source, path: str, every: str | None = None
) -> StreamHandle:
    """Maintain order counts per day and payment method."""
    table = PartitionOverwriteTable(headers.sparkSession, path, PAYMENTS_SCHEMA)

    def add_order_counts(batch_id: int, batch_df: DataFrame) -> None:
        cards = load_sources(table.spark, source).credit_card
        enriched_df = skew_join(
            batch_df, cards, "credit_card_id", "left", spread_nulls_by="sales_order_id"
        )
        orders = enriched_df.select(
            to_date("order_date").alias("order_day"),
            "card_type",
            payment_label("card_type").alias("payment_method"),
            lit(1).alias("transaction_count"),
        )
        table.add(batch_id, orders, ["transaction_count"])

    return StreamHandle(
        start_query(headers, table, add_order_counts, every), table.read
    )
