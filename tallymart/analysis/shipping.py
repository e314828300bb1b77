"""Shipping lead times and order backlog. All calculations ignore the time of day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallymart.functions.dates import days_between, month_start
from tallymart.functions.money import EXACT_AMOUNT_TYPE, zero_if_null
from tallymart.model.rollups import get_all_orders
from tallymart.sources import Source, load_sources


def shipped_late() -> Column:
    """Return whether an order shipped after its due date, or null if it has not shipped."""
    return days_between("due_date", "ship_date") > 0


def shipping_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Report unshipped and late order counts and median and p95 lead time by territory and month.

    Percentiles are exact and computed from a histogram of days to ship, without sorting the orders.
    """
    group_keys = ["territory_id", "order_month"]
    lead_time_counts = (
        load_sources(spark, source)
        .sales_order_header.groupBy(
            "territory_id",
            month_start("order_date").alias("order_month"),
            days_between("order_date", "ship_date").alias("wait"),
        )
        .agg(
            count("*").alias("orders"),
            count("ship_date").alias("shipped"),
            count_if(shipped_late()).alias("late"),
        )
        .withColumns(
            {
                "shipped_by_then": F.sum("shipped").over(
                    Window.partitionBy(group_keys).orderBy("wait")
                ),
                "all_shipped": F.sum("shipped").over(Window.partitionBy(group_keys)),
            }
        )
    )

    def compute_percentile(percentile: int) -> Column:
        meets_percentile = (
            col("shipped_by_then") * 100 >= col("all_shipped") * percentile
        )
        return F.min(when(meets_percentile, col("wait")))

    return lead_time_counts.groupBy(group_keys).agg(
        F.sum("orders").alias("order_count"),
        F.sum(col("orders") - col("shipped")).alias("unshipped_count"),
        F.sum("late").alias("late_count"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(95).alias("p95_days"),
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Build a daily snapshot of open orders, overdue orders and open order value per territory.

    An order is open from its order date until its ship date (exclusive), and overdue after its due
    date. The backlog is a running sum of deltas, which avoids exploding each order into one row
    per open day.
    """
    src = load_sources(spark, source)
    open_intervals = (
        get_all_orders(src)
        .groupBy(
            "territory_id",
            to_date("order_date").alias("opens"),
            greatest(to_date("order_date"), to_date("due_date") + 1).alias(
                "turns_overdue"
            ),
            to_date("ship_date").alias("ships"),
        )
        .agg(count("*").alias("orders"), F.sum("sales").alias("sales"))
        .where(isnull("ships") | (col("ships") > col("opens")))
    )
    never_overdue = col("ships") <= col("turns_overdue")
    order_count = col("orders")
    order_value = col("sales")
    zero = lit(0)
    overdue_count = when(never_overdue, zero).otherwise(order_count)

    def build_delta(
        date_col: str, open_orders: Column, overdue_orders: Column, open_value: Column
    ) -> Column:
        return struct(
            col(date_col).alias("snapshot_date"),
            open_orders.cast("long").alias("open_orders"),
            overdue_orders.cast("long").alias("overdue_orders"),
            open_value.cast(EXACT_AMOUNT_TYPE).alias("open_value"),
        )

    deltas = array(
        build_delta("opens", order_count, zero, order_value),
        build_delta("turns_overdue", zero, overdue_count, zero),
        build_delta("ships", -order_count, -overdue_count, -order_value),
    )
    keys = ["territory_id", "snapshot_date"]
    measures = ["open_orders", "overdue_orders", "open_value"]
    daily_deltas = (
        open_intervals.select("territory_id", inline(deltas))
        .groupBy(keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )

    date_range = src.sales_order_header.agg(
        sequence(to_date(F.min("order_date")), to_date(F.max("order_date")))
    )
    date_spine = src.sales_territory.withColumn("days", date_range.scalar()).select(
        "territory_id", explode("days").alias("snapshot_date")
    )
    cumulative_window = Window.partitionBy("territory_id").orderBy("snapshot_date")
    return date_spine.join(daily_deltas, keys, "left").select(
        *keys,
        *[
            zero_if_null(F.sum(name).over(cumulative_window)).alias(name)
            for name in measures
        ]
    )
