"""Approximate order value quantiles and frequent products, without a full sort or exact counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
    year,
)

from tallymart.functions.money import EXACT_AMOUNT_TYPE
from tallymart.model.rollups import order_year, get_orders_with_lines
from tallymart.operators.frames import merge_bucket
from tallymart.operators.joins import null_safe_join
from tallymart.sources import Source, load_sources

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Below this amount a double preserves all six decimal places.
EXACT_DOUBLE_LIMIT = 10**9

# With this many counters per year, the count error is at most 0.03% of the year's order lines.
MAX_TRACKED_PRODUCTS = 10_000
MIN_REPORTED_SHARE = 0.0015


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per territory, year and channel.

    Each quantile is the exact value of an order in the group. The sketch uses doubles, so
    quantiles large enough to lose precision are joined back to the orders to recover the decimal.
    """
    group_cols = ["territory_id", "year", "online_order_flag"]
    orders = get_orders_with_lines(load_sources(spark, source)).select(
        "territory_id",
        order_year(),
        "online_order_flag",
        "sales",
        col("sales").cast("double").alias("value"),
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    estimates = (
        orders.groupBy(group_cols)
        .agg(count("*").alias("order_count"), quantiles.alias("values"))
        .select(
            *group_cols, "order_count", posexplode("values").alias("position", "value")
        )
    )
    large_order_values = (
        orders.where(F.abs("sales") >= EXACT_DOUBLE_LIMIT)
        .groupBy(*group_cols, "value")
        .agg(F.min("sales").cast(EXACT_AMOUNT_TYPE).alias("sales"))
    )
    exact_value = coalesce("sales", col("value").cast(EXACT_AMOUNT_TYPE))
    quantile_cols = [
        F.max(when(col("position") == position, exact_value)).alias(name)
        for position, name in enumerate(QUANTILES)
    ]
    joined = null_safe_join(
        estimates, large_order_values, [*group_cols, "value"], "left"
    )
    return joined.groupBy(*group_cols, "order_count").agg(*quantile_cols)


def approx_frequent_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's most frequently ordered products, using a frequent-items sketch.

    The year comes from the line's `modified_date`. Products estimated at 0.15% or more of the
    year's lines are reported: all with a true share of at least 0.2%, and none below 0.1%.
    """
    k = lit(round(2 / MIN_REPORTED_SHARE))
    max_tracked = lit(MAX_TRACKED_PRODUCTS)
    sketch = call_function("approx_top_k_accumulate", col("product_id"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_products = call_function("approx_top_k_estimate", merged_sketch, k)
    return (
        load_sources(spark, source)
        .sales_order_detail.withColumn("lane", merge_bucket())
        .groupBy(year("modified_date").alias("year"), "lane")
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        .groupBy("year")
        .agg(top_products.alias("leaders"), F.sum("lines").alias("year_lines"))
        .select(
            "year",
            inline("leaders").alias("product_id", "estimated_lines"),
            "year_lines",
        )
        .where(col("estimated_lines") >= col("year_lines") * MIN_REPORTED_SHARE)
    )
