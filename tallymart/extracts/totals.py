"""Extracts of the full aggregates underlying the top-N reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from tallymart.functions.money import (
    EXACT_AMOUNT_TYPE,
    EXACT_COST_TYPE,
    round_to_cents,
    percent,
)
from tallymart.model.costing import compute_product_profit
from tallymart.model.rollups import (
    all_sales,
    compute_product_totals,
    compute_sales_totals,
    sum_lines,
)
from tallymart.operators.frames import repartition_for_rows
from tallymart.operators.ranking import top_per_group
from tallymart.reports.markets import (
    count_orders_by_card_type,
    compute_territory_totals,
)
from tallymart.reports.periods import compute_monthly_totals
from tallymart.sources import Source, load_sources


def overall_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return unrounded total sales and units across all order lines, or nulls if there are none."""
    return sum_lines(load_sources(spark, source).sales_order_detail).select(
        col("sales").cast(EXACT_AMOUNT_TYPE).alias("total_sales"),
        col("units").alias("units_sold"),
    )


def region_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales and units for each region with sales."""
    return compute_sales_totals(
        compute_territory_totals(load_sources(spark, source)), "region", "country"
    )


def card_type_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per raw card type, without replacing null with a default label."""
    return count_orders_by_card_type(load_sources(spark, source))


def month_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return unrounded total sales by year and month."""
    return compute_monthly_totals(load_sources(spark, source)).select(
        "year", "month", col("sales").alias("total_sales")
    )


def ranked_months(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the months within each year by descending sales."""
    monthly_sales = month_sales(spark, source)
    rank_window = Window.partitionBy("year").orderBy(desc("total_sales"), "month")
    return monthly_sales.withColumn("place", row_number().over(rank_window))


def months_at_rank(spark: SparkSession, source: Source, place: int = 1) -> DataFrame:
    """Return the month with sales rank `place` in each year, where 1 is the highest."""
    return ranked_months(spark, source).where(col("place") == place)


def leading_product_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top product by sales in each order, breaking ties by lowest product id."""
    lines = load_sources(spark, source).sales_order_detail
    group_keys = ["sales_order_id", "product_id"]
    totals = sum_lines(
        repartition_for_rows(lines, lines.count(), *group_keys), *group_keys
    )
    top_products = top_per_group(
        totals, ["sales_order_id"], [desc("sales"), "product_id"], 1
    )
    return top_products.select(
        "sales_order_id", "product_id", round_to_cents("sales").alias("total_sales")
    )


def products_by_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales for each product id with sales, in descending order."""
    totals = compute_product_totals(load_sources(spark, source))
    return totals.select(
        "product_id", round_to_cents("sales").alias("total_sales")
    ).orderBy(desc("total_sales"), "product_id")


def sales_excluding_product(spark: SparkSession, source: Source) -> DataFrame:
    """For each product id, return total sales excluding that product."""
    src = load_sources(spark, source)
    remaining_sales = round_to_cents(all_sales(src) - col("sales")).alias(
        "remaining_sales"
    )
    return compute_product_totals(src).select("product_id", remaining_sales)


def product_sales_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product id's percentage of total sales."""
    src = load_sources(spark, source)
    share = percent(col("sales"), all_sales(src)).alias("pct_of_total")
    return compute_product_totals(src).select("product_id", share)


def product_cogs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's unrounded cost of goods sold, using the cost as of each order date."""
    cost = col("cost").cast(EXACT_COST_TYPE).alias("total_cost")
    return compute_product_profit(load_sources(spark, source)).select(
        "product_id", cost
    )


def product_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's realized margin percentage, or null if its sales are zero."""
    margin = percent(col("sales") - col("cost"), col("sales")).alias("margin_pct")
    return compute_product_profit(load_sources(spark, source)).select(
        "product_id", margin
    )
