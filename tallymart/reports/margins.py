"""Profit and margin reports. See `tallymart.model.costing` for how order lines are costed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tallymart.functions.money import percent, rounded_mean
from tallymart.model.costing import compute_product_profit, profit_measures
from tallymart.model.lookups import get_categorized_products
from tallymart.operators.ranking import top_k
from tallymart.sources import Source, load_sources


def category_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Rank categories by descending profit margin, using the cost effective on each order date."""
    src = load_sources(spark, source)
    return (
        compute_product_profit(src)
        .join(get_categorized_products(src), "product_id")
        .groupBy("category")
        .agg(*profit_measures())
        .drop("total_cost")
        .orderBy(desc_nulls_last("margin_pct"), "category")
    )


def top_profit_products(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top `n` products by net profit, using the cost effective on each order date.

    Products with the same name and SKU are grouped together.
    """
    src = load_sources(spark, source)
    profits = (
        compute_product_profit(src)
        .join(src.product, "product_id")
        .groupBy(col("name").alias("product"), col("product_number").alias("sku"))
        .agg(F.sum("units").alias("units_sold"), *profit_measures())
    )
    return top_k(profits, "net_profit", n, ["product", "sku"])


def catalog_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean current catalog price, cost and margin per subcategory, highest margin first.

    Each product is counted once, including unsold products. The margin is mean profit divided by
    mean price, not the mean of the per-product margins.
    """
    unit_profit = col("list_price") - col("standard_cost")
    return (
        get_categorized_products(load_sources(spark, source))
        .groupBy("category", "subcategory")
        .agg(
            rounded_mean("list_price").alias("avg_list_price"),
            rounded_mean("standard_cost").alias("avg_standard_cost"),
            rounded_mean(unit_profit).alias("avg_unit_profit"),
            percent(F.sum(unit_profit), F.sum("list_price")).alias("avg_margin_pct"),
        )
        .orderBy(desc_nulls_last("avg_margin_pct"), "category", "subcategory")
    )
