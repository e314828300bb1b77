"""Product sales reports. Order headers are not required, so lines without one are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallymart.functions.labels import color_label
from tallymart.functions.money import round_to_cents, percent
from tallymart.model.lookups import get_categorized_products
from tallymart.model.rollups import (
    compute_product_totals,
    roll_up,
    compute_sales_totals,
)
from tallymart.operators.ranking import bottom_k, top_k
from tallymart.sources import Source, load_sources


def restock_subcategory(spark: SparkSession, source: Source, n: int = 1) -> DataFrame:
    """Return the top `n` subcategories to restock, ranked by units sold net of returns."""
    src = load_sources(spark, source)
    product_sales = compute_product_totals(src).join(
        get_categorized_products(src), "product_id"
    )
    totals = compute_sales_totals(product_sales, "subcategory", "category").select(
        "subcategory", "category", "units_sold", "total_sales"
    )
    return top_k(totals, "units_sold", n, ["subcategory", "category"])


def top_category(spark: SparkSession, source: Source, n: int = 1) -> DataFrame:
    """Return the top `n` product categories by sales, combining categories with the same name."""
    src = load_sources(spark, source)
    product_sales = compute_product_totals(src).join(
        get_categorized_products(src), "product_id"
    )
    return top_k(
        compute_sales_totals(product_sales, "category"), "total_sales", n, ["category"]
    )


def least_sold_products(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the `n` products with the fewest units sold, breaking ties by lowest sales.

    Products with no order lines are excluded; see `unsold_products` for those.
    """
    src = load_sources(spark, source)
    product_sales = compute_product_totals(src).join(src.product, "product_id")
    totals = product_sales.select(
        "product_id",
        col("name").alias("product"),
        col("units").alias("units_sold"),
        round_to_cents("sales").alias("total_sales"),
    )
    return bottom_k(totals, "units_sold", n, ["total_sales", "product_id"])


def sales_by_color(spark: SparkSession, source: Source) -> DataFrame:
    """Return units, sales and share of total sales per product color, by descending sales.

    The denominator includes lines with an unknown product, so the shares may not sum to 100.
    """
    src = load_sources(spark, source)
    products = src.product.withColumn("known", lit(True))
    totals = roll_up(
        compute_product_totals(src).join(products, "product_id", "left"),
        "known",
        "color",
    )
    totals = totals.withColumn("all_sales", F.sum("sales").over(Window.partitionBy()))
    return (
        totals.where("known")
        .select(
            color_label("color").alias("color"),
            col("units").alias("units_sold"),
            round_to_cents("sales").alias("total_sales"),
            percent(col("sales"), col("all_sales")).alias("pct_of_total"),
        )
        .orderBy(desc("total_sales"), "color")
    )
