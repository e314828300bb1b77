"""Product assortment analysis: unsold products, ABC classes, top sellers and return rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, isnull, least, lit, when

from tallymart.functions.dates import timestamp_ntz_literal
from tallymart.functions.money import round_to_cents, zero_if_null, percent
from tallymart.model.rollups import get_order_lines, order_year, compute_product_totals
from tallymart.operators.ranking import top_per_group, with_running_totals
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import materialize

# A product is in class A or B if higher-ranked products account for less than this share of sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def unsold_products(
    spark: SparkSession, source: Source, since: str = "2024-01-01"
) -> DataFrame:
    """Return products with no sales on or after `since`, labeled 'never_sold' or 'dormant'.

    Dormant products have earlier sales. Any order line with a matching header counts as a sale,
    regardless of quantity.
    """
    src = load_sources(spark, source)
    product_sales = (
        get_order_lines(src)
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.sum("order_qty").alias("units"),
        )
    )
    never_sold = isnull("last_order_date")
    return (
        src.product.join(product_sales, "product_id", "left")
        .where(never_sold | (col("last_order_date") < timestamp_ntz_literal(since)))
        .select(
            "product_id",
            col("product_number").alias("sku"),
            col("name").alias("product"),
            "last_order_date",
            zero_if_null("units").alias("units_sold"),
            when(never_sold, "never_sold").otherwise("dormant").alias("status"),
        )
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive sales and classify them as A, B or C by cumulative share."""
    src = load_sources(spark, source)
    product_sales = materialize(
        compute_product_totals(src)
        .join(src.product, "product_id", "left_semi")
        .where(col("sales") > 0)
        .select("product_id", "sales")
    )
    ranked = with_running_totals(
        product_sales,
        [desc("sales"), "product_id"],
        {"sales_rank": lit(1), "so_far": col("sales")},
    ).withColumn("total", product_sales.agg(F.sum("sales")).scalar())
    scaled_preceding_sales = (col("so_far") - col("sales")) * 100
    abc_class = (
        when(scaled_preceding_sales < col("total") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_sales < col("total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "sales_rank",
        round_to_cents("sales").alias("total_sales"),
        percent(col("so_far"), col("total")).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )


def top_products_per_territory(
    spark: SparkSession, source: Source, n: int = 5
) -> DataFrame:
    """Return the top `n` products by sales per territory and year, with their share of sales."""
    src = load_sources(spark, source)
    market_keys = ["territory_id", "year"]
    product_sales = materialize(
        get_order_lines(src)
        .groupBy("territory_id", order_year(), "product_id")
        .agg(F.sum("line_total").alias("sales"))
        .join(src.sales_territory.select("territory_id"), "territory_id")
        .join(src.product.select("product_id"), "product_id")
    )
    market_totals = product_sales.groupBy(market_keys).agg(
        F.sum("sales").alias("market_sales")
    )
    top_products = top_per_group(
        product_sales, market_keys, [desc("sales"), "product_id"], n, "sales_rank"
    )
    return top_products.join(market_totals, market_keys).select(
        *market_keys,
        "sales_rank",
        "product_id",
        round_to_cents("sales").alias("total_sales"),
        percent(col("sales"), col("market_sales")).alias("share_pct"),
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute return rates per product, which the reports' net unit counts do not show.

    A return is a line with a negative quantity. Only products with returns are included.
    """
    src = load_sources(spark, source)
    quantity = col("order_qty")
    return (
        src.sales_order_detail.groupBy("product_id")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("units_ordered"),
            (-F.sum(least(quantity, lit(0)))).alias("units_returned"),
            round_to_cents(-F.sum(when(quantity < 0, col("line_total")))).alias(
                "refunded"
            ),
        )
        .where(col("units_returned") > 0)
        .join(src.product.select("product_id"), "product_id")
        .withColumn("return_pct", percent(col("units_returned"), col("units_ordered")))
    )
