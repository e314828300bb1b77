"""Extracts of products and their cost and price versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nullif

from tallymart.conventions import MISSING_START
from tallymart.functions.dates import date_key, timestamp_ntz_literal
from tallymart.functions.labels import color_label
from tallymart.functions.money import (
    EXACT_COST_TYPE,
    percent,
    rounded_quotient,
    rounded_mean,
)
from tallymart.model.costing import version_end
from tallymart.model.dimensions import (
    build_product_versions,
    with_product_key,
    with_version_price,
)
from tallymart.model.lookups import get_subcategories
from tallymart.sources import Source, load_sources


def products_with_subcategory(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with a matching subcategory, as included in the product dimension."""
    src = load_sources(spark, source)
    products = src.product.join(
        get_subcategories(src), "product_subcategory_id", "left"
    )
    return products.where(isnotnull("subcategory")).select(
        "product_id", "name", "subcategory"
    )


def product_colors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the color label used in reports for each product."""
    color = color_label("color").alias("color")
    return load_sources(spark, source).product.select("product_id", color)


def unit_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's current unit profit, as an amount and a percentage of list price."""
    profit = col("list_price") - col("standard_cost")
    return load_sources(spark, source).product.select(
        "product_id",
        profit.cast(EXACT_COST_TYPE).alias("unit_profit"),
        percent(profit, col("list_price")).alias("margin_pct"),
    )


def cost_to_price_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's cost-to-price ratio. A zero price yields a null price and ratio."""
    price = nullif("list_price", lit(0))
    return load_sources(spark, source).product.select(
        "product_id",
        price.alias("price"),
        rounded_quotient(col("standard_cost"), price).alias("ratio"),
    )


def subcategory_mean_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean current price and cost per subcategory id, including unknown and null ids."""
    return (
        load_sources(spark, source)
        .product.groupBy("product_subcategory_id")
        .agg(
            rounded_mean("list_price").alias("avg_list_price"),
            rounded_mean("standard_cost").alias("avg_standard_cost"),
        )
    )


def version_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cost of each product version. Products without cost history have one version."""
    versions = build_product_versions(load_sources(spark, source))
    return versions.select("product_id", "version_start", "standard_cost")


def version_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the list price with the same start timestamp as each product version, or null."""
    src = load_sources(spark, source)
    return with_version_price(
        build_product_versions(src).select("product_id", "version_start"), src
    )


def version_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Map each surrogate key in the product dimension to its product id and version start."""
    versions = build_product_versions(load_sources(spark, source))
    return with_product_key(versions.select("product_id", "version_start"))


def version_date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cost version's start and end date keys, using sentinel dates for nulls."""
    return load_sources(spark, source).product_cost_history.select(
        "product_id",
        date_key(coalesce("start_date", timestamp_ntz_literal(MISSING_START))).alias(
            "from_date_key"
        ),
        date_key(version_end()).alias("to_date_key"),
        "standard_cost",
    )


def versions_effective_at(
    spark: SparkSession, source: Source, at: str = "2024-07-01"
) -> DataFrame:
    """Flag whether each cost version is effective at timestamp `at` (null if unknown)."""
    not_expired = isnull("end_date") | (col("end_date") >= timestamp_ntz_literal(at))
    is_effective = (col("start_date") <= timestamp_ntz_literal(at)) & not_expired
    return load_sources(spark, source).product_cost_history.withColumn(
        "in_force", is_effective
    )
