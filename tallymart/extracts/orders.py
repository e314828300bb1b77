"""Extracts of orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymart.functions.dates import date_key, month_name
from tallymart.functions.labels import channel_label
from tallymart.functions.money import round_to_cents
from tallymart.model.costing import get_cost_versions, with_cost_versions
from tallymart.model.lookups import with_product_hierarchy
from tallymart.model.rollups import get_order_lines, compute_order_totals, order_year
from tallymart.operators.joins import skew_join
from tallymart.operators.ranking import bottom_k, top_k
from tallymart.sources import Source, load_sources


def order_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's customer and territory ids, aliased as the sales fact's foreign keys."""
    return load_sources(spark, source).sales_order_header.select(
        "sales_order_id",
        col("customer_id").alias("reseller_key"),
        col("customer_id").alias("customer_key"),
        col("territory_id").alias("sales_territory_key"),
    )


def order_date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension keys for each order's order, due and ship dates."""
    keys = [
        date_key(name).alias(f"{name}_key")
        for name in ("order_date", "due_date", "ship_date")
    ]
    return load_sources(spark, source).sales_order_header.select(
        "sales_order_id", *keys
    )


def order_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's reporting year."""
    return load_sources(spark, source).sales_order_header.select(
        "sales_order_id", order_year()
    )


def order_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's reporting month number."""
    month = F.month("order_date").alias("month")
    return load_sources(spark, source).sales_order_header.select(
        "sales_order_id", month
    )


def order_month_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's reporting month name."""
    name = month_name("month").alias("month_name")
    return order_months(spark, source).select("sales_order_id", name)


def order_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's sales channel."""
    channel = channel_label("online_order_flag").alias("channel")
    return load_sources(spark, source).sales_order_header.select(
        "sales_order_id", channel
    )


def order_card_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's card type, or null if the card id is null or unmatched."""
    src = load_sources(spark, source)
    orders = src.sales_order_header
    cards = src.credit_card
    joined = skew_join(
        orders, cards, "credit_card_id", "left", spread_nulls_by="sales_order_id"
    )
    return joined.select("sales_order_id", "credit_card_id", "card_type")


def _order_values(spark: SparkSession, source: Source) -> DataFrame:
    totals = compute_order_totals(load_sources(spark, source))
    return totals.select(
        "sales_order_id", round_to_cents("sales").alias("total_sales"), "line_count"
    )


def largest_orders(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top `n` orders by total sales, including orders without a header."""
    return top_k(_order_values(spark, source), "total_sales", n, ["sales_order_id"])


def smallest_orders(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the bottom `n` orders by total sales. The largest sales returns rank first."""
    return bottom_k(_order_values(spark, source), "total_sales", n, ["sales_order_id"])


def dated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines that have a header, with the order date and customer id."""
    return get_order_lines(load_sources(spark, source)).select(
        "sales_order_detail_id",
        "sales_order_id",
        "order_date",
        "customer_id",
        "line_total",
    )


def line_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's subcategory and category, excluding lines missing either."""
    src = load_sources(spark, source)
    return with_product_hierarchy(src.sales_order_detail, src).select(
        "sales_order_detail_id", "product_id", "subcategory", "category"
    )


def line_cost_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Left join lines that have a header to every cost version effective on the order date."""
    src = load_sources(spark, source)
    return with_cost_versions(get_order_lines(src), get_cost_versions(src)).select(
        "sales_order_detail_id",
        "product_id",
        "order_date",
        "version_start",
        "version_cost",
    )


def rounded_line_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line total both as stored and rounded to cents."""
    return load_sources(spark, source).sales_order_detail.select(
        "sales_order_detail_id",
        "line_total",
        round_to_cents("line_total").alias("rounded_total"),
    )
