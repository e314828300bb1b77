"""Sales reports by country, region, store, channel and payment method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallymart.functions.labels import channel_label, payment_label
from tallymart.functions.money import round_to_cents
from tallymart.model.lookups import get_store_countries, get_territory_countries
from tallymart.model.rollups import (
    roll_up,
    compute_sales_totals,
    get_orders_with_lines,
    compute_store_totals,
)
from tallymart.operators.ranking import bottom_k, top_k
from tallymart.sources import Source, Sources, load_sources


def compute_territory_totals(src: Sources) -> DataFrame:
    """Compute unrounded sales and units per territory, with one row per matching country."""
    return roll_up(get_orders_with_lines(src), "territory_id").join(
        get_territory_countries(src), "territory_id"
    )


def count_orders_by_card_type(src: Sources) -> DataFrame:
    """Count orders per card_type, which is null if the card is missing, unknown or has no type."""
    card_counts = src.sales_order_header.groupBy("credit_card_id").count()
    with_card_type = card_counts.join(src.credit_card, "credit_card_id", "left")
    return with_card_type.groupBy("card_type").agg(
        F.sum("count").alias("transaction_count")
    )


def top_countries(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """Return the top `n` countries by sales, grouped by the order territory's country name."""
    totals = compute_sales_totals(
        compute_territory_totals(load_sources(spark, source)), "country"
    )
    return top_k(totals, "total_sales", n, ["country"])


def bottom_regions(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the bottom `n` regions by sales, excluding regions with no order lines."""
    totals = compute_sales_totals(
        compute_territory_totals(load_sources(spark, source)), "region", "country"
    )
    return bottom_k(totals, "total_sales", n, ["region", "country"])


def top_resellers(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top `n` stores by sales across all their accounts and both channels."""
    totals = compute_store_totals(load_sources(spark, source)).select(
        "reseller_id",
        "reseller",
        round_to_cents("sales").alias("total_sales"),
        col("units").alias("units_sold"),
    )
    return top_k(totals, "total_sales", n, ["reseller_id"])


def reseller_sales_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return store sales by the country of each store address, highest first.

    Each sale is counted in full once per address, so the country totals can add up to more than
    total store sales. See `reseller_sales_allocated` to allocate sales instead.
    """
    src = load_sources(spark, source)
    store_country_totals = compute_store_totals(src).join(
        get_store_countries(src), "reseller_id"
    )
    weighted_totals = store_country_totals.withColumns(
        {name: col(name) * col("paths") for name in ("sales", "units")}
    )
    return compute_sales_totals(weighted_totals, "country").orderBy(
        desc("total_sales"), "country"
    )


def sales_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and units for the reseller and internet channels, highest sales first.

    Orders with a null online_order_flag are reported in a separate internet row.
    """
    return (
        compute_sales_totals(
            get_orders_with_lines(load_sources(spark, source)), "online_order_flag"
        )
        .select(
            channel_label("online_order_flag").alias("channel"),
            "total_sales",
            "units_sold",
        )
        .orderBy(desc("total_sales"), "channel")
    )


def payment_method_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per payment method, most used first, including orders without lines."""
    return (
        count_orders_by_card_type(load_sources(spark, source))
        .select(payment_label("card_type").alias("payment_method"), "transaction_count")
        .orderBy(desc("transaction_count"), "payment_method")
    )
