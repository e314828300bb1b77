"""Sales by customer location as of the order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, struct, when

from tallymart.functions.money import EXACT_AMOUNT_TYPE, zero_if_null
from tallymart.model.history import build_customer_versions
from tallymart.model.rollups import get_all_orders, order_year
from tallymart.operators.joins import skew_join
from tallymart.operators.temporal import join_effective_versions
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import materialize

LOCATION = ["country_region", "state_province", "city"]


def sales_by_customer_location(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yearly sales by the customer's location as of the order date.

    Address changes do not restate past sales. If several addresses are valid at once, the lowest
    address_id is used. Orders with no valid address are grouped under a null location.
    former_address_sales covers addresses that are no longer current for the customer.
    """
    src = load_sources(spark, source)
    address_keys = ["customer_id", "address_id"]
    validity_cols = ["valid_from", "valid_to"]
    versions = build_customer_versions(src).withColumn(
        "customer_id", col("customer_key")
    )
    versions = materialize(versions.select(*address_keys, *validity_cols, *LOCATION))
    current_addresses = versions.where(isnull("valid_to")).select(
        *address_keys, lit(True).alias("current")
    )
    address_history = skew_join(
        versions, current_addresses, address_keys, "left"
    ).select(
        "customer_id",
        *validity_cols,
        struct("address_id", isnull("current").alias("former"), *LOCATION).alias(
            "home"
        ),
    )
    orders = get_all_orders(src).select(
        "sales_order_id", "customer_id", "order_date", "sales"
    )
    candidates = join_effective_versions(
        orders,
        address_history,
        "customer_id",
        "order_date",
        *validity_cols,
        include_end=False,
    )
    order_locations = candidates.groupBy(*orders.columns).agg(
        F.min("home").alias("home")
    )
    former_address_sales = F.sum(when(col("home.former"), col("sales")))
    return order_locations.groupBy(
        order_year(), *[f"home.{name}" for name in LOCATION]
    ).agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("sales").cast(EXACT_AMOUNT_TYPE).alias("total_sales"),
        zero_if_null(former_address_sales)
        .cast(EXACT_AMOUNT_TYPE)
        .alias("former_address_sales"),
    )
