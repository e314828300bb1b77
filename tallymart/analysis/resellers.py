"""Reseller analysis, covering orders from all of a store's customer accounts in both channels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, when

from tallymart.functions.money import (
    MONEY_TYPE,
    round_to_cents,
    zero_if_null,
    truncated_quotient,
)
from tallymart.model.lookups import get_store_accounts, get_store_countries, get_stores
from tallymart.model.rollups import compute_store_totals, sum_lines
from tallymart.operators.joins import skew_join
from tallymart.sources import Source, load_sources


def reseller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each store's accounts, orders, last order, sales, product count and top product."""
    src = load_sources(spark, source)
    accounts = get_store_accounts(src)
    orders = skew_join(src.sales_order_header, accounts, "customer_id")
    lines = skew_join(
        src.sales_order_detail, orders.drop("modified_date"), "sales_order_id"
    )

    account_counts = accounts.groupBy("reseller_id").agg(
        count("*").alias("account_count")
    )
    order_counts = orders.groupBy("reseller_id").agg(
        count("*").alias("order_count"), F.max("order_date").alias("last_order_date")
    )
    purchases = (
        sum_lines(lines, "reseller_id", "product_id")
        .groupBy("reseller_id")
        .agg(
            F.sum("sales").alias("sales"),
            count("*").alias("product_count"),
            F.min(struct(-col("sales"), "product_id"))["product_id"].alias(
                "top_product_id"
            ),
        )
    )
    return (
        get_stores(src)
        .join(account_counts, "reseller_id", "left")
        .join(order_counts, "reseller_id", "left")
        .join(purchases, "reseller_id", "left")
        .select(
            "reseller_id",
            "reseller",
            zero_if_null("account_count").alias("account_count"),
            zero_if_null("order_count").alias("order_count"),
            "last_order_date",
            round_to_cents(zero_if_null("sales")).alias("total_sales"),
            zero_if_null("product_count").alias("product_count"),
            "top_product_id",
        )
    )


def reseller_sales_allocated(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each store's sales evenly across its countries to avoid double counting.

    The rounding remainder goes to the first country by name. Stores with no country get one row
    with a null country.
    """
    src = load_sources(spark, source)
    store_window = Window.partitionBy("reseller_id")
    country_shares = (
        compute_store_totals(src)
        .join(get_store_countries(src), "reseller_id", "left")
        .withColumns(
            {
                "total": round_to_cents("sales"),
                "countries": count("*").over(store_window),
                "position": row_number().over(store_window.orderBy("country")),
            }
        )
        .withColumn("share", truncated_quotient(col("total"), col("countries"), 2))
    )
    share_with_remainder = col("total") - col("share") * (col("countries") - 1)
    allocated = when(col("position") == 1, share_with_remainder).otherwise(col("share"))
    return country_shares.select(
        "reseller_id", "country", allocated.cast(MONEY_TYPE).alias("allocated_sales")
    )
