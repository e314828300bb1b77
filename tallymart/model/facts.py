"""Sales fact tables, keyed either by source ids or by conformed dimension keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tallymart.conventions import MISSING_START
from tallymart.functions.dates import date_key, timestamp_ntz_literal
from tallymart.functions.labels import account_code
from tallymart.functions.money import EXACT_COST_TYPE
from tallymart.model.costing import with_current_cost
from tallymart.model.dimensions import build_product_versions, with_product_key
from tallymart.model.lookups import with_person_flag, with_store_flag
from tallymart.operators.joins import skew_join
from tallymart.operators.temporal import asof_join
from tallymart.sources import Source, Sources, load_sources
from tallymart.storage.tables import materialize, write_table

FACT_SCHEMA = """
    sales_order_line_key bigint, reseller_key bigint, customer_key bigint, product_key bigint,
    order_date_key int, due_date_key int, ship_date_key int, sales_territory_key bigint,
    order_quantity int, unit_price decimal(19,4), extended_amount decimal(19,6),
    unit_price_discount_pct decimal(19,4), product_standard_cost decimal(19,4),
    total_product_cost decimal(38,4), sales_amount decimal(19,6)
"""


def fact_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the sales fact: one row per order line with keys, amounts and current cost."""
    return write_table(sales_rows(spark, source), output, "fact_sales")


def fact_sales_conformed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a sales fact whose product, customer and reseller keys join to the dimensions."""
    return write_table(
        build_conformed_sales_rows(spark, source), output, "fact_sales_conformed"
    )


def resolve_header_keys(headers: DataFrame, src: Sources) -> DataFrame:
    """Resolve each order header's foreign keys, using null for an unknown customer or territory."""
    territories = src.sales_territory.withColumn(
        "sales_territory_key", col("territory_id")
    )
    customers = src.sales_customer.withColumn("customer_key", col("customer_id"))
    headers_with_territory = headers.join(territories, "territory_id", "left")
    return skew_join(headers_with_territory, customers, "customer_id", "left").select(
        "sales_order_id",
        "customer_key",
        "sales_territory_key",
        date_key("order_date").alias("order_date_key"),
        date_key("due_date").alias("due_date_key"),
        date_key("ship_date").alias("ship_date_key"),
    )


def build_fact_rows(lines: DataFrame) -> DataFrame:
    """Build fact rows, dropping lines with a null customer or territory key.

    `lines` must include the current cost and the keys from `resolve_header_keys`.
    """
    return lines.where(
        isnotnull("customer_key") & isnotnull("sales_territory_key")
    ).select(
        col("sales_order_detail_id").alias("sales_order_line_key"),
        col("customer_key").alias("reseller_key"),
        "customer_key",
        col("product_id").alias("product_key"),
        "order_date_key",
        "due_date_key",
        "ship_date_key",
        "sales_territory_key",
        col("order_qty").alias("order_quantity"),
        "unit_price",
        col("line_total").alias("extended_amount"),
        col("unit_price_discount").alias("unit_price_discount_pct"),
        col("standard_cost").alias("product_standard_cost"),
        (col("standard_cost") * col("order_qty"))
        .cast(EXACT_COST_TYPE)
        .alias("total_product_cost"),
        col("line_total").alias("sales_amount"),
    )


def sales_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per line whose header, product, customer and territory exist.

    Duplicates are preserved. Source amounts are never recomputed or rounded, and the discount stays
    a fraction. product_key is the product id, and reseller_key and customer_key are both the
    customer id, so they do not join to the dimensions. See `build_conformed_sales_rows` for keys
    that do.
    """
    src = load_sources(spark, source)
    lines = with_current_cost(src.sales_order_detail, src)
    return build_fact_rows(
        skew_join(
            lines, resolve_header_keys(src.sales_order_header, src), "sales_order_id"
        )
    )


def build_conformed_sales_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build sales fact rows with conformed dimension keys.

    product_key refers to the latest product version starting at or before the order, falling back
    to the first version. The corresponding key is null when the product has no known subcategory,
    or the account has no person or no store.
    """
    src = load_sources(spark, source)
    accounts = with_store_flag(with_person_flag(src.sales_customer, src), src).select(
        "customer_id",
        when(col("has_person"), account_code("customer_id")).alias("account_code"),
        when(col("has_store"), col("store_id")).alias("reseller_key"),
    )
    valid_headers = src.sales_order_header.join(
        src.sales_territory, "territory_id", "left_semi"
    )
    headers = skew_join(valid_headers.drop("modified_date"), accounts, "customer_id")
    lines = skew_join(src.sales_order_detail, headers, "sales_order_id")
    keyed_lines = asof_join(
        lines, _build_product_key_periods(src), "product_id", "order_date", "key_start"
    )
    return keyed_lines.where(isnotnull("key_start")).select(
        col("sales_order_detail_id").alias("sales_order_line_key"),
        "product_key",
        col("account_code").alias("customer_id"),
        "reseller_key",
        col("territory_id").alias("sales_territory_key"),
        date_key("order_date").alias("order_date_key"),
        col("order_qty").alias("order_quantity"),
        col("line_total").alias("sales_amount"),
    )


def _build_product_key_periods(src: Sources) -> DataFrame:
    """Return product_id, key_start and the product_key effective from that time.

    Every product also gets a period backdated to cover the earliest order, with its first key or
    null. A single join can then look up a line's key and check that its product exists.
    """
    version_keys = with_product_key(
        build_product_versions(src).select("product_id", "version_start")
    ).select(
        "product_id",
        coalesce("version_start", timestamp_ntz_literal(MISSING_START)).alias(
            "key_start"
        ),
        "product_key",
    )
    min_order_date = src.sales_order_header.agg(F.min("order_date")).scalar()
    initial_keys = (
        src.product.select("product_id", min_order_date.alias("key_start"))
        .unionByName(version_keys, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.min("key_start").alias("key_start"),
            F.min("product_key").alias("product_key"),
        )
    )
    periods = version_keys.unionByName(initial_keys).groupBy("product_id", "key_start")
    return materialize(periods.agg(F.max("product_key").alias("product_key")))
