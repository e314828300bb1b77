"""Referential integrity and key collision checks."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tallymart.functions.labels import account_code
from tallymart.functions.money import zero_if_null
from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join
from tallymart.sources import TABLES, Source, Sources, load_sources


class ForeignKey(NamedTuple):
    """A foreign key from `table.column` to the first column of the `target` table."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("sales_order_detail", "sales_order_id", "sales_order_header"),
    ForeignKey("sales_order_detail", "product_id", "product"),
    ForeignKey("sales_order_header", "customer_id", "sales_customer"),
    ForeignKey("sales_order_header", "territory_id", "sales_territory"),
    ForeignKey("sales_order_header", "credit_card_id", "credit_card"),
    ForeignKey("sales_customer", "person_id", "person"),
    ForeignKey("sales_customer", "store_id", "store"),
    ForeignKey("business_entity_address", "business_entity_id", "business_entity"),
    ForeignKey("business_entity_address", "address_id", "address"),
    ForeignKey("address", "state_province_id", "state_province"),
    ForeignKey("product", "product_model_id", "product_model"),
    ForeignKey("product", "product_subcategory_id", "product_subcategory"),
    ForeignKey("product_cost_history", "product_id", "product"),
    ForeignKey("product_list_price_history", "product_id", "product"),
    ForeignKey("sales_territory", "country_region_code", "country_region"),
)


def broken_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values per foreign key, since inner joins drop those rows."""
    src = load_sources(spark, source)
    return union_all(_audit_foreign_key(src, fk) for fk in FOREIGN_KEYS)


def account_code_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """List accounts with duplicate account codes, including those with no person record yet."""
    accounts = load_sources(spark, source).sales_customer.select(
        account_code("customer_id").alias("account_code"), "customer_id"
    )
    code_counts = accounts.groupBy("account_code").agg(
        count("*").alias("account_count")
    )
    return skew_join(
        accounts, code_counts.where(col("account_count") > 1), "account_code"
    )


def _audit_foreign_key(src: Sources, fk: ForeignKey) -> DataFrame:
    """Return one audit row for `fk`, reading only the key columns and joining distinct values."""
    # An address link can reference any entity type, so its target is the combined entity table.
    target = src.table(fk.target) if fk.target in TABLES else src[fk.target]
    target_keys = target.select(target[0].alias("key")).distinct()
    value_counts = src[fk.table].groupBy(col(fk.column).alias("value")).count()
    is_orphaned = isnotnull("value") & isnull("key")
    return value_counts.join(target_keys, col("value") == col("key"), "left").agg(
        lit(f"{fk.table}.{fk.column}").alias("link"),
        zero_if_null(F.sum("count")).alias("row_count"),
        zero_if_null(F.sum(when(isnull("value"), col("count")))).alias("null_rows"),
        zero_if_null(F.sum(when(is_orphaned, col("count")))).alias("broken_rows"),
        count_if(is_orphaned).alias("broken_values"),
    )
