"""Extracts of customers, persons and stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallymart.conventions import RESELLER_BUSINESS_TYPE
from tallymart.functions.labels import account_code, full_name
from tallymart.model.lookups import get_stores, with_addresses
from tallymart.sources import Source, load_sources


def account_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's account code as used in the customer dimension."""
    code = account_code("customer_id").alias("account_code")
    return load_sources(spark, source).sales_customer.select("customer_id", code)


def account_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer ids as untruncated strings. Unlike account codes, these never collide."""
    account_number = col("customer_id").cast("string").alias("account_number")
    return load_sources(spark, source).sales_customer.select(
        "customer_id", account_number
    )


def person_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's full name in the customer dimension's format, allowing null parts."""
    name = full_name("first_name", "middle_name", "last_name").alias("full_name")
    return load_sources(spark, source).person.select("business_entity_id", name)


def mailing_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's first and last name concatenated, or null if either is null."""
    name = concat("first_name", lit(" "), "last_name").alias("mailing_name")
    return load_sources(spark, source).person.select("business_entity_id", name)


def store_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all stores with their business type, including stores without an address."""
    business_type = lit(RESELLER_BUSINESS_TYPE)
    return get_stores(load_sources(spark, source)).withColumn(
        "business_type", business_type
    )


def entity_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Join each business entity (person or store) to all of its addresses."""
    src = load_sources(spark, source)
    entities = src.table("business_entity").select("business_entity_id", "kind")
    return with_addresses(entities, src, "business_entity_id")
