"""Lookup joins that enrich orders with reporting attributes.

Nothing here deduplicates: a duplicate address link or country code fans out the row, and an
unmatched key drops it. There are no broadcast hints either. Spark automatically broadcasts the
small code lists, and shuffles any side that exceeds the broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from tallymart.operators.joins import skew_join
from tallymart.sources import Sources


def get_subcategories(src: Sources) -> DataFrame:
    """Return product_subcategory_id, subcategory and product_category_id."""
    return src.product_subcategory.withColumnRenamed("name", "subcategory")


def get_categories(src: Sources) -> DataFrame:
    """Return product_category_id and category."""
    return src.product_category.withColumnRenamed("name", "category")


def get_products_with_subcategory(src: Sources) -> DataFrame:
    """Return products with a known subcategory, adding its name and category id."""
    return src.product.join(get_subcategories(src), "product_subcategory_id")


def get_categorized_products(src: Sources) -> DataFrame:
    """Return products with a known subcategory and category, adding both names."""
    return get_products_with_subcategory(src).join(
        get_categories(src), "product_category_id"
    )


def get_product_subcategories(src: Sources) -> DataFrame:
    """Return product_id and product_subcategory_id for products with a known subcategory."""
    return get_products_with_subcategory(src).select(
        "product_id", "product_subcategory_id"
    )


def with_product_hierarchy(
    df: DataFrame, src: Sources, how: str = "inner"
) -> DataFrame:
    """Add `subcategory` and `category` by joining on product_id."""
    hierarchy = get_categorized_products(src).select(
        "product_id", "subcategory", "category"
    )
    return skew_join(df, hierarchy, "product_id", how)


def countries(src: Sources) -> DataFrame:
    """Return country_region_code and country."""
    return src.country_region.withColumnRenamed("name", "country")


def get_territory_countries(src: Sources) -> DataFrame:
    """Return territory_id, region and country."""
    return src.sales_territory.join(countries(src), "country_region_code").select(
        "territory_id", col("name").alias("region"), "country"
    )


def with_addresses(df: DataFrame, src: Sources, entity_key: str) -> DataFrame:
    """Join each row to every address of the person or store in the column `entity_key`.

    Adds city, state_province, country and postal_code.
    """
    links = src.business_entity_address.withColumnRenamed(
        "business_entity_id", entity_key
    )
    states = src.state_province.withColumnRenamed("name", "state_province")
    return (
        skew_join(skew_join(links, df, entity_key), src.address, "address_id")
        .join(states, "state_province_id")
        .join(countries(src), "country_region_code")
        .select(*df.columns, "city", "state_province", "country", "postal_code")
    )


def get_stores(src: Sources) -> DataFrame:
    """Return each store as reseller_id and reseller."""
    return src.store.toDF("reseller_id", "reseller")


def get_store_accounts(src: Sources) -> DataFrame:
    """Return customer_id and reseller_id for accounts with a store_id; the store may not exist."""
    accounts = src.sales_customer.where(isnotnull("store_id"))
    return accounts.select("customer_id", col("store_id").alias("reseller_id"))


def get_store_countries(src: Sources) -> DataFrame:
    """Return reseller_id, country and `paths`, the number of joined address rows for that pair."""
    store_addresses = with_addresses(
        get_stores(src).select("reseller_id"), src, "reseller_id"
    )
    return store_addresses.groupBy("reseller_id", "country").agg(
        count("*").alias("paths")
    )


def with_store_flag(accounts: DataFrame, src: Sources) -> DataFrame:
    """Add `has_store` to rows with a store_id: true when that store exists, else null."""
    stores = src.store.select(
        col("business_entity_id").alias("store_id"), lit(True).alias("has_store")
    )
    return skew_join(
        accounts, stores, "store_id", "left", spread_nulls_by="customer_id"
    )


def with_person_flag(accounts: DataFrame, src: Sources) -> DataFrame:
    """Add `has_person` to rows with a person_id: true when that person exists, else null."""
    persons = src.person.select(
        col("business_entity_id").alias("person_id"), lit(True).alias("has_person")
    )
    return skew_join(
        accounts, persons, "person_id", "left", spread_nulls_by="customer_id"
    )
