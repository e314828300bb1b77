"""Dimension tables of the star schema.

Each `*_rows` function builds a dimension. Each `dim_*` job writes it to a table named after the
job in the `output` directory, overwriting any existing table, and returns the table as read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    month,
    quarter,
    sequence,
    to_date,
    weekday,
    year,
)

from tallymart.conventions import (
    FIRST_PRODUCT_KEY,
    MISSING_START,
    RESELLER_BUSINESS_TYPE,
)
from tallymart.functions.dates import date_key, timestamp_ntz_literal, month_name
from tallymart.functions.labels import account_code, full_name
from tallymart.model.lookups import (
    get_categories,
    get_products_with_subcategory,
    get_stores,
    with_addresses,
)
from tallymart.operators.joins import null_safe_join, skew_join
from tallymart.operators.ranking import with_surrogate_key
from tallymart.sources import Source, Sources, load_sources
from tallymart.storage.tables import write_table


def dim_sales_territory(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the territory dimension: every territory, with or without orders."""
    return write_table(territory_rows(spark, source), output, "dim_sales_territory")


def dim_customer(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the customer dimension: account code, full name and each address of the person."""
    return write_table(customer_rows(spark, source), output, "dim_customer")


def dim_product(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the product dimension: one row per cost version, with consecutive surrogate keys."""
    return write_table(product_rows(spark, source), output, "dim_product")


def dim_reseller(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the reseller dimension: every store with each of its addresses."""
    return write_table(reseller_rows(spark, source), output, "dim_reseller")


def dim_date(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the date dimension referenced by the fact table's three date keys."""
    return write_table(build_date_rows(spark, source), output, "dim_date")


def territory_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per territory. country_region holds the country code, not its name."""
    return load_sources(spark, source).sales_territory.select(
        "territory_id",
        col("name").alias("region"),
        col("country_region_code").alias("country_region"),
        "territory_group",
    )


def customer_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per account and address link, dropping accounts with no person or address."""
    src = load_sources(spark, source)
    persons = src.person.select(
        col("business_entity_id").alias("person_id"),
        full_name("first_name", "middle_name", "last_name").alias("customer"),
    )
    person_addresses = with_addresses(persons, src, "person_id")
    return skew_join(src.sales_customer, person_addresses, "person_id").select(
        account_code("customer_id").alias("customer_id"),
        "customer",
        "city",
        "state_province",
        col("country").alias("country_region"),
        "postal_code",
    )


def reseller_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per store and address link, keyed by the store's natural key."""
    src = load_sources(spark, source)
    return with_addresses(get_stores(src), src, "reseller_id").select(
        col("reseller_id").alias("reseller_key"),
        "reseller_id",
        lit(RESELLER_BUSINESS_TYPE).alias("business_type"),
        "reseller",
        "city",
        "state_province",
        col("country").alias("country_region"),
        "postal_code",
    )


def build_product_versions(src: Sources) -> DataFrame:
    """Build one row per cost version, with its cost, for products with a known subcategory.

    A product without versions appears once, with a null version_start and its current cost.
    """
    products = get_products_with_subcategory(src).withColumnsRenamed(
        {"product_number": "sku", "name": "product"}
    )
    costs = src.product_cost_history.select(
        "product_id", col("start_date").alias("version_start"), "standard_cost"
    )
    # Avoid a left join: cost history would be on the right, where skewed keys cannot be split.
    versioned = skew_join(costs, products.drop("standard_cost"), "product_id")
    unversioned = products.join(
        costs.select("product_id").distinct(), "product_id", "left_anti"
    )
    return versioned.unionByName(unversioned, allowMissingColumns=True)


def with_product_key(
    versions: DataFrame, first_key: int = FIRST_PRODUCT_KEY
) -> DataFrame:
    """Assign surrogate keys by product and start. A null start sorts as 1900, first on a tie."""
    order_by = [
        "product_id",
        coalesce("version_start", timestamp_ntz_literal(MISSING_START)),
        "version_start",
    ]
    return with_surrogate_key(versions, order_by, "product_key", first_key)


def with_version_price(versions: DataFrame, src: Sources) -> DataFrame:
    """Add version_price, the list price with exactly the same start, using a null-safe join."""
    prices = src.product_list_price_history.withColumnsRenamed(
        {"start_date": "version_start", "list_price": "version_price"}
    )
    return null_safe_join(versions, prices, ["product_id", "version_start"], "left")


def product_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per product version, with its list price and hierarchy names.

    A price version applies only if its start matches the cost version's; otherwise the current
    list price is used. Keys shift when an earlier product gains a version. See
    `tallymart.incremental.product_keys` for stable keys.
    """
    src = load_sources(spark, source)
    return (
        with_version_price(with_product_key(build_product_versions(src)), src)
        .join(
            src.product_model.withColumnRenamed("name", "model"),
            "product_model_id",
            "left",
        )
        .join(get_categories(src), "product_category_id", "left")
        .select(
            "product_key",
            "sku",
            "product",
            "standard_cost",
            "color",
            coalesce("version_price", "list_price").alias("list_price"),
            "model",
            "subcategory",
            "category",
        )
    )


def build_date_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per day from the earliest to the latest order, due or ship date."""
    date_columns = ("order_date", "due_date", "ship_date")
    date_range = load_sources(spark, source).sales_order_header.agg(
        to_date(F.min(least(*date_columns))).alias("first_day"),
        to_date(F.max(greatest(*date_columns))).alias("last_day"),
    )
    days = date_range.select(
        explode(sequence("first_day", "last_day")).alias("calendar_date")
    )
    return days.select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        year("calendar_date").alias("year"),
        quarter("calendar_date").alias("quarter"),
        month("calendar_date").alias("month"),
        month_name(month("calendar_date")).alias("month_name"),
        (weekday("calendar_date") + 1).alias("weekday"),
    )
