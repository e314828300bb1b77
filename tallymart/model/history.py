"""SCD Type 2 history of customer names and addresses, built from the three change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from tallymart.functions.labels import account_code, full_name
from tallymart.operators.joins import skew_join
from tallymart.operators.temporal import (
    intersect_periods,
    merge_adjacent_periods,
    with_next_timestamp,
)
from tallymart.sources import Source, Sources, load_sources
from tallymart.storage.tables import materialize, write_table

LOCATION_COLUMNS = ["city", "state_province", "country_region", "postal_code"]


def customer_dimension_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write versioned customer names and addresses, so past sales keep their historical address.

    A change can be backdated by years, so each run rebuilds the table from the full logs. The
    existing table is replaced only once the new one is complete.
    """
    versions = build_customer_versions(load_sources(spark, source))
    return write_table(versions, output, "customer_dimension_history")


def build_customer_versions(src: Sources) -> DataFrame:
    """Build one row per account, address and maximal period with an unchanged name and address.

    valid_from is inclusive. valid_to is exclusive, and null for current versions. An address is
    included while the person, link and address exist in the logs and its state and country are in
    the lookup tables.
    """
    accounts = src.sales_customer.select(
        col("person_id").alias("business_entity_id"),
        col("customer_id").alias("customer_key"),
    )
    return skew_join(
        accounts, _build_person_versions(src), "business_entity_id"
    ).select(
        "customer_key",
        "address_id",
        "valid_from",
        "valid_to",
        account_code("customer_key").alias("customer_id"),
        "customer",
        *LOCATION_COLUMNS,
    )


def _build_person_versions(src: Sources) -> DataFrame:
    def get_person_changes(table_name: str) -> DataFrame:
        return skew_join(
            src.table(table_name), src.person, "business_entity_id", "left_semi"
        )

    name = full_name("first_name", "middle_name", "last_name")
    name_changes = get_person_changes("business_entity_change").withColumn(
        "customer", name
    )
    name_periods = _change_log_to_periods(
        name_changes, "business_entity_id", "customer"
    )

    link_key = struct("business_entity_id", "address_id")
    link_changes = src.table("business_entity_address_change").withColumn(
        "link", link_key
    )
    link_periods = _change_log_to_periods(link_changes, "link", "linked").where(
        "linked"
    )
    link_periods = link_periods.select("link.*", "valid_from", "valid_to")

    address_changes = src.table("address_change").join(
        _get_states(src), "state_province_id", "left"
    )
    address_periods = (
        _change_log_to_periods(
            address_changes, "address_id", *LOCATION_COLUMNS, "listed"
        )
        .where("listed")
        .drop("listed")
    )

    entity_addresses = intersect_periods(
        link_periods, materialize(address_periods), "address_id"
    )
    person_periods = intersect_periods(
        entity_addresses, materialize(name_periods), "business_entity_id"
    )
    return merge_adjacent_periods(person_periods, ["business_entity_id", "address_id"])


def _change_log_to_periods(
    change_log: DataFrame, key: str, *value_columns: str
) -> DataFrame:
    """Convert a change log to validity periods per key, breaking ties by highest change_id."""
    changes = change_log.groupBy(key, col("change_date").alias("valid_from")).agg(
        max_by(struct(*value_columns), "change_id").alias("state")
    )
    periods = with_next_timestamp(changes, key, "valid_from", "valid_to")
    return periods.select(key, "valid_from", "valid_to", "state.*")


def _get_states(src: Sources) -> DataFrame:
    """Return states with a known country, deduplicating country codes by lowest code_id."""
    countries = (
        src.table("code_list")
        .where(col("kind") == "country_region")
        .groupBy("country_region_code")
        .agg(min_by("name", "code_id").alias("country_region"))
    )
    return src.state_province.join(countries, "country_region_code").select(
        "state_province_id",
        col("name").alias("state_province"),
        "country_region",
        lit(True).alias("listed"),
    )
