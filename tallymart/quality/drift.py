"""Detect drift between change logs and their source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallymart.operators.frames import union_all
from tallymart.sources import Source, Sources, load_sources

KEY_COLUMNS = ("business_entity_id", "address_id")
# Columns tracked by each table's change log.
TRACKED_COLUMNS = {
    "business_entity": ("name", "first_name", "middle_name", "last_name"),
    "business_entity_address": (),
    "address": ("city", "state_province_id", "postal_code"),
}


def change_log_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List names, address links and addresses whose latest change differs from the current table.

    These records make the customer history incorrect. A link removed by its latest change is
    treated as absent from the log. Strings are compared exactly.
    """
    src = load_sources(spark, source)
    return union_all(
        _detect_drift(src, table, tracked_cols)
        for table, tracked_cols in TRACKED_COLUMNS.items()
    )


def _detect_drift(src: Sources, table: str, tracked_cols: tuple[str, ...]) -> DataFrame:
    change_log = src.table(f"{table}_change")
    keys = [name for name in KEY_COLUMNS if name in change_log.columns]
    is_active = col("linked") if "linked" in change_log.columns else lit(True)
    latest_change = max_by(
        struct(is_active.alias("holds"), *tracked_cols),
        struct("change_date", "change_id"),
    )
    logged = (
        change_log.groupBy(keys)
        .agg(latest_change.alias("logged"))
        .where("logged.holds")
    )
    stored_state = struct(lit(True).alias("holds"), *tracked_cols).alias("stored")
    stored = (
        src.table(table)
        .select(*keys, *tracked_cols)
        .dropDuplicates(keys)
        .select(*keys, stored_state)
    )

    differing_cols = [
        when(~equal_null(f"stored.{name}", f"logged.{name}"), name)
        for name in tracked_cols
    ]
    issue = (
        when(isnull("logged"), "only_in_table")
        .when(isnull("stored"), "only_in_log")
        .when(col("stored") != col("logged"), "different")
    )
    return (
        stored.join(logged, keys, "full")
        .where(isnotnull(issue))
        .select(
            lit(table).alias("source"),
            *[
                name if name in keys else lit(None).cast("long").alias(name)
                for name in KEY_COLUMNS
            ],
            issue.alias("issue"),
            when(issue == "different", concat_ws(",", *differing_cols)).alias(
                "differing_columns"
            ),
        )
    )
