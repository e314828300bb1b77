"""Data quality issues in the cost history and their impact on reported cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, least, when

from tallymart.functions.dates import days_between
from tallymart.functions.money import EXACT_COST_TYPE, zero_if_null
from tallymart.model.costing import (
    get_cost_versions,
    get_current_costs,
    version_end,
    with_cost_versions,
)
from tallymart.model.rollups import get_order_lines, order_year
from tallymart.operators.temporal import with_preceding_max
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import materialize


def cost_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List cost versions with overlaps, gaps or invalid date ranges, which distort margins.

    'no_start' and 'backwards' versions are never effective and are excluded from the other checks.
    The rest are compared with the latest end date of the product's earlier versions: 'overlap'
    starts on or before that date, and 'gap' leaves gap_days whole days uncovered.
    """
    invalid_reason = when(isnull("start_date"), "no_start").when(
        col("end_date") < col("start_date"), "backwards"
    )
    versions = load_sources(spark, source).product_cost_history.select(
        "product_id", "start_date", "end_date", invalid_reason.alias("issue")
    )
    valid_versions = with_preceding_max(
        versions.where(isnull("issue")),
        "product_id",
        "start_date",
        {"covered": version_end()},
    )
    gap_days = days_between("covered", "start_date") - 1
    overlaps = col("start_date") <= col("covered")
    checked_versions = valid_versions.withColumns(
        {
            "issue": when(overlaps, "overlap").when(gap_days > 0, "gap"),
            "gap_days": when(gap_days > 0, gap_days),
        }
    )
    findings = checked_versions.drop("covered").unionByName(
        versions, allowMissingColumns=True
    )
    return findings.where(isnotnull("issue"))


def cost_basis_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the fact table's current cost with the margin reports' effective-dated cost.

    Returns unrounded totals per product and year. fallback_lines match no cost version and use the
    current cost. overlap_lines match multiple versions and are costed once per match.
    """
    src = load_sources(spark, source)
    # The coverage columns identify each line's first and second match, which avoids a shuffle to
    # regroup the joined rows by line.
    prior_matches = (
        when(col("order_date") <= col("covered_twice"), 2)
        .when(col("order_date") <= col("covered"), 1)
        .otherwise(0)
    )
    is_first = prior_matches == 0
    is_unmatched = isnull("version_cost")
    yearly_totals = (
        with_cost_versions(
            get_order_lines(src), _with_prior_coverage(get_cost_versions(src))
        )
        .groupBy("product_id", order_year())
        .agg(
            count_if(is_first).alias("line_count"),
            count_if(is_unmatched).alias("fallback_lines"),
            count_if(prior_matches == 1).alias("overlap_lines"),
            F.sum(when(is_first, col("order_qty"))).alias("units"),
            zero_if_null(F.sum(when(is_unmatched, col("order_qty")))).alias(
                "uncovered_units"
            ),
            zero_if_null(F.sum(col("version_cost") * col("order_qty"))).alias(
                "covered_cost"
            ),
        )
    )
    current_cost = col("units") * col("standard_cost")
    dated_cost = col("covered_cost") + col("uncovered_units") * col("standard_cost")
    return yearly_totals.join(get_current_costs(src), "product_id").select(
        "product_id",
        "year",
        "line_count",
        "fallback_lines",
        "overlap_lines",
        current_cost.cast(EXACT_COST_TYPE).alias("current_cost"),
        dated_cost.cast(EXACT_COST_TYPE).alias("dated_cost"),
        (current_cost - dated_cost).cast(EXACT_COST_TYPE).alias("variance"),
    )


def _with_prior_coverage(versions: DataFrame) -> DataFrame:
    """Add `covered` and `covered_twice`: the latest and second-latest end of earlier versions."""
    key_and_time_cols = ("product_id", "version_start")
    versions = with_preceding_max(
        versions, *key_and_time_cols, {"covered": col("version_end")}
    )
    overlap_end = when(isnotnull("covered"), least("covered", "version_end"))
    return materialize(
        with_preceding_max(versions, *key_and_time_cols, {"covered_twice": overlap_end})
    )
