"""Reports on peak sales months and years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, month

from tallymart.functions.dates import month_name
from tallymart.functions.money import round_to_cents
from tallymart.model.rollups import (
    order_year,
    roll_up,
    compute_sales_totals,
    get_orders_with_lines,
)
from tallymart.operators.ranking import top_k, top_per_group
from tallymart.sources import Source, Sources, load_sources


def compute_monthly_totals(src: Sources) -> DataFrame:
    """Compute unrounded sales and units by order year and month."""
    return roll_up(
        get_orders_with_lines(src), order_year(), month("order_date").alias("month")
    )


def select_best_months(monthly_totals: DataFrame) -> DataFrame:
    """Select each year's top month by unrounded sales, breaking ties by earliest month."""
    return top_per_group(monthly_totals, ["year"], [desc("sales"), "month"], 1).select(
        "year",
        month_name("month").alias("month_name"),
        round_to_cents("sales").alias("total_sales"),
    )


def best_month_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month with the highest sales in each year, most recent year first."""
    return select_best_months(
        compute_monthly_totals(load_sources(spark, source))
    ).orderBy(desc("year"))


def best_sales_year(spark: SparkSession, source: Source, n: int = 1) -> DataFrame:
    """Return the top `n` years by rounded sales, breaking ties by earliest year."""
    yearly_totals = compute_sales_totals(
        get_orders_with_lines(load_sources(spark, source)), order_year()
    )
    return top_k(
        yearly_totals.select("year", "total_sales"), "total_sales", n, ["year"]
    )
