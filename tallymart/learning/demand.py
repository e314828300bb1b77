"""Demand forecasting and discount elasticity estimation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from tallymart.functions.dates import month_index
from tallymart.functions.money import zero_if_null
from tallymart.model.lookups import get_product_subcategories
from tallymart.model.rollups import get_order_lines
from tallymart.operators.joins import skew_join
from tallymart.sources import Source, load_sources

# The year-over-year growth factor is clamped to these bounds, then raised to the damping exponent.
GROWTH_BOUNDS = (0.5, 2.0)
GROWTH_DAMPING = 0.25
# Weight of each adjacent month in seasonal smoothing, which stabilizes sparse series.
NEIGHBOUR_WEIGHT = 0.15


def subcategory_demand_forecast(
    spark: SparkSession, source: Source, cutoff: str = "2024-07-01", months: int = 6
) -> DataFrame:
    """Return forecast and actual units per subcategory for `months` months from `cutoff`.

    The forecast is the product of trailing 12-month units, a damped growth factor and the calendar
    month's seasonal share, estimated from the subcategory's complete years of history. With less
    than a year of history, it falls back to the monthly mean.
    """
    first_month = date.fromisoformat(cutoff)
    if first_month.day != 1 or months < 1:
        raise ValueError(
            "the cutoff must be the first day of a month, and months at least 1"
        )
    src = load_sources(spark, source)
    months_before_cutoff = month_index(lit(first_month)) - month_index("order_date")
    lag = col("age")
    horizon = col("ahead")
    history_months = col("history")
    series = (
        skew_join(get_order_lines(src), get_product_subcategories(src), "product_id")
        .groupBy("product_subcategory_id", months_before_cutoff.alias("age"))
        .agg(F.sum("order_qty").alias("units"))
        .withColumn(
            "history", F.max(lag).over(Window.partitionBy("product_subcategory_id"))
        )
        .where(history_months >= 1)
        .withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
    )

    def sum_units(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("units"))))

    def compute_demand(condition: Column) -> Column:
        return greatest(sum_units(condition), lit(0))

    last_year_units = compute_demand(lag.between(1, 12))
    prior_year_units = compute_demand(lag.between(13, 24))
    growth = coalesce(
        when(history_months >= 24, try_divide(last_year_units, prior_year_units)),
        lit(1.0),
    )
    growth = least(greatest(growth, lit(GROWTH_BOUNDS[0])), lit(GROWTH_BOUNDS[1]))
    in_seasonal_sample = lag.between(1, history_months - history_months % 12) & (
        col("units") > 0
    )
    month_offset = (lag + horizon) % 12
    weight = when(month_offset == 0, 1 - 2 * NEIGHBOUR_WEIGHT).when(
        month_offset.isin(1, 11), NEIGHBOUR_WEIGHT
    )
    seasonal_units = zero_if_null(
        F.sum(when(in_seasonal_sample, weight * col("units")))
    )
    seasonal_share = try_divide(seasonal_units, sum_units(in_seasonal_sample))
    forecast = coalesce(
        last_year_units * growth**GROWTH_DAMPING * seasonal_share,
        compute_demand(lag >= 1) / history_months,
    )
    return (
        series.groupBy("product_subcategory_id", "history", "ahead")
        .agg(
            forecast.alias("forecast_units"),
            sum_units(lag == -horizon).alias("actual_units"),
        )
        .select(
            "product_subcategory_id",
            add_months(lit(first_month), horizon).alias("forecast_month"),
            "forecast_units",
            "actual_units",
        )
    )


def discount_elasticity(
    spark: SparkSession, source: Source, min_lines: int = 30
) -> DataFrame:
    """Estimate the discount elasticity of order quantity per subcategory and channel.

    Regresses log(quantity) on log(1 - discount) by least squares, so a negative elasticity means
    that discounts increase quantity. Each group needs at least `min_lines` valid lines and two
    distinct discounts.
    """
    src = load_sources(spark, source)
    quantity = col("order_qty")
    discount = col("unit_price_discount")
    valid_lines = get_order_lines(src).where(
        (quantity > 0) & (discount >= 0) & (discount < 1)
    )
    quantities_vary = F.min(quantity) < F.max(quantity)
    return (
        skew_join(valid_lines, src.product, "product_id")
        .withColumns({"x": log1p(-discount.cast("double")), "y": log(quantity)})
        .groupBy("product_subcategory_id", "online_order_flag")
        .agg(
            count("*").alias("line_count"),
            when(quantities_vary, regr_slope("y", "x"))
            .otherwise(0.0)
            .alias("elasticity"),
            regr_intercept("y", "x").alias("intercept"),
            when(quantities_vary, regr_r2("y", "x")).alias("r_squared"),
            (F.min("x") < F.max("x")).alias("discounts_vary"),
        )
        .where((col("line_count") >= min_lines) & col("discounts_vary"))
        .drop("discounts_vary")
    )
