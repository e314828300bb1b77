"""Prices, costs and discounts over time, and their impact on sales and margin."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    struct,
    when,
)

from tallymart.functions.money import (
    MONEY_TYPE,
    EXACT_AMOUNT_TYPE,
    round_to_cents,
    zero_if_null,
    percent,
    rounded_quotient,
)
from tallymart.model.costing import get_costed_lines, profit_measures
from tallymart.model.rollups import get_order_lines, order_year, sum_lines
from tallymart.operators.temporal import (
    asof_join,
    with_preceding_max,
    with_next_timestamp,
)
from tallymart.sources import Source, load_sources

LOW_DISCOUNT_LIMIT = Decimal("0.1")


def order_line_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return line-level margin detail using the cost effective on each order date.

    If no cost version applies, version_start is null and the current cost is used as a fallback.
    """
    return get_costed_lines(load_sources(spark, source)).select(
        "sales_order_detail_id",
        "product_id",
        "version_start",
        "unit_cost",
        "line_total",
        (col("sales") - col("cost")).cast(EXACT_AMOUNT_TYPE).alias("line_profit"),
    )


def product_value_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Merge cost and price history into one contiguous timeline per product.

    A period runs from a start date in either history to the next one (exclusive). This preserves
    the price changes that the product dimension ignores. Source end dates are not used.
    """
    src = load_sources(spark, source)
    value_cols = ("standard_cost", "list_price")
    changes = (
        src.product_cost_history.unionByName(src.product_list_price_history, True)
        .where(isnotnull("start_date"))
        .groupBy("product_id", col("start_date").alias("valid_from"))
        .agg(*[F.max(name).alias(name) for name in value_cols])
    )

    def to_timestamped_value(name: str) -> Column:
        return when(isnotnull(name), struct("valid_from", col(name).alias("value")))

    periods = with_next_timestamp(changes, "product_id", "valid_from", "valid_to")
    periods = with_preceding_max(
        periods,
        "product_id",
        "valid_from",
        {f"last_{name}": to_timestamped_value(name) for name in value_cols},
    )
    return periods.select(
        "product_id",
        "valid_from",
        "valid_to",
        *[coalesce(name, f"last_{name}.value").alias(name) for name in value_cols],
    )


def price_realization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales as a percentage of list value by subcategory, year and channel.

    Each line uses the latest list price as of its order date, falling back to the current price.
    """
    src = load_sources(spark, source)
    price_history = src.product_list_price_history.withColumnRenamed(
        "list_price", "dated_price"
    )
    product_totals = (
        asof_join(
            get_order_lines(src),
            price_history,
            "product_id",
            "order_date",
            "start_date",
        )
        .groupBy("product_id", order_year(), "online_order_flag")
        .agg(
            F.sum("line_total").alias("sales"),
            F.sum(col("dated_price") * col("order_qty")).alias("dated_value"),
            F.sum(when(isnull("dated_price"), col("order_qty"))).alias("undated_units"),
        )
    )
    list_value = F.sum(
        zero_if_null("dated_value") + zero_if_null("undated_units") * col("list_price")
    )
    return (
        product_totals.join(src.product, "product_id")
        .groupBy("product_subcategory_id", "year", "online_order_flag")
        .agg(
            round_to_cents(list_value).alias("list_value"),
            round_to_cents(F.sum("sales")).alias("total_sales"),
            percent(F.sum("sales"), list_value).alias("realization_pct"),
        )
    )


def discount_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute margin and count lines sold below point-in-time cost by discount band and channel."""
    discount = col("unit_price_discount")
    discount_band = (
        when(~discount.between(0, 1), "invalid")
        .when(discount == 0, "none")
        .when(discount <= LOW_DISCOUNT_LIMIT, "low")
        .otherwise("high")
    )
    return (
        get_costed_lines(load_sources(spark, source))
        .groupBy(discount_band.alias("discount_band"), "online_order_flag")
        .agg(
            count("*").alias("line_count"),
            count_if(col("sales") < col("cost")).alias("loss_lines"),
            *profit_measures(),
        )
        .drop("total_cost")
    )


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each product's year-over-year sales change into volume and price effects.

    The volume effect is the change in units at the prior year's average price. The price effect is
    the remainder, so the two sum exactly to the change. Both years must have positive units.
    """
    yearly_totals = sum_lines(
        get_order_lines(load_sources(spark, source)), "product_id", order_year()
    )
    product_window = Window.partitionBy("product_id").orderBy("year")
    year_over_year = (
        yearly_totals.where(col("units") > 0)
        .withColumn(
            "earlier", lag(struct("year", "units", "sales")).over(product_window)
        )
        .where(col("earlier.year") == col("year") - 1)
    )
    sales_change = round_to_cents(col("sales") - col("earlier.sales"))
    units_change = col("units") - col("earlier.units")
    volume_effect = rounded_quotient(
        units_change * col("earlier.sales"), col("earlier.units")
    )
    return year_over_year.select(
        "product_id",
        "year",
        sales_change.alias("sales_change"),
        volume_effect.alias("volume_effect"),
    ).withColumn(
        "price_effect", (col("sales_change") - col("volume_effect")).cast(MONEY_TYPE)
    )
