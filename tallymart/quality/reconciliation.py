"""Reconcile differences between reports that appear to measure the same metric."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallymart.functions.dates import month_index, month_start
from tallymart.functions.money import (
    EXACT_AMOUNT_TYPE,
    round_to_cents,
    zero_if_null,
    percent,
)
from tallymart.model.lookups import (
    get_categories,
    get_store_countries,
    get_subcategories,
    get_territory_countries,
    with_store_flag,
)
from tallymart.model.rollups import get_all_orders, sum_lines
from tallymart.operators.joins import skew_join
from tallymart.sources import Source, Sources, load_sources


def report_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report population's line count, exact sales and difference from overall sales.

    A single pass computes how many times each line is counted in each population.
    """

    def one_if(condition: Column) -> Column:
        return when(condition, 1)

    population_weights = {
        "all": lit(1),
        "with_order": one_if(col("has_order")),
        "with_product": one_if(col("has_product")),
        "with_category": one_if(col("has_category")),
        "in_fact": one_if(
            col("has_product") & col("has_customer") & col("has_territory")
        ),
        "by_territory_country": col("territory_paths"),
        "with_store": one_if(col("has_store")),
        "by_store_country": col("store_paths"),
    }
    populations = []
    for name, weight in population_weights.items():
        sales = zero_if_null(F.sum(weight * col("sales"))).cast(EXACT_AMOUNT_TYPE)
        populations.append(
            struct(
                lit(name).alias("population"),
                zero_if_null(F.sum(weight * col("line_count"))).alias("row_count"),
                sales.alias("total_sales"),
                (sales - zero_if_null(F.sum("sales")))
                .cast(EXACT_AMOUNT_TYPE)
                .alias("difference"),
            )
        )
    totals = _aggregate_lines_by_match_status(load_sources(spark, source)).agg(
        array(*populations).alias("rows")
    )
    return totals.select(inline("rows"))


def _aggregate_lines_by_match_status(src: Sources) -> DataFrame:
    """Aggregate line counts and sales by which joins matched; unmatched joins leave null flags.

    Grouping directly by these low-cardinality columns avoids per-order aggregation state.
    """
    subcategories = get_subcategories(src).join(
        get_categories(src), "product_category_id"
    )
    products = src.product.join(subcategories, "product_subcategory_id", "left").select(
        "product_id",
        lit(True).alias("has_product"),
        isnotnull("product_category_id").alias("has_category"),
    )
    territory_fanout = (
        get_territory_countries(src)
        .groupBy("territory_id")
        .agg(count("*").alias("territory_paths"))
    )
    territories = src.sales_territory.join(
        territory_fanout, "territory_id", "left"
    ).select("territory_id", lit(True).alias("has_territory"), "territory_paths")
    store_fanout = (
        get_store_countries(src)
        .groupBy(col("reseller_id").alias("store_id"))
        .agg(F.sum("paths").alias("store_paths"))
    )
    accounts = with_store_flag(src.sales_customer, src)
    accounts = skew_join(
        accounts, store_fanout, "store_id", "left", spread_nulls_by="customer_id"
    )
    accounts = accounts.withColumn("has_customer", lit(True))
    orders = skew_join(src.sales_order_header, accounts, "customer_id", "left")
    lines = skew_join(src.sales_order_detail, products, "product_id", "left")
    lines = skew_join(
        lines, orders.withColumn("has_order", lit(True)), "sales_order_id", "left"
    )
    product_match_cols = ["has_product", "has_category"]
    order_match_cols = [
        "has_order",
        "has_customer",
        "has_store",
        "store_paths",
        "territory_id",
    ]
    return sum_lines(lines, *product_match_cols, *order_match_cols).join(
        territories, "territory_id", "left"
    )


def channel_definition_check(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate the two reseller definitions: an offline order and a customer with a store.

    customer_kind is 'store', 'direct', or 'unknown' if the customer does not exist. All order
    headers are counted, with or without lines.
    """
    src = load_sources(spark, source)
    customer_kinds = with_store_flag(src.sales_customer, src).select(
        "customer_id", when(col("has_store"), "store").otherwise("direct").alias("kind")
    )
    return (
        get_all_orders(src)
        .groupBy("customer_id", "online_order_flag")
        .agg(count("*").alias("orders"), F.sum("sales").alias("sales"))
        .join(customer_kinds, "customer_id", "left")
        .groupBy(
            "online_order_flag", coalesce("kind", lit("unknown")).alias("customer_kind")
        )
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("customer_count"),
            round_to_cents(F.sum("sales")).alias("total_sales"),
        )
    )


def late_entry_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile late-arriving lines by order month to help decide when to close a month.

    months_late is the number of calendar months between the order and the line's entry.
    entered_pct is the cumulative percentage of the month's final sales entered by then.
    """
    src = load_sources(spark, source)
    entry_month = month_index("modified_date").alias("entered")
    months_late = greatest(col("entered") - month_index("order_date"), lit(0))
    month_window = Window.partitionBy("order_month")
    cumulative_sales = F.sum("sales").over(month_window.orderBy("months_late"))
    final_sales = F.sum("sales").over(month_window)
    return (
        sum_lines(src.sales_order_detail, "sales_order_id", entry_month)
        .join(src.sales_order_header, "sales_order_id")
        .groupBy(
            month_start("order_date").alias("order_month"),
            months_late.alias("months_late"),
        )
        .agg(F.sum("line_count").alias("line_count"), F.sum("sales").alias("sales"))
        .withColumns(
            {
                "total_sales": round_to_cents("sales"),
                "entered_pct": percent(cumulative_sales, final_sales),
            }
        )
        .drop("sales")
    )
