"""Pre-aggregate order lines to the grain of the next join.

Aggregating first shrinks the shuffle and leaves one row per key, however many lines an order,
product or customer has. The `sales` and `units` totals stay unrounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from tallymart.functions.money import round_to_cents, zero_if_null
from tallymart.model.lookups import get_store_accounts, get_stores
from tallymart.operators.joins import skew_join
from tallymart.sources import Sources


def order_year() -> Column:
    """Return the calendar year of order_date, aliased as `year`."""
    return year("order_date").alias("year")


def get_order_lines(src: Sources) -> DataFrame:
    """Inner join order lines to their headers, keeping the line's modified_date."""
    headers = src.sales_order_header.drop("modified_date")
    return skew_join(src.sales_order_detail, headers, "sales_order_id")


def sum_lines(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate order lines into `sales`, `units` and `line_count` per key."""
    return lines.groupBy(*keys).agg(
        F.sum("line_total").alias("sales"),
        F.sum("order_qty").alias("units"),
        count("*").alias("line_count"),
    )


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `sales` and `units` to a coarser grain."""
    return totals.groupBy(*keys).agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units")
    )


def compute_sales_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute a report's final totals: rounded `total_sales` and `units_sold` per key."""
    return totals.groupBy(*keys).agg(
        round_to_cents(F.sum("sales")).alias("total_sales"),
        F.sum("units").alias("units_sold"),
    )


def compute_order_totals(src: Sources) -> DataFrame:
    """Aggregate all lines by sales_order_id, whether or not the header exists."""
    return sum_lines(src.sales_order_detail, "sales_order_id")


def compute_product_totals(src: Sources) -> DataFrame:
    """Aggregate all lines by product_id, whether or not the product exists."""
    return sum_lines(src.sales_order_detail, "product_id")


def get_orders_with_lines(src: Sources) -> DataFrame:
    """Return orders that have lines, with their totals, date, customer, territory and channel."""
    headers = src.sales_order_header.select(
        "sales_order_id",
        "order_date",
        "customer_id",
        "territory_id",
        "online_order_flag",
    )
    return headers.join(compute_order_totals(src), "sales_order_id")


def get_all_orders(src: Sources) -> DataFrame:
    """Return every order header with its totals, which are zero when it has no lines."""
    orders = src.sales_order_header.join(
        compute_order_totals(src), "sales_order_id", "left"
    )
    return orders.withColumns(
        {name: zero_if_null(name) for name in ("sales", "units", "line_count")}
    )


def compute_store_totals(src: Sources) -> DataFrame:
    """Return reseller_id, reseller, sales and units for each store with lines in any channel."""
    by_customer = roll_up(get_orders_with_lines(src), "customer_id")
    by_store = roll_up(
        by_customer.join(get_store_accounts(src), "customer_id"), "reseller_id"
    )
    return get_stores(src).join(by_store, "reseller_id")


def all_sales(src: Sources) -> Column:
    """Return total sales as a scalar subquery that reuses the product totals' shuffle."""
    return compute_product_totals(src).agg(F.sum("sales")).scalar()
