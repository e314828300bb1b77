"""The cost of goods sold, at the cost in force on each order date.

A cost version applies from its start through its end. Full timestamps are compared, so an order
at 10:00 misses a version that ended that midnight. A line counts once for every version that
applies, sales and units included, and once at the product's current cost when none does.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallymart.conventions import OPEN_END
from tallymart.functions.dates import timestamp_ntz_literal
from tallymart.functions.money import round_to_cents, zero_if_null, percent
from tallymart.model.rollups import get_order_lines
from tallymart.operators.joins import skew_join
from tallymart.operators.temporal import join_effective_versions, with_preceding_max
from tallymart.sources import Sources
from tallymart.storage.tables import materialize

PERIOD_COLUMNS = ("period_start", "period_end")
BEFORE_ALL = "-99999-01-01"
AFTER_ALL = "99999-01-01"
# The smallest step between two timestamps.
ONE_MICROSECOND = timedelta(microseconds=1)


def version_end() -> Column:
    """A cost version's end_date, with a far-off date for a version that is still open."""
    return coalesce("end_date", timestamp_ntz_literal(OPEN_END))


def get_current_costs(src: Sources) -> DataFrame:
    """product_id, standard_cost."""
    return src.product.select("product_id", "standard_cost")


def with_current_cost(lines: DataFrame, src: Sources) -> DataFrame:
    """Add the product's standard_cost to each line, dropping lines without a product."""
    return skew_join(lines, get_current_costs(src), "product_id")


def get_cost_versions(src: Sources) -> DataFrame:
    """product_id, version_start, version_end and version_cost of the versions that can apply."""
    return src.product_cost_history.where(col("start_date") <= version_end()).select(
        "product_id",
        col("start_date").alias("version_start"),
        version_end().alias("version_end"),
        col("standard_cost").alias("version_cost"),
    )


def with_cost_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Repeat each line for every cost version in force on its order_date; nulls without one."""
    return join_effective_versions(
        lines, versions, "product_id", "order_date", "version_start", "version_end"
    )


def get_costed_lines(src: Sources) -> DataFrame:
    """Lines with a header and a product, with `version_start`, `unit_cost`, `sales` and `cost`."""
    lines = join_effective_versions(
        get_order_lines(src),
        _build_cost_periods(src),
        "product_id",
        "order_date",
        *PERIOD_COLUMNS
    )
    return lines.where(isnotnull("period_start")).withColumns(
        {"sales": col("line_total"), "cost": col("unit_cost") * col("order_qty")}
    )


def _build_cost_periods(src: Sources) -> DataFrame:
    """Each catalog product's versions, and the gaps around them at its current cost.

    Together they cover all time, so one join finds a line's cost and whether its product exists.
    """
    closing = src.product.select(
        "product_id", timestamp_ntz_literal(AFTER_ALL).alias("version_start")
    )
    starts = get_cost_versions(src).unionByName(closing, allowMissingColumns=True)
    covered = {"until": col("version_end")}
    starts = with_preceding_max(starts, "product_id", "version_start", covered)
    gap = struct(
        coalesce(
            col("until") + ONE_MICROSECOND, timestamp_ntz_literal(BEFORE_ALL)
        ).alias("period_start"),
        (col("version_start") - ONE_MICROSECOND).alias("period_end"),
        lit(None).alias("version_start"),
        col("standard_cost").alias("unit_cost"),
    )
    version = struct(
        col("version_start").alias("period_start"),
        col("version_end").alias("period_end"),
        "version_start",
        coalesce("version_cost", "standard_cost").alias("unit_cost"),
    )
    periods = with_current_cost(starts, src).select(
        "product_id", inline(array(gap, version))
    )
    return materialize(periods.where(col("period_start") <= col("period_end")))


def compute_product_profit(src: Sources) -> DataFrame:
    """Unrounded `units`, `sales` and `cost` per product, over all lines that have a header."""
    return compute_profit_from_lines(get_order_lines(src), src)


def compute_profit_from_lines(lines: DataFrame, src: Sources) -> DataFrame:
    """Unrounded `units`, `sales` and `cost` per catalog product, for lines with an order_date.

    Units that no version covers are summed apart and priced afterwards, so the catalog is joined
    to one row per product instead of to every line.
    """
    totals = (
        with_cost_versions(lines, get_cost_versions(src))
        .groupBy("product_id")
        .agg(
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("sales"),
            F.sum(col("version_cost") * col("order_qty")).alias("covered_cost"),
            F.sum(when(isnull("version_cost"), col("order_qty"))).alias(
                "uncovered_units"
            ),
        )
    )
    cost = zero_if_null("covered_cost") + zero_if_null("uncovered_units") * col(
        "standard_cost"
    )
    return totals.join(get_current_costs(src), "product_id").select(
        "product_id", "units", "sales", cost.alias("cost")
    )


def profit_measures() -> list[Column]:
    """Aggregates over `sales` and `cost`: total_sales, total_cost, net_profit and margin_pct."""
    sales, cost = F.sum("sales"), F.sum("cost")
    return [
        round_to_cents(sales).alias("total_sales"),
        round_to_cents(cost).alias("total_cost"),
        round_to_cents(sales - cost).alias("net_profit"),
        percent(sales - cost, sales).alias("margin_pct"),
    ]
