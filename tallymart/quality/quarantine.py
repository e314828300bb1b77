"""Validation of order lines before they are loaded."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tallymart.operators.frames import repeat_rows
from tallymart.operators.joins import skew_join
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import cached, new_scratch_folder, write_table

TOTAL_TOLERANCE = Decimal("0.01")


def order_line_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate order lines and quarantine invalid or duplicate rows with a reason.

    Each input row is written in full to `accepted_lines` or `quarantined_lines` in `output`; both
    tables are overwritten. One copy of each line is validated, and any exact duplicates are
    quarantined as 'repeat'. Returns the number of quarantined rows per line and reason.
    """
    src = load_sources(spark, source)
    output = output or new_scratch_folder(spark)
    columns = src.sales_order_detail.columns
    orders = src.sales_order_header.select(
        "sales_order_id", lit(True).alias("has_order")
    )
    products = src.product.select("product_id", lit(True).alias("has_product"))

    lines = src.sales_order_detail.groupBy(columns).agg(count("*").alias("copies"))
    lines = skew_join(lines, orders, "sales_order_id", "left")
    lines = skew_join(lines, products, "product_id", "left")
    checked_lines = lines.select(
        *columns, _first_failed_rule().alias("reason"), "copies"
    )
    with cached(checked_lines):
        write_table(
            checked_lines.where(isnull("reason")).select(columns),
            output,
            "accepted_lines",
        )
        invalid_lines = checked_lines.where(isnotnull("reason")).select(
            *columns, "reason"
        )
        duplicates = repeat_rows(checked_lines, col("copies") - 1).select(
            *columns, lit("repeat").alias("reason")
        )
        quarantined_lines = write_table(
            invalid_lines.unionByName(duplicates), output, "quarantined_lines"
        )
    return quarantined_lines.groupBy("sales_order_detail_id", "reason").agg(
        count("*").alias("row_count")
    )


def _first_failed_rule() -> Column:
    """Return the first validation rule that a line fails, or null if the line is valid."""
    # The discount is validated as 0 to 1 first; the narrow type keeps all eight decimals exact.
    discount_multiplier = (1 - col("unit_price_discount")).try_cast("decimal(5,4)")
    expected_total = col("order_qty") * col("unit_price") * discount_multiplier
    return (
        when(isnull("has_order"), "no_order")
        .when(isnull("has_product"), "no_product")
        .when(col("order_qty") <= 0, "bad_quantity")
        .when(col("unit_price") < 0, "bad_price")
        .when(~col("unit_price_discount").between(0, 1), "bad_discount")
        .when(F.abs(col("line_total") - expected_total) > TOTAL_TOLERANCE, "bad_total")
    )
