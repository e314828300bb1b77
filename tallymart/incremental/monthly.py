"""Monthly sales per territory, restated when late-arriving lines affect closed months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymart.functions.dates import timestamp_ntz_literal, month_start
from tallymart.functions.money import zero_if_null
from tallymart.model.rollups import sum_lines
from tallymart.operators.joins import null_safe_join
from tallymart.sources import ORDER_TABLES, Source, load_sources
from tallymart.storage.loads import PartitionOverwriteTable
from tallymart.storage.tables import new_scratch_folder

KEYS = ["order_month", "territory_id"]
SCHEMA = "order_month date, territory_id bigint, total_sales decimal(38,6), line_count bigint"


class MonthlySales:
    """Unrounded sales per order month and territory, stored at `path` and partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionOverwriteTable(spark, path, SCHEMA, "order_month")

    def apply(
        self, load_number: int, headers: DataFrame, lines: DataFrame, origin: str = ""
    ) -> None:
        """Add new lines to their order month's totals, rewriting only the affected partitions."""
        batch_totals = (
            sum_lines(lines, "sales_order_id")
            .join(headers, "sales_order_id")
            .groupBy(month_start("order_date").alias("order_month"), "territory_id")
            .agg(
                F.sum("sales").alias("total_sales"),
                F.sum("line_count").alias("line_count"),
            )
        )
        self.table.add(load_number, batch_totals, ["total_sales", "line_count"], origin)

    def restatement(self, load_number: int) -> DataFrame:
        """Return each row's sales before and after a load, and the number of lines added."""
        prior_totals = self.table.read(before=load_number).toDF(
            *KEYS, "sales_before", "lines_before"
        )
        return null_safe_join(
            self.table.read(before=load_number + 1), prior_totals, KEYS, "left"
        ).select(
            *KEYS,
            "sales_before",
            "total_sales",
            (col("line_count") - zero_if_null("lines_before")).alias("added_lines"),
        )


def monthly_sales_restatement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Load monthly sales as of `cutoff`, merge later lines and return totals before and after.

    Rerunning with changed source orders or a different cutoff raises LoadConflict.
    """
    src = load_sources(spark, source)
    sales = MonthlySales(spark, f"{output or new_scratch_folder(spark)}/monthly_sales")
    before_cutoff = col("modified_date") < timestamp_ntz_literal(cutoff)
    origin = f"{src.version(*ORDER_TABLES)} {cutoff}"
    sales.apply(
        1, src.sales_order_header, src.sales_order_detail.where(before_cutoff), origin
    )
    sales.apply(
        2, src.sales_order_header, src.sales_order_detail.where(~before_cutoff), origin
    )
    return sales.restatement(2)
