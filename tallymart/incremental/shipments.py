"""Fact table of order lines and their ship dates, maintained by upserting new extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tallymart.functions.dates import date_key
from tallymart.operators.joins import skew_join
from tallymart.storage.loads import PartitionOverwriteTable
from tallymart.storage.ranges import KeyRanges
from tallymart.storage.tables import materialize

KEY = "sales_order_line_key"
VALUE_COLUMNS = ["order_date_key", "ship_date_key", "sales_amount"]
SCHEMA = """
    sales_order_line_key bigint, order_date_key int, ship_date_key int, sales_amount decimal(19,6),
    merge_action string
"""


class ShipmentFact:
    """One row per order line, stored at `path` and range-partitioned by the immutable line id.

    `merge_action` is 'inserted' or 'updated' for rows added or changed by a merge, and
    'unchanged' for rows not modified since the initial load. Rows are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionOverwriteTable(spark, path, SCHEMA, range_key=KEY)

    def apply(
        self, load_number: int, headers: DataFrame, lines: DataFrame, origin: str = ""
    ) -> None:
        """Upsert the distinct order lines that have a matching header in the same extract.

        Only partitions with new or changed rows are rewritten, so merging the same extract again
        is idempotent, even under a new load number.
        """
        if self.table.has(load_number, origin):
            return
        lines = lines.select(
            "sales_order_detail_id", "sales_order_id", "line_total"
        ).distinct()
        extract = skew_join(lines, headers, "sales_order_id").select(
            col("sales_order_detail_id").alias(KEY),
            date_key("order_date").alias("order_date_key"),
            date_key("ship_date").alias("ship_date_key"),
            col("line_total").alias("sales_amount"),
        )
        if self.table.latest() is not None:
            self.table.upsert(
                load_number, self._changes(materialize(extract)), KEY, origin
            )
        else:
            self.table.write(
                load_number,
                extract.withColumn("merge_action", lit("unchanged")),
                origin,
            )

    def read(self) -> DataFrame:
        """Return the current state of the fact table."""
        return self.table.read()

    def _changes(self, extract: DataFrame) -> DataFrame:
        existing_rows = self.table.read_ranges(KeyRanges(extract, KEY))
        existing_rows = existing_rows.select(KEY, struct(VALUE_COLUMNS).alias("old"))
        has_changed = col("old") != struct(VALUE_COLUMNS)
        merge_action = when(isnull("old"), "inserted").when(has_changed, "updated")
        joined = extract.join(existing_rows, KEY, "left").withColumn(
            "merge_action", merge_action
        )
        return joined.where(isnotnull("merge_action")).drop("old")
