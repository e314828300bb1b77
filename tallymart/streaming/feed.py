"""Read a landing folder as a stream, and write a stream to a table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tallymart.sources import TABLES, Sources
from tallymart.sources.footers import validate_file_schemas
from tallymart.storage import files
from tallymart.storage.loads import AppendTable
from tallymart.storage.ranges import KeyRanges

# Per-type sentinels that never occur in real data. Spark fills them in when a file lacks a column.
NULL_SENTINELS = {
    "bigint": "-9223372036854775807",
    "int": "-2147483647",
    "decimal(19,4)": "-999999999999999.9999",
    "decimal(19,6)": "-9999999999999.999999",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'",
}


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the declared schema of `table`.

    Existing files are validated against the schema. A later file that is missing an id, amount or
    date column fails the stream. Each batch reads at most `max_files` files and defers the rest.
    """

    def with_sentinel_default(field: StructField) -> StructField:
        sentinel = NULL_SENTINELS.get(field.dataType.simpleString())
        metadata = {"EXISTS_DEFAULT": sentinel} if sentinel else {}
        return StructField(field.name, field.dataType, metadata=metadata)

    def require_column(field: StructField) -> Column:
        value = col(field.name)
        sentinel = expr(field.metadata.get("EXISTS_DEFAULT", "NULL"))
        error = raise_error(f"{table}.{field.name} is missing from a file in {folder}")
        return when(value == sentinel, error).otherwise(value).alias(field.name)

    if files.list_names(spark, folder, "*.parquet"):
        validate_file_schemas(spark, folder, table)
    schema = StructType([with_sentinel_default(field) for field in TABLES[table]])
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    # By default, Spark skips files whose timestamp is over a week older than the newest file's.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(folder)
        .select(*map(require_column, schema))
    )


def lookup_order_dates(lines: DataFrame, src: Sources) -> DataFrame:
    """Return sales_order_id and order_date for static headers in the order id ranges of `lines`."""
    in_range = KeyRanges(lines, "sales_order_id").cover("sales_order_id")
    return src.sales_order_header.where(in_range).select("sales_order_id", "order_date")


@dataclass(frozen=True)
class StreamHandle:
    """Handle to a streaming query. `read()` returns its table as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start_query(
    df: DataFrame,
    table: AppendTable,
    batch_fn: Callable[[int, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Call `batch_fn(batch_id, batch_df)` for each batch of `df` not yet committed to `table`.

    If `every` is a trigger interval, such as "1 minute", the query runs until stopped. Otherwise it
    processes the available data and terminates. The batch id is used as the load number, so a batch
    that Spark replays after a restart is not applied twice. The checkpoint and any other state are
    stored inside the table's folder, so they are always reset together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            batch_fn(batch_id, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
