"""Read corpus tables, derive row keys and join results back to documents."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    sha2,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm import arrays
from tallymart.operators.joins import skew_join
from tallymart.storage import files

# 96 bits: the probability of any collision among 100 billion values is below 1e-7.
KEY_DIGITS = 24
SMALL_FILE_BYTES = 64 << 20
ROWS_PER_BATCH = 64


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet`. A single small file is repartitioned to avoid running as one task."""
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    fs, hadoop_path = files.resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() < SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def digest(value: Column) -> Column:
    """Return a truncated SHA-256 hex digest for use as a fixed-length key."""
    return substring(sha2(value, 256), 1, KEY_DIGITS)


def row_key() -> Column:
    """Build a key shared only by documents with the same text and id."""
    return concat(digest(or_empty()), or_empty(col("doc_id").cast("string"))).alias(
        "row_key"
    )


def text_key() -> Column:
    """Extract the text digest prefix of `row_key`, which all exact duplicates share."""
    return substring("row_key", 1, KEY_DIGITS).alias("text_key")


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join documents to `results`, which must have at most one row per `row_key`.

    Row keys include the document id, which keeps duplicate texts from skewing the join.
    """
    result_cols = [name for name in results.columns if name != "row_key"]
    passthrough_cols = [
        col("_row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    keyed_docs = docs.select(struct("*").alias("_row"), row_key())
    return skew_join(keyed_docs, results, "row_key", "left").select(
        *passthrough_cols, *result_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating the struct once per row.

    Wrapping the struct in the `inline` generator prevents Spark from duplicating its expression in
    every downstream projection and filter.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    passthrough_cols = [
        col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(struct("*").alias("_row"), inline(array(struct_col))).select(
        *passthrough_cols, *field_names
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], output_schema: str
) -> DataFrame:
    """Stream each partition's rows through the generator `func`. Requires a `text` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in arrays.slice_batches(batches, "text")
            for row in batch.to_pylist()
        )
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_partition, output_schema)
