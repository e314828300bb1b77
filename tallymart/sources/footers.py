"""Schema validation for every file in a Parquet table, not just the first."""

from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallymart.sources.schemas import validate_schema

# The driver can read this many footers faster than a Spark job can start its Python workers.
MAX_DRIVER_FOOTERS = 32


def validate_file_schemas(spark: SparkSession, path: str, table: str) -> None:
    """Raise SchemaError if any file under `path` has a missing column or an incompatible type.

    Spark would read a missing column as nulls. Every footer is read, on executors unless there are
    only a few, and one file per distinct schema is then validated with Spark.
    """
    df = spark.read.parquet(path)
    validate_schema(table, df.schema)
    sample_uris = _select_one_file_per_schema(spark, df.inputFiles())
    if len(sample_uris) > 1:
        for uri in sample_uris:
            validate_schema(
                table, spark.read.option("basePath", path).parquet(unquote(uri)).schema
            )


def _select_one_file_per_schema(spark: SparkSession, uris: list[str]) -> list[str]:
    """Return one URI per distinct schema, plus every URI that Arrow cannot read."""

    def read_schema_key(uri: str) -> str:
        try:
            return str(pq.read_schema(uri).remove_metadata())
        except (OSError, pa.ArrowException):
            return uri

    def read_schema_keys(uri_batch: pa.Array) -> pa.Array:
        return pa.array(map(read_schema_key, uri_batch.to_pylist()), pa.string())

    if len(uris) <= 1:
        return uris
    if len(uris) <= MAX_DRIVER_FOOTERS:
        return list({read_schema_key(uri): uri for uri in uris}.values())
    uris_df = spark.createDataFrame(pa.table({"uri": uris}))
    samples_df = uris_df.groupBy(arrow_udf(read_schema_keys, "string")("uri")).agg(
        F.min("uri")
    )
    return [uri for _, uri in samples_df.collect()]
