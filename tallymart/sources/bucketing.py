"""Bucketed copies of the source tables, optimized for repeated reporting."""

from pyspark.sql import SparkSession

from tallymart.sources.loader import CatalogSources, Source, load_sources
from tallymart.sources.schemas import TABLES

BUCKET_COLUMN = "sales_order_id"


def bucket_sources(
    spark: SparkSession, source: Source, database: str, folder: str, buckets: int
) -> CatalogSources:
    """Copy the sources into a new catalog database, with headers and lines bucketed by order id.

    The largest shuffle runs once, up front. Reports on the returned sources can then aggregate
    lines per order and join them to headers without a shuffle. Each bucket is read by one task,
    so avoid bucketing sources in which a single order is too large for a bucket.
    """
    src = load_sources(spark, source)
    src.check()
    spark.sql("CREATE DATABASE IDENTIFIER(:name)", {"name": database})
    for name in TABLES:
        df = src.table(name)
        if BUCKET_COLUMN in df.columns:
            writer = (
                df.repartition(buckets, BUCKET_COLUMN)
                .write.bucketBy(buckets, BUCKET_COLUMN)
                .sortBy(BUCKET_COLUMN)
            )
        else:
            writer = df.write
        writer.saveAsTable(
            f"{database}.{name}", format="parquet", path=f"{folder}/{name}"
        )
    return CatalogSources(spark, database)
