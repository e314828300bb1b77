"""Data profiling report for a source location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallymart.operators.frames import create_label_frame, union_all
from tallymart.sources.loader import Source, Sources, load_sources
from tallymart.sources.schemas import (
    SOURCE_NAMES,
    SUBTYPE_SOURCES,
    SUPERTYPE_TABLES,
    TABLES,
)


def source_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the seventeen sources' schemas and count rows, distinct rows and distinct ids.

    The id is the first column of the physical table. Empty sources report zero counts.
    """
    src = load_sources(spark, source)
    counts = (
        union_all(_count_row_occurrences(src, table) for table in TABLES)
        .groupBy("source")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct("id").alias("distinct_ids"),
        )
    )
    return (
        create_label_frame(spark, "source", SOURCE_NAMES)
        .join(counts, "source", "left")
        .fillna(0)
    )


def _count_row_occurrences(src: Sources, table: str) -> DataFrame:
    """Return the source name, id and occurrence count for each distinct row of a physical table."""
    df, source_col = src.table(table), lit(table)
    if table in SUPERTYPE_TABLES:
        kinds = [
            name for name, subtype in SUBTYPE_SOURCES.items() if subtype.table == table
        ]
        df = df.where(col("kind").isin(kinds))
        source_col = col("kind")
    columns = TABLES[table].names
    counts = df.groupBy(columns).agg(count("*").alias("copies"))
    return counts.select(
        source_col.alias("source"), col(columns[0]).alias("id"), "copies"
    )
