"""Detect inconsistent spellings of the same label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, lower, struct, trim

from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join
from tallymart.sources import Source, load_sources

# Maps each free-text column that reports group by to its source table.
LABEL_COLUMN_TABLES = {
    "color": "product",
    "card_type": "credit_card",
    "city": "address",
}


def label_variant_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List colors, card types and cities whose case or padding variants split report groups.

    Each variant is returned with its row count and its group's preferred spelling: the most
    frequent one, with ties broken by code point order.
    """
    src = load_sources(spark, source)
    labels = union_all(
        src[table].select(lit(field).alias("field"), col(field).alias("spelling"))
        for field, table in LABEL_COLUMN_TABLES.items()
    )
    spelling_counts = (
        labels.where(isnotnull("spelling"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", lower(trim("spelling")))
    )
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"]
    variant_groups = (
        spelling_counts.groupBy("field", "folded")
        .agg(most_frequent.alias("preferred"), count("*").alias("variants"))
        .where(col("variants") > 1)
    )
    return skew_join(spelling_counts, variant_groups, ["field", "folded"]).select(
        "field", "spelling", "row_count", "preferred"
    )
