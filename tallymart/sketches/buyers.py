"""Approximate distinct buyer counts that avoid shuffling customer ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from tallymart.model.lookups import get_product_subcategories
from tallymart.model.rollups import get_order_lines, order_year
from tallymart.operators.frames import merge_bucket
from tallymart.operators.joins import skew_join
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import materialize, write_table

# Log2 of the sketch sizes. The standard errors are about 1.2% (HLL) and 0.8% (theta).
HLL_LG_CONFIG_K = 13
THETA_LG_NOM_ENTRIES = 14


def approx_distinct_buyers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per product and year, plus an all-years row with a null year.

    One HyperLogLog sketch of at most 8 KB per product and year is stored as `buyer_sketches` in
    `output`. Any range of years can then be estimated from that table alone.
    """
    sketches = (
        get_order_lines(load_sources(spark, source))
        .groupBy("product_id", order_year())
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return estimate_buyers(write_table(sketches, output, "buyer_sketches"))


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers for each given `buyer_sketches` row, plus a rollup per product."""
    all_years = sketches.groupBy("product_id").agg(
        F.sum("line_count").alias("line_count"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "product_id",
        "year",
        "line_count",
        hll_sketch_estimate("sketch").alias("buyers"),
    )


def approx_buyer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the customer overlap of each subcategory pair, for cross-sell analysis.

    Buyers are aggregated into one theta sketch per subcategory before pairing, so the number of
    pairs depends only on the code list.
    """
    src = load_sources(spark, source)
    sketches = materialize(
        skew_join(get_order_lines(src), get_product_subcategories(src), "product_id")
        .withColumn("lane", merge_bucket())
        .groupBy("product_subcategory_id", "lane")
        .agg(theta_sketch_agg("customer_id", THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("product_subcategory_id")
        .agg(theta_union_agg("sketch", THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    subcategory_ids = src.product_subcategory.agg(
        collect_list("product_subcategory_id")
    ).scalar()
    pairs = (
        sketches.toDF("subcategory_a", "sketch_a")
        .withColumn("listed", subcategory_ids)
        .withColumn("subcategory_b", explode("listed"))
        .where(col("subcategory_a") < col("subcategory_b"))
        .join(sketches.toDF("subcategory_b", "sketch_b"), "subcategory_b")
    )
    union_count = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", THETA_LG_NOM_ENTRIES)
    )
    intersection_count = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "subcategory_a",
        "subcategory_b",
        least(intersection_count, union_count).alias("both_buyers"),
        union_count.alias("either_buyers"),
    )
