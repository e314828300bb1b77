"""Naive Bayes classification of products into subcategories."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    size,
    split,
    struct,
    trim,
    try_divide,
    upper,
)

from tallymart.operators.joins import skew_join
from tallymart.operators.ranking import top_per_group
from tallymart.sources import Source, load_sources

# Pseudo-count that smooths each subcategory's feature rates toward the overall rates.
SMOOTHING = 2.0
# Bin widths for the natural log of price and for the cost-to-price ratio.
PRICE_BAND = 0.25
COST_SHARE_BAND = 0.04


def subcategory_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's subcategory, to classify unlabelled products and detect wrong labels.

    Features are name tokens, color, price and cost. The model is count-based, so each product's
    own contribution is subtracted before scoring. This gives exact leave-one-out predictions,
    equivalent to training on all the other products.
    """
    src = load_sources(spark, source)
    subcategories = src.product_subcategory.select(
        "product_subcategory_id", col("product_subcategory_id").alias("known")
    )
    products = src.product.join(subcategories, "product_subcategory_id", "left")
    product_features = products.select(
        "product_id", "known", explode(_features()).alias("feature")
    )
    # The size of each feature's collected label array is bounded by the code list.
    model = (
        product_features.where(isnotnull("known"))
        .groupBy("feature", col("known").alias("label"))
        .agg(count("*").alias("with_label"))
        .groupBy("feature")
        .agg(
            F.sum("with_label").alias("with_any"),
            collect_list(struct("label", "with_label")).alias("labels"),
        )
        .withColumn("labelled", products.agg(count("known")).scalar())
    )

    held_out_count = isnotnull("known").cast("int")
    support = col("with_label") - col("known").eqNullSafe(col("label")).cast("int")
    overall_rate = (col("with_any") - held_out_count) / (
        col("labelled") - held_out_count
    )
    candidates = (
        skew_join(product_features, model, "feature")
        .where(col("with_any") > held_out_count)
        .select("*", inline("labels"))
        .groupBy("product_id", "label")
        .agg(
            F.sum(log1p(support / (SMOOTHING * overall_rate))).alias("lift"),
            F.max(support).alias("members"),
            # Split each feature evenly across its labels, so a product's shares sum to its
            # feature count.
            F.sum(1 / size("labels")).alias("feature_share"),
        )
        .withColumn(
            "features", F.sum("feature_share").over(Window.partitionBy("product_id"))
        )
        .where(col("members") > 0)
    )
    class_size = col("members")
    log_score = (
        log(class_size) + col("lift") - col("features") * log(class_size + SMOOTHING)
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    predictions = top_per_group(
        candidates, ["product_id"], [F.round(log_score, 9).desc(), "label"], 1
    )
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        col("known").alias("known_subcategory_id"),
        col("label").alias("suggested_subcategory_id"),
    )


def _features() -> Column:
    """Return an array of a product's distinct features.

    Every product has the empty-string feature, whose count per label gives the class size.
    """

    def encode_feature(name: str, value: Column) -> Column:
        return concat_ws(":", lit(f"{name}:"), value.cast("string"))

    price = col("list_price").cast("double")
    cost_ratio = try_divide(col("standard_cost").cast("double"), price)
    attribute_features = array(
        lit(""),
        encode_feature("color", lower(trim("color"))),
        encode_feature("price", floor(log(price) / PRICE_BAND)),
        encode_feature("cost", floor(cost_ratio / COST_SHARE_BAND)),
    )
    return array_union(attribute_features, split(upper("name"), r"[^\p{L}\p{M}\p{N}]+"))
