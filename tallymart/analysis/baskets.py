"""Market basket analysis. A basket is the set of distinct items in an order, ignoring quantity."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    size,
    sort_array,
)

from tallymart.model.lookups import get_product_subcategories
from tallymart.operators.graph import pagerank
from tallymart.operators.joins import skew_join
from tallymart.operators.pairs import co_occurrences
from tallymart.sources import Source, Sources, load_sources
from tallymart.storage.tables import materialize


def _basket_items(src: Sources) -> DataFrame:
    return src.sales_order_detail.select("sales_order_id", "product_id").toDF(
        "basket", "item"
    )


def product_pairs(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, for cross-selling.

    Lift is the ratio of observed co-occurrences to those expected under independence. Order lines
    are scanned once, and products in fewer than `min_orders` orders are pruned before pairing.
    """
    basket_items = materialize(_basket_items(load_sources(spark, source)).distinct())
    order_counts = materialize(
        basket_items.groupBy("item").count().where(col("count") >= min_orders)
    )
    frequent_items = skew_join(basket_items, order_counts, "item", "left_semi")
    pairs = co_occurrences(frequent_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = skew_join(pairs, order_counts.toDF("product_a", "a_orders"), "product_a")
    pairs = skew_join(pairs, order_counts.toDF("product_b", "b_orders"), "product_b")
    basket_count = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("a_orders").cast("double") * col("b_orders")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "a_orders",
        "b_orders",
        (col("pair_orders") * basket_count / lift_denominator).alias("lift"),
    )


def product_centrality(
    spark: SparkSession,
    source: Source,
    min_orders: int = 2,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score product centrality with weighted PageRank on the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_orders` orders. The edge weight is
    that order count.
    """
    edges = co_occurrences(_basket_items(load_sources(spark, source)), min_orders)
    scores = pagerank(edges.toDF("node", "target", "weight"), iterations, damping)
    return scores.withColumnRenamed("node", "product_id")


def frequent_bundles(
    spark: SparkSession, source: Source, one_in: int = 1000, min_orders: int = 5
) -> DataFrame:
    """Mine frequent itemsets of two or more subcategories from online orders.

    An itemset needs a support of at least 1 / `one_in` and must appear in at least `min_orders`
    baskets. Baskets contain only known subcategories, so their size is bounded by the lookup table
    regardless of the number of lines in an order.
    """
    src = load_sources(spark, source)
    online_orders = src.sales_order_header.where("online_order_flag").select(
        "sales_order_id"
    )
    baskets = materialize(
        skew_join(src.sales_order_detail, get_product_subcategories(src), "product_id")
        .groupBy("sales_order_id")
        .agg(collect_set("product_subcategory_id").alias("items"))
        .join(online_orders, "sales_order_id")
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_orders, (basket_count + one_in - 1) // one_in, 1)
    # Subtract 0.5 so floating-point error cannot raise the minimum support count.
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=(min_count - 0.5) / max(basket_count, min_count)
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where((size("items") >= 2) & (col("freq") >= min_count))
        .select(
            array_join(sort_array("items").cast("array<string>"), ",").alias("bundle"),
            size("items").alias("bundle_size"),
            col("freq").alias("order_count"),
        )
    )
