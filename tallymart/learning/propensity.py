"""Logistic regression models for late-shipment risk and repurchase propensity."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    make_ym_interval,
    month,
    when,
)

from tallymart.analysis.shipping import shipped_late
from tallymart.functions.dates import days_between, timestamp_ntz_literal
from tallymart.functions.money import zero_if_null
from tallymart.model.rollups import get_all_orders
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import materialize

HALF_YEAR_MONTHS = 6
# Assumed interval between orders for a customer who has ordered only once.
ASSUMED_GAP_DAYS = 90


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit on `train_df` and add the probability that the boolean `label_col` is true to `df`.

    Training rows are weighted by `count`. String features are hashed, so null and unseen values
    need no special handling. If `train_df` does not contain both classes, every row gets the
    Laplace-smoothed base rate.
    """
    train_df = train_df.withColumn("label", col(label_col).cast("int"))
    total, positives = train_df.agg(
        zero_if_null(F.sum("count")), zero_if_null(F.sum(col("count") * col("label")))
    ).first()
    if positives in (0, total):
        return df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=2**13
        ),
        LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def late_shipment_risk(
    spark: SparkSession, source: Source, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Return the late-shipment probability and actual outcome for orders on or after `cutoff`.

    Trains on orders placed and shipped before the cutoff, using only features known at order time:
    territory, season, channel, days until due and line count. These have low cardinality, so the
    training data is aggregated to one weighted row per combination.
    """
    features = {
        "territory": col("territory_id").cast("string"),
        "season": month("order_date").cast("string"),
        "channel": col("online_order_flag").cast("string"),
        "time_allowed": log1p(greatest(days_between("order_date", "due_date"), lit(0))),
        "size": log1p("line_count"),
    }
    orders = materialize(
        get_all_orders(load_sources(spark, source))
        .withColumns(features)
        .select(
            "sales_order_id",
            "order_date",
            "ship_date",
            shipped_late().alias("was_late"),
            *features,
        )
    )
    is_past = col("order_date") < timestamp_ntz_literal(cutoff)
    shipped = orders.where(is_past & (col("ship_date") < timestamp_ntz_literal(cutoff)))
    train_df = materialize(shipped.groupBy(*features, "was_late").count())
    scored = with_predicted_probability(
        orders.where(~is_past), train_df, features, "was_late", "risk"
    )
    return scored.select(
        "sales_order_id", col("risk").alias("late_probability"), "was_late"
    )


def repurchase_propensity(
    spark: SparkSession, source: Source, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Return each existing customer's six-month repurchase probability and actual outcome.

    Features are computed for snapshots as of `cutoff` and six and twelve months earlier. The model
    is trained on the two earlier snapshots, whose labels were known by the cutoff.
    """

    def half_years_from_cutoff(offset: Column) -> Column:
        return timestamp_ntz_literal(cutoff) + make_ym_interval(
            lit(0), offset * HALF_YEAR_MONTHS
        )

    as_of = half_years_from_cutoff(col("view"))
    label_end = half_years_from_cutoff(col("view") + 1)
    is_past, age = col("is_past"), col("age")
    snapshots = (
        get_all_orders(load_sources(spark, source))
        .withColumn("view", explode(lit([0, -1, -2])))
        .where(col("order_date") < label_end)
        .withColumn("is_past", col("order_date") < as_of)
        .withColumn("age", when(is_past, days_between("order_date", as_of)))
        .groupBy("customer_id", "view")
    )
    avg_gap_days = (F.max(age) - F.min(age) + ASSUMED_GAP_DAYS) / greatest(
        count(age), lit(1)
    )
    avg_order_value = avg(when(is_past, col("sales").cast("double")))
    features = {
        "orders": log1p(count(age)),
        "orders_in_half_year": log1p(count_if(age <= 182)),
        "orders_in_year": log1p(count_if(age <= 365)),
        "recency": log1p(F.min(age)),
        "tenure": log1p(F.max(age)),
        "gaps_missed": log1p(F.min(age) / avg_gap_days),
        "order_value": log1p(greatest(avg_order_value, lit(0.0))),
        "offline_share": avg(when(is_past, (~col("online_order_flag")).cast("int"))),
    }
    customers = materialize(
        snapshots.agg(
            count(age).alias("prior_orders"),
            bool_or(~is_past).alias("did_repurchase"),
            *[feature.alias(name) for name, feature in features.items()],
        ).where(col("prior_orders") > 0)
    )
    scoring_df = customers.where(col("view") == 0)
    train_df = customers.where(col("view") < 0).withColumn("count", lit(1))
    return with_predicted_probability(
        scoring_df, train_df, features, "did_repurchase", "repurchase_probability"
    ).select("customer_id", "prior_orders", "repurchase_probability", "did_repurchase")
