"""Customer segmentation with k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from tallymart.analysis.customers import customer_activity
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import materialize

MEASURES = ["recency_days", "order_count", "total_sales"]


def customer_segments(
    spark: SparkSession, source: Source, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM).

    Each measure is log-transformed and standardized. Segment 1 has the highest spend.
    """
    customers = materialize(customer_activity(load_sources(spark, source)))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(1))
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in MEASURES
    ]
    features_df = customers.withColumn("logs", array_to_vector(array(*log_cols)))
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than segments.
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(features_df)

    spends = [
        center[MEASURES.index("total_sales")]
        for center in model.stages[-1].clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spends)), key=lambda cluster: -spends[cluster])
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
