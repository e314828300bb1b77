"""Spark session setup and performance tuning. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be in place when the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark records average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A publishing run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sort and hash table zeroes a full memory page (64 MB by default), even for a few rows.
    # This page size still lets one task address 32 GB.
    "spark.buffer.pageSize": "4m",
    # With a class loader per session, every stream would recompile all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that the cluster configuration or spark-submit can override.
DEFAULT_CONFIG = {
    # Adaptive query execution (AQE) splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE detects skew by compressed size, so partitions with many identical rows look small.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # File sizes underestimate in-memory size, so the static threshold is below the runtime one.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Let AQE coalesce small partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Unless a partition count is configured, shuffles start with this many and AQE coalesces the small
# ones. Skewed keys are only detectable with a high partition count.
INITIAL_PARTITIONS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("tallymart").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    for key, value in (
        DEFAULT_CONFIG if num_partitions else DEFAULT_CONFIG | INITIAL_PARTITIONS_CONFIG
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
