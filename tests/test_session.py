from tallymart import build_session
from tests.support import settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_defaults_do_not_override_explicit_config(spark):
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == "2m"
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "7m"}):
        assert build_session().conf.get(BROADCAST_THRESHOLD_KEY) == "7m"


def test_initial_partition_default_applies_only_when_shuffle_partitions_unset(spark):
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert spark.conf.get(initial_partitions_key, None) is None
    with settings(
        spark, {"spark.sql.shuffle.partitions": "1", initial_partitions_key: "1"}
    ):
        spark.conf.unset("spark.sql.shuffle.partitions")
        spark.conf.unset(initial_partitions_key)
        assert build_session().conf.get(initial_partitions_key) == "1000"
