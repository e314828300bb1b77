import random

import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def small_batches(spark):
    """Use few shuffle partitions and tiny Arrow batches so that groups span batch boundaries."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)
