"""Tests for physical plan properties that determine whether the jobs scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallymart.analysis.assortment import top_products_per_territory
from tallymart.model.facts import sales_rows
from tallymart.model.rollups import compute_order_totals
from tallymart.operators.joins import skew_join
from tallymart.plans.catalog import JOBS, load_reference_sql
from tallymart.reports.markets import top_resellers
from tallymart.reports.periods import best_sales_year
from tallymart.sources import load_sources
from tallymart.sources.bucketing import bucket_sources
from tallymart.storage.tables import cached
from tests.samples import make_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same,
    run_sql,
    settings,
    write_sources,
)

SLOW_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows count as skewed.
SMALL_CLUSTER_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(spark, shop, plan):
    """Return a function that captures the plans of a job's result and intermediate writes."""

    def explain(job_name: str) -> str:
        plans = []
        original_write = DataFrameWriter.parquet

        def capture_and_write(writer, path, **options):
            plans.append(plan(writer._df))
            original_write(writer, path, **options)

        with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
            plans.append(plan(JOBS[job_name](spark, shop)))
        return "".join(plans)

    return explain


@pytest.mark.parametrize("name", JOBS)
def test_jobs_avoid_keyless_joins_and_python_udfs(all_plans, name):
    assert not re.search(SLOW_OPERATORS, all_plans(name))


@pytest.mark.parametrize("name", ["product_pairs", "sales_by_color"])
def test_order_lines_are_scanned_once(all_plans, name):
    assert len(re.findall(r"Location: .*sales_order_detail", all_plans(name))) == 1


def test_cost_join_shuffles_order_lines_once(spark, all_plans):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan_text = all_plans("order_line_costs")
    assert (
        len(
            re.findall(
                r"line_total.*\nArguments: hashpartitioning\(product_id", plan_text
            )
        )
        == 1
    )


def test_report_prunes_unused_columns(spark, shop, plan):
    assert set(re.findall(r"ReadSchema: (.*)", plan(best_sales_year(spark, shop)))) == {
        "struct<sales_order_id:bigint,order_date:timestamp_ntz>",
        "struct<sales_order_id:bigint,line_total:decimal(19,6)>",
    }


def test_top_n_pushes_down_filter_and_avoids_global_sort(spark, shop, plan):
    plan_text = plan(top_resellers(spark, shop))
    assert "EqualTo(kind,store)" in plan_text
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_top_n_per_group_applies_limit_before_shuffle(spark, shop, plan):
    assert re.search(
        r"row_number\(\), 5, Partial", plan(top_products_per_territory(spark, shop))
    )


def test_no_broadcast_above_auto_broadcast_threshold(spark, shop, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan(sales_rows(spark, shop))


def test_reports_reuse_cached_order_totals(spark, shop, plan):
    sources = load_sources(spark, shop)
    with cached(compute_order_totals(sources)):
        assert "InMemoryTableScan" in plan(top_resellers(spark, sources))


def test_bucketed_sources_join_orders_without_a_shuffle(spark, shop, plan, tmp_path):
    bucketed = bucket_sources(spark, shop, "bucketed", str(tmp_path), buckets=4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning(sales_order_id" in plan(best_sales_year(spark, shop))
        assert "hashpartitioning(sales_order_id" not in plan(
            best_sales_year(spark, bucketed)
        )
        assert_same(top_resellers(spark, bucketed), top_resellers(spark, shop))


def test_skew_join_splits_hot_key_unlike_plain_join(spark):
    df = spark.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()

    def max_partition_rows(joined_df) -> int:
        stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max(F.hash("*"))
        )
        return max(row[1] for row in stats_df.collect())

    with settings(spark, SMALL_CLUSTER_CONFIG):
        assert max_partition_rows(df.join(counts_df, "key")) > 30_000
        assert max_partition_rows(skew_join(df, counts_df, "key")) < 6_000


@pytest.mark.parametrize(
    "name", ["category_margin", "order_line_costs", "price_realization"]
)
def test_results_match_reference_when_skewed_partition_is_split(
    spark, plan, tmp_path, name
):
    source_dir = write_sources(tmp_path, make_edge_case_tables(orders=4000))
    with settings(spark, SMALL_CLUSTER_CONFIG):
        result = JOBS[name](spark, source_dir)
        assert_same(result, run_sql(load_reference_sql(JOBS[name]), source_dir))
        assert "skew=true" in plan(result)
