"""Tests that partition counts scale with input size for stages whose memory grows with row count."""

import re

import pytest

from tallymart.operators import frames
from tallymart.plans.catalog import JOBS, load_reference_sql
from tests.samples import SHOP_TABLES, header, line
from tests.support import (
    assert_same,
    max_fixed_partitions,
    capture_plans,
    run_sql,
    settings,
    write_sources,
)


@pytest.fixture
def orders(tmp_path, monkeypatch):
    """Set 10 rows per task; return a source factory where each pair of orders shares four products."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)

    def write_orders(num_orders: int) -> str:
        tables = {
            "sales_order_header": [header(n, "2024-01-01") for n in range(num_orders)],
            "sales_order_detail": [
                line(n, n // 4, product=100 + n // 8 * 4 + n % 4)
                for n in range(4 * num_orders)
            ],
        }
        return write_sources(tmp_path / str(num_orders), SHOP_TABLES | tables)

    return write_orders


@pytest.mark.parametrize("count", [30, 60])
def test_sales_cube_aggregates_orders_in_bounded_partitions(spark, orders, count):
    job = JOBS["sales_cube"]
    source_dir = orders(count)
    assert (
        max_fixed_partitions(lambda: job(spark, source_dir), "sales_order_id")
        >= 4 * count / 10
    )


def test_sales_cube_counts_each_order_once_across_files(spark, shop, tmp_path):
    job = JOBS["sales_cube"]
    for table in ("sales_order_header", "sales_territory", "product", "code_list"):
        spark.read.parquet(f"{shop}/{table}.parquet").write.parquet(
            f"{tmp_path}/split/{table}"
        )
    lines_df = spark.read.parquet(f"{shop}/sales_order_detail.parquet")
    lines_df.union(lines_df).repartition(6).write.parquet(
        f"{tmp_path}/split/sales_order_detail"
    )
    tables_with_duplicates = SHOP_TABLES | {
        "sales_order_detail": SHOP_TABLES["sales_order_detail"] * 2
    }
    expected = run_sql(
        load_reference_sql(job),
        write_sources(tmp_path / "whole", tables_with_duplicates),
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "6"}):
        assert_same(job(spark, f"{tmp_path}/split"), expected)


def test_reconciliation_does_not_group_by_order(spark, shop):
    plan_text = capture_plans(lambda: JOBS["report_reconciliation"](spark, shop))[
        "result"
    ]
    grouping_keys = re.findall(r"^Keys.*", plan_text, re.MULTILINE)
    assert grouping_keys and not any("sales_order_id" in keys for keys in grouping_keys)


@pytest.mark.parametrize("key", ["basket", "item_a", "node"])
def test_product_centrality_processes_pairs_in_bounded_partitions(spark, orders, key):
    job = JOBS["product_centrality"]
    source_dir = orders(30)
    assert (
        max_fixed_partitions(lambda: job(spark, source_dir, iterations=1), key)
        >= 6 * 30 / 10
    )


@pytest.mark.parametrize("count", [30, 60])
def test_leading_products_are_aggregated_in_bounded_partitions(spark, orders, count):
    job = JOBS["leading_product_per_order"]
    source_dir = orders(count)
    assert (
        max_fixed_partitions(lambda: job(spark, source_dir), "sales_order_id")
        >= 4 * count / 10
    )
