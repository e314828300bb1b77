"""Tests that sketch estimates match exact results within each job's documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations

import pytest

from tallymart.sketches.buyers import (
    approx_buyer_overlap,
    approx_distinct_buyers,
    estimate_buyers,
)
from tallymart.sketches.orders import (
    approx_frequent_products,
    approx_order_value_quantiles,
)
from tests.samples import SHOP_TABLES, header, line
from tests.support import assert_same, rows_of, run_sql, write_sources

ORDER_LINES_JOIN_SQL = (
    "sales_order_detail JOIN sales_order_header USING (sales_order_id)"
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write sources with too many buyers, orders and products in one group to sketch exactly."""
    order_ids = range(60_000)
    purchases = [(n, 100) for n in order_ids if n % 4] + [
        (n, 101) for n in order_ids if n % 3
    ]
    purchases += [(n, 1000 + n) for n in order_ids[:30_000]] + [
        (n, 102) for n in order_ids[:250]
    ]
    tables = SHOP_TABLES | {
        "sales_order_header": [header(n, "2024-01-01", customer=n) for n in order_ids],
        "sales_order_detail": [
            line(n, *pair, total=n % 9973) for n, pair in enumerate(purchases)
        ],
    }
    return write_sources(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["medium", "awkward", "crowded"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, folder, tmp_path):
    sql = f"""
        SELECT product_id, year(order_date) AS year, count(*), count(DISTINCT customer_id)
        FROM {ORDER_LINES_JOIN_SQL} GROUP BY product_id, ROLLUP (year)"""
    exact = {row[:2]: row[2:] for row in rows_of(run_sql(sql, folder))}
    result = approx_distinct_buyers(spark, folder, str(tmp_path))
    actual = rows_of(result)
    assert len(actual) == len(exact)
    for product_id, year, line_count, approx_buyers in actual:
        exact_line_count, exact_buyers = exact[product_id, year]
        assert line_count == exact_line_count
        assert approx_buyers >= 1 and abs(approx_buyers - exact_buyers) <= max(
            2, 0.05 * exact_buyers
        )
    assert_same(
        estimate_buyers(spark.read.parquet(str(tmp_path / "buyer_sketches"))), result
    )


def test_buyer_overlap(spark, folder):
    sql = f"""
        SELECT code_id, list(DISTINCT customer_id) FROM {ORDER_LINES_JOIN_SQL} JOIN product USING (product_id)
        JOIN code_list ON kind = 'product_subcategory' AND code_id = product_subcategory_id
        GROUP BY code_id"""
    buyers = {
        code_id: set(customers) for code_id, customers in rows_of(run_sql(sql, folder))
    }
    actual = sorted(rows_of(approx_buyer_overlap(spark, folder)))
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))
    for a, b, approx_overlap, approx_union in actual:
        union = len(buyers[a] | buyers[b])
        overlap = len(buyers[a] & buyers[b])
        assert 0 <= approx_overlap <= approx_union
        assert (
            max(abs(approx_union - union), abs(approx_overlap - overlap))
            <= 0.05 * union + 2
        )


def test_order_value_quantiles(spark, folder):
    sql = f"""
        SELECT territory_id, year, online_order_flag, list_sort(list(value)) FROM (
            SELECT sales_order_id, territory_id, year(order_date) AS year, online_order_flag,
                   sum(line_total) AS value
            FROM {ORDER_LINES_JOIN_SQL} GROUP BY ALL
        ) GROUP BY ALL"""
    values_by_group = {row[:3]: row[3] for row in rows_of(run_sql(sql, folder))}
    actual = rows_of(approx_order_value_quantiles(spark, folder))
    assert len(actual) == len(values_by_group)
    for row in actual:
        values, (count, *estimates) = values_by_group[row[:3]], row[3:]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    value = Decimal("9876543210987.654321")
    source_dir = write_sources(
        tmp_path, SHOP_TABLES | {"sales_order_detail": [line(1, 1, total=value)]}
    )
    actual = rows_of(approx_order_value_quantiles(spark, source_dir))
    assert actual == [(1, 2020, True, 1, value, value, value)]


def test_frequent_products(spark, folder):
    sql = """
        SELECT year(modified_date) AS year, product_id, count(*),
               sum(count(*)) OVER (PARTITION BY year)::BIGINT
        FROM sales_order_detail GROUP BY year, product_id"""
    exact = {row[:2]: row[2:] for row in rows_of(run_sql(sql, folder))}
    actual = {
        row[:2]: row[2:] for row in rows_of(approx_frequent_products(spark, folder))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    } <= set(actual)
    for key, (estimate, year_total) in actual.items():
        count, total = exact[key]
        assert year_total == total
        assert count >= 0.001 * total >= abs(estimate - count)
