"""Tests for audit and analysis behavior not covered by comparing results with reference SQL."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tallymart.analysis.baskets import frequent_bundles, product_centrality
from tallymart.quality.quarantine import order_line_quarantine
from tallymart.sources import load_sources
from tests.samples import SHOP_TABLES, header, line
from tests.support import assert_same, rows_of, run_sql, sorted_rows, write_sources


def test_union_of_accepted_and_quarantined_lines_equals_input(
    spark, shop, awkward, tmp_path
):
    order_line_quarantine(spark, shop, str(tmp_path))
    order_line_quarantine(spark, awkward, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted_lines"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_lines"))
    combined_df = accepted_df.unionByName(quarantined_df.drop("reason"))
    assert_same(combined_df, load_sources(spark, awkward).sales_order_detail)
    assert 0 < accepted_df.count() == accepted_df.distinct().count()


def test_line_total_is_validated_at_full_precision(spark, tmp_path):
    within_tolerance = (1, 1, 100, 1, "0.0001", "0.9999", "0.01", "2024-01-01")
    outside_tolerance = (2, 1, 100, 1, "0.0001", "0.9999", "-0.01", "2024-01-01")
    source_dir = write_sources(
        tmp_path,
        SHOP_TABLES | {"sales_order_detail": [within_tolerance, outside_tolerance]},
    )
    assert rows_of(order_line_quarantine(spark, source_dir)) == [(2, "bad_total", 1)]


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_centrality_matches_brute_force_pagerank(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    sql = "SELECT list(DISTINCT product_id) FROM sales_order_detail GROUP BY sales_order_id"
    baskets = rows_of(run_sql(sql, source_dir))
    pair_counts = Counter(
        pair for (items,) in baskets for pair in permutations(items, 2)
    )
    graph = defaultdict(dict)
    for (a, b), order_count in pair_counts.items():
        if order_count >= 2:
            graph[a][b] = order_count
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contributions = {a: scores[a] / sum(graph[a].values()) for a in graph}
        scores = {
            a: 0.15 / len(graph)
            + 0.85 * sum(contributions[b] * weight for b, weight in graph[a].items())
            for a in graph
        }
    assert sorted_rows(product_centrality(spark, source_dir)) == [
        (a, len(graph[a]), pytest.approx(scores[a], rel=1e-12)) for a in sorted(graph)
    ]


@pytest.mark.parametrize(
    ("orders", "expected"), [(7000, [("31,32", 2, 7)]), (7001, [])]
)
def test_frequent_bundles_applies_exact_min_support_threshold(
    spark, tmp_path, orders, expected
):
    lines = [line(n, n, 100) for n in range(orders)] + [
        line(-n, n, 101) for n in range(1, 8)
    ]
    headers = [header(n, "2024-01-01") for n in range(orders)]
    tables = SHOP_TABLES | {"sales_order_header": headers, "sales_order_detail": lines}
    assert rows_of(frequent_bundles(spark, write_sources(tmp_path, tables))) == expected
