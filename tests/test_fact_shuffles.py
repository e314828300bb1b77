"""Tests for shuffle behavior when loading the sales fact table."""

import re

from tallymart.incremental.fact import FactLoader
from tallymart.model.facts import sales_rows
from tallymart.operators import frames
from tallymart.sources import load_sources
from tests.samples import SHOP_TABLES, line, shop_with
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same,
    capture_plans,
    settings,
    write_sources,
)


def count_line_shuffles(
    spark, source_dir: str, fact_path: str, keep_repeats: bool
) -> int:
    src = load_sources(spark, source_dir)
    loader = FactLoader(src, fact_path, keep_repeats)
    with settings(spark, NO_BROADCAST_CONFIG):
        plans = capture_plans(
            lambda: loader.apply(1, src.sales_order_header, src.sales_order_detail)
        )
    # A cached plan appears in both its initial and final form, so deduplicate identical shuffles.
    shuffle_pattern = r"\) Exchange\nInput .*unit_price.*\nArguments: (.*), \[plan_id"
    return len(set(re.findall(shuffle_pattern, plans[f"{fact_path}/load=1"])))


def test_streamed_lines_are_shuffled_once(spark, shop, tmp_path):
    assert count_line_shuffles(spark, shop, str(tmp_path), keep_repeats=True) == 1


def test_load_with_sparse_ids_and_duplicate_keys_matches_batch_fact(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    tables = shop_with(
        sales_order_detail=[
            line(line_id, 1) for line_id in (None, None, -5, 1 << 18, 1 << 40)
        ],
        product=SHOP_TABLES["product"][:1],
        sales_customer=SHOP_TABLES["sales_customer"][:1],
    )
    src = load_sources(spark, write_sources(tmp_path / "source", tables))
    loader = FactLoader(src, str(tmp_path / "fact"), keep_repeats=True)
    loader.apply(1, src.sales_order_header, src.sales_order_detail)
    assert_same(loader.fact.read().drop("load_number"), sales_rows(spark, src))


def test_deduplication_adds_no_line_shuffle(spark, shop, tmp_path):
    assert count_line_shuffles(spark, shop, str(tmp_path), keep_repeats=False) == 1
