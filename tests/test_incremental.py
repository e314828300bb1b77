from datetime import date

import pytest

from tallymart.incremental.fact import FactLoader, fact_sales_incremental
from tallymart.incremental.monthly import MonthlySales, monthly_sales_restatement
from tallymart.incremental.product_keys import (
    StableProductDimension,
    dim_product_stable_keys,
)
from tallymart.incremental.shipments import ShipmentFact
from tallymart.model.dimensions import build_product_versions
from tallymart.plans.catalog import load_reference_sql
from tallymart.sources import TABLES, load_sources
from tallymart.storage.loads import LoadConflict
from tests.samples import header, line, shop_with
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same,
    run_sql,
    sorted_rows,
    stop_at_marker,
    write_sources,
)


@pytest.fixture
def batch(spark):
    def make_batch(headers: list[tuple], lines: list[tuple]):
        tables = {"sales_order_header": headers, "sales_order_detail": lines}
        return [
            spark.createDataFrame(make_arrow_table(t, tables[t]), TABLES[t])
            for t in tables
        ]

    return make_batch


def test_lines_load_exactly_once_regardless_of_arrival_order(
    spark, shop, batch, tmp_path
):
    loader = FactLoader(load_sources(spark, shop), str(tmp_path / "fact"))
    first_header = header(1, "2024-01-01")
    second_header = header(2, "2024-01-02")
    loader.apply(
        1,
        *batch(
            [first_header, first_header],
            [line(1, 1), line(1, 1), line(2, 2), line(9, 9)],
        )
    )
    loader.apply(
        2, *batch([], [line(1, 1), line(2, 2), line(3, 1), line(4, 1, product=7)])
    )
    for load_number in (3, 3, 4):
        loader.apply(load_number, *batch([first_header, second_header], [line(2, 2)]))
    loaded_df = loader.fact.read().select("sales_order_line_key", "load_number")
    assert sorted_rows(loaded_df) == [(1, 1), (2, 3), (3, 2)]
    assert sorted_rows(loader.waiting.read().select("sales_order_detail_id")) == [(9,)]


def test_interrupted_load_cannot_be_skipped(spark, shop, batch, tmp_path):
    loader = FactLoader(load_sources(spark, shop), str(tmp_path / "fact"))
    with stop_at_marker("fact/_loads/1"), pytest.raises(Stopped):
        loader.apply(1, *batch([header(1, "2024-01-01")], [line(1, 1)]))
    with pytest.raises(ValueError, match="load 1 was stopped halfway"):
        loader.apply(2, *batch([], []))


@pytest.mark.parametrize(
    "stopped_at", ["waiting/_loads/2022", "incremental/_loads/2022"]
)
def test_backfill_resumes_from_first_uncommitted_year(
    spark, shop, tmp_path, stopped_at
):
    with stop_at_marker(stopped_at), pytest.raises(Stopped):
        fact_sales_incremental(spark, shop, str(tmp_path))
    committed_paths = set(tmp_path.glob("*/load=2021/*"))
    resumed_df = fact_sales_incremental(spark, shop, str(tmp_path))
    assert_same(resumed_df, run_sql(load_reference_sql(fact_sales_incremental), shop))
    assert committed_paths and set(tmp_path.glob("*/load=2021/*")) == committed_paths


def test_shipment_upsert_is_atomic_and_idempotent(spark, batch, tmp_path):
    fact = ShipmentFact(spark, str(tmp_path))
    shipped = header(1, "2024-01-05", shipped="2024-01-09")
    unshipped = header(2, "2024-06-28")
    fact.apply(1, *batch([shipped, unshipped], [line(1, 1), line(2, 2), line(2, 2)]))
    initial_rows = sorted_rows(fact.read())
    extract = batch(
        [header(2, "2024-06-28", shipped="2024-07-02"), header(3, "2024-07-03")],
        [line(2, 2), line(3, 3), line(3, 3), line(4, 404)],
    )
    with stop_at_marker("2.done"), pytest.raises(Stopped):
        fact.apply(2, *extract)
    assert sorted_rows(fact.read()) == initial_rows
    for load_number in (2, 2, 3):
        fact.apply(load_number, *extract)
        assert sorted_rows(fact.read()) == [
            (1, 20240105, 20240109, 10, "unchanged"),
            (2, 20240628, 20240702, 10, "updated"),
            (3, 20240703, None, 10, "inserted"),
        ]
    assert not list(tmp_path.glob("load=3/key_range=*"))


def test_order_month_change_does_not_duplicate_line(spark, batch, tmp_path):
    fact = ShipmentFact(spark, str(tmp_path))
    for load_number, order_date in enumerate(["2024-01-31", "2024-02-01"]):
        fact.apply(load_number, *batch([header(1, order_date)], [line(1, 1)]))
    assert sorted_rows(fact.read()) == [(1, 20240201, None, 10, "updated")]


@pytest.mark.parametrize(
    "job", [dim_product_stable_keys, monthly_sales_restatement, fact_sales_incremental]
)
def test_rerun_is_idempotent_and_rejects_new_source_rows(spark, tmp_path, job):
    source_dir = write_sources(tmp_path / "source", shop_with())
    output_dir = str(tmp_path / "output")
    assert sorted_rows(job(spark, source_dir, output_dir)) == sorted_rows(
        job(spark, source_dir, output_dir)
    )
    version = (100, "2020-01-01", None, 40)
    updated_tables = shop_with(
        product_cost_history=[version], sales_order_detail=[line(10, 1)]
    )
    with pytest.raises(LoadConflict):
        job(spark, write_sources(tmp_path / "source", updated_tables), output_dir)


def test_orphan_lines_stay_pending_without_rewrite_until_header_arrives(
    spark, shop, batch, tmp_path
):
    loader = FactLoader(load_sources(spark, shop), str(tmp_path))
    large_id = 1 << 25
    loader.apply(1, *batch([], [line(1, 1), line(2, 7)]))
    pending_files = loader.waiting.read().inputFiles()
    loader.apply(
        2, *batch([header(large_id, "2024-01-01")], [line(large_id, large_id)])
    )
    assert loader.waiting.read().inputFiles() == pending_files
    loader.apply(3, *batch([header(1, "2024-01-01")], []))
    loader.apply(4, *batch([header(7, "2024-01-01")], []))
    loaded_df = loader.fact.read().select("sales_order_line_key", "load_number")
    assert (
        sorted_rows(loaded_df) == [(1, 3), (2, 4), (large_id, 2)]
        and loader.waiting.read().isEmpty()
    )


def test_late_arriving_lines_restate_only_affected_months_once(spark, batch, tmp_path):
    sales = MonthlySales(spark, str(tmp_path))
    headers = [
        header(1, "2024-01-31"),
        header(2, "2024-02-01"),
        header(3, "2024-03-01"),
    ]
    sales.apply(1, *batch(headers, [line(1, 1), line(2, 2)]))
    for _ in range(2):
        sales.apply(2, *batch(headers, [line(3, 2), line(3, 2), line(4, 3)]))
    assert sorted_rows(sales.restatement(2)) == [
        (date(2024, 1, 1), 1, 10, 10, 0),
        (date(2024, 2, 1), 1, 10, 30, 2),
        (date(2024, 3, 1), 1, None, 10, 1),
    ]
    assert not list(tmp_path.glob("load=2/order_month=2024-01-01"))


def test_surrogate_keys_are_stable_when_earlier_product_version_is_added(
    spark, shop, tmp_path
):
    dimension = StableProductDimension(spark, str(tmp_path / "dimension"))
    dimension.apply(1, build_product_versions(load_sources(spark, shop)))
    initial_rows = sorted_rows(dimension.table.read())
    tables = shop_with(product_cost_history=[(100, "2020-01-01", None, 40)])
    updated_src = load_sources(spark, write_sources(tmp_path / "later", tables))
    for load_number in (2, 3):
        dimension.apply(load_number, build_product_versions(updated_src))
    *existing_rows, new_row = sorted_rows(dimension.table.read())
    assert existing_rows == initial_rows
    assert (new_row[0], new_row[1], new_row[-1]) == (215, 100, 2)
