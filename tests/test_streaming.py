"""Tests that streams match batch results after failures between and within micro-batches."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymart.conventions import NO_CARD
from tallymart.model.costing import get_costed_lines, profit_measures
from tallymart.model.facts import sales_rows
from tallymart.reports.periods import best_month_per_year
from tallymart.sources import SchemaError, load_sources
from tallymart.streaming import entities, landing, totals
from tallymart.streaming.feed import read_stream
from tests.samples import make_edge_case_tables, header, line
from tests.support import (
    make_arrow_table,
    assert_same,
    rows_of,
    sorted_rows,
    stop_at_marker,
)

HEADERS = "sales_order_header"
LINES = "sales_order_detail"
SOURCE_ROWS = make_edge_case_tables()


class StreamHarness:
    """Manage per-table landing directories and the output directory for one streaming query."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self._folder = folder
        self.output = str(folder / "output")

    def land(self, table_name: str, rows: list[tuple]) -> None:
        folder = self._folder / table_name
        folder.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), folder / "_arriving")
        (folder / "_arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")

    def stream(self, table_name: str):
        return read_stream(
            self._spark, str(self._folder / table_name), table_name, max_files=1
        )

    def run_with_stops(self, start_stream):
        """Stream the edge-case tables in three batches; fail before one commit and after another."""
        for batch_index in range(3):
            self.land(HEADERS, SOURCE_ROWS[HEADERS][batch_index::3])
            self.land(LINES, SOURCE_ROWS[LINES][batch_index::3])
        for load_id, after_commit in ((1, False), (2, True)):
            with stop_at_marker(f"output/_loads/{load_id}", after_commit):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_stream().result()
        return start_stream().result()


@pytest.fixture
def site(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_line_dedup_writes_each_line_exactly_once(site):
    result = site.run_with_stops(
        lambda: landing.stream_line_dedup(site.stream(LINES), site.output)
    )
    expected = {(*row, row[-1].date().replace(day=1)) for row in SOURCE_ROWS[LINES]}
    assert sorted_rows(result) == sorted(expected)


def test_streaming_fact_sales_matches_batch(spark, site, awkward):
    def start_stream():
        headers_df = site.stream(HEADERS)
        lines_df = site.stream(LINES)
        return landing.stream_fact_sales(headers_df, lines_df, awkward, site.output)

    assert_same(site.run_with_stops(start_stream), sales_rows(spark, awkward))


def test_streaming_best_month_matches_batch(spark, site, awkward):
    result = site.run_with_stops(
        lambda: totals.stream_best_month(site.stream(LINES), awkward, site.output)
    )
    assert_same(result, best_month_per_year(spark, awkward))


def test_streaming_product_profit_matches_batch(spark, site, awkward):
    result = site.run_with_stops(
        lambda: entities.stream_product_profit(site.stream(LINES), awkward, site.output)
    )
    lines_by_product = get_costed_lines(load_sources(spark, awkward)).groupBy(
        "product_id"
    )
    expected = lines_by_product.agg(
        F.sum("order_qty").alias("units_sold"), *profit_measures()
    )
    assert_same(result, expected.drop("margin_pct"))


def test_restock_demand_counts_each_line_in_four_sliding_windows(site, awkward):
    result = site.run_with_stops(
        lambda: totals.stream_restock_demand(site.stream(LINES), awkward, site.output)
    )
    subcategory_ids = {
        row[0] for row in SOURCE_ROWS["code_list"] if row[1] == "product_subcategory"
    }
    subcategory_by_product = {
        row[0]: row[-1] for row in SOURCE_ROWS["product"] if row[-1] in subcategory_ids
    }
    windows = defaultdict(list)
    for _, _, product_id, quantity, *_, modified_date in SOURCE_ROWS[LINES]:
        for weeks in range(4 if product_id in subcategory_by_product else 0):
            window_start = modified_date.date() - timedelta(
                days=modified_date.weekday(), weeks=weeks
            )
            windows[subcategory_by_product[product_id], window_start].append(quantity)
    assert sorted_rows(result) == sorted(
        (*key, len(q), sum(q)) for key, q in windows.items()
    )


def test_payment_usage_counts_orders_by_date_and_card_type(site, awkward):
    result = site.run_with_stops(
        lambda: totals.stream_payment_usage(site.stream(HEADERS), awkward, site.output)
    )
    card_types = dict(SOURCE_ROWS["credit_card"])
    counts = Counter(
        (row[1].date(), card_types.get(row[7])) for row in SOURCE_ROWS[HEADERS]
    )
    expected = [
        (d, card_type, NO_CARD if card_type is None else card_type, n)
        for (d, card_type), n in counts.items()
    ]
    assert sorted_rows(result) == sorted_rows(expected)


def test_order_runs_match_sequential_sessionization(site):
    result = site.run_with_stops(
        lambda: entities.stream_customer_order_runs(site.stream(HEADERS), site.output)
    )
    runs = []
    for customer_id, order_date in sorted(
        (row[4], row[1]) for row in SOURCE_ROWS[HEADERS]
    ):
        if (
            runs
            and runs[-1][0] == customer_id
            and order_date - runs[-1][2] <= timedelta(days=30)
        ):
            runs[-1] = (customer_id, runs[-1][1], order_date, runs[-1][3] + 1)
        else:
            runs.append((customer_id, order_date, order_date, 1))
    assert sorted_rows(result) == runs


def test_late_order_merges_two_runs_in_active_stream(site):
    first_ts = datetime(2023, 10, 20)
    middle_ts = first_ts + timedelta(days=30)
    last_ts = first_ts + timedelta(days=60)
    next_run_ts = last_ts + timedelta(days=30, microseconds=1)
    site.land(
        HEADERS, [header(1, first_ts), header(3, last_ts), header(4, next_run_ts)]
    )
    stream = entities.stream_customer_order_runs(
        site.stream(HEADERS), site.output, "0 seconds"
    )
    try:
        stream.query.processAllAvailable()
        assert stream.read().count() == 3
        site.land(HEADERS, [header(2, middle_ts)])
        stream.query.processAllAvailable()
        assert sorted_rows(stream.read()) == [
            (1, first_ts, last_ts, 3),
            (1, next_run_ts, next_run_ts, 1),
        ]
    finally:
        stream.query.stop()


def test_late_line_updates_best_month(site, shop):
    def run_best_month_stream():
        return rows_of(
            totals.stream_best_month(site.stream(LINES), shop, site.output).result()
        )

    site.land(LINES, [line(1, 2, total="10"), line(2, 3, total="9")])
    assert run_best_month_stream() == [(2021, "January", 10)]
    site.land(LINES, [line(3, 3, total="2")])
    assert run_best_month_stream() == [(2021, "December", 11)]


def test_read_stream_rejects_files_from_another_table(spark, shop):
    with pytest.raises(SchemaError, match="sales_order_detail.order_qty is missing"):
        read_stream(spark, shop, LINES)


def test_stream_fails_when_new_file_is_missing_a_column(site, tmp_path):
    site.land(LINES, [line(1, 1)])
    lines_df = site.stream(LINES)
    without_line_total = make_arrow_table(LINES, [line(2, 1)]).drop_columns(
        "line_total"
    )
    pq.write_table(without_line_total, tmp_path / LINES / "late.parquet")
    with pytest.raises(
        StreamingQueryException, match="sales_order_detail.line_total is missing"
    ):
        landing.stream_line_dedup(lines_df, site.output).result()


@pytest.mark.parametrize("job", [totals.stream_best_month, landing.stream_fact_sales])
def test_stream_stores_all_state_under_output_dir(site, shop, tmp_path, job):
    site.land(HEADERS, [header(2, "2021-01-01")])
    site.land(LINES, [line(1, 2), line(2, 99)])
    input_tables = [HEADERS, LINES] if job is landing.stream_fact_sales else [LINES]
    assert job(*map(site.stream, input_tables), shop, site.output).result().count() == 1
    assert {path.name for path in tmp_path.iterdir()} == {HEADERS, LINES, "output"}
