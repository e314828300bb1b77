from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallymart.plans.publish import publish_results
from tallymart.sources import SchemaError
from tests.samples import SHOP_TABLES, line, shop_with
from tests.support import (
    Stopped,
    make_arrow_table,
    capture_plans,
    sorted_rows,
    stop_at_marker,
    write_sources,
)

SELECTED_RESULTS = ["best_sales_year", "fact_sales"]


def list_data_files(table_dir: Path) -> set[str]:
    return {path.name for path in table_dir.glob("*.parquet")}


def test_rerun_overwrites_every_table(spark, shop, empty, tmp_path):
    first_summary = sorted_rows(
        publish_results(spark, shop, str(tmp_path), SELECTED_RESULTS)
    )
    first_files = list_data_files(tmp_path / "fact_sales")
    assert (
        sorted_rows(publish_results(spark, shop, str(tmp_path), SELECTED_RESULTS))
        == first_summary
    )
    assert not first_files & list_data_files(tmp_path / "fact_sales")
    empty_summary = publish_results(spark, empty, str(tmp_path), SELECTED_RESULTS)
    assert sorted_rows(empty_summary) == [
        ("best_sales_year", 0, None),
        ("fact_sales", 0, None),
    ]


def test_restart_rebuilds_only_incomplete_tables(spark, shop, tmp_path):
    with stop_at_marker("fact_sales/"), pytest.raises(Stopped):
        publish_results(spark, shop, str(tmp_path), SELECTED_RESULTS)
    committed_files = list_data_files(tmp_path / "best_sales_year")
    # Simulate an interrupted write with a truncated Parquet file.
    (tmp_path / "fact_sales" / "part-torn.parquet").write_bytes(b"PAR1")

    summary = sorted_rows(publish_results(spark, shop, str(tmp_path), SELECTED_RESULTS))
    assert [(name, count) for name, count, _ in summary] == [
        (SELECTED_RESULTS[0], 1),
        (SELECTED_RESULTS[1], 8),
    ]
    assert list_data_files(tmp_path / "best_sales_year") == committed_files


def test_restart_rebuilds_all_tables_when_sources_change(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    with stop_at_marker("fact_sales/"), pytest.raises(Stopped):
        publish_results(
            spark, write_sources(source_dir, SHOP_TABLES), output_dir, SELECTED_RESULTS
        )
    write_sources(source_dir, shop_with(sales_order_detail=[line(10, 1, total="900")]))
    summary = sorted_rows(
        publish_results(spark, source_dir, output_dir, SELECTED_RESULTS)
    )
    assert summary[0] == ("best_sales_year", 1, 1000)


def test_invalid_source_schema_or_result_name_writes_nothing(spark, tmp_path):
    source_dir = write_sources(tmp_path / "source", SHOP_TABLES)
    output_dir = tmp_path / "output"
    with pytest.raises(ValueError, match="best_weekday"):
        publish_results(spark, source_dir, str(output_dir), ["best_weekday"])
    pq.write_table(
        make_arrow_table("address", []).drop_columns("city"),
        f"{source_dir}/address.parquet",
    )
    with pytest.raises(SchemaError, match=r"address\.city"):
        publish_results(spark, source_dir, str(output_dir))
    assert not output_dir.exists()


def test_order_level_reports_share_cached_header_join(spark, shop, tmp_path):
    names = ["best_sales_year", "sales_by_channel"]
    plans = capture_plans(
        lambda: publish_results(spark, shop, str(tmp_path), names, concurrency=1)
    )
    for name in names:
        downstream_plan, cache_scan, _ = plans[f"{tmp_path}/{name}"].partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Join" not in downstream_plan


def test_published_tables_use_zstd_compression(spark, shop, tmp_path):
    publish_results(spark, shop, str(tmp_path), ["fact_sales"])
    footers = [pq.read_metadata(file) for file in tmp_path.glob("fact_sales/*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }
