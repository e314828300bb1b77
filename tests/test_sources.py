from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymart.reports.periods import best_month_per_year
from tallymart.sources import (
    SOURCE_NAMES,
    TABLES,
    CatalogSources,
    SchemaError,
    load_sources,
)
from tallymart.sources.footers import MAX_DRIVER_FOOTERS
from tallymart.sources.scan import source_scan
from tests.samples import SHOP_TABLES
from tests.support import (
    make_arrow_table,
    assert_same,
    rows_of,
    sorted_rows,
    write_sources,
)


def test_all_sources_are_accessible_by_name(spark, shop):
    sources = load_sources(spark, shop)
    assert len(set(SOURCE_NAMES)) == 17
    assert all(
        sources[name].columns == getattr(sources, name).columns for name in SOURCE_NAMES
    )
    assert sorted_rows(sources.store) == [
        (20, "Cycle Hub"),
        (21, "Gear Shop"),
        (22, "Pop Up"),
    ]
    with pytest.raises(KeyError):
        sources["warehouse"]


def test_missing_table_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="table sales_order_header is missing"):
        source_scan(spark, tmp_path)


def test_column_dropped_after_validation_raises_schema_error(spark, tmp_path):
    load_sources(spark, write_sources(tmp_path, SHOP_TABLES)).table("product")
    without_color = make_arrow_table("product", SHOP_TABLES["product"]).drop_columns(
        "color"
    )
    pq.write_table(without_color, tmp_path / "product.parquet")
    with pytest.raises(SchemaError, match=r"product\.color is missing"):
        source_scan(spark, tmp_path)


@pytest.mark.parametrize("stored", [pa.string(), pa.float64(), pa.decimal128(30, 8)])
def test_lossy_cast_raises_schema_error(spark, tmp_path, stored):
    products = make_arrow_table("product", SHOP_TABLES["product"])
    cast_products = products.set_column(
        5, "list_price", products["list_price"].cast(stored)
    )
    pq.write_table(cast_products, tmp_path / "product.parquet")
    with pytest.raises(SchemaError, match=r"product\.list_price is .* decimal\(19,4\)"):
        load_sources(spark, tmp_path).table("product")


def test_read_upcasts_narrower_types_and_drops_extra_columns(spark, tmp_path):
    source_data = {
        "note": ["ignored"],
        "list_price": pa.array([Decimal("1.25")], pa.decimal128(6, 2)),
        "start_date": [date(2024, 2, 29)],
        "Product_ID": pa.array([7], pa.int32()),
    }
    pq.write_to_dataset(pa.table(source_data), tmp_path / "product_list_price_history")
    prices_df = load_sources(spark, tmp_path).product_list_price_history
    assert prices_df.schema == TABLES["product_list_price_history"]
    assert rows_of(prices_df) == [(7, datetime(2024, 2, 29), Decimal("1.25"))]


def test_reads_table_partitioned_by_schema_column(spark, tmp_path):
    entities = make_arrow_table("business_entity", SHOP_TABLES["business_entity"])
    pq.write_to_dataset(entities, tmp_path / "business_entity", partition_cols=["kind"])
    assert_same(load_sources(spark, tmp_path).table("business_entity"), entities)


def test_jobs_run_on_a_catalog_database(spark, shop):
    spark.sql("CREATE DATABASE shop")
    for name in ("sales_order_header", "sales_order_detail"):
        load_sources(spark, shop)[name].write.saveAsTable(f"shop.{name}", format="orc")
    sources = CatalogSources(spark, "shop")
    assert_same(best_month_per_year(spark, sources), best_month_per_year(spark, shop))
    with pytest.raises(SchemaError, match="sales_customer is missing from shop"):
        sources.check()


@pytest.mark.parametrize("faulty", [0, 3])
@pytest.mark.parametrize("scheme", ["", "viewfs://mounted"])
@pytest.mark.parametrize("parts", [5, MAX_DRIVER_FOOTERS + 1])
def test_column_missing_from_any_part_file_raises_schema_error(
    spark, tmp_path, faulty, scheme, parts
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.linkFallback", "file:///"
    )
    table_dir = tmp_path / "a b" / "product"
    products = make_arrow_table("product", SHOP_TABLES["product"])
    table_dir.mkdir(parents=True)
    for part in range(parts):
        part_table = products.drop_columns("color") if part == faulty else products
        pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    with pytest.raises(SchemaError, match=r"product\.color is missing"):
        load_sources(spark, f"{scheme}{table_dir.parent}").table("product")


def test_timezone_aware_catalog_timestamps_are_read_in_utc(spark):
    spark.sql("CREATE DATABASE zoned")
    price_sql = "SELECT 1L product_id, TIMESTAMP '2021-01-01 00:00:00Z' start_date, 2.5 list_price"
    spark.sql(price_sql).write.saveAsTable("zoned.product_list_price_history")
    sources = CatalogSources(spark, "zoned")
    assert rows_of(sources.product_list_price_history) == [
        (1, datetime(2021, 1, 1), 2.5)
    ]
    initial_version = sources.version("product_list_price_history")
    spark.sql(price_sql).write.insertInto("zoned.product_list_price_history")
    assert sources.version("product_list_price_history") != initial_version
