"""Test the dimensional model and reports against hand-calculated results for the sample shop."""

from decimal import Decimal

import pytest

from tallymart.plans.catalog import GROUPS, JOBS
from tests.samples import SHOP_TABLES, line, shop_with
from tests.support import rows_of, write_sources

EXPECTED_OUTPUTS = {
    "dim_sales_territory": """
        1,Northwest,US,North America
        2,Southwest,US,North America
        3,Canada,CA,North America
        4,France,FR,Europe""",
    "dim_customer": """
        AW00000001,Ana M Lopez,Seattle,Washington,United States,98101
        AW00000002,Bo Chen,Seattle,Washington,United States,98101
        AW00000002,Bo Chen,Toronto,Ontario,Canada,M5H 2N2
        AW23456789,Ana M Lopez,Seattle,Washington,United States,98101""",
    "dim_product": """
        210,BK-1,Road Bike,50,Red,90,R-100,Road,Bikes
        211,BK-1,Road Bike,55,Red,100,R-100,Road,Bikes
        212,HL-1,Helmet,12,,20,,Helmets,Accessories
        213,SM-1,Sticker,1,,0,,Samples,Promo
        214,BK-2,Road Bike,70,Red,150,R-100,Road,Bikes""",
    "dim_reseller": """
        20,20,Reseller,Cycle Hub,Ottawa,Ontario,Canada,K1A 0B1
        20,20,Reseller,Cycle Hub,Tacoma,Washington,United States,98402
        21,21,Reseller,Gear Shop,Tacoma,Washington,United States,98402""",
    "fact_sales": """
        1,1,1,100,20200615,20200627,20200622,1,1,100,100,0,60,60,100
        2,2,2,100,20210101,20210113,20210108,2,2,90,162,0.1,60,120,162
        3,2,2,101,20210101,20210113,20210108,2,5,20,100,0,12,60,100
        4,3,3,100,20211231,20220112,20220107,3,1,90,90,0,60,60,90
        5,3,3,102,20211231,20220112,20220107,3,6,0,0,0,1,6,0
        6,1,1,100,20211231,20220112,20220107,1,1,90,90,0,60,60,90
        7,1,1,99,20211231,20220112,20220107,1,1,2.005,2.005,0,3,3,2.005
        9,1,1,101,20220401,20220413,,1,5,20,100,0,12,60,100""",
    "fact_sales_conformed": """
        1,210,AW00000001,,1,20200615,1,100
        2,210,AW00000002,20,2,20210101,2,162
        3,212,AW00000002,20,2,20210101,5,100
        4,210,,21,3,20211231,1,90
        5,213,,21,3,20211231,6,0
        6,210,AW00000001,,1,20211231,1,90
        7,,AW00000001,,1,20211231,1,2.005
        9,212,AW00000001,,1,20220401,5,100""",
    "best_month_per_year": """
        2022,March,100
        2021,January,262
        2020,June,100""",
    "best_sales_year": "2021,444.01",
    "top_countries": """
        United States,554.01,15
        Canada,90,7""",
    "bottom_regions": """
        Canada,Canada,90,7
        Southwest,United States,262,7
        Northwest,United States,292.01,8""",
    "restock_subcategory": "Helmets,Accessories,10,200",
    "least_sold_products": """
        99,Bolt,1,2.01
        102,Sticker,6,0
        100,Road Bike,6,542
        101,Helmet,10,200""",
    "payment_method_usage": """
        Alpha,4
        Sin tarjeta / Otro método,2
        Beta,1""",
    "top_resellers": """
        20,Cycle Hub,262,7
        22,Pop Up,100,1
        21,Gear Shop,90,7""",
    "reseller_sales_by_country": """
        United States,352,14
        Canada,262,7""",
    "reseller_sales_allocated": """
        20,Canada,131
        20,United States,131
        21,United States,90
        22,,100""",
    "sales_by_channel": """
        Reseller (B2B / Distribuidores),452,15
        Internet (B2C / Venta Directa),292.01,8""",
    "category_margin": """
        Bikes,542,217,40.04
        Accessories,200,80,40
        Promo,0,-6,""",
    "top_category": "Bikes,542,6",
    "catalog_margin": """
        Bikes,Road,125,65,60,48
        Accessories,Helmets,20,12,8,40
        Promo,Samples,0,1,-1,""",
    "top_profit_products": """
        Road Bike,BK-1,6,542,325,217,40.04
        Helmet,HL-1,10,200,120,80,40
        Bolt,PT-1,1,2.01,3,-1,-49.63
        Sticker,SM-1,6,0,6,-6,""",
    "sales_by_color": """
        Red,6,542,72.85
        Sin Color / N/A,16,200,26.88
        Black,1,2.01,0.27""",
}


def run_job_as_csv_lines(spark, name: str, source_dir: str, **options) -> list[str]:
    """Run a job and return its rows as CSV lines, keeping report order and sorting otherwise."""

    def format_value(value) -> str:
        if isinstance(value, Decimal):
            return f"{value.normalize():f}"
        return "" if value is None else str(value)

    lines = [
        ",".join(map(format_value, row))
        for row in rows_of(JOBS[name](spark, source_dir, **options))
    ]
    return lines if JOBS[name] in GROUPS["reports"] else sorted(lines)


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_job_matches_expected_output_for_sample_shop(spark, shop, name):
    expected = [text.strip() for text in EXPECTED_OUTPUTS[name].strip().splitlines()]
    assert run_job_as_csv_lines(spark, name, shop) == expected


def test_top_n_limit_is_configurable(spark, shop):
    assert run_job_as_csv_lines(spark, "best_sales_year", shop, n=5) == [
        "2021,444.01",
        "2022,200",
        "2020,100",
    ]


def test_overlapping_cost_versions_double_count_line(spark, tmp_path):
    overlapping_version = (100, "2022-03-01", "2022-03-31", 1)
    source_dir = write_sources(
        tmp_path, shop_with(product_cost_history=[overlapping_version])
    )
    actual = run_job_as_csv_lines(spark, "top_profit_products", source_dir, n=1)
    assert actual == ["Road Bike,BK-1,7,642,326,316,49.22"]


def test_null_online_flag_produces_separate_internet_row(spark, tmp_path):
    null_flag_header = (
        8,
        "2022-06-01",
        "2022-06-01",
        None,
        1,
        1,
        None,
        None,
        "2022-06-01",
    )
    tables = shop_with(
        sales_order_header=[null_flag_header], sales_order_detail=[line(10, 8)]
    )
    assert run_job_as_csv_lines(
        spark, "sales_by_channel", write_sources(tmp_path, tables)
    )[1:] == [
        "Internet (B2C / Venta Directa),292.01,8",
        "Internet (B2C / Venta Directa),10,1",
    ]


def test_color_share_denominator_includes_lines_with_unmatched_product(spark, tmp_path):
    tables = shop_with(sales_order_detail=[line(10, 1, product=7, total="255.995")])
    assert (
        run_job_as_csv_lines(spark, "sales_by_color", write_sources(tmp_path, tables))[
            0
        ]
        == "Red,6,542,54.2"
    )


def test_color_shares_are_null_when_total_sales_are_zero(spark, tmp_path):
    offsetting_lines = [line(1, 1, 100, "5"), line(2, 1, 99, "-5")]
    source_dir = write_sources(
        tmp_path, SHOP_TABLES | {"sales_order_detail": offsetting_lines}
    )
    assert run_job_as_csv_lines(spark, "sales_by_color", source_dir) == [
        "Red,1,5,",
        "Black,1,-5,",
    ]


def test_categories_are_grouped_by_name(spark, tmp_path):
    tables = shop_with(
        code_list=[
            (24, "product_category", "Bikes"),
            (34, "product_subcategory", "Gravel", 24),
        ],
        product=[(104, "BK-3", "Gravel Bike", None, 1, 2, None, 34)],
        sales_order_detail=[line(10, 1, product=104)],
    )
    assert run_job_as_csv_lines(
        spark, "top_category", write_sources(tmp_path, tables)
    ) == ["Bikes,552,7"]


def test_price_with_null_start_date_matches_product_without_cost_history(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path, shop_with(product_list_price_history=[(101, None, 17)])
    )
    assert "212,HL-1,Helmet,12,,17,,Helmets,Accessories" in run_job_as_csv_lines(
        spark, "dim_product", source_dir
    )


def test_months_rank_by_unrounded_sales_and_years_by_rounded_sales(spark, tmp_path):
    near_tie_lines = [
        line(1, 1, total="20.001"),
        line(2, 5, total="10.001"),
        line(3, 6, total="10.002"),
    ]
    source_dir = write_sources(
        tmp_path, SHOP_TABLES | {"sales_order_detail": near_tie_lines}
    )
    assert run_job_as_csv_lines(spark, "best_month_per_year", source_dir) == [
        "2022,April,10",
        "2020,June,20",
    ]
    assert run_job_as_csv_lines(spark, "best_sales_year", source_dir) == ["2020,20"]


def test_model_job_overwrites_existing_table(spark, shop, awkward, tmp_path):
    JOBS["fact_sales"](spark, awkward, str(tmp_path))
    JOBS["fact_sales"](spark, shop, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "fact_sales")).count() == 8
