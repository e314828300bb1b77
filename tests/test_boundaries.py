"""Boundary tests for the audit and analysis jobs, using hand-calculated expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymart.plans.catalog import JOBS
from tests.samples import SHOP_TABLES, header, line
from tests.support import sorted_rows, write_sources

at = datetime.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the sample shop with optional table overrides."""

    def run_job(job: str, headers=None, lines=None, **tables) -> list[tuple]:
        order_tables = {"sales_order_header": headers, "sales_order_detail": lines}
        overrides = {
            name: rows for name, rows in order_tables.items() if rows is not None
        }
        return sorted_rows(
            JOBS[job](spark, write_sources(tmp_path, SHOP_TABLES | overrides | tables))
        )

    return run_job


def make_order(
    order_id: int,
    order_date: str,
    due_date: str,
    ship_date: str | None,
    territory: int = 1,
) -> tuple:
    return (
        order_id,
        order_date,
        due_date,
        ship_date,
        1,
        territory,
        True,
        1,
        order_date,
    )


def test_abc_class_thresholds_include_80_and_95_percent(run):
    sales = {100: "80", 101: "15", 102: "2.5", 103: "2.5", 99: "0"}
    lines = [line(product, 1, product, total) for product, total in sales.items()]
    assert run("product_abc_classes", lines=lines) == [
        (100, 1, 80, 80, "A"),
        (101, 2, 15, 95, "B"),
        (102, 3, 2.5, 97.5, "C"),
        (103, 4, 2.5, 100, "C"),
    ]


def test_spike_requires_28_days_of_history_and_sales_above_3x_baseline(run):
    candidates = {
        1: ("01-29", "3.01"),
        2: ("01-29", "3"),
        3: ("01-28", "99"),
        4: ("01-30", "99"),
    }
    sales = [
        (territory, *sale)
        for territory in candidates
        for sale in (("01-01", "28"), candidates[territory])
    ]
    headers = [
        make_order(n, *[f"2024-{sale[1]}"] * 3, sale[0]) for n, sale in enumerate(sales)
    ]
    lines = [line(n, n, total=sale[2]) for n, sale in enumerate(sales)]
    assert run("daily_sales_spikes", headers, lines) == [
        (1, date(2024, 1, 29), Decimal("3.01"), 1)
    ]


def test_shipment_at_end_of_due_date_is_on_time(run):
    ship_dates = ["2024-01-02", "2024-01-03 23:59", "2024-01-04", "2024-01-11", None]
    headers = [
        make_order(n, "2024-01-01 12:00", "2024-01-03", day)
        for n, day in enumerate(ship_dates)
    ]
    assert run("shipping_punctuality", headers) == [
        (1, date(2024, 1, 1), 5, 1, 2, 2, 10)
    ]


def test_order_is_open_until_ship_date_and_overdue_after_due_date(run):
    headers = [
        make_order(1, "2024-01-01", "2024-01-02", "2024-01-04"),
        make_order(2, "2024-01-02", "2024-01-02", "2024-01-02 18:00"),
        make_order(3, "2024-01-05", "2024-01-01", None),
    ]
    rows = run("open_order_backlog", headers, [line(1, 1), line(2, 2)])
    assert [
        (day.day, *metrics) for territory, day, *metrics in rows if territory == 1
    ] == [
        (1, 1, 0, 10),
        (2, 1, 0, 10),
        (3, 1, 1, 10),
        (4, 0, 0, 0),
        (5, 1, 1, 0),
    ]


def test_tied_customers_share_lower_rfm_score(run):
    orders = [(1, "01"), (2, "01"), (3, "02"), (4, "03"), (5, "02"), (5, "03 09:00")]
    headers = [
        header(n, f"2024-01-{day}", customer)
        for n, (customer, day) in enumerate(orders)
    ]
    lines = [
        line(n, n, total=total)
        for n, total in enumerate(["10.004", "9.995", "10.005", "-1"])
    ]
    assert run("customer_rfm_scores", headers, lines) == [
        (1, 2, 1, 10, 1, 1, 3),
        (2, 2, 1, 10, 1, 1, 3),
        (3, 1, 1, Decimal("10.01"), 3, 1, 5),
        (4, 0, 1, -1, 4, 1, 1),
        (5, 0, 2, 0, 4, 5, 2),
    ]


def test_line_matches_every_overlapping_cost_version(run):
    versions = [
        (100, "2024-01-01", "2024-03-01", 1),
        (100, "2024-02-01", "2024-03-01", 2),
        (100, "2024-03-01", "2024-03-01", 4),
    ]
    order_dates = ["2024-01-01", "2024-03-01", "2024-03-01 00:00:00.000001"]
    orders = [header(*args) for args in enumerate(order_dates)], [
        line(n, n) for n in range(3)
    ]
    variance = run("cost_basis_variance", *orders, product_cost_history=versions)
    assert variance == [(100, 2024, 3, 1, 1, 180, 68, 112)]
    costs = run("order_line_costs", *orders, product_cost_history=versions)
    assert [(row[0], row[3]) for row in costs] == [
        (0, 1),
        (1, 1),
        (1, 2),
        (1, 4),
        (2, 60),
    ]


def test_cost_audit_overlap_includes_end_timestamp_and_gap_requires_full_day(run):
    versions = [
        (100, "2024-01-01", "2024-01-31", 1),
        (100, "2024-01-05", "2024-01-06", 1),
        (100, "2024-01-31", "2024-02-10", 1),
        (100, "2024-02-11 23:00", "2024-02-20", 1),
        (100, "2024-02-21", "2024-02-19", 1),
        (100, "2024-02-22", None, 1),
        (100, None, None, 1),
    ]
    rows = run("cost_history_audit", product_cost_history=versions)
    assert [(start, issue, gap_days) for _, start, _, issue, gap_days in rows] == [
        (None, "no_start", None),
        (at("2024-01-05"), "overlap", None),
        (at("2024-01-31"), "overlap", None),
        (at("2024-02-21"), "backwards", None),
        (at("2024-02-22"), "gap", 1),
    ]


def test_reconciliation_reports_count_and_sales_per_population(run):
    rows = run("report_reconciliation")
    assert [
        (name, count, str(sales.normalize())) for name, count, sales, _ in rows
    ] == [
        ("all", 9, "744.005"),
        ("by_store_country", 6, "614"),
        ("by_territory_country", 8, "644.005"),
        ("in_fact", 8, "644.005"),
        ("with_category", 8, "742"),
        ("with_order", 9, "744.005"),
        ("with_product", 9, "744.005"),
        ("with_store", 5, "452"),
    ]


def test_bridge_splits_sales_change_into_volume_and_price_effects(run):
    assert run("price_volume_bridge") == [
        (100, 2021, 242, 300, -58),
        (100, 2022, -242, -256.5, 14.5),
        (101, 2022, 0, 0, 0),
    ]


def test_cube_distinguishes_null_category_from_grand_total(run):
    assert [
        (row[0], row[3], *row[5:]) for row in run("sales_cube") if row[0] in (13, 15)
    ] == [
        (13, None, Decimal("2.01"), 1, 1),
        (13, "Accessories", 200, 10, 2),
        (13, "Bikes", 542, 6, 5),
        (13, "Promo", 0, 6, 1),
        (15, None, Decimal("744.01"), 23, 6),
    ]


def test_account_codes_collide_when_last_eight_digits_match(run):
    accounts = [(7,), (10_000_007,), (100_000_007,)]
    collisions = run("account_code_collisions", sales_customer=accounts)
    assert collisions == [("AW00000007", 7, 2), ("AW00000007", 100_000_007, 2)]


def test_line_entry_is_late_from_start_of_next_month(run):
    entry_dates = ["2023-12-01", "2024-01-31 23:59", "2024-02-01", "2024-04-30"]
    lines = [line(n, 1, entered=day) for n, day in enumerate(entry_dates)]
    rows = run("late_entry_profile", [header(1, "2024-01-31")], lines)
    assert [row[1:] for row in rows] == [
        (0, 2, 20, 50),
        (1, 1, 10, 75),
        (3, 1, 10, 100),
    ]


def test_only_negative_quantities_count_as_returns(run):
    quantities = [(100, 3), (100, -1), (101, 0), (102, -2)]
    lines = [
        (n, 1, *sale, 5, 0, 5 * sale[1], "2024-01-01")
        for n, sale in enumerate(quantities)
    ]
    assert run("product_return_rates", lines=lines) == [
        (100, 3, 1, 5, Decimal("33.33")),
        (102, 0, 2, 10, None),
    ]


def make_change(change_id: int, *fields) -> tuple:
    return (change_id, *fields, "2025-01-01")


ADDRESS_CHANGE_TABLES = {
    "sales_customer": [(1, 10)],
    "business_entity_change": [
        make_change(1, 10, None, "Ana", "M", "Lopez", "2021-01-01"),
        make_change(2, 10, "no part of the name", "Ana", "M", "Lopez", "2021-03-01"),
    ],
    "business_entity_address_change": [
        make_change(1, 10, 1, True, "2020-01-01"),
        make_change(3, 10, 1, False, "2022-04-01"),
        make_change(2, 10, 1, True, "2022-04-01"),
        make_change(4, 10, 2, True, "2022-04-01"),
    ],
    "address_change": [
        make_change(1, 1, "Seattle", 11, "98101", "2019-01-01"),
        make_change(2, 2, "York", 12, "M5H 2N2", "2022-05-01"),
        make_change(3, 2, "Toronto", 12, "M5H 2N2", "2019-01-01"),
    ],
}


def test_customer_version_closes_only_when_tracked_attribute_changes(run):
    assert [
        (*row[1:4], row[6])
        for row in run("customer_dimension_history", **ADDRESS_CHANGE_TABLES)
    ] == [
        (1, at("2021-01-01"), at("2022-04-01"), "Seattle"),
        (2, at("2022-04-01"), at("2022-05-01"), "Toronto"),
        (2, at("2022-05-01"), None, "York"),
    ]


def test_order_at_address_change_timestamp_uses_new_address(run):
    assert [
        (row[0], *row[3:])
        for row in run("sales_by_customer_location", **ADDRESS_CHANGE_TABLES)
    ] == [
        (2020, None, 1, 1, 100, 0),
        (2021, None, 2, 2, 352, 0),
        (2021, "Seattle", 1, 1, Decimal("92.005"), Decimal("92.005")),
        (2022, None, 1, 1, 100, 0),
        (2022, "Toronto", 1, 1, 100, 0),
        (2022, "York", 1, 1, 0, 0),
    ]


def test_drift_compares_against_latest_effective_change(run):
    tables = {
        "address": SHOP_TABLES["address"][:2],
        "business_entity": SHOP_TABLES["business_entity"][:1],
        "business_entity_address": [(10, 1), (10, 1)],
    }
    assert run("change_log_drift", **ADDRESS_CHANGE_TABLES, **tables) == [
        ("address", None, 2, "different", "city"),
        ("business_entity", 10, None, "different", "name"),
        ("business_entity_address", 10, 1, "only_in_table", None),
        ("business_entity_address", 10, 2, "only_in_log", None),
    ]
