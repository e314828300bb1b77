"""Test the ML models for holdout performance, edge cases and data leakage."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tallymart.learning.demand import subcategory_demand_forecast
from tallymart.learning.filing import subcategory_suggestions
from tallymart.learning.propensity import late_shipment_risk, repurchase_propensity
from tallymart.learning.segments import MEASURES, customer_segments
from tests.samples import SHOP_TABLES, make_edge_case_tables, header, line
from tests.support import rows_of, run_sql, sorted_rows, write_sources

PURCHASES_JOIN_SQL = """
    sales_order_detail JOIN sales_order_header USING (sales_order_id)
    JOIN product USING (product_id)
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_forecast_outperforms_prior_year_monthly_mean(spark, large):
    sql = f"""
        SELECT product_subcategory_id, date_trunc('month', order_date)::DATE, sum(order_qty)::BIGINT
        FROM {PURCHASES_JOIN_SQL} GROUP BY ALL"""
    units = {row[:2]: row[2] for row in rows_of(run_sql(sql, large))}
    prior_months = [
        month.date() for month in pd.date_range("2023-07-01", periods=12, freq="MS")
    ]
    error = baseline_error = 0
    for subcategory, month, forecast, actual in rows_of(
        subcategory_demand_forecast(spark, large)
    ):
        assert actual == units.get((subcategory, month), 0)
        error += abs(forecast - actual)
        baseline_error += abs(
            sum(units.get((subcategory, m), 0) for m in prior_months) / 12 - actual
        )
    assert 0 < error <= 0.75 * baseline_error


def test_forecast_falls_back_to_pre_cutoff_mean_for_short_history(spark, tmp_path):
    tables = SHOP_TABLES | {
        "sales_order_header": [header(1, "2024-03-31"), header(2, "2024-07-01")],
        "sales_order_detail": [
            line(1, 1),
            line(1, 1),
            line(2, 2),
            line(3, 2, product=101),
        ],
    }
    forecast_df = subcategory_demand_forecast(
        spark, write_sources(tmp_path, tables), months=2
    )
    assert sorted_rows(forecast_df) == [
        (31, date(2024, 7, 1), 0.5, 1),
        (31, date(2024, 8, 1), 0.5, 0),
    ]


def test_late_risk_meets_auc_and_calibration_thresholds(spark, medium):
    scored_pdf = (
        late_shipment_risk(spark, medium).where("was_late IS NOT NULL").toPandas()
    )
    assert area_under_roc(scored_pdf.late_probability, scored_pdf.was_late) >= 0.8
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.was_late.mean(), abs=0.04
    )


def test_late_risk_scores_all_new_orders_without_leaking_future_shipments(
    spark, awkward, tmp_path
):
    actual = sorted_rows(late_shipment_risk(spark, awkward))
    sql = """
        SELECT sales_order_id, ship_date::DATE > due_date::DATE FROM sales_order_header
        WHERE order_date >= '2024-01-01'"""
    assert [(order_id, was_late) for order_id, _, was_late in actual] == sorted_rows(
        run_sql(sql, awkward)
    )
    assert all(0 <= risk <= 1 for _, risk, _ in actual)

    tables = make_edge_case_tables()
    tables["sales_order_header"] = [
        (*row[:3], None, *row[4:]) if row[3] and row[3] >= datetime(2024, 1, 1) else row
        for row in tables["sales_order_header"]
    ]
    masked_result = sorted_rows(
        late_shipment_risk(spark, write_sources(tmp_path, tables))
    )
    assert [row[1] for row in masked_result] == pytest.approx(
        [row[1] for row in actual]
    )


def test_late_risk_falls_back_to_smoothed_rate_without_late_orders(spark, shop):
    risk_df = late_shipment_risk(spark, shop, cutoff="2022-01-01")
    assert sorted_rows(risk_df) == [(5, 0.25, False), (6, 0.25, None), (7, 0.25, None)]


def test_repurchase_propensity_meets_auc_and_calibration_thresholds(spark, medium):
    result_df = repurchase_propensity(spark, medium)
    scored_pdf = result_df.toPandas()
    probabilities = scored_pdf.repurchase_probability
    assert area_under_roc(probabilities, scored_pdf.did_repurchase) >= 0.78
    assert probabilities.mean() == pytest.approx(
        scored_pdf.did_repurchase.mean(), abs=0.07
    )
    sql = """
        SELECT customer_id, count(*) FILTER (order_date < '2024-07-01') AS earlier,
               bool_or(order_date >= '2024-07-01' AND order_date < '2025-01-01')
        FROM sales_order_header GROUP BY customer_id HAVING earlier > 0"""
    assert sorted_rows(result_df.drop("repurchase_probability")) == sorted_rows(
        run_sql(sql, medium)
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (subcategory_demand_forecast, ["actual_units"]),
        (repurchase_propensity, ["did_repurchase"]),
    ],
)
def test_orders_on_or_after_cutoff_do_not_affect_predictions(
    spark, awkward, tmp_path, job, outcome
):
    tables = make_edge_case_tables()
    pre_cutoff_headers = [
        row for row in tables["sales_order_header"] if row[1] < datetime(2024, 7, 1)
    ]
    pre_cutoff_dir = write_sources(
        tmp_path, tables | {"sales_order_header": pre_cutoff_headers}
    )
    actual = sorted_rows(job(spark, awkward).drop(*outcome))
    expected = sorted_rows(job(spark, pre_cutoff_dir).drop(*outcome))
    assert actual and actual == [pytest.approx(row) for row in expected]
    predictions = [value for row in actual for value in row if isinstance(value, float)]
    assert len(predictions) == len(actual) and all(
        0 <= value < math.inf for value in predictions
    )


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    customers_pdf = customer_segments(spark, request.getfixturevalue(tables)).toPandas()
    log_features = np.log1p(customers_pdf[MEASURES].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.total_sales.is_monotonic_decreasing
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), customers_pdf.segment - 1
    ]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("customers", [1, 4])
def test_identical_customers_get_same_segment(spark, tmp_path, customers):
    headers = [header(n, "2024-01-01", customer=n) for n in range(customers)]
    result_df = customer_segments(
        spark, write_sources(tmp_path, {"sales_order_header": headers})
    )
    assert sorted_rows(result_df) == [(n, 0, 1, 0, 1) for n in range(customers)]


def query_purchases(source_dir: str, comparison_op: str) -> dict[int, set[int]]:
    sql = f"""
        SELECT customer_id, list(DISTINCT product_id) FROM {PURCHASES_JOIN_SQL}
        WHERE order_date {comparison_op} '2024-07-01' GROUP BY customer_id"""
    return {
        customer: set(products)
        for customer, products in rows_of(run_sql(sql, source_dir))
    }


def test_subcategory_suggestions_meet_accuracy_threshold(spark, large):
    suggestions = rows_of(subcategory_suggestions(spark, large))
    matches = [label == prediction for _, label, prediction in suggestions if label]
    assert sum(matches) >= 0.85 * len(matches)
    assert {row[2] for row in suggestions} <= {row[1] for row in suggestions} - {None}


def test_subcategory_suggestion_does_not_leak_own_label(spark, tmp_path):
    def make_product(
        product_id: int, name: str, subcategory: int | None, price: int = 10
    ) -> tuple:
        return (product_id, "SKU", name, None, 5, price, None, subcategory)

    products = [make_product(n, f"Bike {n}", 31) for n in range(12)]
    products += [make_product(n, f"Helmet {n}", 32) for n in range(12, 22)]
    products += [
        make_product(30, "HELMET misfiled", 31),
        make_product(31, "bike with a label of its own", 33),
        make_product(32, "remark " * 400 + "helmet", 404),
        make_product(33, "", None, price=0),
        make_product(34, "未知", None, price=-1),
    ]
    result_df = subcategory_suggestions(
        spark, write_sources(tmp_path, SHOP_TABLES | {"product": products})
    )
    assert sorted_rows(result_df)[22:25] == [(30, 31, 32), (31, 33, 31), (32, None, 32)]
    assert [row[2] in (31, 32, 33) for row in rows_of(result_df)] == [True] * len(
        products
    )
