"""Tests that evaluate the ML models against holdout data and simple baselines."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, sign

from starmart.learning import queries
from starmart.learning.categories import predict_categories
from starmart.learning.forecast import backtest_forecast
from starmart.session import create_local_dataframe
from tests.comparing import run_reference_query, rows
from tests.landings import order


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_match_nearest_centroid_and_outperform_revenue_quintiles(
    spark, sample_data, scale
):
    customers = np.array(
        rows(queries.customer_segments(spark, sample_data(scale))), dtype=float
    )
    features, labels = np.log1p(customers[:, 1:4].clip(0)), customers[:, 4].astype(int)
    features = (features - features.mean(0)) / features.std(0)

    def squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[assignments == cluster].mean(0) for cluster in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(2)

    quintiles = customers[:, 3].argsort().argsort() * 5 // len(customers)
    indices = np.arange(len(customers))
    assert set(labels) == set(range(5))
    assert (squared_distances(labels).argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances(labels)[indices, labels].sum()
        < squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_segment_rfm_metrics_match_reference(spark, awkward):
    expected = run_reference_query(
        awkward,
        """SELECT customer_key, max(max(order_date::DATE)) OVER () - max(order_date::DATE), count(*),
        coalesce(sum(total_revenue), 0) FROM fact_sales GROUP BY 1 ORDER BY 1""",
    )
    assert (
        sorted(rows(queries.customer_segments(spark, awkward).drop("segment")))
        == expected
    )


def test_segmentation_handles_single_customer(spark, shop):
    assert rows(queries.customer_segments(spark, shop(b_orders=[]))) == [
        (1, 0, 1, 20, 0)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_data):
    months = queries.category_revenue_forecast(spark, sample_data("sf0.1")).collect()
    error = sum(
        abs(month.forecast_revenue - float(month.actual_revenue)) for month in months
    )
    assert error < 0.7 * float(
        sum(abs(month.revenue_year_before - month.actual_revenue) for month in months)
    )


def test_forecast_learns_trend_and_seasonality_without_leakage(spark):
    def run_forecast(holdout_multiplier: int) -> dict:
        monthly_df = spark.range(48).selectExpr(
            "explode(array('old', 'new')) AS category",
            "add_months(DATE '2020-01-01', int(id)) AS month_start",
            "id",
        )
        revenue_expr = f"(100 + id) * if(id % 12 = 11, 2, 1) * if(id < 36, int(category = 'old'), {holdout_multiplier})"
        monthly_df = monthly_df.withColumn(
            "revenue", expr(revenue_expr).cast("decimal(28,4)")
        )
        predictions = backtest_forecast(
            monthly_df.withColumn("line_count", sign("revenue").cast("bigint"))
        ).collect()
        return {
            (row.category, row.month_start): row.forecast_revenue for row in predictions
        }

    expected = {
        ("old", date(2023, m, 1)): (135 + m) * (2 if m == 12 else 1)
        for m in range(1, 13)
    }
    assert run_forecast(1) == run_forecast(50) == pytest.approx(expected, rel=0.02)


def test_forecast_uses_history_older_than_five_years(spark):
    def run_forecast(first_year_revenue: int) -> float:
        monthly_df = spark.range(120).selectExpr(
            "'only' AS category",
            "add_months(DATE '2010-01-01', int(id)) AS month_start",
            f"CAST(if(id < 12, {first_year_revenue}, 100) AS decimal(28,4)) AS revenue",
            "1L AS line_count",
        )
        return backtest_forecast(monthly_df).agg(avg("forecast_revenue")).first()[0]

    assert run_forecast(100) == pytest.approx(100) and run_forecast(10) > 110


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_prediction_outperforms_base_rate(spark, sample_data, scale):
    labels_query = """SELECT order_id, coalesce(regexp_matches(lower(label), 'shipped|complete|delivered'), false)::INTEGER
        FROM a_orders LEFT JOIN code_lists ON code = status_id AND list_name = 'order_status'"""
    labels = dict(run_reference_query(sample_data(scale), labels_query))
    base_rate = np.mean(
        [delivered for order_id, delivered in labels.items() if order_id % 5]
    )
    predictions = rows(queries.delivery_prediction(spark, sample_data(scale)))
    assert {row[:2] for row in predictions} == {
        pair for pair in labels.items() if pair[0] % 5 == 0
    }

    _, delivered, probability = np.array(predictions).T
    log_loss, baseline_loss = (
        -np.log(np.where(delivered, p, 1 - p)).mean() for p in (probability, base_rate)
    )
    assert log_loss < 0.95 * baseline_loss


def test_delivery_prediction_keeps_orders_with_edge_case_and_unseen_values(
    spark, awkward, shop
):
    holdout_only = shop(a_orders=[order(5)])
    single_class = shop(a_orders=[order(1), order(5)])
    for landing, holdout_count in ((awkward, 12), (holdout_only, 1), (single_class, 1)):
        predictions = queries.delivery_prediction(spark, landing).collect()
        assert len(predictions) == holdout_count and all(
            0 <= row.probability <= 1 for row in predictions
        )


def test_category_prediction_accuracy_on_holdout_products(spark, sample_data):
    predictions = queries.product_category_prediction(
        spark, sample_data("sf0.1")
    ).collect()
    expected = run_reference_query(
        sample_data("sf0.1"),
        "SELECT id, category FROM a_products WHERE category IS NULL OR id % 5 = 0",
    )
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert (
        np.mean(
            [
                row.predicted_category == row.category
                for row in predictions
                if row.category
            ]
        )
        >= 0.7
    )


def test_category_prediction_ignores_case_and_falls_back_to_majority_class(spark):
    examples = [
        ("Green Tea", "Drinks"),
        ("Black Tea", "Drinks"),
        ("Rye Bread", "Bakery"),
    ]
    train_df = create_local_dataframe(
        spark, examples, "product_name string, category string"
    )
    names = ["White BREAD", "white bread", "Soap", None]
    products_df = create_local_dataframe(
        spark, enumerate(names), "id int, product_name string"
    )
    predictions = rows(predict_categories(train_df, products_df))
    assert [row[2] for row in predictions] == ["Bakery", "Bakery", "Drinks", "Drinks"]
    assert {
        row[2] for row in rows(predict_categories(train_df.limit(0), products_df))
    } == {None}


@pytest.mark.parametrize(
    "name",
    [
        "customer_segments",
        "category_revenue_forecast",
        "delivery_prediction",
        "product_category_prediction",
    ],
)
def test_empty_input_returns_no_predictions(spark, empty, name):
    assert getattr(queries, name)(spark, empty).isEmpty()
