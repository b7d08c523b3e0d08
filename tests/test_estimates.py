"""Tests that sketch- and sample-based estimates stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from starmart.analytics import queries
from starmart.analytics.estimates import (
    SALES_KEYS,
    SALES_SAMPLE,
    estimate_frequent_keys,
)
from tests.comparing import run_reference_query, rows
from tests.landings import line, order, make_minimal_tables


@pytest.fixture(params=["awkward", "sf0.1"])
def landing(request, awkward, sample_data) -> str:
    return awkward if request.param == "awkward" else sample_data(request.param)


def test_approx_distinct_customers_within_error_bounds(spark, landing):
    expected = run_reference_query(
        landing,
        """SELECT category, period, count(*), count(DISTINCT party_key)
        FROM (SELECT *, unnest([strftime(day, '%Y-%m'), year::VARCHAR, 'All']) AS period FROM cube_lines)
        WHERE measure_group = 'sales' AND category IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows(queries.approx_distinct_customers(spark, landing))
    }
    assert len(actual) == len(expected)
    for category, period, line_count, customer_count in expected:
        assert actual[category, period] == (
            line_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_approx_frequent_keys_within_error_bounds(spark, landing):
    actual = defaultdict(list)
    for row in queries.approx_frequent_keys(spark, landing).orderBy("rank").collect():
        actual[row.key_column].append((row.key_value, row.estimated_lines))
    for column in SALES_KEYS:
        exact_counts = dict(
            run_reference_query(
                landing, f"SELECT {column}, count(*) FROM fact_sales GROUP BY 1"
            )
        )
        line_count, estimates = sum(exact_counts.values()), dict(actual[column])
        assert len(estimates) == 10 and actual[column] == sorted(
            actual[column], key=lambda pair: (-pair[1], pair[0])
        )
        assert all(
            abs(estimate - exact_counts[key]) <= 0.001 * line_count
            for key, estimate in estimates.items()
        )
        omitted_keys = exact_counts.keys() - estimates.keys() - {None}
        assert (
            max(exact_counts[key] for key in omitted_keys)
            <= min(exact_counts[key] for key in estimates) + 0.002 * line_count
        )


def test_frequent_keys_for_uniform_low_cardinality_and_null_columns(spark):
    lines_df = spark.range(5000).selectExpr(
        "id AS flat", "id % 2 AS few", "bigint(NULL) AS absent"
    )
    result_df = estimate_frequent_keys(
        lines_df, ["flat", "few", "absent"], n=3, tracked=16
    )
    assert rows(result_df) == [
        ("few", 1, 0, 2500),
        ("few", 2, 1, 2500),
        *(("flat", key + 1, key, 1) for key in range(3)),
    ]


def test_approx_revenue_preview_within_error_bounds(spark, landing, store):
    expected = run_reference_query(
        landing,
        """SELECT year(order_date), count(*), sum(total_revenue), sqrt(sum(total_revenue::DOUBLE ** 2))
        FROM fact_sales GROUP BY 1 ORDER BY 1""",
    )
    actual = rows(queries.approx_revenue_preview(spark, landing, store.location))
    assert (
        sum(sample_size for _, sample_size, _ in actual)
        == store.read(SALES_SAMPLE).count()
    )
    for (year, sample_size, estimate), (
        expected_year,
        line_count,
        revenue,
        l2_norm,
    ) in zip(actual, expected, strict=True):
        assert year == expected_year
        assert abs(sample_size - line_count / 10) <= 2 * math.sqrt(line_count) + 1
        assert abs(estimate - revenue) <= 18 * l2_norm


def test_revenue_preview_samples_duplicates_independently_and_includes_all_sales_years(
    spark, shop, configure
):
    tables = make_minimal_tables()
    landing = shop(
        a_orders=[
            order(year, order_date=f"{year}-01-01") for year in range(2000, 2011)
        ],
        a_order_details=[
            *(line(year, year) for year in range(2000, 2009)),
            *[line(1, 2009)] * 10_000,
        ],
        b_orders=tables["b_orders"] * 10_000,
    )
    actual = rows(queries.approx_revenue_preview(spark, landing))
    assert [year for year, _, _ in actual] == [*range(2000, 2010), 2024] and (0, 0) in {
        row[1:] for row in actual
    }
    assert [sample_size for _, sample_size, _ in actual[-2:]] == [
        pytest.approx(1000, abs=150)
    ] * 2
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "500",
        }
    )
    assert rows(queries.approx_revenue_preview(spark, landing)) == actual


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.startswith("approx_")]
)
def test_empty_input_returns_no_estimates(spark, empty, name):
    assert getattr(queries, name)(spark, empty).isEmpty()
