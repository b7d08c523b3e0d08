"""Tests that views over raw exports match direct aggregation of the fact rows despite their join optimisations."""

import pytest
from pyspark.sql.functions import expr

from starmart.cube.model import SALES
from starmart.plans.measures import LINES, REVENUE, Measure
from starmart.plans.star import build_landing_sales_view, build_landing_star
from starmart.plans.views import TableView
from starmart.schema import FACT_SALES
from tests.comparing import rows
from tests.landings import make_minimal_tables

MEASURES = {"lines": LINES, "revenue": REVENUE, "freight": Measure("freight_cost")}


def test_conflicting_headers_with_same_id_each_join_to_all_lines(spark, shop):
    (header,) = make_minimal_tables()["b_orders"]
    headers = [
        header,
        header,
        header | {"freight": "7"},
        header | {"order_date": "2020-01-01", "freight": None},
    ]
    plan = build_landing_star(
        spark,
        shop(
            b_orders=headers,
            b_order_details=make_minimal_tables()["b_order_details"] * 3,
        ),
    )
    expected_df = TableView(plan, plan.fact(FACT_SALES), FACT_SALES.date_column).totals(
        ["year"], SALES.measures
    )
    assert rows(plan.view(FACT_SALES).totals(["year"], SALES.measures)) == rows(
        expected_df
    )
    assert rows(expected_df.select("year", "sales_lines", "freight_cost")) == [
        (2020, 3, 0),
        (2024, 10, 3031),
    ]


@pytest.mark.parametrize("since", ["2024-12-31", "2030-01-01"])
def test_selectivity_hint_does_not_change_results(spark, awkward, since):
    sales_view = build_landing_sales_view(spark, awkward)
    is_recent = expr(f"order_date >= TIMESTAMP_NTZ '{since}'")
    assert rows(sales_view.where("order_date", is_recent, few=True).rows) == rows(
        sales_view.rows.where(is_recent)
    )


def test_totals_with_dimension_key_and_attribute_can_look_up_another_attribute(
    spark, shop
):
    sales_view = build_landing_sales_view(spark, shop())
    totals_view = sales_view.over(
        sales_view.totals(["product_key", "category"], {"total_revenue": REVENUE})
    )
    assert rows(
        totals_view.totals(["category", "product_name"], {"revenue": REVENUE})
    ) == [("Drinks", "Tea", 29)]
