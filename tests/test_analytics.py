"""Test analytics queries on a small shop dataset with hand-calculated expected values."""

from datetime import date

from starmart.analytics import queries
from tests.comparing import rows
from tests.landings import as_snapshot, line, order, make_minimal_tables


def purchase(
    purchase_id: int, creation_date: str, **overrides: object
) -> tuple[dict, dict]:
    """Build a purchase order header and its single line, by default 10 units of product 1 (standard cost 4)."""
    header = {
        "purchase_order_id": purchase_id,
        "supplier_id": 1,
        "creation_date": creation_date,
    }
    detail = {
        "id": purchase_id,
        "purchase_order_id": purchase_id,
        "product_id": 1,
        "quantity": "10",
        "unit_cost": "5",
    }
    return (
        header | {"expected_date": overrides.pop("expected_date", None)},
        detail | overrides,
    )


def purchases(*purchase_orders: tuple[dict, dict]) -> dict:
    headers, details = zip(*purchase_orders)
    return {"a_purchase_orders": headers, "a_purchase_details": details}


def sales(*records: tuple[int, str, float | None]) -> dict:
    """Build landing tables from (customer ID, date, price) tuples, each a sale of one unit of product 1."""
    companies = {1: "Alder", 2: "Alder", 3: "alder", 4: None, 5: "Elm", 6: "Fir"}
    customers = [
        {"id": key, "kind": "customer", "company": name}
        for key, name in companies.items()
    ]
    return {
        "a_contacts": [
            *customers,
            {"id": 1, "kind": "employee", "first_name": "Ada", "last_name": "Ash"},
        ],
        "a_orders": [
            order(n, customer_id=customer, order_date=day)
            for n, (customer, day, _) in enumerate(records)
        ],
        "a_order_details": [
            line(n, n, quantity="1", unit_price=str(sale[2]))
            for n, sale in enumerate(records)
        ],
        "b_orders": [],
    }


def test_abc_class_ends_when_cumulative_share_equals_threshold(spark, shop):
    revenues = {3: 50, 2: 30, 5: 15, 6: 2.5, 4: 2.5, 1: -7}
    landing = shop(
        **sales(
            *((customer, "2024-01-01", price) for customer, price in revenues.items())
        )
    )
    assert sorted(
        rows(queries.customer_abc_classes(spark, landing)), key=lambda row: row[2]
    ) == [
        (3, 50, 1, 50, 50.0, "A"),
        (2, 30, 2, 80, 80.0, "A"),
        (5, 15, 3, 95, 95.0, "B"),
        (4, 2.5, 4, 97.5, 97.5, "C"),
        (6, 2.5, 5, 100, 100.0, "C"),
    ]


def test_cohort_retention_uses_calendar_months_and_counts_any_line_as_activity(
    spark, shop
):
    november_sales = [(1, "2023-11-30", 5), (1, "2023-11-01", 1), (2, "2023-11-15", 4)]
    landing = shop(
        **sales(
            *november_sales,
            (1, "2023-12-01", 7),
            (2, "2024-02-01", None),
            (3, "2024-02-29", 2),
        )
    )
    assert rows(queries.customer_cohort_retention(spark, landing)) == [
        (date(2023, 11, 1), 0, 2, 2, 100.0, 10),
        (date(2023, 11, 1), 1, 2, 1, 50.0, 7),
        (date(2023, 11, 1), 3, 2, 1, 50.0, 0),
        (date(2024, 2, 1), 0, 1, 1, 100.0, 2),
    ]


def test_flags_reorder_when_stock_balance_equals_reorder_level(spark, shop):
    quantity_by_date = {
        "2024-01-20": "4",
        "2024-03-01": "1",
        "2024-04-01": "-1",
        "2024-07-01": "9",
    }
    landing = shop(
        a_orders=[order(n, order_date=day) for n, day in enumerate(quantity_by_date)],
        a_order_details=[
            line(n, n, quantity=quantity)
            for n, quantity in enumerate(quantity_by_date.values())
        ],
        **purchases(purchase(1, "2024-01-31")),
    )
    assert rows(queries.stock_balance_by_month(spark, landing)) == [
        (1, date(2024, 1, 1), 10, 4, 6, False),
        (1, date(2024, 3, 1), 0, 1, 5, True),
        (1, date(2024, 4, 1), 0, -1, 6, False),
        (1, date(2024, 7, 1), 0, 9, -3, True),
        (1006, date(2024, 2, 1), 0, 1, -1, False),
    ]


def test_prior_year_and_trailing_totals_include_months_without_sales(spark, shop):
    landing = shop(
        **sales(
            (1, "2022-11-05", 40),
            (1, "2023-01-05", 8),
            (1, "2023-11-05", 50),
            (1, "2023-12-05", 3),
        )
    )
    metrics_by_month = {
        row[1]: row[2:]
        for row in rows(queries.revenue_period_comparison(spark, landing))
    }
    assert len(metrics_by_month) == 14
    assert metrics_by_month[date(2022, 12, 1)] == (0, 40, 40, None, None)
    assert metrics_by_month[date(2023, 10, 1)] == (0, 8, 48, None, None)
    assert metrics_by_month[date(2023, 11, 1)] == (50, 58, 58, 40, 25.0)
    assert metrics_by_month[date(2023, 12, 1)] == (3, 61, 61, 0, None)


def test_quarterly_reports_group_by_name_and_exclude_null_names(spark, shop):
    records = [
        (1, "2024-03-31 23:59:59", 1),
        (2, "2024-04-01", 2),
        (3, "2024-12-31", 4),
        (4, "2024-10-01", 8),
    ]
    assert rows(queries.quarterly_sales_reports(spark, shop(**sales(*records)))) == [
        ("category", "Drinks", 2024, 1, 2, 0, 12, 15),
        ("customer", "Alder", 2024, 1, 2, 0, 0, 3),
        ("customer", "alder", 2024, 0, 0, 0, 4, 4),
        ("employee", "Ada Ash", 2024, 1, 2, 0, 12, 15),
        ("product", "Tea", 2024, 1, 2, 0, 12, 15),
    ]


def test_restatement_distinguishes_added_removed_reclassified_and_corrected_sales(
    spark, shop
):
    updated_tables = make_minimal_tables(
        a_products=[{"id": 1}, {"id": 2000, "category": "Bakery"}],
        a_order_details=[
            line(1, 1, quantity="3"),
            line(3, 1, product_id=2000, quantity="7"),
        ],
    )
    landing = shop(
        a_order_details=[line(1, 1), line(2, 1, product_id=5, quantity="4")],
        **as_snapshot(updated_tables),
    )
    assert rows(queries.revenue_restatement(spark, landing)) == [
        (date(2024, 1, 1), "Bakery", 40, 70, 40, 0, 0, 0, 70),
        (date(2024, 1, 1), "Drinks", 20, 0, 0, 0, 20, 0, 0),
        (date(2024, 1, 1), None, 0, 0, 0, 20, 0, 10, 30),
        (date(2024, 2, 1), "Drinks", 9, 0, 0, 0, 0, 0, 9),
    ]


def test_margin_uses_latest_purchase_cost_as_of_sale_time(spark, shop):
    timestamps = ["2024-01-09 23:59:59", "2024-01-10", "2024-03-01", "2024-03-20"]
    landing = shop(
        a_orders=[
            order(n, order_date=timestamp) for n, timestamp in enumerate(timestamps)
        ],
        a_order_details=[line(n, n) for n in range(len(timestamps))],
        **purchases(
            purchase(1, "2024-01-10"),
            purchase(2, "2024-01-10", unit_cost="6"),
            purchase(3, "2024-02-01", unit_cost=None),
            purchase(4, "2024-03-15", unit_cost="7"),
        ),
    )
    cost = 2 * (4 + 6 + 6 + 7)
    expected = [(1, 2024, 3, 1, 0, 80, cost, 80 - cost), (1006, 2024, 0, 0, 1, 0, 0, 0)]
    assert rows(queries.product_margin_at_last_cost(spark, landing)) == expected


def test_on_time_rate_counts_only_received_lines_with_expected_date(spark, shop):
    landing = shop(
        **purchases(
            purchase(
                1,
                "2024-01-01 18:00:00",
                expected_date="2024-01-03",
                date_received="2024-01-03 09:00:00",
            ),
            purchase(
                2, "2024-01-01", expected_date="2024-01-03", date_received="2024-01-04"
            ),
            purchase(3, "2024-01-01", date_received="2024-01-08", unit_cost="3"),
            purchase(4, "2024-01-01", expected_date="2024-01-03"),
            purchase(5, "2025-01-01", product_id=5),
        )
    )
    expected = [
        (1, "Mill", 2024, 4, 180, 20, 3, 4.0, 50.0),
        (1, "Mill", 2025, 1, 50, 0, 0, None, None),
    ]
    assert rows(queries.supplier_scorecard(spark, landing)) == expected


def test_revenue_bridge_reconciles_year_over_year(spark, shop):
    quantities = {
        (1, 2022): 1,
        (1, 2023): 3,
        (2, 2022): 5,
        (2, 2023): 4,
        (3, 2022): 7,
        (4, 2023): 8,
        (1, 2025): 1,
    }
    landing = shop(
        a_contacts=[{"id": customer, "kind": "customer"} for customer in (1, 2, 3, 4)],
        a_orders=[
            order(n, customer_id=key, order_date=f"{year}-05-05")
            for n, (key, year) in enumerate(quantities)
        ],
        a_order_details=[
            line(n, n, quantity=str(quantity))
            for n, quantity in enumerate(quantities.values())
        ],
        b_orders=[],
    )
    expected = [
        (2022, 0, 130, 0, 0, 0, 130),
        (2023, 130, 80, 20, -10, -70, 150),
        (2025, 0, 10, 0, 0, 0, 10),
    ]
    assert rows(queries.customer_revenue_bridge(spark, landing)) == expected


def test_orders_from_different_source_systems_are_separate_baskets(spark, shop):
    lines = [
        line(2 * n + k, n, product_id=product)
        for n in (1, 2, 3)
        for k, product in enumerate((1, 5))
    ]
    landing = shop(a_orders=[order(n) for n in (1, 2, 3)], a_order_details=lines * 2)
    assert make_minimal_tables()["b_orders"][0]["order_id"] == 1
    assert rows(queries.products_bought_together(spark, landing)) == [
        (1, 5, 3, 3, 3, 4 / 3)
    ]
