"""Tests for data quality reports, using handcrafted bad records."""

from starmart.plans.star import build_landing_sales_view, build_landing_star
from starmart.quality import labels, orphans, rejects
from tests.comparing import rows
from tests.landings import line, order, make_minimal_tables


def test_rejected_lines_are_quarantined_with_first_matching_reason(spark, shop, store):
    orders = [
        order(1, customer_id=9, order_date=None),
        order(2, order_date=None),
        order(3, order_date="pending", customer_id=None),
        order(4, customer_id=None),
        order(5),
    ]
    product_ids = {0: 9, 1: 9, 2: 9, 3: None, 4: None, 5: None}
    lines = [
        line(key, key, product_id=product_id, quantity="?")
        for key, product_id in product_ids.items()
    ]
    plan = build_landing_star(
        spark, shop(a_orders=orders, a_order_details=[*lines, line(9, 5)])
    )
    for _ in range(2):
        rejects.quarantine_rejected_lines(plan, store)
    reasons = [
        "no_header",
        "unknown_party",
        "unknown_product",
        "no_date",
        "no_party",
        "no_product",
    ]
    expected = [
        ("sales_a", key, product_id, "?", "10", reasons[key])
        for key, product_id in product_ids.items()
    ]
    assert rows(store.read(rejects.QUARANTINE_TABLE)) == expected


def test_reconciliation_accounts_for_duplicate_lines_and_headers(spark, shop):
    tables = make_minimal_tables()
    landing = shop(
        b_orders=tables["b_orders"] * 3,
        b_order_details=[*tables["b_order_details"] * 2, {}, {}],
    )
    reconciliation_df = rejects.reconcile_load(
        build_landing_star(spark, landing)
    ).where("feed = 'sales_b'")
    assert rows(reconciliation_df) == [("sales_b", 4, 2, 2, 4, 6, 54)]


def test_orphan_repairs_are_applied_sequentially(spark, shop):
    orders = [order(1, employee_id=0), order(2, customer_id=9)]
    lines = [line(n, 1, product_id=100 - n) for n in range(12)] + [
        line(20, 2, product_id=7)
    ]
    report_df = orphans.build_orphan_report(
        build_landing_star(spark, shop(a_orders=orders, a_order_details=lines))
    )
    assert rows(
        report_df.where("fact_name = 'sales' OR key_column = 'employee_key'")
    ) == [
        ("purchases", "employee_key", 0, [], 0, 1),
        ("sales", "customer_key", 1, [9], 1, 13),
        ("sales", "employee_key", 1, [0], 0, 14),
        ("sales", "product_key", 12, list(range(89, 99)), 12, 1),
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark, shop):
    spellings = ["Drinks", "drinks", " DRINKS ", "Drink", None, "", " "]
    products = [{"id": n, "category": spelling} for n, spelling in enumerate(spellings)]
    variants_df = labels.find_spelling_variants(
        build_landing_star(spark, shop(a_products=products))
    )
    assert rows(variants_df) == [
        ("dim_product", "category", variant, 1, "Drinks")
        for variant in (" DRINKS ", "drinks")
    ]


def test_status_audit_flags_negated_delivery_status(spark, shop):
    landing = shop(
        b_orders=[make_minimal_tables()["b_orders"][0] | {"status": "Not Shipped"}]
    )
    audit_df = labels.audit_order_statuses(build_landing_sales_view(spark, landing))
    assert rows(audit_df) == [
        ("Not Shipped", 1, 9, 1, True),
        ("Shipped", 1, 20, 1, False),
    ]
