"""Tests for warehouse loads: business rules on a minimal dataset, failure recovery and idempotency."""

from datetime import date, datetime

import pytest

from starmart.cube.processing import validate_keys
from starmart.cube.queries import cube_process, cube_sales_line_measures
from starmart.definitions import get_sql_definition
from starmart.plans.dimensions import OVERFLOW_KEY_OFFSET
from starmart.plans.star import StarPlan, build_landing_star
from starmart.schema import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    FACT_PURCHASES,
    FACT_SALES,
    FACTS,
    TABLES,
)
from starmart.sources.landing import open_landing_sources
from starmart.sources.layouts import A_ORDERS, A_PURCHASE_ORDERS, B_ORDERS
from starmart.sources.store import Transaction
from starmart.warehouse.incremental import MONTHLY_SALES, load_new_orders
from starmart.warehouse.queries import dim_product
from starmart.warehouse.refresh import (
    LOADED_EXPORTS,
    RebuildError,
    load_drifted_exports,
    rebuild_tables,
    refresh_from_csv,
    refresh_warehouse,
)
from starmart.warehouse.tables import (
    ensure_warehouse,
    reset_warehouse,
    get_row_counts,
    read_star_snapshot,
)
from tests.comparing import assert_matches_sql, rows
from tests.landings import line, order, make_minimal_tables
from tests.stopping import Stop, inject_failure


def test_system_b_dimension_and_fact_keys_use_same_offset(spark, shop):
    plan = build_landing_star(spark, shop())
    assert rows(
        plan.dimension(DIM_PRODUCT).where("product_name = 'Tea'").select("product_id")
    ) == [(1,), (1006,)]
    keys_df = plan.fact(FACT_SALES).select(
        "customer_key", "employee_key", "product_key"
    )
    assert rows(keys_df) == [(1, 1, 1), (1002, 1002, 1006)]


def test_system_b_keys_are_not_offset_when_loaded_alone(spark, shop):
    plan = StarPlan(open_landing_sources(spark, shop()).only_system("B"))
    assert rows(
        plan.fact(FACT_SALES).select("customer_key", "employee_key", "product_key")
    ) == [(1, 1, 1)]
    assert plan.fact(FACT_PURCHASES).isEmpty()


def test_equivalent_ids_are_deduplicated_by_smallest_raw_string(spark, shop):
    contacts = [
        {"id": raw_id, "kind": "customer", "company_name": raw_id}
        for raw_id in ("30", "0030", "30.0", "ABCDE")
    ]
    customers_df = build_landing_star(spark, shop(b_contacts=contacts)).dimension(
        DIM_CUSTOMER
    )
    assert rows(customers_df.select("customer_id", "company")) == [
        (1, "Alder"),
        (1031, "0030"),
    ]


def test_refresh_writes_declared_schema_and_is_idempotent(spark, shop, store):
    sources = open_landing_sources(spark, shop())
    first_report = refresh_warehouse(sources, store)
    second_report = refresh_warehouse(sources, store)
    assert rows(first_report.tables) == rows(second_report.tables)
    assert [row.stored_rows for row in second_report.tables.collect()] == [
        3,
        2,
        1,
        3,
        2,
        1,
    ]
    for table in TABLES:
        assert store.read(table.name).drop("year").dtypes == [
            (column.name, column.dtype) for column in table.columns
        ]


def test_constraint_violation_blocks_refresh_and_preserves_existing_tables(
    spark, shop, store
):
    rebuild_tables(build_landing_star(spark, shop()), store)
    counts_before = get_row_counts(store.snapshot())
    contacts = [
        {"id": "1", "kind": "supplier", "company_name": "é" * 51},
        {"id": "-1000", "kind": "customer"},
    ]
    landing_dir = shop(
        a_order_details=[line(1, 1), line(2, 1), line(3, 1, quantity="two")],
        b_contacts=contacts,
    )
    report = refresh_warehouse(open_landing_sources(spark, landing_dir), store)
    assert report.blocked and {row.status for row in report.tables.collect()} == {
        "blocked"
    }
    assert rows(report.violations) == [
        ("dim_customer", "primary_key", "customer_id", 2),
        ("dim_supplier", "length", "company", 1),
        ("fact_sales", "not_null", "quantity", 1),
        ("fact_sales", "not_null", "total_revenue", 1),
    ]
    assert get_row_counts(store.snapshot()) == counts_before


def test_interrupted_refresh_commits_no_rows(spark, shop, store):
    sources = open_landing_sources(spark, shop())
    with pytest.raises(Stop), inject_failure(Transaction, "append", call=6):
        refresh_warehouse(sources, store)
    assert set(get_row_counts(store.snapshot()).values()) == {0}
    refresh_warehouse(sources, store)
    assert get_row_counts(store.snapshot())[FACT_SALES.name] == 2


@pytest.fixture
def csv_folders(tmp_path):
    """Write both systems' CSV exports with optional overrides and return the source and warehouse paths."""
    # These exports are synthetic test data.
    default_exports = {
        "a/Products.csv": ",ID,Product Code,Product Name,Category,Standard Cost,List Price,Reorder Level\n0,1,,T,,,,",
        "a/Customers.csv": ',ID,Company,First Name,Last Name,City,Country/Region\n0,4,"Oak,\nInc.",,,,',
        "a/Orders.csv": ",Order ID,Employee ID,Customer ID,Order Date,Shipping Fee,Status ID\n0,1,9,4,2024-01-01,500,",
        "a/Order Details.csv": ",ID,Order ID,Product ID,Quantity,Unit Price,Discount\n0,1,1,1,3.0,10,0.1",
        "b/Products.csv": "ProductID,ProductName\n1,Jam",
        "b/Customers.csv": "CustomerID,CompanyName\n1,Elm\nABCDE,Ash",
        "b/Orders.csv": "Order ID,CustomerID,OrderDate\n1,1,2024-02-02\n2,ABCDE,2024-02-02",
        "b/Order Details.csv": "OrderID,ProductID,Quantity,UnitPrice\n1,1,1,5\n2,1,1,5",
    }

    def write_exports(overrides: dict[str, str]) -> list[str]:
        for name, content in (default_exports | overrides).items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_text(content)
        return [str(tmp_path / name) for name in ("a", "b", "store")]

    return write_exports


def test_refresh_from_csv_folders(spark, csv_folders, store):
    assert rows(refresh_from_csv(spark, *csv_folders({}))) == [
        ("loaded", 2, 2, 0, 1, 2, 0, 32, 16.0, 1)
    ]
    assert ("B", "Customers", "read", 2) in rows(store.read(LOADED_EXPORTS))


def test_non_default_date_formats_must_be_configured(spark, csv_folders, store, caplog):
    _, *folders = csv_folders(
        {"b/Orders.csv": "OrderID,CustomerID,OrderDate\n1,1,2024-01-31 13:05:00.000"}
    )
    assert refresh_from_csv(spark, None, *folders).first().sales_rows == 0
    assert "None of the 2 lines offered to fact_sales was kept" in caplog.text
    refresh_from_csv(
        spark, None, *folders, date_formats=["MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss.SSS"]
    )
    assert rows(store.read(FACT_SALES.name).select("order_date")) == [
        (datetime(2024, 1, 31, 13, 5),)
    ]


@pytest.mark.parametrize(
    ("key", "cost", "missing"),
    [("ID", "Cost", "Unit Cost"), ("Number", "Unit Cost", "ID or Purchase Order ID")],
)
def test_missing_purchase_column_skips_purchases_but_loads_sales(
    spark, csv_folders, key, cost, missing
):
    purchase_exports = {
        "a/Purchase Orders.csv": f",{key},Supplier ID,Created By,Creation Date\n0,1,1,77,2024-01-01",
        "a/Purchase Order Details.csv": f",Purchase Order ID,Product ID,Quantity,{cost}\n0,1,1,5,2",
    }
    results = {
        name: values
        for name, *values in rows(
            load_drifted_exports(spark, *csv_folders(purchase_exports))
        )
    }
    assert results["fact_purchases"] == [
        "skipped",
        missing,
        0,
        0,
        None,
        None,
        None,
        None,
    ]
    assert results["fact_sales"] == [
        "loaded",
        None,
        2,
        2,
        datetime(2024, 1, 1),
        datetime(2024, 2, 2),
        2,
        32,
    ]
    assert results["dim_employee"][:4] == ["loaded", None, 1, 1]


def test_reset_creates_only_missing_tables_and_truncates_all(spark, shop, store):
    rebuild_tables(build_landing_star(spark, shop()), store, [DIM_PRODUCT, FACT_SALES])
    results = {name: values for name, *values in rows(reset_warehouse(store))}
    expected_existing = {"dim_product": ["kept", 3, 0], "fact_sales": ["kept", 2, 0]}
    assert (
        results
        == {table.name: ["created", 0, 0] for table in TABLES} | expected_existing
    )
    assert ensure_warehouse(store) == []
    assert store.read(DIM_PRODUCT.name).columns == DIM_PRODUCT.column_names


def test_incremental_loads_match_full_load_after_failure(spark, awkward, store):
    sources = open_landing_sources(spark, awkward)
    initial_sources = sources.replacing(
        {
            export: sources.raw(export).where("order_id < 25")
            for export in (A_ORDERS, B_ORDERS)
        }
    )
    rebuild_tables(StarPlan(initial_sources), store, FACT_SALES.dimensions)
    load_new_orders(initial_sources, store)
    initial_rows = rows(store.read(FACT_SALES.name))

    with pytest.raises(Stop), inject_failure(Transaction, "replace"):
        load_new_orders(sources, store)
    totals = rows(load_new_orders(sources, store))
    assert rows(load_new_orders(sources, store)) == totals

    fact_df = store.read(FACT_SALES.name)
    assert set(initial_rows) < set(rows(fact_df))
    assert sorted(row.sales_key for row in fact_df.collect()) == list(
        range(1, fact_df.count() + 1)
    )
    assert_matches_sql(
        fact_df.select(*FACT_SALES.value_names),
        get_sql_definition("fact_sales"),
        awkward,
    )
    assert_matches_sql(
        store.read(DIM_EMPLOYEE.name), get_sql_definition("dim_employee"), awkward
    )
    monthly_totals_sql = "SELECT trunc(order_date, 'month'), count(*), sum(total_revenue) FROM {fact} GROUP BY 1"
    assert totals == rows(spark.sql(monthly_totals_sql, fact=fact_df))


def test_purchases_can_be_loaded_incrementally(spark, awkward, store):
    sources = open_landing_sources(spark, awkward)
    initial_exports = {
        A_PURCHASE_ORDERS: sources.raw(A_PURCHASE_ORDERS).where(
            "purchase_order_id < 10"
        )
    }
    rebuild_tables(StarPlan(sources.replacing(initial_exports)), store)
    load_new_orders(sources, store, FACTS)
    fact_df = store.read(FACT_PURCHASES.name)
    assert sorted(row.purchase_key for row in fact_df.collect()) == list(
        range(1, fact_df.count() + 1)
    )
    assert_matches_sql(
        fact_df.select(*FACT_PURCHASES.value_names),
        get_sql_definition("fact_purchases"),
        awkward,
    )
    assert_matches_sql(
        store.read(DIM_EMPLOYEE.name), get_sql_definition("dim_employee"), awkward
    )


def test_incremental_load_adds_dimension_members_without_changing_system_b_keys(
    spark, shop, store
):
    def make_landing_with_product(product_id: int) -> str:
        tables = make_minimal_tables()
        return shop(
            a_products=[*tables["a_products"], {"id": product_id}],
            a_orders=[order(1), order(product_id, order_date="2023-05-05")],
            a_order_details=[line(1, 1), line(2, product_id, product_id=product_id)],
            b_orders=[*tables["b_orders"], tables["b_orders"][0] | {"order_id": 2}],
            b_order_details=[
                *tables["b_order_details"],
                tables["b_order_details"][0] | {"order_id": 2},
            ],
        )

    refresh_warehouse(open_landing_sources(spark, shop()), store)
    load_new_orders(open_landing_sources(spark, make_landing_with_product(9)), store)
    assert sorted(row.product_key for row in store.read(FACT_SALES.name).collect()) == [
        1,
        9,
        1006,
        1006,
    ]
    expected_monthly_sales = [
        (date(2023, 5, 1), 1, 20),
        (date(2024, 1, 1), 1, 20),
        (date(2024, 2, 1), 2, 18),
    ]
    assert rows(store.read(MONTHLY_SALES)) == expected_monthly_sales
    load_new_orders(open_landing_sources(spark, make_landing_with_product(1006)), store)
    sales_df = (
        read_star_snapshot(store).view(FACT_SALES).select("product_key", "product_name")
    )
    assert rows(sales_df) == [
        (1, "Tea"),
        (9, None),
        (1006, "Tea"),
        (1006, "Tea"),
        (OVERFLOW_KEY_OFFSET + 1006, None),
    ]


def test_loading_many_new_customers_preserves_system_b_customer_references(
    spark, shop, store
):
    tables = make_minimal_tables()
    new_ids = range(2, 5002)
    refresh_warehouse(open_landing_sources(spark, shop()), store)
    updated_landing_dir = shop(
        a_contacts=[
            *tables["a_contacts"],
            *({"id": n, "kind": "customer", "company": f"Firm {n}"} for n in new_ids),
        ],
        a_orders=[order(1), *(order(n, customer_id=n) for n in new_ids)],
        a_order_details=[line(1, 1), *(line(n, n, quantity=str(n)) for n in new_ids)],
        b_orders=[tables["b_orders"][0] | {"order_id": n} for n in (1, 2)],
        b_order_details=[
            tables["b_order_details"][0] | {"order_id": n} for n in (1, 2)
        ],
    )
    load_new_orders(open_landing_sources(spark, updated_landing_dir), store)
    sales_df = (
        read_star_snapshot(store)
        .view(FACT_SALES)
        .select("customer_company", "quantity")
    )
    assert rows(sales_df) == sorted(
        [("Alder", 2), ("Birch", 1), ("Birch", 1), *((f"Firm {n}", n) for n in new_ids)]
    )
    validate_keys(read_star_snapshot(store))


@pytest.mark.parametrize("new_id", [6, 1006])
def test_dimension_rebuild_preserves_fact_foreign_keys(spark, shop, store, new_id):
    rebuild_tables(build_landing_star(spark, shop()), store)
    dim_product(
        spark,
        shop(a_products=[*make_minimal_tables()["a_products"], {"id": new_id}]),
        store.location,
    )
    assert rows(
        read_star_snapshot(store).view(FACT_SALES).select("product_key", "list_price")
    ) == [(1, None), (1006, 9)]
    assert store.read(DIM_PRODUCT.name).select("product_id").distinct().count() == 4
    with pytest.raises(RebuildError, match="fact_sales.product_key"):
        dim_product(spark, shop(b_products=[]), store.location)
    assert store.read(DIM_PRODUCT.name).count() == 4


@pytest.mark.parametrize("query", [cube_process, cube_sales_line_measures])
def test_cube_queries_do_not_write_rows_that_would_block_refresh(
    spark, shop, store, query
):
    landing_dir = shop(a_order_details=[line(1, 1, quantity=None)])
    ensure_warehouse(store)
    query(spark, landing_dir, store.location).collect()
    assert set(get_row_counts(store.snapshot()).values()) == {0}
