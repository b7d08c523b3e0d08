"""Test cube query semantics and check the processed cube against direct queries on the fact tables."""

import re

import pytest

from starmart.cube.calendar import dim_date, get_fact_dates
from starmart.cube.model import PURCHASES, SALES
from starmart.cube.processing import CubeKeyError, open_cube, process_cube
from starmart.cube.queries import SAMPLE_REQUEST, cube_sales_line_measures
from starmart.cube.requests import Cube, CubeRequest, CubeRequestError, drill_through
from starmart.plans.star import build_landing_star
from starmart.schema import DIM_CUSTOMER, DIMENSIONS
from starmart.sources.store import TableStore
from starmart.warehouse.refresh import rebuild_tables
from starmart.warehouse.tables import read_star_snapshot
from tests.comparing import rows
from tests.landings import line, order


def test_freight_tax_applies_to_cell_total(spark, shop):
    lines = [line(1, 1, quantity="0"), line(2, 1, quantity=None)]
    cube = Cube(
        build_landing_star(
            spark, shop(a_orders=[order(1, shipping_fee="300")], a_order_details=lines)
        )
    )
    request = CubeRequest(
        ["sales_lines", "order_count", "freight_with_tax"], where={"customer_key": [1]}
    )
    assert rows(cube.answer(request)) == [(2, 1, 660)]


def test_null_employee_maps_to_unknown_member(spark, shop):
    cube = Cube(build_landing_star(spark, shop(a_orders=[order(1, employee_id=None)])))
    request = CubeRequest(
        ["total_revenue"], ["employee_key", "employee_last_name", "job_title"]
    )
    assert rows(cube.answer(request)) == [
        (-1, "Unknown", "Unknown", 20),
        (1002, "Elm", "Seller", 9),
    ]


def test_drill_across_separates_same_name_members_and_leaves_unmatched_measures_null(
    spark, shop
):
    assert sorted(
        rows(
            Cube(build_landing_star(spark, shop())).drill_across(
                ["product_key", "product_name"]
            )
        )
    ) == [
        (1, "Tea", 1, 2, 20, None, None, None),
        (5, "Bread", None, None, None, 1, 7, 21),
        (1006, "Tea", 1, 1, 9, None, None, None),
    ]


def test_supports_slicing_on_null_member(spark, shop):
    request = CubeRequest(
        ["total_revenue"], ["customer_company"], {"customer_country": [None, "South"]}
    )
    assert rows(Cube(build_landing_star(spark, shop())).answer(request)) == [
        ("Birch", 9)
    ]


@pytest.mark.parametrize(
    ("ask", "complaint"),
    [
        (
            lambda cube: cube.group_measures(SALES, ["supplier_city"]),
            "sales measures are not related to supplier_city",
        ),
        (
            lambda cube: cube.group_measures(PURCHASES, [], {"customer_key": [1]}),
            "not related to customer_key",
        ),
        (
            lambda cube: cube.drill_across(["customer_country"]),
            "purchases measures are not related",
        ),
        (
            lambda cube: cube.drill_across(["supplier_key"]),
            "sales measures are not related",
        ),
        (lambda cube: cube.answer(CubeRequest(["profit"])), "profit"),
        (lambda cube: cube.answer(CubeRequest([])), "Choose measures"),
        (
            lambda cube: cube.answer(
                CubeRequest(["sales_lines"], ["year"], levels=[["month"]])
            ),
            "Subtotal levels",
        ),
    ],
)
def test_rejects_invalid_requests(spark, empty, ask, complaint):
    with pytest.raises(CubeRequestError, match=complaint):
        ask(Cube(build_landing_star(spark, empty)))


def test_processed_cube_matches_fact_table_queries(spark, awkward, store, tmp_path):
    plan = build_landing_star(spark, awkward)
    star = read_star_snapshot(rebuild_tables(plan, store))
    cube_store = TableStore(spark, str(tmp_path / "cube"))
    assert rows(process_cube(star, cube_store)) == rows(process_cube(star, cube_store))
    finest_grain_requests = [
        CubeRequest(list(group.measures), sorted(group.attributes))
        for group in (SALES, PURCHASES)
    ]
    for request in (SAMPLE_REQUEST, *finest_grain_requests):
        assert rows(open_cube(cube_store).answer(request)) == rows(
            Cube(plan).answer(request)
        )
    assert rows(cube_store.read("cube_dim_date")) == rows(
        dim_date(get_fact_dates(plan))
    )
    for dimension in DIMENSIONS:
        assert (
            cube_store.read(f"cube_{dimension.name}").count()
            == star.dimension(dimension).count() + 1
        )


def test_request_reads_smallest_covering_aggregate(spark, awkward, store):
    star = read_star_snapshot(rebuild_tables(build_landing_star(spark, awkward), store))

    def get_source_table(request: CubeRequest) -> str:
        result_df = open_cube(store).answer(request)
        assert rows(result_df) == rows(Cube(star).answer(request))
        (table,) = set(
            re.findall(r"/cube_(sales\w*)/", " ".join(result_df.inputFiles()))
        )
        return table

    process_cube(star, store, [["calendar_date", "customer_key"], ["year"]])
    measures = [*SALES.measures, "freight_with_tax"]
    assert get_source_table(CubeRequest(measures, ["year"])) == "sales_by_year"
    by_city = CubeRequest(measures, ["customer_city"], {"month": [10]})
    assert get_source_table(by_city) == "sales_by_calendar_date_customer_key"
    assert (
        get_source_table(CubeRequest(measures, ["year"], {"category": ["Cordials"]}))
        == "sales"
    )
    process_cube(star, store)
    assert get_source_table(CubeRequest(measures, ["year"])) == "sales"
    with pytest.raises(CubeRequestError, match="No measure group"):
        process_cube(star, store, [["customer_key", "supplier_key"]])


def test_drill_through_returns_stored_fact_rows_for_cell(spark, shop, store):
    landing = shop(
        a_orders=[order(1, employee_id=None)],
        a_order_details=[line(1, 1), line(2, 1, product_id=5)],
    )
    star = read_star_snapshot(rebuild_tables(build_landing_star(spark, landing), store))
    detail_df = drill_through(star, SALES, {"job_title": ["Unknown"]}, ["product_name"])
    assert rows(detail_df.select("product_name", "employee_key")) == [
        ("Bread", -1),
        ("Tea", -1),
    ]
    assert detail_df.columns == [*SALES.fact.column_names, "product_name"]
    with pytest.raises(CubeRequestError, match="supplier_city"):
        drill_through(star, SALES, {}, ["supplier_city"])


@pytest.mark.parametrize(
    ("keys", "complaint"),
    [
        ("1, 1, 1002", "primary_key"),
        ("1, 1002, NULL", "primary_key"),
        ("1", "foreign_key fact_sales.customer_key"),
    ],
)
def test_processing_fails_before_writing_on_key_violation(
    spark, shop, store, tmp_path, keys, complaint
):
    rebuild_tables(build_landing_star(spark, shop()), store)
    customer_df = store.read(DIM_CUSTOMER.name).limit(1).drop("customer_id")
    corrupted_df = DIM_CUSTOMER.typed(
        customer_df.selectExpr(f"explode(array({keys})) AS customer_id", "*")
    )
    store.replace(DIM_CUSTOMER.name, corrupted_df)
    with pytest.raises(CubeKeyError, match=complaint):
        process_cube(
            read_star_snapshot(store), TableStore(spark, str(tmp_path / "cube"))
        )
    assert not (tmp_path / "cube").exists()


def test_queries_stored_fact_row_by_surrogate_key(spark, shop, store):
    landing = shop(a_orders=[order(1, employee_id=None)])
    measures_df = cube_sales_line_measures(spark, landing, store.location)
    star = read_star_snapshot(store)
    columns = ["sales_key", "employee_key", "total_revenue"]
    assert rows(measures_df.select(*columns)) == [
        *rows(star.fact(SALES.fact).select(*columns)),
        (None, None, 29),
    ]

    key = star.fact(SALES.fact).where("total_revenue = 9").first().sales_key
    by_company = CubeRequest(
        ["freight_with_tax"], ["customer_company"], {"sales_key": [key]}
    )
    assert rows(Cube(star).answer(by_company)) == [("Birch", 550)]
    assert drill_through(star, SALES, {"sales_key": [key]}).first().total_revenue == 9
    for group_by in ([], ["sales_key"]):
        assert (
            Cube(star)
            .answer(CubeRequest(["sales_lines"], group_by, {"sales_key": [99]}))
            .isEmpty()
        )
    with pytest.raises(
        CubeRequestError, match="purchases measures are not related to sales_key"
    ):
        Cube(star).group_measures(PURCHASES, ["sales_key"])
    with pytest.raises(CubeRequestError, match="stored warehouse"):
        Cube(build_landing_star(spark, landing)).answer(by_company)
