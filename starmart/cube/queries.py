"""Cube queries that run directly against a folder of landing tables.

Queries that need a stored warehouse use the one at `location` and build only its missing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.cube import calendar, members
from starmart.cube.model import MEASURE_GROUPS, PURCHASES, SALES, SALES_LINE_ATTRIBUTES
from starmart.cube.processing import open_cube, process_cube
from starmart.cube.requests import Cube, CubeRequest, drill_through, rollup_levels
from starmart.operators.conform import union_all
from starmart.plans.star import build_landing_star
from starmart.schema import FACT_SALES
from starmart.warehouse.refresh import SALES_STAR, get_or_create_warehouse
from starmart.warehouse.tables import read_star_snapshot

SAMPLE_REQUEST = CubeRequest(
    measures=(
        "total_revenue",
        "order_count",
        "freight_with_tax",
        "total_purchase_cost",
    ),
    by=("year", "category", "job_title"),
    where={"quarter_of_year": (3, 4)},
    levels=rollup_levels(("year", "category", "job_title")),
)
SAMPLE_AGGREGATION = ("year", "quarter_of_year", "category", "job_title")
SAMPLE_SLICE = {"quarter_of_year": [4], "category": ["Cordials", "Flatbreads"]}

# Column aliases for results that contain a single measure group.
_SALES_COLUMN_ALIASES = {
    "sales_lines": "line_count",
    "sold_quantity": "quantity",
    "customer_country": "country_region",
}
_PURCHASE_COLUMN_ALIASES = {
    "purchase_lines": "line_count",
    "purchased_quantity": "quantity",
}


def cube_process(
    spark: SparkSession, landing: str, location: str | None = None
) -> DataFrame:
    """Process the cube from the stored warehouse, and summarise the stored leaf cells."""
    store = get_or_create_warehouse(spark, landing, location)
    return process_cube(read_star_snapshot(store), store)


def cube_adhoc_request(
    spark: SparkSession, landing: str, request: CubeRequest = SAMPLE_REQUEST
) -> DataFrame:
    """Run an ad hoc cube request. The default compares sales with purchases over Q3 and Q4, with subtotals."""
    return _build_cube(spark, landing).answer(request)


def cube_aggregated_request(
    spark: SparkSession,
    landing: str,
    location: str | None = None,
    request: CubeRequest = SAMPLE_REQUEST,
) -> DataFrame:
    """Process the cube with a quarterly aggregation by category and job title, then run a request against it."""
    store = get_or_create_warehouse(spark, landing, location)
    process_cube(read_star_snapshot(store), store, [SAMPLE_AGGREGATION])
    return open_cube(store).answer(request)


def dim_date(spark: SparkSession, landing: str) -> DataFrame:
    """Build the date dimension covering the date range of both fact tables."""
    return calendar.dim_date(
        calendar.get_fact_dates(build_landing_star(spark, landing))
    )


def cube_sales_slice(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate Q4 sales of cordials and flatbreads by year, customer country and job title."""
    cells = _build_cube(spark, landing).group_measures(
        SALES, ["year", "customer_country", "job_title"], SAMPLE_SLICE
    )
    return cells.withColumnsRenamed(_SALES_COLUMN_ALIASES)


def cube_drill_through(spark: SparkSession, landing: str) -> DataFrame:
    """Drill through to the Q4 sales lines for cordials and flatbreads, with customer and product names."""
    return drill_through(
        build_landing_star(spark, landing),
        SALES,
        SAMPLE_SLICE,
        ["customer_company", "product_name"],
    )


def cube_purchase_measures(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate the purchase measures by supplier, product category and year."""
    cells = _build_cube(spark, landing).group_measures(
        PURCHASES, ["supplier_key", "category", "year", "supplier_company"]
    )
    return cells.withColumnsRenamed(
        {
            **_PURCHASE_COLUMN_ALIASES,
            "supplier_key": "supplier_id",
            "supplier_company": "company",
        }
    )


def cube_calendar_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Roll up both measure groups by day, month, quarter and year, with grand totals."""
    cube = _build_cube(spark, landing)
    return union_all(
        cube.calendar_rollup(
            [group.line_count, group.quantity, group.unit_value, group.fact.amount]
        )
        .toDF(
            "period",
            "level",
            "period_start",
            "line_count",
            "quantity",
            "sum_unit_value",
            "amount",
        )
        .selectExpr(f"'{group.name}' AS measure_group", "*")
        for group in MEASURE_GROUPS
    )


def cube_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate the sales measures over all 16 grouping sets of year, category, country and job title."""
    cells = _build_cube(spark, landing).cells(
        SALES, ["year", "category", "customer_country", "job_title"]
    )
    return cells.withColumnsRenamed(_SALES_COLUMN_ALIASES)


def cube_dimension_members(spark: SparkSession, landing: str) -> DataFrame:
    """List the distinct members of every dimension attribute, for browsing and slicers."""
    return members.dimension_members(build_landing_star(spark, landing))


def cube_unknown_member(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate sales by employee, assigning lines without an employee to the Unknown member."""
    cells = _build_cube(spark, landing).group_measures(
        SALES, ["employee_key", "employee_last_name"]
    )
    return cells.withColumnsRenamed(
        {
            **_SALES_COLUMN_ALIASES,
            "employee_key": "employee_id",
            "employee_last_name": "caption",
        }
    )


def cube_sales_line_members(spark: SparkSession, landing: str) -> DataFrame:
    """List sales lines with a deterministic, sequential surrogate key and their customer, employee and product keys."""
    return members.sales_line_members(
        build_landing_star(spark, landing).fact(FACT_SALES)
    )


def cube_sales_line_measures(
    spark: SparkSession, landing: str, location: str | None = None
) -> DataFrame:
    """Return all sales measures for each stored line by surrogate key, plus a grand total."""
    cube = Cube(
        read_star_snapshot(
            get_or_create_warehouse(spark, landing, location, SALES_STAR)
        )
    )
    measures = [*SALES.measures, "freight_with_tax"]
    lines = cube.answer(CubeRequest(measures, list(SALES_LINE_ATTRIBUTES))).selectExpr(
        "'line' AS level", "*"
    )
    grand_total = cube.answer(CubeRequest(measures)).selectExpr("'all' AS level", "*")
    return union_all([lines, grand_total]).withColumnsRenamed(
        _SALES_COLUMN_ALIASES | SALES_LINE_ATTRIBUTES
    )


def cube_drill_across(spark: SparkSession, landing: str) -> DataFrame:
    """Compare sales and purchases by product, job title and year."""
    cells = _build_cube(spark, landing).drill_across(
        ["product_key", "job_title", "year", "product_name"]
    )
    return cells.withColumnRenamed("product_key", "product_id")


def cube_calculated_measures(spark: SparkSession, landing: str) -> DataFrame:
    """Compute order count and freight with tax per customer, by month, by year and for all time."""
    measures = ["order_count", "freight_cost", "freight_with_tax"]
    cells = _build_cube(spark, landing).calendar_rollup(
        measures, ["year", "month"], within=["customer_key"]
    )
    return cells.selectExpr("customer_key AS customer_id", "period", *measures)


def _build_cube(spark: SparkSession, landing: str) -> Cube:
    return Cube(build_landing_star(spark, landing))
