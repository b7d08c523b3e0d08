"""Tests for CSV file ingestion. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from starmart.deliveries import extract, products
from starmart.deliveries.customers import merge_customer_files
from starmart.deliveries.orders import conform_order_records
from starmart.functions.csv_text import NULL_MARKERS
from starmart.plans.star import build_landing_star
from starmart.schema import DIM_CUSTOMER
from starmart.session import create_local_dataframe
from starmart.sources.landing import LANDING_SCHEMAS, open_landing_sources
from starmart.sources.layouts import A_PRODUCTS
from starmart.warehouse.refresh import rebuild_tables
from tests.comparing import rows
from tests.landings import make_delivery_record


@pytest.fixture
def files(spark):
    return lambda *deliveries: create_local_dataframe(
        spark, (file.values() for file in deliveries), LANDING_SCHEMAS["export_files"]
    )


def test_file_report_classifies_each_file(files):
    unreadable = ("unreadable", None, None, None)
    cases = {
        None: ("missing", None, None, None),
        "": unreadable,
        "\r\n\n": unreadable,
        'a,b\n1,"open\n2,3': unreadable,
        'a,b\n"x"y,2\n3,4': unreadable,
        '"a" ,b': unreadable,
        "a,b\n1,2,": unreadable,
        "a,b": ("ok", False, ["a", "b"], 0),
        '\n"",a,"b ""c"""\r\n\r\n0\r\n1,5" nail,x\ry': ("ok", True, ["a", 'b "c"'], 2),
        'NA\n""\n \n': ("ok", False, ["NA"], 2),
    }
    report_df = extract.build_file_report(
        files(*(make_delivery_record(n, content) for n, content in enumerate(cases)))
    )
    assert rows(report_df) == [
        (n, *expected) for n, expected in enumerate(cases.values())
    ]


def test_csv_writer_output_round_trips(files):
    rng = random.Random(5)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "NA",
        "\\",
        "'",
        "\U0001f600",
    ]
    deliveries, expected = [], []
    for file_id in range(60):
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in "xyz"]
            for _ in range(8)
        ]
        buffer = io.StringIO(newline="")
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(["xyz", *records])
        deliveries.append(make_delivery_record(file_id, buffer.getvalue()))
        for record_no, record in enumerate(records, 1):
            values = [None if value in NULL_MARKERS else value for value in record]
            expected += [
                (file_id, record_no, n + 1, "xyz"[n], value)
                for n, value in enumerate(values)
            ]
    assert sorted(rows(extract.explode_fields(files(*deliveries)))) == expected


def test_large_fields_and_files_are_not_truncated(files):
    long_field = 'say ""hi"",\n' * 100_000
    content = f'a,b\n"{long_field}",end\n' + "1,2\n" * 50_000
    fields_df = extract.explode_fields(files(make_delivery_record(1, content)))
    assert rows(fields_df.selectExpr("max(record_no)", "max(length(field_value))")) == [
        (50_001, 1_000_000)
    ]


def test_null_value_does_not_fall_back_to_next_header_alias(files):
    with_freight = make_delivery_record(
        1, "Shipping Fee,Freight,OrderID,OrderID\n600,NA,1,2", "B/Orders"
    )
    without_freight = make_delivery_record(
        2, ",Order ID,Status Name\n0,3.0,open\n1", "B/Orders"
    )
    orders_df = conform_order_records(files(with_freight, without_freight)).select(
        "file_id", "order_id", "freight_cost", "order_status"
    )
    assert rows(orders_df) == [
        (1, 1, None, "Unknown"),
        (2, 3, 0, "open"),
        (2, None, 0, None),
    ]


def test_source_a_product_file_with_missing_columns_is_reported_and_skipped(
    spark, shop, files
):
    files_df = files(
        make_delivery_record(
            1,
            ",ID,Product Code,Product Name,Category,List Price\n0,1,a,b,c,2",
            "A/Products",
        )
    )
    assert rows(extract.find_incomplete_files(files_df, A_PRODUCTS)) == [
        (1, ["Standard Cost", "Reorder Level"])
    ]
    assert products.conform_product_records(
        files_df, open_landing_sources(spark, shop())
    ).isEmpty()


def test_file_staging_is_all_or_nothing_and_idempotent(spark, shop, store, files):
    contents = ["1,a\n2,b", "1,a\n1.0,b\n2,c", f"3,{'x' * 101}\n4,d", "5,e"]
    deliveries = [
        make_delivery_record(n, f"ProductID,ProductName\n{content}")
        for n, content in enumerate(contents)
    ]
    sources = open_landing_sources(spark, shop())
    products.load_valid_files(
        products.conform_product_records(files(*deliveries[:3]), sources), store
    )
    report_df = products.load_valid_files(
        products.conform_product_records(files(*deliveries), sources), store
    )
    assert rows(report_df) == [
        (0, 2, 0, 0, "loaded", 2),
        (1, 3, 2, 0, "blocked", 0),
        (2, 2, 0, 1, "blocked", 0),
        (3, 1, 0, 0, "loaded", 1),
    ]


def test_price_history_is_ordered_by_export_time_not_arrival(spark, shop, files):
    days_and_prices = [(9, "5"), (1, "5"), (2, "5.0"), (4, "6"), (4, "7"), (6, "tbc")]
    deliveries = (
        make_delivery_record(n, f"ProductID,UnitPrice\n1,{price}", day=day)
        for n, (day, price) in enumerate(days_and_prices)
    )
    history_df = products.build_price_history(
        products.conform_product_records(
            files(*deliveries), open_landing_sources(spark, shop())
        )
    )
    jan_1, jan_4, jan_9 = (datetime(2026, 1, day) for day in (1, 4, 9))
    assert rows(history_df) == [
        ("B", 1, 1, 5, jan_1, jan_4),
        ("B", 1, 2, 7, jan_4, jan_9),
        ("B", 1, 3, 5, jan_9, None),
    ]


def test_customer_merge_is_idempotent_and_ignores_stale_updates(
    spark, shop, store, files
):
    rebuild_tables(build_landing_star(spark, shop()), store, [DIM_CUSTOMER])
    newer = make_delivery_record(
        1,
        "CustomerID,Company,City\n1,Birch & Co,NULL\n2,Cedar,Ford\nXY,Lost,Ford",
        "B/Customers",
        day=9,
    )
    older = make_delivery_record(2, "CustomerID,Company\n1,Stale", "B/Customers", day=1)
    merged = rows(merge_customer_files(files(newer), store))
    assert merged == [
        (1, "Alder", None, None, "Ford", "North", "unchanged"),
        (1002, "Birch & Co", "", "", None, "", "updated"),
        (1003, "Cedar", "", "", "Ford", "", "inserted"),
    ]
    for delivery in (older, newer):
        assert rows(merge_customer_files(files(delivery), store)) == [
            (*member[:-1], "unchanged") for member in merged
        ]
