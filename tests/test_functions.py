"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, struct

from starmart.functions import money, text
from starmart.functions.aggregates import safe_ratio
from starmart.functions.dates import CALENDAR_ATTRIBUTES, date_parts
from starmart.functions.parsing import (
    lenient_integer,
    lenient_number,
    lenient_timestamp,
)
from starmart.session import create_local_dataframe

D = Decimal
MAX_DECIMAL = D("99999999999999.9999")


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column, or a dict of columns, maps each key of `cases` to its value."""

    def assert_cases(column, cases: dict, schema: str = "x string") -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        column = struct(*column.values()) if isinstance(column, dict) else column
        actual = [
            row[0]
            for row in create_local_dataframe(spark, inputs, schema)
            .select(column)
            .collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_lenient_number_parses_and_rounds_half_away_from_zero(check):
    valid = {
        "14.0": 14,
        " -3.5 ": D("-3.5"),
        ".5": D("0.5"),
        "5.": 5,
        "5e-02": D("0.05"),
        "+1E3": 1000,
    }
    rounded = {
        "0.00005": D("0.0001"),
        "-0.00005": D("-0.0001"),
        "0.000049999": 0,
        "0.15000000596046448": D("0.15"),
    }
    extreme = {
        str(MAX_DECIMAL): MAX_DECIMAL,
        "0e99": 0,
        "1e-999999999": 0,
        "0." + "0" * 60 + "1e61": 1,
    }
    check(lenient_number("x"), valid | rounded | extreme)


def test_lenient_number_returns_null_on_invalid_input_or_overflow(check):
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "$12.50",
        "1,250.00",
        "10%",
        "1 2",
        "\t1",
        "1\n",
        "١٢",
        "1d",
        "1e",
    ]
    out_of_range = ["1e14", "99999999999999.99995", "1e999999999"]
    check(lenient_number("x"), dict.fromkeys(invalid + out_of_range))


def test_lenient_integer_accepts_integers_in_any_notation(check):
    valid = {
        "7": 7,
        "2.0": 2,
        " 0012 ": 12,
        "-5.": -5,
        "1.2e1": 12,
        "1200e-2": 12,
        ".0": 0,
        "0e77": 0,
        "+3": 3,
    }
    invalid = dict.fromkeys(
        ["2.5", "2.00001", "2." + "0" * 40 + "1", "1e-30", "12e-1", "ABCDE", "", None]
    )
    check(
        lenient_integer("x"),
        valid | invalid | {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )
    check(
        lenient_integer("x", "int"),
        {"2147483647": 2**31 - 1, "2147483648": None, "3e9": None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsers_match_python_decimal_on_random_strings(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(1)
    inputs = {
        "".join(rng.choices("0001599..e-+ ", k=rng.randint(1, 9))) for _ in range(6000)
    }
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    values = {raw: D(raw) for raw in inputs if number_pattern.fullmatch(raw)}
    decimals = {
        raw: v.quantize(D("0.0001"), ROUND_HALF_UP)
        for raw, v in values.items()
        if v.copy_abs() <= MAX_DECIMAL
    }
    integers = {
        raw: int(v)
        for raw, v in values.items()
        if v.copy_abs() < 2**63 and v == v.to_integral_value()
    }
    check(lenient_number("x"), dict.fromkeys(inputs) | decimals)
    check(lenient_integer("x"), dict.fromkeys(inputs) | integers)


def test_lenient_timestamp_accepts_only_valid_values_in_default_formats(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 1753-01-01 23:59:59 ": datetime(1753, 1, 1, 23, 59, 59),
    }
    invalid = [
        "2023-02-30",
        "0000-00-00",
        "1752-12-31",
        "2024",
        "2024-1-5",
        "pending",
        "2024-01-05T10:00:00",
    ]
    invalid += [
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05 10:00:00.5",
        "2024-01-05 10:00:00Z",
        None,
    ]
    check(lenient_timestamp("x"), valid | dict.fromkeys(invalid))


def test_lenient_timestamp_accepts_additional_formats(check):
    cases = {
        "05.01.2024": datetime(2024, 1, 5),
        "2024-01-06": datetime(2024, 1, 6),
        "soon": None,
    }
    check(lenient_timestamp("x", ["dd.MM.yyyy"]), cases)


def test_revenue_is_rounded_once_and_overflows_to_null(check):
    cases = {
        (D(10), 3, D("0.1")): 27,
        (D(10), 3, None): 30,
        (D("0.0001"), 1, D("0.5001")): 0,
        (D("0.0001"), -1, D("0.5")): D("-0.0001"),
        (None, 0, D(0)): None,
        (D(10), None, D(0)): None,
        (MAX_DECIMAL, 2, D(0)): None,
        (MAX_DECIMAL, 2, D("0.5")): MAX_DECIMAL,
        (MAX_DECIMAL, 0, -MAX_DECIMAL): 0,
    }
    check(
        money.line_revenue("p", "q", "d"),
        cases,
        "p decimal(18,4), q int, d decimal(18,4)",
    )


def test_purchase_cost(check):
    cases = {(D("2.5"), 4): 10, (D(1), None): None, (MAX_DECIMAL, 2): None}
    check(money.purchase_cost("c", "q"), cases, "c decimal(18,4), q int")


def test_freight_is_taxed_at_or_above_threshold(check):
    schema = "x decimal(18,4)"
    check(
        money.freight_tax_rate("x"),
        {D("499.9999"): 0.0, D(500): 0.1, None: 0.0},
        schema,
    )
    check(money.freight_tax_rate("x", 100, D("0.2")), {D(99): 0.0, D(100): 0.2}, schema)
    amounts = {
        D("499.99"): (0, D("499.99")),
        D("500.0001"): (D("50.00001"), D("550.00011")),
        None: (0, None),
    }
    check(money.freight_tax_amounts("x"), amounts, schema)


def test_contact_names_split_on_unicode_whitespace(check):
    cases = {
        "Ana de la Cruz": ("Ana", "Cruz"),
        "Mono": ("Mono", "Mono"),
        "\tAl Bo ": ("Al", "Bo"),
    }
    check(
        text.split_contact_name("x"), cases | {"  ": (None, None), None: (None, None)}
    )


def test_full_name_propagates_null(check):
    check(
        text.full_name("a", "b"),
        {("Al", "Bo"): "Al Bo", ("Al", None): None, ("", ""): " "},
        "a string, b string",
    )


def test_delivery_status_matches_substrings(check):
    delivered = dict.fromkeys(
        ["SHIPPED", "Not Shipped", "Incomplete", "x\nundelivered"], (1, "Delivered")
    )
    check(
        text.delivery_status("x"),
        delivered | dict.fromkeys(["Closed", "", None], (0, "Not Delivered")),
    )
    check(text.is_delivered("x", "^closed$"), {"Closed": 1, "Shipped": 0})


def test_company_name_and_phone_normalization(check):
    check(
        text.normalize_company_name("x"),
        {"  ÖAK   Inn, Ltd ": "öak inn, ltd", "a\tb": "a\tb", "  ": None, None: None},
    )
    check(
        text.normalize_phone("x"),
        {"(000) 123-4567": "0001234567", "123456789": None, None: None},
    )


def test_calendar_attributes_for_leap_day(check):
    labels = (date(2024, 2, 29), 2024, 2, "February", "02/2024")
    period_starts = (date(2024, 1, 1), date(2024, 1, 1), date(2024, 2, 1))
    expected = {
        datetime(2024, 2, 29, 17, 3, 55): (*labels, *period_starts, 60, 60, 29, 2, 2, 1)
    }
    check(date_parts("x", CALENDAR_ATTRIBUTES), expected, "x timestamp_ntz")


def test_safe_ratio_rounds_half_to_even(check):
    rate = safe_ratio(col("a"), col("b"), 100, digits=1)
    check(
        rate,
        {(1, 16): 6.2, (3, 16): 18.8, (23, 2000): 1.2, (1, 3): 33.3, (0, 0): 0.0},
        "a bigint, b bigint",
    )
