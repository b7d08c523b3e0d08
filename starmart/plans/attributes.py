"""Dimension attributes and the lookups that add them to fact rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from starmart.functions.text import full_name
from starmart.plans.dimensions import placeholder_employee
from starmart.schema import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    Dimension,
)


def _person_attributes(role: str) -> dict[str, str]:
    return {
        f"{role}_{column}": column
        for column in ("company", "first_name", "last_name", "name")
    }


def _company_attributes(role: str) -> dict[str, str]:
    return {
        **_person_attributes(role),
        f"{role}_city": "city",
        f"{role}_country": "country_region",
    }


# For each dimension, maps attribute names in views to their source columns. `name` is the full name.
DIMENSION_ATTRIBUTES: dict[Dimension, dict[str, str]] = {
    DIM_PRODUCT: {column: column for column in DIM_PRODUCT.value_names},
    DIM_CUSTOMER: _company_attributes("customer"),
    DIM_SUPPLIER: _company_attributes("supplier"),
    DIM_EMPLOYEE: {**_person_attributes("employee"), "job_title": "job_title"},
}
DIMENSION_BY_ATTRIBUTE = {
    name: dimension
    for dimension, names in DIMENSION_ATTRIBUTES.items()
    for name in names
}


def get_required_dimensions(attributes: Iterable[str]) -> list[Dimension]:
    """Return the dimensions to join, fewest requested attributes first, to keep rows narrow in the earlier joins."""
    attribute_counts = Counter(
        DIMENSION_BY_ATTRIBUTE[name]
        for name in attributes
        if name in DIMENSION_BY_ATTRIBUTE
    )
    return sorted(attribute_counts, key=attribute_counts.get)


def select_member_attributes(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Select each member's key, aliased to the foreign key name, and all of its attributes."""
    if "name" in DIMENSION_ATTRIBUTES[dimension].values():
        members = members.withColumn("name", full_name("first_name", "last_name"))
    attributes = (
        f"{column} AS {name}"
        for name, column in DIMENSION_ATTRIBUTES[dimension].items()
    )
    return members.selectExpr(
        f"{dimension.key} AS {dimension.foreign_key}", *attributes
    )


def look_up(df: DataFrame, dimension: Dimension, members: DataFrame) -> DataFrame:
    """Add or replace all of a dimension's attributes; Spark prunes the unused ones.

    Employees missing from `members` get placeholder attributes.
    """
    key = dimension.foreign_key
    attributes = select_member_attributes(dimension, members)
    df = df.drop(*DIMENSION_ATTRIBUTES[dimension])
    if dimension is not DIM_EMPLOYEE:
        return df.join(attributes, key, "left")
    placeholders = placeholder_employee(col(key))
    placeholders["name"] = full_name(
        placeholders["first_name"], placeholders["last_name"]
    )
    is_orphan = expr(f"_listed IS NULL AND {key} IS NOT NULL")
    filled_attributes = {
        name: when(is_orphan, placeholders[column]).otherwise(col(name))
        for name, column in DIMENSION_ATTRIBUTES[dimension].items()
    }
    return (
        df.join(attributes.withColumn("_listed", lit(True)), key, "left")
        .withColumns(filled_attributes)
        .drop("_listed")
    )
