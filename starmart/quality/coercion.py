"""Count the values that lenient parsing silently coerces to null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from starmart.functions.aggregates import total
from starmart.operators.conform import FieldParser, union_all
from starmart.session import create_local_dataframe
from starmart.sources.layouts import INTEGER, ID, TIMESTAMP, NUMBER

_ORDER_LINE_PARSERS = {"quantity": INTEGER, "unit_price": NUMBER, "discount": NUMBER}

# The string columns that the load parses, by landing table.
CONVERTED_COLUMNS: dict[str, dict[str, FieldParser]] = {
    "a_products": {
        "standard_cost": NUMBER,
        "list_price": NUMBER,
        "reorder_level": INTEGER,
    },
    "a_orders": {"order_date": TIMESTAMP, "shipping_fee": NUMBER},
    "a_order_details": _ORDER_LINE_PARSERS,
    "a_purchase_orders": {"creation_date": TIMESTAMP},
    "a_purchase_details": {"quantity": INTEGER, "unit_cost": NUMBER},
    "b_products": {"unit_price": NUMBER, "reorder_level": INTEGER},
    "b_contacts": {"id": ID},
    "b_orders": {
        "customer_id": ID,
        "employee_id": ID,
        "order_date": TIMESTAMP,
        "freight": NUMBER,
    },
    "b_order_details": _ORDER_LINE_PARSERS,
}


def count_coercion_losses(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Mapping[str, FieldParser]] = CONVERTED_COLUMNS,
) -> DataFrame:
    """Return total, null and unparseable row counts and the most frequent unparseable value, per table and column.

    Each table is scanned once. Parseable values are replaced with null before the shuffle, so partial aggregation
    reduces all valid rows in a task to one.
    """
    counts = union_all(
        _counted(tables[table], table, parsers) for table, parsers in columns.items()
    )
    value_counts = counts.groupBy("table_name", "column_name", "unreadable").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("nulls").alias("nulls")
    )
    table_columns = [
        (table, name) for table, parsers in columns.items() for name in parsers
    ]
    all_columns_df = create_local_dataframe(
        value_counts.sparkSession,
        table_columns,
        "table_name string, column_name string",
    )
    frequency_sort_key = expr(
        "if(unreadable IS NULL, NULL, struct(-occurrences, unreadable))"
    )
    return (
        union_all([all_columns_df, value_counts])
        .groupBy("table_name", "column_name")
        .agg(
            total("occurrences", "bigint").alias("total_rows"),
            total("nulls", "bigint").alias("null_rows"),
            total(expr("if(unreadable IS NULL, 0, occurrences)"), "bigint").alias(
                "unreadable_rows"
            ),
            F.min(frequency_sort_key)["unreadable"].alias("commonest_unreadable"),
        )
    )


def _counted(
    df: DataFrame, table: str, parsers: Mapping[str, FieldParser]
) -> DataFrame:
    """Count unparseable values and nulls per column. `unreadable` is null for null and parseable values."""
    unparseable_exprs = (
        when(parser.parse(name).isNull(), col(name)).alias(name)
        for name, parser in parsers.items()
    )
    null_count_exprs = (
        count_if(isnull(name)).alias(f"null_{name}") for name in parsers
    )
    counts = df.groupBy(*unparseable_exprs).agg(
        count("*").alias("occurrences"), *null_count_exprs
    )
    stack_args = ", ".join(f"'{name}', {name}, null_{name}" for name in parsers)
    stack_expr = (
        f"stack({len(parsers)}, {stack_args}) AS (column_name, unreadable, nulls)"
    )
    return counts.selectExpr(f"'{table}' AS table_name", "occurrences", stack_expr)
