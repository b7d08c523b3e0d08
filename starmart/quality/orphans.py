"""Detect orphans: foreign keys in the unrepaired order lines that match no dimension member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    when,
)

from starmart.functions.aggregates import total
from starmart.operators.conform import join_lines_to_headers, union_all
from starmart.operators.integrity import flag_orphans
from starmart.operators.ranking import top_n_per_group
from starmart.plans.dimensions import MEMBER_EXPORTS
from starmart.plans.feeds import FEEDS, Feed, count_header_copies
from starmart.plans.star import StarPlan
from starmart.schema import (
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    FACTS,
    Dimension,
)
from starmart.scratch import checkpoint
from starmart.session import create_local_dataframe

_CHECK_COLUMNS = ("fact_name", "key_column")


def find_orphan_keys(plan: StarPlan) -> DataFrame:
    """Return each orphan by `fact_name`, `key_column` and `key_value`, with the affected `line_count`.

    Each key column is checked independently across all lines. Placeholders do not count as members.
    """
    orphans = _evaluate_orphan_checks(plan).where("orphan IS NOT NULL")
    return orphans.groupBy(*_CHECK_COLUMNS, expr("orphan AS key_value")).agg(
        F.sum("lines").alias("line_count")
    )


def build_orphan_report(plan: StarPlan, max_examples: int = 10) -> DataFrame:
    """Summarize the six foreign key repairs applied in sequence, with one row per check.

    For each fact, the employee is checked first, then the customer or supplier, then the product. Each check
    sees only the lines kept by earlier checks. Orphan employee keys get placeholder members instead of dropping
    lines, so those found in sales are not reported again for purchases.
    """
    check_results = _evaluate_orphan_checks(plan).where("reached")
    line_counts = check_results.groupBy(*_CHECK_COLUMNS, "orphan", "dropped").agg(
        F.sum("lines").alias("lines")
    )
    seen_in_sales = F.max(col("fact_name") == FACT_SALES.role).over(
        Window.partitionBy("key_column", "orphan")
    )
    has_placeholder = seen_in_sales & expr(
        f"NOT dropped AND fact_name <> '{FACT_SALES.role}'"
    )
    line_counts = checkpoint(
        line_counts.withColumn("orphan", when(~has_placeholder, col("orphan")))
    )

    smallest_orphans = top_n_per_group(
        line_counts.where("orphan IS NOT NULL"),
        max_examples,
        _CHECK_COLUMNS,
        ["orphan"],
    )
    checks = [(fact.role, dim.foreign_key) for fact in FACTS for dim in fact.dimensions]
    all_checks_df = create_local_dataframe(
        plan.spark, checks, "fact_name string, key_column string"
    )
    return (
        union_all(
            [
                all_checks_df,
                line_counts,
                smallest_orphans.selectExpr(*_CHECK_COLUMNS, "orphan AS example"),
            ]
        )
        .groupBy(*_CHECK_COLUMNS)
        .agg(
            count("orphan").alias("orphan_count"),
            sort_array(collect_list("example")).alias("smallest_orphans"),
            total(expr("if(dropped, lines, 0)"), "bigint").alias("lines_dropped"),
            total(expr("if(dropped, 0, lines)"), "bigint").alias("lines_kept"),
        )
    )


def _evaluate_orphan_checks(plan: StarPlan) -> DataFrame:
    """Return each check's result per group of `lines`: the `orphan` key, if any, and whether they are `dropped`.

    `reached` is false for lines that an earlier check in the load would have dropped.
    """
    orphans = union_all(_count_orphans_per_order(plan, feed) for feed in FEEDS)
    line_counts = orphans.groupBy(
        "fact_name", "party_column", "employee", "party", "product"
    ).agg(expr("sum(lines) lines"))
    stack_expr = """stack(3,
        'employee_key', employee, false,               true,
        party_column,   party,    party IS NOT NULL,   true,
        'product_key',  product,  product IS NOT NULL, party IS NULL
    ) AS (key_column, orphan, dropped, reached)"""
    return line_counts.selectExpr("fact_name", "lines", stack_expr)


def _count_orphans_per_order(plan: StarPlan, feed: Feed) -> DataFrame:
    """Count each order's `lines` by orphan `employee`, `party` and `product` key. Valid keys are set to null."""
    party = feed.fact.party

    def nullify_valid_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
        key = dimension.foreign_key
        flagged_df = flag_orphans(df, key, plan.keys.of(dimension), "is_orphan")
        return flagged_df.withColumn(key, expr(f"if(is_orphan, {key}, NULL)")).drop(
            "is_orphan"
        )

    headers = nullify_valid_keys(
        nullify_valid_keys(plan.headers(feed), DIM_EMPLOYEE), party
    )
    headers = count_header_copies(
        feed, headers.select("order_id", "employee_key", party.foreign_key)
    )
    details = (
        nullify_valid_keys(plan.details(feed), DIM_PRODUCT)
        .groupBy("order_id", "product_key")
        .count()
    )
    return join_lines_to_headers(details, headers, "order_id").selectExpr(
        f"'{feed.fact.role}' AS fact_name",
        f"'{party.foreign_key}' AS party_column",
        "employee_key AS employee",
        f"{party.foreign_key} AS party",
        "product_key AS product",
        "count * header_copies AS lines",
    )


def count_dimension_key_errors(plan: StarPlan) -> DataFrame:
    """Count the key errors per dimension that would stop cube processing if the sources were loaded unrepaired.

    `null_keys` counts raw members with a null or unparseable ID, `duplicate_keys` counts IDs duplicated within
    a source system, and `missing_keys` counts distinct orphan keys across both facts.
    """
    source_ids = union_all(
        plan.sources.read(export, dim.key).selectExpr(
            f"'{dim.foreign_key}' AS key_column",
            f"'{export.system}' AS system",
            f"{dim.key} AS id",
        )
        for dim in DIMENSIONS
        for export in MEMBER_EXPORTS[dim]
    )
    id_counts = source_ids.groupBy("key_column", "system", "id").agg(
        count("*").alias("members")
    )
    missing_keys = find_orphan_keys(plan).select("key_column", "key_value").distinct()
    dimension_rows = [(dim.foreign_key, dim.role) for dim in DIMENSIONS]
    all_dimensions_df = create_local_dataframe(
        plan.spark, dimension_rows, "key_column string, dimension string"
    )
    error_counts = (
        union_all([all_dimensions_df, id_counts, missing_keys])
        .groupBy("key_column")
        .agg(
            any_value("dimension", True).alias("dimension"),
            total(expr("if(id IS NULL, members, 0)"), "bigint").alias("null_keys"),
            count_if(expr("id IS NOT NULL AND members > 1")).alias("duplicate_keys"),
            count("key_value").alias("missing_keys"),
        )
    )
    has_errors = expr("null_keys + duplicate_keys + missing_keys > 0")
    return error_counts.drop("key_column").withColumn("stops_processing", has_errors)
