"""Tests for physical plan properties that determine whether jobs scale to large, skewed tables."""

import re
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from starmart.cube.requests import Cube, CubeRequest
from starmart.deliveries.queries import conform_order_exports
from starmart.operators.keysets import build_key_sets
from starmart.plans.attributes import look_up
from starmart.plans.feeds import SALES_A, SALES_B
from starmart.plans.measures import REVENUE
from starmart.plans.star import StarPlan, build_landing_sales_view, build_landing_star
from starmart.quality.orphans import build_orphan_report
from starmart.quality.rejects import flag_rejected_lines
from starmart.schema import DIM_PRODUCT, FACT_SALES
from starmart.sources.landing import open_landing_sources
from starmart.sources.layouts import A_ORDER_DETAILS
from starmart.sources.store import TableStore
from starmart.warehouse.refresh import SALES_STAR, rebuild_tables
from starmart.warehouse.tables import read_star_snapshot
from tests.comparing import rows


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture(scope="module")
def warehouse(spark, sample, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    return read_star_snapshot(
        rebuild_tables(build_landing_star(spark, sample), store, SALES_STAR)
    )


def test_lines_are_aggregated_before_dimension_join(warehouse):
    plan = get_final_plan(
        Cube(warehouse).answer(CubeRequest(["total_revenue"], ["category"]))
    )
    assert plan.count("Join") == 1
    assert plan.index("Join") < plan.index("HashAggregate(keys=[product_key")


def test_fact_build_avoids_python_udfs_and_parses_each_key_once(spark, sample):
    plan = get_final_plan(
        build_landing_star(spark, sample).repaired(SALES_B).with_attributes()
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert re.search(r"SortMergeJoin \[order_id", plan)
    assert len(re.findall(r"try_cast\(order_date", plan)) == 1
    assert len(re.findall(r"substring_index\(customer_id", plan)) == 1


def get_shuffle_keys(plan: str) -> set[str]:
    """Return the first partitioning key of each hash shuffle in the plan."""
    return set(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


@pytest.mark.usefixtures("packed_keys")
def test_foreign_key_checks_avoid_shuffling_lines_when_dimensions_cannot_be_broadcast(
    spark, sample_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    plan = get_final_plan(
        build_landing_star(spark, sample_data("sf0.01")).fact(FACT_SALES)
    )
    assert get_shuffle_keys(plan) <= {"order_id", "status_id", "_entry"}


@pytest.mark.usefixtures("packed_keys")
def test_category_filter_does_not_shuffle_fact_rows(warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert get_shuffle_keys(
        get_final_plan(warehouse.view(FACT_SALES).slice("category", ["Cordials"]).rows)
    ) == {"_entry"}


def test_join_broadcasts_dimension_instead_of_lines(spark, sample_data):
    categorised_df = (
        build_landing_sales_view(spark, sample_data("sf0.01"))
        .select("category")
        .where("category IS NOT NULL")
    )
    plan = get_final_plan(categorised_df)
    assert "BuildLeft" not in plan and "status_id" not in plan


def test_key_set_is_broadcast_only_when_known_to_fit_threshold(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    ids_df = spark.range(100_000)
    key_sets = build_key_sets(
        {"dense": ids_df, "scattered": ids_df.selectExpr("id * 1000 AS id")}
    )
    assert "Broadcast" in get_final_plan(key_sets["dense"].keep(ids_df, "id"))
    assert "Broadcast" not in get_final_plan(key_sets["scattered"].keep(ids_df, "id"))


def test_lines_are_aggregated_by_order_before_header_join(spark, sample):
    plan = get_final_plan(
        build_landing_sales_view(spark, sample)
        .slice("category", ["Cordials"])
        .totals(["year"], {"sum": REVENUE})
    )
    assert (
        len(
            re.findall(
                r"HashAggregate\(keys=\[order_id#\d+L\], functions=\[partial_sum", plan
            )
        )
        == 2
    )


def test_export_files_use_predicate_pushdown_and_are_parsed_once(spark, sample):
    plan = get_final_plan(
        conform_order_exports(spark, sample).where("order_id IS NOT NULL")
    )
    assert "EqualTo(table_name,Orders)" in plan
    assert len(re.findall(r"regexp_extract_all\(content", plan)) == 1


@pytest.mark.parametrize(
    ("max_plain", "product"), [(1000, "product_key"), (0, "shiftright(product_key")]
)
def test_skewed_product_and_order_keys_are_split_when_broadcast_is_disabled(
    spark, sample_data, configure, monkeypatch, max_plain, product
):
    monkeypatch.setattr("starmart.operators.keysets.MAX_PLAIN_KEYS", max_plain)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    sources = open_landing_sources(spark, sample_data("sf0.01"))
    valid_line = StarPlan(sources).repaired(SALES_A).with_attributes().first()
    skewed_columns = {
        "product_id": expr(f"if(id % 3 = 0, {valid_line.product_key}, product_id)"),
        "order_id": expr(f"if(id % 3 = 1, {valid_line.order_id}, order_id)"),
    }
    details_df = (
        sources.raw(A_ORDER_DETAILS).repartition(16).withColumns(skewed_columns)
    )
    lines_df = (
        StarPlan(sources.replacing({A_ORDER_DETAILS: details_df}))
        .repaired(SALES_A)
        .with_attributes()
    )
    plan = get_final_plan(lines_df.groupBy("order_id").sum("total_revenue"))
    assert f"Join(skew=true) [{product}" in plan
    assert re.search(r"SortMergeJoin \[order_id#\w+, _share", plan)
    partition_sizes = count_rows_per_partition(lines_df)
    assert max(partition_sizes) < sum(partition_sizes) / 8


def inflate_table(landing_dir: str, table: str, num_copies: int) -> str:
    """Overwrite a single-row table with one small Parquet file containing `num_copies` copies of the row."""
    path = f"{landing_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).take(np.zeros(num_copies, int)), path)
    return landing_dir


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("table", ["a_order_details", "b_order_details", "b_orders"])
def test_many_duplicates_in_one_file_are_spread_across_partitions(spark, shop, table):
    partition_sizes = count_rows_per_partition(
        build_landing_star(spark, inflate_table(shop(), table, 600_000)).fact(
            FACT_SALES
        )
    )
    assert sum(partition_sizes) == 600_001 and max(partition_sizes) <= 200_000


def test_validation_of_many_lines_is_spread_across_partitions(spark, shop):
    flagged_df = flag_rejected_lines(
        build_landing_star(spark, inflate_table(shop(), "a_order_details", 600_000)),
        SALES_A,
    )
    assert max(count_rows_per_partition(flagged_df)) <= 200_000
    assert rows(flagged_df.groupBy("reason").count()) == [(None, 600_000)]


def test_duplicate_headers_are_preaggregated_for_totals_and_orphan_checks(spark, shop):
    plan = build_landing_star(spark, inflate_table(shop(), "b_orders", 600_000))
    assert rows(plan.view(FACT_SALES).contributions([], {"revenue": REVENUE})) == [
        (20,),
        (9 * 600_000,),
    ]
    assert build_orphan_report(plan).agg(F.max("lines_kept")).first()[0] == 600_001


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, tmp_path):
    with open(tmp_path / "a_order_details.parquet", "wb") as sparse_file:
        sparse_file.truncate(300 * 1024)
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset("spark.sql.shuffle.partitions")
    with mock.patch("starmart.session.BYTES_PER_PARTITION", 1024):
        for session in (spark, unconfigured_session):
            open_landing_sources(session, str(tmp_path))
    assert (
        spark.conf.get(conf_key, None),
        unconfigured_session.conf.get(conf_key),
    ) == (None, "300")


def test_dimension_lookup_splits_skewed_key_when_broadcast_is_disabled(
    spark, sample, configure, many_partitions
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    lines_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, id) AS product_key", "hash(id) x"
    )
    enriched_df = look_up(
        lines_df, DIM_PRODUCT, build_landing_star(spark, sample).members(DIM_PRODUCT)
    )
    partition_stats = (
        enriched_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("x"), F.max("product_name"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 50_000
