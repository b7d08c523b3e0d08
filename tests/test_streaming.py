"""Tests that streams recover correctly from two failures: one before a batch commit and one just after."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starmart.definitions import inline_dependencies, get_sql_definition
from starmart.files import Folder
from starmart.plans.feeds import FEEDS
from starmart.plans.star import StarPlan
from starmart.schema import DIM_EMPLOYEE, FACT_SALES
from starmart.sources.landing import open_landing_sources
from starmart.streaming import products, purchases, sales
from starmart.streaming.batches import Inbox
from starmart.warehouse.refresh import rebuild_tables
from tests.comparing import assert_matches_sql, run_reference_query, rows
from tests.landings import make_edge_case_tables, make_delivery_record, write_table
from tests.stopping import inject_failure


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Run a stream three times with one new batch per table each time, injecting failures into the first two runs."""

    def run(start_stream, batches_by_table: dict[str, list[list[dict]]]) -> None:
        def ingest_batch(batch_index: int) -> None:
            for table, batches in batches_by_table.items():
                write_table(
                    tmp_path / table / f"{batch_index}.parquet",
                    table,
                    batches[batch_index],
                )
            start_stream(
                Inbox(spark, str(tmp_path), files_per_batch=1)
            ).awaitTermination()

        with pytest.raises(StreamingQueryException, match="Stop"), inject_failure(
            Folder, "create_text"
        ):
            ingest_batch(0)
        with pytest.raises(StreamingQueryException, match="Stop"), inject_failure(
            Folder, "create_text", 2, after=True
        ):
            ingest_batch(1)
        ingest_batch(2)

    return run


def split_into_random_batches(*tables: str) -> dict[str, list[list[dict]]]:
    all_tables = make_edge_case_tables()
    shuffled = {
        table: random.Random(6).sample(all_tables[table], len(all_tables[table]))
        for table in tables
    }
    return {
        table: [records[batch_index::3] for batch_index in range(3)]
        for table, records in shuffled.items()
    }


def test_streaming_fact_matches_batch_load(spark, awkward, store, run_with_stops):
    sources = open_landing_sources(spark, awkward)
    rebuild_tables(
        StarPlan(sources.replacing({feed.details: None for feed in FEEDS})),
        store,
        FACT_SALES.dimensions,
    )
    run_with_stops(
        lambda inbox: sales.keep_sales_fact_current(inbox, store, sources),
        split_into_random_batches("a_order_details", "b_order_details"),
    )
    fact_df = store.read(FACT_SALES.name)
    assert_matches_sql(
        fact_df.select(*FACT_SALES.value_names),
        get_sql_definition("fact_sales"),
        awkward,
    )
    assert sorted(row.sales_key for row in fact_df.collect()) == list(
        range(1, fact_df.count() + 1)
    )
    employees_sql = """SELECT * FROM dim_employee WHERE employee_id IN (
        SELECT employee_id FROM listed_employees UNION SELECT employee_key FROM all_sales_lines)"""
    assert_matches_sql(
        store.read(DIM_EMPLOYEE.name), inline_dependencies(employees_sql), awkward
    )


def test_daily_freight_tax_counts_each_order_once(awkward, store, run_with_stops):
    run_with_stops(
        lambda inbox: sales.keep_daily_freight_tax_current(inbox, store),
        split_into_random_batches("a_orders", "b_orders"),
    )
    expected_sql = """SELECT system, day, count(*), count(*) FILTER (freight >= 500), coalesce(sum(freight), 0),
            sum(if(freight >= 500, freight, 0)) * 0.1
        FROM (
            SELECT 'A', order_id, read_moment(order_date)::DATE, read_number(shipping_fee) FROM a_orders
            UNION SELECT 'B', order_id, read_moment(order_date)::DATE, read_number(freight) FROM b_orders
        ) orders (system, order_id, day, freight)
        WHERE day IS NOT NULL GROUP BY ALL"""
    assert rows(store.read(sales.DAILY_FREIGHT_TAX)) == run_reference_query(
        awkward, expected_sql
    )


def test_lines_are_deduplicated_across_restarts(awkward, store, run_with_stops):
    run_with_stops(
        lambda inbox: sales.drop_repeated_lines(inbox, store),
        split_into_random_batches("a_order_details"),
    )
    assert_matches_sql(
        store.read(sales.UNIQUE_ORDER_LINES),
        "SELECT DISTINCT * FROM a_order_details",
        awkward,
    )


@pytest.mark.parametrize("last_batch", [0, 7])
def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, store, tmp_path, last_batch
):
    with store.transaction() as transaction:
        transaction.create(sales.UNIQUE_ORDER_LINES, "id bigint")
        transaction.marks(sales.UNIQUE_ORDER_LINES).update(
            last_batch=last_batch, stream_id="an earlier one"
        )
    write_table(
        tmp_path / "a_order_details" / "new.parquet", "a_order_details", [{"id": 1}]
    )
    with pytest.raises(StreamingQueryException, match="is older than"):
        sales.drop_repeated_lines(Inbox(spark, str(tmp_path)), store).awaitTermination()


def rewritten_share(before: DataFrame, after: DataFrame) -> float:
    """Return the fraction of rows in `after` stored in files written since `before`."""
    return (
        after.sparkSession.read.parquet(
            *set(after.inputFiles()) - set(before.inputFiles())
        ).count()
        / after.count()
    )


def test_single_header_rewrites_small_fraction_of_join_state(spark, store, tmp_path):
    def ingest_batch(
        batch_name: str, header_order_ids: range, line_order_ids: range
    ) -> list[DataFrame]:
        for table, ids in (
            ("a_purchase_orders", header_order_ids),
            ("a_purchase_details", line_order_ids),
        ):
            write_table(
                tmp_path / table / f"{batch_name}.parquet",
                table,
                [{"purchase_order_id": n} for n in ids],
            )
        purchases.match_purchase_lines(
            Inbox(spark, str(tmp_path)), store
        ).awaitTermination()
        return [
            store.read(table)
            for table in (purchases.PENDING_LINES, purchases.SEEN_HEADERS)
        ]

    state_before = ingest_batch("many", range(0, 100_000, 2), range(1, 100_000, 2))
    state_after = ingest_batch("one", range(4711, 4712), range(0))
    assert max(map(rewritten_share, state_before, state_after)) < 0.05
    assert [df.count() for df in state_after] == [49_999, 50_001]
    assert rows(store.read(purchases.MATCHED_LINES).select("purchase_order_id")) == [
        (4711,)
    ]


def test_product_upsert_rewrites_small_fraction_of_master_and_ignores_other_exports(
    spark, shop, store, tmp_path
):
    sources = open_landing_sources(
        spark, shop(a_products=[{"id": n} for n in range(50_000)])
    )

    def ingest_file(delivery: dict) -> DataFrame:
        write_table(
            tmp_path / "export_files" / f"{delivery['file_id']}.parquet",
            "export_files",
            [delivery],
        )
        products.keep_product_master_current(
            Inbox(spark, str(tmp_path)), store, sources
        ).awaitTermination()
        return store.read(products.PRODUCT_MASTER)

    first_df, second_df = (
        ingest_file(make_delivery_record(file_id, "OrderID\n1", "B/Orders"))
        for file_id in (1, 2)
    )
    assert set(first_df.inputFiles()) == set(second_df.inputFiles())
    third_df = ingest_file(make_delivery_record(3, "ProductID\n4711"))
    assert rewritten_share(second_df, third_df) < 0.05 and third_df.count() == 50_002


def test_lines_join_to_headers_regardless_of_arrival_order(
    awkward, store, run_with_stops
):
    run_with_stops(
        lambda inbox: purchases.match_purchase_lines(inbox, store),
        split_into_random_batches("a_purchase_orders", "a_purchase_details"),
    )
    assert_matches_sql(
        store.read(purchases.MATCHED_LINES),
        get_sql_definition("identified_purchase_lines"),
        awkward,
    )
    unmatched_sql = """SELECT id FROM a_purchase_details
        WHERE purchase_order_id NOT IN (SELECT purchase_order_id FROM a_purchase_orders)"""
    assert rows(
        store.read(purchases.PENDING_LINES).select("line_id")
    ) == run_reference_query(awkward, unmatched_sql)


def test_late_arriving_file_does_not_overwrite_newer_values(
    spark, shop, store, tmp_path
):
    sources = open_landing_sources(spark, shop())

    def ingest_file(file_id: int, csv_rows: str, day: int) -> None:
        delivery = make_delivery_record(
            file_id, f"ProductID,ProductName\n{csv_rows}", day=day
        )
        write_table(
            tmp_path / "export_files" / f"{file_id}.parquet", "export_files", [delivery]
        )
        products.keep_product_master_current(
            Inbox(spark, str(tmp_path), 1), store, sources
        ).awaitTermination()

    ingest_file(1, "1,NULL", day=9)
    with pytest.raises(StreamingQueryException, match="Stop"), inject_failure(
        Folder, "create_text", after=True
    ):
        ingest_file(2, "1,Stale\n2,First\n2,Second", day=1)
    ingest_file(3, '1,"cut off', day=20)
    master_df = store.read(products.PRODUCT_MASTER).select(
        "source_system", "source_id", "product_name", "file_id"
    )
    assert rows(master_df) == [
        ("A", 1, "Tea", None),
        ("A", 5, "Bread", None),
        ("B", 1, None, 1),
        ("B", 2, "Second", 2),
    ]
