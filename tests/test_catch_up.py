"""Test syncing the warehouse with a newer export: surrogate key stability and crash recovery."""

from datetime import date
from unittest import mock

import pytest

from starmart.cube.processing import validate_keys
from starmart.plans.dimensions import LINEAGE_COLUMNS, OVERFLOW_KEY_OFFSET
from starmart.plans.star import StarPlan, build_landing_star
from starmart.schema import DIM_EMPLOYEE, DIM_PRODUCT, FACT_SALES, FACTS, TABLES
from starmart.sources.landing import open_landing_sources
from starmart.sources.snapshots import open_snapshot_sources
from starmart.sources.store import Transaction
from starmart.warehouse import catch_up
from starmart.warehouse.catch_up import BadRowsError, sync_warehouse
from starmart.warehouse.incremental import MONTHLY_SALES, load_new_orders
from starmart.warehouse.refresh import rebuild_tables
from starmart.warehouse.tables import load_table, read_star_snapshot
from tests.comparing import rows
from tests.landings import line, order, make_minimal_tables
from tests.stopping import Stop, inject_failure
from tests.test_scaling import get_final_plan, inflate_table, get_shuffle_keys

CHANGED_FILTER = "action <> 'unchanged' OR lines_added + lines_removed > 0"


def test_preserves_keys_of_dimension_members_and_matched_fact_rows(spark, shop, store):
    orders = [order(1), order(2, order_date="2023-03-03")]
    rebuild_tables(
        build_landing_star(
            spark, shop(a_orders=orders, a_order_details=[line(1, 1), line(2, 2)])
        ),
        store,
    )
    load_new_orders(open_landing_sources(spark, shop()), store)
    before = store.read(FACT_SALES.name)
    tea = make_minimal_tables()["a_products"][0]
    updated_tables = {
        "a_products": [
            tea | {"product_name": "Green Tea"},
            {"id": 1006, "product_name": "Jam"},
        ],
        "a_orders": orders,
        "a_order_details": [
            line(1, 1),
            line(2, 2, quantity="3"),
            line(3, 2, product_id=1006),
        ],
    }
    changes = sync_warehouse(open_landing_sources(spark, shop(**updated_tables)), store)
    assert rows(changes.where("dimension = 'dim_product'").drop("dimension")) == [
        ("A", 1, "updated", 1, "Green Tea", 1, 1, 2, 50, 0),
        ("A", 5, "deleted", None, None, 0, 1, 0, 0, 0),
        ("A", 1006, "inserted", None, "Jam", 1, 0, 1, 20, 0),
        ("B", 1, "unchanged", 1006, "Tea", 0, 0, 1, 9, 0),
    ]
    lineage_df = (
        store.snapshot()
        .read(DIM_PRODUCT.name, with_hidden=True)
        .select(DIM_PRODUCT.key, *LINEAGE_COLUMNS)
    )
    assert rows(lineage_df) == [
        (1, "A", 1),
        (1006, "B", 1),
        (OVERFLOW_KEY_OFFSET + 1006, "A", 1006),
    ]

    after = store.read(FACT_SALES.name)
    assert rows(after.where("year = 2023").select("sales_key")) == [(4,), (5,)]
    assert {file for file in before.inputFiles() if "year=2024" in file} < set(
        after.inputFiles()
    )
    assert (date(2023, 3, 1), 2, 50) in rows(store.read(MONTHLY_SALES))

    updated_tables["a_orders"].append(order(3))
    updated_tables["a_order_details"].append(line(4, 3, product_id=1006))
    load_new_orders(open_landing_sources(spark, shop(**updated_tables)), store)
    sold_products = read_star_snapshot(store).view(FACT_SALES).select("product_name")
    assert rows(sold_products) == [("Green Tea",)] * 2 + [("Jam",)] * 2 + [("Tea",)]


def test_placeholder_in_source_b_key_range_does_not_collide_with_new_member(
    spark, shop, store
):
    orphan_orders = {"a_orders": [order(1, employee_id=1009)]}
    rebuild_tables(build_landing_star(spark, shop(**orphan_orders)), store)
    tables = make_minimal_tables()
    updated_landing = shop(
        **orphan_orders,
        a_contacts=[*tables["a_contacts"], {"id": 2000, "kind": "employee"}],
        b_orders=[tables["b_orders"][0] | {"employee_id": "8"}],
    )
    changes = sync_warehouse(open_landing_sources(spark, updated_landing), store).where(
        f"dimension = '{DIM_EMPLOYEE.name}'"
    )
    placeholders = changes.where("source_id IN (8, 1009)").select(
        "source_system", "action", "kept_key", "revenue"
    )
    assert rows(placeholders) == [
        ("A", "unchanged", 1009, 20),
        ("B", "inserted", None, 9),
    ]
    validate_keys(read_star_snapshot(store))


def test_sync_is_atomic_and_idempotent(spark, awkward, store, caplog):
    def collect_all_tables() -> list:
        return [rows(store.read(table.name)) for table in TABLES]

    rebuild_tables(build_landing_star(spark, awkward), store)
    updated_sources = open_snapshot_sources(spark, awkward)
    before = collect_all_tables()
    with pytest.raises(BadRowsError, match="in fact_sales"):
        sync_warehouse(updated_sources, store, block_on_bad_rows=True)
    with pytest.raises(Stop), inject_failure(Transaction, "replace_partitions"):
        sync_warehouse(updated_sources, store)
    assert collect_all_tables() == before and "has bad rows" in caplog.text

    assert not sync_warehouse(updated_sources, store).where(CHANGED_FILTER).isEmpty()
    after = collect_all_tables()
    assert (
        sync_warehouse(updated_sources, store).where(CHANGED_FILTER).isEmpty()
        and collect_all_tables() == after
    )
    for fact in FACTS:
        value_columns = [
            *(name for name in fact.value_names if not name.endswith("_key")),
            "product_name",
            "job_title",
        ]
        stored_df, expected_df = (
            star.view(fact).select(*value_columns)
            for star in (read_star_snapshot(store), StarPlan(updated_sources))
        )
        assert rows(stored_df) == rows(expected_df)
        assert (
            store.read(fact.name).select(fact.key).distinct().count()
            == stored_df.count()
        )


def test_compares_fact_rows_per_order_and_deletes_without_shuffle(
    spark, shop, store, configure, monkeypatch
):
    lines = [line(n, 1, quantity=str(n)) for n in range(1, 400)]
    rebuild_tables(build_landing_star(spark, shop(a_order_details=lines)), store)
    expected = rows(
        store.read(FACT_SALES.name).where("product_key <> 1 OR quantity % 3 = 1")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "150"})
    replace_spy = mock.create_autospec(
        Transaction.replace_partitions, side_effect=Transaction.replace_partitions
    )
    monkeypatch.setattr(Transaction, "replace_partitions", replace_spy)
    with mock.patch.object(
        catch_up, "compare_copies", wraps=catch_up.compare_copies
    ) as compare_spy:
        sync_warehouse(
            open_landing_sources(spark, shop(a_order_details=lines[::3])), store
        )
    assert rows(store.read(FACT_SALES.name)) == expected
    assert [
        get_shuffle_keys(get_final_plan(df)) for df in replace_spy.call_args.args[3:]
    ] == [{"_entry"}] * 4
    assert ["order_date", "customer_key"] in [
        call.args[3] for call in compare_spy.call_args_list
    ]


def test_skips_order_grouping_when_duplicates_skew_either_side(spark, shop):
    baseline_star = build_landing_star(spark, shop())
    skewed_star = build_landing_star(
        spark, inflate_table(shop(), "a_order_details", 20_000)
    )
    assert (
        catch_up._choose_order_grouping_columns(
            baseline_star.fact(FACT_SALES), skewed_star, FACT_SALES
        )
        == []
    )
    assert (
        catch_up._choose_order_grouping_columns(
            skewed_star.fact(FACT_SALES), baseline_star, FACT_SALES
        )
        == []
    )


def test_replaces_fact_row_when_only_amount_differs(spark, shop, store):
    rebuild_tables(build_landing_star(spark, shop()), store)
    original_df = store.read(FACT_SALES.name)
    with store.transaction() as transaction:
        marks = transaction.marks(FACT_SALES.name)
        # Deliberately corrupt the amounts with synthetic values.
        corrupted_df = original_df.selectExpr(
            "* EXCEPT (total_revenue)",
            "nullif(total_revenue, 9) + 0.0001 AS total_revenue",
        )
        load_table(transaction, FACT_SALES, corrupted_df)
        transaction.marks(FACT_SALES.name).update(marks)
    sync_warehouse(open_landing_sources(spark, shop()), store)
    assert rows(store.read(FACT_SALES.name).drop("sales_key")) == rows(
        original_df.drop("sales_key")
    )
