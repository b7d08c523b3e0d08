"""Tests for CSV folders, landing tables, the table store and SQL databases. All file contents are synthetic."""

from decimal import Decimal

import pytest

from starmart.operators.conform import MissingColumnError
from starmart.plans.star import StarPlan
from starmart.schema import DIM_CUSTOMER, DIM_EMPLOYEE, DIM_PRODUCT
from starmart.scratch import checkpoint, new_scratch_path
from starmart.session import create_local_dataframe
from starmart.sources import layouts
from starmart.sources.csv_folders import open_csv_sources
from starmart.sources.landing import open_landing_sources
from starmart.sources.ranges import RangePartitionedTable
from starmart.sources.snapshots import open_snapshot_sources
from starmart.sources.store import ConcurrentWriteError, MissingTableError, TableStore
from tests.comparing import rows
from tests.landings import as_snapshot, make_minimal_tables


def test_inventory_distinguishes_missing_and_header_only_exports(spark, tmp_path):
    (tmp_path / "Categories.csv").write_text("CategoryID,CategoryName\n1,Ices\n")
    (tmp_path / "Orders.csv").write_text("OrderID,CustomerID\n")
    (tmp_path / "Products.csv").write_text("")
    inventory_df = open_csv_sources(spark, None, str(tmp_path)).inventory()
    assert rows(inventory_df.where("status = 'read'")) == [
        ("B", "Categories", "read", 1),
        ("B", "Orders", "read", 0),
    ]
    assert (
        inventory_df.where("status = 'missing' AND row_count = 0").count()
        == len(layouts.EXPORTS) - 2
    )


def test_system_b_handles_schema_drift_and_applies_defaults(spark, tmp_path):
    (tmp_path / "Products.csv").write_text(
        "Product ID,ProductCode,CategoryID,List Price\n3.0,P-3,1,2.5\nX,P-4,1,1\n"
    )
    (tmp_path / "Customers.csv").write_text(
        "Customer ID,Company,CountryRegion\n7,Oak,North\nABCDE,Elm,South\n"
    )
    (tmp_path / "Employees.csv").write_text(
        "EmployeeID,Last Name,Job Title\n2,Ash,Clerk\n"
    )
    plan = StarPlan(open_csv_sources(spark, None, str(tmp_path)))
    assert rows(plan.dimension(DIM_PRODUCT)) == [
        (3, "P-3", "", "Unknown", 0, Decimal("2.5"), 0)
    ]
    assert rows(plan.dimension(DIM_CUSTOMER)) == [(7, "Oak", "", "", "", "North")]
    assert rows(plan.dimension(DIM_EMPLOYEE)) == [
        (2, layouts.OWN_COMPANY, "", "Ash", "Clerk")
    ]


def test_system_a_export_with_missing_columns_raises(spark, tmp_path):
    (tmp_path / "Products.csv").write_text(",ID,Product Name\n0,1,Tea\n")
    with pytest.raises(MissingColumnError, match="A/Products.*Product Code"):
        open_csv_sources(spark, str(tmp_path), None).read(layouts.A_PRODUCTS)


def test_nonexistent_source_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_landing_sources(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        open_csv_sources(spark, str(tmp_path / "nowhere"), str(tmp_path))


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checkpoint_can_be_joined_to_its_source(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    source_df = spark.range(3).selectExpr("id % 2 AS parity")
    assert rows(
        source_df.join(checkpoint(source_df.groupBy("parity").count()), "parity")
    ) == [(0, 2), (0, 2), (1, 1)]


def test_failed_transaction_commits_nothing(spark, store):
    store.replace("kept", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace("kept", spark.range(5))
        transaction.replace("new", spark.range(5))
        raise ZeroDivisionError
    assert store.read("kept").count() == 2
    with pytest.raises(MissingTableError):
        store.read("new")


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, store):
    store.replace("numbers", spark.range(3))
    old_snapshot = store.snapshot()
    store.replace("numbers", store.read("numbers").selectExpr("id * 10 AS id"))
    assert rows(TableStore(spark, store.location).read("numbers")) == [
        (0,),
        (10,),
        (20,),
    ]
    assert rows(old_snapshot.read("numbers")) == [(0,), (1,), (2,)]
    assert store.superseded_folders() == old_snapshot.folders("numbers")


def test_appends_are_cast_to_declared_schema_and_can_be_compacted(spark, store):
    with store.transaction() as transaction:
        transaction.create(
            "lines", "amount decimal(5,1), year int", partition_by="year"
        )
        for row_count in (1, 0, 2):
            transaction.append(
                "lines",
                spark.range(row_count).selectExpr(
                    "id + 2020 AS year", "'1.5' AS amount"
                ),
            )
        transaction.marks("lines")["seen"] = 3
    assert len(store.snapshot().folders("lines")) == 2
    with store.transaction() as transaction:
        transaction.compact("lines")
    compacted = store.snapshot()
    assert (len(compacted.folders("lines")), compacted.marks("lines")) == (
        1,
        {"seen": 3},
    )
    assert rows(compacted.read("lines")) == [
        (Decimal("1.5"), year) for year in (2020, 2020, 2021)
    ]


def test_auto_compaction_merges_small_appends_and_skips_large_ones(
    spark, store, monkeypatch
):
    monkeypatch.setattr("starmart.sources.store.MAX_APPENDED_FOLDERS", 3)
    with store.transaction() as transaction:
        transaction.append("numbers", spark.range(100_000))
        (large_folder,) = transaction.folders("numbers")
        for i in range(7):
            transaction.append("numbers", spark.range(-i - 1, -i, numPartitions=1))
    folders = store.snapshot().folders("numbers")
    assert folders[0] == large_folder and len(folders) <= 3
    assert tuple(
        store.read("numbers").selectExpr("count(DISTINCT id)", "count(*)").first()
    ) == (100_007, 100_007)


def test_range_partitioned_update_rewrites_only_affected_partitions(spark, store):
    ids_df = spark.range(100_000)
    changes_df = create_local_dataframe(spark, [(7,), (10**15,), (None,)], "id bigint")
    with store.transaction() as transaction:
        RangePartitionedTable.like(ids_df, transaction, "ids", "id").change(
            ids_df, ids_df.union
        )
    files_before = set(store.read("ids").inputFiles())
    with store.transaction() as transaction:
        table = RangePartitionedTable(transaction, "ids", "id")
        assert table.near(changes_df).count() < 6000
        table.change(
            changes_df,
            lambda existing_df: existing_df.where("id <> 7").union(changes_df),
        )
        table.change(changes_df.limit(0), lambda existing_df: existing_df.limit(0))
    assert (
        1
        <= len(files_before - set(store.read("ids").inputFiles()))
        == len(store.superseded_folders())
        <= 2
    )
    assert tuple(
        store.read("ids").selectExpr("count(DISTINCT id)", "count(*)").first()
    ) == (100_001, 100_002)


def test_snapshot_uses_latest_row_per_id_and_keeps_duplicates_only_for_system_b_lines_and_headers(
    spark, shop
):
    tables = make_minimal_tables(
        a_products=[
            {"id": 1, "product_name": "Old"},
            {"id": 1, "product_name": "New"},
            {"product_name": "No id"},
        ],
        b_orders=[
            {"order_id": 1, "status": "old"},
            {"order_id": 1, "status": "new"},
            {"status": "no id"},
        ],
        b_order_details=[{"order_id": 1}] * 2,
    )
    sources = open_snapshot_sources(spark, shop(**as_snapshot(tables)))
    assert rows(sources.read(layouts.A_PRODUCTS, "product_id", "product_name")) == [
        (1, "New")
    ]
    assert rows(sources.read(layouts.A_CUSTOMERS, "company")) == [("Alder",)]
    assert (
        rows(sources.read(layouts.B_ORDERS, "order_id", "order_status"))
        == [(1, "new")] * 2
    )
    assert rows(sources.read(layouts.B_ORDER_DETAILS, "order_id")) == [(1,)] * 2


def test_second_commit_of_concurrent_writers_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_transaction:
        stale_transaction.replace("numbers", spark.range(1))
        TableStore(spark, store.location).replace("numbers", spark.range(2))
    assert store.read("numbers").count() == 2
