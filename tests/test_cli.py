"""End-to-end CLI tests, from landing tables to query results."""

from itertools import count
from pathlib import Path

import pytest

from starmart.catalog import discover_queries
from starmart.cli import main
from tests.comparing import rows
from tests.landings import line, order, write_table


def test_pipeline_from_landing_tables_to_reports_and_cube(spark, shop, tmp_path):
    warehouse, reports, cube = (
        f"--{name}={tmp_path / name}" for name in ("warehouse", "reports", "cube")
    )
    run_counter = count()

    def run_cli(*args: str) -> list[tuple]:
        output = str(tmp_path / f"result{next(run_counter)}")
        main([*args, f"--output={output}"])
        return rows(spark.read.parquet(output))

    assert run_cli("refresh", warehouse, "--landing", shop()) == [
        ("loaded", 3, 2, 1, 3, 2, 1, 29, 14.5, 1)
    ]
    assert len(run_cli("load-new", warehouse, "--landing", shop())) == 2
    assert (
        len(
            run_cli(
                "dashboard",
                warehouse,
                reports,
                "--years",
                "2024",
                "--category",
                "Drinks",
            )
        )
        == 14
    )
    assert run_cli(
        "sql", "SELECT revenue FROM sales_kpis", f"--tables={tmp_path / 'reports'}"
    ) == [(29,)]
    assert len(run_cli("process", warehouse, cube, "--aggregate", "year", "month")) == 2
    request = "--measures total_revenue --by month --where year=2023 year=2024 --subtotals rollup".split()
    assert run_cli("ask", cube, *request) == [(0, 1, 20), (0, 2, 9), (1, None, 29)]
    (detail_row,) = run_cli(
        "drill", "sales", warehouse, "--where", "month=2", "--show", "customer_company"
    )
    assert detail_row[-1] == "Birch"
    assert run_cli(
        "sql",
        "SELECT max(freight_tax) FROM sales_view",
        f"--tables={tmp_path / 'warehouse'}",
    ) == [(50,)]
    by_key = run_cli(
        "ask",
        warehouse,
        "--measures",
        "total_revenue",
        "--where",
        f"sales_key={detail_row[0]}",
    )
    assert by_key == [(9,)]
    changed_date_args = [
        "--landing",
        shop(a_orders=[order(1, order_date="16.01.2024")]),
        "--date-formats",
        "dd.MM.yyyy",
    ]
    assert {row[6:9] for row in run_cli("catch-up", warehouse, *changed_date_args)} == {
        (1, 1, 1)
    }
    assert ("fact_sales", "kept", 2, 0) in run_cli("reset", warehouse)


def test_all_builtin_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []


def test_refresh_without_exports_fails_before_writing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="Not one export"):
        main(
            [
                "refresh",
                "--landing",
                str(tmp_path),
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
    assert not (tmp_path / "warehouse").exists()


def test_stream_processes_available_data_and_prints_table(spark, tmp_path, capsys):
    write_table(
        tmp_path / "a_order_details" / "first.parquet",
        "a_order_details",
        [line(1, 4711)] * 2,
    )
    main(
        [
            "stream",
            "unique-order-lines",
            "--inbox",
            str(tmp_path),
            "--tables",
            str(tmp_path / "live"),
        ]
    )
    assert capsys.readouterr().out.count("4711") == 1


def test_compact_reports_obsolete_directories(spark, store, tmp_path):
    with store.transaction() as transaction:
        for size in (1, 2):
            transaction.append("numbers", spark.range(size))
    main(["compact", "--tables", store.location, "--output", str(tmp_path / "result")])
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == sorted(
        zip(transaction.folders("numbers"))
    )
    assert rows(store.read("numbers")) == [(0,), (0,), (1,)]


def test_blocked_refresh_exits_with_error(spark, shop, tmp_path, capsys):
    landing = shop(a_order_details=[line(1, 1, unit_price=None)])
    with pytest.raises(SystemExit, match="blocked"):
        main(["refresh", "--landing", landing, "--warehouse", str(tmp_path)])
    assert "not_null" in capsys.readouterr().out
