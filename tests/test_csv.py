"""Test that CSV files are parsed correctly or rejected, regardless of input splits. All data is synthetic."""

import csv
import gzip
from itertools import product

import pytest

from starmart.sources.csv_files import CsvError, read_source_csv
from starmart.sources.csv_folders import open_csv_sources
from starmart.sources.layouts import B_ORDERS
from tests.comparing import rows


@pytest.fixture
def folder_of(tmp_path):
    def write_parts(*parts: str, encoding: str = "utf-8") -> str:
        folder = tmp_path / "Orders.csv"
        folder.mkdir()
        for index, text in enumerate(parts):
            (folder / f"part [{index}] 100%.csv").write_text(
                text, encoding=encoding, newline=""
            )
        return str(folder)

    return write_parts


def test_preserves_text_and_drops_index_column(spark, folder_of):
    path = folder_of(
        ',ID,Company\n0,1,"Zoë, ""the"" one\nand only"\n1,2, NA \n2,3,NA\n3,4,\n'
    )
    df = read_source_csv(spark, path)
    assert df.columns == ["ID", "Company"]
    assert rows(df) == [
        ("1", 'Zoë, "the" one\nand only'),
        ("2", " NA "),
        ("3", "NA"),
        ("4", None),
    ]
    assert rows(read_source_csv(spark, path, null_markers=["NA"]))[1:3] == [
        ("2", " NA "),
        ("3", None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_quoted_text_round_trip(spark, tmp_path, configure, line_end):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    chars = ["a", " ", "\r", "\n", '"', ",", "\\", "#", "\0", "\t", "\U0001f600"]
    texts = [*map("".join, product(chars, repeat=3)), '1,"looks like records"\n' * 300]
    records = [(f"{n:04d}", text, texts[-n]) for n, text in enumerate(texts)]
    with open(tmp_path / "texts.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows(
            [("ID", "One", "Two"), *records]
        )
    assert rows(read_source_csv(spark, str(tmp_path / "texts.csv"))) == records


@pytest.mark.parametrize(
    ("content", "names"),
    [
        ('ID,Name\n1,"Oak\rInc"\n2,Elm\n', ["Oak\rInc", "Elm"]),
        ('ID,Name\r1,"Oak\nInc"\r2,Elm\r3,Ash\r', ["Oak\nInc", "Elm", "Ash"]),
        ('ID,Name\r\n1,"Oak\r\nInc"\r\n2,Elm', ["Oak\r\nInc", "Elm"]),
        ("\nID,Name\n1,Oak\n   \n\n2,Elm\n", ["Oak", "Elm"]),
        ('ID,Name,Name\r\n1,5" nail\r\n2\r\n3,Ash,Other\r\n', ['5" nail', None, "Ash"]),
    ],
    ids=[
        "quoted CR",
        "CR line ends",
        "quoted CRLF",
        "blank lines",
        "short records and a repeated name",
    ],
)
def test_parses_edge_case_files(spark, folder_of, content, names):
    assert rows(read_source_csv(spark, folder_of(content))) == [
        (str(n), name) for n, name in enumerate(names, 1)
    ]


@pytest.mark.parametrize(
    "content", ["ID,Name\r\n1,Oak\n2,Elm\n", "ID,Name\n1,Oak\r\n2,Elm\r\n"]
)
def test_rejects_mixed_line_endings_only_in_multi_line_mode(spark, folder_of, content):
    path = folder_of(content)
    with pytest.raises(CsvError, match="mixes its line ends"):
        read_source_csv(spark, path)
    assert rows(read_source_csv(spark, path, multi_line=False)) == [
        ("1", "Oak"),
        ("2", "Elm"),
    ]


@pytest.mark.parametrize(
    ("parts", "multi_line", "complaint"),
    [
        (["ID,Name\n1,Oak,Inc\n"], True, "more fields"),
        (['ID,Name\n1,"Oak\nInc"\n'], False, "needs multi_line"),
        (['ID,Name,City\n1,"Oak\nInc",Ford\n'], False, "needs multi_line"),
        (['ID,Name,City\n1,"Oak,Ford\n2,Elm,Ford\n'], True, "not closed"),
        (["ID,Name\n1,Oak\n", "ID\n2\n"], True, "Only some parts"),
    ],
)
def test_rejects_files_that_would_cause_data_loss(
    spark, folder_of, parts, multi_line, complaint
):
    with pytest.raises(CsvError, match=complaint):
        read_source_csv(spark, folder_of(*parts), multi_line=multi_line)


def test_resolves_columns_by_name_across_inconsistent_part_files(
    spark, folder_of, tmp_path
):
    path = folder_of(
        "OrderID,CustomerID,EmployeeID\n1,10,100\n",
        "",
        "EmployeeID,X,Customer ID,OrderID\r\n200,,20,2",
    )
    with gzip.open(f"{path}/packed.csv.gz", "wt") as gzip_file:
        gzip_file.write("CustomerID,OrderID,EmployeeID\n30,3,300\n")
    orders = open_csv_sources(spark, None, str(tmp_path)).read(
        B_ORDERS, "order_id", "customer_key", "employee_key"
    )
    assert rows(orders) == [(1, 10, 100), (2, 20, 200), (3, 30, 300)]


def test_splits_file_across_tasks_in_single_line_mode(spark, folder_of, configure):
    path = folder_of("ID,Text\n" + "".join(f'{n:04d},"a,""b"""\n' for n in range(200)))
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    df = read_source_csv(spark, path, multi_line=False)
    assert rows(df) == [(f"{n:04d}", 'a,"b"') for n in range(200)]
    assert len(df.inputFiles()) >= 10


@pytest.mark.parametrize("encoding", ["latin1", "utf-16", "utf-16-be"])
def test_reads_non_utf8_encodings(spark, folder_of, encoding):
    path = folder_of('ID,Name\r\n1,"Zoë\r\nInc"\r\n', encoding=encoding)
    assert rows(read_source_csv(spark, path, encoding)) == [("1", "Zoë\r\nInc")]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("header", ["ID", '"ID"'])
def test_strips_byte_order_mark_from_header(spark, folder_of, header, multi_line):
    df = read_source_csv(
        spark,
        folder_of(f'{header},Text\n1,"a"\n', encoding="utf-8-sig"),
        multi_line=multi_line,
    )
    assert (df.columns, rows(df)) == (["ID", "Text"], [("1", "a")])
