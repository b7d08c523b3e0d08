"""Build small landing folders. All names, phone numbers and corrupted strings here are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.landing import LANDING_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table: str, records: Sequence[dict]) -> None:
    """Write one Parquet file with a landing table's schema. Columns missing from a record are null."""
    columns = (column.split() for column in LANDING_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    assert all(record.keys() <= set(schema.names) for record in records)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_landing(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all landing tables. Tables that are not provided are written empty."""
    assert tables.keys() <= LANDING_SCHEMAS.keys()
    for table in LANDING_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def order(order_id: int, **changes: object) -> dict:
    """Build a valid system A order header, with optional field overrides."""
    defaults = {
        "customer_id": 1,
        "employee_id": 1,
        "order_date": "2024-01-15",
        "shipping_fee": "10",
        "status_id": 2,
    }
    return {"order_id": order_id, **defaults, **changes}


def line(line_id: int, order_id: int | None, **changes: object) -> dict:
    """Build a valid system A order line with an amount of 20, with optional field overrides."""
    defaults = {"product_id": 1, "quantity": "2", "unit_price": "10", "discount": "0"}
    return {"id": line_id, "order_id": order_id, **defaults, **changes}


def make_delivery_record(
    file_id: int, content: str | None, export_name: str = "B/Products", day: int = 1
) -> dict:
    system, table = export_name.split("/")
    source_fields = {"source_system": system, "table_name": table}
    return {
        "file_id": file_id,
        **source_fields,
        "exported_at": datetime(2026, 1, day),
        "content": content,
    }


def make_minimal_tables(**overrides: Sequence[dict]) -> dict[str, Sequence[dict]]:
    """Build one sale per system and one purchase. System B's ID offset is 1005 for products and 1001 otherwise."""
    return {
        "a_products": [
            {
                "id": 1,
                "product_name": "Tea",
                "category": "Drinks",
                "standard_cost": "4",
                "reorder_level": "5",
            },
            {
                "id": 5,
                "product_name": "Bread",
                "category": "Bakery",
                "standard_cost": "0",
            },
        ],
        "a_contacts": [
            {
                "id": 1,
                "kind": "customer",
                "company": "Alder",
                "city": "Ford",
                "country_region": "North",
            },
            {"id": 1, "kind": "supplier", "company": "Mill"},
            {
                "id": 1,
                "kind": "employee",
                "first_name": "Ada",
                "last_name": "Ash",
                "job_title": "Clerk",
            },
        ],
        "a_orders": [order(1)],
        "a_order_details": [line(1, 1)],
        "a_purchase_orders": [
            {"purchase_order_id": 1, "supplier_id": 1, "creation_date": "2024-01-02"}
        ],
        "a_purchase_details": [
            {
                "id": 1,
                "purchase_order_id": 1,
                "product_id": 5,
                "quantity": "7",
                "unit_cost": "3",
            }
        ],
        "b_products": [
            {
                "product_id": 1,
                "product_name": "Tea",
                "category_id": 2,
                "unit_price": "9",
            }
        ],
        "b_contacts": [
            {
                "id": "1",
                "kind": "customer",
                "company_name": "Birch",
                "contact_name": "Bo de la Beck",
            },
            {
                "id": "1.0",
                "kind": "employee",
                "first_name": "Eli",
                "last_name": "Elm",
                "title": "Seller",
            },
        ],
        "b_orders": [
            {
                "order_id": 1,
                "customer_id": "1",
                "employee_id": "1.0",
                "order_date": "2024-02-29",
                "freight": "500",
            }
        ],
        "b_order_details": [
            {"order_id": 1, "product_id": 1, "unit_price": "9", "quantity": "1"}
        ],
        "code_lists": [
            {"code": 2, "list_name": "order_status", "label": "Shipped"},
            {"code": 3, "list_name": "order_status", "label": "Closed"},
            {"code": 2, "list_name": "category", "label": "Drinks"},
        ],
        **overrides,
    }


# Maps each landing table to its combined table in the later snapshot and the column renames to apply.
_SNAPSHOT_TABLE_MAPPINGS = {
    "a_products": ("later_products", {}),
    "b_products": ("later_products", {"product_id": "b_product_id"}),
    "a_contacts": ("later_contacts", {}),
    "b_contacts": ("later_contacts", {"id": "b_id"}),
    "a_orders": ("later_orders", {}),
    "a_purchase_orders": ("later_orders", {}),
    "b_orders": (
        "later_orders",
        {name: f"b_{name}" for name in ("order_id", "customer_id", "employee_id")},
    ),
    "a_order_details": ("later_lines", {}),
    "a_purchase_details": ("later_lines", {"id": "purchase_line_id"}),
    "b_order_details": (
        "later_lines",
        {"order_id": "b_order_id", "product_id": "b_product_id"},
    ),
}


def as_snapshot(tables: dict[str, Sequence[dict]]) -> dict[str, list[dict]]:
    """Union landing tables into the four tables of a later snapshot, assigning sequential row IDs."""
    snapshot = {
        target_table: [] for target_table, _ in _SNAPSHOT_TABLE_MAPPINGS.values()
    }
    for table, (target_table, column_renames) in _SNAPSHOT_TABLE_MAPPINGS.items():
        columns = {
            column.split()[0] for column in LANDING_SCHEMAS[target_table].split(", ")
        }
        for record in tables[table]:
            values = {
                column_renames.get(name, name): value for name, value in record.items()
            }
            row = values | {"row_id": len(snapshot[target_table]), "table_name": table}
            snapshot[target_table].append(
                {name: row[name] for name in row.keys() & columns}
            )
    return snapshot


_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "$1",
    "1,0",
    "\t1",
    "1\n",
    "١٢",
    "1e400",
    "0x10",
    "1_0",
    "1d",
    ".",
]
_NUMBERS = [
    "500",
    "499.99995",
    "499.9999",
    " 12.5 ",
    ".5",
    "5.",
    "-3.005",
    "5e-02",
    "+7",
    "0",
    "1234.565",
    "2E3",
]
_COUNTS = ["1", "2.0", " 3", "0012", "-4", "0", "1e1", "25"]
_DISCOUNTS = ["0", "0.125", "0.15000000596046448", "1", "-0.5", "0.3333", "2"]
_INVALID_DATES = [
    None,
    "2023-02-30",
    "0000-00-00",
    "2024-1-5",
    "2024-01-05T10:00:00",
    "1752-12-31",
    "2024-01-05 24:00:00",
]
_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "All",
    "Unknown",
    "a,b",
    'say "hi"',
    "two\nlines",
    "Zoë",
    "zoë",
    "\U0001f600",
    "～",
]
_COMPANY_NAMES = [
    "Oak Inn",
    "oak  inn ",
    "OAK INNS",
    "Oak Im",
    "Oak In",
    "Öak Inn",
    "Oak \U0001f600nn",
    "a",
    "b",
    "ab",
    "ba",
]
_CONTACT_NAMES = [
    None,
    "   ",
    "Mono",
    "Ana de la Cruz",
    "Al Bo",
    "\tCy\nDi ",
    "Ed Fa　",
]
_STATUSES = [
    None,
    "SHIPPED",
    "Not Shipped",
    "open",
    "Incomplete",
    "undelivered",
    "Livré",
]
_CATEGORIES = [
    None,
    "Cordials",
    "Cordials",
    "cordials",
    "Cordials ",
    "Flatbreads",
    "All",
    "",
]
_HEADERS = {
    "A/Products": [
        "ID",
        "Product Code",
        "Product Name",
        "Category",
        "Standard Cost",
        "List Price",
        "Reorder Level",
    ],
    "B/Products": [
        "ProductID",
        "Product ID",
        "ProductName",
        "CategoryID",
        "CategoryName",
        "UnitPrice",
        "List Price",
    ],
    "B/Customers": [
        "CustomerID",
        "Customer ID",
        "Company",
        "CompanyName",
        "ContactName",
        "City",
        "CountryRegion",
    ],
    "B/Orders": [
        "OrderID",
        "Customer ID",
        "EmployeeID",
        "OrderDate",
        "Freight",
        "Shipping Fee",
        "Status",
        "status",
    ],
    "C/Products": ["ProductID"],
}


class _EdgeCaseRowGenerator:
    """Samples rows from small value pools so that ties, duplicates, orphan keys and malformed text occur together."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, common_values: Sequence, edge_cases: Sequence = _INVALID_NUMBERS
    ) -> object:
        return self.pick(common_values if self.random.random() < 0.9 else edge_cases)

    def key(self, n_members: int) -> int | None:
        """Return a valid ID, or occasionally null, an orphan key or an ID in system B's offset range."""
        return self.mostly(range(n_members), [None, n_members + 3, n_members + 1001])

    def key_text(self, n_members: int) -> str | None:
        return self.mostly(
            [self.pick(["{}", "{}.0", "00{}", " {}"]).format(self.key(n_members))]
        )

    def date(self) -> str | None:
        day = f"{self.pick([2019, 2021, 2022, 2024])}-{self.pick(['01-31', '02-28', '10-01', '10-20', '12-31'])}"
        return self.mostly([day, f"{day} 00:00:00", f" {day} 23:59:59"], _INVALID_DATES)

    def phone(self) -> str | None:
        number = self.pick(range(25))
        return self.pick(
            [None, "555", f"(000)000-{number:04d}", f"+000 000 {number:04d}"]
        )

    def repeating(self, records: list[dict]) -> list[dict]:
        return self.random.sample(records * 2, len(records) * 2)[
            : len(records) * 3 // 2
        ]

    def line(
        self, order_column: str = "order_id", price_column: str = "unit_price"
    ) -> dict:
        quantity = self.mostly(
            _COUNTS, [*_INVALID_NUMBERS, "2.5", "2.00001", "2147483648", "2147483647"]
        )
        price = self.mostly(
            _NUMBERS, [*_INVALID_NUMBERS, "99999999999999.9999", "99999999999999.99995"]
        )
        return {
            order_column: self.key(60),
            "product_id": self.key(10),
            "quantity": quantity,
            price_column: price,
        }

    def csv_field(self, header: str) -> str:
        pools = {
            "ID": _COUNTS,
            "Level": _COUNTS,
            "ContactName": _CONTACT_NAMES,
            "Date": [self.date()],
        }
        pools |= dict.fromkeys(["Price", "Cost", "Freight", "Fee"], _NUMBERS[:4])
        pool = next(
            (values for suffix, values in pools.items() if header.endswith(suffix)),
            _TEXTS,
        )
        text = self.mostly(pool, ["NULL", "N/A", "x" * 51, '5" nail', "a\rb"]) or ""
        if "," in text or "\n" in text or self.random.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    def file(self, file_id: int) -> dict:
        export_name = self.pick(list(_HEADERS))
        headers = [
            name
            for name in _HEADERS[export_name]
            if self.random.random() < (0.95 if export_name[0] == "A" else 0.7)
        ]
        headers = (
            self.pick([[], [""]])
            + self.random.sample(headers, len(headers))
            + self.mostly([[]], [headers[:1]])
        )
        records = [
            ",".join(map(self.csv_field, headers)) for _ in range(self.pick(range(6)))
        ]
        records += self.mostly([[]], [[""], ["1"], ["1," * 20], ['"open'], ['"a"b']])
        text = self.pick(["\n", "\r\n", "\n\n"]).join(
            [",".join(headers), *records, *self.pick([[], [""]])]
        )
        exported_at = datetime(2026, 1, 1) + timedelta(hours=self.pick(range(0, 96, 6)))
        content = self.mostly([text], [None, "", "\n", text[:-2]])
        return make_delivery_record(file_id, content, export_name) | {
            "exported_at": exported_at
        }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build all landing tables, filled with the edge cases that their declared keys allow."""
    generator = _EdgeCaseRowGenerator(seed)
    pick = generator.pick
    pick_weighted = generator.mostly
    contacts = [
        (kind, n)
        for kind in ("customer", "supplier", "employee", "Customer")
        for n in range(16)
    ]

    def make_text_fields(*columns: str) -> dict:
        return {
            column: pick_weighted(_TEXTS, ["é" * 50, "x" * 101]) for column in columns
        }

    def make_company_fields(name_column: str, phone_column: str) -> dict:
        city = pick_weighted(["Ford", "ford"], [None])
        return {
            name_column: pick_weighted(_COMPANY_NAMES, _TEXTS),
            "city": city,
            phone_column: generator.phone(),
        }

    def make_sales_line() -> dict:
        return generator.line() | {"discount": pick_weighted(_DISCOUNTS)}

    return {
        "a_products": [
            {
                "id": n,
                "category": pick(_CATEGORIES),
                **make_text_fields("product_code", "product_name"),
            }
            | {
                "standard_cost": pick_weighted(_NUMBERS),
                "list_price": pick_weighted(_NUMBERS),
                "reorder_level": pick_weighted(_COUNTS),
            }
            for n in range(10)
        ],
        "b_products": [
            {
                "product_id": n,
                "category_id": generator.key(5),
                **make_text_fields("product_name"),
            }
            | {
                "unit_price": pick_weighted(_NUMBERS),
                "reorder_level": pick_weighted(_COUNTS),
            }
            for n in range(10)
        ],
        "a_contacts": [
            {"id": n, "kind": kind, **make_company_fields("company", "business_phone")}
            | make_text_fields("first_name", "last_name", "job_title", "country_region")
            for kind, n in contacts
        ],
        "b_contacts": [
            {
                "id": id_format.format(n),
                "kind": kind,
                **make_company_fields("company_name", "phone"),
            }
            | {
                "contact_name": pick(_CONTACT_NAMES),
                "reports_to": generator.key_text(16),
            }
            | make_text_fields("first_name", "last_name", "title", "country")
            for kind, n in contacts
            for id_format in generator.random.sample(
                ["{}", "{}.0", "0{}", " {}", "X{}"], pick([1, 1, 2])
            )
        ],
        "a_orders": [
            {
                "order_id": n,
                "customer_id": generator.key(16),
                "employee_id": generator.key(18),
                "order_date": generator.date(),
            }
            | {
                "shipping_fee": pick_weighted(_NUMBERS),
                "status_id": generator.key(7),
                "shipper_id": generator.key(3),
            }
            | make_text_fields("payment_type", "ship_country_region")
            for n in range(60)
        ],
        "b_orders": generator.repeating(
            [
                {
                    "order_id": n,
                    "customer_id": generator.key_text(16),
                    "employee_id": generator.key_text(18),
                }
                | {
                    "order_date": generator.date(),
                    "freight": pick_weighted(_NUMBERS),
                    "status": pick(_STATUSES),
                }
                for n in range(60)
            ]
        ),
        "a_purchase_orders": [
            {
                "purchase_order_id": n,
                "supplier_id": generator.key(16),
                "created_by": generator.key(20),
            }
            | {"creation_date": generator.date()}
            for n in range(60)
        ],
        "a_order_details": generator.repeating(
            [{"id": n, **make_sales_line()} for n in range(250)]
        ),
        "b_order_details": generator.repeating(
            [{}, *(make_sales_line() for _ in range(150))]
        ),
        "a_purchase_details": generator.repeating(
            [
                {"id": n, **generator.line("purchase_order_id", "unit_cost")}
                for n in range(60)
            ]
        ),
        "code_lists": [
            {"code": code, "list_name": name, "label": label}
            for name, labels in (("order_status", _STATUSES), ("category", _CATEGORIES))
            for code, label in enumerate(labels)
        ],
        "export_files": [generator.file(n) for n in range(150)],
    }


def make_edge_case_snapshot() -> dict[str, list[dict]]:
    """Build a later snapshot of `make_edge_case_tables` with deleted rows, conflicting duplicates and new A rows."""
    rng = random.Random(1)
    base_tables = make_edge_case_tables()
    alternate_tables = make_edge_case_tables(seed=1)
    updated_tables = {
        table: [
            *rng.sample(rows, len(rows) * 9 // 10),
            *rng.sample(alternate_tables[table], len(rows) // 8),
            {},
        ]
        for table, rows in base_tables.items()
    }
    updated_tables["a_products"].append({"id": 1011, "category": "Cordials"})
    updated_tables["a_contacts"] += [
        {"id": 1017, "kind": "customer"},
        {"id": 1030, "kind": "employee"},
    ]
    return as_snapshot(updated_tables)
