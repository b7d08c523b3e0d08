"""Export layouts and column mappings for the two source order systems.

System A uses fixed headers with spaces. System B uses CamelCase headers subject to schema drift, so most of its
fields list several aliases and a default. The same layouts apply to Parquet landing tables, folders of CSV exports
and individual export files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.functions import expr, lit

from starmart.functions.parsing import (
    lenient_integer,
    lenient_number,
    lenient_timestamp,
)
from starmart.functions.text import first_word, last_word
from starmart.operators.conform import Field, FieldParser
from starmart.schema import MONEY

# Default company for system B employees, whose export does not include one.
OWN_COMPANY = "Example Trading"

TEXT = FieldParser("string", expr)
ID = FieldParser("bigint", lenient_integer)
INTEGER = FieldParser("int", lambda text: lenient_integer(text, "int"))
NUMBER = FieldParser(MONEY, lenient_number)
TIMESTAMP = FieldParser("timestamp_ntz", lenient_timestamp)
FIRST_WORD = FieldParser("string", first_word)
LAST_WORD = FieldParser("string", last_word)
PRESENCE = FieldParser("boolean", lambda _: lit(True))


@dataclass(frozen=True, eq=False)
class Export:
    """A table exported by a source system.

    `title` is both the source table name and the CSV file name. `landing_table` is the Parquet table that stores
    it, and `landing_filter` selects its rows when several exports share that table. A missing required column
    fails the load unless the export is `skippable`.
    """

    system: str
    title: str
    fields: tuple[Field, ...]
    landing_table: str
    landing_filter: str | None = None
    skippable: bool = False

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def __repr__(self) -> str:
        return f"{self.system}/{self.title}"


def _build_a_contact_export(title: str, kind: str, *fields: Field) -> Export:
    common_fields = (
        Field(f"{kind}_id", ID, ("ID",), landed="id"),
        Field("company", TEXT, ("Company",)),
        Field("first_name", TEXT, ("First Name",)),
        Field("last_name", TEXT, ("Last Name",)),
    )
    return Export(
        "A", title, (*common_fields, *fields), "a_contacts", f"kind = '{kind}'"
    )


def _build_b_contact_export(title: str, kind: str, *fields: Field) -> Export:
    id_headers = (f"{kind.title()}ID", f"{kind.title()} ID")
    common_fields = (
        Field(f"{kind}_id", ID, id_headers, None, landed="id"),
        Field("id_text", TEXT, id_headers, None, landed="id"),
    )
    return Export(
        "B", title, (*common_fields, *fields), "b_contacts", f"kind = '{kind}'"
    )


_A_COMPANY_FIELDS = (
    Field("city", TEXT, ("City",)),
    Field("country_region", TEXT, ("Country/Region",)),
    Field("phone", TEXT, ("Business Phone",), None, landed="business_phone"),
)
A_CUSTOMERS = _build_a_contact_export("Customers", "customer", *_A_COMPANY_FIELDS)
A_SUPPLIERS = _build_a_contact_export("Suppliers", "supplier", *_A_COMPANY_FIELDS)
A_EMPLOYEES = _build_a_contact_export(
    "Employees", "employee", Field("job_title", TEXT, ("Job Title",))
)
A_PRODUCTS = Export(
    "A",
    "Products",
    (
        Field("product_id", ID, ("ID",), landed="id"),
        Field("product_code", TEXT, ("Product Code",)),
        Field("product_name", TEXT, ("Product Name",)),
        Field("category", TEXT, ("Category",)),
        Field("standard_cost", NUMBER, ("Standard Cost",)),
        Field("list_price", NUMBER, ("List Price",)),
        Field("reorder_level", INTEGER, ("Reorder Level",)),
    ),
    "a_products",
)
A_ORDERS = Export(
    "A",
    "Orders",
    (
        Field("order_id", ID, ("Order ID",)),
        Field("order_date", TIMESTAMP, ("Order Date",)),
        Field("customer_key", ID, ("Customer ID",), landed="customer_id"),
        Field("employee_key", ID, ("Employee ID",), landed="employee_id"),
        Field("freight_cost", NUMBER, ("Shipping Fee",), landed="shipping_fee"),
        Field("status_id", ID, ("Status ID",)),
        Field("shipper_id", ID, ("Shipper ID",), None),
        Field("ship_country_region", TEXT, ("Ship Country/Region",), None),
        Field("payment_type", TEXT, ("Payment Type",), None),
    ),
    "a_orders",
)
A_ORDER_DETAILS = Export(
    "A",
    "Order Details",
    (
        Field("order_id", ID, ("Order ID",)),
        Field("product_key", ID, ("Product ID",), landed="product_id"),
        Field("quantity", INTEGER, ("Quantity",)),
        Field("unit_price", NUMBER, ("Unit Price",)),
        Field("discount", NUMBER, ("Discount",)),
    ),
    "a_order_details",
)
A_ORDER_STATUSES = Export(
    "A",
    "Orders Status",
    (
        Field("status_id", ID, ("ID", "Status ID"), landed="code"),
        Field("order_status", TEXT, ("Status Name",), landed="label"),
    ),
    "code_lists",
    "list_name = 'order_status'",
)
A_PURCHASE_ORDERS = Export(
    "A",
    "Purchase Orders",
    (
        Field("order_id", ID, ("ID", "Purchase Order ID"), landed="purchase_order_id"),
        Field("creation_date", TIMESTAMP, ("Creation Date",)),
        Field("supplier_key", ID, ("Supplier ID",), landed="supplier_id"),
        Field("employee_key", ID, ("Created By",), landed="created_by"),
        Field("expected_date", TIMESTAMP, ("Expected Date",), None),
    ),
    "a_purchase_orders",
    skippable=True,
)
A_PURCHASE_DETAILS = Export(
    "A",
    "Purchase Order Details",
    (
        Field("line_id", ID, ("ID",), None, landed="id"),
        Field("order_id", ID, ("Purchase Order ID",), landed="purchase_order_id"),
        Field("product_key", ID, ("Product ID",), landed="product_id"),
        Field("quantity", INTEGER, ("Quantity",)),
        Field("unit_cost", NUMBER, ("Unit Cost",)),
        Field("date_received", TIMESTAMP, ("Date Received",), None),
    ),
    "a_purchase_details",
    skippable=True,
)

_B_COMPANY_FIELDS = (
    Field("company", TEXT, ("CompanyName", "Company"), "", landed="company_name"),
    Field("first_name", FIRST_WORD, ("ContactName",), "", landed="contact_name"),
    Field("last_name", LAST_WORD, ("ContactName",), "", landed="contact_name"),
    Field("city", TEXT, ("City",), ""),
    Field("country_region", TEXT, ("Country", "CountryRegion"), "", landed="country"),
    Field("phone", TEXT, ("Phone",), None),
)
B_CUSTOMERS = _build_b_contact_export("Customers", "customer", *_B_COMPANY_FIELDS)
B_SUPPLIERS = _build_b_contact_export("Suppliers", "supplier", *_B_COMPANY_FIELDS)
B_EMPLOYEES = _build_b_contact_export(
    "Employees",
    "employee",
    Field("company", TEXT, ("Company",), OWN_COMPANY),
    Field("first_name", TEXT, ("FirstName", "First Name"), ""),
    Field("last_name", TEXT, ("LastName", "Last Name"), ""),
    Field("job_title", TEXT, ("Title", "Job Title"), "", landed="title"),
    Field("manager_id", ID, ("ReportsTo",), None, landed="reports_to"),
)
B_PRODUCTS = Export(
    "B",
    "Products",
    (
        Field("product_id", ID, ("ProductID", "Product ID"), None),
        Field("product_code", TEXT, ("ProductCode",), ""),
        Field("product_name", TEXT, ("ProductName", "Product Name"), ""),
        Field("category", TEXT, ("CategoryName",), "Unknown"),
        Field("category_id", ID, ("CategoryID",), None),
        Field(
            "category_is_coded", PRESENCE, ("CategoryID",), False, landed="category_id"
        ),
        Field("standard_cost", NUMBER, ("StandardCost",), 0),
        Field(
            "list_price", NUMBER, ("UnitPrice", "List Price"), 0, landed="unit_price"
        ),
        Field("reorder_level", INTEGER, ("ReorderLevel",), 0),
    ),
    "b_products",
)
B_CATEGORIES = Export(
    "B",
    "Categories",
    (
        Field("category_id", ID, ("CategoryID",), landed="code"),
        Field("category_label", TEXT, ("CategoryName",), landed="label"),
    ),
    "code_lists",
    "list_name = 'category'",
)
B_ORDERS = Export(
    "B",
    "Orders",
    (
        Field("order_id", ID, ("OrderID", "Order ID"), None),
        Field("order_date", TIMESTAMP, ("OrderDate", "Order Date"), None),
        Field(
            "customer_key",
            ID,
            ("CustomerID", "Customer ID"),
            None,
            landed="customer_id",
        ),
        Field(
            "employee_key",
            ID,
            ("EmployeeID", "Employee ID"),
            None,
            landed="employee_id",
        ),
        Field("freight_cost", NUMBER, ("Freight", "Shipping Fee"), 0, landed="freight"),
        Field(
            "order_status",
            TEXT,
            ("Status", "OrderStatus", "Status Name"),
            "Unknown",
            landed="status",
        ),
    ),
    "b_orders",
)
B_ORDER_DETAILS = Export(
    "B",
    "Order Details",
    (
        Field("order_id", ID, ("OrderID", "Order ID")),
        Field(
            "product_key", ID, ("ProductID", "Product ID"), None, landed="product_id"
        ),
        Field("quantity", INTEGER, ("Quantity",)),
        Field("unit_price", NUMBER, ("UnitPrice", "Unit Price"), 0),
        Field("discount", NUMBER, ("Discount",), 0),
    ),
    "b_order_details",
)

EXPORTS = (
    A_PRODUCTS,
    A_CUSTOMERS,
    A_SUPPLIERS,
    A_EMPLOYEES,
    A_ORDERS,
    A_ORDER_DETAILS,
    A_ORDER_STATUSES,
    A_PURCHASE_ORDERS,
    A_PURCHASE_DETAILS,
    B_PRODUCTS,
    B_CATEGORIES,
    B_CUSTOMERS,
    B_SUPPLIERS,
    B_EMPLOYEES,
    B_ORDERS,
    B_ORDER_DETAILS,
)
