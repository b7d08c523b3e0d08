"""Schemas of the six warehouse tables: columns, types and constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"
TAX = "decimal(20,5)"
TAX_TOTAL = "decimal(30,5)"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of all columns except the primary key."""
        return self.column_names[1:]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.dtype}" for column in self.columns)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({c.name} AS {c.dtype}) AS {c.name}" for c in self.columns)
        )


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table. `role` is its entity type and `caption` is its display name column."""

    role: str
    caption: str

    @property
    def foreign_key(self) -> str:
        """The name of the fact table column that references this dimension."""
        return f"{self.role}_key"


@dataclass(frozen=True)
class Fact(Table):
    """A fact table at order line grain. `party` is the counterparty dimension and `amount` the line amount column."""

    role: str
    date_column: str
    amount: str
    party: Dimension

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The referenced dimensions, in the order in which the load repairs their foreign keys."""
        return (DIM_EMPLOYEE, self.party, DIM_PRODUCT)


def _key(name: str) -> ColumnSpec:
    return ColumnSpec(name, "bigint", required=True)


def _text_column(name: str, max_length: int = 50) -> ColumnSpec:
    return ColumnSpec(name, "string", max_length=max_length)


_CONTACT_COLUMNS = (
    _text_column("company"),
    _text_column("first_name"),
    _text_column("last_name"),
)
_LOCATION_COLUMNS = (_text_column("city"), _text_column("country_region"))

DIM_PRODUCT = Dimension(
    "dim_product",
    (
        _key("product_id"),
        _text_column("product_code"),
        _text_column("product_name", 100),
        _text_column("category"),
        ColumnSpec("standard_cost", MONEY),
        ColumnSpec("list_price", MONEY),
        ColumnSpec("reorder_level", "int"),
    ),
    role="product",
    caption="product_name",
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    (_key("customer_id"), *_CONTACT_COLUMNS, *_LOCATION_COLUMNS),
    role="customer",
    caption="company",
)
DIM_SUPPLIER = Dimension(
    "dim_supplier",
    (_key("supplier_id"), *_CONTACT_COLUMNS, *_LOCATION_COLUMNS),
    role="supplier",
    caption="company",
)
DIM_EMPLOYEE = Dimension(
    "dim_employee",
    (_key("employee_id"), *_CONTACT_COLUMNS, _text_column("job_title")),
    role="employee",
    caption="last_name",
)

FACT_SALES = Fact(
    "fact_sales",
    (
        _key("sales_key"),
        ColumnSpec("order_date", "timestamp_ntz", required=True),
        ColumnSpec("customer_key", "bigint"),
        ColumnSpec("employee_key", "bigint"),
        ColumnSpec("product_key", "bigint"),
        ColumnSpec("quantity", "int", required=True),
        ColumnSpec("unit_price", MONEY, required=True),
        ColumnSpec("discount", "double", required=True),
        ColumnSpec("tax_rate", "double", required=True),
        ColumnSpec("total_revenue", MONEY, required=True),
        ColumnSpec("freight_cost", MONEY),
        _text_column("order_status"),
    ),
    role="sales",
    date_column="order_date",
    amount="total_revenue",
    party=DIM_CUSTOMER,
)
FACT_PURCHASES = Fact(
    "fact_purchases",
    (
        _key("purchase_key"),
        ColumnSpec("creation_date", "timestamp_ntz", required=True),
        ColumnSpec("supplier_key", "bigint"),
        ColumnSpec("employee_key", "bigint"),
        ColumnSpec("product_key", "bigint"),
        ColumnSpec("quantity", "int", required=True),
        ColumnSpec("unit_cost", MONEY, required=True),
        ColumnSpec("total_purchase_cost", MONEY, required=True),
    ),
    role="purchases",
    date_column="creation_date",
    amount="total_purchase_cost",
    party=DIM_SUPPLIER,
)

DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_SUPPLIER, DIM_EMPLOYEE)
FACTS = (FACT_SALES, FACT_PURCHASES)
TABLES = (*DIMENSIONS, *FACTS)
