"""Schemas for purchase lines and the tables derived from them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""

PURCHASE_SCHEMA: Columns = {
    "invoice_number": "string",
    "stock_code": "string",
    "detail": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(8,3)",
    "customer_id": "bigint",
    "country": "string",
}

# Maximum length of each string column, in code points.
TEXT_WIDTHS = {"invoice_number": 10, "stock_code": 20, "detail": 1000, "country": 20}

DERIVED_SCHEMA: Columns = {
    "id": "string",
    "total_amount": "decimal(19,2)",
    "day_of_week": "int",
    "batch_date": "date",
}

MONEY_TYPE = "decimal(38,2)"

_COLUMN_TYPES: Columns = {
    **PURCHASE_SCHEMA,
    **DERIVED_SCHEMA,
    "row_index": "int",
    "extras": "map<string,string>",
}


def build_schema(*names: str) -> Columns:
    """Build a schema from the given purchase or derived column names."""
    return {name: _COLUMN_TYPES[name] for name in names}


DELIVERED_LINE_SCHEMA = build_schema(*PURCHASE_SCHEMA, "batch_date")

BRONZE_SCHEMA: Columns = {
    "file_name": "string",
    "header_line": "string",
    "raw_line": "string",
    "header_of": "string",
    "batch_date": "date",
}
SILVER_SCHEMA = build_schema(
    "row_index", *PURCHASE_SCHEMA, "extras", "total_amount", "day_of_week", "batch_date"
)
SALES_SCHEMA = build_schema(
    "id",
    "invoice_number",
    "stock_code",
    "detail",
    "quantity",
    "unit_price",
    "customer_id",
    "extras",
    "total_amount",
    "batch_date",
)
INVOICES_SCHEMA = build_schema(
    "invoice_number", "invoice_date", "day_of_week", "batch_date"
)
CUSTOMERS_SCHEMA = build_schema("customer_id", "country", "batch_date")


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, names: Iterable[str], operation: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{operation} needs columns that its input lacks: {', '.join(missing)}"
        )
