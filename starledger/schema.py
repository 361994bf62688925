"""Data model: table schemas, column constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass

PRICE_TYPE = "decimal(10,2)"
ROW_MONEY_TYPE = "decimal(22,2)"
TOTAL_MONEY_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class ColumnSpec:
    """Column definition. ``width`` is the maximum string length in Unicode code points."""

    name: str
    data_type: str
    comment: str
    required: bool = False
    width: int | None = None
    confidential: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Table definition, with columns in file order. The first column is the key.

    ``month_of`` is the date column used for monthly partitioning, and ``cluster_by`` is the sort
    order within a partition. ``bloom_filters`` lists the columns that get Parquet bloom filters
    because the sort order gives them little data skipping. ``version_column`` records the last
    change merged into a row.
    """

    name: str
    comment: str
    columns: tuple[ColumnSpec, ...]
    month_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    version_column: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def attributes(self) -> list[str]:
        return self.column_names[1:]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)


SALES = TableSpec(
    name="sales_transactions",
    comment="One row per sale of one product",
    columns=(
        ColumnSpec("transaction_id", "bigint", "Identifies the sale", required=True),
        ColumnSpec(
            "product_id",
            "string",
            "What was sold; may be unknown",
            required=True,
            width=10,
        ),
        ColumnSpec(
            "customer_id",
            "string",
            "Who bought it; may be unknown",
            required=True,
            width=10,
        ),
        ColumnSpec("sale_date", "date", "Day of the sale", required=True),
        ColumnSpec(
            "quantity", "int", "Number of units; negative for a return", required=True
        ),
        ColumnSpec(
            "unit_price",
            PRICE_TYPE,
            "What the customer paid for one unit",
            required=True,
        ),
        ColumnSpec("region", "string", "Where the sale took place", width=50),
        ColumnSpec("sales_channel", "string", "How the sale was made", width=50),
    ),
    month_of="sale_date",
    cluster_by=("region", "sales_channel", "product_id"),
    bloom_filters=("product_id", "customer_id"),
    version_column="change_id",
)

PRODUCTS = TableSpec(
    name="product_master",
    comment="One row per product, in its current state",
    columns=(
        ColumnSpec(
            "product_id", "string", "Identifies the product", required=True, width=10
        ),
        ColumnSpec("product_name", "string", "Name in the catalogue", width=100),
        ColumnSpec(
            "product_category", "string", "Top level of the catalogue", width=50
        ),
        ColumnSpec(
            "product_subcategory", "string", "May occur in several categories", width=50
        ),
        ColumnSpec(
            "cost_price",
            PRICE_TYPE,
            "Confidential: what one unit costs",
            confidential=True,
        ),
    ),
    cluster_by=("product_category", "product_subcategory"),
    bloom_filters=("product_id",),
    version_column="revision_id",
)

CUSTOMERS = TableSpec(
    name="customer_demographics",
    comment="One row per customer, in their current state",
    columns=(
        ColumnSpec(
            "customer_id", "string", "Identifies the customer", required=True, width=10
        ),
        ColumnSpec("customer_name", "string", "Name on the account", width=100),
        ColumnSpec(
            "customer_segment", "string", "Assigned commercial segment", width=50
        ),
        ColumnSpec("city", "string", "May occur in several countries", width=100),
        ColumnSpec(
            "country", "string", "Independent of the region of a sale", width=100
        ),
    ),
    cluster_by=("customer_segment", "country"),
    bloom_filters=("customer_id",),
)

STAR_TABLES = (SALES, PRODUCTS, CUSTOMERS)

_REVISION_COLUMN = ColumnSpec(
    "revision_id",
    "bigint",
    "The revision that gave the state; null for the starting one",
)

PRODUCT_STATES = TableSpec(
    name="product_states",
    comment="Every state that a product was given, whether or not it changed anything",
    columns=(
        *PRODUCTS.columns,
        _REVISION_COLUMN,
        ColumnSpec("revised_at", "timestamp", "When the revision was made"),
    ),
)

PRODUCT_HISTORY = TableSpec(
    name="product_history",
    comment="One row per version of a product",
    columns=(
        PRODUCTS.columns[0],
        ColumnSpec(
            "version_no", "int", "Counts from 1 within the product", required=True
        ),
        *PRODUCTS.columns[1:],
        _REVISION_COLUMN,
        ColumnSpec(
            "valid_from",
            "timestamp",
            "When the version began; null for the starting one",
        ),
        ColumnSpec(
            "valid_to", "timestamp", "When the next version began; null for the last"
        ),
        ColumnSpec(
            "is_current", "boolean", "Whether this is the last version", required=True
        ),
    ),
)

# Maps customer columns to their field names in JSON input files and the CSV export header.
CUSTOMER_FILE_FIELDS = {
    "customer_id": "CustomerID",
    "customer_name": "CustomerName",
    "customer_segment": "CustomerSegment",
    "city": "City",
    "country": "Country",
}

# Denormalized table read by dashboards: one row per sale, with columns in published order.
WIDE_TYPES = {
    "transaction_id": "bigint",
    "sale_date": "date",
    "sale_year": "int",
    "sale_quarter": "int",
    "quarter_label": "string",
    "month_name": "string",
    "month_num": "int",
    "day_of_week": "string",
    "region": "string",
    "sales_channel": "string",
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    **{
        column.name: column.data_type for column in PRODUCTS.columns + CUSTOMERS.columns
    },
    "gross_sales": ROW_MONEY_TYPE,
    "profit": ROW_MONEY_TYPE,
    "total_cost": ROW_MONEY_TYPE,
}
WIDE_COLUMNS = tuple(WIDE_TYPES)
WIDE_DDL = ", ".join(f"{name} {data_type}" for name, data_type in WIDE_TYPES.items())

_CSV_LINES_DDL = "file_name string, line_no bigint, line_text string"
_FEED_DDL = f"change_id bigint, {SALES.ddl}, changed_at timestamp"

# Schemas for every table a data directory may contain. Schemas are always declared, never inferred.
TABLE_DDL = {
    **{table.name: table.ddl for table in STAR_TABLES},
    "transaction_csv_lines": _CSV_LINES_DDL,
    "product_csv_lines": _CSV_LINES_DDL,
    "customer_json_files": "file_name string, raw_json string",
    "transaction_feed": _FEED_DDL,
    "product_revisions": f"revision_id bigint, {PRODUCTS.ddl}, revised_at timestamp",
    "transaction_feed_batches": f"delivery_id bigint, batch_no int, {_FEED_DDL}",
    "product_cost_history": f"cost_id bigint, product_id string, valid_from date, cost_price {PRICE_TYPE}",
    "saved_views": (
        "view_id bigint, view_name string, sale_years array<int>, regions array<string>, "
        "sales_channels array<string>, customer_segments array<string>, "
        "product_categories array<string>, granularity string, top_n int"
    ),
}


def get_quarantine_spec(table: TableSpec) -> TableSpec:
    """Return the quarantine table spec for records rejected by the last load of ``table``, with their reasons."""
    return TableSpec(
        name=f"{table.name}_quarantine",
        comment=f"Records and files that were kept out of {table.name}",
        columns=(
            ColumnSpec(
                "file_name",
                "string",
                "The delivery that held the record",
                required=True,
            ),
            ColumnSpec(
                "record_no", "bigint", "CSV line or JSON element; null for a whole file"
            ),
            ColumnSpec("record_text", "string", "The refused content"),
            ColumnSpec("reason", "string", "The rules that it breaks", required=True),
        ),
    )
