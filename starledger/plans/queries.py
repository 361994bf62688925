"""Job entry points, exposed as named queries over a data folder.

The data folder is treated as read-only. Jobs write to the given ``folder`` or ``warehouse``,
defaulting to a new one under the shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.filters import Filters
from starledger.operators.star import Star
from starledger.plans import access, exports, history, maintenance, merges
from starledger.plans.dashboard import refresh_dashboard
from starledger.plans.extracts import Extract, sample_extract
from starledger.plans.validation import validate_star
from starledger.quality.volumes import row_counts
from starledger.reports.products import DEFAULT_TOP_N
from starledger.schema import (
    CUSTOMERS,
    PRODUCT_HISTORY,
    PRODUCTS,
    SALES,
    STAR_TABLES,
    TableSpec,
)
from starledger.sources.catalog import STATISTICS_DDL, analyze, create_database
from starledger.sources.datasets import write_dataset
from starledger.sources.deliveries import read_archived_records, filter_valid_records
from starledger.sources.folders import resolve_hadoop_path
from starledger.sources.scratch import checkpoint, new_scratch_path, store
from starledger.sources.tables import read_table, create_local_df, table_path
from starledger.sources.warehouse import MONTH_COLUMN, Warehouse

# Default dashboard filters.
RECENT_MAIN_CHANNELS = Filters(
    sale_years=[2023, 2024, 2025], sales_channels=["Web Shop", "Showroom", "Reseller"]
)

_PRODUCT = "product_id = 'P0000017'"
_CUSTOMER = "customer_id = 'C00000042'"
_QUARTER = (date(2024, 1, 1), date(2024, 3, 31))

# One typical predicate per access path the layout supports: within _QUARTER, and across all dates.
_QUARTER_PREDICATES = {"date": "true", "combined": f"{_PRODUCT} AND {_CUSTOMER}"}
_LOOKUP_PREDICATES = {
    SALES: {
        "all": "true",
        "product": _PRODUCT,
        "customer": _CUSTOMER,
        "region": "region = 'Tessary'",
        "channel": "sales_channel = 'Reseller'",
    },
    PRODUCTS: {
        "all": "true",
        "category": "product_category = 'Workshop'",
        "subcategory": "product_subcategory = 'Spares'",
    },
    CUSTOMERS: {
        "all": "true",
        "segment": "customer_segment = 'Key Account'",
        "country": "country = 'Drelmark'",
    },
}


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the star schema tables, and list their columns with row counts after each creation mode."""
    source = Star.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def snapshot_row_counts(alias: str) -> DataFrame:
        return checkpoint(
            row_counts(Star(warehouse.read)).selectExpr(
                "table_name", f"row_count AS {alias}"
            )
        )

    warehouse.create_tables()
    warehouse.replace(
        {table: source.table(table) for table in STAR_TABLES}, clustered=False
    )
    warehouse.create_tables()
    counts_after_create = snapshot_row_counts("rows_kept")
    warehouse.create_tables(replace=True)
    counts_after_replace = snapshot_row_counts("rows_after_replace")
    return (
        maintenance.list_columns(warehouse)
        .join(counts_after_create, "table_name")
        .join(counts_after_replace, "table_name")
    )


def key_and_lay_out_star(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate keys, optimize and analyze the tables, then count the rows matching typical filters."""
    warehouse = warehouse or Warehouse.scratch(spark)
    layout = maintenance.validate_keys_and_optimize(
        Star.from_folder(spark, data_dir), warehouse
    )
    write_dataset(layout, warehouse.reports_folder, "layout")

    def count_matches(
        table: TableSpec, df: DataFrame, predicates: dict[str, str]
    ) -> DataFrame:
        count_exprs = [
            f"count_if({condition}) AS `{name}`"
            for name, condition in predicates.items()
        ]
        counts = df.selectExpr(f"'{table.name}' AS table_name", *count_exprs)
        return counts.unpivot("table_name", None, "lookup", "row_count")

    all_time_counts = [
        count_matches(table, warehouse.read(table), predicates)
        for table, predicates in _LOOKUP_PREDICATES.items()
    ]
    quarter_counts = count_matches(
        SALES, warehouse.read_between(SALES, *_QUARTER), _QUARTER_PREDICATES
    )
    return reduce(DataFrame.unionByName, all_time_counts, quarter_counts)


def table_statistics(
    spark: SparkSession, data_dir: str, database: str = "sales_star"
) -> DataFrame:
    """Register the star schema files as external tables in ``database``, analyze them and return their statistics."""
    database = create_database(spark, database, new_scratch_path(spark, "catalog"))
    table_names = {
        table: maintenance.register_external_table(
            spark, database, table, table_path(data_dir, table.name)
        )
        for table in STAR_TABLES
    }
    return create_local_df(
        spark,
        [row for rows in analyze(spark, table_names).values() for row in rows],
        STATISTICS_DDL,
    )


def publish_reporting_views(
    spark: SparkSession, data_dir: str, database: str = "sales_reporting"
) -> DataFrame:
    """Publish the tables as views in ``database``, excluding cost, and list each view's columns and row count."""
    database = create_database(spark, database, new_scratch_path(spark, "catalog"))
    paths = {
        table: resolve_hadoop_path(spark, table_path(data_dir, table.name))[
            1
        ].toString()
        for table in STAR_TABLES
    }
    relations = {
        table: "parquet.`{}`".format(path.replace("`", "``"))
        for table, path in paths.items()
    }
    access.publish_read_only(spark, relations, database)
    views = {
        name: spark.table(name)
        for name in (f"{database}.{table.name}" for table in STAR_TABLES)
    }
    summaries = [(name, ",".join(df.columns), df.count()) for name, df in views.items()]
    return create_local_df(
        spark, summaries, "view_name string, column_names string, row_count bigint"
    )


def restricted_view(
    spark: SparkSession, data_dir: str, role: str = "Sales"
) -> DataFrame:
    """Publish per-role views of the wide table, and return the one for ``role``. Only Finance sees cost and profit."""
    access.publish_role_views(Star.from_folder(spark, data_dir).spread())
    return spark.table(access.get_role_view_name(role))


def validation_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the eight post-load checks, store each result and return a summary."""
    return validate_star(
        Star.from_folder(spark, data_dir),
        folder or new_scratch_path(spark, "validation"),
    )


def refresh_extract(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the extract of the wide table and return its monthly control totals."""
    extract = Extract(spark, folder or new_scratch_path(spark, "extract"))
    extract.refresh(Star.from_folder(spark, data_dir))
    return extract.control_totals()


def incremental_extract_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the sales change feed to the affected months of the extract, and return the monthly totals."""
    star = Star.from_folder(spark, data_dir)
    extract = _init_extract_if_missing(
        star, folder or new_scratch_path(spark, "extract")
    )
    affected_months = extract.apply_changes(
        star, read_table(spark, data_dir, "transaction_feed")
    )
    return extract.change_report(affected_months)


def repair_stale_extract(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the product revisions, then find and rebuild the months of the extract that they made stale."""
    star = Star.from_folder(spark, data_dir)
    extract = _init_extract_if_missing(
        star, folder or new_scratch_path(spark, "extract")
    )
    revised_star = Star.of(
        star.sales, store(merge_product_revisions(spark, data_dir)), star.customers
    )
    stale_months = extract.stale_months(revised_star)
    extract.rebuild_months(revised_star, stale_months)
    return extract.change_report(stale_months)


def sampled_extract(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return a weighted 1% sample of sales, stratified by year and region."""
    return sample_extract(
        read_table(spark, data_dir, SALES.name),
        folder or new_scratch_path(spark, "sample"),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    filters: Filters = RECENT_MAIN_CHANNELS,
    granularity: str = "Quarter",
    top_n: int = DEFAULT_TOP_N,
    extract_folder: str | None = None,
) -> DataFrame:
    """Write each dashboard panel's dataset from the source tables, or from the extract if ``extract_folder`` is set."""
    source = (
        Extract(spark, extract_folder).source()
        if extract_folder
        else Star.from_folder(spark, data_dir)
    )
    return refresh_dashboard(
        source,
        folder or new_scratch_path(spark, "dashboard"),
        filters,
        granularity,
        top_n,
    )


def ordered_wide_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the wide table sorted by sale date and transaction id, and return each sale with its row number."""
    exported = exports.export_wide_in_order(
        Star.from_folder(spark, data_dir), folder or new_scratch_path(spark, "export")
    )
    return exported.select(
        "row_no",
        "transaction_id",
        "sale_date",
        "product_id",
        "customer_id",
        "gross_sales",
    )


def export_customers_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Convert the valid records in the customer JSON files to CSV, and return the rows read back."""
    customers = filter_valid_records(read_archived_records(spark, data_dir, CUSTOMERS))
    return exports.export_customers_csv(
        customers, folder or new_scratch_path(spark, "export")
    )


def merge_transaction_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the change feed into the sales table, and return the table."""
    warehouse = _init_table_if_missing(
        SALES, data_dir, warehouse or Warehouse.scratch(spark)
    )
    merges.merge_transaction_feed(
        warehouse, read_table(spark, data_dir, "transaction_feed")
    )
    return warehouse.read_stored(SALES).drop(MONTH_COLUMN)


def merge_product_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the revisions into the products table, and return it with each row's merge action."""
    warehouse = _init_table_if_missing(
        PRODUCTS, data_dir, warehouse or Warehouse.scratch(spark)
    )
    return merges.merge_product_revisions(
        warehouse, read_table(spark, data_dir, "product_revisions")
    )


def product_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the revisions to the SCD Type 2 product history, and return every version with its validity period."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.has(PRODUCT_HISTORY):
        history.start_history(warehouse, read_table(spark, data_dir, PRODUCTS.name))
    history.apply_revisions(warehouse, read_table(spark, data_dir, "product_revisions"))
    return warehouse.read(PRODUCT_HISTORY)


def _init_table_if_missing(
    table: TableSpec, data_dir: str, warehouse: Warehouse
) -> Warehouse:
    """Initialize the table from the data folder if it does not exist yet."""
    if not warehouse.has(table):
        warehouse.replace(
            {table: read_table(warehouse.spark, data_dir, table.name)}, clustered=False
        )
    return warehouse


def _init_extract_if_missing(star: Star, folder: str) -> Extract:
    """Build the extract from the star schema if it does not exist yet."""
    extract = Extract(star.sales.sparkSession, folder)
    if not extract.is_built():
        extract.refresh(star)
    return extract
