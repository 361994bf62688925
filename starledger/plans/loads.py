"""Full reloads from a landing folder.

Each load parses its files once, stages the new table and its quarantine table, and then publishes
them together. Readers see the old rows until then, so an interrupted load can safely be
rerun. Load reports are written to the warehouse's reports folder and also returned.

Single-table loads are bulk loads that keep duplicate keys; run ``maintenance.validate_keys_and_optimize``
after them. ``load_star`` and ``load_flat_folder`` run all steps in one job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from starledger.functions.measures import to_money
from starledger.operators.joins import lookup
from starledger.operators.keys import find_key_violations, deduplicate_by_key
from starledger.operators.star import Star
from starledger.quality import profiles, totals, volumes
from starledger.quality.file_audits import preview_raw_files
from starledger.schema import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STAR_TABLES,
    TableSpec,
    get_quarantine_spec,
)
from starledger.session import map_concurrently
from starledger.sources.datasets import write_dataset, write_datasets
from starledger.sources.deliveries import (
    bad,
    get_flat_inbox,
    resolve_inbox,
    read_landing_records,
    read_records,
    infer_table_name,
    filter_valid_records,
)
from starledger.sources.inbox import HIDDEN_NAME, Inbox
from starledger.sources.json_files import UNREADABLE_FILE, UNUSABLE_KEY, read_raw_files
from starledger.sources.scratch import Staging
from starledger.sources.tables import create_local_df
from starledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RECORD_STATUSES = ("loaded", "copy", "clashing", "bad")


def reload_csv(warehouse: Warehouse, landing_dir: str, table: TableSpec) -> DataFrame:
    """Overwrite a table with the valid records from its CSV files, and its quarantine table with the invalid ones."""
    with Staging(warehouse.spark) as staging:
        records = read_landing_records(staging, landing_dir, table)
        warehouse.replace(
            {
                table: filter_valid_records(records),
                get_quarantine_spec(table): bad(records),
            },
            clustered=False,
        )
    return warehouse.read(table)


def load_transactions(warehouse: Warehouse, landing_dir: str) -> dict[str, DataFrame]:
    """Overwrite the sales table with all valid records from the sales files, keeping duplicate rows and keys."""
    loaded = reload_csv(warehouse, landing_dir, SALES)
    return _report(warehouse, transaction_profile=profiles.transaction_profile(loaded))


def load_products(warehouse: Warehouse, landing_dir: str) -> dict[str, DataFrame]:
    """Overwrite the products table with all valid records from the product files. Unknown costs stay null."""
    loaded = reload_csv(warehouse, landing_dir, PRODUCTS)
    return _report(
        warehouse,
        product_profile=profiles.product_profile(loaded),
        category_cost_range=profiles.category_cost_range(loaded),
    )


def load_customers(warehouse: Warehouse, landing_dir: str) -> dict[str, DataFrame]:
    """Overwrite the customers table from the JSON files, validating keys strictly and attributes leniently.

    An entire file is rejected if it is unreadable or contains an invalid key. In other files, elements
    without a key are skipped and invalid attributes become null. Duplicate keys are kept.
    """
    inbox = resolve_inbox(warehouse.spark, landing_dir, CUSTOMERS)
    with Staging(warehouse.spark) as staging:
        records = read_records(staging, inbox, CUSTOMERS)
        file_errors = records.where(
            col("reason").isin(UNREADABLE_FILE, UNUSABLE_KEY, HIDDEN_NAME)
        )
        rejected_files = staging.store(
            file_errors.select("file_name", "reason").distinct()
        )
        accepted = lookup(
            filter_valid_records(records),
            rejected_files,
            "file_name",
            "left_anti",
            spread_by=["record_no"],
        )
        invalid_records = bad(records).dropna(subset="record_no")
        quarantined = invalid_records.unionByName(
            rejected_files, allowMissingColumns=True
        )
        warehouse.replace(
            {CUSTOMERS: accepted, get_quarantine_spec(CUSTOMERS): quarantined},
            clustered=False,
        )
    loaded = warehouse.read(CUSTOMERS)
    return _report(
        warehouse,
        raw_json_preview=preview_raw_files(read_raw_files(inbox)),
        customer_profile=profiles.customer_profile(loaded),
        segment_countries=profiles.segment_countries(loaded),
    )


def load_star(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Load the full star schema, deduplicating each table by key, and return the closing report.

    The three typed tables are created or replaced, with a layout optimized for common filters.
    Exact duplicates are loaded once. Conflicting records with the same key are all quarantined, along with
    invalid records and unreadable files, so the result does not depend on file order.
    """
    with Staging(warehouse.spark) as staging:
        _load_deduplicated_tables(
            warehouse,
            staging,
            lambda table: resolve_inbox(warehouse.spark, landing_dir, table),
        )
    return write_dataset(
        closing_report(Star.from_warehouse(warehouse)),
        warehouse.reports_folder,
        "closing_report",
    )


def load_flat_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load the star schema like ``load_star``, but from one flat folder, and return a per-file audit report.

    A file's ``outcome`` is ``read``, ``unreadable``, or ``refused`` if it is hidden or its name matches no table.
    Its records are ``loaded``, ``copy`` (a duplicate of an earlier record by file name and position),
    ``clashing`` (a key conflict) or ``bad`` (invalid).
    Raises ``RuntimeError`` if a table's row count differs from the number of records loaded from its files.
    """
    spark = warehouse.spark
    with Staging(spark) as staging:
        results = _load_deduplicated_tables(
            warehouse, staging, lambda table: get_flat_inbox(spark, folder, table)
        )
        counts = reduce(
            DataFrame.unionByName, [result.accounts() for result in results]
        )
        outcome = (
            when(infer_table_name().isNull() | col("is_hidden"), "refused")
            .when(col("is_unreadable"), "unreadable")
            .otherwise("read")
        )
        count_columns = [f"{status}_records" for status in _RECORD_STATUSES]
        files = (
            Inbox(spark, folder)
            .file_names()
            .join(counts, "file_name", "left")
            .fillna(0, count_columns)
        )
        files = files.select(
            "file_name",
            infer_table_name().alias("table_name"),
            outcome.alias("outcome"),
            *count_columns,
            "first_bad_position",
        )
        report = write_dataset(files, warehouse.reports_folder, "loaded_files")

    loaded_counts = dict(report.groupBy("table_name").sum("loaded_records").collect())
    for name, row_count, *_ in volumes.row_counts(
        Star.from_warehouse(warehouse)
    ).collect():
        if row_count != loaded_counts.get(name, 0):
            raise RuntimeError(
                f"{name} has {row_count} rows, but its files loaded {loaded_counts.get(name, 0)}"
            )
    return report


def closing_report(star: Star) -> DataFrame:
    """Return the load sign-off metrics: rows per table, transactions per quarter and the total profit reconciliation."""
    quarters = star.totals(["sale_year", "sale_quarter"], ["transactions"])
    reconciliation = totals.totals_proof(star).where("is_total")
    sections = {
        "row_count": volumes.row_counts(star).select("table_name", "row_count"),
        "quarter": quarters.select(
            format_string("%d-Q%d", "sale_year", "sale_quarter"), "transactions"
        ),
        "total": reconciliation.unpivot(
            [], ["correct_profit", "wrong_formula"], "item", "amount"
        ),
    }
    labelled = [
        df.toDF("item", "amount").select(
            lit(name).alias("section_name"), "item", to_money("amount").alias("figure")
        )
        for name, df in sections.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def validate_and_reload(
    warehouse: Warehouse, records_by_table: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Overwrite all given tables, or none if any has an invalid record or a duplicate key.

    ``records_by_table`` holds the incoming records. The result has one row per table with its
    validation counts, a sample error in ``objection``, whether the data was ``published``, and
    the table's final row count.
    """
    spark = warehouse.spark
    tables = list(records_by_table)
    validation_stats = map_concurrently(
        spark,
        lambda table: _compute_validation_stats(records_by_table[table], table),
        tables,
    )
    errors = {
        stats.table_name: stats.objection
        for stats in validation_stats
        if stats.objection
    }
    if errors:
        log.warning("Reload refused: %s", errors)
    else:
        warehouse.replace(records_by_table)

    row_counts = map_concurrently(
        spark,
        lambda table: warehouse.read(table).count() if warehouse.has(table) else 0,
        tables,
    )
    return create_local_df(
        spark,
        [
            (*stats, not errors, row_count)
            for stats, row_count in zip(validation_stats, row_counts)
        ],
        "table_name string, records_offered bigint, bad_records bigint, repeated_keys bigint, objection string, "
        "published boolean, rows_after bigint",
    )


def validate_and_load_star(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Run ``validate_and_reload`` on all three tables from a landing folder."""
    with Staging(warehouse.spark) as staging:
        records = map_concurrently(
            warehouse.spark,
            lambda t: read_landing_records(staging, landing_dir, t),
            STAR_TABLES,
        )
        return validate_and_reload(warehouse, dict(zip(STAR_TABLES, records)))


def _report(warehouse: Warehouse, **reports: DataFrame) -> dict[str, DataFrame]:
    return write_datasets(warehouse.spark, reports, warehouse.reports_folder)


class _DeduplicatedRecords:
    """A table's incoming records, deduplicated by key. Only records with duplicate keys are compared."""

    def __init__(self, staging: Staging, records: DataFrame, table: TableSpec):
        self._records, self._table = records, table
        self._repeated = staging.store(
            find_key_violations(filter_valid_records(records), table.key).select(
                table.key
            )
        )
        duplicates = self._by_key(
            filter_valid_records(records), self._repeated, "left_semi"
        )
        self._verdicts = staging.store(
            deduplicate_by_key(
                duplicates, table, first=F.min(struct("file_name", "record_no"))
            )
        )

    def contents(self) -> dict[TableSpec, DataFrame]:
        """Return the rows to write to the table and to its quarantine table."""
        table = self._table
        columns = self._table.column_names
        # Use a plain shuffle anti-join so Spark can split the partition of a skewed key.
        unique = (
            filter_valid_records(self._records)
            .select(*columns)
            .join(self._repeated, table.key, "left_anti")
        )
        deduplicated = self._verdicts.where("NOT is_disputed").select(*columns)
        conflicting_keys = self._verdicts.where("is_disputed").select(table.key)
        conflicts = self._by_key(
            filter_valid_records(self._records), conflicting_keys, "left_semi"
        ).withColumns(
            {
                "reason": lit(f"{table.key}:key_clash"),
                "record_text": to_json(struct(*columns)),
            }
        )
        return {
            table: unique.unionByName(deduplicated),
            get_quarantine_spec(table): bad(self._records).unionByName(conflicts),
        }

    def accounts(self) -> DataFrame:
        """Return per-file record counts by status, the first invalid record's position and file-level error flags."""
        status_expr = """CASE WHEN record_no IS NULL THEN NULL WHEN reason IS NOT NULL THEN 'bad'
                       WHEN is_disputed THEN 'clashing' WHEN first != struct(file_name, record_no) THEN 'copy'
                       ELSE 'loaded' END"""
        dedup_results = self._verdicts.select(self._table.key, "is_disputed", "first")
        classified = self._by_key(self._records, dedup_results, "left").withColumn(
            "fate", expr(status_expr)
        )
        return classified.groupBy("file_name").agg(
            *[
                expr(f"count_if(fate = '{status}') AS {status}_records")
                for status in _RECORD_STATUSES
            ],
            expr("min(record_no) FILTER (WHERE fate = 'bad') AS first_bad_position"),
            bool_or(col("reason") == HIDDEN_NAME).alias("is_hidden"),
            bool_or(col("reason") == UNREADABLE_FILE).alias("is_unreadable"),
        )

    def _by_key(self, records: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return lookup(
            records, keys, self._table.key, how, spread_by=["file_name", "record_no"]
        )


def _load_deduplicated_tables(
    warehouse: Warehouse, staging: Staging, get_inbox: Callable[[TableSpec], Inbox]
) -> list[_DeduplicatedRecords]:
    def read_and_deduplicate(table: TableSpec) -> _DeduplicatedRecords:
        return _DeduplicatedRecords(
            staging, read_records(staging, get_inbox(table), table), table
        )

    results = map_concurrently(warehouse.spark, read_and_deduplicate, STAR_TABLES)
    warehouse.replace(
        {table: df for result in results for table, df in result.contents().items()}
    )
    return results


def _compute_validation_stats(records: DataFrame, table: TableSpec) -> Row:
    """Count all records, invalid records and duplicate keys among valid records, and include a sample error."""
    valid_key = when(col("reason").isNull(), col(table.key)).alias("valid_key")
    key_counts = records.groupBy(valid_key, "reason").count()
    return key_counts.selectExpr(
        f"'{table.name}' AS table_name",
        "coalesce(sum(count), 0) AS records_offered",
        "coalesce(sum(count) FILTER (WHERE valid_key IS NULL), 0) AS bad_records",
        "count_if(valid_key IS NOT NULL AND count > 1) AS repeated_keys",
        "min(coalesce('a record breaks ' || reason, if(count > 1, 'key ' || valid_key || ' is repeated', NULL)))"
        " AS objection",
    ).first()
