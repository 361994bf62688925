"""Named queries that run the profiles, quality checks and audits against a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.star import Star
from starledger.quality import (
    file_audits,
    integrity,
    profiles,
    spellings,
    totals,
    volumes,
)
from starledger.quality.price_outliers import find_price_outliers
from starledger.schema import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES, TableSpec
from starledger.sources.datasets import write_dataset
from starledger.sources.deliveries import read_archived_records, read_archive
from starledger.sources.json_files import shred_elements, shred_leniently
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import read_table


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and distinct counts of the sales table."""
    return profiles.transaction_profile(read_table(spark, data_dir, SALES.name))


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, category counts and cost range of the product table."""
    return profiles.product_profile(read_table(spark, data_dir, PRODUCTS.name))


def category_cost_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and cost range for each category."""
    return profiles.category_cost_range(read_table(spark, data_dir, PRODUCTS.name))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, segment and country counts."""
    return profiles.customer_profile(read_table(spark, data_dir, CUSTOMERS.name))


def segment_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and distinct countries for each segment."""
    return profiles.segment_countries(read_table(spark, data_dir, CUSTOMERS.name))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the four categorical filter columns."""
    return profiles.dimension_values(Star.from_folder(spark, data_dir)).drop(
        "value_count"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's actual and expected row counts."""
    return volumes.row_counts(Star.from_folder(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and expected sales date ranges."""
    return volumes.date_coverage(Star.from_folder(spark, data_dir))


def quarter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per quarter and flag counts outside the expected range."""
    return volumes.quarter_distribution(Star.from_folder(spark, data_dir))


def orphan_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching product, whose revenue counts entirely as profit."""
    return integrity.find_orphan_sales(Star.from_folder(spark, data_dir), PRODUCTS)


def orphan_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching customer, which are not attributed to any segment or country."""
    return integrity.find_orphan_sales(Star.from_folder(spark, data_dir), CUSTOMERS)


def join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan count and pass/fail status for each foreign key of the sales table."""
    return integrity.join_integrity(Star.from_folder(spark, data_dir))


def unknown_key_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched product and customer IDs with their sales totals and suggested corrections."""
    star = Star.from_folder(spark, data_dir)
    return integrity.unknown_key_worklist(star, PRODUCTS).unionByName(
        integrity.unknown_key_worklist(star, CUSTOMERS)
    )


def double_booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate sales recorded under different transaction IDs."""
    return integrity.find_duplicate_sales(read_table(spark, data_dir, SALES.name))


def price_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price is an outlier and probably mistyped."""
    return find_price_outliers(read_table(spark, data_dir, SALES.name))


def totals_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum of row-level profit with the incorrect figure computed from column totals."""
    return totals.totals_proof(Star.from_folder(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that profit grouped by each dashboard filter sums to the grand total."""
    return totals.reconcile_totals(Star.from_folder(spark, data_dir))


def margin_averaging_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's true margin with the misleading unweighted average of row-level margins."""
    return totals.margin_averaging_error(Star.from_folder(spark, data_dir))


def collated_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to products and customers, ignoring case, accents and trailing spaces in the join keys."""
    return spellings.collated_star_join(Star.from_folder(spark, data_dir))


def collated_region_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by region, merging regions and product IDs that are equal under the collation."""
    return spellings.collated_region_profit(Star.from_folder(spark, data_dir))


def collated_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer keys in the source files that would collide in a collated primary key."""
    return _run_audit(
        spark, data_dir, spellings.collated_key_clashes, [PRODUCTS, CUSTOMERS]
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing primary keys in the source files of all three tables."""
    return _run_audit(spark, data_dir, file_audits.primary_key_check, STAR_TABLES)


def csv_rule_violations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all column rule violations in the CSV files to a quarantine table and return it."""
    violations = _run_audit(
        spark, data_dir, file_audits.rule_violations, [SALES, PRODUCTS]
    )
    return write_dataset(
        violations.hint("rebalance"),
        folder or new_scratch_path(spark, "quarantine"),
        "csv_rule_violations",
    )


def shred_customers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer JSON files into one row per element, setting invalid fields to null."""
    return shred_leniently(read_archive(spark, data_dir, CUSTOMERS))


def customer_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the strict load would reject, drop or set to null in each customer file."""
    return file_audits.audit_json_files(
        shred_elements(read_archive(spark, data_dir, CUSTOMERS))
    )


def customer_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers a reload from the source files would add, remove or change."""
    incoming = read_archived_records(spark, data_dir, CUSTOMERS)
    return file_audits.customer_reload_diff(Star.from_folder(spark, data_dir), incoming)


def _run_audit(
    spark: SparkSession,
    data_dir: str,
    audit_fn: Callable[[DataFrame, TableSpec], DataFrame],
    tables: Sequence[TableSpec],
) -> DataFrame:
    findings = [
        audit_fn(read_archived_records(spark, data_dir, table), table)
        for table in tables
    ]
    return reduce(DataFrame.unionByName, findings)
