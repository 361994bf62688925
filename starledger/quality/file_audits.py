"""Pre-load audits of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    struct,
    substring,
    when,
)

from starledger.functions.measures import to_money_or_zero
from starledger.operators.keys import deduplicate_by_key
from starledger.operators.star import Star
from starledger.schema import CUSTOMERS, TableSpec
from starledger.sources.csv_files import parse_violations
from starledger.sources.deliveries import bad, filter_valid_records

PREVIEW_LENGTH = 80


def preview_raw_files(files: DataFrame) -> DataFrame:
    """Return each file's size in UTF-8 bytes and its first characters, to help confirm it is complete."""
    return files.select(
        "file_name",
        octet_length("raw_json").cast("bigint").alias("json_file_size"),
        substring("raw_json", 1, PREVIEW_LENGTH).alias("preview"),
    )


def audit_json_files(elements: DataFrame) -> DataFrame:
    """Report, per file, what the strict customer load would reject, drop or silently set to null.

    ``elements`` is the output of ``shred_elements``.
    """
    is_invalid_key = col(f"{CUSTOMERS.key}_unusable")
    is_missing_key = (
        col("element_no").isNotNull() & col(CUSTOMERS.key).isNull() & ~is_invalid_key
    )
    counts = elements.groupBy("file_name", "is_readable").agg(
        count("element_no").alias("element_count"),
        count_if(is_missing_key).alias("missing_keys"),
        count_if(is_invalid_key).alias("unusable_keys"),
        sum(count_if(f"{name}_unusable") for name in CUSTOMERS.attributes).alias(
            "unusable_attributes"
        ),
    )
    load_status = (
        when(~col("is_readable"), "unreadable")
        .when(col("unusable_keys") > 0, "refused")
        .otherwise("loaded")
    )
    rows_loaded = when(
        load_status == "loaded", col("element_count") - col("missing_keys")
    ).otherwise(0)
    return counts.select(
        "file_name",
        load_status.alias("verdict"),
        *("element_count", "missing_keys", "unusable_keys", "unusable_attributes"),
        rows_loaded.alias("rows_loaded"),
    )


def rule_violations(records: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per invalid CSV record and failing column, including the raw source line."""
    return bad(records).select(
        lit(table.name).alias("table_name"),
        "file_name",
        col("record_no").alias("line_no"),
        explode(parse_violations("reason")).alias("column_name", "rule_broken"),
        col("record_text").alias("line_text"),
    )


def primary_key_check(records: DataFrame, table: TableSpec) -> DataFrame:
    """Return duplicate primary keys among valid records, plus one null-key row if any key is missing.

    ``versions`` counts the distinct records per key, so 1 means they are exact duplicates.
    """
    is_missing_key = col("keyless")
    group_cols = [
        when(~is_missing_key, col(name)).alias(name) for name in table.column_names
    ]
    versions = (
        records.where(is_missing_key | col("reason").isNull())
        .groupBy(*group_cols)
        .count()
    )
    key_counts = versions.groupBy(table.key).agg(
        F.sum("count").alias("record_count"), count("*").alias("versions")
    )
    has_key = col(table.key).isNotNull()
    return key_counts.where(~has_key | (col("record_count") > 1)).select(
        lit(table.name).alias("table_name"),
        col(table.key).cast("string").alias("key_value"),
        "record_count",
        when(has_key, col("versions")).alias("versions"),
    )


def customer_reload_diff(star: Star, records: DataFrame) -> DataFrame:
    """Return the customers a full reload from ``records`` would add, remove or change, with their sales totals.

    A customer with multiple distinct incoming records is reported as a ``conflict``.
    """
    attributes = struct(*CUSTOMERS.attributes)
    incoming = deduplicate_by_key(filter_valid_records(records), CUSTOMERS).select(
        "customer_id", "is_disputed", attributes.alias("new")
    )
    existing = star.customers.select("customer_id", attributes.alias("old"))
    change_kind = (
        when(col("is_disputed"), "conflict")
        .when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
    )
    changed_cols = [
        expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in CUSTOMERS.attributes
    ]
    changes = (
        existing.join(incoming, "customer_id", "full")
        .select(
            "customer_id",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
        .where(col("change_kind").isNotNull())
    )
    sales_by_customer = star.totals(
        ["sold_customer_id"], ("transactions", "gross_sales")
    )
    return changes.join(
        sales_by_customer, col("customer_id") == col("sold_customer_id"), "left"
    ).select(
        *changes.columns,
        coalesce("transactions", lit(0)).alias("transactions"),
        to_money_or_zero("gross_sales").alias("gross_sales"),
    )
