"""Integrity checks for problems that primary keys do not prevent: orphaned and duplicate sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from starledger.functions.measures import to_money, order_value
from starledger.operators.collation import collated
from starledger.operators.joins import find_skewed_keys, lookup
from starledger.operators.ranges import task_count
from starledger.operators.star import SalesSource, Star
from starledger.schema import CUSTOMERS, PRODUCTS, SALES, TableSpec


def find_orphan_sales(star: Star, dimension: TableSpec) -> DataFrame:
    """Return sales whose foreign key is not in the dimension. Matching is case- and whitespace-sensitive."""
    dimension_keys = star.table(dimension).select(dimension.key)
    return lookup(star.sales, dimension_keys, dimension.key, "left_anti").select(
        *SALES.column_names
    )


def join_integrity(
    star: Star, aggregates: Mapping[TableSpec, SalesSource] | None = None
) -> DataFrame:
    """Return the orphan count and pass/fail status for the product and customer foreign keys.

    ``aggregates`` optionally maps a dimension to sales pre-aggregated by its foreign key.
    """

    def check_foreign_key(dimension: TableSpec, label: str) -> DataFrame:
        source = (aggregates or {}).get(dimension, star)
        sales_by_key = source.totals([f"sold_{dimension.key}"], ["transactions"]).toDF(
            dimension.key, "count"
        )
        orphan_count = coalesce(F.sum("count"), lit(0))
        return sales_by_key.join(star.table(dimension), dimension.key, "left_anti").agg(
            lit(f"Transactions with no matching {label}").alias("check_name"),
            orphan_count.alias("orphan_count"),
            when(orphan_count == 0, "PASS")
            .otherwise(f"FAIL - check {label}ID values")
            .alias("check_result"),
        )

    return check_foreign_key(PRODUCTS, "Product").unionByName(
        check_foreign_key(CUSTOMERS, "Customer")
    )


def unknown_key_worklist(star: Star, dimension: TableSpec) -> DataFrame:
    """List the unmatched foreign keys to fix, each with its sales totals and date range.

    ``suggested_key`` is a dimension key that differs only in case, accents or trailing spaces.
    If it is null, the dimension is probably missing a row.
    """
    key = dimension.key
    dimension_keys = star.table(dimension).select(dimension.key)
    sales_by_key = star.sales.groupBy(key).agg(
        count("*").alias("transactions"),
        to_money(F.sum(order_value())).alias("gross_sales"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    unmatched = sales_by_key.join(dimension_keys, key, "left_anti").withColumnRenamed(
        key, "key_value"
    )
    suggestions = dimension_keys.groupBy(collated(key)).agg(
        F.min(key).alias("suggested_key")
    )
    with_suggestions = unmatched.join(
        suggestions, collated("key_value") == collated("suggested_key"), "left"
    )
    return with_suggestions.select(
        lit(key).alias("key_column"), *unmatched.columns, "suggested_key"
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return groups of sales that differ only in transaction ID, with the overcounted revenue.

    Almost every sale is unique, so map-side aggregation would just hold an entire input split in memory.
    Instead, sales are first repartitioned by their attributes, with skewed groups salted to bound partition size.
    """
    num_partitions = task_count(sales, sales.count())
    hashed = sales.select(
        *SALES.column_names, xxhash64(*SALES.attributes).alias("_hash")
    )
    with_salt_counts = hashed.join(
        broadcast(find_skewed_keys(hashed, ["_hash"])), "_hash", "left"
    )
    salted = with_salt_counts.select(
        *SALES.column_names, pmod(xxhash64(SALES.key), col("_slices")).alias("_slice")
    )
    partial_aggs = (
        salted.repartition(num_partitions, *SALES.attributes, "_slice")
        .groupBy(*SALES.attributes, "_slice")
        .agg(
            F.min(SALES.key).alias("first"),
            F.max(SALES.key).alias("last"),
            count("*").alias("bookings"),
        )
    )
    candidates = partial_aggs.where("bookings > 1 OR _slice IS NOT NULL").repartition(
        num_partitions, *SALES.attributes
    )
    groups = candidates.groupBy(*SALES.attributes).agg(
        F.min("first").alias("first_transaction_id"),
        F.max("last").alias("last_transaction_id"),
        F.sum("bookings").alias("bookings"),
    )
    return groups.where(col("bookings") > 1).select(
        "first_transaction_id",
        "last_transaction_id",
        *SALES.attributes,
        "bookings",
        to_money((col("bookings") - 1) * order_value()).alias("excess_sales"),
    )
