"""Incremental upserts of new and corrected rows into a stored table.

Each stored row records the version of the change that wrote it, and only a newer change overwrites it. Changes can
therefore be replayed, split into batches or delivered out of order, and an interrupted merge can safely be rerun.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct, trunc, when

from starledger.functions.dates import is_in_dates
from starledger.operators.joins import semi_join_on_key
from starledger.operators.keys import get_latest_changes
from starledger.schema import PRODUCTS, SALES, TableSpec
from starledger.sources.scratch import Staging
from starledger.sources.warehouse import MONTH_COLUMN, Warehouse


def merge_transaction_feed(warehouse: Warehouse, feed: DataFrame) -> list[date]:
    """Merge the change feed into the sales table, rewriting only the affected months, and return those months."""
    target = warehouse.read_stored(SALES)
    with Staging(warehouse.spark) as staging:
        updates = get_newer_changes(staging, feed, target, SALES)
        if months := get_affected_months(updates):
            warehouse.replace_months(
                SALES,
                _upsert(
                    target.where(is_in_dates(MONTH_COLUMN, months)), updates, SALES
                ),
                months,
            )
    return months


def merge_product_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Merge revisions into the products table, and return it with each row's merge action.

    ``merge_action`` is ``inserted``, ``updated`` if any attribute changed, or ``unchanged``.
    """
    target = warehouse.read_stored(PRODUCTS)
    with Staging(warehouse.spark) as staging:
        updates = get_newer_changes(staging, revisions, target, PRODUCTS)
        if not updates.isEmpty():
            warehouse.replace({PRODUCTS: _upsert(target, updates, PRODUCTS)})

    attributes = struct(*PRODUCTS.attributes)
    previous = target.select(PRODUCTS.key, attributes.alias("earlier"))
    action = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") != attributes, "updated")
        .otherwise("unchanged")
    )
    merged = warehouse.read_stored(PRODUCTS)
    return (
        merged.join(previous, PRODUCTS.key, "left")
        .withColumn("merge_action", action)
        .drop("earlier")
    )


def get_newer_changes(
    staging: Staging, changes: DataFrame, target: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the latest change per key if it is newer than the target row, along with that row's month, if any."""
    latest = staging.store(get_latest_changes(changes, table))
    matched = semi_join_on_key(target, latest, table.key).drop(*table.attributes)
    joined = latest.join(
        matched.withColumnRenamed(table.version_column, "stored_version"),
        table.key,
        "left",
    )
    newer = joined.where(
        f"stored_version IS NULL OR stored_version < {table.version_column}"
    )
    return staging.store(newer.drop("stored_version"))


def get_affected_months(updates: DataFrame) -> list[date]:
    """Return the old and new partition months of the sales returned by ``get_newer_changes``."""
    old_and_new_months = explode(array(MONTH_COLUMN, trunc("sale_date", "month")))
    return sorted(
        month
        for (month,) in updates.select(old_and_new_months).dropna().distinct().collect()
    )


def _upsert(target: DataFrame, updates: DataFrame, table: TableSpec) -> DataFrame:
    return target.join(updates.select(table.key), table.key, "left_anti").unionByName(
        updates
    )
