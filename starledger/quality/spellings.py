"""Collation checks that ignore case, accents and trailing spaces, as many databases do by default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from starledger.functions.measures import (
    KPI_MEASURES,
    MONEY_MEASURES,
    sum_measures,
    profit_margin_pct,
)
from starledger.operators.collation import collated
from starledger.operators.star import Star
from starledger.schema import TableSpec
from starledger.sources.deliveries import filter_valid_records
from starledger.sources.scratch import store


def collated_star_join(star: Star) -> DataFrame:
    """Join every sale to its product and customer on collated keys, recovering mistyped IDs."""
    column_mapping = {
        "transaction_id": "transaction_id",
        "sold_product_id": "product_id",
        "product_id": "matched_product_id",
        "product_category": "product_category",
        "sold_customer_id": "customer_id",
        "customer_id": "matched_customer_id",
        "customer_segment": "customer_segment",
        "profit": "profit",
    }
    return star.collated().rows(list(column_mapping)).toDF(*column_mapping.values())


def collated_region_profit(star: Star) -> DataFrame:
    """Aggregate profit by region using collated product IDs and regions. Each region uses its most frequent spelling."""
    region_totals = (
        star.collated()
        .totals(["region"])
        .groupBy(collated("region").alias("group"))
        .agg(
            F.min(struct(-col("transactions"), "region"))["region"].alias("region"),
            count("region").alias("spellings"),
            *sum_measures(KPI_MEASURES),
        )
    )
    return region_totals.select(
        "region",
        "spellings",
        "transactions",
        *MONEY_MEASURES,
        profit_margin_pct(rounded=True),
    )


def collated_key_clashes(records: DataFrame, table: TableSpec) -> DataFrame:
    """Find distinct source keys that would collide under a collated primary key.

    Returns one row per key variant, with its valid record count and the minimum key in its collision group.
    """
    key_counts = store(
        filter_valid_records(records)
        .groupBy(col(table.key).alias("key_value"))
        .agg(count("*").alias("record_count"))
    )
    collision_groups = (
        key_counts.groupBy(collated("key_value"))
        .agg(F.min("key_value").alias("group_key"), count("*").alias("spellings"))
        .where(col("spellings") > 1)
        .select("group_key")
    )
    collisions = key_counts.join(
        collision_groups, collated("key_value") == collated("group_key")
    )
    return collisions.select(
        lit(table.name).alias("table_name"), "key_value", "group_key", "record_count"
    )
