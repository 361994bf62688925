"""Primary key validation and deduplication, since Parquet does not enforce key constraints.

All operators use partial aggregation, so heavily skewed keys are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from starledger.schema import TableSpec


class PrimaryKeyError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate keys, each with its ``record_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("record_count"))
    return counts.where(col(key).isNull() | (col("record_count") > 1))


def require_primary_key(df: DataFrame, table: TableSpec) -> None:
    """Raise ``PrimaryKeyError`` on null or duplicate keys. A duplicate dimension key would fan out sales in a join."""
    examples = (
        find_key_violations(df, table.key)
        .orderBy(desc("record_count"), table.key)
        .take(5)
    )
    if examples:
        details = ", ".join(f"{key!r} ({count} rows)" for key, count in examples)
        raise PrimaryKeyError(
            f"{table.name}.{table.key} is null or repeated, for example {details}"
        )


def deduplicate_by_key(
    df: DataFrame, table: TableSpec, **aggregates: Column
) -> DataFrame:
    """Return one row per key, with ``is_disputed`` set if its rows differ under null-safe comparison.

    When rows conflict, the attributes come from just one of them and should not be relied on.
    Comparing whole rows requires a sort, so filter large tables to their duplicate keys first.
    """
    attributes = struct(*table.attributes)
    agg_exprs = {
        "least": F.min(attributes),
        "greatest": F.max(attributes),
        **aggregates,
    }
    aggregated = df.groupBy(table.key).agg(
        *[aggregate.alias(name) for name, aggregate in agg_exprs.items()]
    )
    return aggregated.selectExpr(
        table.key, "least.*", "least != greatest AS is_disputed", *aggregates
    )


def get_latest_records(df: DataFrame, key: str, version_column: str) -> DataFrame:
    """Return one row with the highest version per key. Spark applies this limit in each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(desc(version_column))
    )
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def get_latest_changes(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the latest change per primary key, regardless of arrival order or duplicate delivery."""
    return get_latest_records(
        changes.select(*table.column_names, table.version_column),
        table.key,
        table.version_column,
    )
