"""Spark catalog helpers for databases, table metadata and optimizer statistics."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from starledger.schema import TableSpec
from starledger.session import map_concurrently, session_settings

STATISTICS_DDL = (
    "table_name string, column_name string, row_count bigint, null_count bigint, "
    "min_value string, max_value string, distinct_estimate bigint"
)

_STATISTICS_SETTINGS = {"spark.sql.statistics.ndv.maxError": "0.035"}


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist, and return its lowercase name as stored in the catalog."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"A database name may hold only letters, digits and underscores: {name!r}"
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name}"
        + (f" LOCATION {to_sql_literal(location)}" if location else "")
    )
    return name.lower()


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return the extended catalog metadata for a table or view."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def analyze(
    spark: SparkSession, names: Mapping[TableSpec, str]
) -> dict[TableSpec, list[tuple]]:
    """Compute, store and return row counts and column statistics for the given tables, scanning each once."""

    def analyze_table(table: TableSpec) -> list[tuple]:
        spark.sql(
            f"ANALYZE TABLE {names[table]} COMPUTE STATISTICS FOR COLUMNS {', '.join(table.column_names)}"
        )
        return get_table_statistics(spark, table, names[table])

    with session_settings(spark, _STATISTICS_SETTINGS if names else {}):
        return dict(zip(names, map_concurrently(spark, analyze_table, names)))


def get_table_statistics(
    spark: SparkSession, table: TableSpec, name: str
) -> list[tuple]:
    """Return the statistics stored by ``analyze`` as ``STATISTICS_DDL`` rows. String columns have no min or max."""
    row_count = describe_table(spark, name)["statistics"]["num_rows"]
    rows = []
    for column in table.column_names:
        stats = dict(spark.sql(f"DESCRIBE EXTENDED {name} {column}").collect())
        min_value, max_value = (
            None if stats[bound] == "NULL" else stats[bound] for bound in ("min", "max")
        )
        null_count = int(stats["num_nulls"])
        distinct_count = int(stats["distinct_count"])
        rows.append(
            (
                table.name,
                column,
                row_count,
                null_count,
                min_value,
                max_value,
                distinct_count,
            )
        )
    return rows
