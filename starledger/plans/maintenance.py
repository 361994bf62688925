"""Table maintenance: key validation, physical layout, optimizer statistics and column metadata."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.keys import require_primary_key
from starledger.operators.star import Star
from starledger.schema import STAR_TABLES, TableSpec
from starledger.session import map_concurrently
from starledger.sources.catalog import describe_table, to_sql_literal
from starledger.sources.folders import resolve_hadoop_path
from starledger.sources.tables import create_local_df
from starledger.sources.warehouse import Warehouse

_REGISTERED_IN_PLACE_PROPERTY = "registered_in_place"


def validate_keys_and_optimize(star: Star, warehouse: Warehouse) -> DataFrame:
    """Validate primary keys, rewrite the tables for fast filtering, refresh statistics and report the layout.

    The layout takes the place of database indexes. Sales are partitioned by month, sorted by region,
    channel and product, and given bloom filters on both ids; dimensions are sorted by their filter
    columns. If any key is null or duplicated, ``PrimaryKeyError`` is raised before anything is written.
    """
    spark = warehouse.spark
    map_concurrently(
        spark, lambda table: require_primary_key(star.table(table), table), STAR_TABLES
    )
    warehouse.replace({table: star.table(table) for table in STAR_TABLES})
    warehouse.analyze()
    return layout_report(warehouse)


def layout_report(warehouse: Warehouse) -> DataFrame:
    """Report each table's physical layout. Row count and size are available once the table has been analyzed."""
    rows = []
    for table in STAR_TABLES:
        version = warehouse.current(table)
        details = describe_table(warehouse.spark, version.name)
        statistics = details.get("statistics", {})
        rows.append(
            (
                table.name,
                details["partition_columns"],
                len(version.partitions),
                table.cluster_by,
                table.bloom_filters,
                statistics.get("num_rows"),
                statistics.get("size_in_bytes"),
            )
        )
    return create_local_df(
        warehouse.spark,
        rows,
        "table_name string, partitioned_by array<string>, partitions int, sorted_by array<string>, "
        "bloom_filters array<string>, row_count bigint, size_in_bytes bigint",
    )


def list_columns(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata for the published columns of the star schema tables."""
    rows = []
    for table in STAR_TABLES:
        version_name = warehouse.current(table).name
        required_columns = describe_table(warehouse.spark, version_name)[
            "table_properties"
        ]["required_columns"].split(",")
        declared_types = {
            row.col_name: row.data_type
            for row in warehouse.spark.sql(f"DESCRIBE {version_name}").collect()
        }
        for ordinal, (name, data_type) in enumerate(
            warehouse.read(table).dtypes, start=1
        ):
            varchar_match = re.fullmatch(r"varchar\((\d+)\)", declared_types[name])
            rows.append(
                (
                    table.name,
                    name,
                    ordinal,
                    data_type,
                    int(varchar_match[1]) if varchar_match else None,
                    name in required_columns,
                )
            )
    return create_local_df(
        warehouse.spark,
        rows,
        "table_name string, column_name string, ordinal int, data_type string, max_length int, is_required boolean",
    )


def register_external_table(
    spark: SparkSession, database: str, table: TableSpec, path: str
) -> str:
    """Register existing Parquet data as an external table without copying it, and return the qualified name.

    An existing table is replaced only if this function registered it. It is external, so dropping it deletes no files.
    """
    name = f"{database}.{table.name}"
    if spark.catalog.tableExists(
        name
    ) and _REGISTERED_IN_PLACE_PROPERTY in describe_table(spark, name).get(
        "table_properties", {}
    ):
        spark.sql(f"DROP TABLE {name}")
    source_clause = f"USING parquet LOCATION {to_sql_literal(resolve_hadoop_path(spark, path)[1].toString())}"
    spark.sql(
        f"CREATE TABLE {name} ({table.ddl}) {source_clause} TBLPROPERTIES ('{_REGISTERED_IN_PLACE_PROPERTY}' = 'true')"
    )
    return name
