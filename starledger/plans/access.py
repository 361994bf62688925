"""Role-based and read-only views for reporting tools and their users.

Spark itself has no user accounts. These jobs publish the objects on which a cluster's authorization
layer should grant SELECT, and verify that they are read-only and expose no confidential columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.measures import COST_MEASURES
from starledger.operators.star import Star
from starledger.schema import STAR_TABLES, WIDE_COLUMNS, TableSpec
from starledger.session import map_concurrently
from starledger.sources.tables import create_local_df

FINANCE_ROLE = "Finance"

# Confidential columns, plus the measures from which they could be derived.
CONFIDENTIAL_COLUMNS = frozenset(
    [
        column.name
        for table in STAR_TABLES
        for column in table.columns
        if column.confidential
    ]
    + list(COST_MEASURES)
)


def wide_for_role(star: Star, role: str) -> DataFrame:
    """Return the wide table with only the columns ``role`` may access. Cost is never read for non-Finance roles."""
    return star.rows(
        [
            name
            for name in WIDE_COLUMNS
            if role == FINANCE_ROLE or name not in CONFIDENTIAL_COLUMNS
        ]
    )


def get_role_view_name(role: str) -> str:
    """Return the name of the view that ``publish_role_views`` creates for a role."""
    return "sales_wide_finance" if role == FINANCE_ROLE else "sales_wide_general"


def publish_role_views(star: Star) -> None:
    """Register two temp views of the wide table: a full one for Finance, and one without cost for other roles."""
    for role in (FINANCE_ROLE, "General"):
        wide_for_role(star, role).createOrReplaceTempView(get_role_view_name(role))


def publish_read_only(
    spark: SparkSession, table_names: Mapping[TableSpec, str], database: str
) -> None:
    """Create one view per source table in a reporting database, excluding the confidential columns."""
    for table, source_name in table_names.items():
        columns = ", ".join(
            column
            for column in table.column_names
            if column not in CONFIDENTIAL_COLUMNS
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{table.name} AS SELECT {columns} FROM {source_name}"
        )


def audit_read_only(spark: SparkSession, database: str) -> DataFrame:
    """Report whether each object in a reporting database is writable or exposes confidential columns.

    An object passes if it is a view, which Spark never writes through, and has no confidential
    columns. Read and write permissions on the underlying tables are not checked.
    """

    def audit_object(name: str) -> tuple:
        df = spark.table(f"{database}.{name}")
        accepts_writes = (
            spark.catalog.getTable(f"{database}.{name}").tableType != "VIEW"
        )
        shows_cost = not CONFIDENTIAL_COLUMNS.isdisjoint(df.columns)
        return (
            name,
            df.count(),
            accepts_writes,
            shows_cost,
            "FAIL" if accepts_writes or shows_cost else "PASS",
        )

    object_names = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    ]
    return create_local_df(
        spark,
        map_concurrently(spark, audit_object, object_names),
        "object_name string, readable_rows bigint, accepts_writes boolean, shows_cost boolean, check_result string",
    )
