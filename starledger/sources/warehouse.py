"""Store the star schema as typed tables in a catalog database, with atomic commits.

Plain Parquet has no transactions, so data files are immutable and each write goes to a new ``load_id=``
partition. A table *version* is a list of these partitions, and a single pointer in the warehouse directory
records the published version of every table. Writing the pointer commits all changed tables atomically. A job
that fails before the commit has no visible effect and is safe to retry. Only one job may write at a time.

The catalog only mirrors the pointer: each version is an external table, and a view with the table's name exposes
the published version to SQL users. Opening a warehouse restores both, so no metastore is required.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from starledger.schema import STAR_TABLES, ColumnSpec, TableSpec
from starledger.session import map_concurrently
from starledger.sources.catalog import (
    STATISTICS_DDL,
    analyze,
    create_database,
    describe_table,
    to_sql_literal,
)
from starledger.sources.folders import list_partition_values
from starledger.sources.pointer import Pointer
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import create_local_df

LOAD_ID_COLUMN = "load_id"
MONTH_COLUMN = "month_start"

# Spark needs a partition filter to estimate table size from files, which lets it broadcast small tables.
_ALL_PARTITIONS_PREDICATE = f"{LOAD_ID_COLUMN} IS NOT NULL"

# Cap rows per row group: each group's bloom filter is limited to 1 MiB, and more IDs would saturate it.
_BLOOM_OPTIONS = {
    "parquet.block.row.count.limit": "750000",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# Serializes pointer updates across the threads of a job.
_PUBLISH_LOCK = threading.RLock()


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its catalog ``name`` and partition paths, such as ``load_id=.../month_start=2024-01-01``."""

    table: TableSpec
    name: str
    partitions: tuple[str, ...]


class Warehouse:
    """A catalog database for the star schema and its quarantine tables, created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = create_database(spark, database, location)
        self.location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        self.reports_folder = f"{self.location}/reports"
        self._pointer = Pointer(spark, self.location)
        self._in_catalog: set[str] = set()
        for entry in self._pointer.read().values():
            version = self._version(_table_spec_from_dict(entry["table"]), entry)
            if not self._view_shows(version):
                self._define_view(version)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(
            spark,
            f"starledger_{uuid.uuid4().hex}",
            new_scratch_path(spark, "warehouse"),
        )

    def has(self, table: TableSpec) -> bool:
        return table.name in self._pointer.read()

    def published_name(self, table: TableSpec) -> str:
        """Return the qualified name used to query the table in SQL."""
        return f"{self.database}.{table.name}"

    def current(self, table: TableSpec) -> TableVersion:
        return self._published([table])[0]

    def snapshot(self, tables: Iterable[TableSpec]) -> list[DataFrame]:
        """Read a consistent snapshot of several tables, with the same columns as ``read_stored``."""
        return [
            self.spark.table(version.name)
            .where(_ALL_PARTITIONS_PREDICATE)
            .drop(LOAD_ID_COLUMN)
            for version in self._published(tables)
        ]

    def read(self, table: TableSpec) -> DataFrame:
        """Read the declared columns of the currently published version."""
        return self.read_stored(table).select(*table.column_names)

    def read_stored(self, table: TableSpec) -> DataFrame:
        """Read the published version, including the month partition and version columns if present."""
        return self.snapshot([table])[0]

    def read_between(
        self, table: TableSpec, start_date: date, end_date: date
    ) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date``, inclusive. Partition pruning avoids listing other months."""
        in_range = col(MONTH_COLUMN).between(start_date.replace(day=1), end_date) & col(
            table.month_of
        ).between(start_date, end_date)
        return self.read_stored(table).where(in_range).select(*table.column_names)

    def create_tables(
        self, tables: Iterable[TableSpec] = STAR_TABLES, replace: bool = False
    ) -> None:
        """Create empty tables. Existing tables are left unchanged unless ``replace`` is set."""
        self.publish(
            *[
                self._new_version(table, [])
                for table in tables
                if replace or not self.has(table)
            ]
        )

    def replace(
        self, dfs_by_table: Mapping[TableSpec, DataFrame], clustered: bool = True
    ) -> None:
        """Atomically overwrite one or more tables. Nothing is published until all writes finish.

        A bulk load with ``clustered=False`` is faster and tolerates key skew, but data skipping
        then works only for date filters.
        """

        def write_version(table: TableSpec) -> TableVersion:
            return self.prepare(table, dfs_by_table[table], clustered=clustered)

        self.publish(*map_concurrently(self.spark, write_version, dfs_by_table))

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Atomically append ``df`` without rewriting existing files."""
        self.publish(self.prepare(table, df, keep=self.current(table).partitions))

    def replace_months(
        self, table: TableSpec, df: DataFrame, months: Collection[date]
    ) -> None:
        """Overwrite the given month partitions with ``df``, retaining all other partitions."""
        replaced_suffixes = tuple(
            f"{MONTH_COLUMN}={month.isoformat()}" for month in months
        )
        retained_partitions = [
            path
            for path in self.current(table).partitions
            if not path.endswith(replaced_suffixes)
        ]
        self.publish(self.prepare(table, df, keep=retained_partitions))

    def prepare(
        self,
        table: TableSpec,
        df: DataFrame,
        keep: Iterable[str] = (),
        clustered: bool = True,
    ) -> TableVersion:
        """Write ``df`` and return an unpublished version that also includes the partitions in ``keep``."""
        load_partition = f"{LOAD_ID_COLUMN}=l{uuid.uuid4().hex}"
        load_path = f"{self._folder(table)}/{load_partition}"
        output_df = _select_stored_columns(table, df)
        partition_by = [MONTH_COLUMN] if table.month_of else []
        if clustered and table.cluster_by:
            writer = _clustering_writer(table, output_df, partition_by)
        else:
            writer = output_df.hint("rebalance", *partition_by).write
        writer.parquet(load_path, partitionBy=partition_by or None)

        new_partitions = [load_partition]
        if table.month_of:
            new_partitions = [
                f"{load_partition}/{MONTH_COLUMN}={month}"
                for month in list_partition_values(self.spark, load_path, MONTH_COLUMN)
            ]
        return self._new_version(table, [*keep, *new_partitions])

    def publish(self, *versions: TableVersion) -> None:
        """Atomically commit the given versions and refresh statistics for previously analyzed tables.

        The replaced versions remain readable for in-flight queries.
        """
        with _PUBLISH_LOCK:
            state = self._pointer.read()
            tables_to_analyze = {
                version.table: version.name
                for version in versions
                if state.get(version.table.name, {}).get("statistics")
            }
            statistics = analyze(self.spark, tables_to_analyze)
            previous_state = dict(state)
            for version in versions:
                # Fail before committing if the version is unreadable.
                self.spark.table(version.name)
                state[version.table.name] = {
                    "table": asdict(version.table),
                    "id": version.name.rpartition("__")[2],
                    "partitions": version.partitions,
                    "replaced_partitions": previous_state.get(
                        version.table.name, {}
                    ).get("partitions", []),
                    "statistics": statistics.get(version.table),
                }
            self._pointer.write(state)
            for version in versions:
                self._define_view(version)
                if version.table.name in previous_state:
                    self._forget_all_but(
                        version.table,
                        [
                            entries[version.table.name]["id"]
                            for entries in (previous_state, state)
                        ],
                    )

    def analyze(self, tables: Iterable[TableSpec] = STAR_TABLES) -> None:
        """Compute table statistics. Each later commit to these tables refreshes them, at the cost of one scan."""
        with _PUBLISH_LOCK:
            state = self._pointer.read()
            for table, statistics in analyze(
                self.spark,
                {version.table: version.name for version in self._published(tables)},
            ).items():
                state[table.name]["statistics"] = statistics
            self._pointer.write(state)

    def statistics(self) -> DataFrame:
        """Return the current row and column statistics of analyzed tables without scanning their data."""
        rows = [
            row
            for entry in self._pointer.read().values()
            for row in entry["statistics"] or ()
        ]
        return create_local_df(self.spark, rows, STATISTICS_DDL)

    def superseded_folders(self, table: TableSpec) -> list[str]:
        """List paths unused by the current and previous versions, for the storage owner to expire between jobs."""
        table_dir = self._folder(table)
        partitions = [
            f"{LOAD_ID_COLUMN}={load_id}"
            for load_id in list_partition_values(self.spark, table_dir, LOAD_ID_COLUMN)
        ]
        if table.month_of:
            partitions = [
                f"{load_partition}/{MONTH_COLUMN}={month}"
                for load_partition in partitions
                for month in list_partition_values(
                    self.spark, f"{table_dir}/{load_partition}", MONTH_COLUMN
                )
            ]
        entry = self._pointer.read().get(
            table.name, {"partitions": partitions, "replaced_partitions": []}
        )
        referenced_partitions = {*entry["partitions"], *entry["replaced_partitions"]}
        return [
            f"{table_dir}/{partition}"
            for partition in partitions
            if partition not in referenced_partitions
        ]

    def _folder(self, table: TableSpec) -> str:
        return f"{self.location}/{table.name}_files"

    def _published(self, tables: Iterable[TableSpec]) -> list[TableVersion]:
        state, tables = self._pointer.read(), list(tables)
        if missing := [table.name for table in tables if table.name not in state]:
            raise LookupError(f"{self.location} holds no table {missing[0]}")
        return [self._version(table, state[table.name]) for table in tables]

    def _new_version(self, table: TableSpec, partitions: list[str]) -> TableVersion:
        return self._version(table, {"id": uuid.uuid4().hex, "partitions": partitions})

    def _version(self, table: TableSpec, entry: Mapping) -> TableVersion:
        """Build a version from a pointer entry and register it in the catalog if needed."""
        version = TableVersion(
            table,
            f"{self.published_name(table)}__{entry['id']}",
            tuple(entry["partitions"]),
        )
        if version.name not in self._in_catalog:
            self.spark.sql(_create_table_sql(version, self._folder(table)))
            partition_specs = (
                re.sub(r"=([^/]+)", r"='\1'", path).replace("/", ", ")
                for path in version.partitions
            )
            if partition_clauses := " ".join(
                f"PARTITION ({spec})" for spec in partition_specs
            ):
                self.spark.sql(
                    f"ALTER TABLE {version.name} ADD IF NOT EXISTS {partition_clauses}"
                )
            self._in_catalog.add(version.name)
        return version

    def _view_shows(self, version: TableVersion) -> bool:
        view = self.published_name(version.table)
        return (
            self.spark.catalog.tableExists(view)
            and version.name in describe_table(self.spark, view)["view_text"]
        )

    def _define_view(self, version: TableVersion) -> None:
        view = self.published_name(version.table)
        query = f"SELECT {', '.join(version.table.column_names)} FROM {version.name} WHERE {_ALL_PARTITIONS_PREDICATE}"
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )

    def _forget_all_but(self, table: TableSpec, retained_ids: list[str]) -> None:
        """Drop versions not in ``retained_ids`` from the catalog. They are external tables, so no files are deleted."""
        for row in self.spark.sql(
            f"SHOW TABLES IN {self.database} LIKE '{table.name}__*'"
        ).collect():
            if (
                match := re.fullmatch(rf"{table.name}__([0-9a-f]{{32}})", row.tableName)
            ) and match[1] not in retained_ids:
                self.spark.sql(f"DROP TABLE {self.database}.{row.tableName}")


def _table_spec_from_dict(fields: Mapping) -> TableSpec:
    tuple_fields = {
        name: tuple(value) for name, value in fields.items() if isinstance(value, list)
    }
    return TableSpec(
        **{
            **fields,
            **tuple_fields,
            "columns": tuple(ColumnSpec(**column) for column in fields["columns"]),
        }
    )


def _create_table_sql(version: TableVersion, location: str) -> str:
    table = version.table
    columns = [_column_definition(column) for column in table.columns]
    if table.version_column:
        columns.append(
            f"{table.version_column} bigint COMMENT 'The last change merged into the row'"
        )
    partition_ddl = f"{LOAD_ID_COLUMN} string" + (
        f", {MONTH_COLUMN} date" if table.month_of else ""
    )
    # The catalog drops NOT NULL constraints on file-based tables, so record them as a table property.
    properties = {
        "required_columns": ",".join(
            column.name for column in table.columns if column.required
        ),
        "confidential_columns": ",".join(
            column.name for column in table.columns if column.confidential
        ),
    }
    return f"""
        CREATE TABLE IF NOT EXISTS {version.name} ({", ".join(columns)})
        USING parquet
        PARTITIONED BY ({partition_ddl})
        LOCATION {to_sql_literal(location)}
        COMMENT {to_sql_literal(table.comment)}
        TBLPROPERTIES ({", ".join(f"'{name}' = '{value}'" for name, value in properties.items())})
    """


def _column_definition(column: ColumnSpec) -> str:
    data_type = f"varchar({column.width})" if column.width else column.data_type
    return f"{column.name} {data_type} COMMENT {to_sql_literal(column.comment)}"


def _select_stored_columns(table: TableSpec, df: DataFrame) -> DataFrame:
    columns = [
        f"CAST({column.name} AS {column.data_type}) AS {column.name}"
        for column in table.columns
    ]
    if table.version_column:
        version_expr = (
            table.version_column if table.version_column in df.columns else "NULL"
        )
        columns.append(f"CAST({version_expr} AS bigint) AS {table.version_column}")
    if table.month_of:
        columns.append(f"trunc({table.month_of}, 'month') AS {MONTH_COLUMN}")
    return df.selectExpr(*columns)


def _clustering_writer(
    table: TableSpec, df: DataFrame, partition_by: list[str]
) -> DataFrameWriter:
    """Return a writer that sorts rows and adds bloom filters to enable data skipping for common filters.

    Range partitioning also includes the table key, so partitions stay balanced when a sort column is skewed.
    """
    sort_columns = [*partition_by, *table.cluster_by]
    options = _BLOOM_OPTIONS | {
        f"parquet.bloom.filter.enabled#{name}": "true" for name in table.bloom_filters
    }
    return (
        df.repartitionByRange(*sort_columns, table.key)
        .sortWithinPartitions(*sort_columns)
        .write.options(**options)
    )
