"""Read the input records for each star schema table from any supported raw file layout.

A *landing directory* contains the raw files, either in one subdirectory named after each table or in a *flat*
layout where the file name identifies the table.
Alternatively, a data directory may *archive* them in Parquet tables, with one row per line or per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from starledger.schema import CUSTOMERS, PRODUCTS, SALES, TableSpec
from starledger.sources.csv_files import parse_csv_records, read_csv_records
from starledger.sources.folders import exists
from starledger.sources.inbox import Inbox
from starledger.sources.json_files import parse_json_records, read_raw_files
from starledger.sources.scratch import Staging
from starledger.sources.tables import repartition_if_small, read_table

ARCHIVE_TABLES = {
    SALES: "transaction_csv_lines",
    PRODUCTS: "product_csv_lines",
    CUSTOMERS: "customer_json_files",
}

# In a flat directory, a file is routed to the first table whose pattern matches its name.
FILE_NAME_PATTERNS = {
    SALES: "%transaction%.csv",
    PRODUCTS: "%product%.csv",
    CUSTOMERS: "%customer%.json",
}


def infer_table_name() -> Column:
    """Infer the target table from ``file_name`` in a flat directory. The result is null if no pattern matches."""
    matches = (
        when(col("file_name").like(pattern), table.name)
        for table, pattern in FILE_NAME_PATTERNS.items()
    )
    return coalesce(*matches)


def get_flat_inbox(spark: SparkSession, folder: str, table: TableSpec) -> Inbox:
    """Return an inbox filtered to one table's files in a flat directory."""
    return Inbox(spark, folder, infer_table_name() == table.name)


def resolve_inbox(spark: SparkSession, landing_dir: str, table: TableSpec) -> Inbox:
    """Return a table's inbox for either landing layout. Raise on a wrong directory to avoid truncating the table."""
    if exists(spark, f"{landing_dir}/{table.name}"):
        return Inbox(spark, f"{landing_dir}/{table.name}")
    inbox = get_flat_inbox(spark, landing_dir, table)
    if inbox.file_names().isEmpty():
        raise FileNotFoundError(
            f"{landing_dir} has neither a subfolder nor any file for {table.name}"
        )
    return inbox


def read_records(staging: Staging, inbox: Inbox, table: TableSpec) -> DataFrame:
    """Read the records in an inbox, parsing them once and materializing them in ``staging``."""
    if table == CUSTOMERS:
        return inbox.with_hidden_files(
            staging.store(parse_json_records(read_raw_files(inbox)))
        )
    return read_csv_records(staging, inbox, table)


def read_landing_records(
    staging: Staging, landing_dir: str, table: TableSpec
) -> DataFrame:
    """Read a table's records from a landing directory, parsing them once and materializing them in ``staging``."""
    return read_records(
        staging, resolve_inbox(staging.spark, landing_dir, table), table
    )


def read_archive(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table's archived raw lines or files from a data directory, ready for parsing."""
    partition_keys = ["file_name"] if table == CUSTOMERS else ["file_name", "line_no"]
    return repartition_if_small(
        read_table(spark, data_dir, ARCHIVE_TABLES[table]), *partition_keys
    )


def read_archived_records(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    """Read and parse a table's archived records from a data directory."""
    archive = read_archive(spark, data_dir, table)
    return (
        parse_json_records(archive)
        if table == CUSTOMERS
        else parse_csv_records(archive, table)
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that pass all column validation rules. Keys are not deduplicated."""
    return records.where(col("reason").isNull())


def bad(records: DataFrame) -> DataFrame:
    """Return the invalid records to be quarantined."""
    return records.where(col("reason").isNotNull())
