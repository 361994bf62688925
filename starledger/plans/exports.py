"""File exports for downstream systems. Each is a ``VersionedDataset``, so a new version replaces the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from starledger.functions.parsing import CSV_NULL
from starledger.operators.star import Star
from starledger.schema import CUSTOMER_FILE_FIELDS, CUSTOMERS, WIDE_COLUMNS, WIDE_DDL
from starledger.sources.datasets import VersionedDataset

# Spark CSV options matching the dialect of the source files.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_wide_in_order(star: Star, folder: str) -> DataFrame:
    """Export the wide table, globally sorted by date and transaction id when its files are read in name order.

    Returns the exported rows with ``row_no``, their global row number. It is computed from each row's
    index within its file plus the row counts of the preceding files, so no single task processes all rows.
    """
    spark = star.sales.sparkSession
    writer = star.sorted_rows(["sale_date", "transaction_id"]).write.options(
        maxRecordsPerFile=0, compression="zstd"
    )
    path = VersionedDataset(spark, folder, "sales_wide_ordered").publish(writer.parquet)

    exported = (
        spark.read.schema(WIDE_DDL)
        .parquet(path)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    row_offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    file_offsets = (
        exported.groupBy("file_name")
        .count()
        .select("file_name", row_offset.alias("rows_before"))
    )
    row_no = col("rows_before") + col("row_index") + 1
    return exported.join(broadcast(file_offsets), "file_name").select(
        row_no.alias("row_no"), *WIDE_COLUMNS
    )


def export_customers_csv(customers: DataFrame, folder: str) -> DataFrame:
    """Export customers as UTF-8 CSV files with headers, and return the rows read back from them.

    Strings round-trip unchanged, including newlines and leading or trailing whitespace, except that
    empty strings and ``\\N`` are read back as null.
    """
    renamed = customers.select(*CUSTOMERS.column_names).toDF(
        *CUSTOMER_FILE_FIELDS.values()
    )
    writer = renamed.hint("rebalance").write.options(**_CSV_DIALECT)
    path = VersionedDataset(customers.sparkSession, folder, "customers_csv").publish(
        writer.csv
    )
    reader = customers.sparkSession.read.schema(renamed.schema).options(**_CSV_DIALECT)
    exported = reader.csv(
        path, multiLine=True, nullValue=CSV_NULL, emptyValue=CSV_NULL, mode="FAILFAST"
    )
    return exported.toDF(*CUSTOMERS.column_names)
