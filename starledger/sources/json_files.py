"""Parse customer input files, each containing one JSON array of flat objects.

Field names must match exactly. Strings are unchanged, numbers and booleans are read as strings, and
missing fields are null. Objects, arrays and values over the maximum length are *unusable* and set to null.
An invalid element does not affect the others. JSON arrays are not splittable, so parsing is parallelized by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starledger.schema import CUSTOMER_FILE_FIELDS, CUSTOMERS
from starledger.sources.inbox import Inbox
from starledger.sources.json_arrays import parse_arrays

UNREADABLE_FILE = "*:unreadable_file"
UNUSABLE_KEY = "customer_id:unusable"
MISSING_KEY = "customer_id:required"


def read_raw_files(inbox: Inbox) -> DataFrame:
    """Read each file in an inbox as one ``(file_name, raw_json)`` row. An empty file yields an empty string."""
    raw_df = inbox.scan(inbox.spark.read.format("binaryFile"))
    non_empty_df = inbox.named(
        raw_df.selectExpr("_metadata.file_path", "string(content) AS raw_json"),
        "file_path",
    )
    empty_df = inbox.empty_files(non_empty_df).withColumn("raw_json", lit(""))
    return non_empty_df.select("file_name", "raw_json").unionByName(empty_df)


def shred_elements(files: DataFrame) -> DataFrame:
    """Flatten each file into one row per array element, or one row with a null ``element_no`` if it has none.

    In addition to the five customer columns, each row has ``file_name``, ``is_readable``, ``element_no``,
    the raw ``element`` text, and a ``<column>_unusable`` flag for each customer column.
    """
    flag_exprs, value_exprs = [], []
    for index, column in enumerate(CUSTOMERS.columns):
        is_unusable = f"getbit(nested, {index}) = 1 OR coalesce(length(fields[{index}]) > {column.width}, false)"
        flag_exprs.append(f"{is_unusable} AS {column.name}_unusable")
        value_exprs.append(f"if({is_unusable}, NULL, fields[{index}]) AS {column.name}")
    parsed_df = parse_arrays(
        files, [CUSTOMER_FILE_FIELDS[name] for name in CUSTOMERS.column_names]
    )
    return parsed_df.selectExpr(
        "file_name", "is_readable", "element_no", "element", *value_exprs, *flag_exprs
    )


def shred_leniently(files: DataFrame) -> DataFrame:
    """Return every element as a customer row, setting invalid fields to null, including the key."""
    elements = shred_elements(files).where(col("element_no").isNotNull())
    return elements.select("file_name", "element_no", *CUSTOMERS.column_names)


def parse_json_records(files: DataFrame) -> DataFrame:
    """Parse JSON files into records with the same structure as CSV records.

    An element is valid if it has a usable key. An unreadable file yields one invalid record.
    """
    is_readable = col("is_readable")
    has_null_key = col(CUSTOMERS.key).isNull()
    reason = (
        when(~is_readable, UNREADABLE_FILE)
        .when(col(f"{CUSTOMERS.key}_unusable"), UNUSABLE_KEY)
        .when(has_null_key, MISSING_KEY)
    )
    return (
        shred_elements(files)
        .where(col("element_no").isNotNull() | ~is_readable)
        .select(
            "file_name",
            col("element_no").cast("bigint").alias("record_no"),
            *CUSTOMERS.column_names,
            reason.alias("reason"),
            when(has_null_key, col("element")).alias("record_text"),
            (is_readable & has_null_key).alias("keyless"),
        )
    )
