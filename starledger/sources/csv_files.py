"""Parse CSV input files into typed, validated records.

Line 1 of a file is always treated as a header, and each subsequent non-empty line is one record.
Fields map to columns by position. Fields may be double-quoted, with ``""`` as an escaped quote. An
empty field or ``\\N`` is null. Lines end in LF or CRLF. Whitespace is not trimmed.

Each record has the typed columns of its table, plus:

``file_name``, ``record_no``
    the source file and line number;
``reason``
    null for a valid record, otherwise its rule violations, e.g. ``sale_date:date,quantity:integer``;
    a line with the wrong number of fields reports only ``*:field_count``;
``record_text``
    the raw line, retained for invalid records only;
``keyless``
    whether the key (the first field) is null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    str_to_map,
    struct,
)

from starledger.functions.parsing import (
    get_rule_violation,
    split_csv_line,
    decode_csv_field,
    cast_field,
)
from starledger.schema import TableSpec
from starledger.sources.inbox import Inbox
from starledger.sources.scratch import Staging


def parse_csv_records(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Parse records from a batch or streaming DataFrame of ``(file_name, line_no, line_text)``."""
    data_lines = lines.where((col("line_no") != 1) & (col("line_text") != ""))
    return _parse_lines(
        data_lines.select("file_name", col("line_no").alias("record_no"), "line_text"),
        table,
    )


def read_csv_records(staging: Staging, inbox: Inbox, table: TableSpec) -> DataFrame:
    """Read all CSV records in an inbox, parsing them once and materializing them in ``staging``.

    Files are read as text because Spark's CSV source skips blank lines and does not expose line
    numbers or raw text, which the sender needs to fix invalid records. Large files are read in
    splits, so line numbers are derived from the line counts of the preceding splits.
    """
    raw_df = inbox.scan(
        staging.spark.read.format("text").schema("line string").option("lineSep", "\n")
    )
    lines = raw_df.selectExpr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line_text",
        r"line IN ('', '\r') AS is_empty",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "spark_partition_id() AS task",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS position",
    )
    parsed_df = staging.store(_parse_lines(lines, table))

    splits = parsed_df.groupBy("task", "split", "file_path", "file_block_start").agg(
        count("*").alias("lines"),
        F.min("position").alias("position"),
        expr("min_by(reason IS NULL, position) AS starts_valid"),
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("lines")
    splits = inbox.named(splits, "file_path").withColumn(
        "first_line", col("first_line") + line_offset
    )
    splits = staging.store(
        splits.select(
            "task", "split", "file_name", "position", "first_line", "starts_valid"
        )
    )

    # Valid lines only need checking for the rare header that parses as a record. Their lineage is otherwise computed
    # only when selected: Spark eliminates a left join to an aggregated table whose columns are unused.
    record_like_headers = staging.store(
        splits.where("first_line = 1 AND starts_valid").select("position")
    )
    split_lineage = splits.groupBy("task", "split").agg(
        expr("min(file_name) AS file_name"), expr("min(first_line - position) AS shift")
    )
    records = (
        parsed_df.where("NOT is_empty")
        .join(record_like_headers, "position", "left_anti")
        .join(split_lineage, ["task", "split"], "left")
        .withColumn("record_no", expr("position + shift"))
        .where("reason IS NULL OR record_no != 1")
        .select(
            "file_name",
            "record_no",
            *table.column_names,
            "reason",
            "record_text",
            "keyless",
        )
    )
    return inbox.with_hidden_files(records)


def parse_violations(reason: Column | str) -> Column:
    """Parse a record's ``reason`` into a map from column name to violated rule."""
    return str_to_map(reason, lit(","), lit(":"))


def _parse_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Replace ``line_text`` with typed columns and validation results, preserving all other columns."""
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    text_columns = {column: f"{column.name}_text" for column in table.columns}
    split_df = _with_columns_evaluated_once(
        lines, {"fields": split_csv_line("line_text")}
    )
    decoded_df = _with_columns_evaluated_once(
        split_df,
        {
            text: decode_csv_field(f"get(fields, {i})")
            for i, text in enumerate(text_columns.values())
        },
    )
    typed_df = _with_columns_evaluated_once(
        decoded_df,
        {
            column.name: cast_field(text, column)
            for column, text in text_columns.items()
        },
    )

    violations = concat_ws(
        ",",
        *[
            get_rule_violation(text, column.name, column)
            for column, text in text_columns.items()
        ],
    )
    validated_df = _with_columns_evaluated_once(typed_df, {"findings": violations})
    reason = expr(
        f"if(size(fields) = {len(table.columns)}, nullif(findings, ''), '*:field_count')"
    )
    return validated_df.withColumn("reason", reason).selectExpr(
        *passthrough_columns,
        *table.column_names,
        "reason",
        "if(reason IS NULL, NULL, line_text) AS record_text",
        f"{table.key}_text IS NULL AS keyless",
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but through a generator so that filter pushdown cannot re-evaluate them."""
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )
