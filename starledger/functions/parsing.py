"""Parse raw text into typed values and report validation rule violations.

Spark's casts are more lenient than the column rules: they trim whitespace, and accept exponents and
dates with a time component. Each value must therefore match a format pattern before it is cast.

The functions take their inputs as column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starledger.schema import PRICE_TYPE, ColumnSpec

CSV_NULL = r"\N"

# Match one CSV field and its trailing comma. The group captures the quoted content, or the whole unquoted field.
_QUOTED_FIELD_PATTERN = '(?<=")(?:[^"]++|"")*+(?=",)'
_UNQUOTED_FIELD_PATTERN = '(?<!")[^,]*+'
_CSV_FIELD_PATTERN = f'"?({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'

# The validation rule for each non-string type, and the format that each rule accepts.
_RULE_BY_TYPE = {
    "int": "integer",
    "bigint": "integer",
    PRICE_TYPE: "decimal",
    "date": "date",
}
_FORMAT_PATTERNS = {
    "integer": r"\A[+-]?[0-9]+\z",
    "decimal": r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
    "date": r"\A[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}\z",
}


def split_csv_line(line: str) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes.

    ``from_csv`` is no faster, and would fail the whole job on a single line with thousands of commas.
    """
    quote_aware_split = f"regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN}')"
    return expr(
        f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""
    )


def decode_csv_field(field: str) -> Column:
    """Decode a field from ``split_csv_line``: unescape doubled quotes and map empty strings and ``\\N`` to null."""
    return expr(
        f"""if({field} IN ('', r'{CSV_NULL}'), NULL, replace({field}, '""', '"'))"""
    )


def cast_field(text: str, column: ColumnSpec) -> Column:
    """Cast text to the column's data type, returning null if it is invalid for that column.

    Decimals are rounded half away from zero and must then fit the precision. Dates must be valid
    calendar dates, with or without leading zeros. Whitespace is not trimmed.
    """
    if column.data_type == "string":
        return expr(f"if(length({text}) <= {column.width}, {text}, NULL)")
    pattern = _FORMAT_PATTERNS[_RULE_BY_TYPE[column.data_type]]
    return expr(
        f"if({text} RLIKE r'{pattern}', try_cast({text} AS {column.data_type}), NULL)"
    )


def get_rule_violation(text: str, value: str, column: ColumnSpec) -> Column:
    """Return ``<column>:<rule>``, or null if the field is valid. ``value`` is ``cast_field`` applied to ``text``.

    The rule is ``required``, ``width``, ``integer``, ``decimal`` or ``date``.
    """
    missing_error = f"'{column.name}:required'" if column.required else "NULL"
    invalid_error = f"'{column.name}:{_RULE_BY_TYPE.get(column.data_type, 'width')}'"
    return expr(
        f"if({value} IS NULL, if({text} IS NULL, {missing_error}, {invalid_error}), NULL)"
    )
