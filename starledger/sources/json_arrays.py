"""Extract named fields from JSON array elements, preserving their original text.

Spark's JSON functions normalize numbers such as ``-0`` and reject a whole document over one long number or deeply
nested value. This parser runs on the executors, one batch of files at a time, and has none of those limitations.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARSED_DDL = "file_name string, is_readable boolean, element_no int, fields array<string>, nested int, element string"
_ARROW_TYPES = (
    pa.string(),
    pa.bool_(),
    pa.int32(),
    pa.list_(pa.string()),
    pa.int32(),
    pa.string(),
)

_WHITESPACE_PATTERN = r"[ \t\n\r]*"
_ARRAY_START_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(\]{_WHITESPACE_PATTERN}\Z)?"
)
_ELEMENT_DELIMITER_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}|(\]{_WHITESPACE_PATTERN}\Z))"
)
_TOKEN_RE = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]+|.', re.DOTALL)


def parse_arrays(files: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each ``raw_json`` into one row per array element, or one row with a null ``element_no`` if it has none.

    ``fields`` holds the text of each requested field, or null if it is missing, null or nested. Bit ``i`` of ``nested``
    is set if field ``i`` is an object or array. ``element`` is the element's raw JSON text.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                try:
                    rows = _rows(
                        content.as_py().decode(errors="replace"), field_names
                    ) or [(True, None, None, 0, None)]
                except ValueError:
                    rows = [(False, None, None, 0, None)]
                columns = map(
                    pa.array, [[file_name] * len(rows), *zip(*rows)], _ARROW_TYPES
                )
                yield pa.record_batch(
                    list(columns),
                    [column.split()[0] for column in _PARSED_DDL.split(", ")],
                )

    content = coalesce(col("raw_json").cast("binary"), lit(b"")).alias("content")
    return files.select("file_name", content).mapInArrow(parse_batches, _PARSED_DDL)


def _rows(text: str, field_names: Sequence[str]) -> list[tuple]:
    try:
        return [
            _element_to_row(i, *element, field_names)
            for i, element in enumerate(_iter_elements(text), start=1)
        ]
    except RecursionError:
        return _rows(_strip_nested_values(text), field_names)


def _element_to_row(
    element_no: int, element: object, raw_text: str, field_names: Sequence[str]
) -> tuple:
    fields, nested_mask = [None] * len(field_names), 0
    for index, value in enumerate(
        map(element.get, field_names) if isinstance(element, dict) else ()
    ):
        if isinstance(value, str):
            fields[index] = value.encode(errors="replace")
        elif isinstance(value, bool):
            fields[index] = json.dumps(value)
        elif value is not None:
            nested_mask |= 1 << index
    return True, element_no, fields, nested_mask, raw_text


def _build_decoder() -> json.JSONDecoder:
    """Build a decoder that keeps numbers as strings. ``int`` rejects NaN and Infinity, which are not valid JSON."""
    return json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)


def _iter_elements(text: str) -> Iterator[tuple[object, str]]:
    """Yield each element's value and raw text. Raise ``ValueError`` unless the text is exactly one JSON array."""
    decoder = _build_decoder()
    delimiter = _ARRAY_START_RE.match(text)
    while delimiter and not delimiter[1]:
        value, end = decoder.raw_decode(text, delimiter.end())
        yield value, text[delimiter.end() : end]
        delimiter = _ELEMENT_DELIMITER_RE.match(text, end)
    if not delimiter:
        raise ValueError("Not one JSON array")


def _strip_nested_values(text: str) -> str:
    """Validate each object or array nested inside an element, innermost first, and replace it with ``[]``."""
    decoder, stack = _build_decoder(), [[]]
    for token in _TOKEN_RE.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            decoder.decode(value)
            stack[-1].append("[]" if len(stack) > 2 else value)
    if len(stack) > 1:
        raise ValueError("A bracket is never closed")
    return "".join(stack[0])
