"""Property-based tests of the file parsers against pure-Python references, using synthetic, often malformed input."""

import json

from hypothesis import example, given, settings
from hypothesis import strategies as st

from starledger.plans.exports import export_customers_csv
from starledger.schema import CUSTOMER_FILE_FIELDS, CUSTOMERS, PRODUCTS
from starledger.sources.csv_files import parse_csv_records
from starledger.sources.json_files import shred_leniently
from starledger.sources.scratch import new_scratch_path
from tests.datasets import to_line_rows
from tests.support import collect_unordered, create_dataframe

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

# Characters that parsers may treat specially: delimiters, quotes, NUL and the byte order mark.
TEXT = st.text(",\"\\N #\t\r\x00\ufeff'{[é🧭", max_size=4)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["CustomerID", "City", "city"]), children),
    max_leaves=6,
)


def parse_csv_field(field):
    return None if field in ("", "\\N") else field


@st.composite
def csv_lines(draw):
    """Generate a product CSV line and the string fields it encodes."""
    fields = draw(
        st.lists(TEXT, min_size=4, max_size=4) | st.lists(TEXT, min_size=1, max_size=6)
    )
    encoded_fields = [
        (
            '"' + field.replace('"', '""') + '"'
            if {",", '"'} & set(field) or draw(st.booleans())
            else field
        )
        for field in fields
    ]
    return ",".join(encoded_fields) + ",", fields


@st.composite
def json_files(draw):
    """Generate a serialised JSON array, sometimes corrupted by inserting or deleting characters."""
    text = json.dumps(draw(st.lists(JSON_VALUES, max_size=4)), ensure_ascii=False)
    if draw(st.booleans()):
        start = draw(st.integers(0, len(text)))
        inserted = draw(
            st.sampled_from(["", ",", "]", "[", "}", '"', " ", "NaN", "/**/", "],["])
        )
        text = text[:start] + inserted + text[start + draw(st.integers(0, 2)) :]
    return text


def reference_shred_json(text):
    try:
        elements = json.loads(text, parse_int=str, parse_constant=int)
    except ValueError:
        return
    for position, element in enumerate(
        elements if isinstance(elements, list) else [], start=1
    ):
        row = [position]
        for column in CUSTOMERS.columns:
            value = (
                element.get(CUSTOMER_FILE_FIELDS[column.name])
                if isinstance(element, dict)
                else None
            )
            value = json.dumps(value) if isinstance(value, int) else value
            row.append(
                value if isinstance(value, str) and len(value) <= column.width else None
            )
        yield row


@HYPOTHESIS_SETTINGS
@given(st.lists(csv_lines(), min_size=60, max_size=60))
@example(
    [("," * 30_000, [""] * 30_000), ("\ufeffa,b,c,d,", ["\ufeffa", "b", "c", "d"])]
)
def test_csv_parser_preserves_field_values(spark, lines):
    raw_lines = create_dataframe(
        spark,
        "product_csv_lines",
        to_line_rows({"file": ["header", *(line for line, _ in lines)]}),
    )
    records = parse_csv_records(raw_lines, PRODUCTS).collect()
    assert len(records) == len(lines)
    for record, (_, fields) in zip(records, lines):
        assert (record.reason == "*:field_count") == (len(fields) != 4)
        assert record.keyless == (parse_csv_field(fields[0]) is None)
        if len(fields) == 4:
            assert [record[name] for name in PRODUCTS.column_names[:4]] == [
                parse_csv_field(field) for field in fields
            ]


@HYPOTHESIS_SETTINGS
@given(st.lists(json_files(), min_size=60, max_size=60))
@example(['[{"City": "first", "City": "last"}]', '[{}], "seal": [0]', "null"])
def test_json_shredding_matches_python_reference(spark, texts):
    files = create_dataframe(
        spark,
        "customer_json_files",
        [(str(index), text) for index, text in enumerate(texts)],
    )
    expected = [
        (str(index), *row)
        for index, text in enumerate(texts)
        for row in reference_shred_json(text)
    ]
    assert collect_unordered(shred_leniently(files)) == collect_unordered(expected)


def test_json_literals_are_preserved_and_extreme_values_do_not_affect_other_records(
    spark,
):
    deeply_nested = '{"a":[' * 30_000 + '"]"' + "]}" * 30_000
    edge_cases = {
        '{"CustomerID": -0, "CustomerName": 1.50e+3}': ("-0", "1.50e+3"),
        f'{{"CustomerID": {10**39}, "CustomerName": {10**39}}}': (None, str(10**39)),
        f'{{"CustomerID": "a", "CustomerName": {"9" * 12_000}}}': ("a", None),
        f'{{"CustomerID": "b", "CustomerName": {deeply_nested}, "ignored": {deeply_nested}}}': (
            "b",
            None,
        ),
        '{"CustomerID": "c", "CustomerName": "\\ud800", "ignored": {"twice": 1, "twice": 2}}': (
            "c",
            "?",
        ),
    }
    texts = [
        f'[{element}, {{"CustomerID": "good"}}]'
        for element in (*edge_cases, deeply_nested.replace('"]"', "1 2"))
    ]
    files = create_dataframe(
        spark,
        "customer_json_files",
        [(str(index), text) for index, text in enumerate(texts)],
    )
    actual = shred_leniently(files).select("customer_id", "customer_name")
    assert collect_unordered(actual) == collect_unordered(
        [*edge_cases.values(), *[("good", None)] * len(edge_cases)]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(TEXT | TEXT.map("{}\n ".format), min_size=5, max_size=5),
        min_size=60,
        max_size=60,
    )
)
def test_customer_csv_export_round_trips(spark, rows):
    exported = export_customers_csv(
        create_dataframe(spark, CUSTOMERS.name, rows), new_scratch_path(spark, "export")
    )
    assert collect_unordered(exported) == collect_unordered(
        [parse_csv_field(field) for field in row] for row in rows
    )
