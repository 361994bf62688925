"""DuckDB SQL fragments that parse and validate input CSV and JSON files, used by the ``queries_sql`` modules."""

# Split a CSV line into unquoted fields, treating empty strings and \N as null.
_CSV_FIELDS_SQL = r"""list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda raw: nullif(nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), ''), '\N')
)"""
_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = "'[+-]?[0-9]+([.][0-9]+)?'"
_DATE_PATTERN = "'[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}'"


def _parse_price_sql(field: str) -> str:
    truncated_sql = (
        f"try_cast(regexp_extract({field}, '^[^.]*([.].{{1,3}})?') AS DECIMAL(30, 3))"
    )
    return f"if(regexp_full_match({field}, {_DECIMAL_PATTERN}), try_cast(round({truncated_sql}, 2) AS DECIMAL(10, 2)), NULL)"


SALE_RECORDS_SQL = f"""(
    SELECT file_name, line_no, line_text, f[1] IS NULL AS keyless,
           if(regexp_full_match(f[1], {_INTEGER_PATTERN}), try_cast(f[1] AS BIGINT), NULL) AS transaction_id,
           f[2] AS product_id, f[3] AS customer_id,
           if(regexp_full_match(f[4], {_DATE_PATTERN}), try_cast(f[4] AS DATE), NULL) AS sale_date,
           if(regexp_full_match(f[5], {_INTEGER_PATTERN}), try_cast(f[5] AS INT), NULL) AS quantity,
           {_parse_price_sql("f[6]")} AS unit_price, f[7] AS region, f[8] AS sales_channel,
           if(len(f) != 8, ['*:field_count'], list_filter([
               'transaction_id:' || CASE WHEN f[1] IS NULL THEN 'required'
                                         WHEN transaction_id IS NULL THEN 'integer' END,
               'product_id:' || CASE WHEN f[2] IS NULL THEN 'required' WHEN length(f[2]) > 10 THEN 'width' END,
               'customer_id:' || CASE WHEN f[3] IS NULL THEN 'required' WHEN length(f[3]) > 10 THEN 'width' END,
               'sale_date:' || CASE WHEN f[4] IS NULL THEN 'required' WHEN sale_date IS NULL THEN 'date' END,
               'quantity:' || CASE WHEN f[5] IS NULL THEN 'required' WHEN quantity IS NULL THEN 'integer' END,
               'unit_price:' || CASE WHEN f[6] IS NULL THEN 'required' WHEN unit_price IS NULL THEN 'decimal' END,
               if(length(f[7]) > 50, 'region:width', NULL),
               if(length(f[8]) > 50, 'sales_channel:width', NULL)
           ], lambda breach: breach IS NOT NULL)) AS breaches,
           len(breaches) = 0 AS is_valid
    FROM (SELECT *, {_CSV_FIELDS_SQL} AS f FROM transaction_csv_lines WHERE line_no != 1 AND line_text != '')
)"""

PRODUCT_RECORDS_SQL = f"""(
    SELECT file_name, line_no, line_text, f[1] IS NULL AS keyless,
           f[1] AS product_id, f[2] AS product_name, f[3] AS product_category, f[4] AS product_subcategory,
           {_parse_price_sql("f[5]")} AS cost_price,
           if(len(f) != 5, ['*:field_count'], list_filter([
               'product_id:' || CASE WHEN f[1] IS NULL THEN 'required' WHEN length(f[1]) > 10 THEN 'width' END,
               if(length(f[2]) > 100, 'product_name:width', NULL),
               if(length(f[3]) > 50, 'product_category:width', NULL),
               if(length(f[4]) > 50, 'product_subcategory:width', NULL),
               if(f[5] IS NOT NULL AND cost_price IS NULL, 'cost_price:decimal', NULL)
           ], lambda breach: breach IS NOT NULL)) AS breaches,
           len(breaches) = 0 AS is_valid
    FROM (SELECT *, {_CSV_FIELDS_SQL} AS f FROM product_csv_lines WHERE line_no != 1 AND line_text != '')
)"""

JSON_FILES_SQL = """(
    SELECT file_name,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END AS is_readable,
           json_extract(if(is_readable, raw_json, '[]'), '$[*]') AS elements
    FROM customer_json_files
)"""


def _json_field_sql(column: str, field: str, max_length: int) -> str:
    value_sql = f"json_extract_string(element, '$.{field}')"
    is_invalid_sql = f"json_type(element, '$.{field}') IN ('OBJECT', 'ARRAY') OR length({value_sql}) > {max_length}"
    return f"coalesce({is_invalid_sql}, false) AS {column}_unusable, if({column}_unusable, NULL, {value_sql}) AS {column}"


CUSTOMER_RECORDS_SQL = f"""(
    SELECT file_name, element_no::INT AS element_no,
           {_json_field_sql("customer_id", "CustomerID", 10)},
           {_json_field_sql("customer_name", "CustomerName", 100)},
           {_json_field_sql("customer_segment", "CustomerSegment", 50)},
           {_json_field_sql("city", "City", 100)},
           {_json_field_sql("country", "Country", 100)},
           customer_id IS NULL AS keyless, customer_id IS NOT NULL AS is_valid
    FROM (
        SELECT file_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
        FROM {JSON_FILES_SQL}
    )
)"""

VALID_SALES_SQL = f"""(
    SELECT transaction_id, product_id, customer_id, sale_date, quantity, unit_price, region, sales_channel
    FROM {SALE_RECORDS_SQL} WHERE is_valid
)"""
VALID_PRODUCTS_SQL = f"""(
    SELECT product_id, product_name, product_category, product_subcategory, cost_price
    FROM {PRODUCT_RECORDS_SQL} WHERE is_valid
)"""
VALID_CUSTOMERS_SQL = f"""(
    SELECT customer_id, customer_name, customer_segment, city, country FROM {CUSTOMER_RECORDS_SQL} WHERE is_valid
)"""
