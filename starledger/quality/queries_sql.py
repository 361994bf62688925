"""DuckDB reference SQL for the data quality checks. Tests use it to compute expected results."""

from starledger.operators.star_sql import (
    JOINED_SALES_SQL,
    MARGIN_SQL,
    MONEY_SQL,
    ROUNDED_MARGIN_SQL,
    percent_sql,
    rounded_percent_sql,
)
from starledger.sources.records_sql import (
    CUSTOMER_RECORDS_SQL,
    JSON_FILES_SQL,
    PRODUCT_RECORDS_SQL,
    SALE_RECORDS_SQL,
    VALID_CUSTOMERS_SQL,
    VALID_PRODUCTS_SQL,
    VALID_SALES_SQL,
)


def _collation_key_sql(expr: str) -> str:
    """Build a collation key expression that matches primary-strength Unicode collation for Latin letters."""
    return f"lower(strip_accents(rtrim({expr}, ' ')))"


def _best_matches_sql(dimension: str, key: str) -> str:
    return f"""(
        SELECT s.{key} AS spelling, d.* FROM (SELECT DISTINCT {key} FROM sales_transactions) s
        JOIN {dimension} d ON {_collation_key_sql(f"s.{key}")} = {_collation_key_sql(f"d.{key}")}
        QUALIFY row_number() OVER (PARTITION BY s.{key} ORDER BY s.{key} != d.{key}, d.{key}) = 1
    )"""


def _key_violations_sql(table: str, key: str, records: str, valid_records: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS record_count,
               count(DISTINCT r) AS versions
        FROM {valid_records} r GROUP BY {key} HAVING count(*) > 1
        UNION ALL SELECT '{table}', NULL, count(*), NULL FROM {records} WHERE keyless HAVING count(*) > 0
    """


def _value_list_sql(name: str, table: str, column: str) -> str:
    return f"""SELECT '{name}' AS dimension_name, string_agg(DISTINCT {column}, ' | ' ORDER BY {column}) AS value_list
               FROM {table}"""


TRANSACTION_PROFILE_SQL = """
    SELECT count(*) AS total_rows, min(sale_date) AS earliest_date, max(sale_date) AS latest_date,
           count(DISTINCT region) AS regions, count(DISTINCT sales_channel) AS channels,
           count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers
    FROM sales_transactions
"""

PRODUCT_PROFILE_SQL = """
    SELECT count(*) AS total_products, count(DISTINCT product_category) AS categories,
           count(DISTINCT product_subcategory) AS subcategories,
           min(cost_price) AS min_cost, max(cost_price) AS max_cost
    FROM product_master
"""

CATEGORY_COST_RANGE_SQL = """
    SELECT product_category, count(*) AS products, min(cost_price) AS min_cost, max(cost_price) AS max_cost
    FROM product_master GROUP BY 1
"""

CUSTOMER_PROFILE_SQL = """
    SELECT count(*) AS total_customers, count(DISTINCT customer_segment) AS segments,
           count(DISTINCT country) AS countries
    FROM customer_demographics
"""

SEGMENT_COUNTRIES_SQL = """
    SELECT customer_segment, count(*) AS customers, string_agg(DISTINCT country, ', ' ORDER BY country) AS countries
    FROM customer_demographics GROUP BY 1
"""

DIMENSION_VALUES_SQL = f"""
    {_value_list_sql("Regions", "sales_transactions", "region")}
    UNION ALL {_value_list_sql("Channels", "sales_transactions", "sales_channel")}
    UNION ALL {_value_list_sql("Segments", "customer_demographics", "customer_segment")}
    UNION ALL {_value_list_sql("Categories", "product_master", "product_category")}
"""

ROW_COUNTS_SQL = """
    SELECT *, '>>> ' || table_name || ' loaded: ' || row_count || ' rows' AS status_line
    FROM (VALUES ('sales_transactions', (SELECT count(*) FROM sales_transactions), 'Expected: 5000'),
                 ('product_master', (SELECT count(*) FROM product_master), 'Expected: 20'),
                 ('customer_demographics', (SELECT count(*) FROM customer_demographics), 'Expected: 120')
    ) counts(table_name, row_count, expected)
"""

DATE_COVERAGE_SQL = """
    SELECT min(sale_date) AS earliest_date, max(sale_date) AS latest_date,
           (latest_date - earliest_date)::INT AS span_days, count(DISTINCT year(sale_date)) AS years_covered,
           'Expected: 2020-01-01 to 2025-12-31' AS expected
    FROM sales_transactions
"""

QUARTER_DISTRIBUTION_SQL = f"""
    SELECT sale_year, sale_quarter, row_count,
           if(row_count BETWEEN 190 AND 230, 'OK', 'CHECK - outside expected range') AS band_status,
           if(5000 * row_count BETWEEN 190 * total AND 230 * total, 'OK', 'CHECK - outside expected range')
           AS scaled_status
    FROM (
        SELECT sale_year, sale_quarter, count(*) AS row_count, sum(count(*)) OVER () AS total
        FROM {JOINED_SALES_SQL} GROUP BY 1, 2
    )
"""

ORPHAN_PRODUCT_SALES_SQL = (
    "SELECT * FROM sales_transactions ANTI JOIN product_master USING (product_id)"
)

ORPHAN_CUSTOMER_SALES_SQL = "SELECT * FROM sales_transactions ANTI JOIN customer_demographics USING (customer_id)"

JOIN_INTEGRITY_SQL = f"""
    SELECT 'Transactions with no matching ' || noun AS check_name, orphan_count,
           if(orphan_count = 0, 'PASS', 'FAIL - check ' || noun || 'ID values') AS check_result
    FROM (VALUES ('Product', (SELECT count(*) FROM ({ORPHAN_PRODUCT_SALES_SQL}))),
                 ('Customer', (SELECT count(*) FROM ({ORPHAN_CUSTOMER_SALES_SQL})))) links(noun, orphan_count)
"""

UNKNOWN_KEY_WORKLIST_SQL = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, sold_{key} AS key_value, count(*) AS transactions, sum(gross_sales) AS gross_sales,
           min(sale_date) AS first_sale, max(sale_date) AS last_sale, any_value(m.{key}) AS suggested_key
    FROM {JOINED_SALES_SQL} s LEFT JOIN {_best_matches_sql(dimension, key)} m ON spelling = sold_{key}
    WHERE s.{key} IS NULL GROUP BY 2
    """
    for dimension, key in [
        ("product_master", "product_id"),
        ("customer_demographics", "customer_id"),
    ]
)

DOUBLE_BOOKED_SALES_SQL = """
    SELECT min(transaction_id) AS first_transaction_id, max(transaction_id) AS last_transaction_id,
           product_id, customer_id, sale_date, quantity, unit_price, region, sales_channel, count(*) AS bookings,
           ((count(*) - 1) * (quantity * unit_price::DECIMAL(28, 2)))::DECIMAL(38, 2) AS excess_sales
    FROM sales_transactions GROUP BY 3, 4, 5, 6, 7, 8, 9 HAVING count(*) > 1
"""

PRICE_OUTLIER_SCREEN_SQL = """
    WITH RECURSIVE passes AS (
        SELECT transaction_id, product_id, unit_price, (unit_price * 100)::HUGEINT AS cents,
               0 AS round_no, false AS is_extreme, true AS goes_on
        FROM sales_transactions WHERE unit_price > 0
        UNION ALL
        SELECT *, bool_or(is_extreme) OVER (PARTITION BY product_id) FROM (
            SELECT transaction_id, product_id, unit_price, cents, round_no + 1,
                   (n * cents - total) * (n * cents - total) > 25 * (n * squares - total * total) AS is_extreme
            FROM (
                SELECT *, count(*) OVER p AS n, sum(cents) OVER p AS total, sum(cents * cents) OVER p AS squares
                FROM passes WHERE goes_on AND NOT is_extreme WINDOW p AS (PARTITION BY product_id)
            )
        )
    )
    SELECT transaction_id, product_id, unit_price, round_no, typical_price
    FROM passes
    JOIN (SELECT product_id, avg(unit_price) AS typical_price FROM passes WHERE NOT goes_on GROUP BY 1)
    USING (product_id)
    WHERE is_extreme
"""

TOTALS_PROOF_SQL = f"""
    SELECT *, {rounded_percent_sql("abs(wrong_formula - correct_profit)", "correct_profit")} AS error_pct FROM (
        SELECT grouping(region) = 1 AS is_total, region, sum(profit) AS correct_profit,
               sum(unit_price - unit_cost) * sum(quantity)::BIGINT AS wrong_formula
        FROM {JOINED_SALES_SQL} GROUP BY ROLLUP (region)
    )
"""

RECONCILE_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS breakdown, count(*) AS group_count, coalesce(sum(profit), 0) AS sum_of_groups,
           (SELECT coalesce(sum(profit), 0) FROM {JOINED_SALES_SQL}) AS grand_total,
           0::DECIMAL(38, 2) AS difference, 'PASS' AS check_result
    FROM (SELECT sum(profit) AS profit FROM {JOINED_SALES_SQL} GROUP BY {column})
    """
    for column in (
        "sale_year",
        "region",
        "sales_channel",
        "customer_segment",
        "product_category",
    )
)

MARGIN_AVERAGING_ERROR_SQL = f"""
    SELECT product_category, {MARGIN_SQL}, avg({percent_sql("profit", "gross_sales")}) AS mean_row_margin_pct,
           count(*) FILTER (gross_sales != 0) AS rows_averaged
    FROM {JOINED_SALES_SQL} GROUP BY 1
"""

COLLATED_STAR_JOIN_SQL = f"""
    SELECT transaction_id, s.product_id, p.product_id AS matched_product_id, product_category,
           s.customer_id, c.customer_id AS matched_customer_id, customer_segment,
           (quantity * (unit_price::DECIMAL(27, 2) - coalesce(cost_price, 0)))::DECIMAL(22, 2) AS profit
    FROM sales_transactions s
    LEFT JOIN {_best_matches_sql("product_master", "product_id")} p ON p.spelling = s.product_id
    LEFT JOIN {_best_matches_sql("customer_demographics", "customer_id")} c ON c.spelling = s.customer_id
"""

COLLATED_REGION_PROFIT_SQL = f"""
    SELECT first(spelling ORDER BY uses DESC, spelling) AS region, count(DISTINCT spelling) AS spellings,
           count(*) AS transactions, {MONEY_SQL}, {ROUNDED_MARGIN_SQL}
    FROM (
        SELECT region AS spelling, count(*) OVER (PARTITION BY region) AS uses,
               quantity * unit_price::DECIMAL(28, 2) AS gross_sales, profit
        FROM sales_transactions JOIN ({COLLATED_STAR_JOIN_SQL}) USING (transaction_id)
    )
    GROUP BY {_collation_key_sql("spelling")}
"""

COLLATED_KEY_CLASHES_SQL = f"""
    SELECT table_name, key_value, min(key_value) OVER alike AS group_key, count(*) AS record_count
    FROM (
        SELECT 'product_master' AS table_name, product_id AS key_value FROM {VALID_PRODUCTS_SQL}
        UNION ALL SELECT 'customer_demographics', customer_id FROM {VALID_CUSTOMERS_SQL}
    )
    GROUP BY 1, 2 WINDOW alike AS (PARTITION BY table_name, {_collation_key_sql("key_value")}) QUALIFY count(*) OVER alike > 1
"""

PRIMARY_KEY_CHECK_SQL = f"""
    {_key_violations_sql("sales_transactions", "transaction_id", SALE_RECORDS_SQL, VALID_SALES_SQL)}
    UNION ALL {_key_violations_sql("product_master", "product_id", PRODUCT_RECORDS_SQL, VALID_PRODUCTS_SQL)}
    UNION ALL {_key_violations_sql("customer_demographics", "customer_id", CUSTOMER_RECORDS_SQL, VALID_CUSTOMERS_SQL)}
"""

CSV_RULE_VIOLATIONS_SQL = f"""
    SELECT table_name, file_name, line_no, split_part(breach, ':', 1) AS column_name,
           split_part(breach, ':', 2) AS rule_broken, line_text
    FROM (
        SELECT 'sales_transactions' AS table_name, file_name, line_no, line_text, unnest(breaches) AS breach
        FROM {SALE_RECORDS_SQL}
        UNION ALL SELECT 'product_master', file_name, line_no, line_text, unnest(breaches) FROM {PRODUCT_RECORDS_SQL}
    )
"""

SHRED_CUSTOMERS_LENIENT_SQL = f"""
    SELECT file_name, element_no, customer_id, customer_name, customer_segment, city, country
    FROM {CUSTOMER_RECORDS_SQL}
"""

CUSTOMER_JSON_AUDIT_SQL = f"""
    SELECT file_name,
           CASE WHEN NOT is_readable THEN 'unreadable' WHEN unusable_keys > 0 THEN 'refused'
                ELSE 'loaded' END AS verdict,
           element_count, missing_keys, unusable_keys, unusable_attributes,
           if(verdict = 'loaded', element_count - missing_keys, 0) AS rows_loaded
    FROM (
        SELECT file_name, is_readable, count(element_no) AS element_count,
               count(*) FILTER (keyless AND NOT customer_id_unusable) AS missing_keys,
               count(*) FILTER (customer_id_unusable) AS unusable_keys,
               count(*) FILTER (customer_name_unusable) + count(*) FILTER (customer_segment_unusable)
               + count(*) FILTER (city_unusable) + count(*) FILTER (country_unusable) AS unusable_attributes
        FROM {JSON_FILES_SQL} LEFT JOIN {CUSTOMER_RECORDS_SQL} USING (file_name) GROUP BY 1, 2
    )
"""

CUSTOMER_RELOAD_DIFF_SQL = f"""
    WITH incoming AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions
        FROM (SELECT DISTINCT * FROM {VALID_CUSTOMERS_SQL})
    ), compared AS (
        SELECT coalesce(s.customer_id, i.customer_id) AS customer_id,
               concat_ws(',', if(s.customer_name IS DISTINCT FROM i.customer_name, 'customer_name', NULL),
                              if(s.customer_segment IS DISTINCT FROM i.customer_segment, 'customer_segment', NULL),
                              if(s.city IS DISTINCT FROM i.city, 'city', NULL),
                              if(s.country IS DISTINCT FROM i.country, 'country', NULL)) AS differing,
               CASE WHEN versions > 1 THEN 'conflict' WHEN s.customer_id IS NULL THEN 'added'
                    WHEN i.customer_id IS NULL THEN 'removed' WHEN differing != '' THEN 'changed' END AS change_kind
        FROM customer_demographics s FULL JOIN incoming i ON i.customer_id = s.customer_id
    )
    SELECT c.customer_id, change_kind, changed_columns, count(transaction_id) AS transactions,
           coalesce(sum(gross_sales), 0) AS gross_sales
    FROM (
        SELECT DISTINCT customer_id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns
        FROM compared WHERE change_kind IS NOT NULL
    ) c
    LEFT JOIN {JOINED_SALES_SQL} ON sold_customer_id = c.customer_id GROUP BY 1, 2, 3
"""
