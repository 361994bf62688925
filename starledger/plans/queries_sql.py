"""What each job returns, in plain DuckDB SQL. The tests compare the queries with it."""

from starledger.operators.star_sql import (
    JOINED_SALES_SQL,
    LATEST_CHANGES_SQL,
    LATEST_REVISIONS_SQL,
    MARGIN_SQL,
    MONEY_SQL,
    joined_sql,
    percent_sql,
)
from starledger.quality.queries_sql import (
    DATE_COVERAGE_SQL,
    JOIN_INTEGRITY_SQL,
    QUARTER_DISTRIBUTION_SQL,
    ROW_COUNTS_SQL,
    TOTALS_PROOF_SQL,
)
from starledger.reports.queries_sql import (
    REGION_PROFIT_WITH_TOTAL_SQL,
    SALES_WIDE_SQL,
    TOP_PRODUCTS_SQL,
)
from starledger.sources.records_sql import VALID_CUSTOMERS_SQL


def _column_listing_sql(table: str, columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, *, (SELECT count(*) FROM {table}) AS rows_kept, 0::BIGINT AS rows_after_replace
        FROM (VALUES {columns}) listed(column_name, ordinal, data_type, max_length, is_required)
    """


_SALES_COLUMNS = """
    ('transaction_id', 1, 'bigint', NULL, true), ('product_id', 2, 'string', 10, true),
    ('customer_id', 3, 'string', 10, true), ('sale_date', 4, 'date', NULL, true), ('quantity', 5, 'int', NULL, true),
    ('unit_price', 6, 'decimal(10,2)', NULL, true), ('region', 7, 'string', 50, false),
    ('sales_channel', 8, 'string', 50, false)
"""
_PRODUCT_COLUMNS = """
    ('product_id', 1, 'string', 10, true), ('product_name', 2, 'string', 100, false),
    ('product_category', 3, 'string', 50, false), ('product_subcategory', 4, 'string', 50, false),
    ('cost_price', 5, 'decimal(10,2)', NULL, false)
"""
_CUSTOMER_COLUMNS = """
    ('customer_id', 1, 'string', 10, true), ('customer_name', 2, 'string', 100, false),
    ('customer_segment', 3, 'string', 50, false), ('city', 4, 'string', 100, false),
    ('country', 5, 'string', 100, false)
"""

CREATE_STAR_SCHEMA_SQL = f"""
    {_column_listing_sql("sales_transactions", _SALES_COLUMNS)}
    UNION ALL {_column_listing_sql("product_master", _PRODUCT_COLUMNS)}
    UNION ALL {_column_listing_sql("customer_demographics", _CUSTOMER_COLUMNS)}
"""

KEY_AND_LAY_OUT_STAR_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{lookup}' AS lookup, count(*) AS row_count FROM {table} WHERE {condition}"
    for table, lookup, condition in [
        ("sales_transactions", "all", "true"),
        ("sales_transactions", "product", "product_id = 'P0000017'"),
        ("sales_transactions", "customer", "customer_id = 'C00000042'"),
        (
            "sales_transactions",
            "date",
            "year(sale_date) = 2024 AND quarter(sale_date) = 1",
        ),
        ("sales_transactions", "region", "region = 'Tessary'"),
        ("sales_transactions", "channel", "sales_channel = 'Reseller'"),
        (
            "sales_transactions",
            "combined",
            "(product_id, customer_id, year(sale_date), quarter(sale_date)) = ('P0000017', 'C00000042', 2024, 1)",
        ),
        ("product_master", "all", "true"),
        ("product_master", "category", "product_category = 'Workshop'"),
        ("product_master", "subcategory", "product_subcategory = 'Spares'"),
        ("customer_demographics", "all", "true"),
        ("customer_demographics", "segment", "customer_segment = 'Key Account'"),
        ("customer_demographics", "country", "country = 'Drelmark'"),
    ]
)

RESTRICTED_VIEW_SQL = (
    f"SELECT * EXCLUDE (cost_price, profit, total_cost) FROM ({SALES_WIDE_SQL})"
)

VALIDATION_REPORT_SQL = f"""
    SELECT section_no, section_name, result_rows, headline::DECIMAL(38, 2) AS headline FROM (
        SELECT 1, 'row_counts', count(*), sum(row_count)::BIGINT FROM ({ROW_COUNTS_SQL})
        UNION ALL SELECT 2, 'date_coverage', 1, span_days FROM ({DATE_COVERAGE_SQL})
        UNION ALL SELECT 3, 'quarter_distribution', count(*), count(*) FILTER (band_status != 'OK')
                  FROM ({QUARTER_DISTRIBUTION_SQL})
        UNION ALL SELECT 4, 'dimension_values', 4, count(DISTINCT region) + count(DISTINCT sales_channel)
                         + (SELECT count(DISTINCT customer_segment) FROM customer_demographics)
                         + (SELECT count(DISTINCT product_category) FROM product_master)
                  FROM sales_transactions
        UNION ALL SELECT 5, 'join_integrity', count(*), sum(orphan_count)::BIGINT FROM ({JOIN_INTEGRITY_SQL})
        UNION ALL SELECT 6, 'totals_proof', 1, correct_profit FROM ({TOTALS_PROOF_SQL}) WHERE is_total
        UNION ALL SELECT 7, 'region_profit_with_total', count(*), sum(gross_sales) FILTER (NOT is_total)
                  FROM ({REGION_PROFIT_WITH_TOTAL_SQL})
        UNION ALL SELECT 8, 'top_products', count(*), sum(gross_sales) FROM ({TOP_PRODUCTS_SQL})
    ) checks(section_no, section_name, result_rows, headline)
"""

REFRESH_EXTRACT_SQL = f"""
    SELECT sale_year, month_num, count(*) AS transactions, count(*) - count(product_id) AS unmatched_products,
           count(*) - count(customer_id) AS unmatched_customers,
           sum(gross_sales) AS gross_sales, sum(total_cost) AS total_cost, sum(profit) AS profit
    FROM {JOINED_SALES_SQL} GROUP BY 1, 2
"""

MERGE_TRANSACTION_FEED_SQL = f"""
    SELECT *, NULL::BIGINT AS change_id FROM sales_transactions ANTI JOIN transaction_feed USING (transaction_id)
    UNION ALL BY NAME SELECT * EXCLUDE (changed_at) FROM {LATEST_CHANGES_SQL}
"""

INCREMENTAL_EXTRACT_REFRESH_SQL = f"""
    WITH touched AS (
        SELECT DISTINCT date_trunc('month', sale_date)::DATE AS month_start FROM (
            SELECT sale_date FROM {LATEST_CHANGES_SQL}
            UNION ALL SELECT sale_date FROM sales_transactions SEMI JOIN transaction_feed USING (transaction_id)
        )
    )
    SELECT coalesce(s.month_start, t.month_start) AS month_start, t.month_start IS NOT NULL AS is_touched,
           count(transaction_id) AS transactions,
           coalesce(sum(gross_sales), 0) AS gross_sales, coalesce(sum(profit), 0) AS profit
    FROM {joined_sql(f"({MERGE_TRANSACTION_FEED_SQL})")} s FULL JOIN touched t ON t.month_start = s.month_start
    GROUP BY 1, 2
"""

DASHBOARD_REFRESH_SQL = f"""
    WITH kept AS (
        SELECT * FROM {JOINED_SALES_SQL}
        WHERE sale_year BETWEEN 2023 AND 2025 AND sales_channel IN ('Web Shop', 'Showroom', 'Reseller')
    ), marked AS (
        SELECT *, unnest([
            ['kpi', NULL, NULL], ['sparkline', month_start::VARCHAR, NULL],
            ['trend', date_trunc('quarter', sale_date)::DATE::VARCHAR, NULL], ['region', region, sales_channel],
            ['channel', sales_channel, NULL], ['category', product_category, NULL],
            ['segment', customer_segment, NULL], ['top_product', product_id, NULL]
        ]) AS place
        FROM kept
    )
    SELECT place[1] AS panel, place[2] AS mark, place[3] AS sub_mark, {MONEY_SQL}, {MARGIN_SQL},
           sum(gross_sales)::DOUBLE / count(*) AS avg_order_value,
           {percent_sql("sum(gross_sales)", "(SELECT sum(gross_sales) FROM kept)")} AS share_pct
    FROM marked GROUP BY 1, 2, 3
    QUALIFY panel != 'top_product' OR rank() OVER (PARTITION BY panel ORDER BY sum(gross_sales) DESC) <= 10
"""

ORDERED_WIDE_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY sale_date, transaction_id) AS row_no,
           transaction_id, sale_date, product_id, customer_id, gross_sales
    FROM {JOINED_SALES_SQL}
"""

EXPORT_CUSTOMERS_CSV_SQL = (
    rf"SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM {VALID_CUSTOMERS_SQL}"
)

MERGE_PRODUCT_REVISIONS_SQL = f"""
    SELECT *, NULL::BIGINT AS revision_id, 'unchanged' AS merge_action
    FROM product_master ANTI JOIN product_revisions USING (product_id)
    UNION ALL BY NAME
    SELECT r.* EXCLUDE (revised_at),
           CASE WHEN p.product_id IS NULL THEN 'inserted'
                WHEN p.product_name IS DISTINCT FROM r.product_name OR p.cost_price IS DISTINCT FROM r.cost_price
                     OR p.product_category IS DISTINCT FROM r.product_category
                     OR p.product_subcategory IS DISTINCT FROM r.product_subcategory THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM {LATEST_REVISIONS_SQL} r LEFT JOIN product_master p ON p.product_id = r.product_id
"""

REPAIR_STALE_EXTRACT_SQL = f"""
    SELECT month_start, count(*) FILTER (merge_action != 'unchanged') > 0 AS is_touched,
           count(*) AS transactions, {MONEY_SQL}
    FROM {joined_sql("sales_transactions", f"({MERGE_PRODUCT_REVISIONS_SQL})")} GROUP BY 1
"""

PRODUCT_VERSION_HISTORY_SQL = """
    WITH states AS (
        SELECT *, [product_name, product_category, product_subcategory, cost_price::VARCHAR] AS attributes
        FROM (SELECT * FROM product_master UNION BY NAME SELECT * FROM product_revisions)
    ),
    versions AS (
        SELECT *, max(revised_at) OVER in_order AS valid_from FROM states
        WINDOW in_order AS (PARTITION BY product_id ORDER BY revision_id NULLS FIRST)
        QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER in_order
    )
    SELECT product_id, (row_number() OVER in_order)::INT AS version_no,
           product_name, product_category, product_subcategory, cost_price, revision_id, valid_from,
           lead(valid_from) OVER in_order AS valid_to, lead(1) OVER in_order IS NULL AS is_current
    FROM versions WINDOW in_order AS (PARTITION BY product_id ORDER BY revision_id NULLS FIRST)
"""
