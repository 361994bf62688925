"""DuckDB reference SQL for each stream's result once all input is processed. Tests compare the queries against it."""

from starledger.operators.star_sql import HEADLINE_SQL, LATEST_CHANGES_SQL, joined_sql
from starledger.sources.records_sql import SALE_RECORDS_SQL

STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, count(*) FILTER (is_valid) AS rows_loaded, count(*) FILTER (NOT is_valid) AS rows_quarantined,
           coalesce(sum(quantity * unit_price::DECIMAL(28, 2)) FILTER (is_valid), 0) AS gross_sales,
           min(sale_date) FILTER (is_valid) AS earliest_date, max(sale_date) FILTER (is_valid) AS latest_date
    FROM {SALE_RECORDS_SQL} GROUP BY 1
"""

STREAM_ENRICH_SALES_SQL = f"""
    SELECT DISTINCT change_id, transaction_id, sale_date, region, sales_channel, product_id, product_category,
           customer_id, customer_segment, gross_sales, profit
    FROM {joined_sql("transaction_feed")}
"""

STREAM_MONTHLY_KPIS_SQL = f"""
    SELECT month_start, region, {HEADLINE_SQL} FROM {joined_sql(LATEST_CHANGES_SQL)} GROUP BY 1, 2
"""

STREAM_TOP_PRODUCTS_SQL = f"""
    SELECT sales_channel, product_id, sum(gross_sales) AS gross_sales,
           rank() OVER (PARTITION BY sales_channel ORDER BY sum(gross_sales) DESC)::INT AS sales_rank
    FROM {joined_sql(LATEST_CHANGES_SQL)} GROUP BY 1, 2 QUALIFY sales_rank <= 10
"""

STREAM_FEED_HEALTH_SQL = f"""
    SELECT change_day, count(*) AS deliveries, count(DISTINCT change_id) AS change_count,
           count(DISTINCT change_id) FILTER (sale_date < change_day) AS backdated,
           count(DISTINCT change_id) FILTER (product_id IS NULL) AS orphan_products,
           count(DISTINCT change_id) FILTER (customer_id IS NULL) AS orphan_customers,
           if(orphan_products = 0 AND orphan_customers = 0, 'PASS', 'FAIL') AS check_result
    FROM (SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS change_day FROM {joined_sql("transaction_feed")})
    GROUP BY 1
"""
