"""What each exact report returns, in plain DuckDB SQL. The tests compare the queries with it."""

from starledger.operators.star_sql import (
    GROWTH_SQL,
    HEADLINE_SQL,
    JOINED_SALES_SQL,
    LATEST_REVISIONS_SQL,
    MARGIN_SQL,
    MONEY_SQL,
    ROUNDED_MARGIN_SQL,
    percent_sql,
)

_SALES_BY_PERIOD_SQL = f"""(
    SELECT *, date_trunc(granularity, sale_date)::DATE AS period_start
    FROM (SELECT *, unnest(['Year', 'Quarter', 'Month']) AS granularity FROM {JOINED_SALES_SQL})
)"""


def _growth_by_sql(column: str) -> str:
    return f"""(
        SELECT *, lag(gross_sales) OVER (PARTITION BY granularity, is_total, {column} ORDER BY period_start)
                  AS previous_sales
        FROM (
            SELECT granularity, grouping({column}) = 1 AS is_total, {column}, period_start,
                   sum(gross_sales) AS gross_sales
            FROM {_SALES_BY_PERIOD_SQL} GROUP BY granularity, period_start, ROLLUP ({column})
        )
    )"""


def _filter_predicate_sql(values: str, column: str) -> str:
    return f"(coalesce(len({values}), 0) = 0 OR list_position({values}, {column}) IS NOT NULL)"


_SALES_BY_VIEW_SQL = f"""(
    SELECT * FROM saved_views JOIN {JOINED_SALES_SQL}
    ON {_filter_predicate_sql("sale_years", "sale_year")} AND {_filter_predicate_sql("regions", "region")}
       AND {_filter_predicate_sql("sales_channels", "sales_channel")} AND {_filter_predicate_sql("customer_segments", "customer_segment")}
       AND {_filter_predicate_sql("product_categories", "product_category")}
)"""

SALES_WIDE_SQL = f"""
    SELECT transaction_id, sale_date, sale_year, sale_quarter, quarter_label, month_name, month_num, day_of_week,
           region, sales_channel, quantity, unit_price,
           product_id, product_name, product_category, product_subcategory, cost_price,
           customer_id, customer_name, customer_segment, city, country, gross_sales, profit, total_cost
    FROM {JOINED_SALES_SQL}
"""

FILTERED_SALES_SQL = f"""
    SELECT transaction_id, sale_date, region, sales_channel, customer_segment, product_category, gross_sales, profit
    FROM {JOINED_SALES_SQL}
    WHERE sale_year IN (2023, 2024) AND (region IN ('Norvessa', 'Tessary') OR region IS NULL)
      AND sales_channel IN ('Web Shop', 'Reseller')
      AND (customer_segment IN ('Key Account', 'Steady') OR customer_segment IS NULL)
      AND product_category IN ('Gadgetry', 'Workshop', 'Travel Gear')
"""

REGION_PROFIT_WITH_TOTAL_SQL = f"""
    SELECT row_number() OVER (ORDER BY is_total, profit DESC, region NULLS FIRST)::INT AS row_no, is_total,
           if(is_total, 'GRAND TOTAL', region) AS region, profit, gross_sales, margin_pct, transactions
    FROM (
        SELECT grouping(region) = 1 AS is_total, region, {MONEY_SQL}, {ROUNDED_MARGIN_SQL}, count(*) AS transactions
        FROM {JOINED_SALES_SQL} GROUP BY ROLLUP (region)
    )
"""

MISSING_COST_EXPOSURE_SQL = f"""
    SELECT sale_year,
           CASE WHEN product_id IS NULL THEN 'unknown_product' WHEN cost_price IS NULL THEN 'null_cost'
                WHEN unit_price < cost_price THEN 'below_cost' ELSE 'covered' END AS cost_status,
           count(*) AS transactions, count(DISTINCT sold_product_id) AS products, {MONEY_SQL},
           {percent_sql("sum(profit)", "sum(sum(profit)) OVER (PARTITION BY sale_year)")} AS profit_share_pct
    FROM {JOINED_SALES_SQL} GROUP BY 1, 2
"""

RETURN_RATES_SQL = f"""
    SELECT sale_year, sales_channel, product_category, count(*) AS transactions,
           count(*) FILTER (quantity < 0) AS return_count,
           coalesce(sum(gross_sales) FILTER (quantity > 0), 0) AS sold_value,
           coalesce(-sum(gross_sales) FILTER (quantity < 0), 0) AS returned_value,
           coalesce(-sum(profit) FILTER (quantity < 0), 0) AS profit_returned,
           {percent_sql("returned_value", "sold_value")} AS return_rate_pct
    FROM {JOINED_SALES_SQL} GROUP BY 1, 2, 3
"""

COST_RESTATEMENT_SQL = f"""
    SELECT sale_year, region, count(*) FILTER (unit_cost != new_cost) AS restated_transactions,
           sum(profit) AS profit_before, sum(quantity * (unit_price - new_cost)) AS profit_after,
           profit_after - profit_before AS profit_change
    FROM (
        SELECT s.*, if(r.product_id IS NULL, unit_cost, coalesce(r.cost_price, 0)) AS new_cost
        FROM {JOINED_SALES_SQL} s LEFT JOIN {LATEST_REVISIONS_SQL} r ON r.product_id = s.sold_product_id
    )
    GROUP BY 1, 2
"""

KPI_CARDS_SQL = f"SELECT {HEADLINE_SQL} FROM {JOINED_SALES_SQL}"

KPI_SPARKLINES_SQL = (
    f"SELECT month_start, {HEADLINE_SQL} FROM {JOINED_SALES_SQL} GROUP BY 1"
)

SALES_TREND_SQL = f"SELECT granularity, period_start, {MONEY_SQL}, {MARGIN_SQL} FROM {_SALES_BY_PERIOD_SQL} GROUP BY 1, 2"

SALES_BY_REGION_SQL = f"""
    SELECT region, sales_channel, sum(gross_sales) AS gross_sales,
           sum(sum(gross_sales)) OVER (PARTITION BY region) AS region_sales
    FROM {JOINED_SALES_SQL} GROUP BY 1, 2
"""

SALES_BY_CHANNEL_SQL = f"SELECT sales_channel, {MONEY_SQL}, {MARGIN_SQL} FROM {JOINED_SALES_SQL} GROUP BY 1"

CATEGORY_TREEMAP_SQL = f"""
    SELECT (2 - grouping(product_subcategory))::INT AS tree_depth, product_category, product_subcategory,
           {MONEY_SQL}, {MARGIN_SQL}
    FROM {JOINED_SALES_SQL} GROUP BY product_category, ROLLUP (product_subcategory)
"""

SEGMENT_SHARE_MARGIN_SQL = f"""
    SELECT customer_segment, {MONEY_SQL}, {MARGIN_SQL},
           {percent_sql("sum(gross_sales)", "sum(sum(gross_sales)) OVER ()")} AS share_pct
    FROM {JOINED_SALES_SQL} GROUP BY 1
"""

FILTER_CUBE_SQL = f"""
    SELECT grouping(sale_year, region, sales_channel, customer_segment, product_category)::INT AS all_mask,
           sale_year, region, sales_channel, customer_segment, product_category, {HEADLINE_SQL}
    FROM {JOINED_SALES_SQL}
    GROUP BY CUBE (sale_year, region, sales_channel, customer_segment, product_category) HAVING count(*) > 0
"""

PERIOD_GROWTH_SQL = f"SELECT *, {GROWTH_SQL} FROM {_growth_by_sql('region')}"

KPI_DELTA_SQL = f"""
    SELECT *, {GROWTH_SQL}, CASE WHEN growth_pct >= 0 THEN '▲' WHEN growth_pct < 0 THEN '▼' END AS arrow,
           growth_pct < 0 AS is_negative
    FROM {_growth_by_sql("sales_channel")}
    QUALIFY period_start = max(period_start) OVER (PARTITION BY granularity, is_total, sales_channel)
"""

SAME_MONTH_LAST_YEAR_SQL = f"""
    WITH months AS (
        SELECT product_category, month_start, sum(gross_sales) AS gross_sales FROM {JOINED_SALES_SQL} GROUP BY 1, 2
    )
    SELECT product_category, month_start, gross_sales, previous_sales, {GROWTH_SQL}, year_to_date, previous_year_to_date
    FROM (
        SELECT m.product_category, m.month_start, m.gross_sales,
               sum(o.gross_sales) FILTER (o.month_start = m.month_start - INTERVAL 12 MONTH) AS previous_sales,
               sum(o.gross_sales) FILTER (year(o.month_start) = year(m.month_start)) AS year_to_date,
               sum(o.gross_sales) FILTER (year(o.month_start) = year(m.month_start) - 1) AS previous_year_to_date
        FROM months m JOIN months o
        ON o.product_category IS NOT DISTINCT FROM m.product_category AND month(o.month_start) <= month(m.month_start)
        GROUP BY 1, 2, 3
    )
"""

SALES_GROWTH_BRIDGE_SQL = f"""
    WITH yearly AS (
        SELECT sold_product_id, product_category, sale_year, sum(quantity) AS units, sum(gross_sales) AS sales
        FROM {JOINED_SALES_SQL} GROUP BY 1, 2, 3
    ), paired AS (
        SELECT coalesce(n.product_category, b.product_category) AS product_category,
               coalesce(n.sale_year, b.sale_year + 1) AS sale_year, n.sales AS now, b.sales AS before,
               (n.units - b.units) * (100 * b.sales)::HUGEINT AS moved,
               sign(moved) * sign(b.units) * ((2 * abs(moved) + abs(b.units)) // nullif(2 * abs(b.units), 0)) AS cents,
               coalesce(cents::DECIMAL(35, 0) * 0.01, now - before) AS volume
        FROM yearly n FULL JOIN yearly b ON b.sold_product_id = n.sold_product_id AND b.sale_year + 1 = n.sale_year
    )
    SELECT product_category, sale_year, coalesce(sum(before), 0) AS previous_sales,
           coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(now - before - volume), 0) AS price_effect,
           coalesce(sum(now) FILTER (before IS NULL), 0) AS gained_products,
           coalesce(-sum(before) FILTER (now IS NULL), 0) AS lost_products, coalesce(sum(now), 0) AS gross_sales
    FROM paired
    WHERE sale_year > (SELECT min(sale_year) FROM yearly) AND sale_year <= (SELECT max(sale_year) FROM yearly)
    GROUP BY 1, 2
"""

WEEKDAY_MONTH_PATTERN_SQL = f"""
    SELECT month(day)::INT AS month_num, monthname(day) AS month_name, dayname(day) AS day_of_week,
           count(DISTINCT day) AS calendar_days, count(transaction_id) AS transactions,
           coalesce(sum(s.gross_sales), 0) AS gross_sales,
           coalesce(sum(s.gross_sales), 0)::DOUBLE / calendar_days AS avg_daily_sales
    FROM (
        SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
        FROM sales_transactions
    )
    LEFT JOIN {JOINED_SALES_SQL} s ON sale_date = day
    GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY sum(gross_sales) DESC, sold_product_id)::INT AS row_no,
           sold_product_id AS product_id, product_name, product_category, {MONEY_SQL}, {ROUNDED_MARGIN_SQL}
    FROM {JOINED_SALES_SQL} GROUP BY 2, 3, 4 QUALIFY row_no <= 10
"""

IN_TOP_N_SQL = f"""
    SELECT product_id, product_name, sum(gross_sales) AS gross_sales,
           rank() OVER (ORDER BY sum(gross_sales) DESC)::INT AS sales_rank
    FROM {JOINED_SALES_SQL}
    WHERE (region IN ('Norvessa', 'Tessary') OR region IS NULL) AND customer_segment IN ('Key Account', 'Steady')
    GROUP BY 1, 2 QUALIFY sales_rank <= 10
"""

TOP_N_BY_REGION_YEAR_SQL = f"""
    WITH ranked AS (
        SELECT region, sale_year, product_id, product_name, sum(gross_sales) AS gross_sales,
               rank() OVER (PARTITION BY region, sale_year ORDER BY sum(gross_sales) DESC)::INT AS sales_rank
        FROM {JOINED_SALES_SQL} GROUP BY 1, 2, 3, 4
    )
    SELECT r.*, earlier.sales_rank AS previous_rank
    FROM ranked r LEFT JOIN ranked earlier
    ON earlier.sale_year = r.sale_year - 1 AND earlier.region IS NOT DISTINCT FROM r.region
       AND earlier.product_id IS NOT DISTINCT FROM r.product_id
    WHERE r.sales_rank <= 3
"""

PRODUCT_SALES_CONCENTRATION_SQL = f"""
    SELECT *, rank() OVER falling AS sales_rank, sum(gross_sales) OVER falling AS cumulative_sales,
           {percent_sql("sum(gross_sales) OVER falling", "sum(gross_sales) OVER ()")} AS cumulative_share_pct
    FROM (SELECT sold_product_id AS product_id, sum(gross_sales) AS gross_sales FROM {JOINED_SALES_SQL} GROUP BY 1)
    WINDOW falling AS (ORDER BY gross_sales DESC)
"""

PRODUCT_SCORECARD_SQL = f"""
    SELECT p.product_id, p.product_name, p.product_category, count(transaction_id) AS transactions,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT sold_customer_id) AS buyers,
           min(sale_date) AS first_sale, max(sale_date) AS last_sale,
           coalesce(sum(gross_sales), 0) AS gross_sales, coalesce(sum(profit), 0) AS profit, {MARGIN_SQL}
    FROM product_master p LEFT JOIN {JOINED_SALES_SQL} s ON s.product_id = p.product_id
    GROUP BY 1, 2, 3
"""

CUSTOMER_SCORECARD_SQL = f"""
    WITH main AS (
        SELECT customer_id, sales_channel FROM {JOINED_SALES_SQL} WHERE sales_channel IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(gross_sales) DESC, sales_channel) = 1
    )
    SELECT c.customer_id, c.customer_segment, count(DISTINCT transaction_id) AS transactions,
           coalesce(sum(s.gross_sales), 0) AS gross_sales, coalesce(sum(s.profit), 0) AS profit,
           sum(s.gross_sales)::DOUBLE / transactions AS avg_order_value,
           ((SELECT max(sale_date) FROM sales_transactions) - max(sale_date))::INT AS days_since_last_sale,
           any_value(main.sales_channel) AS main_channel
    FROM customer_demographics c
    LEFT JOIN {JOINED_SALES_SQL} s ON s.customer_id = c.customer_id
    LEFT JOIN main ON main.customer_id = c.customer_id
    GROUP BY 1, 2
"""

GEOGRAPHY_ROLLUP_SQL = f"""
    SELECT (2 - grouping(country) - grouping(city))::INT AS tree_depth, country, city,
           count(DISTINCT sold_customer_id) AS buyers, {MONEY_SQL}, {MARGIN_SQL}
    FROM {JOINED_SALES_SQL} GROUP BY ROLLUP (country, city) HAVING count(*) > 0
"""

CUSTOMER_COHORTS_SQL = f"""
    WITH sales AS (
        SELECT *, date_trunc('quarter', min(sale_date) OVER (PARTITION BY sold_customer_id))::DATE AS cohort_start
        FROM {JOINED_SALES_SQL}
    )
    SELECT cohort_start, date_diff('quarter', cohort_start, sale_date)::INT AS quarters_since, cohort_size,
           count(DISTINCT sold_customer_id) AS active_customers,
           100 * active_customers / cohort_size AS retention_pct, sum(gross_sales) AS gross_sales
    FROM sales
    JOIN (SELECT cohort_start, count(DISTINCT sold_customer_id) AS cohort_size FROM sales GROUP BY 1)
    USING (cohort_start)
    GROUP BY 1, 2, 3
"""

SAVED_VIEW_KPIS_SQL = f"""
    SELECT v.view_id, v.view_name, {HEADLINE_SQL}
    FROM saved_views v LEFT JOIN {_SALES_BY_VIEW_SQL} kept ON kept.view_id = v.view_id GROUP BY 1, 2
"""

SAVED_VIEW_TRENDS_SQL = f"""
    SELECT *, {GROWTH_SQL} FROM (
        SELECT *, lag(gross_sales) OVER (PARTITION BY view_id ORDER BY period_start) AS previous_sales FROM (
            SELECT view_id,
                   date_trunc(if(granularity IN ('Year', 'Quarter'), granularity, 'Month'), sale_date)::DATE
                   AS period_start, {MONEY_SQL}
            FROM {_SALES_BY_VIEW_SQL} GROUP BY 1, 2
        )
    )
"""

SAVED_VIEW_TOP_PRODUCTS_SQL = f"""
    SELECT view_id, product_id, sum(gross_sales) AS gross_sales,
           rank() OVER (PARTITION BY view_id ORDER BY sum(gross_sales) DESC)::INT AS sales_rank
    FROM {_SALES_BY_VIEW_SQL} GROUP BY view_id, top_n, product_id
    QUALIFY sales_rank <= least(greatest(coalesce(top_n, 10), 3), 20)
"""

SAVED_VIEW_PANELS_SQL = f"""
    WITH kept AS {_SALES_BY_VIEW_SQL},
    marks AS (
        SELECT view_id, 'region' AS panel, region AS mark, sales_channel AS sub_mark, {MONEY_SQL},
               NULL::DOUBLE AS growth_pct
        FROM kept GROUP BY 1, 3, 4
        UNION ALL SELECT view_id, 'channel', sales_channel, NULL, {MONEY_SQL}, NULL FROM kept GROUP BY 1, 3
        UNION ALL SELECT view_id, 'category', product_category, NULL, {MONEY_SQL}, NULL FROM kept GROUP BY 1, 3
        UNION ALL SELECT view_id, 'segment', customer_segment, NULL, {MONEY_SQL}, NULL FROM kept GROUP BY 1, 3
        UNION ALL
        SELECT view_id, 'delta', period_start::VARCHAR, NULL, gross_sales, profit, growth_pct
        FROM ({SAVED_VIEW_TRENDS_SQL}) QUALIFY period_start = max(period_start) OVER (PARTITION BY view_id)
    )
    SELECT marks.* EXCLUDE (growth_pct), {percent_sql("profit", "gross_sales")} AS margin_pct,
           {percent_sql("gross_sales", "all_sales")} AS share_pct, growth_pct,
           CASE WHEN growth_pct < 0 THEN '▼' WHEN growth_pct >= 0 THEN '▲' END AS arrow
    FROM marks JOIN (SELECT view_id, sum(gross_sales) AS all_sales FROM kept GROUP BY 1) USING (view_id)
"""

PROFIT_AT_HISTORIC_COST_SQL = """
    SELECT transaction_id, s.product_id, sale_date, h.valid_from AS cost_valid_from,
           h.cost_price AS historic_cost, p.cost_price AS current_cost,
           (quantity * (unit_price::DECIMAL(28, 2) - coalesce(h.cost_price, 0)))::DECIMAL(22, 2) AS historic_profit,
           (quantity * (unit_price::DECIMAL(28, 2) - coalesce(p.cost_price, 0)))::DECIMAL(22, 2) AS restated_profit,
           (restated_profit - historic_profit)::DECIMAL(22, 2) AS profit_change
    FROM sales_transactions s
    LEFT JOIN product_master p ON p.product_id = s.product_id
    LEFT JOIN product_cost_history h ON h.product_id = s.product_id AND h.valid_from <= sale_date
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY h.valid_from DESC, cost_id DESC) = 1
"""


def _snapshot_at_cutoffs_sql(
    stored: str, changes: str, columns: str, version: str, stamp: str
) -> str:
    """A table as it stood before each ``cutoff``: its stored rows, upserted with the changes made until then."""
    return f"""(
        SELECT * FROM cutoffs JOIN (
            SELECT {columns}, NULL AS version, NULL AS made FROM {stored}
            UNION ALL SELECT {columns}, {version}, make_timestamp(epoch_us({stamp})) FROM {changes}
        ) ON made IS NULL OR made < cutoff
        QUALIFY row_number() OVER (
            PARTITION BY close_month, is_closing, {columns.split(",")[0]} ORDER BY version DESC NULLS LAST) = 1
    )"""


_CLOSE_SALE_COLUMNS = "transaction_id, product_id, sale_date, quantity, unit_price"
_CLOSE_COST_COLUMNS = "product_id, cost_price"

MONTH_END_CLOSE_SQL = f"""
    WITH cutoffs AS (
        SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(stamp)))::DATE AS close_month, is_closing,
               close_month + to_months(is_closing::INT) AS cutoff
        FROM (SELECT changed_at AS stamp FROM transaction_feed UNION SELECT revised_at FROM product_revisions),
             (VALUES (false), (true)) sides(is_closing)
    ),
    sales AS {_snapshot_at_cutoffs_sql("sales_transactions", "transaction_feed", _CLOSE_SALE_COLUMNS, "change_id", "changed_at")},
    costs AS {_snapshot_at_cutoffs_sql("product_master", "product_revisions", _CLOSE_COST_COLUMNS, "revision_id", "revised_at")},
    valued AS (
        SELECT s.close_month, s.is_closing, year(sale_date)::INT AS sale_year,
               count(*) OVER (PARTITION BY s.close_month, transaction_id) = 1 AS is_new,
               quantity * (unit_price::DECIMAL(28, 2) - coalesce(o.cost_price, 0)) AS at_opening_cost,
               quantity * (unit_price::DECIMAL(28, 2) - coalesce(c.cost_price, 0)) AS at_closing_cost
        FROM sales s
        LEFT JOIN costs o ON o.close_month = s.close_month AND o.product_id = s.product_id AND NOT o.is_closing
        LEFT JOIN costs c ON c.close_month = s.close_month AND c.product_id = s.product_id AND c.is_closing
    )
    SELECT close_month, sale_year, opening_profit, new_sales_effect,
           closing_profit - opening_profit - new_sales_effect - cost_effect AS correction_effect,
           cost_effect, closing_profit
    FROM (
        SELECT close_month, sale_year, sum(if(is_closing, 0, at_opening_cost)) AS opening_profit,
               sum(if(is_new, at_opening_cost, 0)) AS new_sales_effect,
               sum(if(is_closing, at_closing_cost - at_opening_cost, 0)) AS cost_effect,
               sum(if(is_closing, at_closing_cost, 0)) AS closing_profit
        FROM valued GROUP BY 1, 2
    )
"""
