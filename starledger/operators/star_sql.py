"""DuckDB SQL fragments for the star schema's joins and measures, used by the ``queries_sql`` modules.

Those queries are reference implementations, written for clarity rather than scale. No job runs
them; the tests compare the Spark results against them.
"""

_JOINED = """(
    SELECT s.* EXCLUDE (product_id, customer_id),
           s.product_id AS sold_product_id, s.customer_id AS sold_customer_id, p.*, c.*,
           year(sale_date)::INT AS sale_year, quarter(sale_date)::INT AS sale_quarter,
           'Q' || quarter(sale_date) || ' ' || year(sale_date) AS quarter_label,
           monthname(sale_date) AS month_name, month(sale_date)::INT AS month_num,
           dayname(sale_date) AS day_of_week, date_trunc('month', sale_date)::DATE AS month_start,
           coalesce(cost_price, 0)::DECIMAL(28, 2) AS unit_cost,
           (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(22, 2) AS gross_sales,
           (quantity * (unit_price - unit_cost))::DECIMAL(22, 2) AS profit,
           (quantity * unit_cost)::DECIMAL(22, 2) AS total_cost
    FROM {sales} s
    LEFT JOIN {products} p ON p.product_id = s.product_id
    LEFT JOIN customer_demographics c ON c.customer_id = s.customer_id
)"""


def joined_sql(sales: str, products: str = "product_master") -> str:
    """Build a subquery with one row per row of ``sales`` and every attribute and measure that reports use."""
    return _JOINED.format(sales=sales, products=products)


def percent_sql(numerator: str, denominator: str) -> str:
    return f"(100 * ({numerator}))::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half away from zero to one decimal place using integer arithmetic."""
    a = f"(100 * ({numerator}))::HUGEINT"
    b = f"nullif((100 * ({denominator}))::HUGEINT, 0)"
    tenths = f"sign({a}) * sign({b}) * ((2000 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return f"(({tenths})::DECIMAL(36, 0) * 0.1)::DECIMAL(38, 1)"


JOINED_SALES_SQL = joined_sql("sales_transactions")
MONEY_SQL = "sum(gross_sales) AS gross_sales, sum(profit) AS profit"
MARGIN_SQL = f"{percent_sql('sum(profit)', 'sum(gross_sales)')} AS margin_pct"
ROUNDED_MARGIN_SQL = (
    f"{rounded_percent_sql('sum(profit)', 'sum(gross_sales)')} AS margin_pct"
)
HEADLINE_SQL = f"""{MONEY_SQL}, {MARGIN_SQL}, count(DISTINCT transaction_id) AS transactions,
    sum(gross_sales)::DOUBLE / nullif(count(DISTINCT transaction_id), 0) AS avg_order_value"""
GROWTH_SQL = f"{percent_sql('gross_sales - previous_sales', 'abs(previous_sales)')} AS growth_pct"

LATEST_CHANGES_SQL = """(
    SELECT DISTINCT * FROM transaction_feed
    WHERE change_id IN (SELECT max(change_id) FROM transaction_feed GROUP BY transaction_id)
)"""
LATEST_REVISIONS_SQL = """(
    SELECT DISTINCT * FROM product_revisions
    WHERE revision_id IN (SELECT max(revision_id) FROM product_revisions GROUP BY product_id)
)"""
