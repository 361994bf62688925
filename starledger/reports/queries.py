"""Named queries that run each report against a data directory with its default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.filters import Filters
from starledger.operators.star import Star
from starledger.reports import (
    cost_changes,
    customers,
    growth,
    panels,
    products,
    profit,
    saved_views,
    sketches,
)
from starledger.sources.datasets import write_dataset
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import read_table

# Default filters for the filtered_sales and in_top_n queries.
CORE_RANGE_REVIEW = Filters(
    sale_years=[2023, 2024],
    regions=["Norvessa", "Tessary", None],
    sales_channels=["Web Shop", "Reseller"],
    customer_segments=["Key Account", "Steady", None],
    product_categories=["Gadgetry", "Workshop", "Travel Gear"],
)
ESTABLISHED_CUSTOMERS = Filters(
    regions=["Norvessa", "Tessary", None], customer_segments=["Key Account", "Steady"]
)


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25-column denormalized sales table for dashboards: date parts, product, customer and measures."""
    return Star.from_folder(spark, data_dir).spread().rows()


def filtered_sales(
    spark: SparkSession, data_dir: str, filters: Filters = CORE_RANGE_REVIEW
) -> DataFrame:
    """Return the sales that match the five dashboard filters."""
    columns = [
        "transaction_id",
        "sale_date",
        "region",
        "sales_channel",
        "customer_segment",
        "product_category",
    ]
    return (
        Star.from_folder(spark, data_dir)
        .where(filters)
        .rows([*columns, "gross_sales", "profit"])
    )


def region_profit_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, sales and margin per region, followed by a grand total."""
    return profit.region_profit_with_total(Star.from_folder(spark, data_dir))


def missing_cost_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly profit by cost status, showing the impact of missing costs and below-cost sales."""
    return profit.missing_cost_exposure(Star.from_folder(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates per year, channel and category."""
    return profit.return_rates(Star.from_folder(spark, data_dir))


def cost_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how pending cost revisions would restate historical profit per year and region."""
    return profit.cost_restatement(
        Star.from_folder(spark, data_dir),
        read_table(spark, data_dir, "product_revisions"),
    )


def profit_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's profit at both the cost as of the sale date and the current cost."""
    cost_history = read_table(spark, data_dir, "product_cost_history")
    return cost_changes.profit_at_historic_cost(
        Star.from_folder(spark, data_dir), cost_history
    )


def month_end_close(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each month-end close: the effect of new sales, corrections and cost revisions on each year's profit."""
    change_feeds = (
        read_table(spark, data_dir, table_name)
        for table_name in ("transaction_feed", "product_revisions")
    )
    closes = cost_changes.month_end_close(
        Star.from_folder(spark, data_dir), *change_feeds
    )
    return write_dataset(
        closes, folder or new_scratch_path(spark, "closes"), "month_end_close"
    )


def kpi_cards(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the KPIs: sales, profit, margin and average order value."""
    return panels.kpi_cards(Star.from_folder(spark, data_dir).where(filters))


def kpi_sparklines(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the KPIs by month."""
    return panels.kpi_sparklines(Star.from_folder(spark, data_dir).where(filters))


def sales_trend(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return sales, profit and margin at year, quarter and month granularity."""
    return panels.sales_trend(Star.from_folder(spark, data_dir).where(filters))


def sales_by_region(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return sales per region, broken down by channel."""
    return panels.sales_by_region(Star.from_folder(spark, data_dir).where(filters))


def sales_by_channel(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return sales and margin per channel."""
    return panels.sales_by_channel(Star.from_folder(spark, data_dir).where(filters))


def category_treemap(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return sales and margin per category and subcategory."""
    return panels.category_treemap(Star.from_folder(spark, data_dir).where(filters))


def segment_share_margin(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return each customer segment's share of sales and its margin."""
    return panels.segment_share_margin(Star.from_folder(spark, data_dir).where(filters))


def filter_cube(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a summary table of KPIs for every combination of the five filters."""
    cube = panels.filter_cube(Star.from_folder(spark, data_dir))
    return write_dataset(
        cube, folder or new_scratch_path(spark, "summaries"), "filter_cube"
    )


def period_growth(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return period-over-period sales growth by year, quarter and month, overall and per region."""
    return growth.period_growth(Star.from_folder(spark, data_dir).where(filters))


def kpi_delta(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the latest period's growth and trend arrow, overall and per channel."""
    return growth.kpi_delta(Star.from_folder(spark, data_dir).where(filters))


def same_month_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth and year-to-date sales per category and month."""
    return growth.same_month_last_year(Star.from_folder(spark, data_dir))


def sales_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly sales change into volume, price, gained-product and lost-product effects."""
    return growth.growth_bridge(Star.from_folder(spark, data_dir))


def weekday_month_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily sales by month and day of the week."""
    return growth.weekday_month_pattern(Star.from_folder(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, with their profit and margin."""
    return products.top_products(Star.from_folder(spark, data_dir))


def in_top_n(
    spark: SparkSession,
    data_dir: str,
    n: int = products.DEFAULT_TOP_N,
    filters: Filters = ESTABLISHED_CUSTOMERS,
) -> DataFrame:
    """Return the top N products, ranked after filtering and including ties."""
    return products.get_top_n_products(
        Star.from_folder(spark, data_dir).where(filters), n
    )


def top_n_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per region and year, with their prior-year rank."""
    return products.top_n_by_region_year(Star.from_folder(spark, data_dir))


def product_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sold product with its rank and cumulative share of sales."""
    return products.sales_concentration(Star.from_folder(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics for every catalogue product, including unsold ones."""
    return products.product_scorecard(Star.from_folder(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value, recency and main channel of every customer, including inactive ones."""
    return customers.customer_scorecard(Star.from_folder(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up buyers, sales and margin by country and city, with a grand total."""
    return customers.geography_rollup(Star.from_folder(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend per customer cohort, defined by quarter of first purchase."""
    return customers.customer_cohorts(Star.from_folder(spark, data_dir))


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved view."""
    return saved_views.view_kpis(
        Star.from_folder(spark, data_dir), read_table(spark, data_dir, "saved_views")
    )


def saved_view_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales trend and growth for each saved view, at its configured granularity."""
    return saved_views.view_trends(
        Star.from_folder(spark, data_dir), read_table(spark, data_dir, "saved_views")
    )


def saved_view_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top N products for each saved view, using its configured N."""
    return saved_views.view_top_products(
        Star.from_folder(spark, data_dir), read_table(spark, data_dir, "saved_views")
    )


def saved_view_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown panels and trend arrow for each saved view."""
    return saved_views.view_panels(
        Star.from_folder(spark, data_dir), read_table(spark, data_dir, "saved_views")
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write sketches per year and region, then estimate distinct customers and products from the sketches alone."""
    buyer_sketches = sketches.buyer_sketches(Star.from_folder(spark, data_dir).sales)
    stored_sketches = write_dataset(
        buyer_sketches, folder or new_scratch_path(spark, "summaries"), "buyer_sketches"
    )
    return sketches.distinct_buyers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value and its approximate median and upper percentiles, per channel and overall."""
    return sketches.order_value_quantiles(Star.from_folder(spark, data_dir).sales)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and customers that each account for at least 0.5% of all sales."""
    return sketches.frequent_keys(Star.from_folder(spark, data_dir).sales)
