"""Queries for the dashboard's KPI cards and charts.

Each query accepts any ``SalesSource``, so it works the same way on the live star schema, the
extract, and the result of ``source.where(filters)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, grouping_id, lit, struct

from starledger.functions.dates import GRANULARITIES
from starledger.functions.measures import (
    KPI_MEASURES,
    MONEY_MEASURES,
    REVENUE_MEASURES,
    sum_measures,
    kpi_columns,
    percent,
    profit_margin_pct,
)
from starledger.operators.filters import FILTER_COLUMNS, Filters
from starledger.operators.periods import explode_periods
from starledger.operators.star import SalesSource
from starledger.reports.growth import kpi_delta
from starledger.reports.products import DEFAULT_TOP_N, get_top_n_products

PANELS = (
    "kpi",
    "delta",
    "sparkline",
    "trend",
    "region",
    "channel",
    "category",
    "segment",
    "top_product",
)


def build_panel(
    source: SalesSource,
    name: str,
    filters: Filters = Filters(),
    granularity: str = "Month",
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Build the DataFrame for one of the ``PANELS`` with the given filters, granularity and top-N limit."""
    builders = {
        "kpi": kpi_cards,
        "delta": lambda filtered_source: kpi_delta(
            filtered_source, granularities=[granularity]
        ),
        "sparkline": kpi_sparklines,
        "trend": lambda filtered_source: sales_trend(filtered_source, [granularity]),
        "region": sales_by_region,
        "channel": sales_by_channel,
        "category": category_treemap,
        "segment": segment_share_margin,
        "top_product": lambda filtered_source: get_top_n_products(
            filtered_source, top_n
        ),
    }
    if name not in builders:
        raise ValueError(f"There is no panel {name!r}; choose from {', '.join(PANELS)}")
    return builders[name](source.where(filters))


def chart_mark(
    panel: str, mark: Column | None = None, sub_mark: Column | None = None
) -> Column:
    """Build the struct key that identifies a bar, tile or point in a table shared by several panels."""
    fields = {"panel": panel, "mark": mark, "sub_mark": sub_mark}
    return struct(
        *[lit(value).cast("string").alias(name) for name, value in fields.items()]
    )


def breakdown_marks() -> list[Column]:
    """Return a sale's ``chart_mark`` key for each of the four breakdown panels."""
    return [
        chart_mark("region", col("region"), col("sales_channel")),
        chart_mark("channel", col("sales_channel")),
        chart_mark("category", col("product_category")),
        chart_mark("segment", col("customer_segment")),
    ]


def kpi_cards(source: SalesSource) -> DataFrame:
    """Return one row with sales, profit, margin, transaction count and average order value."""
    return source.totals().select(*kpi_columns())


def kpi_sparklines(source: SalesSource) -> DataFrame:
    """Return the KPIs for each month that has sales."""
    return source.totals(["month_start"]).select("month_start", *kpi_columns())


def sales_trend(
    source: SalesSource, granularities: Sequence[str] = GRANULARITIES
) -> DataFrame:
    """Return sales, profit and margin per period. All granularities are rolled up from one monthly aggregate."""
    periods = explode_periods(
        source.totals(["month_start"], MONEY_MEASURES), granularities
    )
    return (
        periods.groupBy("granularity", "period_start")
        .agg(*sum_measures(MONEY_MEASURES))
        .select("*", profit_margin_pct())
    )


def sales_by_region(source: SalesSource, stack_by: str = "sales_channel") -> DataFrame:
    """Return sales per region and ``stack_by`` value, with region totals, for the stacked bar chart."""
    subtotals = source.totals(["region", stack_by], REVENUE_MEASURES)
    return subtotals.withColumn(
        "region_sales", F.sum("gross_sales").over(Window.partitionBy("region"))
    )


def sales_by_channel(source: SalesSource) -> DataFrame:
    """Return sales, profit and margin per channel. Margin is null when gross sales are zero."""
    return source.totals(["sales_channel"], MONEY_MEASURES).select(
        "*", profit_margin_pct()
    )


def category_treemap(source: SalesSource) -> DataFrame:
    """Return sales (tile size) and margin (tile colour) per category (depth 1) and subcategory (depth 2)."""
    levels = ["product_category", "product_subcategory"]
    category_totals = (
        source.totals(levels, MONEY_MEASURES)
        .groupingSets([levels[:1], levels], *levels)
        .agg(
            (2 - grouping("product_subcategory")).alias("tree_depth"),
            *sum_measures(MONEY_MEASURES),
        )
    )
    return category_totals.select(
        "tree_depth", *levels, *MONEY_MEASURES, profit_margin_pct()
    )


def segment_share_margin(source: SalesSource) -> DataFrame:
    """Return margin and share of sales per customer segment. Unknown customers are grouped under the null segment."""
    segment_totals = source.totals(["customer_segment"], MONEY_MEASURES)
    total_sales = F.sum("gross_sales").over(Window.partitionBy())
    return segment_totals.select(
        "*", profit_margin_pct(), percent("gross_sales", total_sales).alias("share_pct")
    )


def filter_cube(source: SalesSource) -> DataFrame:
    """Compute the KPIs for every filter combination, with each filter either set to one value or unset.

    ``all_mask`` is a bitmask of the unset filters: year 16, region 8, channel 4, segment 2, category 1.
    Sales are pre-aggregated to the cube's finest grain, so only aggregated rows are expanded 32 times.
    """
    columns = list(FILTER_COLUMNS.values())
    cube = (
        source.totals(columns)
        .cube(*columns)
        .agg(grouping_id().cast("int").alias("all_mask"), *sum_measures(KPI_MEASURES))
    )
    return cube.select("all_mask", *columns, *kpi_columns())
