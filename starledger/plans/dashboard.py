"""Refresh all dashboard panels for a given set of filters and parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, inline, lit

from starledger.functions.dates import period_start
from starledger.functions.measures import (
    KPI_MEASURES,
    MONEY_MEASURES,
    sum_measures,
    avg_order_value,
    percent,
    profit_margin_pct,
)
from starledger.operators.filters import Filters
from starledger.operators.periods import latest_growth, explode_periods
from starledger.operators.ranking import top_n_by_sales
from starledger.operators.star import SalesSource
from starledger.reports.panels import breakdown_marks, chart_mark
from starledger.reports.products import DEFAULT_TOP_N, validate_top_n
from starledger.session import map_concurrently
from starledger.sources.datasets import write_dataset
from starledger.sources.scratch import Staging

_CHART_GRAIN = [
    "month_start",
    "region",
    "sales_channel",
    "product_category",
    "customer_segment",
]


def refresh_dashboard(
    source: SalesSource,
    output_dir: str,
    filters: Filters = Filters(),
    granularity: str = "Month",
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write each panel to ``panels/panel=<name>`` under ``output_dir`` and return all panels as one DataFrame.

    ``source`` is the live star schema or an extract of it. It is scanned once and aggregated both at the charts'
    common grain and by product. Every panel is derived from that snapshot, so they are mutually consistent.
    The same snapshot feeds the sibling ``delta`` dataset: the latest period's growth and arrow for the KPI cards.
    """
    validate_top_n(top_n)
    facts = source.where(filters).facts([*_CHART_GRAIN, "product_id"], KPI_MEASURES)
    grouped = facts.groupingSets(
        [_CHART_GRAIN, ["product_id"]], *_CHART_GRAIN, "product_id"
    )
    with Staging(facts.sparkSession) as staging:
        snapshot = staging.store(
            grouped.agg(
                (grouping("product_id") == 0).alias("per_product"),
                *sum_measures(KPI_MEASURES),
            )
        )
        chart_totals = snapshot.where("NOT per_product")
        charts = (
            chart_totals.select(
                inline(array(*_chart_marks(granularity))), *KPI_MEASURES
            )
            .groupBy("panel", "mark", "sub_mark")
            .agg(*sum_measures(KPI_MEASURES))
        )
        top_products = top_n_by_sales(snapshot.where("per_product"), top_n).select(
            inline(array(chart_mark("top_product", col("product_id")))), *KPI_MEASURES
        )
        share = percent("gross_sales", chart_totals.agg(F.sum("gross_sales")).scalar())
        panels = charts.unionByName(top_products).select(
            "panel",
            "mark",
            "sub_mark",
            *MONEY_MEASURES,
            profit_margin_pct(),
            avg_order_value(),
            share.alias("share_pct"),
        )
        periods = (
            explode_periods(chart_totals, [granularity])
            .groupBy("granularity", "period_start")
            .agg(*sum_measures(MONEY_MEASURES))
        )
        outputs = [
            (panels, output_dir, "panels", ["panel"]),
            (latest_growth(periods, ["granularity"]), output_dir, "delta"),
        ]
        return map_concurrently(
            staging.spark, lambda output: write_dataset(*output), outputs
        )[0]


def _chart_marks(granularity: str) -> list[Column]:
    """Return the expressions that map a row at the chart grain to its mark on each panel."""
    return [
        chart_mark("kpi"),
        chart_mark("sparkline", col("month_start")),
        chart_mark("trend", period_start("month_start", lit(granularity))),
        *breakdown_marks(),
    ]
