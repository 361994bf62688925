"""Dashboard metrics for all saved views, computed in a single pass over the sales.

Sales are pre-aggregated into cells, one per combination of the five filter values. Views are
then joined to these cells, never to individual sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, least, lit

from starledger.functions.dates import period_start
from starledger.functions.measures import (
    KPI_MEASURES,
    MONEY_MEASURES,
    REVENUE_MEASURES,
    sum_measures,
    kpi_columns,
    percent,
    profit_margin_pct,
)
from starledger.operators.filters import FILTER_COLUMNS
from starledger.operators.joins import lookup
from starledger.operators.periods import latest_growth, with_growth
from starledger.operators.ranking import top_n_by_sales
from starledger.operators.star import SalesSource
from starledger.reports.panels import breakdown_marks, chart_mark
from starledger.reports.products import DEFAULT_TOP_N, MAX_TOP_N, MIN_TOP_N
from starledger.sources.scratch import store

_UNFILTERED_JOIN_KEY = "struct('none' AS attribute, string(NULL) AS value)"


def view_kpis(source: SalesSource, views: DataFrame) -> DataFrame:
    """Return the KPIs for each view. A view with no matching sales has 0 transactions and null for the other KPIs."""
    totals = (
        _join_views_to_cells(source, views, [], KPI_MEASURES)
        .groupBy("view_id")
        .agg(*sum_measures(KPI_MEASURES))
    )
    views_with_totals = views.join(totals, "view_id", "left").fillna(
        0, ["transactions"]
    )
    return views_with_totals.select("view_id", "view_name", *kpi_columns())


def view_trends(source: SalesSource, views: DataFrame) -> DataFrame:
    """Return each view's sales, profit and growth per period, at its configured granularity."""
    period = period_start("month_start", col("granularity")).alias("period_start")
    period_totals = (
        _join_views_to_cells(source, views, ["month_start"], MONEY_MEASURES)
        .groupBy("view_id", period)
        .agg(*sum_measures(MONEY_MEASURES))
    )
    return with_growth(period_totals, ["view_id"])


def view_top_products(source: SalesSource, views: DataFrame) -> DataFrame:
    """Return each view's top N products, including ties. N is clamped to the Top N slider's range."""
    top_n = least(
        greatest(coalesce("top_n", lit(DEFAULT_TOP_N)), lit(MIN_TOP_N)), lit(MAX_TOP_N)
    )
    totals = (
        _join_views_to_cells(source, views, ["product_id"], REVENUE_MEASURES)
        .groupBy("view_id", top_n.alias("top_n"), "product_id")
        .agg(*sum_measures(REVENUE_MEASURES))
    )
    return (
        top_n_by_sales(totals, MAX_TOP_N, ["view_id"])
        .where("sales_rank <= top_n")
        .drop("top_n")
    )


def view_panels(source: SalesSource, views: DataFrame) -> DataFrame:
    """Return each view's four breakdown panels and a ``delta`` panel with the latest period's growth and trend arrow."""
    marks = array(
        *breakdown_marks(),
        chart_mark("delta", period_start("month_start", col("granularity"))),
    )
    exploded_marks = _join_views_to_cells(
        source, views, ["month_start"], MONEY_MEASURES
    ).select("view_id", inline(marks), *MONEY_MEASURES)
    totals = exploded_marks.groupBy("view_id", "panel", "mark", "sub_mark").agg(
        *sum_measures(MONEY_MEASURES)
    )
    share = percent(
        "gross_sales", F.sum("gross_sales").over(Window.partitionBy("view_id", "panel"))
    )
    panels = store(totals.select("*", profit_margin_pct(), share.alias("share_pct")))
    period_totals = panels.where("panel = 'delta'").withColumn(
        "period_start", col("mark").try_cast("date")
    )
    deltas = latest_growth(period_totals, ["view_id"]).drop(
        "period_start", "previous_sales"
    )
    return panels.where("panel != 'delta'").unionByName(
        deltas, allowMissingColumns=True
    )


def _join_views_to_cells(
    source: SalesSource,
    views: DataFrame,
    extra_columns: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per view and matching cell, with cells also grouped by ``extra_columns``.

    To allow an equi-join, each view is keyed by the values of its shortest non-empty filter list, and each cell
    by each of its five filter values. The remaining filters are applied after the join. Only unfiltered views
    join to every cell, through a sentinel key.
    """
    cell_key_exprs = [
        f"struct('{column}' AS attribute, string({column}) AS value)"
        for column in FILTER_COLUMNS.values()
    ]
    keyed_cells = source.totals(
        [*FILTER_COLUMNS.values(), *extra_columns], measures
    ).selectExpr(
        "*",
        f"explode(array({', '.join(cell_key_exprs)}, {_UNFILTERED_JOIN_KEY})) AS filed_under",
    )
    filter_list_exprs = [
        f"struct(size({values}) AS length, transform(array_distinct({values}),"
        f" listed -> struct('{column}' AS attribute, string(listed) AS value)) AS entries)"
        for values, column in FILTER_COLUMNS.items()
    ]
    shortest_list_expr = f"array_min(filter(array({', '.join(filter_list_exprs)}), list -> list.length > 0)).entries"
    keyed_views = views.selectExpr(
        "*",
        f"explode(coalesce({shortest_list_expr}, array({_UNFILTERED_JOIN_KEY}))) AS filed_under",
    )

    predicates = [
        f"(coalesce(size({values}), 0) <= 0 OR array_contains({values}, {column})"
        f" OR ({column} IS NULL AND size(array_compact({values})) < size({values})))"
        for values, column in FILTER_COLUMNS.items()
    ]
    candidates = lookup(
        keyed_cells,
        keyed_views,
        "filed_under",
        "inner",
        spread_by=[*FILTER_COLUMNS.values(), *extra_columns],
    )
    return candidates.where(" AND ".join(predicates))
