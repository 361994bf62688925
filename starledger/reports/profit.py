"""Profit reports: regional profit, missing cost exposure, return rates and cost restatements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from starledger.functions.measures import (
    KPI_MEASURES,
    sum_measures,
    to_money,
    percent,
    profit_margin_pct,
)
from starledger.operators.keys import get_latest_changes
from starledger.operators.star import SalesSource, Star
from starledger.schema import PRODUCTS

TOTAL_LABEL = "GRAND TOTAL"

_RETURN_GROUP_COLUMNS = ("sale_year", "sales_channel", "product_category")


def region_profit_with_total(source: SalesSource) -> DataFrame:
    """Return regions by descending profit, then a grand total row with its margin computed from the overall sums.

    The total row is present even when there are no sales. It reuses the regional aggregates, so sales are scanned once.
    """
    region_totals = source.totals(["region"])
    grand_total = region_totals.agg(*sum_measures(KPI_MEASURES)).withColumns(
        {"region": lit(TOTAL_LABEL), "is_total": lit(True)}
    )
    row_no = row_number().over(Window.orderBy("is_total", desc("profit"), "region"))
    return (
        region_totals.withColumn("is_total", lit(False))
        .unionByName(grand_total)
        .select(
            row_no.alias("row_no"),
            *("is_total", "region", "profit", "gross_sales"),
            profit_margin_pct(rounded=True),
            "transactions",
        )
        .orderBy("row_no")
    )


def missing_cost_exposure(source: SalesSource) -> DataFrame:
    """Break down each year's profit by cost status.

    Profit under ``unknown_product`` and ``null_cost`` is overstated, since a missing cost is treated as 0.
    """
    cost_status = (
        when(col("product_id").isNull(), "unknown_product")
        .when(col("cost_price").isNull(), "null_cost")
        .when(col("unit_price") < col("cost_price"), "below_cost")
        .otherwise("covered")
    )
    status_totals = (
        source.facts(
            ["sale_year", "sold_product_id", "product_id", "unit_price", "cost_price"],
            KPI_MEASURES,
        )
        .groupBy("sale_year", cost_status.alias("cost_status"))
        .agg(
            count_distinct("sold_product_id").alias("products"),
            *sum_measures(KPI_MEASURES),
        )
    )
    year_profit = F.sum("profit").over(Window.partitionBy("sale_year"))
    return status_totals.select(
        *(
            "sale_year",
            "cost_status",
            "transactions",
            "products",
            "gross_sales",
            "profit",
        ),
        percent("profit", year_profit).alias("profit_share_pct"),
    )


def return_rates(
    source: SalesSource, group_columns: Sequence[str] = _RETURN_GROUP_COLUMNS
) -> DataFrame:
    """Aggregate sales and returns separately (other reports net them), with the return rate and reversed profit."""
    return (
        source.facts([*group_columns, "quantity"], KPI_MEASURES)
        .groupBy(*group_columns)
        .agg(
            *sum_measures(["transactions"]),
            expr("sum(if(quantity < 0, transactions, 0))").alias("return_count"),
            to_money(expr("sum(if(quantity < 0, 0, gross_sales))")).alias("sold_value"),
            to_money(expr("sum(if(quantity < 0, -gross_sales, 0))")).alias(
                "returned_value"
            ),
            to_money(expr("sum(if(quantity < 0, -profit, 0))")).alias(
                "profit_returned"
            ),
        )
        .withColumn("return_rate_pct", percent("returned_value", "sold_value"))
    )


def cost_restatement(star: Star, revisions: DataFrame) -> DataFrame:
    """Compute how historical profit per year and region would change if the revisions were merged.

    The star schema stores no cost history, so a product's latest cost applies to all of its past sales.
    """
    product_sales = star.totals(
        ["sale_year", "region", "sold_product_id"],
        ("transactions", "units", "gross_sales"),
    )
    current_costs = star.products.selectExpr(
        "product_id AS sold_product_id", "cost_price"
    )
    revised_costs = get_latest_changes(revisions, PRODUCTS).selectExpr(
        "product_id AS sold_product_id", "coalesce(cost_price, 0BD) AS revised_cost"
    )
    old_cost = coalesce("cost_price", lit(0))
    new_cost = coalesce("revised_cost", old_cost)
    return (
        product_sales.join(current_costs, "sold_product_id", "left")
        .join(revised_costs, "sold_product_id", "left")
        .groupBy("sale_year", "region")
        .agg(
            F.sum(when(old_cost != new_cost, col("transactions")).otherwise(0)).alias(
                "restated_transactions"
            ),
            to_money(F.sum(col("gross_sales") - col("units") * old_cost)).alias(
                "profit_before"
            ),
            to_money(F.sum(col("gross_sales") - col("units") * new_cost)).alias(
                "profit_after"
            ),
        )
        .withColumn("profit_change", col("profit_after") - col("profit_before"))
    )
