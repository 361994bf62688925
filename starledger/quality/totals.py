"""Reconciliation checks for totals, and demonstrations of two common aggregation errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, when

from starledger.functions.measures import (
    MONEY_MEASURES,
    sum_measures,
    to_money,
    to_money_or_zero,
    percent,
    profit_margin_pct,
    rounded_percent,
)
from starledger.operators.filters import FILTER_COLUMNS
from starledger.operators.star import SalesSource, Star

PROOF_MEASURES = ("profit", "price_sum", "cost_sum", "units")


def totals_proof(source: SalesSource) -> DataFrame:
    """Compare the sum of row-level profit with the same formula incorrectly applied to column totals.

    Returns one row per region and always a grand total row. ``error_pct`` has the sign of the correct profit.
    """
    region_totals = source.totals(["region"], PROOF_MEASURES)
    grand_total = region_totals.agg(*sum_measures(PROOF_MEASURES)).withColumn(
        "is_total", lit(True)
    )
    totals = region_totals.withColumn("is_total", lit(False)).unionByName(
        grand_total, allowMissingColumns=True
    )
    incorrect_profit = to_money((col("price_sum") - col("cost_sum")) * col("units"))
    return totals.select(
        "is_total",
        "region",
        col("profit").alias("correct_profit"),
        incorrect_profit.alias("wrong_formula"),
        rounded_percent(F.abs(incorrect_profit - col("profit")), "profit").alias(
            "error_pct"
        ),
    )


def reconcile_totals(
    source: SalesSource, breakdowns: Sequence[str] = tuple(FILTER_COLUMNS.values())
) -> DataFrame:
    """Check that each breakdown's profit subtotals sum exactly to the grand total.

    The grand total is aggregated separately from the sales to detect joins that drop or duplicate rows.
    """
    stack_args = ", ".join(f"'{column}', string({column})" for column in breakdowns)
    breakdown_totals = (
        source.totals(breakdowns, ["profit"])
        .selectExpr(
            "profit", f"stack({len(breakdowns)}, {stack_args}) AS (breakdown, member)"
        )
        .groupBy("breakdown", "member")
        .agg(*sum_measures(["profit"]))
        .groupBy("breakdown")
        .agg(count("*").alias("group_count"), F.sum("profit").alias("sum_of_groups"))
    )
    grand_total = source.totals([], ["profit"]).withColumn(
        "breakdown", explode(lit(list(breakdowns)))
    )
    return (
        grand_total.join(breakdown_totals, "breakdown", "left")
        .select(
            "breakdown",
            coalesce("group_count", lit(0)).alias("group_count"),
            to_money_or_zero("sum_of_groups").alias("sum_of_groups"),
            to_money_or_zero("profit").alias("grand_total"),
        )
        .withColumn("difference", col("sum_of_groups") - col("grand_total"))
        .withColumn(
            "check_result", when(col("difference") == 0, "PASS").otherwise("FAIL")
        )
    )


def margin_averaging_error(star: Star) -> DataFrame:
    """Compare each category's true margin with the unweighted mean of its row-level margins."""
    category_totals = (
        star.rows(["product_category", *MONEY_MEASURES])
        .withColumn("row_margin", percent("profit", "gross_sales"))
        .groupBy("product_category")
        .agg(
            *sum_measures(MONEY_MEASURES),
            avg("row_margin").alias("mean_row_margin_pct"),
            count("row_margin").alias("rows_averaged"),
        )
    )
    return category_totals.select(
        "product_category", profit_margin_pct(), "mean_row_margin_pct", "rows_averaged"
    )
