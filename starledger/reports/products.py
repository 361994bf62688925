"""Product reports: top-N rankings, sales concentration and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number, struct

from starledger.functions.measures import (
    COST_MEASURES,
    MONEY_MEASURES,
    REVENUE_MEASURES,
    sum_measures,
    to_money,
    to_money_or_zero,
    percent,
    profit_margin_pct,
)
from starledger.operators.joins import lookup
from starledger.operators.ranking import top_n_by_sales, rank_sales_totals
from starledger.operators.star import SalesSource, Star
from starledger.sources.scratch import store

# The range and default of the dashboard's Top N slider.
MIN_TOP_N, MAX_TOP_N, DEFAULT_TOP_N = 3, 20, 10


def validate_top_n(n: int) -> int:
    """Return ``n``, or raise ``ValueError`` if it is outside the Top N slider's range."""
    if not MIN_TOP_N <= n <= MAX_TOP_N:
        raise ValueError(f"Top N must be from {MIN_TOP_N} to {MAX_TOP_N}, not {n}")
    return n


def top_products(source: SalesSource, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, breaking ties by lowest ID. Unknown IDs are ranked individually."""
    totals = source.totals(
        ["sold_product_id", "product_name", "product_category"], MONEY_MEASURES
    )
    sort_order = [desc("gross_sales"), "product_id"]
    top_totals = (
        totals.withColumnRenamed("sold_product_id", "product_id")
        .orderBy(*sort_order)
        .limit(n)
    )
    row_no = row_number().over(Window.orderBy(*sort_order))
    return top_totals.select(
        row_no.alias("row_no"), "*", profit_margin_pct(rounded=True)
    )


def get_top_n_products(source: SalesSource, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the products ranked ``n`` or better by sales, after the source's filters are applied.

    Ties are included. Sales of unknown products are grouped and ranked as one product with a null ID.
    """
    return top_n_by_sales(
        source.totals(["product_id", "product_name"], REVENUE_MEASURES),
        validate_top_n(n),
    )


def top_n_by_region_year(star: Star, n: int = 3) -> DataFrame:
    """Return the top ``n`` products per region and year, with their prior-year rank even if outside the top ``n``.

    Sales are aggregated before the product join. To avoid ranking the entire prior year, each top product's
    previous rank is derived by counting the prior-year totals greater than its own.
    """
    group_columns = ["region", "sale_year"]
    product_sales = star.totals([*group_columns, "sold_product_id"], REVENUE_MEASURES)
    joined_sales = product_sales.join(
        star.products.select("product_id"),
        col("sold_product_id") == col("product_id"),
        "left",
    )
    totals = store(
        joined_sales.groupBy(*group_columns, "product_id").agg(
            *sum_measures(REVENUE_MEASURES)
        )
    )
    previous_totals = totals.selectExpr(
        "region",
        "sale_year + 1 AS sale_year",
        "product_id",
        "gross_sales AS sales_then",
    )

    def with_join_key(df: DataFrame, *extra_columns: str) -> DataFrame:
        """Add a struct join key so that joins are null-safe for regions and products."""
        return df.withColumn("key", struct(*group_columns, *extra_columns))

    previous_sales = with_join_key(previous_totals, "product_id").select(
        "key", "sales_then"
    )
    top_totals = store(
        with_join_key(top_n_by_sales(totals, n, group_columns), "product_id").join(
            previous_sales, "key", "left"
        )
    )
    thresholds = (
        with_join_key(top_totals)
        .selectExpr("key", "sales_then AS mark")
        .dropna(subset="mark")
        .distinct()
    )
    comparisons = lookup(
        with_join_key(previous_totals),
        thresholds,
        "key",
        "inner",
        spread_by=["product_id"],
    )
    previous_ranks = comparisons.groupBy(*group_columns, "mark").agg(
        expr("int(count_if(sales_then > mark) + 1) AS previous_rank")
    )
    previous_ranks = with_join_key(
        previous_ranks.withColumnRenamed("mark", "sales_then"), "sales_then"
    ).select("key", "previous_rank")
    return (
        with_join_key(top_totals, "sales_then")
        .join(previous_ranks, "key", "left")
        .join(star.products, "product_id", "left")
        .select(
            *group_columns,
            "product_id",
            "product_name",
            "gross_sales",
            "sales_rank",
            "previous_rank",
        )
    )


def sales_concentration(source: SalesSource) -> DataFrame:
    """Return every sold product ID with its sales rank and cumulative share of total sales.

    Tied products get the same values. Returns can push the cumulative share above 100% before the last rank.
    """
    totals = store(
        source.totals(["sold_product_id"], REVENUE_MEASURES).withColumnRenamed(
            "sold_product_id", "product_id"
        )
    )
    total_sales = totals.agg(F.sum("gross_sales")).scalar()
    return lookup(
        totals,
        store(rank_sales_totals(totals)),
        "gross_sales",
        spread_by=["product_id"],
    ).select(
        "product_id",
        "gross_sales",
        "sales_rank",
        "cumulative_sales",
        percent("cumulative_sales", total_sales).alias("cumulative_share_pct"),
    )


def product_scorecard(star: Star) -> DataFrame:
    """Return volume, buyers, sale dates, revenue, profit and margin per catalogue product, including unsold ones."""
    measures = ("transactions", "units", "gross_sales")
    product_sales = (
        star.facts(["sold_product_id", "sold_customer_id", "sale_date"], measures)
        .groupBy(col("sold_product_id").alias("product_id"))
        .agg(
            *sum_measures(measures),
            count_distinct("sold_customer_id").alias("buyers"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    return (
        star.products.join(product_sales, "product_id", "left")
        .fillna(0, ["transactions", "units", "buyers"])
        .withColumn("gross_sales", to_money_or_zero("gross_sales"))
        .withColumn("profit", to_money(expr(COST_MEASURES["profit"])))
        .select(
            *("product_id", "product_name", "product_category"),
            *("transactions", "units", "buyers", "first_sale", "last_sale"),
            *MONEY_MEASURES,
            profit_margin_pct(),
        )
    )
