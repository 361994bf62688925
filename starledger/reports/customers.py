"""Customer reports: scorecard, geographic rollup and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    grouping,
    lit,
    struct,
    trunc,
    when,
)

from starledger.functions.measures import (
    KPI_MEASURES,
    MONEY_MEASURES,
    REVENUE_MEASURES,
    sum_measures,
    avg_order_value,
    to_money_or_zero,
    percent,
    profit_margin_pct,
)
from starledger.operators.star import SalesSource, Star


def customer_scorecard(star: Star) -> DataFrame:
    """Return value, recency and main channel for each known customer, including those with no sales.

    Recency is measured from the latest sale date across all customers. The main channel is the
    non-null channel with the highest gross sales, with ties broken by name in ascending order.
    """
    channel_totals = (
        star.facts(["sold_customer_id", "sales_channel", "sale_date"], KPI_MEASURES)
        .groupBy(col("sold_customer_id").alias("customer_id"), "sales_channel")
        .agg(*sum_measures(KPI_MEASURES), F.max("sale_date").alias("last_sale"))
    )
    channel_sort_key = when(
        col("sales_channel").isNotNull(), struct(-col("gross_sales"), "sales_channel")
    )
    customer_totals = channel_totals.groupBy("customer_id").agg(
        *sum_measures(KPI_MEASURES),
        F.max("last_sale").alias("last_sale"),
        F.min(channel_sort_key).alias("best"),
    )
    latest_sale_date = star.sales.agg(F.max("sale_date")).scalar()
    return star.customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "customer_segment",
        coalesce("transactions", lit(0)).alias("transactions"),
        *[to_money_or_zero(name).alias(name) for name in MONEY_MEASURES],
        avg_order_value(),
        datediff(latest_sale_date, "last_sale").alias("days_since_last_sale"),
        col("best.sales_channel").alias("main_channel"),
    )


def geography_rollup(star: Star) -> DataFrame:
    """Roll up buyers, sales and margin by grand total (depth 0), customer country (1) and city (2).

    Each buyer has one location, so after pre-aggregating by buyer, a row count is an exact distinct count at every depth.
    """
    buyer_totals = star.totals(["sold_customer_id"], MONEY_MEASURES).withColumnRenamed(
        "sold_customer_id", "customer_id"
    )
    depth = 2 - grouping("country") - grouping("city")
    location_totals = (
        buyer_totals.join(star.customers, "customer_id", "left")
        .rollup("country", "city")
        .agg(
            depth.alias("tree_depth"),
            count("*").alias("buyers"),
            *sum_measures(MONEY_MEASURES),
        )
    )
    return location_totals.select(
        "tree_depth", "country", "city", "buyers", *MONEY_MEASURES, profit_margin_pct()
    )


def customer_cohorts(source: SalesSource) -> DataFrame:
    """Compute quarterly retention and gross sales for customer cohorts defined by first purchase quarter."""
    customer_quarters = (
        source.facts(["sold_customer_id", "sale_date"], REVENUE_MEASURES)
        .groupBy("sold_customer_id", trunc("sale_date", "quarter").alias("quarter"))
        .agg(*sum_measures(REVENUE_MEASURES))
        .withColumn(
            "cohort_start",
            F.min("quarter").over(Window.partitionBy("sold_customer_id")),
        )
    )
    quarters_since = expr(
        "(year(quarter) - year(cohort_start)) * 4 + quarter(quarter) - quarter(cohort_start)"
    )
    cohort_activity = customer_quarters.groupBy(
        "cohort_start", quarters_since.alias("quarters_since")
    ).agg(count("*").alias("active_customers"), *sum_measures(REVENUE_MEASURES))
    # Every customer is active in their cohort's first quarter, so the maximum active count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_start")),
    )
    return with_cohort_size.select(
        *("cohort_start", "quarters_since", "cohort_size", "active_customers"),
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "gross_sales",
    )
