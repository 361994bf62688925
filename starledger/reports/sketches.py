"""Approximate aggregates from mergeable, bounded-size sketches, computed in one scan without shuffling raw keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from starledger.functions.dates import date_part
from starledger.functions.measures import avg_order_value, order_value
from starledger.schema import ROW_MONEY_TYPE
from starledger.sources.scratch import checkpoint

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size takes about 200 KB, with a normalized rank error below 0.04% at 99% confidence.
_KLL_K = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The quantile sketch stores doubles, which are accurate to the cent below this limit.
_DOUBLE_PRECISION_LIMIT = 10**13

# With this many counters, counts are overestimated by less than 0.03% of the total row count.
_MAX_TRACKED_KEYS = 10_000
_MERGE_GROUPS = 256


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute exact transaction counts and HyperLogLog sketches of customers and products per year and region.

    Partial sketches are merged in two stages so that no single task receives one from every input split.
    """
    partial_sketches = sales.groupBy(
        date_part("sale_year"), "region", spark_partition_id() % _MERGE_GROUPS
    ).agg(
        count("*").alias("transactions"),
        hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        hll_sketch_agg("product_id", _HLL_LG_CONFIG_K).alias("products"),
    )
    union_aggs = [hll_union_agg(name).alias(name) for name in ("customers", "products")]
    return partial_sketches.groupBy("sale_year", "region").agg(
        F.sum("transactions").alias("transactions"), *union_aggs
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and products over a cube of ``buyer_sketches``, without rescanning sales.

    ``all_mask`` is the grouping ID bitmask: 2 is set when aggregating over all years, and 1 over all regions.
    """
    cube_df = sketches.cube("sale_year", "region").agg(
        grouping_id().cast("int").alias("all_mask"),
        F.sum("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )
    return cube_df.select(
        "all_mask",
        "sale_year",
        "region",
        "transactions",
        "approx_customers",
        "approx_products",
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the exact average and approximate median and upper percentiles of order value, per channel and overall.

    Partial sketches are merged in two stages. The total is rolled up from the channel sketches, not the raw sales.
    """
    orders = sales.select(
        "sales_channel", order_value().cast(ROW_MONEY_TYPE).alias("order_value")
    )
    partial_sketches = orders.groupBy(
        "sales_channel", spark_partition_id() % _MERGE_GROUPS
    ).agg(
        count("*").alias("transactions"),
        F.sum("order_value").alias("gross_sales"),
        kll_sketch_agg_double(col("order_value").cast("double"), _KLL_K).alias(
            "sketch"
        ),
    )
    rollup_df = partial_sketches.rollup("sales_channel").agg(
        (grouping("sales_channel") == 1).alias("is_total"),
        F.sum("transactions").alias("transactions"),
        F.sum("gross_sales").alias("gross_sales"),
        kll_merge_agg_double("sketch", _KLL_K).alias("sketch"),
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(rank))
        .cast(ROW_MONEY_TYPE)
        .alias(name)
        for name, rank in _QUANTILES.items()
    ]
    estimates = checkpoint(
        rollup_df.select(
            "is_total", "sales_channel", "transactions", avg_order_value(), *quantiles
        )
    )
    imprecise_df = estimates.where(
        " OR ".join(f"abs({name}) >= {_DOUBLE_PRECISION_LIMIT}" for name in _QUANTILES)
    )
    return (
        estimates
        if imprecise_df.isEmpty()
        else _restore_quantile_precision(estimates, orders)
    )


def frequent_keys(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the product and customer IDs found in at least ``min_share`` of transactions, with approximate counts.

    IDs slightly below the threshold may also be included. Partial sketches are merged in two stages
    so that no single task receives one from every input split.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must be from 0.001 to 1; the sketch is too coarse for rarer keys"
        )
    threshold = 0.9 * min_share
    keys = sales.unpivot([], ["product_id", "customer_id"], "key_column", "key_value")
    partial_sketches = keys.groupBy(
        "key_column", spark_partition_id() % _MERGE_GROUPS
    ).agg(
        count("*").alias("transactions"),
        expr(f"approx_top_k_accumulate(key_value, {_MAX_TRACKED_KEYS})").alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.sum("transactions").alias("total_transactions"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})").alias("sketch"),
    )
    return (
        merged_sketches.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {int(1 / threshold) + 1}))"
        )
        .where(col("count") >= threshold * col("total_transactions"))
        .selectExpr(
            "key_column",
            "item AS key_value",
            "count AS approx_transactions",
            "total_transactions",
        )
    )


def _restore_quantile_precision(estimates: DataFrame, orders: DataFrame) -> DataFrame:
    """Replace each quantile that exceeds double precision with the matching decimal order value from its group."""
    exact_values = (
        orders.where(F.abs("order_value") >= _DOUBLE_PRECISION_LIMIT)
        .withColumn("is_total", explode(lit([False, True])))
        .groupBy(
            expr(
                "struct(is_total, if(is_total, NULL, sales_channel) AS channel, double(order_value)) AS seen"
            )
        )
        .agg(F.min("order_value").alias("original"))
    )
    for name in _QUANTILES:
        join_condition = expr(
            f"seen = struct(is_total, sales_channel AS channel, double({name}))"
        )
        restored = estimates.join(exact_values, join_condition, "left").withColumn(
            name, coalesce("original", name)
        )
        estimates = restored.drop("seen", "original")
    return estimates
