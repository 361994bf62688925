"""Detect mistyped prices, such as misplaced decimal points, using iterative sigma clipping.

One large error can inflate a product's standard deviation enough to mask smaller ones, so outliers
are removed and the statistics recomputed until no new outliers are found.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from starledger.operators.joins import lookup
from starledger.sources.scratch import store


def find_price_outliers(sales: DataFrame, num_stddevs: int = 5) -> DataFrame:
    """Return sales priced strictly more than ``num_stddevs`` standard deviations from their product's mean.

    Only positive prices are considered. ``round_no`` is the iteration that flagged the sale, and
    ``typical_price`` is the product's mean price after all outliers are removed.

    Equal prices of a product are classified identically, so the loop works on counts per product and
    price, and each iteration keeps only the products that still have outliers. A product's prices
    are only aggregated, never collected into a single task.
    """
    priced_sales = sales.where("unit_price > 0").selectExpr(
        "transaction_id",
        "product_id",
        "unit_price",
        "bigint(unit_price * 100) AS cents",
    )
    price_counts = store(
        priced_sales.groupBy("product_id", "cents").agg(F.count("*").alias("sales"))
    )

    outlier_dfs = [price_counts.limit(0).withColumn("round_no", lit(0))]
    converged_dfs = []
    for iteration in count(1):
        stats = store(
            _compute_price_moments(price_counts).withColumn(
                "is_unsettled", _is_outlier("farthest", num_stddevs)
            )
        )
        converged_dfs.append(stats.where("NOT is_unsettled"))
        unconverged = stats.where("is_unsettled")
        if unconverged.isEmpty():
            break
        evaluated = lookup(
            price_counts, unconverged, "product_id", "inner", spread_by=["cents"]
        )
        round_no = when(_is_outlier("cents", num_stddevs), iteration).alias("round_no")
        evaluated = store(evaluated.select(*price_counts.columns, round_no))
        outlier_dfs.append(evaluated.where("round_no IS NOT NULL"))
        price_counts = evaluated.where("round_no IS NULL").drop("round_no")

    outlier_prices = (
        reduce(DataFrame.unionByName, outlier_dfs)
        .join(reduce(DataFrame.unionByName, converged_dfs), "product_id")
        .selectExpr(
            "product_id",
            "cents",
            "round_no",
            "(centre + rest / n) / 100 AS typical_price",
        )
    )
    outliers = lookup(
        priced_sales, store(outlier_prices), ["product_id", "cents"], "inner"
    )
    return outliers.select(
        "transaction_id", "product_id", "unit_price", "round_no", "typical_price"
    )


def _compute_price_moments(price_counts: DataFrame) -> DataFrame:
    """Compute per-product price statistics in integer cents.

    ``n`` is the number of sales, ``centre + rest / n`` the mean price, and ``farthest`` the price
    farthest from the mean. ``spread`` is the sum of squared deviations from ``centre``.
    """
    return (
        price_counts.groupBy("product_id")
        .agg(
            F.sum("sales").alias("n"),
            expr("sum(CAST(cents AS decimal(10,0)) * sales) AS total"),
            expr("sum(CAST(cents AS decimal(10,0)) * sales * cents) AS squares"),
            F.min("cents").alias("lowest"),
            F.max("cents").alias("highest"),
        )
        .selectExpr("*", "total div n AS centre", "bigint(total % n) AS rest")
        .selectExpr(
            *("product_id", "n", "centre", "rest"),
            "squares - centre * (total + rest) AS spread",
            "if(lowest + highest > 2 * centre + 2 * rest div n, highest, lowest) AS farthest",
        )
    )


def _is_outlier(cents_col: str, num_stddevs: int) -> Column:
    """Check whether a price is more than k = ``num_stddevs`` standard deviations from the mean.

    Uses exact integer arithmetic. With d = cents - centre, the test is
    (n*d - rest)^2 > k^2 * (n*spread - rest^2). It is divided by n here so that every term fits
    Spark's 38-digit decimal precision for any price and any realistic number of sales.
    """
    k2 = num_stddevs * num_stddevs
    d = f"CAST({cents_col} - centre AS decimal(10,0))"
    remainder = "CAST(rest AS decimal(18,0))"
    return expr(
        f"{k2} * spread + {d} * (2 * rest - n * {d}) < ({k2 + 1} * {remainder} * rest + n - 1) div n"
    )
