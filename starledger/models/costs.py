"""Impute missing product costs, which would otherwise be reported as a 100% margin.

Similar products have similar markups. A sold product's cost is therefore estimated as its typical
selling price times its peers' cost-to-price ratio; an unsold product gets its peers' mean cost.
Peer statistics are leave-one-out, so the error on products with known costs is a held-out error.
All sums are exact, which makes the estimates independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

from starledger.functions.measures import safe_divide
from starledger.operators.joins import lookup
from starledger.operators.star import Star
from starledger.sources.scratch import store

# Peer groups from coarsest to finest, as (grouping columns, smoothing weight). The weight is the
# number of peers at which a group's own mean counts as much as its parent group's estimate.
_PEER_GROUPS = {
    "catalogue": ([], 0),
    "category": (["kind.category"], 0.5),
    "subcategory": (["kind"], 10),
}

# Cost-to-price ratios above this are outliers and are excluded from the mean peer ratio.
_MAX_COST_RATIO = 3


def estimate_costs(star: Star) -> DataFrame:
    """Return every product with its units sold and ``estimated_cost``. Existing costs are unchanged.

    ``profit_overstated`` is the amount by which reports inflate profit by treating a missing cost as 0.
    """
    products = store(_get_products_with_price(star))
    with_peer_stats = lookup(
        products,
        store(_aggregate_peer_stats(products)),
        "kind",
        spread_by=["product_id"],
    )
    cost_sql = f"coalesce(price * {_smoothed_peer_mean_sql('cost_ratio')}, {_smoothed_peer_mean_sql('cost_price')})"
    return with_peer_stats.selectExpr(
        "product_id",
        "cost_price",
        "units",
        f"greatest({cost_sql}, 0D) AS estimated_cost",
    ).selectExpr(
        "*", "if(cost_price IS NULL, units * estimated_cost, 0D) AS profit_overstated"
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row comparing the mean absolute error on known costs with a median-cost baseline."""
    known_costs = estimates.dropna(subset="cost_price")
    median_cost = known_costs.agg(percentile_approx("cost_price", 0.5)).scalar()
    errors = known_costs.withColumn("median_cost", median_cost).selectExpr(
        "count(*) AS held_out_products",
        "avg(abs(estimated_cost - cost_price)) AS mean_error",
        "avg(abs(double(median_cost - cost_price))) AS median_guess_error",
    )
    return errors.withColumn(
        "error_ratio", safe_divide("mean_error", "median_guess_error")
    )


def _get_products_with_price(star: Star) -> DataFrame:
    """Return products with their geometric mean ``price``, which limits the effect of misplaced decimal points."""
    log_price = "bigint(1e4 * ln(unit_price))"
    product_sales = star.sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.expr(f"exp(sum({log_price}) / count({log_price}) / 1e4) AS price"),
    )
    return star.products.join(product_sales, "product_id", "left").selectExpr(
        "product_id",
        "cost_price",
        "coalesce(units, 0) AS units",
        "price",
        "struct(lower(trim(product_category)) AS category, lower(trim(product_subcategory)) AS subcategory) AS kind",
        f"CAST(if(cost_price / price BETWEEN 0 AND {_MAX_COST_RATIO}, cost_price / price, NULL) AS decimal(7,6))"
        " AS cost_ratio",
    )


def _aggregate_peer_stats(products: DataFrame) -> DataFrame:
    """For each subcategory, return the count and sum of known costs and ratios at every peer group level."""
    agg_exprs = {
        f"{column}_{aggregate}": F.expr(f"coalesce({aggregate}({column}), 0)")
        for column in ("cost_price", "cost_ratio")
        for aggregate in ("count", "sum")
    }
    subcategory_stats = products.groupBy("kind").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return subcategory_stats.select(
        "kind",
        *[
            F.sum(name)
            .over(Window.partitionBy(*group_columns))
            .alias(f"{level}_{name}")
            for level, (group_columns, _) in _PEER_GROUPS.items()
            for name in agg_exprs
        ],
    )


def _smoothed_peer_mean_sql(column: str) -> str:
    """Build SQL for a leave-one-out peer mean that shrinks small groups towards their parent; null without peers."""
    mean_sql = "0D"
    for level, (_, weight) in _PEER_GROUPS.items():
        peer_count = f"{level}_{column}_count - int({column} IS NOT NULL)"
        peer_sum = f"double({level}_{column}_sum - coalesce({column}, 0))"
        mean_sql = (
            f"try_divide({peer_sum} + {weight}D * {mean_sql}, {peer_count} + {weight}D)"
        )
    return mean_sql
