"""Point-in-time profit reports, as of each sale date and each month-end close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lead,
    lit,
    max_by,
    posexplode,
    struct,
    trunc,
)

from starledger.functions.dates import date_part, utc_date
from starledger.functions.measures import sum_measures, to_money_or_zero, order_value
from starledger.operators.joins import lookup, semi_join_on_key
from starledger.operators.star import Star
from starledger.schema import ROW_MONEY_TYPE
from starledger.sources.scratch import store

_SUM_COLUMNS = ("transactions", "units", "gross_sales")


def profit_at_historic_cost(star: Star, cost_history: DataFrame) -> DataFrame:
    """Compare each sale's profit at the cost effective on its sale date with its profit at the current cost.

    Same-day cost entries are deduplicated by highest ``cost_id``. A sale before its product's first entry has a null
    historic cost. The as-of join is a single salted equi-join on product and year, which avoids sorting the sales.
    """
    sales = star.sales.select(
        "transaction_id", "product_id", "sale_date", "quantity", "unit_price"
    )
    sales = sales.select("*", date_part("sale_year"))
    years = [year for (year,) in sales.select("sale_year").distinct().collect()]
    cost_intervals = store(_build_cost_intervals(star.products, cost_history, years))
    as_of_condition = "coalesce(valid_from <= sale_date, true) AND coalesce(sale_date < valid_to, true)"
    matched = lookup(sales, cost_intervals, ["product_id", "sale_year"]).where(
        as_of_condition
    )

    historic, restated = (
        expr(f"quantity * (unit_price - coalesce({cost_column}, 0BD))")
        for cost_column in ("historic_cost", "current_cost")
    )
    profits = {
        "historic_profit": historic,
        "restated_profit": restated,
        "profit_change": restated - historic,
    }
    return matched.select(
        *("transaction_id", "product_id", "sale_date"),
        col("valid_from").alias("cost_valid_from"),
        *("historic_cost", "current_cost"),
        *[profit.cast(ROW_MONEY_TYPE).alias(name) for name, profit in profits.items()],
    )


def month_end_close(
    star: Star, change_feed: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Attribute each year's profit change to new sales, corrections and cost revisions, per UTC month with changes.

    No snapshot of the star schema is materialized. Baseline sales are aggregated once by product and year, each change
    becomes a delta in its close month, and each close values the cumulative deltas at its opening and closing costs.
    """
    months = (
        change_feed.select(_month("changed_at"))
        .union(revisions.select(_month("revised_at")))
        .distinct()
    )
    close_months = lit(sorted(month.isoformat() for (month,) in months.collect())).cast(
        "array<date>"
    )

    # Step 0 is the baseline (the stored tables); step n is the n-th month-end close.
    def with_step(changes: DataFrame, timestamp_column: str) -> DataFrame:
        return changes.withColumn(
            "step", array_position(close_months, _month(timestamp_column))
        )

    baseline = star.totals(
        ["sold_product_id", "sale_year"], _SUM_COLUMNS
    ).withColumnRenamed("sold_product_id", "product_id")
    deltas = baseline.selectExpr("*", "0L AS step", "false AS is_new")
    deltas = deltas.unionByName(
        _compute_sales_deltas(star.sales, with_step(change_feed, "changed_at"))
    )
    deltas_with_costs = deltas.join(
        _costs_by_step(star.products, with_step(revisions, "revised_at")),
        "product_id",
        "left",
    )
    deltas_by_close = deltas_with_costs.select(
        "*", posexplode(close_months).alias("opening_step", "close_month")
    )

    def profit_at(step: str, condition: str = "true") -> Column:
        cost = f"array_max(filter(costs, cost -> cost.step <= {step})).cost_price"
        return to_money_or_zero(
            expr(
                f"sum(gross_sales - units * coalesce({cost}, 0BD)) FILTER (WHERE {condition})"
            )
        )

    yearly_profit = (
        deltas_by_close.where("step <= opening_step + 1")
        .groupBy("close_month", "sale_year")
        .agg(
            profit_at("opening_step", "step <= opening_step").alias("opening_profit"),
            profit_at("opening_step", "step > opening_step AND is_new").alias(
                "new_sales_effect"
            ),
            profit_at("opening_step", "step > opening_step AND NOT is_new").alias(
                "correction_effect"
            ),
            (profit_at("opening_step + 1") - profit_at("opening_step")).alias(
                "cost_effect"
            ),
            profit_at("opening_step + 1").alias("closing_profit"),
            expr(
                "sum(transactions) + sum(if(step <= opening_step, transactions, 0)) > 0 AS has_sales"
            ),
        )
    )
    return yearly_profit.where("has_sales").drop("has_sales")


def _build_cost_intervals(
    products: DataFrame, cost_history: DataFrame, years: list[int]
) -> DataFrame:
    """Build gap-free cost validity intervals per product, with one row for each of the ``years`` an interval overlaps."""
    daily_costs = cost_history.groupBy("product_id", "valid_from").agg(
        max_by("cost_price", "cost_id").alias("historic_cost")
    )
    initial_intervals = (
        products.select("product_id")
        .union(cost_history.select("product_id"))
        .distinct()
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )

    def overlaps_year(year: Column) -> Column:
        return year.between(
            coalesce(F.year("valid_from"), year), coalesce(F.year("valid_to"), year)
        )

    return (
        daily_costs.unionByName(initial_intervals, allowMissingColumns=True)
        .withColumn("valid_to", valid_to)
        .join(
            products.selectExpr("product_id", "cost_price AS current_cost"),
            "product_id",
            "left",
        )
        .withColumn(
            "sale_year", explode(F.filter(lit(years).cast("array<int>"), overlaps_year))
        )
    )


def _month(timestamp_column: str) -> Column:
    return trunc(utc_date(timestamp_column), "month")


def _compute_sales_deltas(sales: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Compute net deltas per step, product and year: the latest sale versions minus the versions they supersede."""
    entry = struct(
        "product_id",
        date_part("sale_year"),
        "quantity",
        order_value().alias("gross_sales"),
    )
    version = struct("change_id", entry.alias("entry"))
    latest_changes = store(
        change_feed.groupBy("transaction_id", "step").agg(F.max(version).alias("new"))
    )
    baseline = semi_join_on_key(sales, latest_changes, "transaction_id").select(
        "transaction_id", entry.alias("stored")
    )
    prior_steps_window = (
        Window.partitionBy("transaction_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    applied_changes = (
        latest_changes.join(baseline, "transaction_id", "left")
        .withColumn("old", F.max("new").over(prior_steps_window))
        .where("old IS NULL OR old.change_id < new.change_id")
        .selectExpr("step", "new.entry AS new", "coalesce(old.entry, stored) AS old")
    )
    signed_entries = applied_changes.selectExpr(
        "step", "old IS NULL AS is_new", "stack(2, 1L, new, -1L, old) AS (sign, entry)"
    )
    deltas = signed_entries.where("entry IS NOT NULL").selectExpr(
        *("step", "is_new", "entry.product_id", "entry.sale_year"),
        *(
            "sign AS transactions",
            "sign * entry.quantity AS units",
            "int(sign) * entry.gross_sales AS gross_sales",
        ),
    )
    return deltas.groupBy("step", "is_new", "product_id", "sale_year").agg(
        *sum_measures(_SUM_COLUMNS)
    )


def _costs_by_step(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Collect each product's latest cost per step into ``costs``. Entries compare by revision, with the baseline lowest."""
    baseline = products.selectExpr("product_id", "cost_price", "0L AS step")
    latest_cost = F.max(struct("revision_id", "step", "cost_price")).alias("cost")
    step_costs = (
        revisions.unionByName(baseline, allowMissingColumns=True)
        .groupBy("product_id", "step")
        .agg(latest_cost)
    )
    return step_costs.groupBy("product_id").agg(collect_list("cost").alias("costs"))
