"""Forecast twelve months of sales per region using a damped linear trend times a seasonal index.

Each region has its own trend. The seasonal index is pooled across regions, because a small region's
monthly sales are too noisy to estimate the shared pattern. Only the monthly aggregation scales with
the number of sales; model fitting uses one row per region and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    month,
    regr_slope,
    struct,
    try_divide,
    when,
)

from starledger.functions.measures import (
    REVENUE_MEASURES,
    to_money_or_zero,
    safe_divide,
)
from starledger.operators.star import SalesSource
from starledger.sources.scratch import checkpoint

HORIZON = 12

# Each forecast month retains this fraction of the previous month's growth, so the trend levels off.
_DAMPING = 0.8

# With less history than this, the slope would mostly reflect seasonality, so a flat trend is used.
_MIN_TREND_MONTHS = 24


def forecast_sales(source: SalesSource) -> DataFrame:
    """Return, per region, a ``backtest`` of the last twelve months and a ``future`` forecast of the next twelve.

    Each phase is fitted only on the months before it. Months without sales count as 0.
    ``baseline_sales`` is the naive benchmark: the region's historical monthly mean.
    """
    # Ordered window frames fix the summation order, which makes the forecast deterministic.
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_region = (
        Window.partitionBy("phase", "region").orderBy("step").rowsBetween(*full_frame)
    )
    by_month = (
        Window.partitionBy("phase", month("month_start"))
        .orderBy("region", "step")
        .rowsBetween(*full_frame)
    )

    step, history = col("step"), col("history")
    slope = when(
        count(history).over(by_region) >= _MIN_TREND_MONTHS,
        regr_slope(history, step).over(by_region),
    )
    damped_step = when(
        step > 0, _DAMPING * (1 - F.pow(_DAMPING, step)) / (1 - _DAMPING)
    ).otherwise(step)
    fitted = (
        _build_monthly_grid(source)
        .withColumn("history", when(step <= 0, col("sales").cast("double")))
        .withColumns(
            {
                "months": count(history).over(by_region),
                "baseline_sales": coalesce(avg(history).over(by_region), lit(0.0)),
                "slope": coalesce(slope, lit(0.0)),
            }
        )
        .withColumn(
            "trend",
            col("baseline_sales")
            + col("slope") * (damped_step + (col("months") - 1) / 2),
        )
    )

    # Seasonal lift is the calendar month's relative deviation from trend, weighted more heavily as history grows.
    past_trend = when(step <= 0, col("trend"))
    lift = try_divide(
        F.sum(history - past_trend).over(by_month),
        F.sum(F.abs(past_trend)).over(by_month),
    )
    seasonal_index = 1 + coalesce(lift, lit(0.0)) * col("months") / (col("months") + 12)
    return (
        fitted.withColumn("forecast_sales", F.round(col("trend") * seasonal_index, 2))
        .where(step > 0)
        .select(
            *("region", "month_start", "phase"),
            when(col("phase") == "backtest", col("sales")).alias("actual_sales"),
            *("forecast_sales", "baseline_sales"),
        )
    )


def backtest_error(forecast: DataFrame) -> DataFrame:
    """Return one row comparing the total absolute backtest error of the forecast and the baseline."""
    errors = forecast.where("phase = 'backtest'").selectExpr(
        "sum(abs(forecast_sales - actual_sales)) AS forecast_error",
        "sum(abs(baseline_sales - actual_sales)) AS baseline_error",
    )
    return errors.withColumn(
        "error_ratio", safe_divide("forecast_error", "baseline_error")
    )


def _build_monthly_grid(source: SalesSource) -> DataFrame:
    """Build a zero-filled region-month grid per phase. ``step`` is <= 0 for history and 1 to 12 for the horizon."""
    monthly = checkpoint(source.totals(["region", "month_start"], REVENUE_MEASURES))
    date_range = monthly.agg(
        struct(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    ).scalar()
    grid = (
        monthly.select("region")
        .distinct()
        .withColumn("span", date_range)
        .selectExpr(
            "region",
            "span.first",
            f"stack(2, 'backtest', add_months(span.last, -{HORIZON}), 'future', span.last) AS (phase, origin)",
        )
        .selectExpr(
            "*",
            f"explode(sequence(least(int(months_between(first, origin)), 1), {HORIZON})) AS step",
        )
        .selectExpr(
            "region", "phase", "step", "add_months(origin, step) AS month_start"
        )
    )
    actuals = monthly.toDF("sold_in", "sold_during", "gross_sales")
    joined = grid.join(
        actuals, expr("region <=> sold_in AND month_start = sold_during"), "left"
    )
    return joined.select(*grid.columns, to_money_or_zero("gross_sales").alias("sales"))
