"""Sales growth and seasonality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
    year,
)

from starledger.functions.dates import GRANULARITIES, date_part
from starledger.functions.measures import (
    REVENUE_MEASURES,
    sum_measures,
    growth_arrow,
    growth_pct,
    to_money_or_zero,
    safe_divide,
    divide_and_round,
)
from starledger.operators.periods import (
    explode_periods,
    with_growth,
    aggregate_with_total,
)
from starledger.operators.star import SalesSource
from starledger.sources.scratch import checkpoint, store


def period_growth(
    source: SalesSource,
    by: str = "region",
    granularities: Sequence[str] = GRANULARITIES,
) -> DataFrame:
    """Compute growth against the previous period with sales, overall and for each value of ``by``.

    Monthly growth is month-over-month; see ``same_month_last_year`` for year-over-year growth.
    """
    monthly_totals = explode_periods(
        source.totals([by, "month_start"], REVENUE_MEASURES), granularities
    )
    period_totals = aggregate_with_total(
        monthly_totals, by, REVENUE_MEASURES, within=["granularity", "period_start"]
    )
    series_keys = ["granularity", "is_total", by]
    return with_growth(
        period_totals.select(*series_keys, "period_start", "gross_sales"), series_keys
    )


def kpi_delta(
    source: SalesSource,
    by: str = "sales_channel",
    granularities: Sequence[str] = GRANULARITIES,
) -> DataFrame:
    """Return the growth and KPI card arrow for each series' latest period, which may be incomplete."""
    next_period = lead("period_start").over(
        Window.partitionBy("granularity", "is_total", by).orderBy("period_start")
    )
    return (
        period_growth(source, by, granularities)
        .withColumn("is_latest", next_period.isNull())
        .where("is_latest")
        .drop("is_latest")
        .withColumns({"arrow": growth_arrow(), "is_negative": col("growth_pct") < 0})
    )


def same_month_last_year(
    source: SalesSource, by: str = "product_category"
) -> DataFrame:
    """Compare monthly and year-to-date sales with the same period of the prior year."""
    monthly_totals = source.totals([by, "month_start"], REVENUE_MEASURES)
    yoy_totals = _align_with_prior_year(
        monthly_totals, [by], "add_months(month_start, 12 * years_on) AS month_start"
    )
    ytd_window = Window.partitionBy(by, year("month_start")).orderBy("month_start")
    return yoy_totals.select(
        "*",
        growth_pct(),
        F.sum("gross_sales").over(ytd_window).alias("year_to_date"),
        F.sum("previous_sales").over(ytd_window).alias("previous_year_to_date"),
    ).where(col("gross_sales").isNotNull())


def growth_bridge(source: SalesSource, by: str = "product_category") -> DataFrame:
    """Decompose the year-over-year change in sales into four effects that sum exactly to the change.

    A product sold in only one of the two years is ``gained`` or ``lost``. For the others,
    ``volume_effect`` is the change in units at the prior year's average price and ``price_effect``
    is the residual. Returns one row per value of ``by`` and year, excluding the first year of data.
    """
    yearly_totals = store(
        source.totals([by, "sold_product_id", "sale_year"], ("units", "gross_sales"))
    )
    first_year, last_year = (
        yearly_totals.agg(agg_func("sale_year")).scalar() for agg_func in (F.min, F.max)
    )
    yoy_totals = _align_with_prior_year(
        yearly_totals, [by, "sold_product_id"], "sale_year + years_on AS sale_year"
    )

    current_sales = col("gross_sales")
    previous_sales = col("previous_sales")
    units_delta = (col("units") - col("previous_units")).cast("decimal(19,0)")
    delta_at_previous_price = divide_and_round(
        units_delta * previous_sales, "previous_units", places=2
    )
    # If returns net prior-year units to zero, the average price is undefined, so attribute the whole change to volume.
    volume_effect = coalesce(delta_at_previous_price, current_sales - previous_sales)
    effects = {
        "previous_sales": previous_sales,
        "volume_effect": volume_effect,
        "price_effect": current_sales - previous_sales - volume_effect,
        "gained_products": when(previous_sales.isNull(), current_sales),
        "lost_products": when(current_sales.isNull(), -previous_sales),
        "gross_sales": current_sales,
    }
    return (
        yoy_totals.where(
            (col("sale_year") > first_year) & (col("sale_year") <= last_year)
        )
        .groupBy(by, "sale_year")
        .agg(
            *[
                to_money_or_zero(F.sum(effect)).alias(name)
                for name, effect in effects.items()
            ]
        )
    )


def weekday_month_pattern(source: SalesSource) -> DataFrame:
    """Compute average daily sales by month of year and weekday. Days without sales count in the denominator."""
    measures = ("transactions", "gross_sales")
    daily_totals = checkpoint(source.totals(["sale_date"], measures))
    date_spine = daily_totals.agg(
        sequence(F.min("sale_date"), F.max("sale_date")).alias("days")
    ).select(explode("days").alias("sale_date"))
    return (
        date_spine.join(daily_totals, "sale_date", "left")
        .groupBy(
            date_part("month_num"), date_part("month_name"), date_part("day_of_week")
        )
        .agg(count("*").alias("calendar_days"), *sum_measures(measures))
        .withColumn("gross_sales", to_money_or_zero("gross_sales"))
        .withColumn("avg_daily_sales", safe_divide("gross_sales", "calendar_days"))
    )


def _align_with_prior_year(
    period_totals: DataFrame, keys: Sequence[str], shifted_period_expr: str
) -> DataFrame:
    """Align each period's totals with those of the prior year. Either side is null if it has no sales.

    Each row is exploded with ``years_on`` offsets 0 and 1, which ``shifted_period_expr`` applies to its period.
    """
    prior_year_columns = {"gross_sales": "previous_sales", "units": "previous_units"}
    agg_exprs = [
        expr(f"sum({measure}) FILTER (WHERE years_on = {year_offset}) AS {name}")
        for measure in prior_year_columns
        if measure in period_totals.columns
        for year_offset, name in enumerate([measure, prior_year_columns[measure]])
    ]
    return (
        period_totals.withColumn("years_on", explode(lit([0, 1])))
        .groupBy(*keys, expr(shifted_period_expr))
        .agg(*agg_exprs)
    )
