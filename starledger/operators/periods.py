"""Roll up monthly data to the selected granularity and compute period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, grouping, lag, lead, lit

from starledger.functions.dates import period_start
from starledger.functions.measures import sum_measures, growth_arrow, growth_pct


def explode_periods(monthly: DataFrame, granularities: Sequence[str]) -> DataFrame:
    """Explode each monthly row into one row per ``granularity``, with the corresponding ``period_start``."""
    exploded = monthly.withColumn(
        "granularity", explode(lit(list(dict.fromkeys(granularities))))
    )
    return exploded.withColumn(
        "period_start", period_start("month_start", col("granularity"))
    )


def aggregate_with_total(
    facts: DataFrame, column: str, measures: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum measures by ``column`` and add total rows. ``is_total`` distinguishes a total from a null group."""
    grouped = facts.groupingSets([[*within, column], list(within)], *within, column)
    return grouped.agg(
        (grouping(column) == 1).alias("is_total"), *sum_measures(measures)
    )


def with_growth(periods: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``previous_sales`` and ``growth_pct`` relative to the previous row in each series, skipping missing periods."""
    previous_sales = lag("gross_sales").over(
        Window.partitionBy(*series_keys).orderBy("period_start")
    )
    return periods.withColumn("previous_sales", previous_sales).select(
        "*", growth_pct()
    )


def latest_growth(periods: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the latest period of each series, even if incomplete, with its growth columns and ``arrow``."""
    is_latest = (
        lead("period_start")
        .over(Window.partitionBy(*series_keys).orderBy("period_start"))
        .isNull()
    )
    latest = (
        with_growth(periods, series_keys)
        .withColumn("is_latest", is_latest)
        .where("is_latest")
    )
    return latest.drop("is_latest").select("*", growth_arrow())
