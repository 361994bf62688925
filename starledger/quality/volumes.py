"""Data volume checks: row counts, date coverage and quarterly distribution."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    format_string,
    lit,
    when,
    year,
)

from starledger.operators.star import SalesSource, Star
from starledger.schema import CUSTOMERS, PRODUCTS, SALES


@dataclass(frozen=True)
class VolumeExpectations:
    """Expected row counts and dates for a complete load. ``quarter_band`` is the inclusive range of sales per quarter."""

    sales: int = 5000
    products: int = 20
    customers: int = 120
    first_day: date = date(2020, 1, 1)
    last_day: date = date(2025, 12, 31)
    quarter_band: tuple[int, int] = (190, 230)


def row_counts(
    star: Star,
    expected: VolumeExpectations = VolumeExpectations(),
    summary: SalesSource | None = None,
) -> DataFrame:
    """Return actual and expected row counts per table, with a status line for the load log.

    If ``summary`` is provided, the sales count comes from it instead of the fact table.
    """
    expected_counts = {
        SALES: expected.sales,
        PRODUCTS: expected.products,
        CUSTOMERS: expected.customers,
    }
    actual_counts = {
        table: star.table(table).groupBy().count() for table in expected_counts
    }
    if summary is not None:
        actual_counts[SALES] = summary.totals([], ["transactions"]).toDF("count")
    count_dfs = [
        actual_counts[table].selectExpr(
            f"'{table.name}' AS table_name",
            "count AS row_count",
            f"'Expected: {n:d}' AS expected",
        )
        for table, n in expected_counts.items()
    ]
    status_line = format_string(">>> %s loaded: %d rows", "table_name", "row_count")
    return reduce(DataFrame.unionByName, count_dfs).withColumn(
        "status_line", status_line
    )


def date_coverage(
    source: SalesSource, expected: VolumeExpectations = VolumeExpectations()
) -> DataFrame:
    """Return one row with the earliest and latest sale dates, the span in days and the number of years with sales."""
    min_date = F.min("sale_date")
    max_date = F.max("sale_date")
    return source.facts(["sale_date"], []).agg(
        min_date.alias("earliest_date"),
        max_date.alias("latest_date"),
        datediff(max_date, min_date).alias("span_days"),
        count_distinct(year("sale_date")).alias("years_covered"),
        lit(f"Expected: {expected.first_day} to {expected.last_day}").alias("expected"),
    )


def quarter_distribution(
    source: SalesSource, expected: VolumeExpectations = VolumeExpectations()
) -> DataFrame:
    """Count the sales in each non-empty quarter, in chronological order, and apply two range checks.

    ``band_status`` checks against the configured range. ``scaled_status`` scales that range by the ratio
    of actual to expected row count, so it flags a skewed distribution regardless of table size.
    """
    low, high = expected.quarter_band
    count = col("transactions")
    total_count = F.sum(count).over(Window.partitionBy()).cast("decimal(19,0)")
    scaled_count = count.cast("decimal(19,0)") * expected.sales
    return (
        source.totals(["sale_year", "sale_quarter"], ["transactions"])
        .select(
            "sale_year",
            "sale_quarter",
            count.alias("row_count"),
            _range_status(count.between(low, high)).alias("band_status"),
            _range_status(
                scaled_count.between(total_count * low, total_count * high)
            ).alias("scaled_status"),
        )
        .orderBy("sale_year", "sale_quarter")
    )


def _range_status(is_in_range: Column) -> Column:
    return when(is_in_range, "OK").otherwise("CHECK - outside expected range")
