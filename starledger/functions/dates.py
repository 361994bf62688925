"""Date expressions for sales, all independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
)

GRANULARITIES = ("Year", "Quarter", "Month")

# English month and weekday names, in calendar order.
MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

# Attributes derived from ``sale_date``, as Spark SQL expressions.
DATE_PARTS = {
    "sale_year": "year(sale_date)",
    "sale_quarter": "quarter(sale_date)",
    "quarter_label": "concat('Q', string(quarter(sale_date)), ' ', string(year(sale_date)))",
    "month_name": f"split('{MONTH_NAMES}', ' ')[month(sale_date) - 1]",
    "month_num": "month(sale_date)",
    "day_of_week": f"split('{DAY_NAMES}', ' ')[weekday(sale_date)]",
    "month_start": "trunc(sale_date, 'month')",
}


def date_part(name: str) -> Column:
    """Return the ``DATE_PARTS`` expression for ``name``, aliased to that name."""
    return expr(f"{DATE_PARTS[name]} AS {name}")


def period_start(date_col: Column | str, granularity: Column) -> Column:
    """Truncate a date to the start of its period at the given granularity.

    ``Year`` and ``Quarter`` must match exactly; any other value, including null, falls back to month.
    """
    return (
        when(granularity == "Year", trunc(date_col, "year"))
        .when(granularity == "Quarter", trunc(date_col, "quarter"))
        .otherwise(trunc(date_col, "month"))
    )


def is_in_dates(date_expr: str, dates: Iterable[date]) -> Column:
    """Check whether the SQL expression ``date_expr`` is in ``dates``, using literals to allow partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{date_expr} IN ({literals})") if literals else lit(False)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(86_400_000_000)
    epoch_days = call_function(
        "div", micros - pmod(micros, micros_per_day), micros_per_day
    )
    return date_from_unix_date(epoch_days.cast("int"))
