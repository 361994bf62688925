"""The business measures, each defined once.

Money is multiplied per sale, summed as exact decimals and divided last. Sums can therefore be
rolled up to any grain, while every ratio is worked out afresh from the sums of its own grain.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, try_mod, when

from starledger.schema import TOTAL_MONEY_TYPE

# Additive measures that a sale alone determines.
SALE_MEASURES = {
    "transactions": "1L",
    "units": "quantity",
    "price_sum": "unit_price",
    "gross_sales": "quantity * unit_price",
}

# Additive measures that also need the product's cost. They hold for one sale and for any sum of
# sales of one product. A missing cost counts as 0, so such sales show a margin of 100%.
COST_MEASURES = {
    "cost_sum": "transactions * coalesce(cost_price, 0BD)",
    "total_cost": "units * coalesce(cost_price, 0BD)",
    "profit": "gross_sales - units * coalesce(cost_price, 0BD)",
}

# The sets of measures that reports usually ask for.
REVENUE_MEASURES = ("gross_sales",)
MONEY_MEASURES = ("gross_sales", "profit")
KPI_MEASURES = ("gross_sales", "profit", "transactions")

_COUNT_MEASURES = ("transactions", "units")


def order_value() -> Column:
    """What one sale brought in; negative for a return."""
    return expr(SALE_MEASURES["gross_sales"])


def to_money(amount: Column | str) -> Column:
    """An amount as the decimal type in which all totals are reported."""
    return _to_column(amount).cast(TOTAL_MONEY_TYPE)


def to_money_or_zero(amount: Column | str) -> Column:
    return coalesce(to_money(amount), to_money(lit(0)))


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Aggregates that sum additive measures under their own names.

    Over no rows, counts are 0 and money is null.
    """
    return [
        (
            expr(f"coalesce(sum({name}), 0) AS {name}")
            if name in _COUNT_MEASURES
            else expr(f"CAST(sum({name}) AS {TOTAL_MONEY_TYPE}) AS {name}")
        )
        for name in measures
    ]


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """An unrounded quotient; null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """An unrounded percentage; null if the whole is 0."""
    return safe_divide(_to_column(part) * 100, whole)


def divide_and_round(
    dividend: Column | str, divisor: Column | str, places: int
) -> Column:
    """A quotient of two amounts, rounded half away from zero; null if the divisor is 0.

    A wide decimal quotient is rounded to six places, which can push 12.34999996 over the tie.
    Taking the remainder off first truncates instead, so the only rounding is the last one.
    """
    shift = 10 ** (places + 1)
    shifted = to_money(dividend) * shift
    divisor = to_money(divisor)
    truncated = try_divide(shifted - try_mod(shifted, divisor), divisor)
    return F.round(truncated / shift, places).cast(f"decimal(38,{places})")


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """A percentage to one place; null if the whole is 0."""
    return divide_and_round(to_money(part) * 100, whole, places=1)


def profit_margin_pct(rounded: bool = False) -> Column:
    """Summed profit as a percentage of summed sales. Never a mean of row margins."""
    as_percent = rounded_percent if rounded else percent
    return as_percent("profit", "gross_sales").alias("margin_pct")


def avg_order_value() -> Column:
    """Summed sales per transaction. Ids are a primary key, so counting rows counts distinct ids."""
    return safe_divide("gross_sales", "transactions").alias("avg_order_value")


def kpi_columns() -> list[Column | str]:
    """The columns of a KPI card, for a frame that holds the ``HEADLINE`` sums."""
    return [
        "gross_sales",
        "profit",
        profit_margin_pct(),
        "transactions",
        avg_order_value(),
    ]


def growth_pct() -> Column:
    """Change from ``previous_sales`` to ``gross_sales``. A negative base does not flip the sign."""
    previous = col("previous_sales")
    return percent(col("gross_sales") - previous, F.abs(previous)).alias("growth_pct")


def growth_arrow() -> Column:
    """The arrow of a KPI card: down only if ``growth_pct`` is negative, and null without one."""
    return (
        when(col("growth_pct") < 0, "▼")
        .when(col("growth_pct") >= 0, "▲")
        .alias("arrow")
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
