"""The five dashboard filters and their predicates."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Maps each filter to the sales column it applies to, in dashboard order.
FILTER_COLUMNS = {
    "sale_years": "sale_year",
    "regions": "region",
    "sales_channels": "sales_channel",
    "customer_segments": "customer_segment",
    "product_categories": "product_category",
}


@dataclass(frozen=True)
class Filters:
    """Dashboard filter selections. A sale must match one of the listed values in every active filter.

    An omitted or empty filter matches all rows. ``None`` in a list matches null, which includes
    sales of unknown products or customers. String comparison is exact.
    """

    sale_years: Sequence[int | None] | None = None
    regions: Sequence[str | None] | None = None
    sales_channels: Sequence[str | None] | None = None
    customer_segments: Sequence[str | None] | None = None
    product_categories: Sequence[str | None] | None = None

    def __post_init__(self) -> None:
        for name in FILTER_COLUMNS:
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} takes a list of values, not one string")

    def selections(self) -> list[tuple[str, Sequence]]:
        """Return ``(column, accepted values)`` for each active filter."""
        return [
            (column, getattr(self, name))
            for name, column in FILTER_COLUMNS.items()
            if getattr(self, name)
        ]


def is_one_of(column: str, values: Sequence) -> Column:
    """Build an ``isin`` predicate in which ``None`` matches null."""
    is_listed = col(column).isin([value for value in values if value is not None])
    return is_listed | col(column).isNull() if None in values else is_listed


def falls_in_years(date_column: str, years: Sequence[int | None]) -> Column:
    """Build a year filter from date ranges, which support Parquet predicate pushdown, unlike ``year()``."""
    range_predicates = [
        col(date_column).between(date(year, 1, 1), date(year, 12, 31))
        for year in dict.fromkeys(years)
        if year is not None and MINYEAR <= year <= MAXYEAR
    ]
    return reduce(operator.or_, range_predicates, lit(False))
