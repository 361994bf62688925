"""Sales data sources for reports: the live star schema, or a dataset materialized from it.

A report requests the attributes and measures it needs, and the source performs only the required joins.
The available attributes are the columns of the wide table, plus:

``month_start``
    the first day of the sale's month;
``sold_product_id``, ``sold_customer_id``
    the foreign keys as recorded on the sale. ``product_id`` and ``customer_id`` come from the dimensions
    and are null for unmatched sales.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starledger.functions.dates import DATE_PARTS, date_part
from starledger.functions.measures import (
    COST_MEASURES,
    KPI_MEASURES,
    SALE_MEASURES,
    sum_measures,
)
from starledger.operators.collation import find_collation_matches
from starledger.operators.filters import Filters, falls_in_years, is_one_of
from starledger.operators.joins import fits_broadcast, lookup
from starledger.operators.ranges import range_partitioned_join
from starledger.schema import (
    CUSTOMERS,
    PRODUCTS,
    ROW_MONEY_TYPE,
    SALES,
    STAR_TABLES,
    WIDE_COLUMNS,
    WIDE_TYPES,
    TableSpec,
)
from starledger.sources.scratch import store
from starledger.sources.tables import repartition_if_small, read_table
from starledger.sources.warehouse import MONTH_COLUMN, Warehouse

_DIMENSION_COLUMNS = frozenset(PRODUCTS.column_names + CUSTOMERS.column_names)

# Low-cardinality attributes: grouping by product and one of these yields far fewer rows than the sales table.
_COARSE_ATTRIBUTES = frozenset(
    {"region", "sales_channel", "customer_segment", "sale_year", "month_start"}
)


class SalesSource(ABC):
    """A source of sales data that can be filtered and aggregated at any grain."""

    @abstractmethod
    def where(self, filters: Filters) -> SalesSource:
        """Return a source further restricted by ``filters``, which apply before any aggregation or ranking."""

    @abstractmethod
    def facts(self, attributes: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Return fact rows whose measures sum to the sales totals. Rows may be pre-aggregated."""

    def totals(
        self, by: Sequence[str] = (), measures: Sequence[str] = KPI_MEASURES
    ) -> DataFrame:
        """Sum the measures for each ``by`` group that has sales. Always returns one row if ``by`` is empty."""
        return self.facts(by, measures).groupBy(*by).agg(*sum_measures(measures))


class DenormalizedSource(SalesSource):
    """A source whose rows already include their attributes and measures, such as an extract or stored aggregates."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def where(self, filters: Filters) -> DenormalizedSource:
        df = self._rows
        for column, values in filters.selections():
            df = df.where(is_one_of(column, values))
        return DenormalizedSource(df)

    def facts(self, attributes: Sequence[str], measures: Sequence[str]) -> DataFrame:
        if missing := {*attributes, *measures}.difference(self._rows.columns):
            raise ValueError(f"This source lacks {sorted(missing)}; use the live star")
        return self._rows.select(*attributes, *measures)


@dataclass(frozen=True)
class Star(SalesSource):
    """The sales fact table and its two dimensions. Sales with unmatched foreign keys are retained.

    ``table`` returns the unfiltered table; filters apply to ``rows``, ``facts`` and ``totals``.
    """

    table: Callable[[TableSpec], DataFrame]
    selections: Sequence[tuple[str, Sequence]] = ()
    collate_ids: bool = False

    @classmethod
    def of(cls, sales: DataFrame, products: DataFrame, customers: DataFrame) -> Star:
        return cls({SALES: sales, PRODUCTS: products, CUSTOMERS: customers}.__getitem__)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a star schema from a data directory. Each table is opened lazily on first access."""
        return cls(cache(lambda table: read_table(spark, data_dir, table.name)))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Star:
        """Create a star schema from a consistent snapshot of the three currently published tables."""
        return cls.of(*warehouse.snapshot(STAR_TABLES))

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    def with_sales(self, sales: DataFrame) -> Star:
        """Return a copy with the same dimensions and different sales, such as a batch from the change feed."""
        return replace(
            self, table=lambda table: sales if table == SALES else self.table(table)
        )

    def where(self, filters: Filters) -> Star:
        return replace(self, selections=(*self.selections, *filters.selections()))

    def spread(self) -> Star:
        """Return a copy that repartitions a small sales table across all cores. Worthwhile when building wide rows."""
        return self.with_sales(repartition_if_small(self.sales, SALES.key))

    def collated(self) -> Star:
        """Return a copy in which IDs with no exact match fall back to ignoring case, accents and padding."""
        return replace(self, collate_ids=True)

    def rows(self, columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
        """Return one row per sale, by default with the 25 columns of the wide table."""
        return _select_and_cast(self._joined(columns, may_sum=False), columns)

    def sorted_rows(
        self, order_by: Sequence[str], columns: Sequence[str] = WIDE_COLUMNS
    ) -> DataFrame:
        """Like ``rows``, but globally sorted by attributes that do not require a dimension join.

        Only the narrow sales rows are shuffled, once. They are denormalized in the task that sorts them.
        """
        required = {*WIDE_COLUMNS, *SALE_MEASURES, *columns, *order_by}
        dimensions = {
            f"sold_{table.key}": self._dimension(table, required)
            for table in (CUSTOMERS, PRODUCTS)
        }
        range_key = [
            date_part(name) if name in DATE_PARTS else name for name in order_by
        ]
        df = _with_derived_columns(
            range_partitioned_join(self._own_columns(()), range_key, dimensions),
            required,
        )
        for column, values in self.selections:
            if column in _DIMENSION_COLUMNS:
                df = df.where(is_one_of(column, values))
        cost_measures = {name: expr(formula) for name, formula in COST_MEASURES.items()}
        return _select_and_cast(
            df.withColumns(cost_measures).sortWithinPartitions(*order_by), columns
        )

    def has_small_dimensions(self) -> bool:
        """Return whether both dimensions can be broadcast, in which case ``rows`` preserves the sales partitioning."""
        return all(
            fits_broadcast(self._dimension(table, WIDE_COLUMNS))
            for table in (PRODUCTS, CUSTOMERS)
        )

    def facts(self, attributes: Sequence[str], measures: Sequence[str]) -> DataFrame:
        return self._joined([*attributes, *measures], may_sum=bool(measures)).select(
            *attributes, *measures
        )

    def _joined(self, columns: Sequence[str], may_sum: bool) -> DataFrame:
        """Return the filtered sales joined to the dimensions needed for ``columns``. ``may_sum`` allows pre-aggregation."""
        dimension_filters = [
            (column, values)
            for column, values in self.selections
            if column in _DIMENSION_COLUMNS
        ]
        cost_measures = [
            f"{formula} AS {name}"
            for name, formula in COST_MEASURES.items()
            if name in columns
        ]
        required = {*columns, *dict(dimension_filters)}
        if cost_measures:
            required |= {"cost_price", *SALE_MEASURES}

        df = sales = self._own_columns(required)
        salt_columns = [
            name for name in (SALES.key, SALES.version_column) if name in sales.columns
        ]
        if not required.isdisjoint(CUSTOMERS.column_names):
            df = lookup(
                df,
                self._dimension(CUSTOMERS, required),
                "sold_customer_id",
                spread_by=salt_columns,
            )
        if not required.isdisjoint(PRODUCTS.column_names):
            products = self._dimension(PRODUCTS, required)
            grain = required.intersection(df.columns) - {
                "sold_product_id",
                *SALE_MEASURES,
            }
            if may_sum and _should_preaggregate(grain, products):
                sum_exprs = [
                    expr(f"sum({name}) AS {name}")
                    for name in SALE_MEASURES
                    if name in required
                ]
                df = (
                    df.groupBy("sold_product_id", *grain)
                    .agg(*sum_exprs)
                    .join(products, "sold_product_id", "left")
                )
            else:
                df = lookup(
                    df,
                    products,
                    "sold_product_id",
                    spread_by=salt_columns,
                    keys_from=sales,
                )
        for column, values in dimension_filters:
            df = df.where(is_one_of(column, values))
        return df.selectExpr("*", *cost_measures)

    def _own_columns(self, required: Collection[str]) -> DataFrame:
        """Return the sales with the filters and derived columns that do not require a dimension join."""
        sales = self.sales
        for column, values in self.selections:
            if column == "sale_year":
                sales = sales.where(
                    falls_in_years(
                        MONTH_COLUMN if MONTH_COLUMN in sales.columns else "sale_date",
                        values,
                    )
                )
            elif column not in _DIMENSION_COLUMNS:
                sales = sales.where(is_one_of(column, values))
        select_exprs = [
            f"{name} AS sold_{name}" if name in _DIMENSION_COLUMNS else name
            for name in sales.columns
        ]
        return _with_derived_columns(sales.selectExpr(*select_exprs), required)

    def _dimension(self, table: TableSpec, required: Collection[str]) -> DataFrame:
        """Return a lookup of the required dimension columns, keyed by every ID variant that a sale may reference."""
        selected_columns = [name for name in table.column_names if name in required]
        dimension = self.table(table).select(
            *dict.fromkeys([table.key, *selected_columns])
        )
        lookup_df = dimension.selectExpr(
            f"{table.key} AS sold_{table.key}", *selected_columns
        )
        if self.collate_ids:
            collation_matches = store(
                find_collation_matches(self.sales, dimension, table.key)
            )
            lookup_df = lookup_df.union(
                collation_matches.select("spelling", *selected_columns)
            )
        return lookup_df


def _with_derived_columns(sales: DataFrame, required: Collection[str]) -> DataFrame:
    """Add the required date parts and measures that can be derived from the sales columns alone."""
    existing = sales.columns
    return sales.selectExpr(
        "*",
        *[
            f"{formula} AS {name}"
            for name, formula in DATE_PARTS.items()
            if name in required and name not in existing
        ],
        *[
            f"{formula} AS {name}"
            for name, formula in SALE_MEASURES.items()
            if name in required
        ],
    )


def _select_and_cast(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, casting monetary columns to match the wide table schema."""
    return rows.selectExpr(
        *[
            (
                f"CAST({name} AS {ROW_MONEY_TYPE}) AS {name}"
                if WIDE_TYPES.get(name) == ROW_MONEY_TYPE
                else name
            )
            for name in columns
        ]
    )


def _should_preaggregate(grain: set[str], products: DataFrame) -> bool:
    """Return whether to aggregate by product and ``grain`` before the join. Cost is linear, so either plan is exact."""
    return not grain or (
        len(grain) == 1 and grain <= _COARSE_ATTRIBUTES and not fits_broadcast(products)
    )
