"""Incrementally maintained metrics over a change feed in which corrections supersede earlier versions of a sale.

Each micro-batch applies only its own deltas to the stored totals, so its cost does not grow with the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.measures import KPI_MEASURES, kpi_columns
from starledger.operators.ranking import top_n_by_sales
from starledger.operators.star import Star
from starledger.reports.products import DEFAULT_TOP_N, validate_top_n
from starledger.schema import PRODUCTS, SALES, TOTAL_MONEY_TYPE, WIDE_TYPES
from starledger.streaming.batches import StreamJob, computed_once
from starledger.streaming.outputs import RunningTotals, StreamTable
from starledger.streaming.versions import to_signed_deltas

_COLUMN_TYPES = {
    **WIDE_TYPES,
    "month_start": "date",
    "transactions": "bigint",
    "gross_sales": TOTAL_MONEY_TYPE,
    "profit": TOTAL_MONEY_TYPE,
    "margin_pct": "double",
    "avg_order_value": "double",
    "sales_rank": "int",
}


class _LiveTotals(StreamJob):
    """Maintains sums of ``measures`` by ``group_columns`` over the latest version of each sale.

    The product dimension is snapshotted at the first batch so that each retraction exactly cancels the amount
    originally added. To recompute the metrics with updated products, run the job with a new output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: Star,
        group_columns: Sequence[str],
        measures: Sequence[str],
    ):
        super().__init__(spark, folder)
        self._dimensions = dimensions
        self._groups = group_columns
        self._measures = measures
        self._products = StreamTable(spark, f"{self.path}/products", PRODUCTS.ddl)
        self._totals = RunningTotals(
            spark, f"{self.path}/totals", _ddl(*group_columns), _ddl(*measures)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_signed_deltas(stream_df)

    def _book(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Apply a micro-batch of signed deltas and return the updated totals."""
        if self._products.batch_id < 0:
            self._products.replace(self._dimensions.products, batch_id)
        with computed_once(batch) as signed_sales_df:
            star = Star(
                {SALES: signed_sales_df, PRODUCTS: self._products.read()}.__getitem__
            )
            enriched_df = star.rows(["sign", *self._groups, *self._measures])
            deltas_df = enriched_df.selectExpr(
                *self._groups, *[f"sign * {name} AS {name}" for name in self._measures]
            )
            return self._totals.add(deltas_df, batch_id)


class MonthlyKpis(_LiveTotals):
    """Maintains KPIs by month and region. A correction can move a sale to another month or region."""

    name = "monthly_kpis"

    def __init__(self, spark: SparkSession, folder: str, dimensions: Star):
        super().__init__(
            spark, folder, dimensions, ["month_start", "region"], KPI_MEASURES
        )
        kpi_names = [
            "gross_sales",
            "profit",
            "margin_pct",
            "transactions",
            "avg_order_value",
        ]
        self._kpis = StreamTable(
            spark, f"{self.path}/kpis", _ddl(*self._groups, *kpi_names)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._kpis.replace(
            self._book(batch, batch_id).select(*self._groups, *kpi_columns()), batch_id
        )

    def result(self) -> DataFrame:
        return self._kpis.read()


class TopProducts(_LiveTotals):
    """Maintains the top ``n`` products per channel, including ties. Unknown products are grouped under a null ID."""

    name = "top_products"

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: Star, n: int = DEFAULT_TOP_N
    ):
        super().__init__(
            spark,
            folder,
            dimensions,
            ["sales_channel", "product_id"],
            ["gross_sales", "transactions"],
        )
        self._n = validate_top_n(n)
        self._ranking = StreamTable(
            spark,
            f"{self.path}/ranking",
            _ddl(*self._groups, "gross_sales", "sales_rank"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ranking.replace(
            top_n_by_sales(self._book(batch, batch_id), self._n, ["sales_channel"]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._ranking.read()


def _ddl(*columns: str) -> str:
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
