"""The extract: a materialized snapshot of the wide table that dashboards can query without joins.

Every update writes a new ``load_id=`` folder of Parquet files, partitioned by year and month, then commits a pointer
mapping each month to its load. Dashboards read the previous snapshot until that commit, even if the job is killed.
Rows written from the change feed keep their ``change_id``, so only a newer change can overwrite them.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, trunc

from starledger.functions.dates import DATE_PARTS, is_in_dates
from starledger.functions.measures import (
    COST_MEASURES,
    KPI_MEASURES,
    MONEY_MEASURES,
    SALE_MEASURES,
    sum_measures,
    to_money_or_zero,
)
from starledger.operators.ranges import range_partitioned_join
from starledger.operators.sampling import stratified_sample
from starledger.operators.star import Star, DenormalizedSource
from starledger.plans.merges import get_newer_changes, get_affected_months
from starledger.schema import SALES, WIDE_COLUMNS, WIDE_DDL
from starledger.sources.datasets import write_dataset
from starledger.sources.folders import reserve_dataset_path, list_partition_values
from starledger.sources.pointer import Pointer
from starledger.sources.scratch import Staging
from starledger.sources.tables import create_local_df
from starledger.sources.warehouse import LOAD_ID_COLUMN, MONTH_COLUMN

_DATASET_NAME = "sales_wide"
_PARTITION_COLUMNS = ["sale_year", "month_num"]
_MONTH_START = "make_date(sale_year, month_num, 1)"

# Spark's hash functions skip nulls, so each column's null flag is hashed as well.
_ROW_HASH = "xxhash64({})".format(
    ", ".join(f"{name}, {name} IS NULL" for name in WIDE_COLUMNS)
)


class Extract:
    """Reads and maintains the ``sales_wide`` dataset under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._path = f"{folder}/{_DATASET_NAME}"
        self._pointer = Pointer(spark, self._path)

    def is_built(self) -> bool:
        """Return whether a refresh has completed."""
        return bool(self._pointer.read())

    def read(self) -> DataFrame:
        """Return the published rows. Filters on year or month prune partitions."""
        return self._stored().select(*WIDE_COLUMNS)

    def source(self) -> DenormalizedSource:
        """Return the extract as a report source. The foreign keys of orphaned sales are not available."""
        df = self.read()
        for expressions in (
            {MONTH_COLUMN: _MONTH_START, **SALE_MEASURES},
            COST_MEASURES,
        ):
            df = df.withColumns(
                {
                    name: F.expr(expr)
                    for name, expr in expressions.items()
                    if name not in WIDE_COLUMNS
                }
            )
        return DenormalizedSource(df)

    def refresh(self, star: Star) -> None:
        """Fully rebuild the extract from the star schema, replacing all existing rows."""
        self._publish(_build_wide_rows(star), kept={})

    def apply_changes(self, star: Star, feed: DataFrame) -> list[date]:
        """Upsert each sale's latest change if it is newer than the stored row, and return the affected months.

        Only those months are rewritten, and only the changed sales are joined to the dimension
        tables. The feed may be replayed, split into batches or delivered out of order.
        """
        target = self._stored()
        target_versions = target.selectExpr(
            SALES.key, SALES.version_column, f"{_MONTH_START} AS {MONTH_COLUMN}"
        )
        with Staging(self.spark) as staging:
            newer_changes = get_newer_changes(staging, feed, target_versions, SALES)
            if affected_months := get_affected_months(newer_changes):
                updates = staging.store(
                    _build_wide_rows(star.with_sales(newer_changes.drop(MONTH_COLUMN)))
                )
                self._replace_months(
                    _upsert(
                        target.where(is_in_dates(_MONTH_START, affected_months)),
                        updates,
                    ),
                    affected_months,
                )
        return affected_months

    def stale_months(self, star: Star) -> list[date]:
        """Return the months in which the extract differs from the star schema, whichever side changed.

        Compares a row count and a sum of row hashes per month, which avoids a row-level join.
        """
        source_df = (
            star.rows() if star.has_small_dimensions() else _build_wide_rows(star)
        )
        # Aggregate each side before the union so Spark can eliminate the sort of the source rows.
        checksums = [
            df.selectExpr(
                f"{_MONTH_START} AS month",
                f"{sign} AS balance",
                f"{sign} * CAST({_ROW_HASH} AS decimal(19,0)) AS digest",
            )
            .groupBy("month")
            .agg(F.sum("balance").alias("balance"), F.sum("digest").alias("digest"))
            for sign, df in [(1, source_df), (-1, self.read())]
        ]
        differences = (
            checksums[0]
            .union(checksums[1])
            .groupBy("month")
            .agg(F.sum("balance"), F.sum("digest"))
        )
        return sorted(
            month
            for month, count_diff, hash_diff in differences.collect()
            if count_diff or hash_diff
        )

    def rebuild_months(self, star: Star, months: Collection[date]) -> None:
        """Rebuild the given month partitions from the current star schema data."""
        month_expr = (
            MONTH_COLUMN
            if MONTH_COLUMN in star.sales.columns
            else DATE_PARTS[MONTH_COLUMN]
        )
        filtered_star = star.with_sales(
            star.sales.where(is_in_dates(month_expr, months))
        )
        self._replace_months(_build_wide_rows(filtered_star), months)

    def superseded_folders(self) -> list[str]:
        """List partition folders in neither the current nor the previous snapshot, for the storage owner to expire."""
        state = self._pointer.read()
        referenced = {*state["months"].items(), *state["replaced_months"].items()}
        return [
            f"{self._path}/{LOAD_ID_COLUMN}={load_id}/sale_year={month.year}/month_num={month.month}"
            for load_id in list_partition_values(self.spark, self._path, LOAD_ID_COLUMN)
            for month in self._months_in(load_id)
            if (month.isoformat(), load_id) not in referenced
        ]

    def control_totals(self) -> DataFrame:
        """Compute monthly control totals from the stored files, for reconciliation with the source tables."""
        return (
            self.read()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                count("*").alias("transactions"),
                count_if(col("product_id").isNull()).alias("unmatched_products"),
                count_if(col("customer_id").isNull()).alias("unmatched_customers"),
                *sum_measures(["gross_sales", "total_cost", "profit"]),
            )
        )

    def change_report(self, affected_months: Collection[date]) -> DataFrame:
        """Return the stored totals per month, flagging ``affected_months``. An emptied month shows zeros."""
        flags = create_local_df(
            self.spark,
            [(month, True) for month in affected_months],
            "month_start date, is_touched boolean",
        )
        monthly_totals = (
            self.source()
            .totals(["month_start"], KPI_MEASURES)
            .join(flags, "month_start", "full")
        )
        return monthly_totals.fillna({"is_touched": False, "transactions": 0}).select(
            "month_start",
            "is_touched",
            "transactions",
            *[to_money_or_zero(name).alias(name) for name in MONEY_MEASURES],
        )

    def _loads_by_month(self) -> dict[str, str]:
        if not (state := self._pointer.read()):
            raise FileNotFoundError(f"{self.folder} holds no extract")
        return state["months"]

    def _stored(self) -> DataFrame:
        ddl = f"{WIDE_DDL}, {SALES.version_column} bigint"
        months_by_load = {}
        for month, load_id in self._loads_by_month().items():
            months_by_load.setdefault(load_id, []).append(date.fromisoformat(month))
        if not months_by_load:
            return create_local_df(self.spark, [], ddl)
        reader = self.spark.read.schema(f"{ddl}, {LOAD_ID_COLUMN} string").option(
            "basePath", self._path
        )
        df = reader.parquet(
            *(f"{self._path}/{LOAD_ID_COLUMN}={load_id}" for load_id in months_by_load)
        )
        predicates = (
            (col(LOAD_ID_COLUMN) == load_id) & is_in_dates(_MONTH_START, months)
            for load_id, months in months_by_load.items()
        )
        return df.where(reduce(operator.or_, predicates)).select(
            *WIDE_COLUMNS, SALES.version_column
        )

    def _months_in(self, load_id: str) -> list[date]:
        folder = f"{self._path}/{LOAD_ID_COLUMN}={load_id}"
        return [
            date(int(year), int(month), 1)
            for year in list_partition_values(self.spark, folder, "sale_year")
            for month in list_partition_values(
                self.spark, f"{folder}/sale_year={year}", "month_num"
            )
        ]

    def _replace_months(self, df: DataFrame, months: Collection[date]) -> None:
        replaced = {month.isoformat() for month in months}
        self._publish(
            df,
            {
                month: load_id
                for month, load_id in self._loads_by_month().items()
                if month not in replaced
            },
        )

    def _publish(self, df: DataFrame, kept: dict[str, str]) -> None:
        load_id = f"l{uuid.uuid4().hex}"
        path = f"{reserve_dataset_path(self.spark, self.folder, _DATASET_NAME)}/{LOAD_ID_COLUMN}={load_id}"
        df.write.parquet(path, partitionBy=_PARTITION_COLUMNS, compression="zstd")
        written = {month.isoformat(): load_id for month in self._months_in(load_id)}
        self._pointer.write(
            {
                "months": kept | written,
                "replaced_months": self._pointer.read().get("months", {}),
            }
        )


def sample_extract(sales: DataFrame, folder: str, one_in: int = 100) -> DataFrame:
    """Write a weighted sample, stratified to cover every year and region, for fast dashboard prototyping."""
    stratum = struct(F.year("sale_date").alias("sale_year"), "region")
    sample = stratified_sample(
        sales.select(*SALES.column_names), stratum, SALES.key, one_in
    )
    return write_dataset(sample, folder, "sampled_sales")


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to produce well-sized files. Unlike a repartition, a rebalance splits large months."""
    return (
        df.withColumn("_month", trunc("sale_date", "month"))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def _build_wide_rows(star: Star) -> DataFrame:
    """Build the wide table clustered by month, including the sales version column if present."""
    version_columns = (
        [SALES.version_column] if SALES.version_column in star.sales.columns else []
    )
    columns = [*WIDE_COLUMNS, *version_columns]
    if star.has_small_dimensions():
        return star.with_sales(_rebalance_by_month(star.sales)).rows(columns)
    # Months that span several tasks are split by product, so few products are shuffled to more than one of them.
    return star.sorted_rows(
        [*_PARTITION_COLUMNS, "sold_product_id", SALES.key], columns
    )


def _upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` and cluster the result by month, shuffling the rows only once."""
    combined = target.withColumn("_arrived", lit(False)).unionByName(
        updates.withColumn("_arrived", lit(True))
    )
    changed_keys = (
        updates.select(SALES.key).distinct().withColumn("_changed", lit(True))
    )
    sort_columns = [*_PARTITION_COLUMNS, "product_id", SALES.key]
    merged = range_partitioned_join(
        combined, sort_columns, {SALES.key: changed_keys}
    ).where("_arrived OR _changed IS NULL")
    return merged.select(*target.columns).sortWithinPartitions(*sort_columns)
