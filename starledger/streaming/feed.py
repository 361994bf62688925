"""Sales feed jobs that process each change exactly once, despite duplicate or late deliveries.

Deduplication uses Spark's state store, which holds one row per change. A watermark would bound
the state size, but would also drop late rows. Dimensions are joined per micro-batch so that their
size can be checked and skewed join keys can be redistributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from starledger.functions.dates import utc_date
from starledger.operators.star import Star
from starledger.schema import WIDE_TYPES
from starledger.streaming.batches import StreamJob, computed_once
from starledger.streaming.outputs import RunningTotals, StreamTable

_CHANGE_LOG_COLUMNS = (
    *("transaction_id", "sale_date", "region", "sales_channel"),
    *("product_id", "product_category", "customer_id", "customer_segment"),
    *("gross_sales", "profit"),
)
_HEALTH_CHECK_COLUMNS = ("change_id", "sale_date", "product_id", "customer_id")
_HEALTH_COUNTS_DDL = "deliveries bigint, change_count bigint, backdated bigint, orphan_products bigint, orphan_customers bigint"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, adding each row's occurrence count in its first micro-batch as ``deliveries``.

    Spark's streaming deduplication shuffles every duplicate, so a producer stuck in a retry loop would overload one
    task. Partial aggregation combines duplicates before the shuffle. In a stream, ``current_timestamp`` is the
    micro-batch timestamp and is stable on replay, so a row is new if its first and last timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    counts_df = timestamped_df.groupBy(*stream_df.columns).agg(
        count("*").alias("deliveries"),
        F.min("batch_time").alias("first_at"),
        F.max("batch_time").alias("last_at"),
    )
    return counts_df.where("first_at = last_at").drop("first_at", "last_at")


class EnrichedChangeLog(StreamJob):
    """Logs each change, enriched with product, customer and monetary columns. All versions of a sale are retained."""

    name = "enriched_changes"

    def __init__(self, spark: SparkSession, folder: str, dimensions: Star):
        super().__init__(spark, folder)
        self._dimensions = dimensions
        ddl = ", ".join(
            [
                "change_id bigint",
                *(f"{name} {WIDE_TYPES[name]}" for name in _CHANGE_LOG_COLUMNS),
            ]
        )
        self._log = StreamTable(spark, f"{self.path}/change_log", ddl)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.drop("changed_at"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as changes_df:
            self._log.append(
                self._dimensions.with_sales(changes_df).rows(
                    ["change_id", *_CHANGE_LOG_COLUMNS]
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._log.read()


class FeedHealth(StreamJob):
    """Tracks feed volume and orphan counts per UTC day. Failed checks are reported without stopping the stream."""

    name = "feed_health"

    def __init__(self, spark: SparkSession, folder: str, dimensions: Star):
        super().__init__(spark, folder)
        self._dimensions = dimensions
        self._totals = RunningTotals(
            spark, f"{self.path}/totals", "change_day date", _HEALTH_COUNTS_DDL
        )
        report_ddl = f"change_day date, {_HEALTH_COUNTS_DDL}, check_result string"
        self._report = StreamTable(spark, f"{self.path}/health", report_ddl)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate changes and add a summary row per day (null ``change_id``) with the batch's delivery count."""
        summary_marker = explode(array(lit(None), current_timestamp())).alias(
            "tally_of"
        )
        exploded_df = stream_df.select(
            utc_date("changed_at").alias("change_day"),
            summary_marker,
            *_HEALTH_CHECK_COLUMNS,
        )
        masked_columns = {
            name: when(isnull("tally_of"), col(name)) for name in _HEALTH_CHECK_COLUMNS
        }
        return deduplicate_stream(exploded_df.withColumns(masked_columns))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as cached_df:
            delivery_counts_df = cached_df.where("change_id IS NULL").select(
                "change_day", "deliveries"
            )
            star = self._dimensions.with_sales(cached_df.where("change_id IS NOT NULL"))
            metrics_df = star.rows(["change_day", *_HEALTH_CHECK_COLUMNS]).selectExpr(
                "change_day",
                "1 AS change_count",
                "int(sale_date < change_day) AS backdated",
                "int(product_id IS NULL) AS orphan_products",
                "int(customer_id IS NULL) AS orphan_customers",
            )
            daily_totals_df = self._totals.add(
                metrics_df.unionByName(delivery_counts_df, allowMissingColumns=True),
                batch_id,
            )
        check_result = expr(
            "if(orphan_products + orphan_customers = 0, 'PASS', 'FAIL')"
        )
        self._report.replace(
            daily_totals_df.withColumn("check_result", check_result), batch_id
        )

    def result(self) -> DataFrame:
        return self._report.read()
