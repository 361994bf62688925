"""Named queries that run a streaming job over a source table's available data and return the result.

Pass the ``folder`` of a previous run to resume from its checkpoint and read only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.star import Star
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import stream_table
from starledger.streaming.feed import EnrichedChangeLog, FeedHealth
from starledger.streaming.ingest import CsvIngest
from starledger.streaming.live_figures import MonthlyKpis, TopProducts


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest sales CSV lines, quarantine invalid records and return a per-file summary."""
    job = CsvIngest(spark, folder or new_scratch_path(spark, "csv-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "transaction_csv_lines"))


def stream_enrich_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a deduplicated, enriched change log from the sales feed."""
    job = EnrichedChangeLog(
        spark,
        folder or new_scratch_path(spark, "change-log"),
        Star.from_folder(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "transaction_feed"))


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update KPIs by month and region from the sales feed."""
    job = MonthlyKpis(
        spark,
        folder or new_scratch_path(spark, "monthly-kpis"),
        Star.from_folder(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "transaction_feed"))


def stream_top_products(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the top ten products per channel from the sales feed."""
    job = TopProducts(
        spark,
        folder or new_scratch_path(spark, "top-products"),
        Star.from_folder(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "transaction_feed"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run volume and orphan checks on the sales feed and return the results per day."""
    job = FeedHealth(
        spark,
        folder or new_scratch_path(spark, "feed-health"),
        Star.from_folder(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "transaction_feed"))
