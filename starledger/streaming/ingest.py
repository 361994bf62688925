"""Streaming ingestion of sales CSV lines and raw feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starledger.functions.measures import to_money_or_zero, order_value
from starledger.schema import SALES, TABLE_DDL, get_quarantine_spec
from starledger.sources.csv_files import parse_csv_records
from starledger.sources.deliveries import bad, filter_valid_records
from starledger.streaming.batches import StreamJob, computed_once
from starledger.streaming.outputs import StreamTable


class CsvIngest(StreamJob):
    """Parses a stream of CSV lines, appending valid records to ``sales`` and invalid records to ``quarantine``."""

    name = "csv_ingest"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sales = StreamTable(
            spark, f"{self.path}/sales", f"{SALES.ddl}, file_name string"
        )
        self.quarantine = StreamTable(
            spark, f"{self.path}/quarantine", get_quarantine_spec(SALES).ddl
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_csv_records(stream_df, SALES)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as records_df:
            self.sales.append(filter_valid_records(records_df), batch_id)
            self.quarantine.append(bad(records_df).hint("rebalance"), batch_id)

    def result(self) -> DataFrame:
        """Return loaded and quarantined row counts per file, with the gross sales and date range of loaded rows."""
        processed_df = self.sales.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return processed_df.groupBy("file_name").agg(
            count("transaction_id").alias("rows_loaded"),
            count("reason").alias("rows_quarantined"),
            to_money_or_zero(F.sum(order_value())).alias("gross_sales"),
            F.min("sale_date").alias("earliest_date"),
            F.max("sale_date").alias("latest_date"),
        )


class DeliveryLog(StreamJob):
    """Appends every raw feed record to ``log``, including duplicates and stale versions."""

    name = "delivery_log"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = StreamTable(
            spark, f"{self.path}/log", TABLE_DDL["transaction_feed_batches"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the full log, with its data file count in ``log_files``."""
        log_df = self.log.read()
        return log_df.withColumn(
            "log_files", lit(len(log_df.inputFiles())).cast("bigint")
        )
