"""Read tables from a data directory, where each is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starledger.schema import TABLE_DDL

_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_DDL``."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table as a streaming file source.

    A backlog is processed in micro-batches of about ``max_batch_bytes``, each with at least one file.
    """
    # The file source only accepts a single file if its path is a glob pattern.
    pattern = table_path(escape_glob_path(data_dir), f"{{{name}}}")
    return (
        spark.readStream.schema(TABLE_DDL[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes or statistics, without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition ``df`` if it is too small for one file split per core. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_columns)
        if size_in_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow to avoid launching Spark tasks."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
