"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.folders import resolve_hadoop_path


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/starledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint. Faster than ``store`` for small data."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a new Parquet directory that is deleted when the application exits.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "stored")
    materialized_df = _materialize(df, path)
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


class Staging:
    """Context manager for a job's staging directory, which is deleted whether the job succeeds or fails."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "staging")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the staging directory for the duration of the job."""
        return _materialize(df, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(hadoop_path, True)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
