"""Versioned reports and exports, fully replaced on each run without deleting files or affecting active readers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starledger.session import map_concurrently
from starledger.sources.folders import reserve_dataset_path, resolve_hadoop_path
from starledger.sources.pointer import Pointer
from starledger.sources.tables import escape_glob_path

log = logging.getLogger(__name__)

# Avoids key=value partition naming so that Spark refuses to read all versions together as one table.
_VERSION_PREFIX = "edition-"


class VersionedDataset:
    """A dataset ``name`` under ``folder``, with one subdirectory per version and a pointer to the current one."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self._root = f"{folder}/{name}"
        self._pointer = Pointer(spark, self._root)

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new version directory, commit it as the current version and return its path.

        Readers see the previous version until the commit. It stays current if ``write_fn`` fails or is killed.
        """
        version = f"{_VERSION_PREFIX}{uuid.uuid4().hex}"
        path = f"{reserve_dataset_path(self.spark, self.folder, self.name)}/{version}"
        write_fn(path)
        self._pointer.write(
            {"live": version, "replaced": self._pointer.read().get("live")}
        )
        log.info("Published %s", path)
        return path

    def path(self) -> str:
        """Return the directory of the current version."""
        if not (state := self._pointer.read()):
            raise FileNotFoundError(f"{self.folder} holds no dataset {self.name}")
        return f"{self._root}/{state['live']}"

    def read(self) -> DataFrame:
        """Read the current version of a Parquet dataset."""
        return self.spark.read.parquet(escape_glob_path(self.path()))

    def superseded_folders(self) -> list[str]:
        """List all version directories but the current and previous, for the storage owner to expire between runs."""
        if not (retained := self._pointer.read().values()):
            return []
        file_system, root = resolve_hadoop_path(self.spark, self._root)
        names = (entry.getPath().getName() for entry in file_system.listStatus(root))
        return sorted(
            f"{self._root}/{name}"
            for name in names
            if name.startswith(_VERSION_PREFIX) and name not in retained
        )


def write_dataset(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as the Parquet ``VersionedDataset`` called ``name`` under ``folder``, and read it back."""
    spark = df.sparkSession
    path = VersionedDataset(spark, folder, name).publish(
        df.write.partitionBy(*partition_by).parquet
    )
    return (
        spark.read.schema(df.schema).parquet(escape_glob_path(path)).select(*df.columns)
    )


def write_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Run ``write_dataset`` concurrently for several independent DataFrames."""
    published_dfs = map_concurrently(
        spark, lambda name: write_dataset(datasets[name], folder, name), datasets
    )
    return dict(zip(datasets, published_dfs))
