"""Directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly under ``folder`` that match a glob, fetching them all from the JVM in one call."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    hadoop = spark._jvm.org.apache.hadoop
    paths = hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path, hadoop.fs.GlobFilter(pattern))
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partition directories directly under ``folder``."""
    if not exists(spark, folder):
        return []
    return sorted(
        name.removeprefix(f"{column}=")
        for name in list_entry_names(spark, folder, f"{column}=*")
    )


def reserve_dataset_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return the path for the dataset ``name`` under ``folder``.

    A marker file next to the dataset records ownership. An existing path without a marker
    is treated as externally owned and is never written to.
    """
    path = f"{folder}/{name}"
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/_{name}.starledger")
    if not file_system.exists(marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by starledger; choose another folder"
            )
        file_system.create(marker).close()
    return path
