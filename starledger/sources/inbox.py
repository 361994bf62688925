"""List and read the files in an input directory, and resolve their original file names.

A delivery is a single file, or a subdirectory of part files that each have a header. Its name defaults to the directory
entry name. A transfer that renames or splits files records this in a *manifest*: a Parquet dataset at ``MANIFEST``
with the directory ``entry``, the original ``file_name`` and the chunk's starting line number, ``first_line``.

Spark's readers skip entries that start with an underscore or a dot. Unless such an entry is a writer's
marker, it is reported as ``HIDDEN_NAME`` so that the sender can rename it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from starledger.sources.folders import list_entry_names, exists, resolve_hadoop_path
from starledger.sources.tables import escape_glob_path, create_local_df

MANIFEST = "_manifest/deliveries"
MANIFEST_DDL = "entry string, file_name string, first_line bigint"
HIDDEN_NAME = "*:hidden_name"

_MARKER_FILE_PATTERN = r"^(_manifest|_temporary|_SUCCESS|\..*\.crc)$"


@dataclass(frozen=True, eq=False)
class Inbox:
    """The input files in ``folder``, optionally filtered by ``wanted``, a predicate on ``file_name``."""

    spark: SparkSession
    folder: str
    wanted: Column | None = None

    def scan(self, reader: DataFrameReader) -> DataFrame:
        """Load the input files with ``reader``. Files excluded by ``wanted`` are never opened."""
        paths = [escape_glob_path(self.folder)]
        if self.wanted is not None:
            paths = [
                escape_glob_path(f"{self.folder}/{row.entry}")
                for row in self._listed("[!_.]*").collect()
            ]
        return reader.load(paths, recursiveFileLookup=True)

    def named(self, df: DataFrame, path_column: str) -> DataFrame:
        """Add the ``file_name`` and ``first_line`` of each scanned row's source file."""
        depth = (
            resolve_hadoop_path(self.spark, self.folder)[1]
            .toUri()
            .getRawPath()
            .rstrip("/")
            .count("/")
            + 1
        )
        entry = split(regexp_replace(path_column, "^[^:/]+:(//[^/]*)?", ""), "/")[depth]
        return self._with_names(
            df.withColumn("entry", url_decode(replace(entry, lit("+"), lit("%2B"))))
        )

    def file_names(self) -> DataFrame:
        """Return the ``file_name`` of every input file, including empty and hidden files."""
        return self._listed("*").select("file_name").distinct()

    def empty_files(self, scanned_df: DataFrame) -> DataFrame:
        """Return the ``file_name`` of each empty file, identified by its absence from a scan's ``named`` output."""
        return (
            self._listed("[!_.]*")
            .join(scanned_df.select("entry"), "entry", "left_anti")
            .select("file_name")
        )

    def with_hidden_files(self, records: DataFrame) -> DataFrame:
        """Append one invalid record per hidden file to ``records``."""
        error_columns = lit(HIDDEN_NAME).alias("reason"), lit(False).alias("keyless")
        return records.unionByName(
            self._listed("[_.]*").select("file_name", *error_columns),
            allowMissingColumns=True,
        )

    def _listed(self, pattern: str) -> DataFrame:
        names = list_entry_names(self.spark, self.folder, pattern)
        entries = create_local_df(
            self.spark, [(name,) for name in names], "entry string"
        )
        files = self._with_names(
            entries.where(~col("entry").rlike(_MARKER_FILE_PATTERN))
        )
        return files if self.wanted is None else files.where(self.wanted)

    def _with_names(self, df: DataFrame) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/{MANIFEST}"):
            return df.withColumns({"file_name": col("entry"), "first_line": lit(1)})
        manifest = self.spark.read.schema(MANIFEST_DDL).parquet(
            escape_glob_path(f"{self.folder}/{MANIFEST}")
        )
        fallbacks = {
            "file_name": coalesce("file_name", "entry"),
            "first_line": coalesce("first_line", lit(1)),
        }
        return df.join(manifest, "entry", "left").withColumns(fallbacks)
