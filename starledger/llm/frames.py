"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from starledger.operators.joins import lookup
from starledger.session import session_settings
from starledger.sources.scratch import Staging

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Staging]:
    """Provide a staging area in the shared directory for a multi-step job.

    Each step is materialized to files, so its shuffle is released immediately and executor loss reruns at most one step.
    """
    with session_settings(spark, _WORKSPACE_SETTINGS), Staging(spark) as staging:
        yield staging


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_key(text: Column | str) -> Column:
    """Return a 128-bit content hash (truncated SHA-256), so operators do not rely on unique or non-null ids."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def join_on_text_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join ``docs``, wrapped in a ``doc`` struct, to the materialized ``lookup_df`` on ``text_key``.

    The lookup table is broadcast only if its files are small. Otherwise, keys of heavily duplicated texts are salted.
    """
    keyed_docs = docs.select(
        struct("*").alias("doc"), text_key(text_or_empty()).alias("text_key")
    )
    return lookup(keyed_docs, lookup_df, "text_key", spread_by=["doc.doc_id"])


def add_group_index(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    output_col: str,
    num_buckets: int,
) -> DataFrame:
    """Add ``output_col``, a zero-based row index within each group, ordered by a hash of ``id_cols``.

    To avoid processing a whole group in one task, each group is split into ``num_buckets`` hash ranges that are numbered
    independently and offset by the sizes of the preceding buckets. Only the offsets, one row per group and bucket, are
    broadcast. The index is independent of ``num_buckets`` and of the partitioning. ``df`` is scanned twice.
    """
    row_hash = shiftrightunsigned(xxhash64(*id_cols), 32)
    bucketed = df.select(
        struct("*").alias("row"), col(group_col).alias("group"), row_hash.alias("draw")
    )
    bucketed = bucketed.withColumn("lane", shiftright(col("draw") * num_buckets, 32))

    bucket_sizes = bucketed.groupBy("group", "lane").count()
    offset = F.sum("count").over(Window.partitionBy("group").orderBy("lane")) - col(
        "count"
    )
    bucket_offsets = bucket_sizes.select("group", "lane", offset.alias("before"))

    bucket_window = Window.partitionBy("group", "lane").orderBy(
        "draw", *(col("row")[column] for column in id_cols)
    )
    numbered = bucketed.withColumn("place", row_number().over(bucket_window) - 1).join(
        broadcast(bucket_offsets), ["group", "lane"]
    )
    return numbered.select("row.*", (col("before") + col("place")).alias(output_col))
