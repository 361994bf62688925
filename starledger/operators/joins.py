"""Skew-tolerant lookup joins against dimension tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starledger.sources.scratch import checkpoint
from starledger.sources.tables import size_in_bytes

_SAMPLE_FRACTION = 0.01

# Salt buckets (slices) are hash-partitioned, so many small ones are needed to balance the partitions.
_SLICES_PER_PARTITION = 32
_MAX_SLICES = 250_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = ("transaction_id",),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform ``df.join(dimension, on, how)`` without sending all rows of a skewed key to one task.

    If ``dimension`` passes ``fits_broadcast``, it is broadcast. If only ``df`` does, as a micro-batch
    may, its keys are broadcast to pre-filter the dimension. Otherwise a salted shuffle join splits
    each skewed key across several salt buckets and replicates its dimension rows to each bucket.
    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries.

    Skewed keys are detected by sampling, which affects only partition balance, never the result.
    ``keys_from`` is an optional DataFrame that has the same keys as ``df`` and is cheaper to read.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot keep unmatched rows of the table: {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), keys, how)
    key_source = df if keys_from is None else keys_from
    if fits_broadcast(key_source):
        return df.join(
            dimension.join(
                broadcast(key_source.select(keys).distinct()), keys, "left_semi"
            ),
            keys,
            how,
        )

    skewed_keys = broadcast(find_skewed_keys(key_source, keys))
    num_buckets = coalesce("_slices", lit(1))
    salted = df.join(skewed_keys, keys, "left").withColumn(
        "_slice", pmod(xxhash64(*spread_by), num_buckets)
    )
    replicated = dimension.join(skewed_keys, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_slice"], how)
        .drop("_slice")
    )


def semi_join_on_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large ``existing`` table whose key appears in ``incoming``.

    The incoming key range is pushed down to the scan for file skipping. If there are few incoming keys,
    Spark broadcasts them, which avoids shuffling ``existing``. ``incoming`` is read twice.
    """
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return existing.where(col(key).between(min_key, max_key)).join(
        incoming.select(key), key, "left_semi"
    )


def find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with their bucket count in ``_slices``.

    The result always has fewer than ``_MAX_SLICES`` rows, so it is safe to broadcast.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_buckets = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
    key_counts = (
        df.select(keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(keys)
        .agg(count("*").alias("_rows"))
    )
    num_buckets = ceil(
        col("_rows") * total_buckets / key_counts.agg(F.sum("_rows")).scalar()
    )
    return checkpoint(
        key_counts.select(*keys, num_buckets.alias("_slices")).where(col("_slices") > 1)
    )
