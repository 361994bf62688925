"""Compute corpus-wide frequencies for the hashed keys, such as shingles, of each distinct text.

A corpus has about as many keys as words, which is too many to shuffle as one row each. Instead, texts are
hash-partitioned into blocks of a few megabytes, and a block sends one packed row to each count bucket, at four
bytes per key. A bucket returns counts only for keys that occur more than once. Each block pre-aggregates its
counts, so even a hot key that occurs in every text reaches its bucket only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from starledger.llm.arrays import to_binary_array, flatten_bytes, find_run_bounds
from starledger.llm.frames import text_key, text_or_empty

BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
_KEYS_PER_BUCKET = 2 << 20
_HALF_BITS = np.uint64(32)

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def map_blocks(
    docs: DataFrame,
    extract_keys: Callable[[pa.ChunkedArray], np.ndarray],
    bytes_per_key: float,
    block_fn: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``block_fn(texts, frequency)`` to each block of distinct texts and return the resulting rows.

    ``texts`` has ``block``, ``text``, ``text_key``, ``copies`` (row count) and ``first_id`` (minimum ``doc_id``).
    ``extract_keys`` returns the texts' 64-bit keys, about one per ``bytes_per_key``, and ``frequency`` maps those
    keys to their counts over all distinct texts. Keys are counted by their leading bits, so collisions inflate
    about one count in 2,000. Counts are never underestimated, and a key has the same count in every block.
    """
    input_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = (
        input_df.agg(F.sum(octet_length("text") + lit(_ROW_OVERHEAD_BYTES))).first()[0]
        or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
    bucket_bits = math.ceil(
        math.log2(max(total_bytes / bytes_per_key / _KEYS_PER_BUCKET, parallelism))
    )
    dropped_bits = np.uint64(32 - bucket_bits)

    # Deduplicate per batch before the shuffle and globally after it. Both uses of ``texts`` below share that shuffle.
    batch_deduped = input_df.mapInArrow(
        _deduplicate_texts, "text string, copies long, first_id long"
    )
    partitioned = batch_deduped.withColumn(
        "block", pmod(xxhash64("text"), lit(num_blocks))
    ).repartition("block")
    texts = partitioned.groupBy("block", "text").agg(
        F.sum("copies").alias("copies"), F.min("first_id").alias("first_id")
    )
    texts = texts.withColumn("text_key", text_key("text"))

    def request_counts(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0].as_py(), extract_keys(block["text"]) >> dropped_bits
        )

    def process_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        keys, counts = _unpack_counts(global_counts.sort_by("bucket"))
        return block_fn(
            block.sort_by("text_key"),
            lambda query_keys: _lookup_counts(keys, counts, query_keys >> dropped_bits),
        )

    packed_schema = "asker long, bucket long, marks binary, counts binary"
    global_counts = (
        texts.groupBy("block")
        .applyInArrow(request_counts, packed_schema)
        .groupBy("bucket")
        .applyInArrow(_aggregate_global_counts, packed_schema)
    )
    return (
        texts.groupBy("block")
        .cogroup(global_counts.groupBy("asker"))
        .applyInArrow(process_block, schema)
    )


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([([], "count_all"), ("doc_id", "min")])
        )
        columns = {
            "text": groups["text"],
            "copies": groups["count_all"],
            "first_id": groups["doc_id_min"],
        }
        yield from pa.table(columns).to_batches()


def _build_count_requests(block_id: int, keys: np.ndarray) -> pa.Table:
    """Build one row per bucket with the low 32 bits (``marks``) of the block's distinct keys and their local counts."""
    keys.sort()
    run_bounds = find_run_bounds(keys)
    keys = keys[run_bounds[:-1]]
    bucket_bounds = find_run_bounds(keys >> _HALF_BITS)
    return pa.table(
        {
            "asker": np.full(len(bucket_bounds) - 1, block_id),
            "bucket": (keys[bucket_bounds[:-1]] >> _HALF_BITS).astype(np.int64),
            "marks": to_binary_array(keys.astype(np.uint32), bucket_bounds),
            "counts": to_binary_array(
                np.diff(run_bounds).astype(np.uint32), bucket_bounds
            ),
        }
    )


def _aggregate_global_counts(questions: pa.Table) -> pa.Table:
    """Replace the local counts in one bucket's requests with corpus-wide counts, dropping keys that occur only once."""
    fingerprints, row_bounds = flatten_bytes(questions["marks"])
    fingerprints = fingerprints.view(np.uint32)
    counts = flatten_bytes(questions["counts"])[0].view(np.uint32)
    sort_keys = (fingerprints.astype(np.uint64) << _HALF_BITS) | np.arange(
        len(fingerprints), dtype=np.uint64
    )
    sort_keys.sort()
    order = sort_keys.astype(np.uint32)
    run_bounds = find_run_bounds(sort_keys >> _HALF_BITS)
    sums = (
        np.add.reduceat(counts[order], run_bounds[:-1], dtype=np.int64)
        .clip(max=2**32 - 1)
        .astype(np.uint32)
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(run_bounds))

    repeated = np.flatnonzero(totals > 1)
    row_bounds = np.searchsorted(repeated, row_bounds // 4)
    responses = questions.select(["asker", "bucket"]).append_column(
        "marks", to_binary_array(fingerprints[repeated], row_bounds)
    )
    return responses.append_column(
        "counts", to_binary_array(totals[repeated], row_bounds)
    ).filter(np.diff(row_bounds) > 0)


def _unpack_counts(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    fingerprints, row_bounds = flatten_bytes(responses["marks"])
    buckets = np.repeat(
        responses["bucket"].to_numpy().astype(np.uint64), np.diff(row_bounds) // 4
    )
    return (buckets << _HALF_BITS) | fingerprints.view(np.uint32), flatten_bytes(
        responses["counts"]
    )[0].view(np.uint32)


def _lookup_counts(
    keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.ones(len(query_keys), np.uint32)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, counts[indices], 1)
