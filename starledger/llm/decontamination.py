"""Benchmark decontamination that uses spaced seeds to find overlaps even when some words were substituted.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma et al., 2002).
The masks are chosen so that every overlap that meets the threshold has at least one matching seed. Corpus
seeds are hash-joined to benchmark seeds, and each hit is then verified by comparing the surrounding words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from starledger.llm.arrays import (
    sizes_to_bounds,
    cuts,
    hash_ngrams,
    bounds_to_parent_indices,
    tokenize_normalized,
    concat_ranges,
    iter_text_slices,
)
from starledger.llm.frames import text_key, text_or_empty, join_on_text_key
from starledger.sources.scratch import store

BLOCK_BYTES = 8 << 20

_ROW_OVERHEAD_BYTES = 256
_HITS_PER_STEP = 1 << 15
_OVERLAP_SCHEMA = "doc_id long, text_key binary, item_id long, matches long, first_word long, last_word long"


@dataclass(frozen=True)
class OverlapThreshold:
    """A text overlaps a benchmark item if at least ``matches`` out of ``window`` consecutive words match.

    Items shorter than ``matches`` words must match in full. Items shorter than ``least_words`` are ignored
    as common phrases. The ``masks`` are validated to ensure that they miss no qualifying overlap.
    """

    window: int = 16
    matches: int = 12
    least_words: int = 8
    masks: tuple[str, ...] = ("110111", "1111001", "1010000111")

    def __post_init__(self):
        if not 0 < self.least_words <= self.matches <= self.window or any(
            m.strip("0") != m for m in self.masks
        ):
            raise ValueError(
                "Need 0 < least_words <= matches <= window, and masks that start and end with 1"
            )
        shifted_masks = [
            int(mask[::-1], 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        mismatch_masks = map(
            sum,
            combinations(
                [1 << pos for pos in range(self.window)], self.window - self.matches
            ),
        )
        if min(map(len, self.masks)) > self.least_words or any(
            all(seed & mismatch for seed in shifted_masks)
            for mismatch in mismatch_masks
        ):
            raise ValueError("These masks would miss some overlaps")

    @property
    def seeds(self) -> list[tuple[int, ...]]:
        return [
            tuple(pos for pos, bit in enumerate(mask) if bit == "1")
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per overlapping pair of rows from ``docs`` and ``benchmark`` (``item_id``, ``text``).

    Case and punctuation are ignored. ``matches`` is the maximum number of matching words in a window. ``first_word``
    and ``last_word`` are the zero-based document positions of the first and last match across all overlapping windows.

    The corpus is never shuffled. The benchmark is always broadcast, in blocks of about ``block_bytes``.
    A task holds only one block, so each additional block costs another scan of the corpus.
    """
    spark = docs.sparkSession
    text = make_valid_utf8(text_or_empty()).alias("text")
    corpus = docs.select(
        col("doc_id").cast("long"), text_key(text_or_empty()).alias("text_key"), text
    )
    items = benchmark.select(col("item_id").cast("long"), text).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1)
        / block_bytes
    )

    def find_block_overlaps(block_id: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        broadcast_items = spark.sparkContext.broadcast(block_items.toArrow())
        overlaps = store(
            corpus.mapInArrow(
                lambda batches: _find_batch_overlaps(
                    batches, broadcast_items.value, threshold
                ),
                _OVERLAP_SCHEMA,
            )
        )
        broadcast_items.destroy()
        return overlaps

    return reduce(DataFrame.unionByName, map(find_block_overlaps, range(num_blocks)))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and min/max ``find_overlaps`` metrics for each row of ``docs``.

    Null and empty texts in either table never match. Texts are never truncated. Duplicate items count once.
    Duplicate documents are each reported, and ids may be null. An empty benchmark flags nothing.
    """
    overlaps = find_overlaps(docs, benchmark, threshold)
    overlap_stats = overlaps.groupBy("text_key").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("matches").alias("matches"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )
    joined = join_on_text_key(
        docs.select("doc_id", "text"), store(overlap_stats)
    ).fillna({"n_items": 0, "matches": 0})
    contaminated = (col("n_items") > 0).alias("contaminated")
    return joined.select(
        "doc.doc_id", contaminated, "n_items", "matches", "first_word", "last_word"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
) -> DataFrame:
    """Return the rows that ``flag_contamination`` does not flag, preserving all columns."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, threshold)
        .select("text_key", lit(True).alias("leaked"))
        .distinct()
    )
    return (
        join_on_text_key(docs, store(contaminated_keys))
        .where("leaked IS NULL")
        .select("doc.*")
    )


class _PaddedWordHashes:
    """Word hashes of multiple texts in one flat array, with ``window`` copies of ``filler`` around each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, window: int, filler: int):
        words = tokenize_normalized(texts)
        self.firsts = words.bounds[:-1] + window * np.arange(1, len(texts) + 1)
        self.hashes = np.full(
            len(words.starts) + window * (len(texts) + 1), filler, np.uint64
        )
        self.places = np.arange(len(words.starts)) + window * (
            bounds_to_parent_indices(words.bounds) + 1
        )
        self.hashes[self.places] = words.hashes()

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, "right") - 1


class _SeedTable:
    """The build side of the join for one mask: sorted seeds with a bitmap prefilter that rejects most probes."""

    def __init__(self, items: _PaddedWordHashes, offsets: tuple[int, ...]):
        positions = items.places[np.isin(items.places + offsets[-1], items.places)]
        seeds = hash_ngrams(items.hashes, offsets)[positions]
        order = np.argsort(seeds)
        self.offsets = offsets
        self.seeds = seeds[order]
        self.places = positions[order]
        bits = min(len(seeds).bit_length() + 6, 24)
        self.shift = np.uint64(64 - bits)
        self.present = np.zeros(1 << bits, bool)
        self.present[seeds >> self.shift] = True

    def hits(self, texts: _PaddedWordHashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and item positions of matching seeds, in chunks of bounded size."""
        seeds = hash_ngrams(texts.hashes, self.offsets)
        positions = np.flatnonzero(self.present[(seeds >> self.shift).view(np.int64)])
        starts = np.searchsorted(self.seeds, seeds[positions])
        counts = np.searchsorted(self.seeds, seeds[positions], "right") - starts
        for start, end in cuts(sizes_to_bounds(counts), _HITS_PER_STEP):
            chunk = slice(start, end)
            yield np.repeat(positions[chunk], counts[chunk]), self.places[
                concat_ranges(starts[chunk], counts[chunk])
            ]


def _find_batch_overlaps(
    batches: Iterator[pa.RecordBatch], items: pa.Table, threshold: OverlapThreshold
) -> Iterator[pa.RecordBatch]:
    if not len(items):
        return
    item_hashes = _PaddedWordHashes(items["text"], threshold.window, filler=1)
    word_counts = np.bincount(
        item_hashes.owners(item_hashes.places), minlength=len(items)
    )
    min_matches = word_counts.clip(threshold.least_words, threshold.matches)
    seed_tables = [_SeedTable(item_hashes, offsets) for offsets in threshold.seeds]
    for batch in batches:
        for row_offset, chunk in iter_text_slices(batch["text"]):
            text_hashes = _PaddedWordHashes(chunk, threshold.window, filler=0)
            hits = (pair for table in seed_tables for pair in table.hits(text_hashes))
            if verified_hits := [
                _verified(
                    text_hashes, item_hashes, *pair, min_matches, threshold.window
                )
                for pair in hits
            ]:
                overlaps = _aggregate_hits_by_pair(pa.concat_tables(verified_hits))
                doc_keys = (
                    batch.slice(row_offset)
                    .select(["doc_id", "text_key"])
                    .take(overlaps["row"].combine_chunks())
                )
                columns = [
                    *doc_keys.columns,
                    items["item_id"].take(overlaps["item"]),
                    *overlaps.columns[2:],
                ]
                yield from pa.table(
                    columns,
                    ["doc_id", "text_key", "item_id", *overlaps.column_names[2:]],
                ).to_batches()


def _verified(
    texts: _PaddedWordHashes,
    items: _PaddedWordHashes,
    text_positions: np.ndarray,
    item_positions: np.ndarray,
    min_matches: np.ndarray,
    window: int,
) -> pa.Table:
    """Count matching words in each window containing a hit's first word, and keep hits that reach ``min_matches``."""
    radius = window - 1
    text_context = sliding_window_view(texts.hashes, radius + window)[
        text_positions - radius
    ]
    is_match = (
        text_context
        == sliding_window_view(items.hashes, radius + window)[item_positions - radius]
    )
    prefix_sums = np.pad(is_match.cumsum(axis=1, dtype=np.int16), ((0, 0), (1, 0)))
    match_counts = prefix_sums[:, window:] - prefix_sums[:, :window]
    item_indices = items.owners(item_positions)
    meets_threshold = match_counts >= min_matches[item_indices, None]

    columns = np.arange(radius + window)
    in_overlap = (columns >= meets_threshold.argmax(axis=1)[:, None]) & (
        columns[::-1] >= meets_threshold[:, ::-1].argmax(axis=1)[:, None]
    )
    is_match &= in_overlap
    row_indices = texts.owners(text_positions)
    word_offsets = text_positions - texts.firsts[row_indices]
    hits = {
        "row": row_indices,
        "item": item_indices,
        "matches": match_counts.max(axis=1).astype(np.int64),
        "first_word": word_offsets - radius + is_match.argmax(axis=1),
        "last_word": word_offsets + radius - is_match[:, ::-1].argmax(axis=1),
    }
    return _aggregate_hits_by_pair(pa.table(hits).filter(meets_threshold.any(axis=1)))


def _aggregate_hits_by_pair(hits: pa.Table) -> pa.Table:
    aggregations = [("matches", "max"), ("first_word", "min"), ("last_word", "max")]
    pairs = hits.group_by(["row", "item"], use_threads=False).aggregate(aggregations)
    return pairs.select(["row", "item", *map("_".join, aggregations)]).rename_columns(
        hits.column_names
    )
