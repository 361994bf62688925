"""Exact substring deduplication across a corpus, using a sparse suffix sort.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position within it that
has the smallest rolling hash, so identical windows have their anchors at the same offset. Adjacent windows
usually share an anchor, and together they form its *segment*. Only suffixes that start at anchors are sorted:

1. Count anchors across the corpus. A segment whose anchor occurs only once contains no duplicates.
2. Partition the remaining segments by their *core*, the bytes shared by all of their windows.
   Split segments with a skewed core into segments with fewer windows, and therefore longer cores.
3. In each task, sort the segments by the suffix at the anchor, and separately by the reversed bytes before it.
   Two windows are equal if and only if they share a run of sufficiently long common prefixes in both sort orders.

Hashes are only used to select candidates. Every duplicate is verified byte for byte.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from starledger.llm.arrays import HASH_MULTIPLIER, flatten_bytes, mix64, find_run_bounds
from starledger.llm.blocks import BLOCK_BYTES, FrequencyLookup, map_blocks
from starledger.llm.frames import let, join_on_text_key, workspace
from starledger.llm.suffix_sort import compute_powers, prefix_hashes, sort_suffixes
from starledger.operators.joins import lookup
from starledger.sources.scratch import Staging, store

_SPAN_SCHEMA = "text_key binary, start long, end long"
_SCAN_WINDOWS = 1 << 15
_SEGMENTS_PER_SORT = 8192
_SPLIT_FACTOR = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    crowd: int = 8192,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping and same-document ones. Matches never span documents.
    Returns, for each row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte ``start`` and exclusive
    ``end``), the ``kept`` bytes, and their decoded ``text``, in which partially removed characters become U+FFFD.
    ``crowd`` is the skew threshold: the maximum segments per core that a task sorts. It does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows count as ordinary duplicates.
    IDs, including nulls, are passed through. Empty input returns no rows.
    """
    joined_df = join_on_text_key(
        docs.select("doc_id", "text"),
        _find_duplicate_spans_by_text(docs, min_bytes, crowd, block_bytes),
    )
    data = coalesce(col("doc.text").cast("binary"), lit(b""))
    spans = coalesce("spans", array().cast("array<struct<start:long,end:long>>"))
    deduplicated_df = joined_df.select(
        "doc.doc_id",
        octet_length(data).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        when(isnull("spans"), data)
        .otherwise(_remove_spans(data, col("spans")))
        .alias("kept"),
    )
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gaps(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], octet_length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(let(data, extract_gaps), "").cast("binary")


def _find_duplicate_spans_by_text(
    docs: DataFrame, min_bytes: int, crowd: int, block_bytes: int
) -> DataFrame:
    """Return ``text_key`` and the maximal duplicate ``spans`` for each distinct text that has any."""
    if min_bytes < 1 or crowd < 1:
        raise ValueError("min_bytes and crowd must be positive")
    # Anchors hash about a third of a window: long enough to be rare, and short enough to be shared by many windows.
    num_offsets = min(max(min_bytes * 16 // 25, 1), _SCAN_WINDOWS)
    with workspace(docs.sparkSession) as staging:
        candidates = map_blocks(
            docs,
            lambda texts: _find_anchors(
                *flatten_bytes(texts), min_bytes, num_offsets
            ).cores,
            num_offsets / 2,
            lambda texts, frequency: _build_candidate_segments(
                texts, frequency, min_bytes, num_offsets
            ),
            f"{_SPAN_SCHEMA}, core long, anchor long, bytes binary",
            block_bytes,
        )
        candidates = staging.store(candidates)
        segments, hot_windows = _split_skewed_segments(
            candidates.where("core IS NOT NULL"), min_bytes, num_offsets, crowd, staging
        )

        num_buckets = max(math.ceil(candidates.count() / _SEGMENTS_PER_SORT), 1)
        grouped = segments.withColumn(
            "sort", pmod(xxhash64("core"), lit(num_buckets))
        ).groupBy("sort")
        duplicates = grouped.applyInArrow(
            lambda table: _find_segment_duplicate_spans(table, min_bytes), _SPAN_SCHEMA
        )
        span_dfs = [
            df.select(duplicates.columns)
            for df in (duplicates, hot_windows, candidates.where("core IS NULL"))
        ]
        return store(_merge_spans(reduce(DataFrame.unionByName, span_dfs)))


def _split_skewed_segments(
    segments: DataFrame, min_bytes: int, num_offsets: int, crowd: int, staging: Staging
) -> tuple[DataFrame, DataFrame]:
    """Return segments split until at most ``crowd`` share a core, and single windows that still exceed that count."""
    balanced_dfs = []
    while True:
        # Single-window segments need no sort: the core is the entire segment, so compare the bytes directly.
        key = "core" if num_offsets > 1 else "bytes"
        hot_keys = staging.store(
            segments.groupBy(key).count().where(col("count") > crowd).select(key)
        )
        if hot_keys.isEmpty():
            return reduce(
                DataFrame.unionByName, balanced_dfs, segments
            ), segments.limit(0)
        flagged_df = lookup(
            segments,
            hot_keys.withColumn("crowded", lit(True)),
            key,
            spread_by=["text_key", "start"],
        )
        balanced_dfs.append(flagged_df.where("crowded IS NULL").drop("crowded"))
        if num_offsets == 1:
            return reduce(DataFrame.unionByName, balanced_dfs), flagged_df.where(
                "crowded"
            )
        num_offsets = max(num_offsets // _SPLIT_FACTOR, 1)
        segments = staging.store(
            _split_segments(flagged_df.where("crowded"), min_bytes, num_offsets)
        )


def _split_segments(segments: DataFrame, min_bytes: int, num_offsets: int) -> DataFrame:
    """Split segments by grouping their windows into bands of ``num_offsets`` consecutive anchor offsets."""
    bands = expr(f"sequence(least_offset div {num_offsets}, anchor div {num_offsets})")
    subsegments = segments.withColumn(
        "least_offset", col("anchor") + min_bytes - octet_length("bytes")
    )
    subsegments = subsegments.withColumn("band", explode(bands))
    band_start = col("band") * num_offsets
    min_offset = greatest("least_offset", band_start)
    max_offset = least("anchor", band_start + num_offsets - 1)
    relative_start = col("anchor") - max_offset
    length = max_offset - min_offset + min_bytes
    core = substring(
        "bytes", col("anchor") - band_start + 1, min_bytes - num_offsets + 1
    )
    return subsegments.select(
        "text_key",
        (col("start") + relative_start).alias("start"),
        (col("start") + relative_start + length).alias("end"),
        xxhash64("core", "band", core).alias("core"),
        max_offset.alias("anchor"),
        substring("bytes", relative_start + 1, length).alias("bytes"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per text by sorting starts and ends independently and finding the gaps."""
    endpoints = (
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    )
    merge_expr = """zip_with(
        filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
        filter(ends, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)),
        (start, stop) -> named_struct('start', start, 'end', stop))"""
    return (
        spans.groupBy("text_key")
        .agg(*endpoints)
        .select("text_key", expr(merge_expr).alias("spans"))
    )


class _Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, position, segment start, segment end and core hash."""

    owners: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cores: np.ndarray


def _find_anchors(
    data: np.ndarray, bounds: np.ndarray, min_bytes: int, num_offsets: int
) -> _Anchors:
    """Find the anchor of every window contained in a single text, among its first ``num_offsets`` positions."""
    core_length = min_bytes - num_offsets + 1
    powers = compute_powers(int(HASH_MULTIPLIER), _SCAN_WINDOWS + min_bytes)
    rescale = (
        compute_powers(pow(int(HASH_MULTIPLIER), -1, 1 << 64), len(powers))
        * HASH_MULTIPLIER
    )
    indices = np.arange(len(powers), dtype=np.uint64)
    index_mask = np.uint64(2 * _SCAN_WINDOWS - 1)
    window_fits = np.ones(len(data), bool)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        window_fits[max(start, end - min_bytes + 1) : end] = False

    batches = [np.zeros((4, 0), np.int64)]
    for base in range(0, len(data) - min_bytes + 1, _SCAN_WINDOWS):
        sums = prefix_hashes(data[base : base + _SCAN_WINDOWS + min_bytes - 1], powers)
        hashes = (sums[core_length:] - sums[:-core_length]) * rescale[
            : len(sums) - core_length
        ]
        minima = (hashes & ~index_mask) | indices[: len(hashes)]
        width = 1
        while width < num_offsets:
            step = min(width, num_offsets - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minimizers = np.where(
            window_fits[base : base + len(minima)],
            (minima & index_mask).view(np.int64),
            -1,
        )
        runs = find_run_bounds(minimizers)
        positions = minimizers[runs[:-1]]
        columns = [
            positions + base,
            runs[:-1] + base,
            runs[1:] + base + min_bytes - 1,
            hashes[positions].view(np.int64),
        ]
        batches.append(np.stack(columns)[:, positions >= 0])
    positions, starts, ends, cores = np.concatenate(batches, axis=1)
    # Anchors are selected for their small hashes, so mix them to avoid skew towards the first counting buckets.
    return _Anchors(
        np.searchsorted(bounds, starts, "right") - 1,
        positions,
        starts,
        ends,
        mix64(cores.astype(np.uint64)),
    )


def _build_candidate_segments(
    texts: pa.Table, frequency: FrequencyLookup, min_bytes: int, num_offsets: int
) -> pa.Table:
    """Return the block's distinct segments with a repeated anchor, plus span-only rows for known duplicates.

    Segments repeated within the block and fully duplicated texts are resolved locally, before the shuffle.
    """
    data, bounds = flatten_bytes(texts["text"])
    anchors = _find_anchors(data, bounds, min_bytes, num_offsets)
    is_candidate = frequency(anchors.cores) > 1
    text_ids, positions, starts, ends, cores = (
        column[is_candidate] for column in anchors
    )
    raw = data.tobytes()
    contents = pa.array(
        (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
        pa.binary(),
    )
    contents = contents.dictionary_encode()
    _, unique_idx, counts = np.unique(
        contents.indices.to_numpy(), return_index=True, return_counts=True
    )

    def build_spans(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict:
        return {
            "text_key": texts["text_key"].take(ids),
            "start": start - bounds[ids],
            "end": end - bounds[ids],
        }

    segments = build_spans(text_ids[unique_idx], starts[unique_idx], ends[unique_idx])
    segments |= {
        "core": cores[unique_idx].view(np.int64),
        "anchor": (positions - starts)[unique_idx],
        "bytes": contents.dictionary,
    }

    is_duplicate = counts[contents.indices.to_numpy()] > 1
    text_ids, starts, ends = (
        text_ids[is_duplicate],
        starts[is_duplicate],
        ends[is_duplicate],
    )
    is_boundary = np.ones(len(text_ids) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    local_spans = build_spans(
        text_ids[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
    )

    duplicate_text_ids = np.flatnonzero(
        (texts["copies"].to_numpy() > 1) & (np.diff(bounds) >= min_bytes)
    )
    full_text_spans = build_spans(
        duplicate_text_ids, bounds[duplicate_text_ids], bounds[duplicate_text_ids + 1]
    )
    return pa.concat_tables(
        map(pa.table, (segments, local_spans, full_text_spans)),
        promote_options="default",
    )


def _find_segment_duplicate_spans(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return the span of each segment's duplicate windows. They all cover the anchor, so the span is contiguous."""
    segments = segments.sort_by("core")
    group_bounds = find_run_bounds(segments["core"].to_numpy())
    anchor_offsets = segments["anchor"].to_numpy()
    data, bounds = flatten_bytes(segments["bytes"])
    positions = bounds[:-1] + anchor_offsets
    forward_order, forward_lcp = sort_suffixes(
        data, positions, bounds[1:] - positions, group_bounds
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - positions, anchor_offsets, group_bounds
    )

    count = len(anchor_offsets)
    backward_rank = np.argsort(backward_order)[forward_order]
    min_offset = np.full(count, min_bytes)
    max_offset = np.full(count, -1)
    for offset in range(int(backward_lcp.max()) + 1):
        # Key each window that starts `offset` bytes before its anchor by its run IDs in both sort orders.
        keys = (
            np.cumsum(forward_lcp < min_bytes - offset) * (count + 1)
            + np.cumsum(backward_lcp < offset)[backward_rank]
        )
        order = np.argsort(keys, kind="stable")
        match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        is_duplicate = np.zeros(count, bool)
        is_duplicate[order[match_idx]] = is_duplicate[order[match_idx + 1]] = True
        min_offset[is_duplicate & (max_offset < 0)] = offset
        max_offset[is_duplicate] = offset

    has_match = max_offset >= 0
    anchor_pos = (segments["start"].to_numpy() + anchor_offsets)[
        forward_order[has_match]
    ]
    text_keys = segments["text_key"].take(forward_order[has_match])
    return pa.table(
        {
            "text_key": text_keys,
            "start": anchor_pos - max_offset[has_match],
            "end": anchor_pos - min_offset[has_match] + min_bytes,
        }
    )
