"""Near-duplicate clustering by exact Jaccard similarity of word shingles, with prefix filtering (PPJoin+).

Each text's shingles are sorted by ascending document frequency. Two sets can meet the threshold only if
they share a shingle within a short prefix of that order, so only prefixes are joined. Length and positional
filters are applied in the join, a suffix filter after it, and each remaining pair is verified once.

A cluster needs only enough edges to be connected. Each text is therefore first compared with the leaders of two
of its prefix shingles, which connects a group of near-duplicates with a linear number of pairs. The full prefix
join then runs only between texts still in different clusters, so it misses no edge that would change a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from starledger.llm.arrays import (
    sizes_to_bounds,
    hash_ngrams,
    bounds_to_parent_indices,
    iter_text_slices,
    tokenize_whitespace,
)
from starledger.llm.blocks import BLOCK_BYTES, FrequencyLookup, map_blocks
from starledger.llm.components import connected_components
from starledger.llm.frames import text_key, text_or_empty, join_on_text_key, workspace
from starledger.operators.joins import lookup
from starledger.sources.scratch import Staging, store

_BYTES_PER_WORD = 6
_SUFFIX_FILTER_DEPTH = 2
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id) for each row of ``docs``.

    Each document is a set of distinct shingles of ``words`` words, split on ASCII whitespace and ASCII-lowercased.
    A shorter text forms a single shingle. Two documents are connected if their Jaccard similarity, as a
    percentage, is at least ``percent``. Shingles are compared by 56-bit hashes.

    Null, empty and blank texts have no shingles and never match. Texts are never truncated.
    Duplicate rows are clustered like any other duplicates. Rows with null ids are clustered too, but
    ``component_id`` is null only if every id in the cluster is null. Empty input returns no rows.
    """
    with workspace(docs.sparkSession) as staging:
        members = _cluster_texts(docs, words, percent, block_bytes, staging)
        with_representatives = lookup(
            members,
            _select_cluster_representatives(members),
            "class",
            spread_by=["node"],
        )
        cluster_lookup = store(
            with_representatives.select("text_key", "size", "leader_id")
        )
    joined = join_on_text_key(docs, cluster_lookup)
    doc_id = col("doc.doc_id").cast("long")
    component_id = when(col("size") == 0, doc_id).otherwise(col("leader_id"))
    return joined.select(
        doc_id.alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row per cluster found by ``cluster_near_duplicates``, preserving all columns.

    The row with the minimum id is kept, with nulls ordered last. Texts without words are all kept. Rows with the
    same id and text are always deduplicated.
    """
    with workspace(docs.sparkSession) as staging:
        representatives = _select_cluster_representatives(
            _cluster_texts(docs, words, percent, block_bytes, staging)
        )
        representatives = store(
            representatives.select(
                _row_key("leader_key", "leader_id"), lit(True).alias("leads")
            )
        )

    # There are no hot keys: duplicate texts differ by id, and identical rows are deduplicated map-side first.
    # The window and the join share one shuffle of the texts.
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        _row_key(text_key(text_or_empty()), "doc_id"),
        text_or_empty().rlike(_WORD_CHARACTER).alias("has_words"),
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        xxhash64(col("doc").cast("string"))
    )
    deduplicated = keyed_docs.withColumn(
        "repeat", row_number().over(dedup_window)
    ).where("repeat = 1")
    return (
        deduplicated.join(representatives, "row_key", "left")
        .where("leads OR NOT has_words")
        .select("doc.*")
    )


def _row_key(key: Column | str, doc_id: str) -> Column:
    """Build a non-null composite key from a text key and a document id."""
    id_string = coalesce(col(doc_id).cast("long").cast("string"), lit(""))
    return concat(key, id_string.cast("binary")).alias("row_key")


def _cluster_texts(
    docs: DataFrame, words: int, percent: int, block_bytes: int, staging: Staging
) -> DataFrame:
    """Return ``node``, ``text_key``, ``first_id``, set ``size`` and cluster id (``class``) for each distinct text."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    sorted_sets = map_blocks(
        docs,
        lambda texts: _build_shingle_sets(texts, words)[0],
        _BYTES_PER_WORD,
        lambda texts, frequency: _sort_shingles_by_frequency(
            texts, frequency, words, percent
        ),
        "node long, text_key binary, first_id long, size long, tokens array<long>",
        block_bytes,
    )
    texts = staging.store(sorted_sets)
    components = _find_similarity_components(
        texts.where(F.size("tokens") > 0).select("node", "size", "tokens"),
        percent,
        staging,
    )
    return staging.store(_with_cluster_id(texts.drop("tokens"), components))


def _select_cluster_representatives(members: DataFrame) -> DataFrame:
    """Return the minimum document id and its text key for each cluster."""
    representative = F.min(struct(isnull("first_id"), "first_id", "text_key"))
    return members.groupBy("class").agg(
        representative.first_id.alias("leader_id"),
        representative.text_key.alias("leader_key"),
    )


def _find_similarity_components(
    sets: DataFrame, percent: int, staging: Staging
) -> DataFrame:
    leader_pairs = staging.store(
        _generate_leader_pairs(_build_postings(sets, percent), percent)
    )
    initial_components = connected_components(
        staging.store(_verified(leader_pairs, sets, percent)), staging
    )

    cross_cluster_pairs = _generate_cross_cluster_pairs(
        _build_postings(_with_cluster_id(sets, initial_components), percent), percent
    )
    unverified_pairs = staging.store(
        cross_cluster_pairs.join(leader_pairs, ["probe", "partner"], "left_anti")
    )
    return connected_components(
        staging.store(
            _verified(unverified_pairs, sets, percent).unionByName(initial_components)
        ),
        staging,
    )


def _with_cluster_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components.withColumnRenamed("high", "node"), "node", "left")
    return joined.withColumn("class", coalesce("low", "node")).drop("low")


def _build_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one row per set and prefix ``token``.

    ``reach`` is the positional filter's bound: the maximum partner size that can still meet the threshold
    if this is the first token the two sets share.
    """
    prefix = expr(
        f"slice(tokens, 1, cast(size(tokens) - (size * {percent} + 99) div 100 + 1 AS int))"
    )
    prefixes = sets.withColumns(
        {"shared": F.size("tokens").cast("long"), "prefix": prefix}
    ).drop("tokens")
    prefixes = prefixes.withColumn("last", F.size("prefix") - 1)
    postings = prefixes.select("*", posexplode("prefix").alias("place", "token")).drop(
        "prefix"
    )
    return postings.withColumn(
        "reach", expr(f"(shared - place) * {100 + percent} div {percent} - size")
    )


def _passes_length_filter(size: str, other: str, percent: int) -> Column:
    """Check whether two sets are close enough in size to meet the threshold."""
    return least(size, other) * 100 >= greatest(size, other) * percent


def _generate_leader_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the leaders of its first and last prefix tokens: the sets where those tokens occur earliest."""
    rank = struct((col("reach") / col("size")).alias("earliness"), "node", "size")
    leaders = postings.groupBy("token").agg(F.max(rank).alias("leader"))
    leaders = leaders.select(
        "token",
        col("leader.node").alias("partner"),
        col("leader.size").alias("partner_size"),
    )
    # Salt the join key to avoid skew on frequent tokens. Each leader is replicated to the salts its token's probes use.
    probes = postings.where("place IN (0, last)").select(
        "token", "size", col("node").alias("probe")
    )
    probes = probes.withColumn("lane", pmod(xxhash64("probe"), lit(4096)))
    pairs = probes.join(
        probes.select("token", "lane").distinct().join(leaders, "token"),
        ["token", "lane"],
    )
    pairs = pairs.where(
        (col("probe") != col("partner"))
        & _passes_length_filter("size", "partner_size", percent)
    )
    return _deduplicate_pairs(pairs.withColumn("token", lit(0).cast("long")))


def _generate_cross_cluster_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return all cross-cluster candidate pairs that pass the prefix, length and positional filters.

    The smaller set of a pair is looked up by its shorter index prefix. The index is aggregated by token,
    cluster and size, so a probe can skip its own cluster, or sets that exceed its size bound, in one step.
    Both joins read plain shuffles on each side, which lets Spark split the skewed partition of a frequent token.
    """
    column_mapping = {
        "node": "partner",
        "size": "partner_size",
        "class": "partner_class",
        "reach": "partner_reach",
    }
    index = (
        postings.where("reach >= size")
        .select("token", *column_mapping)
        .withColumnsRenamed(column_mapping)
    )
    group_keys = ["token", "partner_class", "partner_size"]
    index_groups = index.groupBy(group_keys).agg(
        F.max("partner_reach").alias("partner_reach")
    )

    partner_is_smaller = expr(
        "partner_size < size OR partner_size = size AND partner_class < class"
    )
    positional_filter = expr("partner_size <= reach AND size <= partner_reach")
    probes = postings.select(
        "token", "size", "reach", "class", col("node").alias("probe")
    ).join(index_groups, "token")
    probes = probes.where(
        expr("class != partner_class")
        & partner_is_smaller
        & _passes_length_filter("size", "partner_size", percent)
    )
    return _deduplicate_pairs(
        probes.where(positional_filter)
        .drop("partner_reach")
        .join(index, group_keys)
        .where(positional_filter)
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct unordered pairs, where ``token`` is a lower bound on the first token the two sets share."""
    endpoints = [
        greatest("probe", "partner").alias("probe"),
        least("probe", "partner").alias("partner"),
    ]
    return (
        pairs.select(*endpoints, "token")
        .groupBy("probe", "partner")
        .agg(F.min("token").alias("token"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold, as ``(high, low)`` edges."""
    enriched_pairs = pairs
    for side in ("probe", "partner"):
        side_sets = sets.toDF(side, f"{side}_size", f"{side}_tokens")
        enriched_pairs = lookup(
            enriched_pairs,
            side_sets,
            side,
            "inner",
            spread_by=["probe", "partner"],
            keys_from=pairs,
        )
    min_overlap = expr(
        f"((probe_size + partner_size) * {percent} + {99 + percent}) div {100 + percent}"
    )
    enriched_pairs = enriched_pairs.select(
        "probe",
        "partner",
        "token",
        min_overlap.alias("needed"),
        "probe_tokens",
        "partner_tokens",
    )
    return enriched_pairs.mapInArrow(_filter_similar_pairs, "high long, low long")


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (
            _iter_token_arrays(batch[name])
            for name in ("probe_tokens", "partner_tokens")
        )
        is_similar = map(
            _meets_min_overlap,
            *sides,
            batch["token"].to_numpy(),
            batch["needed"].to_pylist(),
        )
        yield batch.select(["probe", "partner"]).filter(
            np.fromiter(is_similar, bool)
        ).rename_columns(["high", "low"])


def _iter_token_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    tokens = column.values.to_numpy()
    bounds = column.offsets.to_pylist()
    return (tokens[start:end] for start, end in zip(bounds, bounds[1:]))


def _meets_min_overlap(
    one: np.ndarray, other: np.ndarray, first_token: int, needed: int
) -> bool:
    one = one[one.searchsorted(first_token) :]
    other = other[other.searchsorted(first_token) :]
    if (
        _hamming_lower_bound(one, other, _SUFFIX_FILTER_DEPTH)
        > len(one) + len(other) - 2 * needed
    ):
        return False
    return (
        np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)
        >= needed
    )


def _hamming_lower_bound(one: np.ndarray, other: np.ndarray, depth: int) -> int:
    """Compute the suffix filter's lower bound on the Hamming distance by splitting both sets at the same pivot token."""
    if depth == 0 or not len(one) or not len(other):
        return abs(len(one) - len(other))
    middle = len(other) // 2
    split_index = int(one.searchsorted(other[middle]))
    pivot_found = int(split_index < len(one) and one[split_index] == other[middle])
    left_bound = _hamming_lower_bound(one[:split_index], other[:middle], depth - 1)
    return (
        left_bound
        + 1
        - pivot_found
        + _hamming_lower_bound(
            one[split_index + pivot_found :], other[middle + 1 :], depth - 1
        )
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the offsets that delimit the texts."""
    sets = []
    for _, chunk in iter_text_slices(texts):
        tokenized = tokenize_whitespace(pc.ascii_lower(chunk))
        hashes = tokenized.hashes()
        bounds = tokenized.bounds.tolist()
        ngrams = hash_ngrams(hashes, tuple(range(words)))
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= words:
                sets.append(np.sort(ngrams[start : end - words + 1]))
            else:
                sets.append(
                    hash_ngrams(hashes[start:end], tuple(range(max(end - start, 1))))
                )
    shingles = np.concatenate(sets)
    bounds = sizes_to_bounds([len(shingle_set) for shingle_set in sets])
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def _sort_shingles_by_frequency(
    texts: pa.Table, frequency: FrequencyLookup, words: int, percent: int
) -> pa.Table:
    """Encode each text's shingles as ascending ``tokens`` whose high bits increase with document frequency.

    Shingles unique to one text would sort first and can never match, so they count only towards ``size``.
    If they fill the whole prefix, the text cannot have a near-duplicate and gets no tokens.
    """
    shingles, bounds = _build_shingle_sets(texts["text"], words)
    doc_freqs = frequency(shingles)
    text_indices = bounds_to_parent_indices(bounds)
    sizes = np.diff(bounds)
    shared_counts = np.bincount(text_indices[doc_freqs > 1], minlength=len(sizes))
    is_candidate = shared_counts * 100 >= sizes * percent
    keep_mask = (doc_freqs > 1) & is_candidate[text_indices]

    log_freq_buckets = (4 * np.log2(doc_freqs[keep_mask])).astype(np.int64)
    tokens = (log_freq_buckets << 56) | (shingles[keep_mask] >> np.uint64(8)).astype(
        np.int64
    )
    bounds = sizes_to_bounds(shared_counts * is_candidate)
    for text_index in np.flatnonzero(is_candidate):
        tokens[bounds[text_index] : bounds[text_index + 1]].sort()
    return pa.table(
        {
            "node": (texts["block"].to_numpy() << 32) + np.arange(len(sizes)),
            "text_key": texts["text_key"],
            "first_id": texts["first_id"],
            "size": sizes,
            "tokens": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens),
        }
    )
