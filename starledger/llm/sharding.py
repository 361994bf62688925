"""Sharding with a k-d tree: shards of similar byte size, each covering one bounding box in the metadata space.

Readers that filter by language, source or length range can then skip most shards. The tree is built level by
level. Exact weighted medians are computed for all nodes in a level at once, using radix selection on
order-preserving binary keys. Each step is a single aggregation that collects one row per node to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    concat,
    count,
    crc32,
    elt,
    from_json,
    get,
    lit,
    lpad,
    octet_length,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import NumericType

from starledger.llm.frames import add_group_index, text_key, text_or_empty, workspace
from starledger.operators.joins import lookup
from starledger.sources.scratch import Staging, store

_BYTES_PER_STEP = 2
_TOTAL_LANES = 1 << 15


@dataclass
class _MedianSearch:
    """Search state for a node's split key. Keys are hex; ``below`` is the total weight of keys less than ``lowest``."""

    wanted: float
    below: int = 0
    lowest: str = ""
    highest: str = "FF"
    cut: str | None = None


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
    max_group_fraction: float = 0.02,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    Pass either ``target_bytes`` per shard or the number of ``shards``. A document's size is its UTF-8 byte length
    plus one. Each node is split on whichever of the ``dimensions`` has the largest spread relative to the whole
    table: the range for numeric columns (cast to integers), otherwise the distinct count. Ties at the median are
    broken by a hash, so a skewed value is still distributed across shards. Duplicate texts are co-located with
    their first document, unless their total size exceeds ``max_group_fraction`` of a shard, in which case balance
    takes priority.

    Null text is treated as empty, and null metadata sorts first. A document larger than a shard may leave other
    shards undersized or empty. Duplicate rows share a shard but get separate slots. IDs may be null. Empty input
    returns no rows.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give some dimensions, and either a positive target_bytes or a positive number of shards"
        )
    numeric_flags = [
        isinstance(field.dataType, NumericType)
        for field in docs.select(*dimensions).schema
    ]
    axes = [
        col(name).cast("long" if is_numeric else "string")
        for name, is_numeric in zip(dimensions, numeric_flags)
    ]
    metadata_df = docs.select(
        col("doc_id").cast("long"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        text_key(text_or_empty()).alias("text_key"),
        struct(*(axis.alias(f"axis{index}") for index, axis in enumerate(axes))).alias(
            "point"
        ),
    )
    with workspace(docs.sparkSession) as staging:
        metadata_df = staging.store(metadata_df)
        total_bytes = metadata_df.agg(F.sum("size")).first()[0] or 0
        shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
        points = store(
            _with_tie_breaker(
                metadata_df, max_group_fraction * total_bytes / shards, staging
            )
        )

    # Each node is a range of shards. Its ID is its index in the level's node list.
    nodes = [range(shards)]
    assigned_df = points.withColumn("node", lit(0))
    while len(nodes) < shards:
        nodes, routed_df = _split_level(nodes, assigned_df, numeric_flags)
        # Materialise each level, or Spark inlines its routing into every expression in all later levels.
        assigned_df = store(routed_df)
    leaves = assigned_df.select(
        "doc_id", "size", "text_crc32", col("node").alias("shard")
    )
    return add_group_index(
        leaves,
        "shard",
        ["doc_id", "text_crc32"],
        "slot",
        max(_TOTAL_LANES // shards, 1),
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the documents to a new directory, partitioned by ``shard`` and sorted by ``slot``.

    Existing columns with those names are replaced. Rows with the same ID and text are all written at their first slot.
    """
    locations = assignment.groupBy("doc_id", "text_crc32").agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    df = docs.drop("shard", "slot").select(
        struct("*").alias("doc"), text_or_empty().cast("binary").alias("data")
    )
    join_condition = col("doc.doc_id").eqNullSafe(col("doc_id")) & (
        crc32("data") == col("text_crc32")
    )
    sharded_df = (
        df.join(locations, join_condition)
        .select("doc.*", "place.*")
        .repartitionByRange("shard", "slot")
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _with_tie_breaker(
    df: DataFrame, max_group_bytes: float, staging: Staging
) -> DataFrame:
    """Add a ``tie`` hash to break ties. Duplicates totalling at most ``max_group_bytes`` share one hash and point."""
    weights = df.groupBy("text_key").agg(
        count("*").alias("copies"), F.sum("size").alias("weight")
    )
    small_groups = staging.store(
        weights.where((col("copies") > 1) & (col("weight") <= max_group_bytes)).select(
            "text_key"
        )
    )
    members = lookup(df, small_groups, "text_key", "left_semi", spread_by=["doc_id"])
    canonical_docs = staging.store(
        members.groupBy("text_key").agg(F.min(struct("doc_id", "point")).alias("first"))
    )
    first = coalesce("first", struct("doc_id", "point"))
    return lookup(df, canonical_docs, "text_key", spread_by=["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        first.point.alias("point"),
        xxhash64("text_key", first.doc_id).alias("tie"),
    )


def _split_level(
    nodes: list[range], df: DataFrame, numeric_flags: list[bool]
) -> tuple[list[range], DataFrame]:
    """Split every multi-shard node in two and route the rows to the nodes of the next level."""
    extents = _compute_node_extents(df, numeric_flags)
    global_extent = extents.pop(None, None)
    split_axes = {
        node: _widest_axis(extent, global_extent) for node, extent in extents.items()
    }
    sort_keys = [
        _encode_sort_key(col(f"point.axis{i}"), is_numeric)
        for i, is_numeric in enumerate(numeric_flags)
    ]
    axis = _lookup_by_node(
        [split_axes.get(node, 0) for node in range(len(nodes))], "int"
    )
    keyed_df = df.withColumn(
        "key", concat(elt(axis + 1, *sort_keys), _to_big_endian(col("tie")))
    )

    searches = {
        node: _MedianSearch(
            wanted=extent.weight * (len(nodes[node]) // 2) / len(nodes[node])
        )
        for node, extent in extents.items()
        if len(nodes[node]) > 1
    }
    while pending := {
        node: search for node, search in searches.items() if search.cut is None
    }:
        _narrow_median_searches(keyed_df, pending, len(nodes))

    children, routes = [], []
    for node, shards in enumerate(nodes):
        routes.append(
            {
                "child": len(children),
                "cut": searches[node].cut if node in searches else "FF",
            }
        )
        mid = len(shards) // 2
        children += [shards[:mid], shards[mid:]] if mid else [shards]
    route = _lookup_by_node(routes, "struct<child:int,cut:string>")
    child_offset = (col("key") >= unhex(route.cut)).cast("int")
    return children, keyed_df.withColumn("node", route.child + child_offset).drop("key")


def _compute_node_extents(
    df: DataFrame, numeric_flags: list[bool]
) -> dict[int | None, Row]:
    """Return each node's ``weight`` and per-axis ``widths``. The ``None`` key holds those of the whole table."""
    axes = [col(f"point.axis{index}") for index in range(len(numeric_flags))]
    widths = [
        (
            F.max(axis).cast("double") - F.min(axis)
            if is_numeric
            else approx_count_distinct(xxhash64(axis)) - 1.0
        )
        for axis, is_numeric in zip(axes, numeric_flags)
    ]
    extents = df.rollup("node").agg(
        F.sum("size").alias("weight"), array(*widths).alias("widths")
    )
    return {extent.node: extent for extent in extents.collect()}


def _widest_axis(extent: Row, global_extent: Row) -> int:
    ratios = [
        (width or 0) / (global_width or 1)
        for width, global_width in zip(extent.widths, global_extent.widths)
    ]
    return ratios.index(max(ratios))


def _narrow_median_searches(
    keyed_df: DataFrame, searches: dict[int, _MedianSearch], node_count: int
) -> None:
    """Build a weighted histogram of the next two unresolved key bytes and narrow each search to its median bin."""
    states = [None] * node_count
    for node, search in searches.items():
        depth = (
            len(commonprefix([search.lowest, search.highest])) // 2 + _BYTES_PER_STEP
        )
        remaining_weight = search.wanted - search.below
        states[node] = {
            "low": search.lowest,
            "high": search.highest,
            "depth": depth,
            "rest": remaining_weight,
        }
    state = _lookup_by_node(
        states, "struct<low:string,high:string,depth:int,rest:double>"
    )

    candidates = keyed_df.where(col("key").between(unhex(state.low), unhex(state.high)))
    bins = candidates.groupBy(
        "node", substring("key", 1, state.depth).alias("bin")
    ).agg(
        F.sum("size").alias("weight"),
        F.hex(F.min("key")).alias("lowest"),
        F.hex(F.max("key")).alias("highest"),
    )
    bins = bins.withColumn(
        "before",
        F.sum("weight").over(Window.partitionBy("node").orderBy("bin")) - col("weight"),
    )
    medians = bins.where(
        (col("before") < state.rest) & (col("before") + col("weight") >= state.rest)
    )
    for median in medians.collect():
        search = searches[median.node]
        search.below, search.lowest, search.highest = (
            search.below + median.before,
            median.lowest,
            median.highest,
        )
        if median.lowest == median.highest:
            # Assign rows at the median to whichever side minimises the imbalance.
            assign_left = search.below + median.weight / 2 <= search.wanted
            search.cut = median.lowest + "00" * assign_left


def _lookup_by_node(values: list, element_type: str) -> Column:
    """Look up the element of ``values`` for each row's ``node``, using a single array literal."""
    return get(
        from_json(lit(json.dumps(values)), f"array<{element_type}>"), col("node")
    )


def _encode_sort_key(value: Column, is_numeric: bool) -> Column:
    """Encode a value as an order-preserving binary key that sorts nulls first and never starts with 0xFF."""
    if is_numeric:
        encoded = _to_big_endian(value.bitwiseXOR(lit(-(1 << 63))))
    else:
        encoded = concat(value.cast("binary"), lit(b"\x00"))
    return coalesce(concat(lit(b"\x01"), encoded), lit(b"\x00"))


def _to_big_endian(number: Column) -> Column:
    return unhex(lpad(F.hex(number), 16, "0"))
