"""Range partitioning with bounded partition sizes, and partition-local joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from starledger.operators.joins import fits_broadcast
from starledger.operators.shuffles import join_in_partitions

# Joining and sorting this many rows takes a few hundred megabytes per task.
ROWS_PER_TASK = 500_000

# Spark numbers part files with five digits, so with more files their names would sort out of order.
_MAX_RANGES = 100_000

_SAMPLES_PER_RANGE = 400
_MAX_SAMPLES = 2_000_000


def task_count(rows: DataFrame, row_count: int) -> int:
    """Return a task count that uses every core and limits each task to about ``ROWS_PER_TASK`` rows."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )


def range_partitioned_join(
    rows: DataFrame, order_by: Sequence[Column | str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Range-partition ``rows`` on ``order_by`` and left-join each table on its join key.

    The rows are shuffled once, before the joins. If a table is too large to broadcast, each partition receives
    one copy of only the rows it references. A task therefore holds no more keys than rows, regardless of table
    size or key skew. ``rows`` is scanned multiple times.
    """
    ranged, num_ranges = _assign_range_ids(rows, order_by)
    small_tables = {
        key: table for key, table in tables.items() if fits_broadcast(table)
    }
    tagged_tables = {
        key: _tag_rows_with_ranges(table, key, ranged)
        for key, table in tables.items()
        if key not in small_tables
    }
    joined = join_in_partitions(ranged, tagged_tables, num_ranges, "_range")
    for key, table in small_tables.items():
        joined = joined.join(broadcast(table), key, "left")
    return joined


def _assign_range_ids(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the rows with a ``_range`` ID column, along with the number of ranges.

    Bounds are estimated from a sample, which only affects partition balance. Unlike with ``repartitionByRange``,
    they are fixed, so a row's range can be computed without a shuffle.
    """
    row_count, key = rows.count(), struct(*order_by)
    num_ranges = min(max(task_count(rows, row_count), 2), _MAX_RANGES)
    sample_size = min(_SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLES)
    bounds = _compute_range_bounds(
        rows.select(key.alias("key")).sample(
            sample_size / max(row_count, sample_size), seed=0
        ),
        num_ranges,
    )

    # Binary search over the bounds, resolving one bit of the range ID per step.
    ranged = rows.withColumns({"_key": key, "_range": lit(0)})
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = col("_range") + (1 << bit)
        meets_lower_bound = get(bounds, candidate_id - 1) <= col("_key")
        ranged = ranged.withColumn(
            "_range", when(meets_lower_bound, candidate_id).otherwise(col("_range"))
        )
    return ranged.drop("_key"), num_ranges


def _tag_rows_with_ranges(table: DataFrame, key: str, ranged: DataFrame) -> DataFrame:
    """Add a ``_range`` array of the ranges that reference each row's key. Range IDs are shuffled as 64-bit masks."""
    range_masks = ranged.groupBy(key, expr("_range - _range % 64 AS _first")).agg(
        expr("bit_or(shiftleft(1L, _range % 64)) AS _bits")
    )
    range_ids = expr(
        "filter(sequence(_first, _first + 63), _n -> getbit(_bits, _n - _first) = 1) AS _range"
    )
    return range_masks.join(table.hint("merge"), key).select(range_ids, *table.columns)


def _compute_range_bounds(sample: DataFrame, num_ranges: int) -> Column:
    """Return a constant array of the boundary keys that split the sample into ``num_ranges`` equal parts."""
    sorted_keys = sample.agg(sort_array(collect_list("key")).alias("keys"))
    nth_bound = f"get(keys, int(n * size(keys) div {num_ranges}))"
    bounds = sorted_keys.selectExpr(
        f"transform(sequence(1L, {num_ranges - 1}L), n -> {nth_bound}) AS cuts"
    )
    (bounds_json,) = bounds.select(to_json("cuts")).first()
    return from_json(lit(bounds_json), bounds.schema["cuts"].dataType)
