"""Ranks and running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starledger.sources.scratch import store

# For each running aggregate, the function that merges partial results from preceding blocks and the current block.
_COMBINE = {
    "min": least,
    "max": greatest,
    "sum": lambda left, right: zeroifnull(left) + zeroifnull(right),
}
_BLOCK_BITS = 16


def top_n_by_sales(totals: DataFrame, n: int, within: Sequence[str] = ()) -> DataFrame:
    """Return the rows with ``sales_rank`` at most ``n``, ranked by descending ``gross_sales`` and including ties.

    Because the rank is compared with a constant, Spark applies the top-N limit in each task
    before the shuffle, so no single task has to process an entire group.
    """
    rank = F.rank().over(Window.partitionBy(*within).orderBy(desc("gross_sales")))
    return totals.withColumn("sales_rank", rank).where(col("sales_rank") <= n)


def rank_sales_totals(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``sales_rank`` and ``cumulative_sales`` for each distinct ``gross_sales`` value in a group.

    The rank is 1 plus the number of rows with higher sales; the cumulative sum covers equal and higher sales.
    A plain window would sort an entire group in one task. Instead, the values are range-partitioned,
    each range is aggregated independently, and offsets are computed from one summary row per range.
    """
    value_totals = totals.groupBy(*within, "gross_sales").agg(
        count("*").alias("_rows"), F.sum("gross_sales").alias("_sum")
    )
    # Range bounds are sampled. Materialize the rows so that both uses below see the same partitioning.
    ranged = store(
        value_totals.repartitionByRange(*within, desc("gross_sales")).withColumn(
            "_range", struct(*within, spark_partition_id().alias("number"))
        )
    )

    preceding_ranges = (
        Window.partitionBy(*[f"_range.{name}" for name in within])
        .orderBy("_range.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"))
        .select(
            "_range",
            coalesce(F.sum("_rows").over(preceding_ranges), lit(0)).alias(
                "_rows_before"
            ),
            coalesce(F.sum("_sum").over(preceding_ranges), lit(0)).alias("_sum_before"),
        )
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(desc("gross_sales"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged.join(offsets, "_range").select(
        *within,
        "gross_sales",
        (
            col("_rows_before") + F.sum("_rows").over(running_window) - col("_rows") + 1
        ).alias("sales_rank"),
        (col("_sum_before") + F.sum("_sum").over(running_window)).alias(
            "cumulative_sales"
        ),
    )


def with_preceding_aggregates(
    df: DataFrame, key: str, order_by: Column, **aggregates: tuple[str, Column]
) -> DataFrame:
    """Add a running ``min``, ``max`` or ``sum`` per key, excluding the current row. ``order_by`` must be a unique integer.

    Each key's rows are processed in blocks of consecutive ``order_by`` values, then combined via one row per block.
    """

    def preceding_window(*partition_by: str) -> WindowSpec:
        return Window.partitionBy(*partition_by).rowsBetween(
            Window.unboundedPreceding, -1
        )

    with_blocks = df.withColumn("_block", shiftright(order_by, _BLOCK_BITS))
    agg_exprs = {
        name: call_function(func, value) for name, (func, value) in aggregates.items()
    }
    block_totals = with_blocks.groupBy(key, "_block").agg(
        *[aggregate.alias(name) for name, aggregate in agg_exprs.items()]
    )
    preceding_blocks = preceding_window(key).orderBy("_block")
    preceding_rows = preceding_window(key, "_block").orderBy(order_by)
    prefix_aggs = {
        name: call_function(func, col(name)).over(preceding_blocks)
        for name, (func, _) in aggregates.items()
    }
    combined = {
        name: _COMBINE[func](name, agg_exprs[name].over(preceding_rows))
        for name, (func, _) in aggregates.items()
    }
    return (
        with_blocks.join(block_totals.withColumns(prefix_aggs), [key, "_block"])
        .withColumns(combined)
        .drop("_block")
    )
