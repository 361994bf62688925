"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starledger.operators.joins import lookup
from starledger.sources.scratch import store

_BANDS = 1024


def stratified_sample(
    df: DataFrame, stratum: Column, key: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly k = ceil(n / ``one_in``) rows from each stratum of n rows, with ``sample_weight`` n / k.

    The k rows with the lowest hashes of the unique ``key`` are selected, so the sample does not
    depend on row order. To avoid sorting a whole stratum, hashes are counted in narrow buckets. Buckets
    below the k-th hash are selected in full, and only the bucket containing it needs to be ranked.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # The narrow buckets span twice the expected range of selected hashes; an overflow bucket holds the rest.
    bucket_width = min(2**63 - 1, 2**64 // one_in) // _BANDS
    hashed = df.withColumns(
        {
            "_stratum": struct(stratum.alias("value")),
            "_ticket": shiftrightunsigned(xxhash64(lit(seed), key), 1),
        }
    ).withColumn("_band", expr(f"least(_ticket div {bucket_width}, {_BANDS})"))

    quotas = store(_compute_stratum_quotas(hashed, one_in))
    candidates = lookup(hashed, quotas, "_stratum", "inner", spread_by=[key]).where(
        "_band <= _last_band"
    )
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_band").orderBy("_ticket", key)
    )
    sampled = candidates.withColumn("_place", row_number).where(
        "_band < _last_band OR _place <= _places"
    )
    return sampled.select(*df.columns, "sample_weight")


def _compute_stratum_quotas(hashed: DataFrame, one_in: int) -> DataFrame:
    """Return each stratum's cutoff bucket, the number of rows to take from it (``_places``), and the sample weight."""
    stratum_window = Window.partitionBy("_stratum")
    bucket_counts = (
        hashed.groupBy("_stratum", "_band")
        .agg(count("*").alias("size"))
        .withColumn("n", F.sum("size").over(stratum_window))
        .withColumn("k", expr(f"(n + {one_in - 1}) div {one_in}"))
        .withColumn(
            "below", F.sum("size").over(stratum_window.orderBy("_band")) - col("size")
        )
    )
    return bucket_counts.where("below < k AND k <= below + size").selectExpr(
        "_stratum",
        "_band AS _last_band",
        "k - below AS _places",
        "n / k AS sample_weight",
    )
