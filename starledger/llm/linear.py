"""Sparse logistic regression on hashed text features, trained with FTRL-proximal (McMahan et al., 2013).

Examples are partitioned into shards of bounded size. Each task trains on one shard, and the resulting weights
are averaged (Mann et al., 2009). L1 regularisation leaves most weights at exactly zero, so only the non-zero ones
are emitted by each task, collected to the driver and broadcast for scoring. The hash space bounds their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from starledger.llm.arrays import find_run_bounds, iter_text_slices
from starledger.llm.frames import text_or_empty, workspace

_ROW_OVERHEAD_BYTES = 64
_HALF_BITS = np.uint64(32)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FeatureSpace:
    """A feature extractor that maps texts to ``SparseFeatures`` with ``size`` columns."""

    size: int
    extract: Callable[[pa.Array], SparseFeatures]


def count_features(rows: np.ndarray, columns: np.ndarray) -> SparseFeatures:
    """Count the occurrences of each (row, column) pair."""
    keys = (rows.astype(np.uint64) << _HALF_BITS) | columns.astype(np.uint64)
    keys.sort()
    run_bounds = find_run_bounds(keys)
    keys = keys[run_bounds[:-1]]
    return SparseFeatures(
        (keys >> _HALF_BITS).astype(np.int32),
        keys.astype(np.int32),
        np.diff(run_bounds).astype(np.float32),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Each step uses a mini-batch of ``batch_rows`` examples. Training runs for ``epochs`` passes over a shard of
    about ``shard_bytes`` of text, or longer if a small shard needs it to reach ``least_steps`` steps. Positive
    examples (label 1) are weighted by ``positive_weight``.
    """

    alpha: float
    beta: float
    l1: float
    l2: float = 0.0
    positive_weight: float = 1.0
    batch_rows: int = 16
    epochs: int = 3
    least_steps: int = 200
    shard_bytes: int = 16 << 20

    def learn(
        self, space: FeatureSpace, texts: pa.ChunkedArray, labels: np.ndarray
    ) -> np.ndarray:
        """Fit and return the weights for one shard. The last weight is the intercept, which has no L1 penalty."""
        batches = []
        for start in range(0, len(labels), self.batch_rows):
            batch_slice = slice(start, start + self.batch_rows)
            rows, columns, values = space.extract(texts[batch_slice])
            active_columns, inverse = np.unique(columns, return_inverse=True)
            batches.append(
                (
                    labels[batch_slice],
                    rows.astype(np.uint16),
                    inverse.astype(np.int32),
                    values,
                    active_columns,
                )
            )

        z, n = np.zeros(
            (2, space.size + 1), np.float32
        )  # Sums of adjusted and squared gradients, as in the paper.
        for step in range(max(self.epochs * len(batches), self.least_steps)):
            targets, rows, inverse, values, active_columns = batches[
                step % len(batches)
            ]
            active_columns = np.append(active_columns, space.size)
            active_z = z[active_columns]
            sqrt_n = np.sqrt(n[active_columns])
            weights = self._weights(active_z, sqrt_n)
            errors = (
                sigmoid(
                    np.bincount(rows, weights[inverse] * values, len(targets))
                    + weights[-1]
                )
                - targets
            )
            errors *= 1 + (self.positive_weight - 1) * targets
            gradient = np.bincount(
                inverse, errors[rows] * values, len(active_columns)
            ).astype(np.float32)
            gradient[-1] = errors.sum()
            updated_n = sqrt_n * sqrt_n + gradient * gradient
            z[active_columns] = (
                active_z
                + gradient
                - (np.sqrt(updated_n) - sqrt_n) / self.alpha * weights
            )
            n[active_columns] = updated_n
        return self._weights(z, np.sqrt(n))

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights by soft-thresholding: a feature weight is zero if ``abs(z) <= l1``."""
        numerator = z.clip(-self.l1, self.l1) - z
        numerator[-1] = -z[-1]
        return numerator / ((self.beta + sqrt_n) / self.alpha + self.l2)


@dataclass(frozen=True)
class LinearModel:
    """A logistic model stored as non-zero ``weights`` and their ``columns``. Column ``space.size`` is the intercept."""

    space: FeatureSpace
    columns: np.ndarray
    weights: np.ndarray

    def probability(self, spark: SparkSession) -> Column:
        """Return the predicted probability of label 1 for the ``text`` column. Null text is treated as empty."""
        space = self.space
        model_broadcast = spark.sparkContext.broadcast((self.columns, self.weights))

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(space.size + 1, np.float32)
            weights[model_broadcast.value[0]] = model_broadcast.value[1]
            for texts in batches:
                margins = np.full(len(texts), weights[-1], np.float64)
                for start, text_slice in iter_text_slices(texts):
                    rows, columns, values = space.extract(text_slice)
                    margins[start : start + len(text_slice)] += np.bincount(
                        rows, weights[columns] * values, len(text_slice)
                    )
                yield pa.array(sigmoid(margins))

        return score(make_valid_utf8(text_or_empty()))


def train(
    examples_df: DataFrame, space: FeatureSpace, config: FtrlConfig
) -> LinearModel:
    """Fit a model to the ``text`` and ``label`` (a probability) columns. With no examples, the model predicts 0.5.

    Texts are deduplicated and their labels averaged, so that a repeated text cannot dominate training or skew a
    shard. Shard assignment and row order are derived from a hash of the text, which makes training reproducible.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        weights = config.learn(space, shard["text"], shard["label"].to_numpy())
        columns = np.flatnonzero(weights)
        return pa.table(
            {
                "column": columns,
                "weight": weights[columns].astype(np.float64) * len(shard),
            }
        )

    deduped_df = examples_df.groupBy(
        make_valid_utf8(text_or_empty()).alias("text")
    ).agg(avg("label").alias("label"))
    with workspace(examples_df.sparkSession) as staging:
        deduped_df = staging.store(
            deduped_df.withColumns(
                {"draw": xxhash64("text"), "size": octet_length("text")}
            )
        )
        n_examples, total_bytes = deduped_df.agg(
            count("*"), F.sum(col("size") + _ROW_OVERHEAD_BYTES)
        ).first()
        n_shards = math.ceil((total_bytes or 1) / config.shard_bytes)
        # Partition by id: hash partitioning so few keys would put several shards in one task and leave cores idle.
        sharded_df = deduped_df.withColumn(
            "shard", pmod("draw", lit(n_shards)).cast("int")
        ).repartitionById(n_shards, "shard")
        shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
            train_shard, "column long, weight double"
        )
        avg_weights = (
            shard_weights_df.groupBy("column")
            .agg((F.sum("weight") / max(n_examples, 1)).alias("weight"))
            .toArrow()
        )
    avg_weights = avg_weights.sort_by("column")
    return LinearModel(
        space,
        avg_weights["column"].to_numpy(),
        avg_weights["weight"].to_numpy().astype(np.float32),
    )
