"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, shiftrightunsigned, xxhash64

from starledger.llm.arrays import (
    hash_ngrams_by_text,
    bounds_to_parent_indices,
    tokenize_normalized,
)
from starledger.llm.linear import (
    SparseFeatures,
    FeatureSpace,
    FtrlConfig,
    LinearModel,
    count_features,
    train,
)

_STEM_BYTES = 4

# One entry per feature type: (token form, token offsets, bits in its dedicated hash range, feature value).
# A lower value raises the effective L1 penalty, so word pairs are selected only when unigrams are insufficient.
_NGRAM_SPECS = (
    ("word", (0,), 21, 1.0),
    ("stem", (0,), 19, 1.0),
    ("word", (0, 1), 20, 0.5),
    ("word", (0, 2), 20, 0.5),
)
_FEATURE_OFFSETS = np.cumsum([0] + [1 << bits for _, _, bits, _ in _NGRAM_SPECS])

LEARNER = FtrlConfig(alpha=4.0, beta=4.0, l1=8.0, positive_weight=3.0, epochs=4)


def _extract_ngram_features(texts: pa.Array) -> SparseFeatures:
    """Extract n-gram presence features, without length normalisation so that long texts do not dilute toxic terms.

    Word stems are included so that learned weights generalise across inflections.
    """
    words = tokenize_normalized(texts)
    hashes = {
        "word": words.hashes(),
        "stem": words._replace(lengths=words.lengths.clip(max=_STEM_BYTES)).hashes(),
    }
    text_indices = bounds_to_parent_indices(words.bounds)
    feature_blocks = []
    for (form, token_offsets, bits, value), column_offset in zip(
        _NGRAM_SPECS, _FEATURE_OFFSETS.tolist()
    ):
        ngram_hashes, rows = hash_ngrams_by_text(
            hashes[form], text_indices, token_offsets
        )
        rows, columns, _ = count_features(rows, ngram_hashes >> np.uint64(64 - bits))
        feature_blocks.append(
            (rows, columns + column_offset, np.full(len(rows), value, np.float32))
        )
    return SparseFeatures(*map(np.concatenate, zip(*feature_blocks)))


NGRAM_FEATURE_SPACE = FeatureSpace(int(_FEATURE_OFFSETS[-1]), _extract_ngram_features)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    config: FtrlConfig = LEARNER,
) -> LinearModel:
    """Train a model to predict ``labels.toxic``, using only the text of the labelled documents as features.

    At most ``max_examples`` labels are sampled by id hash, and only that sample is broadcast. Labels with a null
    id, a null value or no matching document are ignored. Duplicate labels for an id are averaged.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("toxic").alias("label"))
    # Pre-filter so that the final top-N does not collect ``max_examples`` rows from every partition.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    sampled = (
        valid_labels.where(sample_key * valid_labels.count() < 2 * max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    return train(
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id"),
        NGRAM_FEATURE_SPACE,
        config,
    )


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` for each row of ``docs``.

    Null or empty text is scored from the intercept alone. Text is never truncated, and identical texts get the
    same score. Null and duplicate ids are passed through unchanged. Empty input returns no rows.
    """
    return docs.select("doc_id", model.probability(docs.sparkSession).alias("score"))
