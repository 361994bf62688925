"""A quality classifier that needs no human labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each heuristic's accuracy from
how they agree over the whole corpus (Dawid and Skene, 1979; Ratner et al., 2016). The posterior labels then
train a linear scorer on hashed features, which also decides where the heuristics are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exists,
    exp,
    expr,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starledger.llm.arrays import (
    WordSpans,
    hash_ngrams,
    hash_ngrams_by_text,
    mix64,
    bounds_to_parent_indices,
    iter_text_slices,
    tokenize_whitespace,
)
from starledger.llm.frames import text_or_empty
from starledger.llm.linear import (
    SparseFeatures,
    FeatureSpace,
    FtrlConfig,
    LinearModel,
    sigmoid,
    count_features,
    train,
)

GOOD, JUNK = 1, -1

# Each labeller casts its vote where its SQL condition on the signals holds, and otherwise abstains.
LABELLING_FUNCTIONS = {
    "plain_and_varied": (GOOD, "plain > 0.8 AND stutter < 0.25"),
    "sentence_rhythm": (
        GOOD,
        "sentence_ends BETWEEN 0.02 AND 0.4 AND plain > 0.7 AND echo < 0.5",
    ),
    "function_words": (
        GOOD,
        "short_plain BETWEEN 0.1 AND 0.7 AND plain > 0.7 AND echo < 0.5",
    ),
    "fresh_phrasing": (GOOD, "echo < 0.2 AND plain > 0.7"),
    "few_plain_words": (JUNK, "plain < 0.6"),
    "symbol_noise": (JUNK, "symbols > 0.25"),
    "shouting": (JUNK, "capitals > 0.5"),
    "trailing_marks": (JUNK, "double_marks > 0.3"),
    "no_function_words": (JUNK, "words >= 30 AND short_plain < 0.03"),
    "stutter": (JUNK, "stutter > 0.3"),
    "looping": (JUNK, "echo > 0.7"),
    "tiny_vocabulary": (JUNK, "words >= 30 AND vocabulary * sqrt(words) < 2"),
}

LEARNER = FtrlConfig(alpha=2.0, beta=0.1, l1=0.05, shard_bytes=4 << 20)

# ``words`` is a count. The other signals are shares of it.
_SIGNAL_NAMES = "words plain short_plain sentence_ends capitals symbols double_marks stutter echo vocabulary".split()

# Before any evidence, a labeller counts as right in 8 of 10 votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 8.0, 10.0
_HASH_BITS = 18

_LOWER, _UPPER, _DIGIT, _STOP, _MARK, _SYMBOL, _FOREIGN = (1 << bit for bit in range(7))
_BYTE_KINDS = np.full(256, _SYMBOL, np.uint8)
_BYTE_KINDS[list(b" \t\n\v\f\r")] = 0
_BYTE_KINDS[ord("a") : ord("z") + 1] = _LOWER
_BYTE_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_KINDS[list(b".!?")] = _STOP
_BYTE_KINDS[list(b",;:'\"()-")] = _MARK
_BYTE_KINDS[128:] = _FOREIGN


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each labeller, and the scorer that their posterior labels trained."""

    accuracies: dict[str, float]
    scorer: LinearModel


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, tuple[int, str]] = LABELLING_FUNCTIONS,
    max_examples: int = 20_000,
    learner: FtrlConfig = LEARNER,
) -> QualityModel:
    """Fit the label model to the votes on all documents, then the scorer to its posterior labels.

    The driver sees only how often each pattern of votes occurs: at most ``2 ** len(labellers)`` rows. The scorer
    learns from about ``max_examples`` distinct texts at most, drawn by a hash from those with a vote.
    """
    if not 0 < len(labellers) <= 20:
        raise ValueError("Give between 1 and 20 labellers")
    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    patterns = _with_votes(texts, labellers).groupBy("votes").count().collect()
    patterns.sort()
    counts = np.array([count for _, count in patterns], float)
    accuracies = estimate_accuracies(
        np.array([votes for votes, _ in patterns]).reshape(-1, len(labellers)), counts
    )

    draw = shiftrightunsigned(xxhash64(lit("sample"), "text"), 11) / float(1 << 53)
    drawn = _with_votes(texts.where(draw * counts.sum() < max_examples), labellers)
    odds = np.log(accuracies / (1 - accuracies)).tolist()
    margin = sum(col("votes")[index] * weight for index, weight in enumerate(odds))
    examples = drawn.where(exists("votes", lambda vote: vote != 0)).withColumn(
        "label", 1 / (1 + exp(-margin))
    )
    return QualityModel(
        dict(zip(labellers, accuracies.tolist())),
        train(examples, SHAPE_FEATURE_SPACE, learner),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """``doc_id``, the probability ``score`` of good quality, and ``kept`` from ``threshold`` up, for each row.

    A null, empty or blank text scores 0. A text of any length is read whole. Equal texts score alike, and ids,
    null or repeated, are only passed through. An empty table gives no rows.
    """
    scored = docs.select("doc_id", _quality_score(docs, model).alias("score"))
    return scored.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that ``score_quality`` keeps, with all their columns."""
    return docs.where(_quality_score(docs, model) >= threshold)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
) -> np.ndarray:
    """Each labeller's chance of being right when it votes, from the patterns of ``votes`` and their ``counts``.

    Both classes are taken as equally likely and no labeller as worse than chance. Otherwise "everything is
    good, and every warning is wrong" would explain one-sided labellers best.
    """
    cast = counts @ (votes != 0)
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(1000):
        good = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        right = (counts * good) @ (votes == GOOD) + (counts * (1 - good)) @ (
            votes == JUNK
        )
        earlier = accuracies
        accuracies = ((right + _PRIOR_RIGHT) / (cast + _PRIOR_VOTES)).clip(0.5, 0.999)
        if np.abs(accuracies - earlier).max() < tolerance:
            break
    return accuracies


def _quality_score(docs: DataFrame, model: QualityModel) -> Column:
    return when(
        text_or_empty().rlike(r"\S"), model.scorer.probability(docs.sparkSession)
    ).otherwise(0.0)


def _with_votes(
    texts: DataFrame, labellers: Mapping[str, tuple[int, str]]
) -> DataFrame:
    @arrow_udf(", ".join(f"{name} double" for name in _SIGNAL_NAMES))
    def signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = np.concatenate(
                [_compute_signals(part) for _, part in iter_text_slices(batch)], axis=1
            )
            yield pa.StructArray.from_arrays(list(columns), _SIGNAL_NAMES)

    votes = array(
        *(
            when(expr(condition), vote).otherwise(0)
            for vote, condition in labellers.values()
        )
    )
    # Marked so, the signals are computed once rather than again for a later filter on the votes.
    measured = texts.select(
        "text", signals.asNondeterministic()("text").alias("signals")
    )
    return measured.select("text", "signals.*").select("text", votes.alias("votes"))


class _WordShapes:
    """What each word of some texts looks like, and whether it repeats what came before."""

    def __init__(self, words: WordSpans):
        self.hashes = words.hashes()
        self.owners = bounds_to_parent_indices(words.bounds)
        self.lengths = words.lengths
        kinds = _BYTE_KINDS.take(words.data)
        self.kinds = np.bitwise_or.reduceat(kinds, words.starts)
        self.last = kinds[words.starts + words.lengths - 1]
        self.before_last = kinds[words.starts + words.lengths - 2]
        self.stutter = np.zeros(len(self.hashes), bool)
        self.stutter[1:] = (self.hashes[1:] == self.hashes[:-1]) & (
            self.owners[1:] == self.owners[:-1]
        )
        self.echo = np.zeros(len(self.hashes), bool)
        triples = np.flatnonzero(
            self.owners[2:] == self.owners[: max(len(self.owners) - 2, 0)]
        )
        self.echo[triples + 2] = _flag_repeated_hashes(
            hash_ngrams(self.hashes, (0, 1, 2))[triples], self.owners[triples]
        )


def _flag_repeated_hashes(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether the same owner has the same hash at an earlier place."""
    place_bits = np.uint64(max(len(hashes).bit_length(), 20))
    tagged = (hashes + mix64(owners.view(np.uint64))) >> place_bits << place_bits
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    later = tagged[1:][(tagged[1:] ^ tagged[:-1]) >> place_bits == 0]
    seen = np.zeros(len(hashes), bool)
    seen[later ^ (later >> place_bits << place_bits)] = True
    return seen


def _compute_signals(texts: pa.Array) -> np.ndarray:
    words = tokenize_whitespace(texts)
    shapes = _WordShapes(words)
    marks = _STOP | _MARK | _SYMBOL
    capitals = (shapes.kinds & (_UPPER | _LOWER) == _UPPER) & (shapes.lengths > 2)
    plain = (
        (shapes.kinds & (_LOWER | _UPPER | _FOREIGN) > 0)
        & (shapes.kinds & (_SYMBOL | _DIGIT) == 0)
        & ~capitals
    )
    flags = {
        "plain": plain,
        "short_plain": plain & (shapes.lengths <= 3),
        "sentence_ends": plain & (shapes.last == _STOP),
        "capitals": capitals,
        "symbols": shapes.kinds & _SYMBOL > 0,
        "double_marks": (shapes.last & marks > 0) & (shapes.before_last & marks > 0),
        "stutter": shapes.stutter,
        "echo": shapes.echo,
        "vocabulary": ~_flag_repeated_hashes(shapes.hashes, shapes.owners),
    }
    sizes = np.diff(words.bounds)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(flags[name]), words.bounds))
        for name in _SIGNAL_NAMES[1:]
    ]
    return np.stack([sizes, *(count / np.maximum(sizes, 1) for count in counts)])


def _extract_shape_features(texts: pa.Array) -> SparseFeatures:
    """Words, their shapes and pairs of shapes, each valued by the square root of its share of the text."""
    words = tokenize_whitespace(texts)
    shapes = _WordShapes(words)
    looks = shapes.kinds.astype(np.uint64) << np.uint64(8) | shapes.last
    repeats = np.uint64(1 << 16) + shapes.stutter + np.uint64(2) * shapes.echo
    pairs, pair_owners = hash_ngrams_by_text(mix64(looks), shapes.owners, (0, 1))
    tokens = np.concatenate([shapes.hashes, mix64(looks), mix64(repeats), pairs])
    owners = np.concatenate([shapes.owners, shapes.owners, shapes.owners, pair_owners])
    rows, columns, counts = count_features(owners, tokens >> np.uint64(64 - _HASH_BITS))
    return SparseFeatures(
        rows, columns, np.sqrt(counts / np.diff(words.bounds).astype(np.float32)[rows])
    )


SHAPE_FEATURE_SPACE = FeatureSpace(1 << _HASH_BITS, _extract_shape_features)
