"""Small test corpora. All texts, numbers and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "text_key",
    "size",
    "score",
    "kept",
    "shard",
    "lane",
    "node",
    "_slice",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ér ñu".split()
_SHORT_WORDS = "the of and to in a is it".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate prose-like text that mixes stop words with longer words, split into sentences and lines."""
    rng = random.Random(-seed)
    tokens = [
        rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else word
        for word in words(seed, num_words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


# Null, empty, blank, short, non-ASCII, very long and duplicate texts, a duplicate row, and null and boundary ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "x"),
    (9005, "Ünï çödé 漢字 😀 \x00 İ K é"),
    (9006, generate_prose(9006, 30_000)),
    (9007, "y" * 5000),
    (9008, generate_prose(9008)),
    (9008, generate_prose(9008)),
    (9009, generate_prose(9008)),
    (None, generate_prose(9010)),
    (None, None),
    (-(2**63), generate_prose(9011)),
    (2**63 - 1, "one two three"),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding conflicting column names. Metadata defaults to null."""
    arrays = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    arrays |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(arrays | columns)).coalesce(3)
