"""Sequence packing by power-of-two decomposition, without padding or mixing documents (Pouransari et al., 2024).

Each document is split according to the binary representation of its token count. Every chunk is a separate
training sequence. Sequences are bucketed by length, and each batch is drawn from a single bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, make_valid_utf8
from tokenizers import Tokenizer

from starledger.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    iter_text_slices,
)
from starledger.llm.frames import add_group_index, text_or_empty
from starledger.sources.scratch import store

_BATCH_BYTES = 8 << 20
_WORDS_PER_CALL = 2048
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 128
_SPACING_PROBE = "  Spacing, it's\tsaid,\n\nmatters 42 times. "


def split_into_sequences(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into sequences with power-of-two lengths.

    Sequences of ``max_length`` come first, followed by the remainder in descending length. Returns ``doc_id``,
    ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32). The driver reads ``tokenizer_path``,
    a ``tokenizers`` JSON file, and broadcasts it.

    Null or empty text yields the single sequence ``[end_id]``. Text is never truncated. Duplicate rows are each
    packed, and document ids, including nulls, are passed through. Empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    # Workers reuse broadcast values across tasks, so store the parsed tokenizer and its word cache in the value.
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = _Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            for start, texts in iter_text_slices(batch["text"], _BATCH_BYTES):
                token_ids, bounds = tokenizer_broadcast.value["encoder"].encode(texts)
                doc_lengths = np.diff(bounds) + 1
                yield _build_sequence_batch(
                    batch["doc_id"][start:],
                    np.insert(token_ids, bounds[1:], end_id),
                    doc_lengths,
                    max_length,
                )

    texts_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket(
    sequences_df: DataFrame, batch_tokens: int = 1 << 19, lanes: int = 4096
) -> DataFrame:
    """Number the sequences in each ``length`` bucket in a deterministic pseudorandom order.

    Adds ``sequence_id``, unique across buckets, and ``batch``, zero-based within each bucket. Every batch except
    a bucket's last holds ``batch_tokens`` tokens. Other columns, such as the token ids or their digest, are
    preserved. Each bucket is sorted in ``lanes`` sub-partitions; their number does not affect the result.
    """
    materialized_df = store(sequences_df.drop("sequence_id", "batch"))
    indexed_df = add_group_index(
        materialized_df, "length", ["doc_id", "start"], "sequence_id", lanes
    )
    return indexed_df.withColumns(
        {
            "sequence_id": col("sequence_id") * 32 + bit_count(col("length") - 1),
            "batch": expr(f"sequence_id div greatest({batch_tokens} div length, 1)"),
        }
    )


def write_buckets(sequences_df: DataFrame, output_dir: str) -> None:
    """Write bucketed sequences to a new Parquet directory, partitioned by length and sorted in training order."""
    sorted_df = sequences_df.repartitionByRange("length", "batch").sortWithinPartitions(
        "length", "sequence_id"
    )
    sorted_df.write.partitionBy("length").parquet(output_dir)


def _build_sequence_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] &= 1
    sequence_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    bounds = sizes_to_bounds(sequence_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": bounds[:-1] - sizes_to_bounds(doc_lengths)[doc_indices],
            "length": sequence_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(token_ids, bounds),
        }
    )


class _Encoder:
    """Encodes texts as token ids, caching the result for each distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self.drops_spacing = self._ids(_SPACING_PROBE) == per_word_ids
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.drops_spacing:
            encoded = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
            return np.concatenate(encoded), sizes_to_bounds(
                [len(token_ids) for token_ids in encoded]
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        token_bytes, word_bounds = flatten_bytes(
            self._words_as_ids(distinct_words).take(dict_encoded.indices)
        )
        return token_bytes.view("<u4"), word_bounds[words.offsets.to_numpy()] // 4

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _words_as_ids(self, words: np.ndarray) -> pa.Array:
        encoded = list(map(self.known.get, words))
        cache_misses = [
            index for index, token_bytes in enumerate(encoded) if token_bytes is None
        ]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            batch_words = [word.decode() for word in words[indices]]
            encoding = self.tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            token_bytes = np.array(encoding.ids, "<u4").tobytes()
            bounds = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(indices) + 1))
            ).tolist()
            for index, start, end in zip(indices, bounds, bounds[1:]):
                encoded[index] = token_bytes[start:end]
            # Frequent words appear early, so stop inserting once the cache is full instead of evicting entries.
            if self.known_bytes < _CACHE_BYTES:
                self.known.update((words[index], encoded[index]) for index in indices)
                self.known_bytes += 2 * len(token_bytes) + _CACHE_ENTRY_BYTES * len(
                    indices
                )
        return pa.array(encoded, pa.large_binary())
