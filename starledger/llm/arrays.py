"""Vectorised steps on the bytes and words of an Arrow batch, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 1 << 19
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit values in which every bit affects all others."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the stretch that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after another."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def cuts(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Groups of consecutive stretches that together span at most ``limit``. A longer stretch stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield first, last
        first = last


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of strings or binaries, and the bounds of each."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each stretch of ``values`` as one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = _SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts that are small enough to work on in the processor's cache, each with its first row."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    for first, last in cuts(sizes_to_bounds(sizes), limit):
        yield first, texts[first:last]


class WordSpans(NamedTuple):
    """Where the words of some texts lie in ``data``. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes += self.lengths.view(np.uint64) * HASH_MULTIPLIER
        rest = np.flatnonzero(self.lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = self.lengths[rest] - done
            hashes[rest] = mix64(
                hashes[rest]
                ^ (
                    eights[self.starts[rest] + done]
                    & _LOW_BYTE_MASKS[np.minimum(left, 8)]
                )
            )
            rest = rest[left > 8]
        for word in rest:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] :][: self.lengths[word]]
            )
        return hashes


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """The runs of anything but ASCII white space, as they are written."""
    data, bounds = _pad_texts(texts)
    return _find_word_spans(data, bounds, (data != 32) & (data - np.uint8(9) > 4))


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """The words in lower case. White space and ASCII, Latin-1 and general punctuation separate them."""
    data, bounds = _pad_texts(pc.utf8_lower(texts))
    inside = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    latin_signs = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero(data == 0xE2)
    general = general[data[general + 1] == 0x80]
    inside[
        np.concatenate(
            [latin_signs, latin_signs + 1, general, general + 1, general + 2]
        )
    ] = False
    return _find_word_spans(data, bounds, inside)


def hash_ngrams(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For each place that has room for them, one hash of the words at these ascending offsets from it."""
    places = max(len(hashes) - offsets[-1], 0)
    grams = hashes[offsets[0] :][:places].copy()
    for offset in offsets[1:]:
        grams *= HASH_MULTIPLIER
        grams += hashes[offset:][:places]
    return grams


def hash_ngrams_by_text(
    hashes: np.ndarray, owners: np.ndarray, offsets: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """The ``gram_hashes`` whose words all have the same owner, and that owner."""
    grams = hash_ngrams(hashes, offsets)
    first = owners[: len(grams)]
    whole = first == owners[offsets[-1] :]
    return grams[whole], first[whole]


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts with eight spaces after each, which keeps them apart and lets any word be read in eights."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
    )


def _find_word_spans(
    data: np.ndarray, bounds: np.ndarray, inside: np.ndarray
) -> WordSpans:
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[0::2].copy()
    return WordSpans(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, bounds)
    )
