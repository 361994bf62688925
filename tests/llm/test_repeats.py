import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm.queries import repeated_passages
from starledger.llm.repeats import remove_duplicate_substrings
from starledger.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_prose,
)


def reference_removal(rows, window_size):
    """Remove duplicate substrings by counting every byte window. Yield (ID, length, removed spans, remaining bytes)."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = True
        spans = tuple(
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_reference_removal(spark, rows, window_size, **options):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), window_size, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(reference_removal(rows, window_size))
    assert all(
        row.text.replace("�", "") == row.kept.decode(errors="ignore")
        for row in result_rows
    )


def test_matches_reference_on_repeated_passages_near_duplicates_and_edge_cases(spark):
    passage = generate_prose(1, 200).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"({passage[:199]})"),
    ]
    rows += [
        (4, passage[300:400]),
        (5, passage[400:500]),
        (6, passage[300:500]),
        (7, "z" * 200),
        (8, "q" * 201),
    ]
    rows += [
        (9, f"é{passage[600:850]}ñ"),
        (10, f"ũ{passage[600:850]}ò"),
        (11, "abc" * 90),
    ]
    rows += [
        (100 + n, replace_random_words(generate_prose(2, 300), n, 6)) for n in range(40)
    ]
    assert_matches_reference_removal(spark, rows, 200, block_bytes=30_000)


def test_splitting_skewed_groups_does_not_change_result(spark, without_broadcast):
    rows = [
        (
            n,
            f"{generate_prose(n, 40)} {generate_prose(0, 20 + n % 30)} {generate_prose(n + 100, 40)}",
        )
        for n in range(1, 60)
    ]
    assert_matches_reference_removal(spark, rows, 200, crowd=3)


def test_matches_reference_on_short_windows_over_binary_alphabet(spark):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(150)]
    assert_matches_reference_removal(spark, rows, 16, crowd=40)


def test_repeated_passages_returns_counts_and_hash_of_remaining_bytes(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    reference = reference_removal(list(zip(table["doc_id"], table["text"])), 200)
    expected = [
        (i, n, n - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for i, n, spans, remaining in reference
    ]
    assert sorted(
        map(tuple, repeated_passages(spark, str(data_root / "sf0.001")).collect())
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=60)
@given(st.text("ab\x00", min_size=1, max_size=70))
def test_suffixes_are_sorted_in_byte_order(text):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp_array = sort_suffixes(
        data, starts, len(text) - starts, np.array([0, len(text)])
    )
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    for previous, suffix, length in zip(suffixes, suffixes[1:], lcp_array[1:]):
        assert (
            previous[:length] == suffix[:length]
            and previous[: length + 1] != suffix[: length + 1]
        )


def test_hash_collision_is_detected_and_retried_with_next_base():
    # With base 1, a hash is the sum of the bytes, so "ba" and "ab" collide.
    sort_args = (
        np.frombuffer(b"baab", np.uint8),
        np.array([0, 2]),
        np.array([2, 2]),
        np.array([0, 2]),
    )
    with pytest.raises(ArithmeticError):
        sort_suffixes(*sort_args, bases=[1])
    assert [array.tolist() for array in sort_suffixes(*sort_args, bases=[1, 257])] == [
        [1, 0],
        [0, 0],
    ]
