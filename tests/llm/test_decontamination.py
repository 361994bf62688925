import random
from collections import Counter

import pytest

from starledger.llm.decontamination import (
    OverlapThreshold,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from starledger.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_prose,
    words,
)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def reference_overlap(text, item):
    """Scan all 16-word windows at all alignments; return the best match count and first and last match positions."""
    text, item, overlaps = text.split(), item.split(), []
    for offset in {
        i - j
        for i, word in enumerate(text)
        for j, item_word in enumerate(item)
        if word == item_word
    }:
        match_positions = [
            i
            for i, word in enumerate(text)
            if 0 <= i - offset < len(item) and item[i - offset] == word
        ]
        windows = (
            [i for i in match_positions if start <= i < start + 16]
            for start in match_positions
        )
        overlaps += [
            window for window in windows if len(window) >= min(max(len(item), 8), 12)
        ]
    return (
        (max(map(len, overlaps)), min(map(min, overlaps)), max(map(max, overlaps)))
        if overlaps
        else None
    )


def test_overlaps_match_brute_force_search(spark):
    rng = random.Random(4)
    items = [
        (n, " ".join(words(n, size)))
        for n, size in enumerate([5, 8, 11, 12, 14, 16, 16, 20, 30, 45])
    ]
    rows = []
    for n in range(300):
        item = rng.choice(items)[1]
        edited_item = replace_random_words(
            item, n, rng.randint(0, len(item.split()) * 2 // 5)
        )
        rows.append(
            (n, " ".join([*words(-n - 99, n % 7), edited_item, *words(n + 999, n % 5)]))
        )
    expected = {
        (n, i, *overlap)
        for n, text in rows
        for i, item in items
        if (overlap := reference_overlap(text, item))
    }
    assert 100 < len(expected) < 250
    overlap = find_overlaps(
        documents(spark, rows), benchmark(spark, items), block_bytes=2500
    ).drop("text_key")
    assert sorted(map(tuple, overlap.collect())) == sorted(expected)


def test_ignores_case_and_punctuation_and_preserves_edge_case_rows(
    spark, without_broadcast
):
    item = generate_prose(1, 20)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, generate_prose(2, 20)), (3, None), (4, "")]
    )
    reformatted_item = "“" + item.upper().replace(" ", " — ") + "”"
    contaminated_rows = [
        (1, f"{generate_prose(3, 20_000)} {reformatted_item}"),
        (None, f"{item} {generate_prose(2, 20)}"),
    ]
    docs_df = documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    flags = Counter(
        row[:3] for row in flag_contamination(docs_df, benchmark_df).collect()
    )
    assert flags == Counter(
        [
            (1, True, 1),
            (None, True, 2),
            *((doc_id, False, 0) for doc_id, _ in EDGE_CASE_ROWS),
        ]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and Counter(
        row[:2] for row in clean_df.collect()
    ) == Counter(EDGE_CASE_ROWS)


def test_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, [(1, generate_prose(1))])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_prose(1))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapThreshold(masks=("11111",))
