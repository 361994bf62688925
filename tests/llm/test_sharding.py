import random
import zlib
from collections import Counter, defaultdict

import pytest

from starledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

DIMENSIONS = ["lang", "source", "n_chars"]


def group_by_shard(assignments):
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_shards_are_balanced_despite_source_and_text_skew(spark, without_broadcast):
    rng = random.Random(1)
    texts = [
        (
            generate_prose(0, 20)
            if n % 3 == 0
            else generate_prose(n // 2 if n < 200 else n, 10 + n // 2 % 25)
        )
        for n in range(3000)
    ]
    metadata = {
        "lang": rng.choices(["en", "de", "", None], [6, 2, 1, 1], k=len(texts)),
        "source": [f"source{max(rng.randint(-9, 15), 0)}" for _ in texts],
        "n_chars": [len(text) - 100 for text in texts],
    }
    total_bytes = sum(len(text.encode()) + 1 for text in texts)
    docs = documents(spark, list(enumerate(texts)), **metadata)
    assignments = assign_shards(
        docs, DIMENSIONS, target_bytes=total_bytes // 5 + 1
    ).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(len(texts)))
    shard_sizes = [
        sum(row.size for row in rows) for rows in group_by_shard(assignments).values()
    ]
    assert shard_sizes == pytest.approx([total_bytes / 5] * 5, rel=0.01)
    text_shard_pairs = {
        (texts[row.doc_id], row.shard) for row in assignments if row.doc_id % 3
    }
    assert len(text_shard_pairs) == len({text for text, _ in text_shard_pairs})


def test_splits_widest_dimension_at_median(spark):
    grid = [(x, y) for x in range(-8, 8) for y in range(16)]
    rows = [(n, f"{n:04}") for n in range(len(grid))]
    docs = documents(
        spark, rows, x=[x for x, _ in grid], y=[chr(97 + y) for _, y in grid]
    )
    assignments = assign_shards(docs, ["x", "y"], shards=4).collect()
    assert all(
        row.shard == 2 * (grid[row.doc_id][0] >= 0) + (grid[row.doc_id][1] >= 8)
        for row in assignments
    )


def test_all_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    assignments_df = assign_shards(docs, DIMENSIONS, shards=3)
    assignments = assignments_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(row[:3] for row in assignments) == Counter(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in encoded
    )
    assert set(group_by_shard(assignments)) <= {0, 1, 2}
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.shard) for row in written) == Counter(
        (row.doc_id, row.shard) for row in assignments
    )
    assert Counter(row[:2] for row in written) == Counter(EDGE_CASE_ROWS)


def test_accepts_empty_input_and_requires_shard_count_or_target_size(spark):
    assert assign_shards(documents(spark, []), DIMENSIONS, shards=8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), DIMENSIONS)
