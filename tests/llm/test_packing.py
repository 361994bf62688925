import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starledger.llm.packing import bucket, split_into_sequences, write_buckets
from starledger.llm.queries import packing_manifest
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "It's 42\x1c. We'll <|endoftext|>go ́x"),
    *((n, generate_prose(n, n)) for n in range(2, 40)),
]


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_reference_power_of_two_split(spark, name):
    chunks_df = split_into_sequences(
        documents(spark, ROWS), tokenizer_path(name), end_id=1, max_length=64
    )
    assert Counter(map(tuple, chunks_df.collect())) == Counter(
        reference_chunks(ROWS, name, 64)
    )


def test_manifest_assigns_one_sequence_per_chunk(spark):
    actual = packing_manifest(documents(spark, ROWS)).collect()
    chunks = reference_chunks(ROWS, "word_bpe_49k.json", 2048)
    expected = Counter(
        (doc_id, start, length, zlib.crc32(ids), total)
        for doc_id, start, length, total, ids in chunks
    )
    assert Counter(row[:5] for row in actual) == expected
    assert len({row.sequence_id for row in actual}) == len(actual) and {
        row.offset for row in actual
    } == {0}


def test_batches_are_full_and_independent_of_parallelism(spark, tmp_path):
    chunks_df = split_into_sequences(
        documents(spark, ROWS[14:]), tokenizer_path(), end_id=1, max_length=16
    )
    write_buckets(bucket(chunks_df, batch_tokens=32, lanes=7), str(tmp_path / "out"))
    output_rows = (
        spark.read.parquet(str(tmp_path / "out"))
        .select(*chunks_df.columns, "sequence_id", "batch")
        .collect()
    )
    assert sorted(output_rows) == sorted(
        bucket(chunks_df, batch_tokens=32, lanes=1).collect()
    )
    token_counts = defaultdict(Counter)
    for row in output_rows:
        token_counts[row.length][row.batch] += row.length
    assert all(
        batches[batch] == 32
        for batches in token_counts.values()
        for batch in range(len(batches) - 1)
    )


def test_handles_empty_table_and_rejects_invalid_max_length(spark):
    assert packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        split_into_sequences(documents(spark, []), tokenizer_path(), 1, max_length=100)
