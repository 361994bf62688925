import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starledger.llm.pseudonyms import pseudonymise_documents
from starledger.llm.queries import SECRET_SETTING
from starledger.session import session_settings
from starledger.sources.scratch import store
from starledger.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_prose,
)


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(1, generate_prose(500, 30))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    low_quality_rows = [
        (100 + n, "!! ".join(generate_prose(100 + n).upper().split())) for n in range(8)
    ]
    duplicate_rows = [
        (200, generate_prose(1)),
        (201, replace_random_words(generate_prose(2), 1, 1)),
        (9008, generate_prose(9008)),
        (9009, generate_prose(9008)),
    ]
    contaminated_rows = [(300, f"{generate_prose(300)} {generate_prose(500, 30)}")]
    # The card number is a dummy test value.
    pii_rows = [(400, f"{generate_prose(400)} 4111111111111111")]
    rows = (
        [(n, generate_prose(n)) for n in range(40)]
        + EDGE_CASE_ROWS
        + low_quality_rows
        + duplicate_rows[:2]
        + contaminated_rows
        + pii_rows
    )
    blank_rows = [row for row in rows if not (row[1] or "").strip()]
    data_dir = write_tables(spark, tmp_path, rows)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dtypes, before = docs_df.dtypes, Counter(rows)
    for (_, stage), expected_removed in zip(
        corpus_pipeline.STAGES,
        (low_quality_rows + blank_rows, duplicate_rows, contaminated_rows, pii_rows),
    ):
        docs_df = store(stage(spark, docs_df, data_dir))
        after = Counter(row[:2] for row in docs_df.collect())
        assert docs_df.dtypes == dtypes and before - after == Counter(expected_removed)
        before = after
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert Counter(row.doc_id for row in chunks if row.start == 0) == Counter(
        doc_id for doc_id, _ in before.elements()
    )
    assert 400 in {row.doc_id for row in chunks}


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_job_writes_tokens_of_pseudonymised_texts(spark, tmp_path):
    # The secret and the card number are dummy test values.
    secret = "test secret"
    rows = [(1, generate_prose(1, 900)), (2, f"{generate_prose(2)} 4111111111111111")]
    with session_settings(spark, {SECRET_SETTING: secret}):
        corpus_pipeline.main(
            [write_tables(spark, tmp_path, [*rows, (3, rows[0][1])]), f"{tmp_path}/out"]
        )

    tokens_by_doc = defaultdict(list)
    for chunk in spark.read.parquet(f"{tmp_path}/out").orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    pseudonymised_rows = pseudonymise_documents(
        documents(spark, rows), secret
    ).collect()
    assert tokens_by_doc == {
        row.doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids + [1]
        for row in pseudonymised_rows
    }


def test_job_rejects_missing_secret_and_existing_output_dir(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    assert SECRET_SETTING in capsys.readouterr().err
    # The secret is a dummy test value.
    with session_settings(spark, {SECRET_SETTING: "test secret"}), pytest.raises(
        SystemExit
    ):
        corpus_pipeline.main([str(tmp_path), str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
