"""Test the quality and toxicity classifiers against held-out labels and edge cases."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from starledger.llm.queries import quality_scores, toxicity_scores
from starledger.llm.toxicity import fit_toxicity, score_toxicity
from starledger.llm.weak_labels import (
    estimate_accuracies,
    fit_quality,
    drop_low_quality,
    score_quality,
)
from starledger.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


def read_labels(data_dir, label_column):
    table = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    return dict(zip(table["doc_id"], table[label_column]))


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    labels = read_labels(sample_dir, "quality")
    confusion = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in quality_scores(spark, sample_dir).collect()
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.03 * confusion[0, False]
    )


def test_estimates_accuracies_from_vote_agreement():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    y_true = rng.choice([1, -1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 5)) < 0.7
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_drops_only_blank_texts_from_clean_corpus(spark):
    rows = EDGE_CASE_ROWS + [(n, generate_prose(n)) for n in range(30)]
    docs_df = documents(spark, rows)
    model = fit_quality(docs_df)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row for row in rows if (row[1] or "").strip()
    )
    assert [
        row.score for row in score_quality(docs_df, model).collect() if not row.kept
    ] == [0.0] * 4


def test_detects_toxicity_in_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_labels(sample_dir, "toxic")
    scored = toxicity_scores(spark, sample_dir).collect()
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.05 * confusion[0, 0]
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in scored if row.held_out])
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    relabelled_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    relabelled_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(scored)


def test_learns_skip_gram_with_sparse_weights(spark):
    # Synthetic rule: the same words are toxic only in the order "you <any word> melon".
    texts = [
        (
            f"{generate_prose(n, 15)} you w{n} melon"
            if n % 2
            else f"{generate_prose(n, 15)} melon w{n} you"
        )
        for n in range(600)
    ]
    docs_df = documents(spark, list(enumerate(texts)) + EDGE_CASE_ROWS)
    labels = [(n, n % 2) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (77777, 1),
    ]
    model = fit_toxicity(
        docs_df,
        create_local_df(spark, labels, "doc_id long, toxic int"),
        max_examples=350,
    )
    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == len(texts) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(400, 600)
    )
    assert len(model.weights) < 60


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    labels_df = create_local_df(spark, [], "doc_id long, toxic int")
    assert score_quality(empty_df, fit_quality(empty_df)).collect() == []
    untrained_model = fit_toxicity(empty_df, labels_df)
    assert score_toxicity(empty_df, untrained_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, None)]), untrained_model).first().score
        == 0.5
    )
