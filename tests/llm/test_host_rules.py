import random
import re
from collections import Counter

import numpy as np
import pytest

from starledger.llm.host_rules import (
    fit_beta_prior,
    evaluate_documents,
    compute_document_metrics,
)
from starledger.llm.queries import rule_verdicts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import get_executed_plan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", "\n", "😀\v"], k=2 * n)))
        for n in range(80)
    ]
    rows += EDGE_CASE_ROWS
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rule_verdicts(spark, str(tmp_path)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert all(row.kept for row in actual if row.doc_id in (9006, 9008))
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(compute_document_metrics(documents(spark, rows))),
    )


def test_blocks_host_with_many_failures_but_not_a_single_failure(
    spark, without_broadcast
):
    host_counts = {f"fine{n}": (n % 4, 30) for n in range(20)} | {
        "farm": (45, 50),
        "unlucky": (1, 1),
        None: (5, 6),
    }
    rows = [
        (host, i < num_failed)
        for host, (num_failed, num_docs) in host_counts.items()
        for i in range(num_docs)
    ]
    texts = [
        (n, "buy now" if failed else generate_prose(n, 30))
        for n, (_, failed) in enumerate(rows)
    ]
    actual = evaluate_documents(
        documents(spark, texts, source=[host for host, _ in rows])
    ).collect()
    assert {row.host for row in actual if row.host_blocked} == {"farm"}
    assert all(
        row.kept == (not rows[row.doc_id][1] and row.host != "farm") for row in actual
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 4000)
    hosts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 18, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        spark.createDataFrame(hosts, "n_docs long, n_failed long")
    ) == pytest.approx((2, 18), rel=0.1)


def test_empty_table(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
