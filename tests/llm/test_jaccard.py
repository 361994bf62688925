import random
from collections import Counter
from itertools import combinations

import pytest

from starledger.llm import jaccard
from starledger.llm.components import connected_components
from starledger.llm.frames import workspace
from starledger.llm.queries import near_duplicates
from starledger.llm.queries_sql import NEAR_DUPLICATES_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_prose,
    words,
)
from tests.support import connect_duckdb


def reference_clusters(rows, shingle_size, threshold_pct):
    """Cluster rows by all-pairs Jaccard similarity, merging the clusters of each matching pair."""
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    min_doc_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    ]
    return Counter(zip((doc_id for doc_id, _ in rows), map(len, shingles), min_doc_ids))


def test_clusters_match_reference_on_near_duplicates_chains_and_edge_cases(
    spark, without_broadcast, many_partitions
):
    chain_words = words(1, 400)
    rows = [*EDGE_CASE_ROWS, (1, "ONE\ttwo  Three"), (2, "É a"), (3, "é a")]
    rows += [
        (100 + n, replace_random_words(generate_prose(5, 150), n, n % 8))
        for n in range(60)
    ]
    rows += [
        (200 + n * 7 % 20, " ".join(chain_words[10 * n : 10 * n + 84]))
        for n in range(20)
    ]
    # Sets of 100, 75 and 56 shingles give similarities exactly at the threshold and just below it.
    rows += [(300 + n, " ".join(words(2, n + 4))) for n in (100, 75, 56)]
    actual = jaccard.cluster_near_duplicates(
        documents(spark, rows), block_bytes=20_000
    ).collect()
    assert Counter(map(tuple, actual)) == reference_clusters(rows, 5, 75)


def test_candidate_filters_have_no_false_negatives_on_small_dense_sets(spark):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(32)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 16)))) for n in range(400)
    ]
    expected = reference_clusters(rows, 1, 55)
    assert 100 < len({component for _, _, component in expected}) < 350
    actual = jaccard.cluster_near_duplicates(
        documents(spark, rows), words=1, percent=55
    ).collect()
    assert Counter(map(tuple, actual)) == expected


def test_deduplicates_large_cluster_with_few_candidate_pairs(spark, monkeypatch):
    candidate_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        candidate_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    cluster = [
        (n, replace_random_words(generate_prose(7, 200), n, min(n, 3)))
        for n in range(600)
    ]
    docs_df = documents(spark, cluster + EDGE_CASE_ROWS)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        {cluster[0], *EDGE_CASE_ROWS} - {(9009, generate_prose(9008))}
    )
    assert (
        len({pair[:2] for pair in candidate_pairs})
        == len(candidate_pairs)
        < 2 * len(cluster)
    )


def test_deduplication_shuffles_rows_once_and_handles_duplicate_ids(
    spark, without_broadcast, many_partitions
):
    same_id_rows = [
        (1, generate_prose(1)),
        (1, replace_random_words(generate_prose(1), 1, 1)),
    ]
    rows = (
        same_id_rows
        + [
            (None, generate_prose(1)),
            (1, generate_prose(2)),
            (3, " "),
            (4, " "),
            (4, " "),
        ]
        + [(None, generate_prose(3))] * 50
    )
    deduped_df = jaccard.drop_near_duplicates(documents(spark, rows))
    actual = Counter(row[:2] for row in deduped_df.collect())
    assert sum(actual.pop(row, 0) for row in same_id_rows) == 1
    assert actual == Counter(
        [(1, generate_prose(2)), (3, " "), (4, " "), (None, generate_prose(3))]
    )
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        final_plan.count("Exchange hashpartitioning") == 2
    ), "one for the rows and one for the leaders' keys"


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    with connect_duckdb(str(data_dir)) as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATES_SQL).fetchall()
    assert sorted(
        map(tuple, near_duplicates(spark, str(data_dir)).collect())
    ) == sorted(expected)


def test_permuted_path_graph_forms_single_component(spark):
    path = random.Random(1).sample(range(24), 24)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(path, path[1:])], "high long, low long"
    )
    with workspace(spark) as staging:
        components = connected_components(staging.store(edges_df), staging).collect()
    assert sorted(map(tuple, components)) == [(node, 0) for node in range(1, 24)]


def test_empty_table(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []
