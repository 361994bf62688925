"""Queries that run each corpus operator on a data directory's ``documents`` table with production parameters.

The operators return texts, spans and token IDs. These queries reduce them to compact, comparable columns.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from starledger.llm.decontamination import flag_contamination
from starledger.llm.host_rules import evaluate_documents
from starledger.llm.jaccard import cluster_near_duplicates
from starledger.llm.license_rules import GRANT_RULES, RULES
from starledger.llm.licenses import scan_licenses
from starledger.llm.packing import bucket, split_into_sequences
from starledger.llm.pseudonyms import pseudonymise_documents
from starledger.llm.repeats import remove_duplicate_substrings
from starledger.llm.sharding import assign_shards
from starledger.llm.toxicity import fit_toxicity, score_toxicity
from starledger.llm.weak_labels import fit_quality, score_quality
from starledger.sources.tables import repartition_if_small, table_path

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.starledger.pseudonyms.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonym secret. The public fallback lets anyone reverse pseudonyms and is for trials only."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so the pseudonyms use a public trial key", SECRET_SETTING
        )
    return secret or "public trial key"


def packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each document chunk's position in sequences of up to 2,048 tokens, with a checksum of its token IDs.

    Each chunk fills its own sequence, so ``offset`` is always 0. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    Set ``with_ids`` to include the token ``ids`` column required by ``packing.write_buckets``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    chunks = split_into_sequences(
        docs, tokenizer_path, end_id=1, max_length=2048
    ).withColumn("ids_crc32", crc32("ids"))
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] if with_ids else []
    sequences = bucket(chunks.select(*metadata_cols, *token_cols))
    return sequences.select(
        *metadata_cols,
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch",
        *token_cols,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into training sequences with power-of-two lengths and return the manifest."""
    return packing_manifest(_read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document. The ``base`` columns report the common grants, including suppressed ones."""
    grant_rule_ids = [RULES.index(rule) for rule in GRANT_RULES]
    grants = F.filter(
        "detections", lambda detection: detection.rule.isin(grant_rule_ids)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(grants).cast("long").alias("n_base"),
        array_min(grants.first_word).alias("first_word"),
        array_max(grants.first_word).alias("last_word"),
        _listed(grants.label).alias("base_labels"),
        _listed(concat(grants.label, "labels")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality with a model trained only on heuristic labels."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, fit_quality(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), words=5, percent=75
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document metrics and filter results, using ``source`` as host. Base rules check length and repetition."""
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repetitive"])
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_documents(_read_documents(spark, data_dir), host="source")
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all duplicate substrings of at least 200 bytes."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, partitioned by language, source and length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    assigned_df = assign_shards(docs, ["lang", "source", "n_chars"], shards=8)
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing up to 4 substitutions in 16 words."""
    return flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the IDs are held out from training."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored_df = score_toxicity(
        docs,
        fit_toxicity(
            docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and types of the PII values replaced."""
    pseudonymised_df = pseudonymise_documents(
        _read_documents(spark, data_dir), get_pseudonym_secret(spark)
    )
    return pseudonymised_df.withColumn("kinds", _listed(col("kinds")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _listed(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")
