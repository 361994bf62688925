"""Build training sequences from raw documents: filter, deduplicate, decontaminate, pseudonymise and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Each stage's output is materialised to the cluster's shared storage and read back,
so losing an executor never recomputes more than one stage. When submitted as a job, this script writes the
sequences to an output directory for training.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from starledger.llm.decontamination import drop_contaminated
from starledger.llm.jaccard import drop_near_duplicates
from starledger.llm.packing import write_buckets
from starledger.llm.pseudonyms import pseudonymise_text
from starledger.llm.queries import (
    SECRET_SETTING,
    packing_manifest,
    get_pseudonym_secret,
    read_corpus_table,
)
from starledger.llm.weak_labels import fit_quality, drop_low_quality
from starledger.session import build_session
from starledger.sources.folders import exists
from starledger.sources.scratch import Staging, store
from starledger.sources.tables import repartition_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those it rejects.

    Null and blank texts are dropped. Identical texts get the same prediction.
    """
    docs = repartition_if_small(docs, "doc_id")
    return drop_low_quality(docs, fit_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs, words=5, percent=75)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    docs = docs.withColumn(
        "text",
        pseudonymise_text(col("text").cast("string"), get_pseudonym_secret(spark)).text,
    )
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into power-of-two-length sequences. Null or empty text yields one EOS token."""
    return packing_manifest(repartition_if_small(docs, "doc_id"), with_ids=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents in ``sf_dir``. An empty input produces an empty result.

    Intermediate outputs are cleaned up on return, because each is about as large as the corpus.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Staging(spark) as staging:
        for stage in intermediate_stages:
            docs = staging.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and the benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per sequence length"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if not spark.conf.get(SECRET_SETTING, None):
        parser.error(f"set {SECRET_SETTING}, or anyone could reverse the pseudonyms")
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    write_buckets(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
