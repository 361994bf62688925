"""Append sales files to a table with a primary key, accepting or rejecting each file atomically."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
)

from starledger.functions.measures import to_money_or_zero, order_value
from starledger.operators.joins import lookup, semi_join_on_key
from starledger.schema import SALES
from starledger.sources.datasets import write_dataset
from starledger.sources.deliveries import resolve_inbox, read_records
from starledger.sources.scratch import Staging
from starledger.sources.warehouse import Warehouse


def append_transaction_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Append the sales files in the landing directory as if processed sequentially in file name order.

    A file's ``outcome`` is the first that applies: ``bad_records``; ``repeated_key`` within the
    file; ``key_exists``, in the table or in a previously appended file; otherwise ``appended``. A rejected
    file does not block later files. All accepted files are published atomically, and reprocessing them
    adds no rows because their IDs already exist.
    """
    inbox = resolve_inbox(warehouse.spark, landing_dir, SALES)
    warehouse.create_tables([SALES])
    with Staging(warehouse.spark) as staging:
        records = read_records(staging, inbox, SALES)
        valid_id = when(col("reason").isNull(), col("transaction_id")).alias(
            "transaction_id"
        )
        file_keys = staging.store(
            records.groupBy("file_name", valid_id).agg(
                count("*").alias("records"), F.sum(order_value()).alias("gross_sales")
            )
        )
        validation_results = staging.store(
            _validate_files(file_keys, warehouse.read(SALES))
        )

        candidates = validation_results.where(col("outcome").isNull()).select(
            "file_name"
        )
        conflicts = find_conflicting_files(
            staging, lookup(file_keys, candidates, "file_name", "left_semi")
        )
        accepted = candidates.join(conflicts, "file_name", "left_anti")
        warehouse.append(SALES, lookup(records, accepted, "file_name", "left_semi"))
        return write_dataset(
            _build_append_report(inbox.file_names(), validation_results, conflicts),
            warehouse.reports_folder,
            "appended_files",
        )


def find_conflicting_files(staging: Staging, file_keys: DataFrame) -> DataFrame:
    """Return the files that share a transaction ID with an earlier accepted file.

    ``file_keys`` has one row per ``file_name`` and ``transaction_id``. Conflicts are deduplicated up front, so each
    window partition is bounded by the number of files or by one file's number of conflict sets. Each iteration
    accepts the files that sort first in all their unresolved conflicts and rejects the files they conflict with.
    A chain of files that each overlap the next takes one iteration per two files.
    """
    key_window = Window.partitionBy("transaction_id")
    file_window = Window.partitionBy("file_name")
    unresolved = staging.store(
        _deduplicate_conflicts(staging, file_keys.select("file_name", "transaction_id"))
    )
    rejected = unresolved.select("file_name").limit(0)
    while not unresolved.isEmpty():
        flagged = staging.store(
            unresolved.withColumn(
                "is_first", col("file_name") == F.min("file_name").over(key_window)
            )
            .withColumn("is_accepted", bool_and("is_first").over(file_window))
            .withColumn("is_taken", bool_or("is_accepted").over(key_window))
            .withColumn("is_decided", bool_or("is_taken").over(file_window))
        )
        rejected = rejected.union(
            flagged.where("is_decided AND NOT is_accepted").select("file_name")
        )
        unresolved = flagged.where("NOT is_decided").select(*unresolved.columns)
    return staging.store(rejected.distinct())


def _validate_files(file_keys: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each file's record count and revenue, and its ``outcome`` if it is rejected regardless of other files.

    ``file_keys`` has at most one row per ID and file, so the join does not need salting.
    """
    existing_ids = semi_join_on_key(existing, file_keys, "transaction_id").select(
        "transaction_id", lit(True).alias("is_stored")
    )
    outcome = (
        when(bool_or(col("transaction_id").isNull()), "bad_records")
        .when(F.max("records") > 1, "repeated_key")
        .when(bool_or("is_stored"), "key_exists")
    )
    return (
        file_keys.join(existing_ids, "transaction_id", "left")
        .groupBy("file_name")
        .agg(
            outcome.alias("outcome"),
            F.sum("records").alias("records"),
            F.sum("gross_sales").alias("gross_sales"),
        )
    )


def _deduplicate_conflicts(staging: Staging, file_keys: DataFrame) -> DataFrame:
    """Filter ``file_keys`` to one representative ID for each distinct set of files that share an ID.

    Two files that share a million IDs count as one conflict. Each set is identified by a 128-bit fingerprint.
    """
    fingerprint = [
        bit_xor(xxhash64(lit(half), "file_name")).alias(half)
        for half in ("high", "low")
    ]
    representative_ids = (
        file_keys.groupBy("transaction_id")
        .agg(count("*").alias("files"), *fingerprint)
        .where(col("files") > 1)
        .groupBy("files", "high", "low")
        .agg(F.min("transaction_id").alias("transaction_id"))
        .select("transaction_id")
    )
    return lookup(
        file_keys,
        staging.store(representative_ids),
        "transaction_id",
        "left_semi",
        spread_by=["file_name"],
    )


def _build_append_report(
    input_files: DataFrame, validation_results: DataFrame, conflicts: DataFrame
) -> DataFrame:
    outcomes = (
        input_files.join(validation_results, "file_name", "left")
        .join(conflicts.withColumn("rivalry", lit("key_exists")), "file_name", "left")
        .withColumn("outcome", coalesce("outcome", "rivalry", lit("appended")))
        .fillna(0, ["records"])
    )
    is_appended = col("outcome") == "appended"
    return outcomes.select(
        "file_name",
        "outcome",
        col("records").alias("record_count"),
        when(is_appended, col("records")).otherwise(0).alias("rows_added"),
        to_money_or_zero(when(is_appended, col("gross_sales"))).alias(
            "gross_sales_added"
        ),
    )
