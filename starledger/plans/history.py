"""SCD Type 2 product history: every version of each product with its validity period.

The warehouse also keeps a log of every product state received. A revision that was a no-op on arrival
may start a new version once a late-arriving revision is inserted before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    struct,
)

from starledger.operators.ranking import with_preceding_aggregates
from starledger.schema import PRODUCT_HISTORY, PRODUCT_STATES, PRODUCTS
from starledger.sources.scratch import Staging
from starledger.sources.warehouse import Warehouse

_INITIAL_REVISION_ID = -(2**63)


def start_history(warehouse: Warehouse, products: DataFrame) -> None:
    """Initialize the history with one version per product, with an unbounded validity period."""
    states = products.selectExpr(
        *PRODUCTS.column_names,
        "bigint(NULL) AS revision_id",
        "timestamp(NULL) AS revised_at",
    )
    initial_versions = states.selectExpr(
        "*",
        "1 AS version_no",
        "NULL AS valid_from",
        "NULL AS valid_to",
        "true AS is_current",
    )
    warehouse.replace({PRODUCT_STATES: states, PRODUCT_HISTORY: initial_versions})


def apply_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Recompute the history of the revised products. Revisions may be replayed or arrive out of order."""
    states, history = warehouse.snapshot([PRODUCT_STATES, PRODUCT_HISTORY])
    with Staging(warehouse.spark) as staging:
        new_revisions = staging.store(
            revisions.select(*states.columns)
            .distinct()
            .join(states, "revision_id", "left_anti")
        )
        if new_revisions.isEmpty():
            return
        revised_keys = new_revisions.select(PRODUCTS.key).distinct()
        versions = _build_scd2_versions(
            staging,
            states.join(revised_keys, PRODUCTS.key, "left_semi").unionByName(
                new_revisions
            ),
        )
        unchanged = history.join(revised_keys, PRODUCTS.key, "left_anti")
        warehouse.replace(
            {
                PRODUCT_STATES: states.unionByName(new_revisions),
                PRODUCT_HISTORY: unchanged.unionByName(versions),
            }
        )


def _build_scd2_versions(staging: Staging, states: DataFrame) -> DataFrame:
    """Build one version per attribute change. ``valid_from`` is the running maximum of ``revised_at``."""
    sort_key = coalesce("revision_id", lit(_INITIAL_REVISION_ID))
    attributes = struct(*PRODUCTS.attributes)
    with_previous = with_preceding_aggregates(
        states,
        PRODUCTS.key,
        sort_key,
        previous=("max", struct(sort_key.alias("order"), attributes.alias("values"))),
        latest_before=("max", col("revised_at")),
    )
    changes = with_previous.where(~col("previous.values").eqNullSafe(attributes))
    changes = staging.store(
        changes.withColumn("valid_from", greatest("latest_before", "revised_at"))
    )
    with_counts = staging.store(
        with_preceding_aggregates(
            changes, PRODUCTS.key, sort_key, versions_before=("sum", lit(1))
        )
    )
    with_valid_to = with_preceding_aggregates(
        with_counts,
        PRODUCTS.key,
        bitwise_not(sort_key),
        valid_to=("min", col("valid_from")),
    )
    versions = with_valid_to.withColumns(
        {"version_no": col("versions_before") + 1, "is_current": isnull("valid_to")}
    )
    return versions.select(*PRODUCT_HISTORY.column_names)
