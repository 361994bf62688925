"""Track the latest version of each sale in Spark's state store and emit changes as signed deltas.

A streaming aggregate cannot retract rows, so a new version is emitted with sign +1 and the version that it
replaces is emitted with sign -1. A micro-batch reads only the state for the sales that it contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starledger.schema import SALES

# Each state row holds a range of consecutive ids: new sales have consecutive ids, and each row costs a UDF call.
_RUN_BITS = 7


def to_signed_deltas(feed_df: DataFrame) -> DataFrame:
    """Return the sales columns with a ``sign``. Duplicate and stale changes are ignored, however late they arrive."""

    def keep_latest_changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Deduplicate each batch before the shuffle to limit skew from frequently updated sales."""
        for batch in batches:
            yield batch.sort_values("change_id").drop_duplicates(
                "transaction_id", keep="last"
            )

    def emit_deltas(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            {
                txn_id: (change_id, payload)
                for txn_id, change_id, payload in zip(*state.get)
            }
            if state.exists
            else {}
        )
        latest = dict(previous)
        for batch in batches:
            columns = (
                batch[name].tolist() for name in ("transaction_id", "change_id", "sale")
            )
            for txn_id, change_id, payload in zip(*columns):
                if txn_id not in latest or latest[txn_id][0] < change_id:
                    latest[txn_id] = change_id, payload
        if changed_ids := [
            txn_id for txn_id in latest if latest[txn_id] != previous.get(txn_id)
        ]:
            state.update((list(latest), *map(list, zip(*latest.values()))))
            deltas = [(1, latest[txn_id][1]) for txn_id in changed_ids]
            deltas += [
                (-1, previous[txn_id][1])
                for txn_id in changed_ids
                if txn_id in previous
            ]
            yield pd.DataFrame(deltas, columns=["sign", "sale"])

    json_df = feed_df.select(
        "transaction_id",
        "change_id",
        to_json(struct(*SALES.column_names)).alias("sale"),
    )
    keyed_df = json_df.mapInPandas(keep_latest_changes, json_df.schema).withColumn(
        "run", shiftright("transaction_id", _RUN_BITS)
    )
    state_schema = (
        "transaction_ids array<bigint>, change_ids array<bigint>, sales array<string>"
    )
    deltas_df = keyed_df.groupBy("run").applyInPandasWithState(
        emit_deltas,
        "sign int, sale string",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return deltas_df.select("sign", inline(array(from_json("sale", SALES.ddl))))
