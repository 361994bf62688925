"""Streaming sink tables with exactly-once appends and overwrites, and small-file compaction.

Each write goes to a new directory (a *part*) and is committed by updating a pointer that records the table's parts
and last batch ID. Readers therefore never see a partial batch or compaction, batches replayed after a restart are
not applied twice, and interrupted operations are safe to retry. Only one job may write to a table at a time.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starledger.sources.folders import resolve_hadoop_path, list_partition_values
from starledger.sources.pointer import Pointer
from starledger.sources.tables import size_in_bytes, create_local_df

_TARGET_FILE_BYTES = 128 << 20
_MAX_SMALL_PARTS = 8
_INITIAL_STATE = {"batch_id": -1, "parts": [], "retired": []}


class StreamTable:
    """A sink table at ``path``. Superseded parts are retained for in-flight readers until others are superseded."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self._spark = spark
        self._path = path
        self._ddl = ddl
        self._pointer = Pointer(spark, path)
        self._written_here: set[str] = set()

    @property
    def batch_id(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._state()["batch_id"]

    def read(self) -> DataFrame:
        return self._read(self._state()["parts"])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, then compact if the number of small parts has reached ``_MAX_SMALL_PARTS``."""
        if self._is_new(df, batch_id):
            parts = [*self._state()["parts"], self._write(df)]
            self._publish(parts, batch_id)
            if sum(map(_has_small_files, parts)) >= _MAX_SMALL_PARTS:
                self.compact()

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a batch."""
        if self._is_new(df, batch_id):
            self._publish([self._write(df)], batch_id)

    def compact(self) -> None:
        """Compact small files without affecting readers. Parts whose files are large enough are never rewritten."""
        state = self._state()
        small_parts = [part for part in state["parts"] if _has_small_files(part)]
        if sum(part["files"] for part in small_parts) > 1:
            num_files = math.ceil(
                sum(part["bytes"] for part in small_parts) / _TARGET_FILE_BYTES
            )
            compacted_part = self._write(self._read(small_parts).coalesce(num_files))
            self._publish(
                [
                    *(part for part in state["parts"] if part not in small_parts),
                    compacted_part,
                ],
                state["batch_id"],
            )

    def release(self) -> None:
        """Mark superseded parts as no longer needed by readers, and delete those written by this run."""
        self._point_to({**self._state(), "retired": []})

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories left by earlier runs, for the storage owner to expire between runs."""
        referenced_parts = _get_referenced_parts(self._state())
        return [
            self._folder(name)
            for name in list_partition_values(self._spark, self._path, "part")
            if name not in referenced_parts
        ]

    def _state(self) -> dict:
        return self._pointer.read() or _INITIAL_STATE

    def _folder(self, name: str) -> str:
        return f"{self._path}/part={name}"

    def _read(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return create_local_df(self._spark, [], self._ddl)
        return self._spark.read.schema(self._ddl).parquet(
            *(self._folder(part["name"]) for part in parts)
        )

    def _is_new(self, df: DataFrame, batch_id: int) -> bool:
        if batch_id > self.batch_id:
            return True
        # A replayed batch must still be evaluated so that Spark commits its state store updates.
        df.write.format("noop").mode("append").save()
        return False

    def _write(self, df: DataFrame) -> dict:
        part = {"name": f"p{uuid.uuid4().hex}"}
        self._written_here.add(part["name"])
        schema = StructType.fromDDL(self._ddl)
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
        df.selectExpr(*cast_exprs).write.parquet(self._folder(part["name"]))
        written_df = self._read([part])
        return part | {
            "files": len(written_df.inputFiles()),
            "bytes": size_in_bytes(written_df),
        }

    def _publish(self, parts: list[dict], batch_id: int) -> None:
        previous_state = self._state()
        superseded_parts = sorted(
            {part["name"] for part in previous_state["parts"]}
            - {part["name"] for part in parts}
        )
        self._point_to(
            {
                "batch_id": batch_id,
                "parts": parts,
                "retired": superseded_parts or previous_state["retired"],
            }
        )

    def _point_to(self, state: dict) -> None:
        self._pointer.write(state)
        for name in self._written_here - _get_referenced_parts(state):
            file_system, hadoop_path = resolve_hadoop_path(
                self._spark, self._folder(name)
            )
            file_system.delete(hadoop_path, True)
            self._written_here.remove(name)


class RunningTotals:
    """Per-group sums, updated incrementally by each micro-batch without reprocessing earlier rows."""

    def __init__(self, spark: SparkSession, path: str, groups_ddl: str, sums_ddl: str):
        self._table = StreamTable(spark, path, f"{groups_ddl}, {sums_ddl}")
        self._groups = StructType.fromDDL(groups_ddl).names
        self._sums = StructType.fromDDL(sums_ddl).names

    def add(self, amounts_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's amounts, which may be negative or null, and return the totals. All-zero groups are dropped."""
        amounts_df = amounts_df.select(*self._groups, *self._sums).unionByName(
            self._table.read()
        )
        sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in self._sums]
        totals_df = amounts_df.groupBy(*self._groups).agg(*sum_exprs)
        self._table.replace(
            totals_df.where(" OR ".join(f"{name} != 0" for name in self._sums)),
            batch_id,
        )
        return self._table.read()


def _has_small_files(part: dict) -> bool:
    return part["bytes"] <= part["files"] * _TARGET_FILE_BYTES / 4


def _get_referenced_parts(state: dict) -> set[str]:
    return {*(part["name"] for part in state["parts"]), *state["retired"]}
