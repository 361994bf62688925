"""Reduce shuffle size by transferring rows as compressed Parquet chunks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes a task buffers before serializing, and bytes it deserializes and joins at a time.
_BUFFER_BYTES = 32 << 20
_PORTION_BYTES = 8 << 20

_PARCEL_ROWS = 50_000
_BATCH_ROWS = 10_000

# Dictionary encoding only adds overhead to high-cardinality columns such as IDs and names, so delta-encode those.
_DELTA_ENCODINGS = {pa.int64(): "DELTA_BINARY_PACKED", pa.string(): "DELTA_BYTE_ARRAY"}
_PROBE_ROWS = 1_000
_DISTINCT_SHARE = 0.7


def join_in_partitions(
    rows: DataFrame, tables: Mapping[str, DataFrame], num_partitions: int, number: str
) -> DataFrame:
    """Shuffle each row to the partition ID in column ``number``, then left-join each table within the partition.

    ``tables`` maps each join key to a table whose ``number`` column is an array of all the partitions that need
    the row. That column is dropped from the result.
    Rows are shuffled as small Parquet chunks, which for sales are about a third the size of a row-based shuffle.
    A partition's chunks and lookup rows must fit in memory. Rows are joined as they are deserialized, because
    a Spark join would shuffle them again.
    """
    join_keys = list(tables)
    lookup_fields = [
        field
        for key, table in tables.items()
        for field in table.drop(number, key).schema
    ]
    schema = StructType([*rows.drop(number).schema, *lookup_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def deserialize(chunk: pa.Buffer) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(chunk)).read(use_threads=False)

    def join_lookups(
        parts: list[pa.Table], lookups: dict[str, pa.Table]
    ) -> list[pa.RecordBatch]:
        joined = pa.concat_tables(parts)
        for key, table in lookups.items():
            joined = joined.join(table, key, join_type="left outer", use_threads=False)
        for field in arrow_schema:
            if field.name not in joined.column_names:
                joined = joined.append_column(field, pa.nulls(len(joined), field.type))
        return joined.select(arrow_schema.names).to_batches(_BATCH_ROWS)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_chunks, *lookup_chunks = chunks_by_side = [
            [] for _ in range(len(join_keys) + 1)
        ]
        for batch in batches:
            for side, chunk in zip(batch["side"].to_pylist(), batch["parcel"]):
                chunks_by_side[side].append(chunk.as_buffer())
        lookups = {
            key: pa.concat_tables(map(deserialize, chunks))
            for key, chunks in zip(join_keys, lookup_chunks)
            if chunks
        }
        while left_chunks:
            parts, buffered_bytes = [], 0
            while left_chunks and buffered_bytes < _PORTION_BYTES:
                parts.append(deserialize(left_chunks.pop()))
                buffered_bytes += parts[-1].nbytes
            yield from join_lookups(parts, lookups)
            pa.default_memory_pool().release_unused()

    join_inputs = [rows.withColumn(number, array(number)), *tables.values()]
    packed_inputs = [
        _pack_by_partition(df, number).withColumn("side", lit(side))
        for side, df in enumerate(join_inputs)
    ]
    return (
        reduce(DataFrame.union, packed_inputs)
        .repartitionById(num_partitions, number)
        .mapInArrow(join_partition, schema)
    )


def _pack_by_partition(rows: DataFrame, number: str) -> DataFrame:
    """Serialize rows into per-partition chunks, replicating each row to every partition in its ``number`` array.

    Rows are replicated only on flush. Replicating earlier would fill the buffer sooner and produce smaller chunks.
    """

    def serialize_chunks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        payload = table.drop_columns(number)
        partition_ids = pc.list_flatten(table[number]).to_numpy()
        sort_indices = np.argsort(partition_ids, kind="stable")
        row_indices = pc.list_parent_indices(table[number]).to_numpy()[sort_indices]
        unique_ids, start_offsets = np.unique(
            partition_ids[sort_indices], return_index=True
        )
        for partition_id, indices in zip(
            unique_ids, np.split(row_indices, start_offsets[1:])
        ):
            for offset in range(0, len(indices), _PARCEL_ROWS):
                chunk = _serialize_to_parquet(
                    payload.take(indices[offset : offset + _PARCEL_ROWS])
                )
                yield pa.record_batch(
                    {number: pa.array([partition_id], pa.int32()), "parcel": [chunk]}
                )
        pa.default_memory_pool().release_unused()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield from serialize_chunks(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialize_chunks(buffer)

    return rows.mapInArrow(pack_batches, f"{number} int, parcel binary")


def _serialize_to_parquet(rows: pa.Table) -> bytes:
    """Serialize rows to Parquet bytes. Column encodings are chosen from the first rows and only affect the size."""
    sample = rows.slice(0, _PROBE_ROWS)
    sink = pa.BufferOutputStream()
    delta_encodings = {
        name: _DELTA_ENCODINGS[values.type]
        for name, values in zip(sample.column_names, sample.columns)
        if values.type in _DELTA_ENCODINGS
        and len(values.unique()) > _DISTINCT_SHARE * len(values)
    }
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in rows.column_names if name not in delta_encodings
        ],
        column_encoding=delta_encodings,
        write_statistics=False,
        store_schema=False,
    )
    return bytes(sink.getvalue())
