"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starledger.schema import TABLE_DDL
from starledger.sources.datasets import VersionedDataset

# Spark config overrides per test dataset. The edge-case dataset ("awkward") uses large-cluster plans and settings.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    },
    "empty": {},
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "decimal(10,2)": Decimal,
    "timestamp": datetime.fromisoformat,
}


def create_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Dates, timestamps and decimals may be passed as strings."""
    columns = {}
    for index, (column, data_type) in enumerate(
        field.split(" ") for field in TABLE_DDL[table_name].split(", ")
    ):
        parse = _STRING_PARSERS.get(data_type)
        values = [
            parse(row[index]) if parse and isinstance(row[index], str) else row[index]
            for row in rows
        ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_data_dir(directory: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write one Parquet file per table and return the directory path. Tables not in ``tables`` are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_DDL:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def published(spark: SparkSession, directory: Path, name: str) -> Path:
    """Return the path to the current published version of a report or export."""
    return Path(VersionedDataset(spark, str(directory), name).path())


def sale(transaction_id: int, **overrides) -> tuple:
    """Build a sales row from default values and optional overrides."""
    defaults = {
        "product_id": "P01",
        "customer_id": "C01",
        "sale_date": "2024-01-15",
        "quantity": 1,
        "unit_price": "10.00",
        "region": "North",
        "sales_channel": "Online",
    }
    assert set(overrides) <= set(defaults)
    return (transaction_id, *{**defaults, **overrides}.values())


def change(
    change_id: int,
    transaction_id: int,
    changed_at: str = "2026-01-01T12:00Z",
    **overrides,
) -> tuple:
    return (change_id, *sale(transaction_id, **overrides), changed_at)


def collect_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples in order, converting decimals and dates to strings to simplify expected values."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in rows
    ]


def collect_unordered(result: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the output of ``collect_rows`` as a multiset for order-independent comparison."""
    return Counter(collect_rows(result))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_public_functions(module: ModuleType) -> dict:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and name[0] != "_"
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_DDL:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the DuckDB query, ignoring row order. Only double columns use a tolerance."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", df.toArrow())
        sort_columns = sorted(df.dtypes, key=lambda column: column[1] == "double")
        order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
        actual = connection.sql(
            f"SELECT * FROM result ORDER BY {order_by}"
        ).to_arrow_table()
        expected = connection.sql(
            f"SELECT * FROM ({sql}) ORDER BY {order_by}"
        ).to_arrow_table()

    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, data_type in sort_columns:
        if data_type == "double":
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=1e-10, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )
