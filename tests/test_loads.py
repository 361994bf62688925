"""Tests for loading files from disk, using synthetic data that is partly malformed on purpose."""

import gzip
import json
import random

import pytest

from starledger.plans import appends, loads
from starledger.schema import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STAR_TABLES,
    get_quarantine_spec,
)
from starledger.session import session_settings
from starledger.sources.csv_files import read_csv_records
from starledger.sources.deliveries import filter_valid_records
from starledger.sources.inbox import Inbox
from starledger.sources.json_files import read_raw_files
from starledger.sources.scratch import Staging
from starledger.sources.tables import create_local_df
from tests.support import (
    collect_unordered,
    create_dataframe,
    get_executed_plan,
    sale,
    collect_rows,
    write_files,
)


def make_sales_csv(*ids, price="10.00"):
    return "".join(
        [
            "header\n",
            *(
                f"{transaction_id},P1,C1,2024-1-5,2,{price},North,\n"
                for transaction_id in ids
            ),
        ]
    )


def make_customer_json(*ids, **fields):
    return json.dumps(
        [
            {"CustomerID": key, "CustomerSegment": "New", "Country": "Peru", **fields}
            for key in ids
        ]
    )


CLEAN_FILES = {
    "sales_transactions/a.csv": make_sales_csv(1, 2),
    "product_master/a.csv": 'header\nP1,"Saw, 6""",Tools,\\N,4.005\nP2,Rope,Tools,,\n',
    "customer_demographics/a.json": make_customer_json("C1", 2),
}
DIRTY_FILES = {
    **CLEAN_FILES,
    "sales_transactions/b 100%+.csv": make_sales_csv(1, "x", 3)
    + "\n2,P1,C1,2024-1-5,9,10.00,North,",
    "customer_demographics/b.json": make_customer_json(
        "C1", None, "C3", City=["nested"]
    ),
    "customer_demographics/bad key.json": make_customer_json("C4", {"id": 5}),
    "customer_demographics/cut.json": make_customer_json("C6")[:-1],
    "customer_demographics/empty.json": "",
}


def keys(warehouse, table):
    return sorted(row[0] for row in warehouse.read(table).collect())


def get_quarantined_records(warehouse, table):
    return collect_unordered(
        warehouse.read(get_quarantine_spec(table)).select(
            "file_name", "record_no", "reason"
        )
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    # Each ID equals its line number, and the header line is formatted like a data record.
    content = make_sales_csv(*range(1, 2001)).removeprefix("header\n")
    landing_dir = write_files(
        tmp_path, {"a.csv": content, "b.csv": content.replace("\n", "\r\n") + "\r\n"}
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(content.encode()))
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "9000"}
    ), Staging(spark) as staging:
        records_df = read_csv_records(staging, Inbox(spark, landing_dir), SALES)
        assert collect_unordered(
            records_df.select(
                "file_name", "record_no", "transaction_id", "sales_channel"
            )
        ) == collect_unordered(
            (name, line_no, line_no, None)
            for name in ("a.csv", "b.csv", "c.csv.gz")
            for line_no in range(2, 2001)
        )
        assert "LeftOuter" not in get_executed_plan(
            filter_valid_records(records_df).select(*SALES.column_names)
        )


def test_empty_and_non_empty_files_with_special_character_names_are_read_once(
    spark, tmp_path
):
    names = ["a b", "100%25+", "Ünï, 漢", "two\nlines", "#?"]
    files = {
        f"{name} {len(content)}.json": content
        for name in names
        for content in ("", "[]")
    }
    raw_df = read_raw_files(Inbox(spark, write_files(tmp_path, files)))
    assert sorted(map(tuple, raw_df.collect())) == sorted(files.items())


def test_sales_reload_keeps_duplicates_quarantines_invalid_records_and_is_idempotent(
    warehouse, tmp_path
):
    landing_dir = write_files(tmp_path, DIRTY_FILES)
    for _ in range(2):
        reports = loads.load_transactions(warehouse, landing_dir)
        assert keys(warehouse, SALES) == [1, 1, 2, 2, 3]
        assert collect_rows(warehouse.read(get_quarantine_spec(SALES))) == [
            (
                "b 100%+.csv",
                3,
                "x,P1,C1,2024-1-5,2,10.00,North,",
                "transaction_id:integer",
            )
        ]
    assert collect_rows(reports["transaction_profile"]) == [
        (5, "2024-01-05", "2024-01-05", 1, 0, 1, 1)
    ]


def test_product_reload_unquotes_fields_rounds_costs_and_preserves_nulls(
    warehouse, tmp_path
):
    reports = loads.load_products(warehouse, write_files(tmp_path, CLEAN_FILES))
    assert collect_unordered(warehouse.read(PRODUCTS)) == collect_unordered(
        [("P1", 'Saw, 6"', "Tools", None, "4.01"), ("P2", "Rope", "Tools", None, None)]
    )
    assert collect_rows(reports["category_cost_range"]) == [
        ("Tools", 2, "4.01", "4.01")
    ]


def test_customer_reload_rejects_entire_file_on_unusable_key(warehouse, tmp_path):
    reports = loads.load_customers(warehouse, write_files(tmp_path, DIRTY_FILES))
    assert keys(warehouse, CUSTOMERS) == ["2", "C1", "C1", "C3"]
    assert get_quarantined_records(warehouse, CUSTOMERS) == collect_unordered(
        [
            ("b.json", 2, "customer_id:required"),
            ("bad key.json", 2, "customer_id:unusable"),
            ("bad key.json", None, "customer_id:unusable"),
            ("cut.json", None, "*:unreadable_file"),
            ("empty.json", None, "*:unreadable_file"),
        ]
    )
    assert ("empty.json", 0, "") in collect_rows(reports["raw_json_preview"])
    assert collect_rows(reports["segment_countries"]) == [("New", 4, "Peru")]


def test_full_load_deduplicates_and_quarantines_key_conflicts(warehouse, tmp_path):
    landing_dir = write_files(tmp_path, DIRTY_FILES)
    for _ in range(2):
        assert collect_unordered(
            loads.load_star(warehouse, landing_dir)
        ) == collect_unordered(
            [
                ("row_count", "sales_transactions", "2.00"),
                ("row_count", "product_master", "2.00"),
                ("row_count", "customer_demographics", "4.00"),
                ("quarter", "2024-Q1", "2.00"),
                ("total", "correct_profit", "23.96"),
                ("total", "wrong_formula", "47.92"),
            ]
        )
    assert keys(warehouse, SALES) == [1, 3]
    assert get_quarantined_records(warehouse, SALES) == collect_unordered(
        [
            ("a.csv", 3, "transaction_id:key_clash"),
            ("b 100%+.csv", 6, "transaction_id:key_clash"),
            ("b 100%+.csv", 3, "transaction_id:integer"),
        ]
    )


def test_flat_folder_load_reports_status_per_file(warehouse, tmp_path):
    files = {
        "sales_transactions.csv": make_sales_csv(1, 2, "x", 1),
        "transactions [late].csv": make_sales_csv(3)
        + "2,P1,C1,2024-1-5,9,10.00,North,",
        "_late_transactions.csv": make_sales_csv(4),
        "customer_demographics.json": make_customer_json("C1", None),
        "customers.json": "",
        "notes.txt": "not data",
        "_SUCCESS": "",
    }
    assert collect_unordered(
        loads.load_flat_folder(warehouse, write_files(tmp_path, files))
    ) == collect_unordered(
        [
            ("sales_transactions.csv", SALES.name, "read", 1, 1, 1, 1, 4),
            ("transactions [late].csv", SALES.name, "read", 1, 0, 1, 0, None),
            ("_late_transactions.csv", SALES.name, "refused", 0, 0, 0, 0, None),
            ("customer_demographics.json", CUSTOMERS.name, "read", 1, 0, 0, 1, 2),
            ("customers.json", CUSTOMERS.name, "unreadable", 0, 0, 0, 0, None),
            ("notes.txt", None, "refused", 0, 0, 0, 0, None),
        ]
    )
    assert (keys(warehouse, SALES), keys(warehouse, PRODUCTS)) == ([1, 3], [])
    assert ("_late_transactions.csv", None, "*:hidden_name") in get_quarantined_records(
        warehouse, SALES
    )
    with pytest.raises(FileNotFoundError):
        loads.load_products(warehouse, str(tmp_path))


def test_load_cleans_up_staging_data(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "starledger.sources.scratch.shared_folder",
        lambda spark: str(tmp_path / "shared"),
    )
    loads.load_products(warehouse, write_files(tmp_path / "landing", CLEAN_FILES))
    assert list((tmp_path / "shared" / "starledger").iterdir()) == []


def test_validation_failure_in_one_table_leaves_all_tables_unchanged(
    warehouse, tmp_path
):
    report_df = loads.validate_and_load_star(
        warehouse, write_files(tmp_path / "clean", CLEAN_FILES)
    )
    assert collect_rows(report_df) == [
        (table.name, 2, 0, 0, None, True, 2) for table in STAR_TABLES
    ]

    invalid_files = {
        **CLEAN_FILES,
        "sales_transactions/a.csv": make_sales_csv(7, 8, 9),
        "product_master/b.csv": "header\nP2,Rope,Tools,,",
    }
    report_df = loads.validate_and_load_star(
        warehouse, write_files(tmp_path / "flawed", invalid_files)
    )
    assert collect_rows(report_df)[:2] == [
        (SALES.name, 3, 0, 0, None, False, 2),
        (PRODUCTS.name, 3, 0, 1, "key P2 is repeated", False, 2),
    ]
    assert keys(warehouse, SALES) == [1, 2]


def test_append_is_atomic_per_file_and_idempotent(spark, warehouse, tmp_path):
    warehouse.replace({SALES: create_dataframe(spark, SALES.name, [sale(1)])})
    existing_partitions = warehouse.current(SALES).partitions
    files = {
        "a": [1, 2],
        "b": [2, 3],
        "c": [3, 4],
        "d": [4, 5],
        "e": [6, 6],
        "f": [7, "x"],
        "g": [],
    }
    landing_dir = write_files(
        tmp_path,
        {f"{SALES.name}/{name}": make_sales_csv(*ids) for name, ids in files.items()},
    )

    first_run_df = appends.append_transaction_files(warehouse, landing_dir).orderBy(
        "file_name"
    )
    assert [row.outcome for row in first_run_df.collect()] == [
        *("key_exists", "appended", "key_exists", "appended"),
        *("repeated_key", "bad_records", "appended"),
    ]
    rerun_df = appends.append_transaction_files(warehouse, landing_dir)
    assert {row.rows_added for row in rerun_df.collect()} == {0}
    assert keys(warehouse, SALES) == [1, 2, 3, 4, 5]
    assert set(existing_partitions) < set(warehouse.current(SALES).partitions)


def test_file_conflict_resolution_matches_sequential_processing(spark):
    rng = random.Random(3)
    files = {f"random {i:02}": set(rng.sample(range(60), 3)) for i in range(30)}
    files |= {f"chain {i}": {100 + i, 101 + i, 200 + i, 201 + i} for i in range(7)}
    accepted_keys, rejected_files = set(), []
    for name in sorted(files):
        if accepted_keys & files[name]:
            rejected_files.append((name,))
        else:
            accepted_keys |= files[name]

    file_keys_df = create_local_df(
        spark,
        [(n, i) for n in files for i in files[n]],
        "file_name string, transaction_id bigint",
    )
    with Staging(spark) as staging:
        assert collect_unordered(
            appends.find_conflicting_files(staging, file_keys_df)
        ) == collect_unordered(rejected_files)
