"""Tests for warehouse failure recovery, merges, file layout, statistics and access control."""

import os
import re
import subprocess
import sys
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from starledger.operators.filters import Filters
from starledger.operators.keys import PrimaryKeyError
from starledger.operators.star import Star
from starledger.plans import access, maintenance, merges, queries, queries_sql
from starledger.schema import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES, WIDE_COLUMNS
from starledger.sources.catalog import get_table_statistics
from starledger.sources.pointer import Pointer
from starledger.sources.tables import read_table
from starledger.sources.warehouse import MONTH_COLUMN, Warehouse
from tests.support import (
    assert_matches_sql,
    collect_unordered,
    change,
    connect_duckdb,
    create_dataframe,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture
def stocked(warehouse, shop):
    warehouse.replace({table: shop.table(table) for table in STAR_TABLES})
    return warehouse


def test_failed_write_during_replace_leaves_tables_unchanged(stocked, shop):
    failing_df = shop.sales.withColumn(
        "region", expr("if(transaction_id = 8, raise_error('disk full'), region)")
    )
    with pytest.raises(Exception, match="disk full"):
        stocked.replace({PRODUCTS: shop.products.limit(1), SALES: failing_df})
    assert collect_unordered(stocked.read(SALES)) == collect_unordered(shop.sales)
    assert collect_unordered(stocked.read(PRODUCTS)) == collect_unordered(shop.products)

    stocked.replace({PRODUCTS: shop.products.limit(1), SALES: shop.sales.limit(2)})
    assert (stocked.read(PRODUCTS).count(), stocked.read(SALES).count()) == (1, 2)


def test_failed_publish_rolls_back_all_tables(spark, stocked, shop):
    versions = [
        stocked.prepare(table, shop.table(table).limit(1))
        for table in (PRODUCTS, CUSTOMERS)
    ]
    spark.sql(f"DROP TABLE {versions[1].name}")
    with pytest.raises(AnalysisException):
        stocked.publish(*versions)
    assert (stocked.read(PRODUCTS).count(), stocked.read(CUSTOMERS).count()) == (5, 4)


def test_empty_catalog_recovers_tables_from_location(spark, stocked, shop):
    reopened = Warehouse(spark, f"{stocked.database}_again", stocked.location)
    assert (
        collect_unordered(spark.table(reopened.published_name(SALES)))
        == collect_unordered(reopened.read(SALES))
        == collect_unordered(shop.sales)
    )
    assert [reopened.superseded_folders(table) for table in STAR_TABLES] == [[], [], []]


def test_new_process_reads_tables_without_metastore(stocked, tmp_path):
    command = [
        sys.executable,
        "-m",
        "starledger",
        "share",
        "star",
        "reporting",
        "--location",
        stocked.location,
    ]
    environment = os.environ | {
        "PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[1]), *sys.path])
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    row_counts = dict(re.findall(r"^\|(\w+) *\|(\d+)", result.stdout, re.MULTILINE))
    assert row_counts == {
        SALES.name: "8",
        PRODUCTS.name: "5",
        CUSTOMERS.name: "4",
    }, result.stderr


@pytest.mark.parametrize(
    ("step", "sizes"),
    [((Pointer, "write"), [8, 5, 4]), ((Warehouse, "_forget_all_but"), [1, 1, 1])],
)
def test_interrupted_publish_is_atomic_across_tables(spark, stocked, shop, step, sizes):
    def simulate_crash(*args):
        raise SystemExit

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(*step, simulate_crash)
        stocked.replace({table: shop.table(table).limit(1) for table in STAR_TABLES})
    assert [
        Star.from_warehouse(stocked).table(table).count() for table in STAR_TABLES
    ] == sizes
    reopened = Warehouse(spark, stocked.database)
    assert [
        spark.table(reopened.published_name(table)).count() for table in STAR_TABLES
    ] == sizes


@pytest.mark.parametrize("kept_bytes", [0, 20])
def test_truncated_pointer_falls_back_to_previous_state(spark, tmp_path, kept_bytes):
    pointer = Pointer(spark, str(tmp_path))
    latest_pointer_file = tmp_path / "_published.0.json"
    pointer.write({"load": 1})
    pointer.write({"load": 2})
    latest_pointer_file.write_bytes(latest_pointer_file.read_bytes()[:kept_bytes])
    assert pointer.read() == {"load": 1}
    pointer.write({"load": 3})
    assert pointer.read() == {"load": 3}


def test_reader_keeps_snapshot_and_older_folders_are_listed_for_expiry(stocked, shop):
    snapshot_df, (first_folder,) = (
        stocked.read(PRODUCTS),
        stocked.current(PRODUCTS).partitions,
    )
    stocked.replace({PRODUCTS: shop.products.limit(2)})
    assert snapshot_df.count() == 5
    assert stocked.superseded_folders(PRODUCTS) == []
    stocked.replace({PRODUCTS: shop.products.limit(1)})
    assert [Path(folder).name for folder in stocked.superseded_folders(PRODUCTS)] == [
        first_folder
    ]


def test_writes_to_location_with_special_characters(spark, shop, tmp_path):
    location = tmp_path / "Ann's 100%25 sales"
    warehouse = Warehouse(spark, "OddlyPlaced", str(location))
    warehouse.replace({SALES: shop.sales})
    assert list(tmp_path.iterdir()) == [location]
    assert collect_unordered(warehouse.read(SALES)) == collect_unordered(shop.sales)


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "sales; DROP DATABASE x")


def test_merge_rewrites_only_affected_month_partitions(spark, stocked):
    partitions_before = set(stocked.current(SALES).partitions)
    feed_df = create_dataframe(
        spark, "transaction_feed", [change(1, 2, sale_date="2021-04-30")]
    )
    assert merges.merge_transaction_feed(stocked, feed_df) == [
        date(2020, 2, 1),
        date(2021, 4, 1),
    ]

    partitions_after = set(stocked.current(SALES).partitions)
    assert sorted(folder[-10:] for folder in partitions_before - partitions_after) == [
        "2020-02-01",
        "2021-04-01",
    ]
    assert [folder[-10:] for folder in partitions_after - partitions_before] == [
        "2021-04-01"
    ]
    assert merges.merge_transaction_feed(stocked, feed_df) == []


def test_merge_converges_after_interruption_and_out_of_order_batches(
    spark, warehouse, awkward_dir
):
    warehouse.replace({SALES: read_table(spark, awkward_dir, SALES.name)})
    feed_df = read_table(spark, awkward_dir, "transaction_feed")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warehouse, "publish", lambda *versions: None)
        merges.merge_transaction_feed(warehouse, feed_df)
    for batch_filter in ("change_id >= 12", "change_id <= 20", "change_id = 10"):
        merges.merge_transaction_feed(warehouse, feed_df.where(batch_filter))
    assert_matches_sql(
        warehouse.read_stored(SALES).drop(MONTH_COLUMN),
        queries_sql.MERGE_TRANSACTION_FEED_SQL,
        awkward_dir,
    )


def test_stale_revision_leaves_products_unchanged(spark, stocked):
    def merge_revision(revision_id, cost):
        revisions_df = create_dataframe(
            spark,
            "product_revisions",
            [(revision_id, "P01", "a", "b", "c", cost, "2026-01-01T00:00Z")],
        )
        merged_df = merges.merge_product_revisions(stocked, revisions_df).where(
            "product_id = 'P01'"
        )
        return collect_rows(
            merged_df.select("cost_price", "revision_id", "merge_action")
        )

    assert merge_revision(2, None) == [(None, 2, "updated")]
    version = stocked.current(PRODUCTS)
    assert merge_revision(1, "9.00") == [(None, 2, "unchanged")]
    assert stocked.current(PRODUCTS) == version


@pytest.mark.parametrize("key", ["C01", None])
def test_optimize_rejects_duplicate_or_null_key_before_writing(
    spark, warehouse, shop, key
):
    customers_df = shop.customers.union(
        create_dataframe(spark, CUSTOMERS.name, [(key, None, None, None, None)])
    )
    with pytest.raises(PrimaryKeyError, match="customer_demographics.customer_id"):
        maintenance.validate_keys_and_optimize(
            Star.of(shop.sales, shop.products, customers_df), warehouse
        )
    assert list(Path(urlparse(warehouse.location).path).iterdir()) == []


def test_optimized_layout_enables_data_skipping(spark, warehouse, awkward_dir):
    layout_df = maintenance.validate_keys_and_optimize(
        Star.from_folder(spark, awkward_dir), warehouse
    )
    assert [row.row_count for row in layout_df.collect()] == [608, 19, 8]

    for file in Path(
        urlparse(warehouse.location).path, "sales_transactions_files"
    ).rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        regions = [row["region"] for row in rows if row["region"] is not None]
        assert regions == sorted(regions)
        assert len({row["sale_date"].replace(day=1) for row in rows}) == 1
    year_totals_df = (
        Star.from_warehouse(warehouse).where(Filters(sale_years=[2019])).totals()
    )
    assert {
        file.split("/")[-2]
        for file in year_totals_df.inputFiles()
        if SALES.name in file
    } == {"month_start=2019-06-01"}
    assert year_totals_df.first().transactions == 1
    assert "BroadcastHashJoin" in get_executed_plan(
        Star.from_warehouse(warehouse).rows()
    )

    date_range_df = warehouse.read_between(SALES, date(2024, 2, 29), date(2024, 3, 31))
    assert {file.split("/")[-2][-5:] for file in date_range_df.inputFiles()} == {
        "02-01",
        "03-01",
    }
    assert {row.sale_date for row in date_range_df.collect()} == {date(2024, 3, 31)}


def test_published_tables_include_column_comments(spark, warehouse):
    warehouse.create_tables()
    columns = spark.catalog.listColumns(warehouse.published_name(PRODUCTS))
    assert [column.description for column in columns] == [
        column.comment for column in PRODUCTS.columns
    ]
    assert columns[-1].description.startswith("Confidential")


def test_statistics_are_exact_except_distinct_counts(spark, any_dir):
    statistics = queries.table_statistics(spark, any_dir).collect()
    assert [row[:2] for row in statistics] == [
        (t.name, name) for t in STAR_TABLES for name in t.column_names
    ]
    with connect_duckdb(any_dir) as connection:
        for table, column, *exact_stats, approx_distinct in statistics:
            min_max_exprs = [
                f"if(typeof(min({column})) = 'VARCHAR', NULL, {agg}({column})::VARCHAR)"
                for agg in ("min", "max")
            ]
            select_list = f"count(*), count(*) - count({column}), {', '.join(min_max_exprs)}, count(DISTINCT {column})"
            ((*expected, distinct_count),) = connection.sql(
                f"SELECT {select_list} FROM {table}"
            ).fetchall()
            assert exact_stats == expected
            assert abs(approx_distinct - distinct_count) <= max(2, 0.2 * distinct_count)


def test_statistics_persist_in_catalog_and_refresh_after_merge(
    spark, stocked, shop_dir
):
    queries.table_statistics(spark, shop_dir, "shop_files")
    assert get_table_statistics(spark, SALES, "shop_files.sales_transactions")[0][
        2:6
    ] == (8, 0, "1", "8")

    stocked.analyze([SALES])
    merges.merge_transaction_feed(
        stocked, create_dataframe(spark, "transaction_feed", [change(1, 20)])
    )
    assert stocked.statistics().first()[2:6] == (9, 0, "1", "20")
    assert maintenance.layout_report(stocked).first().row_count == 9


def test_reporting_views_hide_cost_and_are_read_only(spark, awkward_dir):
    views = queries.publish_reporting_views(spark, awkward_dir, "shop_views").collect()
    assert [row.row_count for row in views] == [608, 19, 8]
    assert (
        spark.table("shop_views.product_master").columns == PRODUCTS.column_names[:-1]
    )
    with pytest.raises(AnalysisException, match="view"):
        spark.sql("INSERT INTO shop_views.product_master VALUES ('a', 'b', 'c', 'd')")


def test_cost_is_restricted_to_finance_role(spark, shop_dir):
    assert queries.restricted_view(spark, shop_dir, "Finance").columns == list(
        WIDE_COLUMNS
    )
    assert "cost_price" not in get_executed_plan(
        queries.restricted_view(spark, shop_dir, "finance")
    )


def test_access_audit_flags_writable_tables_and_exposed_costs(spark, stocked):
    reporting_db = Warehouse.scratch(spark).database
    access.publish_read_only(
        spark, {PRODUCTS: stocked.published_name(PRODUCTS)}, reporting_db
    )
    spark.sql(
        f"CREATE VIEW {reporting_db}.costs AS SELECT * FROM {stocked.published_name(PRODUCTS)}"
    )
    spark.range(3).write.saveAsTable(f"{reporting_db}.notes")

    assert collect_unordered(
        access.audit_read_only(spark, reporting_db)
    ) == collect_unordered(
        [
            ("product_master", 5, False, False, "PASS"),
            ("costs", 5, False, True, "FAIL"),
            ("notes", 3, True, False, "FAIL"),
        ]
    )
    assert spark.table(f"{reporting_db}.notes").count() == 3
