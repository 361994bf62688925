"""Tests for the extract, the dashboard that reads it, and the exports."""

import csv
import math
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, input_file_name

from starledger.functions.measures import COST_MEASURES, SALE_MEASURES
from starledger.operators.filters import Filters
from starledger.operators.star import Star
from starledger.plans import exports, queries
from starledger.plans.dashboard import refresh_dashboard
from starledger.plans.extracts import Extract
from starledger.plans.validation import validate_star
from starledger.reports import growth
from starledger.schema import SALES, WIDE_COLUMNS
from starledger.session import session_settings
from starledger.sources.tables import read_table
from tests.support import (
    collect_unordered,
    change,
    create_dataframe,
    get_executed_plan,
    published,
    write_files,
)


def get_input_files(extract):
    return {file for (file,) in extract.read().select(input_file_name()).collect()}


def test_refresh_replaces_all_partitions_and_preserves_unrelated_files(
    spark, shop, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    extract = Extract(spark, str(tmp_path))
    star_2023 = shop.where(Filters(sale_years=[2023]))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        extract.refresh(shop)
        extract.refresh(star_2023)
    assert collect_unordered(extract.read()) == collect_unordered(star_2023.rows())
    assert {file.split("/")[-3] for file in extract.read().inputFiles()} == {
        "sale_year=2023"
    }
    assert (tmp_path / "notes.txt").exists()


def test_refresh_does_not_overwrite_unmanaged_directory(spark, shop, tmp_path):
    write_files(tmp_path, {"sales_wide/theirs.txt": "kept"})
    with pytest.raises(FileExistsError):
        Extract(spark, str(tmp_path)).refresh(shop)
    assert (tmp_path / "sales_wide" / "theirs.txt").exists()


def test_apply_changes_rewrites_only_affected_months_and_matches_full_rebuild(
    spark, shop, tmp_path
):
    extract = Extract(spark, str(tmp_path))
    extract.refresh(shop)
    files_before = get_input_files(extract)
    feed = create_dataframe(
        spark,
        "transaction_feed",
        [change(2, 2, sale_date="2021-04-30"), change(1, 2), change(3, 9)],
    )
    merged = shop.sales.where("transaction_id != 2").union(
        feed.where("change_id > 1").select(*SALES.column_names)
    )

    assert extract.apply_changes(shop, feed) == [
        date(2020, 2, 1),
        date(2021, 4, 1),
        date(2024, 1, 1),
    ]
    assert len(files_before & get_input_files(extract)) == 6
    assert collect_unordered(extract.read()) == collect_unordered(
        shop.with_sales(merged).rows()
    )
    extract.apply_changes(shop, feed)
    assert collect_unordered(extract.read()) == collect_unordered(
        shop.with_sales(merged).rows()
    )


def test_out_of_order_change_batches_match_full_rebuild(spark, awkward_dir, tmp_path):
    star = Star.from_folder(spark, awkward_dir)
    extract = Extract(spark, str(tmp_path))
    extract.refresh(star)
    for batch_filter in ("change_id >= 12", "change_id < 12"):
        extract.apply_changes(
            star, read_table(spark, awkward_dir, "transaction_feed").where(batch_filter)
        )
    assert collect_unordered(extract.read()) == collect_unordered(
        star.with_sales(queries.merge_transaction_feed(spark, awkward_dir)).rows()
    )


def test_extract_remains_readable_after_failed_refresh(spark, shop, tmp_path):
    extract = Extract(spark, str(tmp_path))
    extract.refresh(shop)
    with pytest.raises(Exception, match="disk full"):
        extract.refresh(
            shop.with_sales(
                shop.sales.withColumn(
                    "region", expr("string(raise_error('disk full'))")
                )
            )
        )
    assert collect_unordered(extract.read()) == collect_unordered(shop.rows())
    for superseded_count in (0, 1):
        extract.rebuild_months(shop, [date(2020, 1, 1)])
        assert len(extract.superseded_folders()) == superseded_count


def test_incremental_rerun_preserves_unaffected_files(spark, awkward_dir, tmp_path):
    def run_refresh():
        totals = queries.incremental_extract_refresh(spark, awkward_dir, str(tmp_path))
        unaffected_files = set(
            tmp_path.glob("sales_wide/*/sale_year=2023/month_num=2/*.parquet")
        )
        return (
            collect_unordered(totals.where("transactions > 0").drop("is_touched")),
            unaffected_files,
        )

    totals, unaffected_files = run_refresh()
    assert unaffected_files
    assert run_refresh() == (totals, unaffected_files)


def test_stale_months_are_detected_and_rebuilt_after_fact_and_dimension_changes(
    spark, shop, tmp_path
):
    extract = Extract(spark, str(tmp_path))
    extract.refresh(shop)
    sales = shop.sales.where("transaction_id != 1").withColumns(
        {
            "region": expr("if(transaction_id = 7, sales_channel, region)"),
            "sales_channel": expr("if(transaction_id = 7, region, sales_channel)"),
        }
    )
    updated_star = Star.of(
        sales, shop.products.replace("Chair", "Stool"), shop.customers
    )

    stale_months = extract.stale_months(updated_star)
    assert stale_months == [date(2020, 1, 1), date(2021, 3, 1), date(2023, 1, 1)]
    extract.rebuild_months(updated_star, stale_months)
    assert collect_unordered(extract.read()) == collect_unordered(updated_star.rows())
    assert extract.stale_months(updated_star) == []


def test_dashboards_from_star_schema_and_extract_match(spark, awkward_dir, tmp_path):
    star = Star.from_folder(spark, awkward_dir)
    extract = Extract(spark, str(tmp_path))
    extract.refresh(star)
    filters = Filters(
        [2020, 2024],
        customer_segments=["Steady", None],
        product_categories=["Workshop", None],
    )
    star_result = refresh_dashboard(star, str(tmp_path / "live"), filters, "Year", 3)
    extract_result = refresh_dashboard(
        extract.source(), str(tmp_path / "stored"), filters, "Year", 3
    )

    assert collect_unordered(star_result) == collect_unordered(extract_result)
    assert len(list(published(spark, tmp_path / "live", "panels").glob("panel=*"))) == 8
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(extract.source().where(filters).totals())
    assert re.search(r"PartitionFilters: \[[^]]*sale_year#\d+ IN \(2020,2024\)", plan)
    delta = (
        growth.kpi_delta(star.where(filters), granularities=["Year"])
        .where("is_total")
        .first()
    )
    (written,) = pq.read_table(
        published(spark, tmp_path / "stored", "delta")
    ).to_pylist()
    assert (written["growth_pct"], written["arrow"]) == (delta.growth_pct, delta.arrow)


def test_extract_supports_all_measures_but_not_orphaned_keys(spark, shop, tmp_path):
    extract = Extract(spark, str(tmp_path))
    measures = [*SALE_MEASURES, *COST_MEASURES]
    extract.refresh(shop)
    assert collect_unordered(
        extract.source().totals(["month_start"], measures)
    ) == collect_unordered(shop.totals(["month_start"], measures))
    with pytest.raises(ValueError, match="sold_product_id"):
        extract.source().totals(["sold_product_id"])


def test_all_validation_results_are_written_when_checks_fail(spark, shop_dir, tmp_path):
    for section in queries.validation_report(spark, shop_dir, str(tmp_path)).collect():
        assert (
            pq.read_table(published(spark, tmp_path, section.section_name)).num_rows
            == section.result_rows
        )
    assert (
        "PASS"
        not in pq.read_table(published(spark, tmp_path, "join_integrity"))[
            "check_result"
        ].to_pylist()
    )


def test_validation_scans_sales_three_times(shop, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with session_settings(
        shop.sales.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        validate_star(shop, str(tmp_path))
    assert "".join(plans).count("sales_transactions.parquet") == 3


def test_export_is_globally_sorted_across_files(
    spark, many_partitions, shop, awkward_dir, tmp_path
):
    exports.export_wide_in_order(shop, str(tmp_path))
    exported = exports.export_wide_in_order(
        Star.from_folder(spark, awkward_dir), str(tmp_path)
    )
    tables = [
        pq.read_table(file)
        for file in sorted(
            published(spark, tmp_path, "sales_wide_ordered").glob("*.parquet")
        )
    ]
    written_keys = [
        (row["sale_date"], row["transaction_id"])
        for table in tables
        for row in table.to_pylist()
    ]

    assert len(tables) > 1
    assert tables[0].column_names == list(WIDE_COLUMNS)
    assert len(written_keys) == 608
    assert written_keys == sorted(written_keys)
    assert collect_unordered(
        exported.select("row_no", "sale_date", "transaction_id")
    ) == collect_unordered(
        (row_number, *key) for row_number, key in enumerate(written_keys, start=1)
    )


def test_customer_export_is_compatible_with_python_csv_reader(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        exported = queries.export_customers_csv(spark, awkward_dir, str(tmp_path))
    records = []
    for path in published(spark, tmp_path, "customers_csv").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == [
            "CustomerID",
            "CustomerName",
            "CustomerSegment",
            "City",
            "Country",
        ]
        records += [
            [None if field in ("", "\\N") else field for field in row] for row in rows
        ]
    assert collect_unordered(records) == collect_unordered(exported)
    assert len(records) == 10


def test_sample_covers_all_strata_and_weights_sum_to_row_count(spark, any_dir):
    sales = read_table(spark, any_dir, SALES.name).collect()
    sample = queries.sampled_extract(spark, any_dir).collect()
    assert {row[:-1] for row in sample} <= set(sales)

    stratum_sizes = Counter((row.sale_date.year, row.region) for row in sales)
    quotas = {stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()}
    assert Counter((row.sale_date.year, row.region) for row in sample) == quotas
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(sales))
    for get_group_key in (
        lambda row: row.sales_channel,
        lambda row: row.sale_date.replace(day=1),
    ):
        for group_key, size in Counter(map(get_group_key, sales)).items():
            weight = sum(
                row.sample_weight for row in sample if get_group_key(row) == group_key
            )
            assert abs(weight - size) <= 50 * math.sqrt(size) + 300
