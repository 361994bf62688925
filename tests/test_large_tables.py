"""Tests for shuffle contents and per-task data size when tables are too large to broadcast."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from starledger.operators import ranges, shuffles
from starledger.operators.filters import Filters
from starledger.operators.star import Star
from starledger.plans.exports import export_wide_in_order
from starledger.plans.extracts import Extract
from starledger.quality.integrity import find_duplicate_sales
from starledger.schema import SALES
from tests.support import (
    collect_unordered,
    change,
    create_dataframe,
    get_executed_plan,
    sale,
    collect_rows,
)


@pytest.fixture
def wide_shuffles(spark, without_broadcast, monkeypatch):
    """Record the input columns of every shuffle that contains unaggregated sales joined to customer attributes."""
    wide_inputs = []

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            with redirect_stdout(io.StringIO()) as plan:
                (target._df if isinstance(target, DataFrameWriter) else target).explain(
                    "formatted"
                )
            inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
            wide_inputs.extend(
                columns
                for columns in inputs
                if "unit_price" in columns and "customer_name" in columns
            )
            return action(target, *args, **kwargs)

        return wrapper

    dataframe_class = type(spark.range(0))
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_plan_capture(DataFrameWriter.parquet)
    )
    monkeypatch.setattr(
        dataframe_class, "collect", with_plan_capture(dataframe_class.collect)
    )
    return wide_inputs


@pytest.fixture
def parcels(spark, without_broadcast, monkeypatch):
    """Record the shuffled row batches. ``side`` is 0 for the left input; lookup tables are numbered from 1."""
    batches = []
    dataframe_class = type(spark.range(0))
    original_repartition = dataframe_class.repartitionById

    def record_and_repartition(batches_df, *args):
        batches.extend(batches_df.collect())
        return original_repartition(batches_df, *args)

    monkeypatch.setattr(dataframe_class, "repartitionById", record_and_repartition)
    return batches


def test_range_partitioned_join_matches_left_join_with_ordered_bounded_partitions(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(shuffles, "_BUFFER_BYTES", 1)
    monkeypatch.setattr(shuffles, "_PORTION_BYTES", 1)
    monkeypatch.setattr(shuffles, "_PARCEL_ROWS", 3)
    df = spark.range(700).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 50 END AS key"
    )
    lookup = spark.range(41).selectExpr(
        "nullif(least(id, 39), 5) AS key", "string(id) AS name"
    )
    unmatched = spark.range(-5, 0).selectExpr("id", "true AS flag")

    joined = ranges.range_partitioned_join(
        df, ["id"], {"key": lookup, "id": unmatched}
    ).select("id", "key", "name", "flag")
    partitions = joined.sortWithinPartitions("id").rdd.glom().collect()
    joined_rows = [row for partition in partitions for row in partition]
    assert collect_unordered(joined_rows) == collect_unordered(
        df.join(lookup, "key", "left")
        .join(unmatched, "id", "left")
        .select(joined.columns)
    )
    assert [row.id for row in joined_rows] == sorted(row.id for row in joined_rows)
    assert {len({row.id for row in partition}) for partition in partitions} == {10}


def test_lookup_table_that_fits_buffer_is_shuffled_as_one_batch_per_range(
    spark, parcels, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(shuffles, "_BUFFER_BYTES", 256 << 10)
    df = spark.range(40_000).selectExpr("id", "id % 400 AS key")
    lookup = spark.range(400).selectExpr("id AS key", "md5(string(id)) AS name")

    joined = ranges.range_partitioned_join(df, ["id"], {"key": lookup})
    assert sorted(batch["_range"] for batch in parcels if batch.side == 1) == list(
        range(100)
    )
    assert collect_unordered(joined) == collect_unordered(
        df.join(lookup, "key").select(joined.columns)
    )


def test_shuffle_batches_compress_ascending_ids_to_under_one_byte_per_row(
    spark, parcels
):
    df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id", "format_string('C%08d', id) AS code"
    )
    shuffled = shuffles.join_in_partitions(
        df.selectExpr("*", "int(id % 2) AS target"), {}, 2, "target"
    )
    assert 0 < sum(len(batch.parcel) for batch in parcels) < 20_000
    assert collect_unordered(shuffled) == collect_unordered(df)


def test_shuffle_batches_preserve_nulls_extreme_integers_and_arbitrary_strings(spark):
    rows = [
        (2**63 - 1, ""),
        (-(2**63), None),
        (None, "Ševö "),
        (0, "Ševö"),
        (-1, "Š\0"),
        (1, "x" * 70_000),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string").coalesce(1)
    assert collect_unordered(
        shuffles.join_in_partitions(df.selectExpr("*", "1 AS target"), {}, 2, "target")
    ) == collect_unordered(rows)


def test_sorted_rows_preserves_filters_and_collation(
    spark, without_broadcast, awkward_dir
):
    star = Star.from_folder(spark, awkward_dir).collated()
    filtered = star.where(Filters([2020, 2024], customer_segments=["Steady", None]))
    assert collect_rows(filtered.sorted_rows(["transaction_id"])) == collect_rows(
        filtered.rows().orderBy("transaction_id")
    )


def test_rebuilding_stale_months_does_not_shuffle_wide_rows(
    spark, shop, tmp_path, wide_shuffles
):
    extract = Extract(spark, str(tmp_path))
    extract.refresh(shop)
    assert extract.stale_months(shop) == []
    updated_star = Star.of(
        shop.sales.where("transaction_id != 1"),
        shop.products.replace("Chair", "Stool"),
        shop.customers,
    )
    stale_months = extract.stale_months(updated_star)
    extract.rebuild_months(updated_star, stale_months)
    assert wide_shuffles == []
    assert date(2020, 1, 1) in stale_months
    assert collect_unordered(extract.read()) == collect_unordered(updated_star.rows())


def test_apply_changes_does_not_shuffle_individual_wide_rows(
    spark, shop, tmp_path, wide_shuffles
):
    extract = Extract(spark, str(tmp_path))
    extract.refresh(shop)
    wide_shuffles.clear()
    feed = create_dataframe(
        spark, "transaction_feed", [change(1, 2, sale_date="2021-04-30"), change(2, 9)]
    )
    extract.apply_changes(shop, feed)
    assert wide_shuffles == []
    merged = shop.sales.where("transaction_id != 2").union(
        feed.select(*SALES.column_names)
    )
    assert collect_unordered(extract.read()) == collect_unordered(
        shop.with_sales(merged).rows()
    )


def test_ordered_export_does_not_shuffle_wide_rows(
    spark, awkward_dir, tmp_path, wide_shuffles
):
    star = Star.from_folder(spark, awkward_dir)
    exported = export_wide_in_order(star, str(tmp_path))
    assert wide_shuffles == []
    expected = collect_rows(star.rows().orderBy("sale_date", "transaction_id"))
    assert collect_unordered(exported) == collect_unordered(
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    )


def test_refresh_splits_large_months_without_shuffling_wide_rows(
    spark, shop, tmp_path, wide_shuffles, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 10)
    star = shop.with_sales(
        create_dataframe(
            spark, SALES.name, [sale(transaction_id) for transaction_id in range(120)]
        )
    )
    extract = Extract(spark, str(tmp_path))
    extract.refresh(star)
    assert wide_shuffles == []
    assert (
        max(collect_unordered(extract.read().selectExpr("input_file_name()")).values())
        <= 10
    )
    assert collect_unordered(extract.read()) == collect_unordered(star.rows())


def test_duplicate_sales_are_aggregated_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 10)
    duplicate_sales = [
        sale(transaction_id, region=None) for transaction_id in range(600)
    ]
    unique_sales = [
        sale(transaction_id, quantity=transaction_id)
        for transaction_id in range(600, 1298)
    ]
    returns = [sale(transaction_id, quantity=-2) for transaction_id in (1298, 1299)]
    groups = find_duplicate_sales(
        create_dataframe(spark, SALES.name, duplicate_sales + unique_sales + returns)
    )

    plan = get_executed_plan(groups)
    assert re.search(
        r"Exchange hashpartitioning\(.*, 130\)", plan[plan.rindex("HashAggregate") :]
    )
    assert collect_unordered(
        groups.select(
            "first_transaction_id", "last_transaction_id", "bookings", "excess_sales"
        )
    ) == collect_unordered([(0, 599, 600, "5990.00"), (1298, 1299, 2, "-20.00")])
