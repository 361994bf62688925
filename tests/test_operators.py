"""Tests that compare operators with reference implementations and check their physical plans."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    rank,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from starledger.operators.filters import Filters
from starledger.operators.joins import lookup, semi_join_on_key
from starledger.operators.ranking import rank_sales_totals
from starledger.operators.sampling import stratified_sample
from starledger.operators.star import Star
from starledger.quality.price_outliers import find_price_outliers
from starledger.reports import panels, products
from starledger.session import map_concurrently, session_settings
from tests.support import collect_unordered, create_dataframe, get_executed_plan, sale


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, and a few have a null or unmatched key."""
    key_sql = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 1100 END"
    return spark.range(30_000).selectExpr("id AS transaction_id", f"{key_sql} AS key")


@pytest.fixture
def names(spark):
    return spark.range(1000).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(without_broadcast, lopsided, names, how):
    assert collect_unordered(lookup(lopsided, names, "key", how)) == collect_unordered(
        lopsided.join(names, "key", how)
    )


def test_salted_lookup_spreads_skewed_key_across_partitions(
    without_broadcast, many_partitions, lopsided, names
):
    def get_max_partition_size(joined_df):
        return max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(lopsided.join(names, "key", "left")) > 10_000
    assert get_max_partition_size(lookup(lopsided, names, "key")) < 6_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_prefilters_large_table_with_broadcast_semi_join(spark, lopsided, how):
    small_df = lopsided.limit(50)
    large_df = spark.range(100_000).selectExpr("id AS key", "string(id) AS name")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        joined_df = lookup(small_df, large_df, "key", how)
        assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)
        assert collect_unordered(joined_df) == collect_unordered(
            small_df.join(large_df, "key", how)
        )


def test_semi_join_pushes_key_range_down_to_scan(spark, shop):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        matched_df = semi_join_on_key(
            shop.sales,
            create_dataframe(spark, "sales_transactions", [sale(3), sale(5)]),
            "transaction_id",
        )
        assert (
            "GreaterThanOrEqual(transaction_id,3), LessThanOrEqual(transaction_id,5)"
            in get_executed_plan(matched_df)
        )
    assert [row.transaction_id for row in matched_df.collect()] == [3, 5]


def test_lookup_rejects_join_types_incompatible_with_salting(lopsided, names):
    with pytest.raises(ValueError, match="unmatched"):
        lookup(lopsided, names, "key", "full")


def test_dimension_is_broadcast_only_within_threshold(spark, shop):
    assert "BroadcastHashJoin" in get_executed_plan(panels.sales_by_channel(shop))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        plan = get_executed_plan(panels.sales_by_channel(shop))
    assert "Broadcast" not in plan
    assert "HashAggregate(keys=[sold_product_id" in plan


def test_reports_prune_columns_and_push_down_filters(spark, shop):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            panels.sales_by_region(
                shop.where(Filters(sale_years=[2021], regions=["Asia"]))
            )
        )
    assert plan.count("FileScan") == 1
    assert "customer_id" not in plan
    assert "GreaterThanOrEqual(sale_date,2021-01-01)" in plan
    assert "EqualTo(region,Asia)" in plan


def test_top_n_applies_partial_limit_before_shuffle(shop):
    assert "10, Partial" in get_executed_plan(products.get_top_n_products(shop))


def test_range_partitioned_ranks_match_plain_window(spark, many_partitions):
    totals_df = spark.range(5000).selectExpr(
        "nullif(id % 3, 0) AS market", "decimal(hash(id) % 400) AS gross_sales"
    )
    window = Window.partitionBy("market").orderBy(desc("gross_sales"))
    expected_df = totals_df.select(
        "*", rank().over(window), F.sum("gross_sales").over(window)
    ).distinct()
    assert collect_unordered(
        rank_sales_totals(totals_df, ["market"])
    ) == collect_unordered(expected_df)


@pytest.mark.parametrize("one_in", [1, 2, 100])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, one_in):
    df = spark.range(20_000).selectExpr("id", "nullif(int(log2(id + 1)), 3) AS stratum")
    hashed_rows = df.select(
        "*", shiftrightunsigned(xxhash64(lit(0), "id"), 1).alias("ticket")
    ).collect()
    stratum_sizes = Counter(row.stratum for row in hashed_rows)
    expected = []
    for stratum, size in stratum_sizes.items():
        sample_size = math.ceil(size / one_in)
        sampled = sorted(
            (row.ticket, row.id) for row in hashed_rows if row.stratum == stratum
        )[:sample_size]
        expected += [(row_id, stratum, size / sample_size) for _, row_id in sampled]
    assert collect_unordered(
        stratified_sample(df.repartition(5), col("stratum"), "id", one_in)
    ) == collect_unordered(expected)


def test_outlier_detection_matches_exact_arithmetic_reference(spark):
    cents_by_product = {
        "cascade": [1000] * 60 + [1001] * 40 + [10**power for power in range(4, 10)],
        "exactly 5": [100] * 25 + [9_999_999_999],
        "just over": [9_999_999_999] * 26 + [9_999_999_998],
        "both ends": [5000] * 200 + [1, 9999, 9999],
        "one price": [700] * 40,
    }
    sales = list(
        enumerate(
            (name, cents)
            for name, prices in cents_by_product.items()
            for cents in prices
        )
    )
    expected = {}
    for product in cents_by_product:
        inliers, removed = {
            sale_id: cents for sale_id, (name, cents) in sales if name == product
        }, {}
        for round_no in range(1, 100):
            mean = Fraction(sum(inliers.values()), len(inliers))
            variance = sum((cents - mean) ** 2 for cents in inliers.values()) / len(
                inliers
            )
            removed |= {
                sale_id: round_no
                for sale_id, cents in inliers.items()
                if (cents - mean) ** 2 > 25 * variance
            }
            inliers = {
                sale_id: cents
                for sale_id, cents in inliers.items()
                if sale_id not in removed
            }
        expected |= {
            sale_id: (round_no, pytest.approx(float(mean) / 100))
            for sale_id, round_no in removed.items()
        }

    rows = [
        sale(sale_id, product_id=name, unit_price=f"{cents}e-2")
        for sale_id, (name, cents) in sales
    ]
    outliers = find_price_outliers(
        create_dataframe(spark, "sales_transactions", rows)
    ).collect()
    assert {
        row.transaction_id: (row.round_no, row.typical_price) for row in outliers
    } == expected
    assert {row.product_id for row in outliers} == {"cascade", "just over", "both ends"}


def test_collated_join_prefers_exact_match_then_smallest_id(spark, shop):
    products_df = create_dataframe(
        spark,
        "product_master",
        [(name, None, None, None, None) for name in ("ø1", "Ø1", "straße")],
    )
    id_variants = ["ø1", "o1 ", " o1", "STRASSE"]
    sales_df = create_dataframe(
        spark,
        "sales_transactions",
        [sale(n, product_id=name) for n, name in enumerate(id_variants)],
    )
    joined_df = (
        Star.of(sales_df, products_df, shop.customers)
        .collated()
        .rows(["sold_product_id", "product_id"])
    )
    assert dict(joined_df.collect()) == {
        "ø1": "ø1",
        "o1 ": "Ø1",
        " o1": None,
        "STRASSE": "straße",
    }


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda divisor: finished.append(6 // divisor), [0, 2, 3]
        )
    assert sorted(finished) == [2, 3]
