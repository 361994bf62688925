"""Tests that compare the approximate reports with exact results."""

from collections import Counter, defaultdict

import pytest

from starledger.reports import queries, sketches
from starledger.schema import SALES
from starledger.sources.tables import read_table


def test_distinct_buyers_are_within_five_percent_at_every_rollup(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table(spark, any_dir, SALES.name).collect():
        year, region = row.sale_date.year, row.region
        for group_key in [
            (0, year, region),
            (1, year, None),
            (2, None, region),
            (3, None, None),
        ]:
            groups[group_key].append(row)

    estimates = queries.approx_distinct_buyers(spark, any_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(groups))
    for estimate in estimates:
        sales = groups[estimate[:3]]
        assert estimate.transactions == len(sales)
        assert estimate.approx_customers == pytest.approx(
            len({row.customer_id for row in sales}), rel=0.05, abs=2
        )
        assert estimate.approx_products == pytest.approx(
            len({row.product_id for row in sales}), rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table(spark, any_dir, SALES.name).collect():
        for group_key in [(False, row.sales_channel), (True, None)]:
            groups[group_key].append(row.quantity * row.unit_price)

    results = queries.approx_order_value_quantiles(spark, any_dir).collect()
    assert Counter(row[:2] for row in results) == Counter(list(groups))
    for result in results:
        values = sorted(groups[result[:2]])
        n = len(values)
        assert (result.transactions, result.avg_order_value) == (
            n,
            pytest.approx(float(sum(values) / n)),
        )
        for quantile, estimate in [
            (0.5, result.p50),
            (0.9, result.p90),
            (0.99, result.p99),
        ]:
            assert estimate in [
                x
                for rank, x in enumerate(values, 1)
                if abs(rank - quantile * n) <= n / 1000 + 1
            ]


def test_quantiles_stay_accurate_when_many_full_sketches_are_merged(spark):
    num_rows = 600_000
    channel_sql = "if(id % 3 = 0, 'Web', NULL) AS sales_channel"
    price_sql = "CAST(1 AS decimal(10,2)) AS unit_price"
    sales_df = spark.range(0, num_rows, 1, 12).selectExpr(
        channel_sql, "int(id) AS quantity", price_sql
    )
    results = sketches.order_value_quantiles(sales_df).collect()
    assert {row[:3] for row in results} == {
        (False, "Web", 200_000),
        (False, None, 400_000),
        (True, None, num_rows),
    }
    for result in results:
        ranks = [
            float(value) / num_rows for value in (result.p50, result.p90, result.p99)
        ]
        assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.001)


def assert_finds_frequent_keys(sales_df):
    rows = sales_df.select("product_id", "customer_id").collect()
    exact_counts = Counter(
        (column, row[column])
        for row in rows
        for column in ("product_id", "customer_id")
    )
    estimates = sketches.frequent_keys(sales_df).collect()
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= {row[:2] for row in estimates}
    for row in estimates:
        assert row.total_transactions == len(rows)
        assert exact_counts[row[:2]] >= 0.004 * len(rows)
        assert abs(row.approx_transactions - exact_counts[row[:2]]) <= 0.001 * len(rows)


def test_finds_frequent_keys_in_sales(spark, any_dir):
    assert_finds_frequent_keys(read_table(spark, any_dir, SALES.name))


def test_finds_frequent_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    product_sql = "CASE WHEN id % 200 = 0 THEN 'enough' WHEN id % 256 = 1 THEN 'too few' ELSE string(id) END"
    sales_df = spark.range(0, 120_000, 1, 3).selectExpr(
        f"{product_sql} AS product_id", "string(id % 200) AS customer_id"
    )
    assert_finds_frequent_keys(sales_df)
