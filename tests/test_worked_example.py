"""Test reports on an eight-transaction dataset against hand-calculated results."""

import pytest

from starledger.operators.filters import Filters
from starledger.quality import integrity, profiles, totals, volumes
from starledger.reports import growth, panels, products, profit
from tests.support import collect_unordered, create_dataframe, sale, collect_rows


def test_regions_are_sorted_by_profit_descending_with_total_last(shop):
    assert collect_rows(profit.region_profit_with_total(shop)) == [
        (1, False, "Europe", "270.00", "500.00", "54.0", 3),
        (2, False, "Asia", "150.00", "150.00", "100.0", 2),
        (3, False, None, "75.00", "100.00", "75.0", 1),
        (4, False, "North America", "20.00", "500.00", "4.0", 2),
        (5, True, "GRAND TOTAL", "515.00", "1250.00", "41.2", 8),
    ]


def test_kpi_cards_treat_missing_costs_as_zero(shop):
    assert collect_rows(panels.kpi_cards(shop)) == [
        ("1250.00", "515.00", 41.2, 8, 156.25)
    ]


def test_orphan_sales_are_retained_with_null_dimension_key(shop):
    joined_df = (
        shop.rows()
        .where("transaction_id IN (3, 6, 7)")
        .select("product_id", "customer_id", "cost_price", "profit")
    )
    assert collect_unordered(joined_df) == collect_unordered(
        [
            ("P03", "C03", None, "100.00"),
            (None, "C03", None, "50.00"),
            ("P02", None, "5.00", "75.00"),
        ]
    )


def test_profit_from_column_totals_differs_from_row_level_profit(shop):
    assert collect_rows(totals.totals_proof(shop).where("is_total")) == [
        (True, None, "515.00", "6030.00", "1070.9")
    ]


def test_growth_skips_years_without_sales(shop):
    yearly_df = (
        growth.period_growth(shop, granularities=["Year"])
        .where("is_total")
        .orderBy("period_start")
    )
    assert [row.growth_pct for row in yearly_df.collect()] == [
        None,
        62.5,
        pytest.approx(-69.23, abs=0.01),
    ]


def test_growth_bridge_components_sum_to_total_change(shop):
    assert collect_unordered(
        growth.growth_bridge(shop)
        .where("product_category = 'Electronics'")
        .drop("product_category")
    ) == collect_unordered(
        [
            (2021, "300.00", "100.00", "0.00", "0.00", "-100.00", "300.00"),
            (2022, "300.00", "0.00", "0.00", "0.00", "-300.00", "0.00"),
            (2023, "0.00", "0.00", "0.00", "100.00", "0.00", "100.00"),
        ]
    )


def test_kpi_delta_shows_latest_period_with_trend_arrow(shop):
    delta_df = growth.kpi_delta(shop, granularities=["Year"]).where("is_total")
    assert collect_rows(delta_df.select("period_start", "arrow", "is_negative")) == [
        ("2023-01-01", "▼", True)
    ]


def test_rank_filter_includes_ties_and_top_products_truncates_them(shop):
    ranked_df = products.get_top_n_products(shop, 3).select("product_id", "sales_rank")
    assert collect_unordered(ranked_df) == collect_unordered(
        [("P01", 1), ("P04", 2), ("P02", 3), ("P03", 3)]
    )
    assert collect_rows(
        products.top_products(shop, 3).select("row_no", "product_id")
    ) == [(1, "P01"), (2, "P04"), (3, "P02")]


def test_products_are_ranked_after_filtering(shop):
    ranked_df = products.get_top_n_products(
        shop.where(Filters(regions=["Europe"])), 3
    ).drop("product_name")
    assert collect_unordered(ranked_df) == collect_unordered(
        [("P01", "300.00", 1), ("P02", "100.00", 2), ("P03", "100.00", 2)]
    )


@pytest.mark.parametrize("n", [2, 21])
def test_top_n_rejects_out_of_range_values(shop, n):
    with pytest.raises(ValueError, match="from 3 to 20"):
        products.get_top_n_products(shop, n)


def test_segment_shares_and_margins(shop):
    segments_df = panels.segment_share_margin(shop).select(
        "customer_segment", "share_pct", "margin_pct"
    )
    assert collect_unordered(segments_df) == collect_unordered(
        [("High-Value", 48, 20), ("Regular", 32, 42.5), ("New", 12, 100), (None, 8, 75)]
    )


@pytest.mark.parametrize(
    ("filters", "kept"),
    [
        (Filters(), {1, 2, 3, 4, 5, 6, 7, 8}),
        (Filters(regions=[], sale_years=[2021, None, 0]), {4, 5, 6}),
        (Filters(regions=[None]), {7}),
        (
            Filters(product_categories=["Apparel", None], sales_channels=["Partner"]),
            {3, 6},
        ),
        (Filters(customer_segments=["regular"]), set()),
    ],
)
def test_filters_combine_and_none_selects_null(shop, filters, kept):
    assert {
        row[0] for row in shop.where(filters).rows(["transaction_id"]).collect()
    } == kept
    assert shop.where(filters).totals().first().transactions == len(kept)


def test_filters_reject_bare_string():
    with pytest.raises(TypeError):
        Filters(regions="Europe")


def test_profile_results_are_sorted(shop):
    assert collect_rows(profiles.segment_countries(shop.customers)) == [
        ("High-Value", 1, "USA"),
        ("New", 1, "Japan"),
        ("Regular", 2, "France, Germany"),
    ]
    assert collect_rows(profiles.category_cost_range(shop.products)) == [
        ("Apparel", 1, None, None),
        ("Electronics", 2, "5.00", "60.00"),
        ("Home Goods", 2, "20.00", "120.00"),
    ]


def test_single_orphan_fails_each_foreign_key_check(shop):
    checks_df = integrity.join_integrity(shop).select("orphan_count", "check_result")
    assert collect_rows(checks_df) == [
        (1, "FAIL - check ProductID values"),
        (1, "FAIL - check CustomerID values"),
    ]


def test_quarterly_volume_bounds_are_inclusive(spark, shop):
    quarter_counts = {
        "2024-01-01": 189,
        "2024-04-01": 190,
        "2024-07-01": 230,
        "2024-10-01": 231,
    }
    sale_dates = [day for day, count in quarter_counts.items() for _ in range(count)]
    sales_df = create_dataframe(
        spark,
        "sales_transactions",
        [
            sale(transaction_id, sale_date=day)
            for transaction_id, day in enumerate(sale_dates)
        ],
    )
    quarters = volumes.quarter_distribution(
        shop.with_sales(sales_df), volumes.VolumeExpectations(sales=840)
    ).collect()
    assert [row.band_status == "OK" for row in quarters] == [False, True, True, False]
    assert [row.scaled_status for row in quarters] == [
        row.band_status for row in quarters
    ]


def test_duplicate_customer_key_fails_reconciliation(shop):
    star_with_duplicate = shop.of(
        shop.sales,
        shop.products,
        shop.customers.union(shop.customers.where("customer_id = 'C01'")),
    )
    assert collect_unordered(
        totals.reconcile_totals(star_with_duplicate).select(
            "difference", "check_result"
        )
    ) == {("120.00", "FAIL"): 5}


def test_aggregate_margin_differs_from_mean_row_margin(spark, shop):
    sales_rows = [
        sale(1, unit_price="400"),
        sale(2, product_id="P02", unit_price="1000"),
    ]
    sales_df = create_dataframe(spark, "sales_transactions", sales_rows)
    products_df = create_dataframe(
        spark,
        "product_master",
        [("P01", "a", "Tools", "x", "200"), ("P02", "b", "Tools", "x", "900")],
    )
    margins = totals.margin_averaging_error(
        shop.of(sales_df, products_df, shop.customers)
    ).first()
    assert (margins.margin_pct, margins.mean_row_margin_pct) == (
        pytest.approx(21.43, abs=0.01),
        30,
    )
