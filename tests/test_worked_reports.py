"""Test reports and audits against hand-calculated rows. Input files are synthetic and intentionally malformed."""

import pytest

from starledger.operators.filters import Filters
from starledger.plans import history
from starledger.quality import queries as quality
from starledger.reports import growth, panels, products
from starledger.reports import queries as reports
from starledger.schema import PRODUCT_HISTORY, SALES
from tests.datasets import SHOP_DATASET, to_line_rows
from tests.support import (
    collect_unordered,
    change,
    create_dataframe,
    sale,
    write_data_dir,
)

EXTRA_TABLES = {
    "saved_views": [
        (1, "All", None, [], None, None, None, "Year", 1),
        (
            2,
            "Europe",
            [2020, 2023],
            ["Europe", None],
            None,
            None,
            None,
            "Quarter",
            None,
        ),
        (3, "Nothing", None, ["Atlantis"], None, None, None, None, 5),
    ],
    "product_revisions": [
        (2, "P01", "Laptop", "Electronics", "Computers", "70.00", "2026-01-05T00:00Z"),
        (1, "P01", "Laptop", "Electronics", "Computers", "1.00", "2026-02-05T00:00Z"),
        (3, "P02", "Cable", "Electronics", "Accessories", None, "2026-02-05T00:00Z"),
        (4, "P09", "Found", None, None, "10.00", "2026-02-05T00:00Z"),
    ],
    "transaction_feed": [
        change(1, 9, "2026-01-31T23:59Z", sale_date="2023-05-01", unit_price="100.00"),
        change(2, 9, "2026-02-01T00:00Z", sale_date="2021-05-01", unit_price="90.00"),
    ],
    "product_cost_history": [
        (1, "P01", "2020-01-01", "50.00"),
        (2, "P01", "2021-04-01", "99.00"),
        (3, "P01", "2021-04-01", "55.00"),
        (4, "P02", "2020-03-01", None),
    ],
    "transaction_csv_lines": to_line_rows(
        {
            "s.csv": [
                "h",
                "7,P,C,2024-1-5,1,1.005,,",
                "+07,P,C,2024-01-05,1,1.01,,",
                ",P,C,2024-02-30,1,1,,",
            ]
        }
    ),
    "product_csv_lines": to_line_rows({"p.csv": ["h", "P1,a,,,", "P1,b,,,", "END"]}),
    "customer_json_files": [
        (
            "a.json",
            """[{"CustomerID": "C01", "CustomerName": "One", "CustomerSegment": "High-Value",
                 "City": "Boston", "Country": "USA"},
                {"CustomerID": "C02", "CustomerName": "Two", "CustomerSegment": "New", "City": [], "Country": "France"},
                {"CustomerID": "C04"}, {"CustomerID": "C09"}, 5]""",
        ),
        ("b.json", '[{"CustomerID": "C04", "City": "Bonn"}, {"CustomerID": {}}]'),
        ("c.json", "[{"),
    ],
}

# Maps each query to a filter predicate followed by the expected rows. Ratios are rounded to two decimal places.
EXPECTED_REPORTS = {
    reports.saved_view_kpis: (
        "true",
        (1, "All", "1250.00", "515.00", 41.2, 8, 156.25),
        (2, "Europe", "300.00", "225.00", 75.0, 3, 100.0),
        (3, "Nothing", None, None, None, 0, None),
    ),
    reports.saved_view_trends: (
        "true",
        (1, "2020-01-01", "400.00", "230.00", None, None),
        (1, "2021-01-01", "650.00", "110.00", "400.00", 62.5),
        (1, "2023-01-01", "200.00", "175.00", "650.00", -69.23),
        (2, "2020-01-01", "100.00", "50.00", None, None),
        (2, "2023-01-01", "100.00", "75.00", "100.00", 0.0),
        (2, "2023-10-01", "100.00", "100.00", "100.00", 0.0),
    ),
    reports.saved_view_top_products: (
        "true",
        *[
            (1, "P01", "500.00", 1),
            (1, "P04", "300.00", 2),
            (1, "P02", "200.00", 3),
            (1, "P03", "200.00", 3),
        ],
        *[(2, "P02", "200.00", 1), (2, "P03", "100.00", 2)],
    ),
    reports.saved_view_panels: (
        "panel = 'delta' OR view_id = 2 AND panel = 'channel'",
        (1, "delta", "2023-01-01", None, "200.00", "175.00", 87.5, 16.0, -69.23, "▼"),
        (2, "delta", "2023-10-01", None, "100.00", "100.00", 100.0, 33.33, 0.0, "▲"),
        (
            2,
            "channel",
            "Retail Store",
            None,
            "200.00",
            "125.00",
            62.5,
            66.67,
            None,
            None,
        ),
        (2, "channel", None, None, "100.00", "100.00", 100.0, 33.33, None, None),
    ),
    reports.filter_cube: (
        "all_mask = 31 OR all_mask = 28 AND product_category = 'Electronics'",
        (31, None, None, None, None, None, "1250.00", "515.00", 41.2, 8, 156.25),
        (
            28,
            None,
            None,
            None,
            "High-Value",
            "Electronics",
            "200.00",
            "80.00",
            40.0,
            1,
            200.0,
        ),
        (
            28,
            None,
            None,
            None,
            "Regular",
            "Electronics",
            "400.00",
            "170.00",
            42.5,
            2,
            200.0,
        ),
        (28, None, None, None, None, "Electronics", "100.00", "75.00", 75.0, 1, 100.0),
    ),
    reports.cost_restatement: (
        "sale_year > 2020",
        (2021, "North America", 0, "-60.00", "-60.00", "0.00"),
        (2021, "Europe", 1, "120.00", "90.00", "-30.00"),
        (2021, "Asia", 1, "50.00", "40.00", "-10.00"),
        (2023, None, 1, "75.00", "100.00", "25.00"),
        (2023, "Europe", 0, "100.00", "100.00", "0.00"),
    ),
    reports.profit_at_historic_cost: (
        "product_id IN ('P01', 'P02', 'P09')",
        (
            1,
            "P01",
            "2020-01-01",
            "2020-01-01",
            "50.00",
            "60.00",
            "100.00",
            "80.00",
            "-20.00",
        ),
        (
            5,
            "P01",
            "2021-04-01",
            "2021-04-01",
            "55.00",
            "60.00",
            "135.00",
            "120.00",
            "-15.00",
        ),
        (2, "P02", "2020-02-29", None, None, "5.00", "100.00", "50.00", "-50.00"),
        (
            7,
            "P02",
            "2023-01-01",
            "2020-03-01",
            None,
            "5.00",
            "100.00",
            "75.00",
            "-25.00",
        ),
        (6, "P09", "2021-07-15", None, None, None, "50.00", "50.00", "0.00"),
    ),
    reports.month_end_close: (
        "sale_year > 2020",
        ("2026-01-01", 2021, "110.00", "0.00", "0.00", "-30.00", "80.00"),
        ("2026-01-01", 2023, "175.00", "40.00", "0.00", "-10.00", "205.00"),
        ("2026-02-01", 2021, "80.00", "0.00", "20.00", "-10.00", "90.00"),
        ("2026-02-01", 2023, "205.00", "0.00", "-30.00", "25.00", "200.00"),
    ),
    reports.missing_cost_exposure: (
        "sale_year < 2023",
        (2020, "covered", 2, 2, "300.00", "130.00", 56.52),
        (2020, "null_cost", 1, 1, "100.00", "100.00", 43.48),
        (2021, "below_cost", 1, 1, "300.00", "-60.00", -54.55),
        (2021, "covered", 1, 1, "300.00", "120.00", 109.09),
        (2021, "unknown_product", 1, 1, "50.00", "50.00", 45.45),
    ),
    reports.customer_cohorts: (
        "true",
        ("2020-01-01", 0, 2, 2, 100.0, "300.00"),
        ("2020-01-01", 4, 2, 1, 50.0, "300.00"),
        ("2020-01-01", 5, 2, 1, 50.0, "300.00"),
        ("2020-01-01", 15, 2, 1, 50.0, "100.00"),
        ("2020-10-01", 0, 1, 1, 100.0, "100.00"),
        ("2020-10-01", 3, 1, 1, 100.0, "50.00"),
        ("2023-01-01", 0, 1, 1, 100.0, "100.00"),
    ),
    reports.product_scorecard: (
        "product_id != 'P02'",
        (
            "P01",
            "Laptop",
            "Electronics",
            2,
            5,
            2,
            "2020-01-01",
            "2021-04-01",
            "500.00",
            "200.00",
            40.0,
        ),
        (
            "P03",
            "Belt",
            "Apparel",
            2,
            12,
            2,
            "2020-12-31",
            "2023-10-01",
            "200.00",
            "200.00",
            100.0,
        ),
        (
            "P04",
            "Chair",
            "Home Goods",
            1,
            3,
            1,
            "2021-03-31",
            "2021-03-31",
            "300.00",
            "-60.00",
            -20.0,
        ),
        ("P05", "Quilt", "Home Goods", 0, 0, 0, None, None, "0.00", "0.00", None),
    ),
    reports.customer_scorecard: (
        "true",
        ("C01", "High-Value", 3, "600.00", "120.00", 200.0, 0, "Online"),
        ("C02", "Regular", 2, "400.00", "170.00", 200.0, 913, "Online"),
        ("C03", "New", 2, "150.00", "150.00", 75.0, 808, "Partner"),
        ("C04", "Regular", 0, "0.00", "0.00", None, None, None),
    ),
    reports.geography_rollup: (
        "country IS NULL OR country = 'France'",
        (0, None, None, 4, "1250.00", "515.00", 41.2),
        (1, "France", None, 1, "400.00", "170.00", 42.5),
        (2, "France", "Lyon", 1, "400.00", "170.00", 42.5),
        (1, None, None, 1, "100.00", "75.00", 75.0),
        (2, None, None, 1, "100.00", "75.00", 75.0),
    ),
    quality.unknown_key_worklist: (
        "true",
        ("product_id", "P09", 1, "50.00", "2021-07-15", "2021-07-15", None),
        ("customer_id", "C09", 1, "100.00", "2023-01-01", "2023-01-01", None),
    ),
    quality.customer_reload_diff: (
        "true",
        ("C02", "changed", "customer_segment,city", 2, "400.00"),
        ("C03", "removed", None, 2, "150.00"),
        ("C04", "conflict", None, 0, "0.00"),
        ("C09", "added", None, 1, "100.00"),
    ),
    quality.customer_json_audit: (
        "true",
        ("a.json", "loaded", 5, 1, 0, 1, 4),
        ("b.json", "refused", 2, 0, 1, 0, 0),
        ("c.json", "unreadable", 0, 0, 0, 0, 0),
    ),
    quality.csv_rule_violations: (
        "true",
        (
            "sales_transactions",
            "s.csv",
            4,
            "transaction_id",
            "required",
            ",P,C,2024-02-30,1,1,,",
        ),
        (
            "sales_transactions",
            "s.csv",
            4,
            "sale_date",
            "date",
            ",P,C,2024-02-30,1,1,,",
        ),
        ("product_master", "p.csv", 4, "*", "field_count", "END"),
    ),
    quality.primary_key_check: (
        "true",
        *[
            ("sales_transactions", "7", 2, 1),
            ("sales_transactions", None, 1, None),
            ("product_master", "P1", 2, 2),
        ],
        *[
            ("customer_demographics", "C04", 2, 2),
            ("customer_demographics", None, 2, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("worked"), SHOP_DATASET | EXTRA_TABLES
    )


def collect_rounded(df):
    return collect_unordered(
        [round(value, 2) if isinstance(value, float) else value for value in row]
        for row in df.collect()
    )


@pytest.mark.parametrize("query", EXPECTED_REPORTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    condition, *expected_rows = EXPECTED_REPORTS[query]
    assert collect_rounded(
        query(spark, worked_dir).where(condition)
    ) == collect_unordered(expected_rows)


def test_top_products_include_prior_year_rank_outside_top_n(spark, shop):
    prices_by_year = {
        2023: {"P01": 50, "P02": 40, "P03": 40, "P04": 10},
        2024: {"P04": 90, "P02": 20, "X": 15, "Y": 5, "P01": 1},
    }
    sales_rows = [
        sale(
            year * 10 + i,
            product_id=product_id,
            sale_date=f"{year}-06-01",
            unit_price=f"{price}.00",
            region=None,
        )
        for year in prices_by_year
        for i, (product_id, price) in enumerate(prices_by_year[year].items())
    ]
    assert collect_unordered(
        products.top_n_by_region_year(
            shop.with_sales(create_dataframe(spark, SALES.name, sales_rows))
        )
    ) == collect_unordered(
        [
            (None, 2023, "P01", "Laptop", "50.00", 1, None),
            (None, 2023, "P02", "Cable", "40.00", 2, None),
            (None, 2023, "P03", "Belt", "40.00", 2, None),
            (None, 2024, "P04", "Chair", "90.00", 1, 4),
            (None, 2024, "P02", "Cable", "20.00", 2, 2),
            (None, 2024, None, None, "20.00", 2, None),
        ]
    )


def test_prior_ytd_includes_months_missing_from_current_year(spark, shop):
    prices_by_month = {
        "2023-01": "10.00",
        "2023-03": "20.00",
        "2024-02": "5.00",
        "2024-03": "30.00",
    }
    sales_rows = [
        sale(i, sale_date=f"{month}-09", unit_price=price)
        for i, (month, price) in enumerate(prices_by_month.items())
    ]
    assert collect_unordered(
        growth.same_month_last_year(
            shop.with_sales(create_dataframe(spark, SALES.name, sales_rows))
        )
    ) == collect_unordered(
        [
            ("Electronics", "2023-01-01", "10.00", None, None, "10.00", None),
            ("Electronics", "2023-03-01", "20.00", None, None, "30.00", None),
            ("Electronics", "2024-02-01", "5.00", None, None, "5.00", "10.00"),
            ("Electronics", "2024-03-01", "30.00", "20.00", 50.0, "35.00", "30.00"),
        ]
    )


def test_returns_are_reported_separately_from_sales(spark, tmp_path):
    sales_rows = [
        sale(1, quantity=4, unit_price="100.00"),
        sale(2, quantity=-1, unit_price="100.00"),
    ]
    rates_df = reports.return_rates(
        spark, write_data_dir(tmp_path, SHOP_DATASET | {SALES.name: sales_rows})
    )
    assert collect_unordered(rates_df) == collect_unordered(
        [(2024, "Online", "Electronics", 2, 1, "400.00", "100.00", "40.00", 25.0)]
    )


def test_build_panel_applies_filters_to_every_panel(shop):
    single_sale_filters = Filters(
        [2021], ["Europe"], ["Online"], ["Regular"], ["Electronics"]
    )
    for name in panels.PANELS:
        assert {
            row.gross_sales
            for row in panels.build_panel(shop, name, single_sale_filters).collect()
        } == {300}


def test_late_revision_is_inserted_in_order_and_restores_noop_revision(
    spark, warehouse, shop
):
    def apply_and_collect_history(revision_id, cost, day):
        revision = (
            revision_id,
            "P01",
            "Laptop",
            "Electronics",
            "Computers",
            cost,
            f"2026-01-0{day}T00:00Z",
        )
        history.apply_revisions(
            warehouse, create_dataframe(spark, "product_revisions", [revision])
        )
        versions_df = warehouse.read(PRODUCT_HISTORY).where("product_id = 'P01'")
        return collect_unordered(
            versions_df.selectExpr(
                "version_no",
                "cost_price",
                "day(valid_from)",
                "day(valid_to)",
                "is_current",
            )
        )

    history.start_history(warehouse, shop.products)
    assert apply_and_collect_history(900_000, "60.00", 3) == collect_unordered(
        [(1, "60.00", None, None, True)]
    )
    expected = collect_unordered(
        [
            (1, "60.00", None, 5, False),
            (2, None, 5, 5, False),
            (3, "60.00", 5, None, True),
        ]
    )
    assert (
        apply_and_collect_history(1, None, 5)
        == expected
        == apply_and_collect_history(1, None, 5)
    )
