"""Model tests covering holdout accuracy, data leakage, determinism and degenerate inputs."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from starledger.models import clusters, costs, forecast, queries, segments
from starledger.operators.star import Star
from starledger.schema import CUSTOMERS, SALES
from tests.support import (
    collect_unordered,
    connect_duckdb,
    create_dataframe,
    published,
    get_public_functions,
    sale,
)


@pytest.fixture
def small(spark, data_root):
    return Star.from_folder(spark, str(data_root / "sf0.001"))


def report(spark, output_dir, name):
    return pq.read_table(published(spark, output_dir, f"{name}_report")).to_pylist()


@pytest.mark.parametrize("name", get_public_functions(queries))
def test_models_handle_empty_and_edge_case_data(
    spark, without_broadcast, empty_dir, awkward_dir, name
):
    assert getattr(queries, name)(spark, empty_dir).isEmpty()
    predictions = [
        row[-1] for row in getattr(queries, name)(spark, awkward_dir).collect()
    ]
    assert predictions
    assert all(isinstance(value, str) or np.isfinite(value) for value in predictions)


@pytest.mark.parametrize(
    "model",
    [
        forecast.forecast_sales,
        segments.predict_segments,
        costs.estimate_costs,
        clusters.cluster_customers,
    ],
)
def test_models_are_independent_of_row_order(small, model):
    shuffled = Star(lambda table: small.table(table).repartition(5))
    assert collect_unordered(
        model(shuffled).drop(*clusters.RFM_FEATURES)
    ) == collect_unordered(model(small).drop(*clusters.RFM_FEATURES))


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.5), ("sf0.01", 1.5), ("sf0.1", 0.9)]
)
def test_backtest_error_is_bounded_relative_to_monthly_mean_baseline(
    spark, data_root, tmp_path, scale, allowed
):
    data_dir = str(data_root / scale)
    rows = queries.sales_forecast(spark, data_dir, str(tmp_path)).collect()
    with connect_duckdb(data_dir) as connection:
        mean_sql = "coalesce(sum(quantity * unit_price) FILTER (year(sale_date) < 2025), 0) / 60"
        monthly_means = dict(
            connection.sql(
                f"SELECT region, {mean_sql} FROM sales_transactions GROUP BY 1"
            ).fetchall()
        )
    backtest_rows = [row for row in rows if row.phase == "backtest"]
    error = sum(
        abs(row.forecast_sales - float(row.actual_sales)) for row in backtest_rows
    )
    baseline_error = sum(
        abs(monthly_means[row.region] - float(row.actual_sales))
        for row in backtest_rows
    )

    assert Counter((row.region, row.phase, row.month_start.year) for row in rows) == {
        (region, *phase): 12
        for region in monthly_means
        for phase in [("backtest", 2025), ("future", 2026)]
    }
    assert error <= allowed * baseline_error
    assert report(spark, tmp_path, "sales_forecast")[0]["error_ratio"] == pytest.approx(
        error / baseline_error
    )


def test_backtest_does_not_leak_holdout_months(small):
    inflated_df = small.sales.withColumn(
        "quantity", expr("quantity * if(year(sale_date) = 2025, 9, 1)")
    )
    before_df, after_df = (
        forecast.forecast_sales(star).drop("actual_sales")
        for star in (small, small.with_sales(inflated_df))
    )
    assert collect_unordered(
        before_df.where("phase = 'backtest'")
    ) == collect_unordered(after_df.where("phase = 'backtest'"))
    assert collect_unordered(before_df.where("phase = 'future'")) != collect_unordered(
        after_df.where("phase = 'future'")
    )


def test_single_month_is_carried_forward_and_backtests_as_zero(spark, shop):
    forecast_df = forecast.forecast_sales(
        shop.with_sales(create_dataframe(spark, SALES.name, [sale(1, region=None)]))
    )
    assert collect_unordered(forecast_df.select("phase", "forecast_sales")) == {
        ("backtest", 0): 12,
        ("future", 10): 12,
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segment_accuracy_beats_majority_class_baseline(
    spark, data_root, tmp_path, scale
):
    rows = queries.predict_customer_segment(
        spark, str(data_root / scale), str(tmp_path)
    ).collect()
    labelled_rows = [row for row in rows if row.known_segment]
    accuracy = np.mean(
        [row.predicted_segment == row.known_segment for row in labelled_rows]
    )
    assert {row.predicted_segment for row in rows} == set(segments.SEGMENTS)
    assert (
        accuracy
        >= max(Counter(row.known_segment for row in labelled_rows).values())
        / len(labelled_rows)
        + 0.2
    )
    assert report(spark, tmp_path, "predicted_segments")[0][
        "accuracy_pct"
    ] == pytest.approx(100 * accuracy)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ({"C01": "steady", "C04": None}, {"C01": None, "C04": None}),
        ({"C01": "Steady", "C04": None}, {"C01": None, "C04": "Steady"}),
        ({"C01": "Steady", "C04": "Casual"}, {"C01": "Casual", "C04": "Steady"}),
    ],
)
def test_segment_prediction_uses_only_other_customers_labels(
    spark, shop, labels, expected
):
    customers_df = create_dataframe(
        spark,
        CUSTOMERS.name,
        [(key, None, label, None, None) for key, label in labels.items()],
    )
    predictions_df = segments.predict_segments(
        Star.of(shop.sales, shop.products, customers_df)
    )
    assert (
        dict(predictions_df.select("customer_id", "predicted_segment").collect())
        == expected
    )


def test_segment_prediction_does_not_leak_own_label(spark, shop):
    def predict_with_label(label):
        labels = {"C01": label, "C02": "Steady", "C03": "Steady", "C04": "Casual"}
        customers_df = create_dataframe(
            spark,
            CUSTOMERS.name,
            [(key, None, segment, None, None) for key, segment in labels.items()],
        )
        predictions_df = segments.predict_segments(
            Star.of(shop.sales, shop.products, customers_df)
        )
        return predictions_df.where("customer_id = 'C01'").first().predicted_segment

    assert (
        len(
            {
                predict_with_label(label)
                for label in ("Steady", "Casual", "Newcomer", None)
            }
        )
        == 1
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_cost_estimates_beat_median_baseline(spark, data_root, tmp_path, scale):
    rows = queries.estimate_missing_costs(
        spark, str(data_root / scale), str(tmp_path)
    ).collect()
    actual, estimated = np.array(
        [(row.cost_price, row.estimated_cost) for row in rows if row[1] is not None],
        float,
    ).T
    mae = np.abs(estimated - actual).mean()
    assert mae <= 0.6 * np.abs(np.median(actual) - actual).mean()
    assert report(spark, tmp_path, "estimated_costs")[0]["mean_error"] == pytest.approx(
        mae
    )
    for row in rows:
        assert row.estimated_cost >= 0
        assert row.profit_overstated == (
            row.units * row.estimated_cost if row.cost_price is None else 0
        )


def test_cost_estimate_does_not_leak_own_cost(small):
    def estimate_with_cost(cost):
        products_df = small.products.withColumn(
            "cost_price", expr(f"if(product_id = 'P0000017', {cost}, cost_price)")
        )
        estimates_df = costs.estimate_costs(
            Star.of(small.sales, products_df, small.customers)
        )
        return estimates_df.where("product_id = 'P0000017'").first().estimated_cost

    assert (
        estimate_with_cost("1.23")
        == estimate_with_cost("99999.99")
        == estimate_with_cost("NULL")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clusters_are_compact_converged_and_numbered_by_sales(
    spark, data_root, tmp_path, scale
):
    rows = queries.customer_behaviour_clusters(
        spark, str(data_root / scale), str(tmp_path)
    ).collect()
    recency, transactions, sales, labels = np.array([row[1:] for row in rows], float).T
    points = np.column_stack(
        [recency, np.log(transactions), np.log1p(np.maximum(sales, 0))]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    masks = [labels == cluster_no for cluster_no in (1, 2, 3)]
    sq_distances = np.column_stack(
        [((points - points[mask].mean(axis=0)) ** 2).sum(axis=1) for mask in masks]
    )
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels.astype(int) - 1]

    assert recency.min() == 0
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    assert assigned_sq_distances.sum() <= 0.5 * (points**2).sum()
    assert sales[masks[0]].mean() > sales[masks[1]].mean() > sales[masks[2]].mean()
    report_rows = report(spark, tmp_path, "customer_clusters")
    assert {row["cluster_no"]: row["customers"] for row in report_rows} == Counter(
        labels
    )


@pytest.mark.parametrize("distinct_points", [1, 2, 3])
def test_cluster_count_matches_distinct_points_up_to_k(spark, shop, distinct_points):
    quantities = [1] * 200 + list(range(2, distinct_points + 1))
    sales_df = create_dataframe(
        spark,
        SALES.name,
        [sale(n, customer_id=f"C{n}", quantity=q) for n, q in enumerate(quantities)],
    )
    clustered_df = clusters.cluster_customers(shop.with_sales(sales_df))
    assert {row.cluster_no for row in clustered_df.collect()} == set(
        range(1, distinct_points + 1)
    )


def test_two_customers_differing_in_all_features_form_two_clusters(spark, shop):
    sales_df = create_dataframe(
        spark,
        SALES.name,
        [sale(1), sale(2), sale(3, customer_id="C02", sale_date="2020-01-01")],
    )
    clustered_df = clusters.cluster_customers(shop.with_sales(sales_df))
    assert dict(clustered_df.select("customer_id", "cluster_no").collect()) == {
        "C01": 1,
        "C02": 2,
    }
