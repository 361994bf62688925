"""Named queries that run the models on a data folder.

Each query writes its result to ``folder``, along with a small evaluation report.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starledger.models import clusters, costs, forecast, segments
from starledger.operators.star import Star
from starledger.sources.datasets import write_dataset
from starledger.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def sales_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast each region's monthly sales twelve months ahead, with a backtest on the last twelve."""
    result = forecast.forecast_sales(Star.from_folder(spark, data_dir))
    published = _publish(result, forecast.backtest_error, folder, "sales_forecast")
    return published.drop("baseline_sales").orderBy("region", "month_start")


def predict_customer_segment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict each customer's segment from their purchase behaviour."""
    result = segments.predict_segments(Star.from_folder(spark, data_dir))
    return _publish(result, segments.held_out_accuracy, folder, "predicted_segments")


def estimate_missing_costs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each product's cost and the profit overstatement caused by missing costs."""
    result = costs.estimate_costs(Star.from_folder(spark, data_dir))
    return _publish(result, costs.held_out_error, folder, "estimated_costs")


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group customers into three clusters by recency, frequency and spend."""
    result = clusters.cluster_customers(Star.from_folder(spark, data_dir))
    return _publish(
        result, clusters.cluster_profiles, folder, "customer_clusters"
    ).drop(*clusters.RFM_FEATURES)


def _publish(
    result: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    folder: str | None,
    name: str,
) -> DataFrame:
    folder = folder or new_scratch_path(result.sparkSession, "models")
    published = write_dataset(result, folder, name)
    report = write_dataset(evaluate(published), folder, f"{name}_report")
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, [row.asDict() for row in report.collect()])
    return published
