"""Predict customer segments from purchase behaviour using Gaussian naive Bayes.

The model consists of sufficient statistics: a count, sum and sum of squares per segment and feature.
Subtracting a customer's own contribution gives the model trained on all other customers, so a single
fit yields leave-one-out predictions. Features are integers, which makes that subtraction exact and
the result independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    lit,
    ln,
    unix_date,
    when,
)

from starledger.functions.measures import percent
from starledger.operators.star import Star
from starledger.sources.scratch import checkpoint, store

SEGMENTS = ("Key Account", "Steady", "Casual", "Newcomer")

# Number of top channels, by transaction count, that get a per-customer channel share feature.
_CHANNEL_COUNT = 3

# Features derived from per-customer aggregates. All except frequency are null for customers with no purchases.
_FEATURES = {
    "frequency": "ln(1 + transactions)",
    "basket": "basket_sum / 100 / transactions",
    "tenure": "ln(1 + latest_day - first_day)",
    "staleness": "sqrt(latest_day - day_sum / transactions) / 10",
    **{
        f"channel_share_{rank}": f"channel_{rank} / transactions"
        for rank in range(_CHANNEL_COUNT)
    },
}

# Smoothing term added to every variance, in squared hundredths, so that a constant feature cannot dominate.
_VARIANCE_FLOOR = 25


def predict_segments(star: Star, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Return each customer's ``predicted_segment`` from a model trained on all other labelled customers.

    A customer is labelled only if their stored segment exactly matches one of ``segments``.
    The prediction is null only if there are no other labelled customers.
    """
    id_columns = ["customer_id", "known_segment", "transactions"]
    features = store(_build_customer_features(star, segments)).unpivot(
        id_columns, list(_FEATURES), "feature", "x"
    )
    # Safe to broadcast: the model has one row per segment and feature, regardless of the number of customers.
    with_stats = _with_leave_one_out_stats(
        features.dropna(subset="x").join(
            broadcast(_compute_segment_stats(features)), "feature"
        )
    )

    # Frequency is never null, so the maximum count across features is the segment size.
    log_prior = ln(F.max("peers"))
    log_likelihood = F.sum(
        expr("-((x - mean) * (x - mean) / variance + ln(variance)) / 2")
    )
    scores = with_stats.groupBy(*id_columns, "segment").agg(
        (log_prior + log_likelihood).alias("score")
    )
    candidate = expr(
        "if(segment IS NULL OR score IS NULL, NULL, struct(score, segment))"
    )
    return scores.groupBy(*id_columns).agg(
        F.max(candidate)["segment"].alias("predicted_segment")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row comparing accuracy on labelled customers with a majority-class baseline."""
    per_segment = (
        predictions.dropna(subset="known_segment")
        .groupBy("known_segment")
        .agg(
            F.count("*").alias("customers"),
            expr("count_if(predicted_segment = known_segment) AS correct"),
        )
    )
    return per_segment.agg(
        F.sum("customers").alias("held_out_customers"),
        percent(F.sum("correct"), F.sum("customers")).alias("accuracy_pct"),
        percent(F.max("customers"), F.sum("customers")).alias("commonest_segment_pct"),
    )


def _build_customer_features(star: Star, segments: Sequence[str]) -> DataFrame:
    """Build one row of features per customer, in integer hundredths. No feature depends on the segment label."""
    day = unix_date("sale_date")
    channels = checkpoint(
        star.sales.groupBy("sales_channel").agg(
            F.count("*").alias("n"), F.max(day).alias("latest")
        )
    )
    top_channels = [
        row.sales_channel
        for row in channels.orderBy(desc("n"), "sales_channel").take(_CHANNEL_COUNT)
    ]
    channel_counts = [
        count_if(col("sales_channel").eqNullSafe(channel)) for channel in top_channels
    ]
    channel_counts += [lit(0)] * (_CHANNEL_COUNT - len(top_channels))

    customer_sales = star.sales.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        expr("sum(bigint(100 * ln(1 + abs(double(quantity))))) AS basket_sum"),
        F.min(day).alias("first_day"),
        F.sum(day).alias("day_sum"),
        *[count.alias(f"channel_{rank}") for rank, count in enumerate(channel_counts)],
    )
    segment = col("customer_segment")
    return (
        star.customers.join(customer_sales, "customer_id", "left")
        .fillna(0, ["transactions"])
        .withColumn("latest_day", channels.agg(F.max("latest")).scalar())
        .select(
            "customer_id",
            when(segment.isin(*segments), segment).alias("known_segment"),
            "transactions",
            *[
                expr(f"bigint(100 * {formula}) AS {name}")
                for name, formula in _FEATURES.items()
            ],
        )
    )


def _compute_segment_stats(features: DataFrame) -> DataFrame:
    """Compute sufficient statistics per feature and ``segment`` (null if unlabelled), plus global feature averages."""
    segment_stats = (
        features.groupBy("feature", col("known_segment").alias("segment"))
        .agg(
            F.count("x").alias("n"),
            F.sum("x").alias("total"),
            expr("sum(x * x) AS squares"),
        )
        .fillna(0)
    )
    return segment_stats.selectExpr(
        "*",
        "try_divide(sum(total) OVER (PARTITION BY feature), sum(n) OVER (PARTITION BY feature)) AS usual_x",
        "try_divide(sum(squares) OVER (PARTITION BY feature), sum(n) OVER (PARTITION BY feature)) AS usual_square",
    )


def _with_leave_one_out_stats(df: DataFrame) -> DataFrame:
    """Add the leave-one-out count (``peers``), ``mean`` and ``variance`` for each customer, feature and segment.

    Each segment is smoothed with one pseudo-observation at the global average, so even an empty one has a mean.
    """
    return (
        df.selectExpr("*", "int(segment <=> known_segment) AS own")
        .selectExpr(
            "*",
            "n - own AS peers",
            "(total - own * x + usual_x) / (n - own + 1) AS mean",
        )
        .selectExpr(
            "*",
            f"(squares - own * x * x + usual_square) / (peers + 1) - mean * mean + {_VARIANCE_FLOOR} AS variance",
        )
    )
