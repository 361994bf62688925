"""K-means customer clustering on recency, frequency and spend (RFM) features derived from sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    expr,
    lit,
)

from starledger.functions.measures import sum_measures
from starledger.operators.star import SalesSource
from starledger.sources.scratch import store

RFM_FEATURES = ("recency", "frequency", "spend")

_CUSTOMERS_PER_PARTITION = 100_000
_SEEDS = range(1, 11)

# K-means has converged when no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def cluster_customers(source: SalesSource, clusters: int = 3) -> DataFrame:
    """Return each buyer's standardised features and ``cluster_no``, numbered from 1 by descending mean sales.

    Spark seeds k-means per partition, so rows are partitioned and sorted by customer id alone.
    This makes the result independent of input row order and Spark cluster size.
    """
    features, num_customers = _build_standardised_features(source)
    if num_customers == 0:
        return features.withColumn("cluster_no", lit(None).cast("int"))

    num_partitions = num_customers // _CUSTOMERS_PER_PARTITION + 1
    sorted_features = features.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    vectors = VectorAssembler(
        inputCols=list(RFM_FEATURES), outputCol="features"
    ).transform(sorted_features)
    # K-means occasionally produces an empty cluster; retry with another seed when it does.
    for seed in _SEEDS:
        # Spark's block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=clusters,
            seed=seed,
            solver="row",
            initSteps=3,
            maxIter=200,
            tol=_CONVERGENCE_TOLERANCE,
        )
        centroids = k_means.fit(vectors).clusterCenters()
        assigned = features.withColumn("cluster", _nearest_centroid(centroids))
        cluster_stats = (
            assigned.groupBy("cluster")
            .agg(avg("gross_sales").alias("mean_sales"))
            .collect()
        )
        if len(cluster_stats) == len(centroids):
            break

    ranked_clusters = [
        row.cluster
        for row in sorted(cluster_stats, key=lambda row: (-row.mean_sales, row.cluster))
    ]
    cluster_no = array_position(lit(ranked_clusters), col("cluster")).cast("int")
    return assigned.select(*features.columns, cluster_no.alias("cluster_no"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's customer count, mean sales and mean feature values."""
    return clustered.groupBy("cluster_no").agg(
        count("*").alias("customers"),
        avg("gross_sales").alias("mean_sales"),
        *[avg(name).alias(name) for name in RFM_FEATURES],
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to each row."""
    squared_distances = [
        expr(
            " + ".join(
                f"pow({name} - ({float(value)!r}D), 2)"
                for name, value in zip(RFM_FEATURES, centroid)
            )
        )
        for centroid in centroids
    ]
    return array_position(
        array(*squared_distances), array_min(array(*squared_distances))
    )


def _build_standardised_features(source: SalesSource) -> tuple[DataFrame, int]:
    """Return each buyer's RFM features as z-scores (0 for a constant feature), and the number of buyers."""
    measures = ("transactions", "gross_sales")
    rfm = store(
        source.facts(["sold_customer_id", "sale_date"], measures)
        .groupBy(col("sold_customer_id").alias("customer_id"))
        .agg(F.max("sale_date").alias("last_sale"), *sum_measures(measures))
        .selectExpr(
            "*",
            "double(-unix_date(last_sale)) AS recency",
            "ln(transactions) AS frequency",
            "ln(1 + greatest(double(gross_sales), 0D)) AS spend",
        )
    )
    stats = rfm.selectExpr(
        "count(*) AS customers",
        "max(last_sale) AS latest_sale",
        *[
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0)) AS {name}"
            for name in RFM_FEATURES
        ],
    ).first()

    def standardise(name: str) -> Column:
        mean, stddev = stats[name]
        return ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(name)

    recency_days = datediff(lit(stats.latest_sale), "last_sale").alias("recency_days")
    return (
        rfm.select(
            "customer_id", recency_days, *measures, *map(standardise, RFM_FEATURES)
        ),
        stats.customers,
    )
