"""Similarity search and clustering on etch signatures (each main sensor's mean during etch)."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.fab import ETCH_FAILURE, SENSOR_COLUMNS, TOLERANCE
from waferline.operators.neighbours import nearest_neighbours
from waferline.operators.readings import step_signatures
from waferline.operators.results import wafers_failing_with
from waferline.scratch import materialize
from waferline.session import run_concurrently

FEATURE_COLUMNS = [f"{name}_scaled" for name in SENSOR_COLUMNS.values()]

_POINTS_PER_TASK = 250_000


def scaled_signatures(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Return signatures with `FEATURE_COLUMNS` scaled by sensor tolerance to be comparable."""
    return step_signatures(readings, logs).withColumns(
        {
            f"{name}_scaled": F.col(name) / TOLERANCE[sensor]
            for sensor, name in SENSOR_COLUMNS.items()
        }
    )


def find_similar_wafers(
    readings: DataFrame, logs: DataFrame, results: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Find the nearest neighbours, by signature, of each wafer that failed at etch."""
    failed_wafers = wafers_failing_with(results, ETCH_FAILURE).withColumn(
        "failed", F.lit(True)
    )
    signatures = materialize(
        scaled_signatures(readings, logs).join(failed_wafers, "wafer_id", "left")
    )
    return nearest_neighbours(
        signatures, "wafer_id", FEATURE_COLUMNS, F.col("failed"), num_neighbours
    )


def cluster_wafers(
    readings: DataFrame, logs: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Cluster wafers into operating regimes with k-means, numbered from 1 by ascending pressure.

    Keeps the lowest-cost model of `num_inits` seeded runs. Seeded sampling depends on row order,
    so the input is first partitioned and sorted deterministically.
    """
    signatures = materialize(scaled_signatures(readings, logs))
    output_cols = ["wafer_id", *SENSOR_COLUMNS.values()]
    num_rows = signatures.count()
    if not num_rows:
        return signatures.select(*output_cols, F.lit(1).alias("cluster_no"))

    features_df = signatures.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    num_partitions = math.ceil(num_rows / _POINTS_PER_TASK)
    sorted_df = features_df.repartition(
        num_partitions, "wafer_id"
    ).sortWithinPartitions("wafer_id")
    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=5, maxIter=100)
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        readings.sparkSession,
        *[partial(kmeans.fit, sorted_df) for kmeans in estimators],
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_rows, 9)
    )

    clustered_df = best_model.transform(features_df)
    centroids = clustered_df.groupBy("prediction").agg(
        *[F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    )
    cluster_order = F.lit(
        [
            row.prediction
            for row in centroids.orderBy(*FEATURE_COLUMNS).take(num_clusters)
        ]
    )
    cluster_no = F.array_position(cluster_order, F.col("prediction")).cast("int")
    return clustered_df.select(*output_cols, cluster_no.alias("cluster_no"))
