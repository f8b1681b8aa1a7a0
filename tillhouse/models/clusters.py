"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.errors import NotConvergedError
from tillhouse.models.store import load_model_values, save_model_values
from tillhouse.plans.rfm import MEASURE_COLUMNS, rfm_measures
from tillhouse.sources.warehouse import Warehouse

MODEL_NAME = "clusters"
MAX_PASSES = 1_000


def train_clusters(
    warehouse: Warehouse, sales: DataFrame, clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Fit and save the scaling statistics and centroids, and return each customer's cluster."""
    rfm_df = rfm_measures(sales)
    scaling_stats = rfm_df.agg(
        count("*").alias("customers"),
        *(avg(log1p(name)).alias(f"mean_{name}") for name in MEASURE_COLUMNS),
        *(
            stddev_pop(log1p(name)).alias(f"deviation_{name}")
            for name in MEASURE_COLUMNS
        ),
    )
    model = scaling_stats.first().asDict()
    centroids = []
    if model["customers"]:
        features_df = rfm_df.select(
            array_to_vector(array(*_standardize_features(model))).alias("features")
        )
        kmeans_model = KMeans(k=clusters, seed=seed, tol=0.01, maxIter=MAX_PASSES).fit(
            features_df
        )
        if kmeans_model.summary.numIter >= MAX_PASSES:
            raise NotConvergedError(
                f"the centres were still moving after {MAX_PASSES} passes"
            )
        centroids = kmeans_model.clusterCenters()
    model["clusters"] = len(centroids)
    # Sort by spend so that cluster 0 is always the lowest-value segment.
    for cluster_id, centroid in enumerate(
        sorted(centroids, key=lambda centroid: centroid[-1])
    ):
        model |= {
            f"centre_{cluster_id}_{name}": float(x)
            for name, x in zip(MEASURE_COLUMNS, centroid, strict=True)
        }
    save_model_values(warehouse, MODEL_NAME, model)
    return _assign_nearest_cluster(rfm_df, model)


def assign_clusters(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Assign each customer to the nearest saved centroid."""
    return _assign_nearest_cluster(
        rfm_measures(sales), load_model_values(warehouse, MODEL_NAME)
    )


def _standardize_features(model: Mapping[str, float]) -> list[Column]:
    """Log-transform and standardise the RFM measures, mapping zero-variance measures to 0."""
    return [
        (
            (log1p(name) - model[f"mean_{name}"]) / model[f"deviation_{name}"]
            if model[f"deviation_{name}"]
            else lit(0.0)
        )
        for name in MEASURE_COLUMNS
    ]


def _assign_nearest_cluster(rfm_df: DataFrame, model: Mapping[str, float]) -> DataFrame:
    features = dict(zip(MEASURE_COLUMNS, _standardize_features(model), strict=True))
    squared_distances = array(
        *(
            sum(
                (x - model[f"centre_{cluster_id}_{name}"]) ** 2
                for name, x in features.items()
            )
            for cluster_id in range(int(model["clusters"]))
        )
    ).cast("array<double>")
    nearest_cluster = array_position("distances", array_min("distances")) - 1
    return rfm_df.withColumn("distances", squared_distances).select(
        "customer_id", *MEASURE_COLUMNS, nearest_cluster.cast("int").alias("cluster")
    )
