"""Market segmentation of dwellings with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop

from deedmart.learning.features import SIZE_COLUMNS, compute_dwelling_sizes
from deedmart.storage.scratch import materialize
from deedmart.warehouse.market import Market

NUM_SEGMENTS = 6

# Restart k-means with a new seed if the within-cluster variance exceeds this fraction of the total.
GOOD_FIT_THRESHOLD = 0.3
MAX_STARTS = 5


def segment_dwellings(sizes: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` from k-means on the standardised logs of area, bedrooms and bathrooms.

    Segments are numbered from 0 by ascending area. Dwellings with identical features are clustered as one weighted
    point, so duplicates don't add to the cost of an iteration.
    """
    sizes = materialize(sizes)
    logs = [log1p(name) for name in SIZE_COLUMNS]
    count, *moments = sizes.agg(
        F.count("*"), *[array(avg(log), stddev_pop(log)) for log in logs]
    ).first()
    scaled = [
        (log - mean) / stddev
        for log, (mean, stddev) in zip(logs, moments, strict=True)
        if stddev
    ]
    if not scaled:
        return sizes.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*scaled))
    points = sizes.groupBy(*SIZE_COLUMNS).count().withColumn("features", feature_vector)
    models = []
    for seed in range(MAX_STARTS):
        models.append(
            KMeans(
                k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=0.01
            ).fit(points)
        )
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * count * len(scaled):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(sizes.withColumn("features", feature_vector))
    return predictions.select(
        *sizes.columns, segment_ids[col("prediction")].alias("segment")
    )


def dwelling_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dwellings that have a finished area into six market segments by size and rooms."""
    return segment_dwellings(
        compute_dwelling_sizes(Market(spark, data_dir).interiors).filter(
            col("finished_area") > 0
        )
    )
