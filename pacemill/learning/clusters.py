"""Cluster subjects by their mix of walking, power walking, strength and other exercise."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from pacemill.reports.weekly import category_minutes
from pacemill.session import materialize
from pacemill.sources.warehouse import Warehouse
from pacemill.staging.points import CATEGORIES

CLUSTER_MEMBERS_TABLE = "cluster_members"
CLUSTER_CENTRES_TABLE = "cluster_centres"
SHARE_COLUMNS = tuple(f"{category}_share" for category in CATEGORIES)


def compute_exercise_mix(categorized: DataFrame) -> DataFrame:
    """Compute each category's share of a subject's exercise minutes, using positive durations only."""
    by_subject = categorized.filter(col("duration_minutes") > 0).groupBy("subject_id")
    shares = [col(f"{category}_min") / col("total_min") for category in CATEGORIES]
    return by_subject.agg(*category_minutes()).select(
        "subject_id", *[share.alias(name) for share, name in zip(shares, SHARE_COLUMNS)]
    )


def cluster_subjects(
    categorized: DataFrame, warehouse: Warehouse, num_clusters: int = 4
) -> DataFrame:
    """Run k-means on subjects' exercise mix and store the cluster assignments, centroids and sizes."""
    mixes = materialize(compute_exercise_mix(categorized))
    if len(mixes.select(*SHARE_COLUMNS).distinct().head(2)) < 2:
        assignments = mixes.withColumn("cluster_id", lit(0))
    else:
        features = mixes.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
        kmeans = KMeans(k=num_clusters, predictionCol="cluster_id", maxIter=50, seed=0)
        assignments = kmeans.fit(features).transform(features).drop("features")
    warehouse.write(CLUSTER_MEMBERS_TABLE, assignments)
    centroids = (
        warehouse[CLUSTER_MEMBERS_TABLE]
        .groupBy("cluster_id")
        .agg(
            *[avg(name).alias(name) for name in SHARE_COLUMNS],
            count("*").alias("subjects"),
        )
    )
    warehouse.write(CLUSTER_CENTRES_TABLE, centroids)
    warehouse.commit()
    return warehouse[CLUSTER_MEMBERS_TABLE]
