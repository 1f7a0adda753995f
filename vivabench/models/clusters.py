"""K-means clustering of answer embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.sql import listed
from vivabench.functions.vectors import squared_distance
from vivabench.models.directions import EMBEDDING_SIZE
from vivabench.operators.grouping import summarize


def assign_clusters(
    answers: DataFrame, num_clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster the ``direction`` vectors with k-means and add a ``label`` column. The input should be materialized."""
    if answers.isEmpty():
        return answers.selectExpr("*", "0 AS label")
    features_df = answers.withColumn("features", array_to_vector("direction"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=5e-3, predictionCol="label"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def compute_cluster_means(
    labelled_df: DataFrame, embedding_size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return one row per non-empty cluster, with a consecutive ``cluster_no``, its size and its ``mean`` vector."""
    mean_expr = (
        f"array({listed(f'avg(direction[{i}])' for i in range(embedding_size))})"
    )
    means = summarize(labelled_df, ["label"], cluster_size="count(1)", mean=mean_expr)
    sorted_by_size = summarize(
        means,
        [],
        clusters="sort_array(collect_list(struct(cluster_size, label, mean)), false)",
    )
    numbered = sorted_by_size.selectExpr(
        "posexplode(clusters) AS (cluster_no, cluster)"
    )
    return numbered.selectExpr("cluster_no", "cluster.*")


def compute_cluster_distances(labelled_df: DataFrame, means: DataFrame) -> DataFrame:
    """Return each sample's cluster and its squared distance from the cluster mean.

    ``means`` has only one row per cluster, so it is broadcast.
    """
    return labelled_df.join(F.broadcast(means), "label").selectExpr(
        "sample_id",
        "cluster_no",
        "cluster_size",
        f"{squared_distance('direction', 'mean')} AS squared_distance",
    )
