"""Clustering reports: sizes, profiles, outliers, silhouette scores and selection of k."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
)

from sievemill.frames import cached, run_in_parallel, create_local_df
from sievemill.functions.literals import map_literal, sql_double
from sievemill.functions.names import column
from sievemill.operators.clustering import (
    ClusterModel,
    KMeansSettings,
    fit_vectors,
    with_squared_distances,
)
from sievemill.operators.scaling import Scaling
from sievemill.schemas import PREDICTION

_MIN_SIGNIFICANT_WEIGHT = 1e-6


@dataclass(frozen=True)
class ClusterScore:
    """Cohesion and separation metrics for a non-empty cluster."""

    cluster_id: int
    n_rows: int
    within_ss: float
    silhouette: float


def cluster_sizes(predictions_df: DataFrame) -> DataFrame:
    """Return `n_rows` for each non-empty cluster, ordered by `prediction`."""
    return (
        predictions_df.groupBy(PREDICTION)
        .agg(count("*").alias("n_rows"))
        .orderBy(PREDICTION)
    )


def cluster_profiles(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return `n_rows`, `share`, `within_ss` and unscaled feature means for every cluster, including empty ones."""
    feature_cols = model.scaling.names
    stats_df = (
        model.assign(df)
        .groupBy(col(PREDICTION).alias("cluster_id"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("squared_distance").alias("within_ss"),
            *(avg(column(name)).alias(name) for name in feature_cols),
        )
    )
    # The unpartitioned window only spans one row per centroid.
    share = try_divide("n_rows", F.sum("n_rows").over(Window.partitionBy()))
    return (
        model.to_frame(df.sparkSession)
        .select("cluster_id")
        .join(broadcast(stats_df), "cluster_id", "left")
        .select(
            "cluster_id",
            "n_rows",
            share.alias("share"),
            "within_ss",
            *map(column, feature_cols),
        )
        .fillna(0, ["n_rows", "share", "within_ss"])
    )


def describe_centroids(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each centroid's coordinates with its cluster's `n_rows` and `within_ss`."""
    stats_df = cluster_profiles(df, model).select("cluster_id", "n_rows", "within_ss")
    return model.to_frame(df.sparkSession).join(stats_df, "cluster_id")


def find_cluster_outliers(
    df: DataFrame, model: ClusterModel, key: str, n: int = 10
) -> DataFrame:
    """Return the `n` rows farthest from the centroid in each cluster, with their rank (`place`) and `distance`.

    Spark also applies the rank limit before the shuffle, so a cluster's task gets at most `n` rows per input partition.
    """
    distance_window = Window.partitionBy(PREDICTION).orderBy(desc("distance"), key)
    return (
        model.assign(df)
        .withColumn("distance", sqrt("squared_distance"))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= n)
    )


def project_pca_2d(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Assign clusters and project the standardized features onto the first two principal components, `pc1` and `pc2`.

    A single aggregation computes the covariance matrix, which has one row per feature. Each component's sign is
    chosen so that its first significant weight is positive.
    """
    coordinate_cols = model.coordinates
    upper_indices = np.triu_indices(len(coordinate_cols))
    cov_exprs = (
        f"covar_pop({coordinate_cols[i]}, {coordinate_cols[j]})"
        for i, j in zip(*upper_indices)
    )
    cov_matrix = np.zeros((len(coordinate_cols), len(coordinate_cols)))
    cov_matrix[upper_indices] = [
        value or 0.0 for value in model.with_points(df).selectExpr(*cov_exprs).first()
    ]

    projections = {"pc1": lit(0.0), "pc2": lit(0.0)}
    for component, eigenvector in zip(
        list(projections), np.linalg.eigh(cov_matrix, "U").eigenvectors.T[::-1]
    ):
        weights = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector) > _MIN_SIGNIFICANT_WEIGHT][0]
        )
        projections[component] = expr(
            " + ".join(
                f"{name} * {sql_double(weight)}"
                for name, weight in zip(coordinate_cols, weights)
            )
        )
    return (
        model.with_points(model.assign(df))
        .withColumns(projections)
        .drop(*coordinate_cols)
    )


def score_clusters(
    points_df: DataFrame, models: Sequence[ClusterModel]
) -> list[list[ClusterScore]]:
    """Compute the cost and exact mean silhouette (squared Euclidean) of each model's non-empty clusters.

    A point's mean squared distance to a cluster's points is its squared distance to their mean plus their variance.
    This avoids pairwise distances and scores all models in two passes: one for the moments and one for the scores.
    """
    coordinate_cols = models[0].coordinates
    for i, model in enumerate(models):
        renames = {"_nearest": f"_nearest_{i}", "squared_distance": f"_cost_{i}"}
        points_df = model.with_nearest(points_df).withColumnsRenamed(renames)

    def group_by_cluster(df: DataFrame, metric_prefix: str) -> GroupedData:
        stack_args = ", ".join(
            f"{i}, _nearest_{i}, {metric_prefix}_{i}" for i in range(len(models))
        )
        stacked = expr(f"stack({len(models)}, {stack_args})").alias(
            "model", "centre", "figure"
        )
        return df.select(*coordinate_cols, stacked).groupBy("model", "centre")

    moments_df = group_by_cluster(points_df, "_cost").agg(
        count("*").alias("n_rows"),
        F.sum("figure").alias("within_ss"),
        array(*map(avg, coordinate_cols)).alias("mean"),
        sum(map(var_pop, coordinate_cols)).alias("variance"),
    )
    cluster_stats = sorted(moments_df.collect())
    clusters_by_model = [
        [cluster for cluster in cluster_stats if cluster.model == i]
        for i in range(len(models))
    ]
    for i, clusters in enumerate(clusters_by_model):
        points_df = _with_silhouette(points_df, coordinate_cols, clusters, i)
    silhouettes = {
        (i, centroid_index): mean
        for i, centroid_index, mean in group_by_cluster(points_df, "_silhouette")
        .avg("figure")
        .collect()
    }
    return [
        [
            ClusterScore(
                model.ids[row.centre],
                row.n_rows,
                row.within_ss,
                silhouettes[row.model, row.centre],
            )
            for row in cluster_rows
        ]
        for model, cluster_rows in zip(models, clusters_by_model)
    ]


def overall_silhouette(scores: Sequence[ClusterScore]) -> float:
    """Return the mean silhouette over all rows."""
    return sum(score.silhouette * score.n_rows for score in scores) / sum(
        score.n_rows for score in scores
    )


def silhouette_report(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return one row per non-empty cluster with its mean silhouette and the overall mean."""
    (scores,) = score_clusters(model.with_points(df), [model])
    return create_local_df(
        df.sparkSession,
        (
            [
                score.cluster_id,
                score.n_rows,
                score.silhouette,
                overall_silhouette(scores),
            ]
            for score in scores
        ),
        "cluster_id bigint, n_rows bigint, silhouette double, overall_silhouette double",
    )


def compare_cluster_counts(
    df: DataFrame,
    scaling: Scaling,
    k_values: Sequence[int],
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Fit a model for each k and compare cost and silhouette. `best` marks the highest silhouette.

    The source is read once. All fits share the cached feature vectors, and the models are scored together.
    """
    if df.isEmpty():
        raise ValueError("the table has no rows")
    with cached(scaling.standardize(df).select("features")) as features_df:
        models = run_in_parallel(
            df.sparkSession,
            lambda k: fit_vectors(features_df, scaling, replace(settings, k=k)),
            k_values,
        )
        feature_array = vector_to_array(col("features"))
        points_df = features_df.select(
            *(
                feature_array[i].alias(name)
                for i, name in enumerate(models[0].coordinates)
            )
        )
        scores_by_k = dict(zip(k_values, score_clusters(points_df, models)))
    best_k = max(scores_by_k, key=lambda k: (overall_silhouette(scores_by_k[k]), -k))
    # The sum of squares of a non-constant standardized column is n_rows - 1.
    n_rows = sum(score.n_rows for score in scores_by_k[best_k])
    total_ss = float((n_rows - 1) * sum(scale.std > 0 for scale in scaling.columns))
    return create_local_df(
        df.sparkSession,
        (
            [
                k,
                sum(score.within_ss for score in scores),
                total_ss,
                overall_silhouette(scores),
                k == best_k,
            ]
            for k, scores in scores_by_k.items()
        ),
        "k int, within_ss double, total_ss double, silhouette double, best boolean",
    )


def _with_silhouette(
    points_df: DataFrame,
    coordinate_cols: Sequence[str],
    clusters: Sequence[Row],
    model_index: int,
) -> DataFrame:
    """Add `_silhouette_<model_index>`. The score is 0 for singleton clusters or when there is only one cluster."""
    output_col = f"_silhouette_{model_index}"
    nearest_col = f"_nearest_{model_index}"
    if len(clusters) < 2:
        return points_df.withColumn(output_col, lit(0.0))
    distance_exprs = {
        cluster.centre: f"_distances[{i}] + {sql_double(cluster.variance)}"
        for i, cluster in enumerate(clusters)
    }

    def build_min_distance(operator: str) -> Column:
        candidates = (
            f"IF({nearest_col} {operator} {index}, {distance}, NULL)"
            for index, distance in distance_exprs.items()
        )
        return expr(f"least({', '.join(candidates)})")

    sizes = map_literal(
        {cluster.centre: cluster.n_rows for cluster in clusters}, "int", "bigint"
    )
    size = sizes[col(nearest_col)]
    intra_dist = col("_own")
    inter_dist = col("_other")
    return (
        with_squared_distances(
            points_df, coordinate_cols, [cluster.mean for cluster in clusters]
        )
        .withColumns(
            {
                "_own": try_divide(build_min_distance("=") * size, size - 1),
                "_other": build_min_distance("<>"),
            }
        )
        .withColumn(
            output_col,
            coalesce(
                try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)),
                lit(0.0),
            ),
        )
        .drop("_distances", "squared_distance", "_own", "_other")
    )
