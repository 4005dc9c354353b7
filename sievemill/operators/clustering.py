"""K-means on standardized features: model fitting, cluster assignment and centroid refinement."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from sievemill.frames import cached, with_column_evaluated_once, create_local_df
from sievemill.functions.literals import array_literal, sql_double
from sievemill.functions.names import column, quote_identifier
from sievemill.operators.scaling import Scaling
from sievemill.schemas import PREDICTION
from sievemill.sources.folders import read_manifest, write_manifest

Point = tuple[float, ...]

# Centroids are embedded in the query plan, so their count is checked when loading them from a table.
MAX_CENTROIDS = 1000


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. Fitting stops after `max_iterations` or once no centroid moves more than `tolerance`."""

    k: int = 11
    seed: int = 42
    max_iterations: int = 20
    tolerance: float = 1e-4


@dataclass(frozen=True)
class ClusterModel:
    """Centroids in standardized feature space, ordered by cluster ID, with the corresponding feature scaling."""

    scaling: Scaling
    ids: tuple[int, ...]
    centres: tuple[Point, ...]

    @classmethod
    def from_table(cls, scaling: Scaling, centroids_df: DataFrame) -> "ClusterModel":
        """Build a model from a centroid table with `cluster_id` and one coordinate column per feature."""
        rows = sorted(
            centroids_df.select("cluster_id", *map(column, scaling.names)).take(
                MAX_CENTROIDS + 1
            )
        )
        if not 0 < len(rows) <= MAX_CENTROIDS:
            raise ValueError(f"a cluster model has from 1 to {MAX_CENTROIDS} centres")
        return cls(
            scaling,
            tuple(row[0] for row in rows),
            tuple(tuple(row[1:]) for row in rows),
        )

    @property
    def coordinates(self) -> list[str]:
        """The names of the columns that `with_points` adds."""
        return [f"_z{i}" for i in range(len(self.scaling.columns))]

    def with_points(self, df: DataFrame) -> DataFrame:
        """Impute missing features and add the standardized coordinate columns."""
        scaled_cols = (scale.standardized() for scale in self.scaling.columns)
        return self.scaling.fill(df).withColumns(
            dict(zip(self.coordinates, scaled_cols))
        )

    def with_nearest(self, points_df: DataFrame) -> DataFrame:
        """Add the nearest centroid's index (`_nearest`) and `squared_distance`. Ties go to the lowest index."""
        distances_df = with_squared_distances(points_df, self.coordinates, self.centres)
        nearest_index = expr(
            "CAST(array_position(_distances, squared_distance) - 1 AS INT)"
        )
        return with_column_evaluated_once(distances_df, "_nearest", nearest_index).drop(
            "_distances"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Impute missing features and add `prediction` and `squared_distance`. Needs no shuffle; supports streaming."""
        cluster_id = array_literal(self.ids, "bigint")[col("_nearest")]
        predictions_df = self.with_nearest(self.with_points(df)).withColumn(
            PREDICTION, cluster_id
        )
        return predictions_df.drop("_nearest", *self.coordinates)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per centroid, with `cluster_id` and a coordinate column named after each feature."""
        schema = ", ".join(
            [
                "cluster_id bigint",
                *(f"{quote_identifier(name)} double" for name in self.scaling.names),
            ]
        )
        return create_local_df(
            spark,
            (
                [cluster_id, *centroid]
                for cluster_id, centroid in zip(self.ids, self.centres)
            ),
            schema,
        )

    def to_manifest(self) -> dict:
        return self.scaling.to_manifest() | {"ids": self.ids, "centres": self.centres}

    @classmethod
    def from_manifest(cls, manifest: dict) -> "ClusterModel":
        return cls(
            Scaling.from_manifest(manifest),
            tuple(manifest["ids"]),
            tuple(map(tuple, manifest["centres"])),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save columns, fill values, scales and centroids in one manifest, overwriting any existing model."""
        write_manifest(spark, path, self.to_manifest())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        return cls.from_manifest(read_manifest(spark, path))


def with_squared_distances(
    points_df: DataFrame, coordinate_cols: Sequence[str], centroids: Sequence[Point]
) -> DataFrame:
    """Add `_distances`, each point's squared distance to every centroid, and their minimum as `squared_distance`.

    Both columns repeat the same expressions on purpose. Spark's subexpression elimination evaluates each once in
    its own generated method, whereas inlining them all would produce a method too large for the JIT compiler.
    """

    def build_distance_sql(centroid: Point) -> str:
        pairs = zip(coordinate_cols, centroid, strict=True)
        return " + ".join(
            f"pow({name} - {sql_double(value)}, 2D)" for name, value in pairs
        )

    distances_sql = ", ".join(map(build_distance_sql, centroids))
    return points_df.withColumns(
        {
            "_distances": expr(f"array({distances_sql})"),
            "squared_distance": expr(f"least({distances_sql}, double('inf'))"),
        }
    )


def fit_clusters(
    df: DataFrame, scaling: Scaling, settings: KMeansSettings = KMeansSettings()
) -> ClusterModel:
    """Fit MLlib k-means on all rows. The model has fewer than k centroids only with fewer than k distinct points."""
    if all(scale.fill is None for scale in scaling.columns) and df.isEmpty():
        raise ValueError("the table has no rows")
    return fit_vectors(scaling.standardize(df).select("features"), scaling, settings)


def fit_vectors(
    features_df: DataFrame, scaling: Scaling, settings: KMeansSettings
) -> ClusterModel:
    """Fit k-means on the standardized `features` vectors. MLlib caches them unless they are already cached."""
    estimator = KMeans(
        k=settings.k,
        seed=settings.seed,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    centroids = estimator.fit(features_df).clusterCenters()
    if len(centroids) < settings.k:
        # Initialization uses sampling, and on tiny datasets the default two steps can yield fewer than k centroids.
        centroids = estimator.setInitSteps(settings.k).fit(features_df).clusterCenters()
    return ClusterModel(
        scaling,
        tuple(range(len(centroids))),
        tuple(tuple(centroid.tolist()) for centroid in centroids),
    )


def compute_cluster_means(
    points_df: DataFrame, model: ClusterModel
) -> dict[int, tuple[int, Point]]:
    """Return each cluster's point count and mean, keyed by centroid index. Empty clusters are omitted."""
    stats_df = (
        model.with_nearest(points_df)
        .groupBy("_nearest")
        .agg(count("*"), *map(avg, model.coordinates))
    )
    return {
        index: (n_points, tuple(mean)) for index, n_points, *mean in stats_df.collect()
    }


def refine_clusters(
    df: DataFrame, model: ClusterModel, settings: KMeansSettings = KMeansSettings()
) -> tuple[ClusterModel, int]:
    """Warm-start k-means from a model's centroids and return the updated model and the iteration count.

    Cluster IDs are preserved, and empty clusters keep their centroids. MLlib's DataFrame API does not
    accept initial centroids, so each iteration runs as one aggregation over the cached points.
    """
    n_iterations = 0
    with cached(model.with_points(df).select(*model.coordinates)) as points_df:
        for n_iterations in range(1, settings.max_iterations + 1):
            means = compute_cluster_means(points_df, model)
            new_centroids = tuple(
                means[i][1] if i in means else centroid
                for i, centroid in enumerate(model.centres)
            )
            max_shift = max(map(math.dist, model.centres, new_centroids))
            model = replace(model, centres=new_centroids)
            if max_shift <= settings.tolerance:
                break
    return model, n_iterations
