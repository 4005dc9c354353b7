"""Streaming product jobs: export ingestion, missing value monitoring and incremental clustering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from sievemill.frames import create_local_df, union_by_name
from sievemill.operators import ingest
from sievemill.operators.clustering import ClusterModel, compute_cluster_means
from sievemill.operators.profile import missing_profile
from sievemill.schemas import CODE, PREDICTION, product_schema
from sievemill.sources.export import Export, split_exports_by_header
from sievemill.sources.folders import read_manifest, write_manifest
from sievemill.sources.headers import SOURCE_FILE
from sievemill.streaming.job import StreamJob
from sievemill.streaming.tables import (
    BatchLog,
    KeyedTable,
    batch_folder,
    list_batch_ids,
)


def ingest_export_stream(
    lines: DataFrame, fields: Sequence[str], job: StreamJob
) -> tuple[DataFrame, DataFrame]:
    """Load a `stream_export` into `products`, route incomplete lines to `quarantine`, and return both tables.

    Each file is parsed with its own header. If a file lacks one of `fields`, the stream fails and reports its name.
    """
    spark = lines.sparkSession
    columns = ingest.resolve_load_columns(fields)
    products = BatchLog(
        spark, job.path("products"), product_schema(columns, DoubleType())
    )
    quarantine = BatchLog(
        spark,
        job.path("quarantine"),
        ingest.bad_lines(Export((), lines.select("line"))).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        exports = split_exports_by_header(batch_df)
        if exports:
            complete = (
                replace(export, lines=export.lines.filter(ingest.is_complete(export)))
                for export in exports
            )
            products.write(
                union_by_name(
                    ingest.parse_products_strict(export, columns) for export in complete
                ),
                batch_id,
            )
            quarantine.write(
                union_by_name(map(ingest.bad_lines, exports)).drop(SOURCE_FILE),
                batch_id,
            )

    job.for_each_batch(lines, write_batch)
    return products.read(), quarantine.read()


def update_missing_profile(
    df: DataFrame,
    columns: Sequence[str],
    job: StreamJob,
    max_missing_ratio: float = 0.3,
) -> DataFrame:
    """Maintain per-column missing value stats and running means in `missing_profile`, with a `too_sparse` flag."""
    profile = missing_profile(df, columns).withColumn(
        "too_sparse", col("missing_ratio") >= max_missing_ratio
    )
    return job.keep_current(profile, "missing_profile", ["column_name"])


def upsert_product_clusters(
    products: DataFrame, model: ClusterModel, job: StreamJob
) -> DataFrame:
    """Upsert the cluster of each barcode's latest revision into `product_clusters`, regardless of arrival order."""
    revisions = model.assign(products.filter(col(CODE) != "")).select(
        CODE, "product_id", "modified_at", PREDICTION
    )
    order_cols = ("modified_at", "product_id")
    path = job.path("product_clusters")
    sink = KeyedTable(
        products.sparkSession, path, revisions.schema, (CODE,), newest_by=order_cols
    ).create()
    job.for_each_batch(
        revisions, lambda batch_df, batch_id: sink.write(sink.merge(batch_df), batch_id)
    )
    return sink.publish()


@dataclass(frozen=True)
class AdaptiveCentres:
    """Mini-batch k-means state: a cluster model with each centroid's weight and cumulative row count."""

    model: ClusterModel
    weights: tuple[float, ...]
    counts: tuple[int, ...]

    def absorb(self, points: DataFrame, decay: float) -> "AdaptiveCentres":
        """Update each centroid to the weighted mean of its current position and its assigned points."""
        means = compute_cluster_means(points, self.model)
        centroids = list(self.model.centres)
        weights = [decay * w for w in self.weights]
        counts = list(self.counts)
        for i, (n_points, mean) in means.items():
            weights[i] += n_points
            counts[i] += n_points
            centroids[i] = tuple(
                old + (new - old) * n_points / weights[i]
                for old, new in zip(centroids[i], mean)
            )
        return AdaptiveCentres(
            replace(self.model, centres=tuple(centroids)), tuple(weights), tuple(counts)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the state in a format compatible with `ClusterModel.load`."""
        write_manifest(
            spark,
            path,
            self.model.to_manifest() | {"weights": self.weights, "counts": self.counts},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdaptiveCentres":
        manifest = read_manifest(spark, path)
        return cls(
            ClusterModel.from_manifest(manifest),
            tuple(manifest["weights"]),
            tuple(manifest["counts"]),
        )


def update_centres(
    df: DataFrame,
    model: ClusterModel,
    job: StreamJob,
    start_weight: float = 100.0,
    decay: float = 1.0,
) -> DataFrame:
    """Update a model's centroids with mini-batch k-means in a single pass over the stream.

    Each initial centroid has the weight of `start_weight` rows. Each batch multiplies earlier weights by `decay`,
    so a value below 1 lets the centroids track drift. The model is saved under `centres` after each batch.
    Returns the final centroids with their assigned row counts (`n_rows`) and distances from the start (`shift`).
    """
    spark, path = df.sparkSession, job.path("centres")
    initial_state = AdaptiveCentres(
        model, (start_weight,) * len(model.ids), (0,) * len(model.ids)
    )

    def load_state(batch_id: int) -> AdaptiveCentres:
        return (
            initial_state
            if batch_id < 0
            else AdaptiveCentres.load(spark, batch_folder(path, batch_id))
        )

    def update_state(points: DataFrame, batch_id: int) -> None:
        load_state(batch_id - 1).absorb(points, decay).save(
            spark, batch_folder(path, batch_id)
        )

    job.for_each_batch(model.with_points(df).select(*model.coordinates), update_state)
    final_state = load_state(max(list_batch_ids(spark, path), default=-1))
    stats = zip(
        model.ids,
        final_state.counts,
        map(math.dist, model.centres, final_state.model.centres),
    )
    stats_df = create_local_df(
        spark, stats, "cluster_id bigint, n_rows bigint, shift double"
    )
    return final_state.model.to_frame(spark).join(stats_df, "cluster_id")
