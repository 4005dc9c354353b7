"""Product clustering queries for fitting models and for applying and evaluating saved centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sqrt

from sievemill.functions.numbers import zero_if_tiny
from sievemill.operators import cluster_reports
from sievemill.operators.clustering import ClusterModel, fit_clusters, refine_clusters
from sievemill.operators.numbering import first_by_key
from sievemill.operators.scaling import Scaling
from sievemill.plans.cluster import assign_export, cluster_mart, cluster_table
from sievemill.plans.load import RESULT_TABLE
from sievemill.plans.mart import DataMart
from sievemill.queries.inputs import (
    LENIENT_QUALITY_GATE,
    PRODUCT_IDS,
    DEFAULT_QUALITY_GATE,
    load_products_and_model,
    read,
    read_stored_export,
    read_stream,
    table,
)
from sievemill.schemas import MEASURES, PREDICTION
from sievemill.sources.files import read_csv, write_csv
from sievemill.sources.folders import new_work_folder
from sievemill.sources.tables import Table
from sievemill.streaming.job import StreamJob
from sievemill.streaming.products import update_centres, upsert_product_clusters

PREVIEW_ROWS = 20


def cluster_table_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster products on the columns that pass the quality gate and return the assignments from the result table."""
    work_folder = new_work_folder(spark, "cluster-table")
    sink = table(spark, work_folder, RESULT_TABLE)
    model = cluster_table(
        table(spark, tables, "products"),
        sink,
        f"{work_folder}/model",
        DEFAULT_QUALITY_GATE,
        PRODUCT_IDS,
    )
    return _store_and_read_assignments(sink, model)


def cluster_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster products on automatically selected features and return the product count per cluster."""
    return cluster_reports.cluster_sizes(cluster_table_to_table(spark, tables))


def cluster_through_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the data mart's product view using the lenient quality gate and return the stored assignments."""
    work_folder = new_work_folder(spark, "cluster-mart")
    sink = table(spark, work_folder, RESULT_TABLE)
    mart = DataMart(LENIENT_QUALITY_GATE, PRODUCT_IDS, screen=True)
    model = cluster_mart(
        mart, table(spark, tables, "products"), sink, f"{work_folder}/model"
    )
    return _store_and_read_assignments(sink, model)


def fit_kmeans_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Fit k-means on the measures and return the centroids with each cluster's size and dispersion."""
    products = read(spark, tables, "products")
    model = fit_clusters(products, Scaling.fit(products, MEASURES))
    model.save(spark, new_work_folder(spark, "cluster-model"))
    centroids = cluster_reports.describe_centroids(products, model)
    return _rename_count_column(
        centroids.withColumn("cluster_id", col("cluster_id").cast("int"))
    )


def choose_cluster_count(spark: SparkSession, tables: str) -> DataFrame:
    """Compare cost and silhouette score for values of k around the default of 11."""
    products = read(spark, tables, "products")
    return cluster_reports.compare_cluster_counts(
        products, Scaling.fit(products, MEASURES), [5, 8, 11, 14, 17]
    )


def assign_export_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a model on the products, then use it to assign the rows of a new export to clusters."""
    products = read(spark, tables, "products")
    model_path = new_work_folder(spark, "cluster-model")
    fit_clusters(products, Scaling.fit(products, MEASURES)).save(spark, model_path)
    assignments = assign_export(read_stored_export(spark, tables), model_path)
    return assignments.select(
        "line_id", "n_filled", col(PREDICTION).cast("int"), "distance"
    )


def refine_saved_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Warm-start k-means from the saved centroids on the current products and return the refined centroids."""
    products, saved_model = load_products_and_model(spark, tables)
    refined_model, n_iterations = refine_clusters(products, saved_model)
    refined_model.save(spark, new_work_folder(spark, "cluster-model"))
    return cluster_reports.describe_centroids(products, refined_model).select(
        "cluster_id",
        *(zero_if_tiny(col(name)).alias(name) for name in MEASURES),
        col("n_rows").alias("n_products"),
        lit(n_iterations).alias("n_rounds"),
    )


def assign_to_saved_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's nearest saved centroid and the distance to it."""
    products, model = load_products_and_model(spark, tables)
    return model.assign(products).select(
        *PRODUCT_IDS, PREDICTION, sqrt("squared_distance").alias("distance")
    )


def preview_cluster_results(spark: SparkSession, tables: str) -> DataFrame:
    """Write a CSV preview of the clusters and imputed measures for the lowest product IDs, and read it back."""
    products, model = load_products_and_model(spark, tables)
    first_products = first_by_key(products, "product_id", PREVIEW_ROWS)
    preview = model.assign(first_products).select(PREDICTION, "product_id", *MEASURES)
    folder = new_work_folder(spark, "preview")
    write_csv(preview, folder)
    return read_csv(spark, folder, preview.schema)


def cluster_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cluster size, dispersion and mean nutrition values for each saved centroid."""
    return _rename_count_column(
        cluster_reports.cluster_profiles(*load_products_and_model(spark, tables))
    )


def cluster_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10 products per cluster farthest from the saved centroid. These are the most likely data errors."""
    outliers = cluster_reports.find_cluster_outliers(
        *load_products_and_model(spark, tables), key="product_id"
    )
    return outliers.select(
        col(PREDICTION).alias("cluster_id"), "place", *PRODUCT_IDS, "distance"
    )


def cluster_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the silhouette score per cluster using the saved centroids."""
    return _rename_count_column(
        cluster_reports.silhouette_report(*load_products_and_model(spark, tables))
    )


def project_clusters_pca(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's cluster under the saved model and its 2D PCA coordinates for plotting."""
    projected_df = cluster_reports.project_pca_2d(
        *load_products_and_model(spark, tables)
    )
    coordinates = (zero_if_tiny(col(name)).alias(name) for name in ("pc1", "pc2"))
    return projected_df.select("product_id", PREDICTION, *coordinates)


def stream_upsert_product_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the latest cluster assignment per barcode from a stream of product revisions."""
    _, model = load_products_and_model(spark, tables)
    job = StreamJob(new_work_folder(spark, "product-clusters"))
    return upsert_product_clusters(read_stream(spark, tables, "products"), model, job)


def stream_update_centres(
    spark: SparkSession, tables: str, batch_bytes: int = 1 << 30
) -> DataFrame:
    """Update the saved centroids from the product stream and return them with the distance each has moved.

    Centroids are updated once per micro-batch (whole files totalling about `batch_bytes`), so the result
    depends on the batch size.
    """
    _, model = load_products_and_model(spark, tables)
    job = StreamJob(new_work_folder(spark, "adaptive-centres"))
    return _rename_count_column(
        update_centres(
            table(spark, tables, "products").read_stream(batch_bytes), model, job
        )
    )


def _store_and_read_assignments(result_table: Table, model: ClusterModel) -> DataFrame:
    feature_names = lit(",".join(model.scaling.names)).alias("kept_columns")
    return result_table.read().select(*PRODUCT_IDS, feature_names, PREDICTION)


def _rename_count_column(report: DataFrame) -> DataFrame:
    return report.withColumnRenamed("n_rows", "n_products")
