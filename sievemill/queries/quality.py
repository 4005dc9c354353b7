"""Data quality and feature preprocessing queries for the product table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sievemill.frames import create_local_df
from sievemill.functions.numbers import zero_if_tiny
from sievemill.functions.text import fill_unknown
from sievemill.operators import profile
from sievemill.operators.impute import fill_nulls, impute_missing
from sievemill.operators.quality import (
    QualityGate,
    assess_quality,
    compare_quality_gates,
    quality_report,
)
from sievemill.operators.scaling import Scaling
from sievemill.plans.mart import DataMart
from sievemill.queries.inputs import (
    PRODUCT_IDS,
    DEFAULT_QUALITY_GATE,
    read,
    read_stream,
    table,
)
from sievemill.schemas import MEASURES
from sievemill.sources.folders import new_work_folder
from sievemill.streaming.job import StreamJob
from sievemill.streaming.products import update_missing_profile


def column_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each numeric column's missing values, cardinality, quality gate result and rejection reason."""
    return quality_report(
        read(spark, tables, "products"), DEFAULT_QUALITY_GATE, PRODUCT_IDS
    )


def approx_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the quality gate with approximate distinct counts to avoid shuffling the values."""
    report_df = quality_report(
        read(spark, tables, "products"), DEFAULT_QUALITY_GATE, PRODUCT_IDS, exact=False
    )
    return report_df.select(
        "column_name",
        "n_rows",
        "n_missing",
        col("n_distinct").alias("approx_distinct"),
        "kept",
    )


def quality_gate_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare what common threshold pairs would retain, before committing to a costly clustering run."""
    gates = [
        QualityGate(max_missing, min_unique)
        for max_missing in (0.3, 0.5)
        for min_unique in (0.3, 0.001, 0.0001)
    ]
    sweep_df = compare_quality_gates(
        read(spark, tables, "products"), gates, PRODUCT_IDS
    )
    return sweep_df.withColumns(
        {name: col(name).cast("decimal(5,4)") for name in ("max_missing", "min_unique")}
    )


def quality_by_contributor(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the quality gate per contributor to trace the source of missing and constant values."""
    products_df = read(spark, tables, "products").withColumn(
        "contributor", fill_unknown(col("contributor"))
    )
    results_df = DEFAULT_QUALITY_GATE.with_verdicts(
        profile.exact_profile(products_df, MEASURES, by=["contributor"])
    )
    return results_df.select(
        "contributor", "column_name", "n_rows", "n_missing", "n_distinct", "kept"
    )


def column_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each column's type, non-null count and distinct count as a post-load check."""
    return profile.column_stats(read(spark, tables, "products"))


def approx_measure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each measure's quartiles and 1st and 99th percentiles to reveal outliers that skew its mean."""
    return profile.estimate_quantiles(
        read(spark, tables, "products"), MEASURES, [1, 25, 50, 75, 99]
    )


def column_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns to find redundant clustering features."""
    products_df = read(spark, tables, "products")
    pairs_df = profile.compute_correlations(
        products_df, profile.numeric_columns(products_df, excluding=PRODUCT_IDS)
    )
    return pairs_df.withColumn("correlation", zero_if_tiny(col("correlation")))


def rows_with_missing_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Return products with missing measures, along with the affected column names."""
    incomplete_df = profile.find_incomplete_rows(
        read(spark, tables, "products"), MEASURES
    )
    return incomplete_df.select(*PRODUCT_IDS, "n_missing", "missing_columns")


def stream_missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a running missing-value count and mean for each measure in the product stream."""
    job = StreamJob(new_work_folder(spark, "missing-profile"))
    return update_missing_profile(read_stream(spark, tables, "products"), MEASURES, job)


def column_means(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean that the data mart uses to impute each retained column."""
    moments = assess_quality(
        read(spark, tables, "products"), DEFAULT_QUALITY_GATE, PRODUCT_IDS, screen=True
    ).moments
    means = ([stats.column_name, stats.mean_of_present] for stats in moments)
    return create_local_df(spark, means, "column_name string, mean double")


def impute_missing_with_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Impute null and NaN measures and counts with the column mean, preserving column types."""
    columns = [*MEASURES, "additives_n", "scans_n"]
    return impute_missing(
        read(spark, tables, "products").select("product_id", *columns), columns
    )


def fill_nulls_with_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the measure, additive and water columns to double and fill nulls (not NaN) with the column mean."""
    columns = [*MEASURES, "additives_n", "water_100g"]
    return fill_nulls(
        read(spark, tables, "products").select("product_id", *columns), columns
    )


def standardize_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Impute the measures and scale them to zero mean and unit standard deviation."""
    products_df = read(spark, tables, "products")
    scaled_df = Scaling.fit(products_df, MEASURES).standardize(products_df)
    return scaled_df.select(
        "product_id", *(zero_if_tiny(col(name)).alias(name) for name in MEASURES)
    )


def save_and_reload_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, save and reload the scaling model, returning the means and standard deviations used for scoring."""
    path = new_work_folder(spark, "scaling")
    Scaling.fit(read(spark, tables, "products"), MEASURES).require_values().save(
        spark, path
    )
    return Scaling.load(spark, path).to_frame(spark)


def build_data_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the `products_processed` view and return it unpivoted, since its schema depends on the data."""
    view = DataMart(DEFAULT_QUALITY_GATE, PRODUCT_IDS).publish(
        table(spark, tables, "products")
    )
    return spark.table(view.name).unpivot(
        list(PRODUCT_IDS), view.features, "column_name", "value"
    )
