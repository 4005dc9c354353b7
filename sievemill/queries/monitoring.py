"""Queries for monitoring deployed models using the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from sievemill.operators import monitoring
from sievemill.queries.inputs import read, read_stream
from sievemill.schemas import FEATURES, LABEL
from sievemill.sources.folders import new_work_folder
from sievemill.streaming.job import StreamJob
from sievemill.streaming.scoring import update_daily_accuracy


def attach_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Left join logged predictions to their ground truth labels."""
    labelled_df = monitoring.attach_labels(
        read(spark, tables, "prediction_log"), read(spark, tables, "kernels")
    )
    return labelled_df.select(
        "prediction_id", "run_id", "sample_id", "predicted", LABEL, "correct"
    )


def accuracy_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the accuracy of each scoring run on labelled samples."""
    return monitoring.accuracy_by_run(
        read(spark, tables, "prediction_log"), read(spark, tables, "kernels")
    )


def confusion_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    predictions, kernels, runs = (
        read(spark, tables, name)
        for name in ("prediction_log", "kernels", "scoring_runs")
    )
    return monitoring.confusion_by_model(predictions, kernels, runs)


def model_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the prediction agreement rate for each pair of models. No labels are required."""
    return monitoring.model_agreement(
        read(spark, tables, "prediction_log"), read(spark, tables, "scoring_runs")
    )


def feature_drift_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Measure daily feature drift in scored samples relative to the training data."""
    return monitoring.feature_drift(
        read(spark, tables, "prediction_log"), read(spark, tables, "kernels"), FEATURES
    )


def approx_distinct_scored_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct scored samples."""
    return monitoring.distinct_samples_by_day(read(spark, tables, "prediction_log"))


def stream_daily_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update each model's daily accuracy from the prediction log stream."""
    kernels = read(spark, tables, "kernels")
    runs = read(spark, tables, "scoring_runs")
    job = StreamJob(new_work_folder(spark, "daily-accuracy"))
    return update_daily_accuracy(
        read_stream(spark, tables, "prediction_log"), kernels, runs, job
    )
