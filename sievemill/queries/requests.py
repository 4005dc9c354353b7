"""Queries that validate, score and count captured scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from sievemill.frames import ensure_parallelism
from sievemill.operators import requests
from sievemill.operators.classifier import SHORT_SCHEDULE, Classifier
from sievemill.queries.inputs import read, read_stream
from sievemill.queries.training import train_and_save_classifier
from sievemill.schemas import FEATURES
from sievemill.sources.folders import new_work_folder
from sievemill.streaming.job import StreamJob
from sievemill.streaming.scoring import follow_status_counts, serve_requests


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return each request's status code and any rejection reason, without running a model."""
    return requests.validate_requests(
        ensure_parallelism(read(spark, tables, "scoring_requests"))
    )


def score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a classifier, score all captured requests in one batch and return the responses."""
    model = Classifier.fit(read(spark, tables, "kernels"), FEATURES, SHORT_SCHEDULE)
    return requests.answer_requests(
        ensure_parallelism(read(spark, tables, "scoring_requests")), model
    )


def serve_scoring_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Score the request stream with a classifier fitted on the kernels and return the stored responses."""
    job = StreamJob(new_work_folder(spark, "replies"))
    responses_df = serve_requests(
        read_stream(spark, tables, "scoring_requests"),
        train_and_save_classifier(spark, tables),
        job,
    )
    n_predictions = coalesce(array_size("predictions"), lit(0))
    return responses_df.select(
        "request_id",
        "status",
        n_predictions.alias("n_predictions"),
        "predictions",
        "error",
    )


def stream_request_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running counts of accepted and rejected requests per caller and day."""
    job = StreamJob(new_work_folder(spark, "status-counts"))
    return follow_status_counts(read_stream(spark, tables, "scoring_requests"), job)
