"""Queries that publish run summaries from the prediction log and consume captured summary messages."""

from pyspark.sql import DataFrame, SparkSession

from sievemill.operators.summaries import get_first_predictions_per_run
from sievemill.plans.scoring import publish_summaries
from sievemill.queries.inputs import read, read_stream
from sievemill.sources.folders import new_work_folder
from sievemill.sources.topics import FolderTopic
from sievemill.streaming import summaries as consumers
from sievemill.streaming.job import StreamJob


def first_predictions_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first two logged predictions of each run, used as samples in its summary."""
    samples_df = get_first_predictions_per_run(read(spark, tables, "prediction_log"))
    return samples_df.select(
        "run_id", "sample_no", "prediction_id", "area", "compactness", "predicted"
    )


def publish_run_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Publish a summary of each recorded run to a new topic and return the message contents."""
    return _publish_all_runs(
        spark, tables, FolderTopic(new_work_folder(spark, "topic"))
    )


def publish_then_consume_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all run summaries and return the consumed totals per producer, to check for message loss."""
    topic = FolderTopic(new_work_folder(spark, "topic"))
    _publish_all_runs(spark, tables, topic)
    return consumers.follow_producer_totals(
        topic.subscribe(spark), StreamJob(new_work_folder(spark, "consumer"))
    )


def consume_run_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the timestamp, prediction count and producer of each valid message."""
    return consumers.consume_summaries(*_create_consumer_stream(spark, tables))


def summary_sample_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Explode valid messages into one row per sample prediction."""
    return consumers.follow_samples(*_create_consumer_stream(spark, tables))


def bad_summary_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dead-letter table of malformed summary messages and their failure reasons."""
    return consumers.follow_dead_letters(*_create_consumer_stream(spark, tables))


def consumer_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cumulative message count and rate for each minute."""
    return consumers.follow_throughput(*_create_consumer_stream(spark, tables))


def stream_hourly_prediction_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Count the runs and predictions reported in summaries per producer and hour."""
    return consumers.follow_hourly_volume(*_create_consumer_stream(spark, tables))


def stream_deduplicate_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate summaries that a producer sent more than once."""
    return consumers.drop_resent(*_create_consumer_stream(spark, tables))


def _publish_all_runs(
    spark: SparkSession, tables: str, topic: FolderTopic
) -> DataFrame:
    runs_df = read(spark, tables, "scoring_runs")
    predictions_df = read(spark, tables, "prediction_log")
    return publish_summaries(
        runs_df, predictions_df, topic, new_work_folder(spark, "run-summaries")
    )


def _create_consumer_stream(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, StreamJob]:
    return read_stream(spark, tables, "summary_messages"), StreamJob(
        new_work_folder(spark, "consumer")
    )
