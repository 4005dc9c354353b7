"""Batch scoring, run summary publishing and regression checks for a saved classifier."""

import logging
import socket
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from sievemill.frames import create_local_df
from sievemill.operators.classifier import Classifier
from sievemill.operators.numbering import next_serial_id, with_serial_ids
from sievemill.operators.requests import check_cases
from sievemill.operators.summaries import encode_summaries, summarize_runs
from sievemill.schemas import FEATURES, prediction_schema
from sievemill.sources.files import read_documents
from sievemill.sources.folders import materialize, temporary_work_folder
from sievemill.sources.tables import Table
from sievemill.sources.topics import Topic

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Raised when run summaries cannot be published. Stored predictions are not rolled back."""


def publish_summaries(
    runs: DataFrame,
    predictions: DataFrame,
    topic: Topic,
    outbox: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Publish one JSON summary per run without modifying the prediction log.

    Returns the summaries materialized in the new `outbox` folder.
    """
    summaries = materialize(summarize_runs(runs, predictions, features), outbox)
    try:
        topic.publish(encode_summaries(summaries))
    except Exception as error:
        raise PublishError(f"could not publish run summaries to {topic}") from error
    return summaries


def score_and_log(
    df: DataFrame,
    model_path: str,
    table: Table,
    topic: Topic,
    producer: str | None = None,
) -> None:
    """Load a saved classifier and pass it to `log_predictions`."""
    log_predictions(
        df, Classifier.load(df.sparkSession, model_path), table, topic, producer
    )


def log_predictions(
    df: DataFrame,
    model: Classifier,
    table: Table,
    topic: Topic,
    producer: str | None = None,
) -> None:
    """Score rows keyed by `sample_id`, append them to the prediction table, then publish a run summary.

    Not idempotent: each call appends rows with new serial IDs. The summary is built from the stored rows, so it
    only includes persisted predictions. `producer` defaults to the local hostname.
    """
    spark = df.sparkSession
    table.create(prediction_schema(model.features))
    # Assign IDs before scoring so the extra passes for numbering scan only the key and the model runs once.
    first_id = next_serial_id(table)
    numbered_df = with_serial_ids(
        df.select("sample_id", *model.features), "sample_id", first_id
    )
    table.append(model.predict(numbered_df, "result"))

    run = [first_id, datetime.now(UTC), producer or socket.gethostname()]
    stored_predictions = (
        table.read()
        .filter(col("id") >= first_id)
        .withColumnsRenamed({"id": "prediction_id", "result": "predicted"})
        .withColumn("run_id", lit(first_id).cast("bigint"))
    )
    runs = create_local_df(
        spark, [run], "run_id bigint, finished_at timestamp, producer string"
    )
    with temporary_work_folder(spark, "run-summaries") as outbox:
        publish_summaries(runs, stored_predictions, topic, outbox, model.features)


def check_model(
    spark: SparkSession, cases_folder: str, model_path: str, report_folder: str
) -> DataFrame:
    """Validate a saved classifier against a folder of `.json` regression cases.

    Logs the pass and fail counts and returns the per-case results materialized in the new `report_folder`.
    """
    results = check_cases(
        read_documents(spark, cases_folder), Classifier.load(spark, model_path)
    )
    report = materialize(results, report_folder)
    n_passed, n_failed = report.agg(
        count_if("passed"), count_if(~col("passed"))
    ).first()
    log.info("%d cases passed and %d failed", n_passed, n_failed)
    return report
