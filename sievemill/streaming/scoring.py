"""Streaming jobs for the scoring service: responses, request counts and daily accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from sievemill.frames import cached
from sievemill.functions.text import fill_unknown
from sievemill.functions.times import utc_date
from sievemill.operators import requests as request_ops
from sievemill.operators.classifier import Classifier
from sievemill.operators.lookup import prune_dimension
from sievemill.operators.monitoring import daily_hits, with_accuracy
from sievemill.schemas import LABEL
from sievemill.streaming.job import StreamJob, deduplicate_stream
from sievemill.streaming.tables import KeyedTable


def serve_requests(requests: DataFrame, model_path: str, job: StreamJob) -> DataFrame:
    """Score requests with the saved classifier and write one JSON line per `request_id` to `replies`.

    A single stateful aggregation both restores each request's prediction order and deduplicates requests,
    so the state holds responses rather than request bodies.
    """
    model = Classifier.load(requests.sparkSession, model_path)
    keys = ["request_id", "status", "reason"]
    scored_df = request_ops.score_records(
        request_ops.parse_requests(requests), model, keys
    )
    deduped_df = deduplicate_stream(scored_df, keys, request_ops.ordered_predictions())
    return job.with_growing_state().append(
        request_ops.format_responses(deduped_df), "replies", file_format="json"
    )


def follow_status_counts(requests: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain deduplicated request counts by status for each UTC date and caller in `status_counts`."""
    statuses = request_ops.parse_requests(requests).select(
        "request_id",
        utc_date(col("received_at")).alias("request_date"),
        fill_unknown(col("caller")).alias("caller"),
        "status",
        when(col("status") == request_ops.OK, col("n_records"))
        .otherwise(0)
        .alias("n_records"),
    )
    deduped_df = deduplicate_stream(statuses, statuses.columns)
    keys = ("request_date", "caller")

    def count_by_status(df: DataFrame) -> DataFrame:
        codes = (request_ops.OK, request_ops.BAD_REQUEST, request_ops.SCORING_ERROR)
        status_counts = (
            count_if(col("status") == code).alias(f"n_{code}") for code in codes
        )
        return df.groupBy(*keys).agg(
            *status_counts, F.sum("n_records").alias("n_records")
        )

    schema = count_by_status(statuses).schema
    sink = KeyedTable(
        requests.sparkSession, job.path("status_counts"), schema, keys, additive=True
    ).create()
    job.with_growing_state().for_each_batch(
        deduped_df, lambda df, batch_id: sink.write(count_by_status(df), batch_id)
    )
    return sink.publish()


def update_daily_accuracy(
    predictions: DataFrame, samples: DataFrame, runs: DataFrame, job: StreamJob
) -> DataFrame:
    """Maintain correct prediction counts per model and UTC date in `daily_hits`, and return them with accuracy.

    The joins run per micro-batch so that its skewed sample and run keys can be detected and salted. Both
    lookup tables are cached while the job runs, and pruned to each batch's join keys before the shuffle.
    """
    schema = StructType.fromDDL(
        "score_date date, model_name string, n_judged bigint, n_correct bigint"
    )
    keys = ("score_date", "model_name")
    sink = KeyedTable(
        predictions.sparkSession, job.path("daily_hits"), schema, keys, additive=True
    ).create()

    with cached(samples.select("sample_id", LABEL)) as labels, cached(
        runs.select("run_id", "model_name")
    ) as models:

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                lookups = prune_dimension(
                    batch_df, labels, "sample_id"
                ), prune_dimension(batch_df, models, "run_id")
                sink.write(daily_hits(batch_df, *lookups), batch_id)

        job.for_each_batch(
            predictions.select(
                "prediction_id", "run_id", "sample_id", "scored_at", "predicted"
            ),
            write_batch,
        )
    return with_accuracy(sink.publish())
