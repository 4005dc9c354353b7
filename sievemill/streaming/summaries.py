"""Consumers of the run summary topic. Each takes a message stream and returns its output table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unix_micros

from sievemill.operators import summaries
from sievemill.streaming.job import StreamJob, deduplicate_stream
from sievemill.streaming.tables import BatchLog, KeyedTable

log = logging.getLogger(__name__)


def consume_summaries(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Write valid messages to `summaries` and invalid ones to `dead_letters`, and log how many were consumed."""
    spark = messages.sparkSession
    decoded_df = summaries.decode_messages(messages)
    summary_sink = BatchLog(
        spark, job.path("summaries"), summaries.summary_records(decoded_df).schema
    )
    dead_letter_sink = BatchLog(
        spark, job.path("dead_letters"), summaries.dead_letters(decoded_df).schema
    )
    try:
        job.route(
            decoded_df,
            {
                summary_sink: summaries.summary_records,
                dead_letter_sink: summaries.dead_letters,
            },
        )
    finally:
        n_valid = summary_sink.read().count()
        n_invalid = dead_letter_sink.read().count()
        log.info(
            "consumed %d messages, of which %d were set aside",
            n_valid + n_invalid,
            n_invalid,
        )
    return summary_sink.read()


def follow_samples(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Explode the sample predictions of valid messages into the `samples` table."""
    return job.append(
        summaries.explode_samples(summaries.decode_messages(messages)), "samples"
    )


def follow_dead_letters(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Route messages that fail parsing or schema validation to the `dead_letters` table."""
    return job.append(
        summaries.dead_letters(summaries.decode_messages(messages)), "dead_letters"
    )


def drop_resent(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Deduplicate valid messages by payload and append them to the `distinct_summaries` table."""
    valid_df = summaries.filter_valid_messages(summaries.decode_messages(messages))
    hashed_df = valid_df.select(
        sha2("payload", 256).alias("payload_sha256"), "producer", "num_predictions"
    )
    return job.with_growing_state().append(
        deduplicate_stream(hashed_df, hashed_df.columns), "distinct_summaries"
    )


def follow_hourly_volume(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain totals per hour and producer in `hourly_volume`. Late messages always update their hour."""
    totals = summaries.hourly_volume(summaries.decode_messages(messages))
    return job.keep_current(totals, "hourly_volume", ["hour_start", "producer"])


def follow_producer_totals(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain totals per producer in `producer_totals`."""
    totals = summaries.producer_totals(summaries.decode_messages(messages))
    return job.keep_current(totals, "producer_totals", ["producer"])


def follow_throughput(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain per-minute counts in `arrivals`, log the cumulative count and rate, and return both by minute."""
    counts_df = summaries.arrivals_by_minute(messages)
    sink = KeyedTable(
        messages.sparkSession, job.path("arrivals"), counts_df.schema, ("minute_start",)
    ).create()

    def log_throughput() -> None:
        duration = (
            unix_micros(F.max("last_at")) - unix_micros(F.min("first_at"))
        ) / 1_000_000
        total, seconds = sink.read().agg(F.sum("n_messages"), duration).first()
        log.info(
            "consumed %d messages at %.4f per second",
            total or 0,
            total / seconds if seconds else 0,
        )

    job.for_each_batch(counts_df, sink.write, log_throughput)
    return summaries.cumulative_throughput(sink.publish())
