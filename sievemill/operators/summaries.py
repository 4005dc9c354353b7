"""Build one summary per scoring run, encode summaries as messages, and decode incoming messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    try_sum,
    unix_micros,
    unix_seconds,
    when,
)

from sievemill.frames import with_column_evaluated_once
from sievemill.functions import documents
from sievemill.functions.numbers import nan_to_null
from sievemill.functions.text import fill_unknown
from sievemill.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    format_epoch,
    period_start,
    utc_date,
)
from sievemill.schemas import FEATURE_KEYS, FEATURES, LABEL

SERVICE = "train_model"
SAMPLES_PER_RUN = 2
HEAD_BYTES = 100
# 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253_402_300_799
_MESSAGE_FIELDS = """
    timestamp: double,
    num_predictions: bigint,
    metadata: struct<producer: variant>,
    sample_predictions: array<struct<target: variant, Area: variant, Compactness: variant>>
"""


def get_first_predictions_per_run(
    log: DataFrame, n: int = SAMPLES_PER_RUN
) -> DataFrame:
    """Return the first `n` stored predictions of each run, numbered by `sample_no`.

    Spark also applies the rank limit before the shuffle, so even a large run shuffles at most `n` rows per
    input partition.
    """
    run_window = Window.partitionBy("run_id").orderBy("prediction_id")
    return (
        log.filter(col("run_id").isNotNull())
        .withColumn("sample_no", row_number().over(run_window))
        .filter(col("sample_no") <= n)
    )


def summarize_runs(
    runs: DataFrame, log: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one summary per run with its finish time, producer, prediction count and first predictions as samples.

    The log is aggregated to one row per run before joining, so large runs do not skew the joins.
    """
    sample = struct(
        *(nan_to_null(col(name)).alias(name) for name in features),
        col("predicted").alias(LABEL),
    )
    sorted_samples = sort_array(
        collect_list(struct("sample_no", sample.alias("sample")))
    )
    samples = (
        get_first_predictions_per_run(log)
        .groupBy("run_id")
        .agg(sorted_samples["sample"].alias("samples"))
    )
    return (
        runs.join(log.groupBy("run_id").count(), "run_id", "left")
        .join(samples, "run_id", "left")
        .select(
            "run_id",
            epoch_seconds(col("finished_at")).alias("epoch_seconds"),
            coalesce("count", lit(0)).alias("num_predictions"),
            "producer",
            lit(SERVICE).alias("service"),
            coalesce("samples", array()).alias("sample_predictions"),
        )
    )


def encode_summaries(summaries: DataFrame) -> DataFrame:
    """Serialize each summary to a JSON `payload`, renaming the kernel features to their message keys."""
    field_names = summaries.schema["sample_predictions"].dataType.elementType.names
    message_keys = dict(zip(FEATURES, FEATURE_KEYS))

    def rename_fields(sample: Column) -> Column:
        return struct(
            *(sample[name].alias(message_keys.get(name, name)) for name in field_names)
        )

    message = struct(
        col("epoch_seconds").alias("timestamp"),
        "num_predictions",
        struct("producer", "service").alias("metadata"),
        transform("sample_predictions", rename_fields).alias("sample_predictions"),
    )
    return summaries.select(
        to_json(message, {"ignoreNullFields": "false"}).alias("payload")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding `kind`, `epoch_seconds`, `num_predictions`, `producer` and `samples`.

    `kind` is null for a valid message, and otherwise 'undecodable', 'non_json' or 'wrong_shape'. Any summary
    field may be missing or null, but fields that are present must have the expected type.
    """
    text = col("payload").cast("string")
    message = col("_message")
    text = when(is_valid_utf8(text), documents.bare_nan_to_null(text))
    samples = coalesce(message["sample_predictions"], array())
    timestamp_in_range = coalesce(message["timestamp"], lit(0.0)).between(
        0, MAX_EPOCH_SECONDS
    )
    error_kind = (
        when(
            message.isNotNull(),
            when(~(timestamp_in_range & forall(samples, isnotnull)), "wrong_shape"),
        )
        .when(documents.is_json(text), "wrong_shape")
        .when(text.isNotNull(), "non_json")
        .otherwise("undecodable")
    )
    return with_column_evaluated_once(
        messages, "_message", documents.parse_json_object(text, _MESSAGE_FIELDS)
    ).select(
        *messages.columns,
        error_kind.alias("kind"),
        message["timestamp"].alias("epoch_seconds"),
        coalesce(message["num_predictions"], lit(0)).alias("num_predictions"),
        fill_unknown(documents.as_string(message["metadata"]["producer"])).alias(
            "producer"
        ),
        samples.alias("samples"),
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that are valid run summaries."""
    return decoded.filter(col("kind").isNull())


def summary_records(decoded: DataFrame) -> DataFrame:
    """Return the run time, prediction count, producer and sample count of each valid message."""
    return filter_valid_messages(decoded).select(
        "message_id",
        format_epoch(col("epoch_seconds")).alias("run_time"),
        "num_predictions",
        "producer",
        size("samples").alias("n_samples"),
    )


def explode_samples(decoded: DataFrame) -> DataFrame:
    """Explode valid messages into one row per sample prediction."""
    sample = col("sample")
    return (
        filter_valid_messages(decoded)
        .withColumn("n_samples", size("samples"))
        .select(
            "message_id",
            "n_samples",
            "num_predictions",
            posexplode("samples").alias("at", "sample"),
        )
        .select(
            "message_id",
            (col("at") + 1).alias("sample_no"),
            "n_samples",
            "num_predictions",
            fill_unknown(documents.as_integer(sample[LABEL]).cast("string")).alias(
                LABEL
            ),
            documents.as_number(sample["Area"]).alias("area"),
            documents.as_number(sample["Compactness"]).alias("compactness"),
        )
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their error `kind`, payload size and leading bytes in hexadecimal."""
    return decoded.filter(col("kind").isNotNull()).select(
        "message_id",
        "kind",
        octet_length("payload").alias("n_bytes"),
        F.hex(substring("payload", 1, HEAD_BYTES)).alias("head_hex"),
    )


def hourly_volume(decoded: DataFrame) -> DataFrame:
    """Count valid messages and predictions per producer and UTC hour of the run's event time."""
    return (
        filter_valid_messages(decoded)
        .filter(col("epoch_seconds") != 0)
        .groupBy(
            period_start(col("epoch_seconds"), HOUR).alias("hour_start"), "producer"
        )
        .agg(*_volume_aggregates())
    )


def producer_totals(decoded: DataFrame) -> DataFrame:
    """Count valid messages, predictions and samples per producer."""
    return (
        filter_valid_messages(decoded)
        .groupBy("producer")
        .agg(*_volume_aggregates(), F.sum(size("samples")).alias("total_samples"))
    )


def arrivals_by_minute(messages: DataFrame) -> DataFrame:
    """Return the message count (valid and invalid) and the first and last arrival times per UTC minute."""
    return messages.groupBy(
        period_start(unix_seconds("arrived_at"), MINUTE).alias("minute_start")
    ).agg(
        count("*").alias("n_messages"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )


def cumulative_throughput(arrivals: DataFrame) -> DataFrame:
    """Compute the running message count and per-second rate since the first arrival from `arrivals_by_minute`.

    Running totals are partitioned by day and offset by the total of prior days, so no single task holds the
    full history.
    """
    with_day = arrivals.withColumn("day", utc_date(col("minute_start")))
    cumulative_window = Window.orderBy("day")
    daily_offsets = (
        with_day.groupBy("day")
        .agg(F.sum("n_messages").alias("n"), F.min("first_at").alias("first_at"))
        .select(
            "day",
            (F.sum("n").over(cumulative_window) - col("n")).alias("before_day"),
            F.min("first_at").over(cumulative_window).alias("began_at"),
        )
    )
    running_total = col("before_day") + F.sum("n_messages").over(
        Window.partitionBy("day").orderBy("minute_start")
    )
    elapsed_seconds = (unix_micros("last_at") - unix_micros("began_at")) / 1_000_000
    return with_day.join(daily_offsets, "day").select(
        "minute_start",
        "n_messages",
        running_total.alias("total_messages"),
        coalesce(try_divide(running_total, elapsed_seconds), lit(0.0)).alias("rate"),
    )


def _volume_aggregates() -> list[Column]:
    # try_sum returns null on overflow, so an extreme count does not fail the stream.
    return [
        count("*").alias("n_messages"),
        try_sum("num_predictions").alias("total_predictions"),
    ]
