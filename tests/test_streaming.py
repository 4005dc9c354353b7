"""Tests for streaming checkpoint recovery, idempotent batch replay and late-arriving data."""

import math
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sievemill.frames import create_local_df
from sievemill.operators.clustering import ClusterModel
from sievemill.operators.scaling import ColumnScale, Scaling
from sievemill.sources.export import stream_export
from sievemill.sources.tables import ParquetDatabase
from sievemill.streaming import products, scoring, summaries
from sievemill.streaming.job import StreamJob
from sievemill.streaming.tables import KeyedTable, list_batch_ids
from sievemill.streaming.words import update_word_counts
from tests.kernels import LARGE, MESSAGE_SCHEMA, REQUEST_SCHEMA, SMALL, body, message
from tests.support import assert_rows, utc_datetime, write_files

EARLY = utc_datetime("2026-03-01T23:59:30")
LATE = utc_datetime("2026-03-02T00:01:10")
TWO_CENTRE_MODEL = ClusterModel(
    Scaling((ColumnScale("x", 0.0, 0.0, 1.0),)), (0, 1), ((0.0,), (10.0,))
)


@pytest.fixture
def job(tmp_path) -> StreamJob:
    return StreamJob(str(tmp_path / "job"))


def delete_first_commit(job: StreamJob) -> None:
    """Delete the first checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commit_file in Path(job.path("_checkpoint"), "commits").glob("*0*"):
        commit_file.unlink()


@pytest.fixture
def across_a_crash(spark, job, tmp_path) -> Callable:
    """Return a function that streams one batch, simulates a crash, appends a second batch and restarts."""

    def run(
        run_stream: Callable[[DataFrame, StreamJob], DataFrame],
        schema: str,
        batch1: list,
        batch2: list,
    ) -> DataFrame:
        source = ParquetDatabase(spark, str(tmp_path)).table("source")
        source.create(StructType.fromDDL(schema))
        source.append(create_local_df(spark, batch1, schema))
        run_stream(source.read_stream(), job)
        delete_first_commit(job)
        source.append(create_local_df(spark, batch2, schema))
        return run_stream(source.read_stream(), job)

    return run


MESSAGES = (
    MESSAGE_SCHEMA,
    [
        (1, LATE, message(7200, 5)),
        (2, LATE, b"made-up junk"),
        (3, LATE, message(10**9, 1)),
    ],
    [(4, EARLY, message(7200, 5)), (5, LATE, message(7201, 2))],
)


def test_consumer_writes_each_message_exactly_once(across_a_crash, spark, job, caplog):
    with caplog.at_level("INFO", "sievemill"):
        valid_df = across_a_crash(summaries.consume_summaries, *MESSAGES)
    assert_rows(valid_df.select("message_id"), [(1,), (3,), (4,), (5,)])
    assert_rows(
        spark.read.parquet(job.path("dead_letters")).select("message_id"), [(2,)]
    )
    assert caplog.messages[-1] == "consumed 5 messages, of which 1 were set aside"


def test_deduplication_state_persists_in_rocksdb_across_restarts(
    across_a_crash, spark, job
):
    assert_rows(
        across_a_crash(summaries.drop_resent, *MESSAGES).select("num_predictions"),
        [(1,), (2,), (5,)],
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(job.path("_checkpoint/offsets/1")).read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_samples_are_exploded_exactly_once(across_a_crash):
    payload = b'{"sample_predictions": [{"target": 1}, {"target": 2}]}'
    samples = across_a_crash(
        summaries.follow_samples,
        MESSAGE_SCHEMA,
        [(1, EARLY, payload)],
        [(2, LATE, payload)],
    )
    assert_rows(
        samples.select("message_id", "sample_no"), [(1, 1), (1, 2), (2, 1), (2, 2)]
    )


def test_dead_letters_are_written_exactly_once(across_a_crash):
    dead_letters = across_a_crash(
        summaries.follow_dead_letters, *MESSAGES[:2], [(6, LATE, b"[]")]
    )
    assert_rows(
        dead_letters.select("message_id", "kind"), [(2, "non_json"), (6, "wrong_shape")]
    )


def test_producer_totals_count_each_message_once_and_are_plain_parquet(
    across_a_crash, spark, job
):
    assert_rows(
        across_a_crash(summaries.follow_producer_totals, *MESSAGES),
        [("worker", 4, 13, 0)],
    )
    assert_rows(spark.read.parquet(job.path("producer_totals")), [("worker", 4, 13, 0)])


def test_very_late_message_updates_hourly_volume(across_a_crash):
    expected = [
        (utc_datetime("1970-01-01T02:00"), "worker", 3, 12),
        (utc_datetime("2001-09-09T01:00"), "worker", 1, 1),
    ]
    assert_rows(across_a_crash(summaries.follow_hourly_volume, *MESSAGES), expected)


def test_out_of_order_message_updates_later_running_totals(across_a_crash, caplog):
    with caplog.at_level("INFO", "sievemill"):
        throughput = across_a_crash(summaries.follow_throughput, *MESSAGES)
    assert_rows(
        throughput,
        [(EARLY.replace(second=0), 1, 1, 0.0), (LATE.replace(second=0), 4, 5, 0.05)],
    )
    assert caplog.messages[-1] == "consumed 5 messages at 0.0500 per second"


REQUESTS = (
    REQUEST_SCHEMA,
    [(1, EARLY, None, body(LARGE, SMALL))] * 2 + [(2, LATE, "app", "made-up junk")],
    [(1, EARLY, None, body(LARGE, SMALL)), (3, EARLY, None, body())],
)


def test_each_request_is_counted_once(across_a_crash):
    expected = [(EARLY.date(), "unknown", 1, 0, 1, 2), (LATE.date(), "app", 0, 1, 0, 0)]
    assert_rows(across_a_crash(scoring.follow_status_counts, *REQUESTS), expected)


def test_late_predictions_update_daily_accuracy(across_a_crash, spark):
    samples = create_local_df(spark, [(1, 1)], "sample_id bigint, target int")
    runs = create_local_df(spark, [(1, "a")], "run_id bigint, model_name string")
    daily_accuracy = across_a_crash(
        lambda df, job: scoring.update_daily_accuracy(df, samples, runs, job),
        "prediction_id bigint, run_id bigint, sample_id bigint, scored_at timestamp, predicted int",
        [(1, 1, 1, EARLY, 1), (2, 1, 1, LATE, 1)],
        [(3, 1, 1, EARLY, 2), (4, 1, 1, None, 1)],
    )
    assert_rows(
        daily_accuracy, [(EARLY.date(), "a", 2, 1, 0.5), (LATE.date(), "a", 1, 1, 1.0)]
    )


def test_missing_value_profile_accumulates_across_batches(across_a_crash):
    profile = across_a_crash(
        lambda df, job: products.update_missing_profile(df, ["x"], job),
        "x double",
        [(1.0,), (None,)],
        [(math.nan,), (2.0,), (6.0,)],
    )
    assert_rows(profile, [("x", 5, 2, 0.4, 3.0, True)])


def test_upsert_keeps_latest_product_revision(across_a_crash):
    clusters = across_a_crash(
        lambda df, job: products.upsert_product_clusters(df, TWO_CENTRE_MODEL, job),
        "product_id bigint, code string, modified_at timestamp, x double",
        [
            (1, "a", LATE, 9.0),
            (2, "b", None, 9.0),
            (8, "c", LATE, 9.0),
            (4, "", LATE, 1.0),
        ],
        [
            (5, "a", EARLY, 1.0),
            (6, "b", EARLY, 1.0),
            (7, "c", LATE, 1.0),
            (9, "b", None, 9.0),
        ],
    )
    assert_rows(clusters, [("a", 1, LATE, 1), ("b", 6, EARLY, 0), ("c", 8, LATE, 1)])


def test_centres_update_to_decayed_running_mean(across_a_crash):
    centres = across_a_crash(
        lambda df, job: products.update_centres(
            df, TWO_CENTRE_MODEL, job, start_weight=4, decay=0.5
        ),
        "x double",
        [(1.0,), (3.0,)],
        [(4.0,)],
    )
    assert_rows(centres, [(0, 2.0, 3, 2.0), (1, 10.0, 0, 0.0)])


def test_export_files_are_ingested_incrementally_exactly_once(spark, job, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.tsv": "code\tfat\n1\t2\ncut short\n"})
    products.ingest_export_stream(stream_export(spark, input_dir), ["fat"], job)
    delete_first_commit(job)
    write_files(
        tmp_path / "in",
        {"b.tsv": "code\tfat\n1\t2\n3\tn/a\ncode\tfat\n", "c.tsv": "fat\tcode\n5\t4\n"},
    )
    loaded_df, quarantine_df = products.ingest_export_stream(
        stream_export(spark, input_dir), ["fat"], job
    )
    assert_rows(
        loaded_df, [("1", 2.0), ("1", 2.0), ("3", None), ("code", None), ("4", 5.0)]
    )
    assert_rows(
        quarantine_df.select("line", "reason"), [(b"cut short", "too_few_fields")]
    )


def test_word_count_batch_writes_only_changed_counts(spark, job, tmp_path):
    input_dir = write_files(tmp_path / "in", {})
    assert_rows(update_word_counts(spark, input_dir, job), [])
    for name, text in [("a.txt", "rye oats"), ("b.txt", "rye")]:
        counts = update_word_counts(
            spark, write_files(tmp_path / "in", {name: text}), job
        )
    assert_rows(counts, [("rye", 2), ("oats", 1)])
    assert_rows(spark.read.parquet(job.path("word_counts")), [("rye", 2), ("oats", 1)])
    assert_rows(
        spark.read.parquet(job.path("word_counts_changes/batch_id=1")), [("rye", 2)]
    )


def test_keyed_table_reads_from_latest_complete_snapshot_and_prunes_superseded_snapshots(
    spark, tmp_path
):
    schema = StructType.fromDDL("key string, n bigint")
    path = str(tmp_path / "sums")
    table = KeyedTable(
        spark, path, schema, ("key",), additive=True, snapshot_every=2
    ).create()
    for batch_id in [0, 1, 2, 2, 3, 3, 4, 5]:
        table.write(
            create_local_df(
                spark, [("all", 1), (f"odd {batch_id % 2}", batch_id)], schema
            ),
            batch_id,
        )
    assert list_batch_ids(spark, f"{path}_changes") == [2, 3, 4, 5]
    (tmp_path / "sums_changes/batch_id=6").mkdir()
    current_df = KeyedTable.open(spark, path).read()
    assert_rows(current_df, [("all", 6), ("odd 0", 6), ("odd 1", 9)])
    assert {Path(file).parent.name for file in current_df.inputFiles()} == {
        "batch_id=4",
        "batch_id=5",
    }


def test_running_stream_reports_until_interrupted(spark, tmp_path):
    active_query_counts = []

    def report() -> None:
        active_query_counts.append(len(spark.streams.active))
        if len(active_query_counts) == 2:
            raise KeyboardInterrupt

    job = StreamJob(str(tmp_path / "job"), interval="1 second", report_seconds=0.1)
    with pytest.raises(KeyboardInterrupt):
        job.for_each_batch(
            spark.readStream.text(write_files(tmp_path / "in", {})),
            lambda *_: None,
            report,
        )
    assert active_query_counts == [1, 1, 0]
