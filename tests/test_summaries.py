"""Tests for building and decoding run summaries. Malformed payloads are synthetic."""

import json

from sievemill.frames import create_local_df
from sievemill.operators import summaries
from tests.support import assert_rows, collect_sorted


def decoded(spark, payloads):
    return summaries.decode_messages(
        create_local_df(spark, enumerate(payloads), "message_id bigint, payload binary")
    )


def test_decode_messages_classifies_payloads_by_error_kind(spark):
    payloads_by_kind = {
        None: [
            b"{}",
            b'{"timestamp": NaN, "metadata": null}',
            b'{"Timestamp": "x", "timestamp": 253402300799}',
        ],
        "undecodable": [None, b'{"a": "\xff"}'],
        "non_json": [
            b"",
            b"ping",
            b"{'a': 1}",
            b"{} {}",
            b'{"timestamp": Infinity}',
            b'{"timestamp": "x"',
        ],
        "wrong_shape": [
            b"null",
            b"[{}]",
            b'"{}"',
            b'{"timestamp": -1}',
            b'{"timestamp": 1772000000000}',
            b'{"timestamp": "1"}',
            b'{"num_predictions": 1.0}',
            b'{"num_predictions": 9223372036854775808}',
            b'{"metadata": ""}',
            b'{"metadata": []}',
            b'{"sample_predictions": {}}',
            b'{"sample_predictions": [{}, null]}',
            b'{"sample_predictions": [1]}',
        ],
    }
    expected = [
        (payload, kind)
        for kind, payloads in payloads_by_kind.items()
        for payload in payloads
    ]
    assert_rows(
        decoded(spark, [payload for payload, _ in expected]).select("payload", "kind"),
        expected,
    )


def test_missing_and_invalid_fields_use_defaults(spark):
    samples = b'[{"target": 2, "Area": NaN, "Compactness": 1}, {"target": "2", "area": 1, "Compactness": "1"}]'
    mistyped_payload = (
        b'{"timestamp": 59.9, "metadata": {"producer": 7}, "sample_predictions": '
        + samples
        + b"}"
    )
    messages = decoded(
        spark, [b'{"timestamp": 0, "metadata": {"producer": "NaN "}}', mistyped_payload]
    )
    expected = [(0, "N/A", 0, "NaN ", 0), (1, "1970-01-01 00:00:59", 0, "unknown", 2)]
    assert_rows(summaries.summary_records(messages), expected)
    assert_rows(
        summaries.explode_samples(messages),
        [(1, 1, 2, 0, "2", None, 1.0), (1, 2, 2, 0, "unknown", None, None)],
    )


def test_dead_letter_includes_payload_prefix_as_hex(spark):
    dead_letters = summaries.dead_letters(decoded(spark, ["é".encode() * 80, None]))
    assert_rows(
        dead_letters,
        [(0, "non_json", 160, "C3A9" * 50), (1, "undecodable", None, None)],
    )


def test_empty_run_summary_includes_all_keys(spark):
    runs = create_local_df(
        spark,
        [(1, None, None)],
        "run_id bigint, finished_at timestamp, producer string",
    )
    predictions = create_local_df(
        spark,
        [(1, None, 1.0, 1)],
        "prediction_id bigint, run_id bigint, area double, predicted int",
    )
    ((payload,),) = collect_sorted(
        summaries.encode_summaries(
            summaries.summarize_runs(runs, predictions, ["area"])
        )
    )
    assert json.loads(payload) == {
        "timestamp": None,
        "num_predictions": 0,
        "metadata": {"producer": None, "service": "train_model"},
        "sample_predictions": [],
    }


def test_duplicate_json_key_uses_last_value(spark):
    payloads = [
        b'{"metadata": {"producer": {"a": 1, "a": 2}}}',
        b'{"metadata": 1, "metadata": {"producer": "<w>"}}',
    ]
    assert_rows(
        decoded(spark, payloads).select("kind", "producer"),
        [(None, "unknown"), (None, "<w>")],
    )
