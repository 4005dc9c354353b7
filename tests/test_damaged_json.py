"""Fuzz tests on synthetic requests, cases and messages, using Python's JSON parser as the reference."""

import json
import random
import re

from sievemill.frames import create_local_df
from sievemill.operators.requests import parse_case_records, validate_requests
from sievemill.operators.summaries import MAX_EPOCH_SECONDS, decode_messages
from sievemill.schemas import FEATURE_KEYS
from tests.kernels import body
from tests.support import assert_rows

VALUES = [
    "null",
    "true",
    "-1",
    "2.5",
    "1e2",
    '""',
    '"7"',
    "[]",
    "{}",
    "[3]",
    "[{}]",
    '{"a":[]}',
]
JUNK_TOKENS = [
    "",
    ",",
    ":",
    '"',
    "'",
    "\\",
    "[",
    "]",
    "{",
    "}",
    "01",
    "NaN",
    "Infinity",
    "x",
    "\t",
    "]}",
    '"features":',
]
PARSE_FAILED = object()


def mutate_json(text: str) -> list[str]:
    """Return variants of a JSON string with short token runs randomly replaced by other values or junk tokens."""
    rng, variants = random.Random(7), set()
    for _ in range(6000):
        tokens = re.findall(r'"[^"]*"|[\w.]+|\S', text)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.choice([0, 1, 1, 1, 3, 5])] = [
                rng.choice(VALUES * 2 + JUNK_TOKENS)
            ]
        variants.add(" ".join(tokens))
    return sorted(variants)


def try_parse_json(text: str, constants: dict):
    try:
        return json.loads(text, parse_constant=constants.__getitem__)
    except (ValueError, KeyError):
        return PARSE_FAILED


def extract_numbers(record) -> list[float | None]:
    values = [
        record.get(key) if isinstance(record, dict) else None for key in FEATURE_KEYS
    ]
    return [float(value) if type(value) in (int, float) else None for value in values]


def get_list_field(document, key: str) -> list | None:
    return (
        document[key]
        if isinstance(document, dict) and isinstance(document.get(key), list)
        else None
    )


def test_validate_requests_matches_reference(spark):
    def get_expected_result(text: str) -> tuple:
        document = try_parse_json(text, {})
        if not isinstance(document, dict) or "features" not in document:
            return 400, "not_json" if document is PARSE_FAILED else "no_features", None
        records = get_list_field(document, "features")
        if records and all(None not in extract_numbers(record) for record in records):
            return 200, None, len(records)
        return 500, "bad_features", None if records is None else len(records)

    texts = mutate_json(body(1.5, 2, note=["ignored"]))
    requests_df = create_local_df(
        spark, zip(texts, texts), "request_id string, body string"
    )
    assert_rows(
        validate_requests(requests_df),
        [(text, *get_expected_result(text)) for text in texts],
    )


def test_parse_case_records_matches_reference(spark):
    texts = mutate_json(body(1.5, 2, Type=[[1], [2]]))
    expected = []
    for text in texts:
        document = try_parse_json(text, {})
        labels = dict(enumerate(get_list_field(document, "Type") or []))
        for i, record in enumerate(get_list_field(document, "features") or []):
            has_valid_label = isinstance(labels.get(i), list) and list(
                map(type, labels[i])
            ) == [int]
            expected.append(
                (
                    text,
                    i + 1,
                    *extract_numbers(record),
                    labels[i][0] if has_valid_label else None,
                )
            )
    assert_rows(
        parse_case_records(
            create_local_df(spark, zip(texts, texts), "file_name string, body string")
        ),
        expected,
    )


def test_decode_messages_error_kinds_match_reference(spark):
    validators = {
        "timestamp": lambda value: type(value) in (int, float)
        and 0 <= value <= MAX_EPOCH_SECONDS,
        "num_predictions": lambda value: type(value) is int,
        "metadata": lambda value: isinstance(value, dict),
        "sample_predictions": lambda value: isinstance(value, list)
        and all(isinstance(item, dict) for item in value),
    }

    def get_expected_kind(text: str) -> str | None:
        document = try_parse_json(text, {"NaN": None})
        if not isinstance(document, dict):
            return "non_json" if document is PARSE_FAILED else "wrong_shape"
        is_valid = all(
            document.get(key) is None or validator(document[key])
            for key, validator in validators.items()
        )
        return None if is_valid else "wrong_shape"

    field_values = [
        1.5,
        3,
        {"producer": "a"},
        [{"target": 1}, {"Area": 2.5, "Perimeter": 1}],
    ]
    texts = mutate_json(json.dumps(dict(zip(validators, field_values))))
    decoded_df = decode_messages(
        create_local_df(spark, zip(map(str.encode, texts)), "payload binary")
    )
    assert_rows(
        decoded_df.select("payload", "kind"),
        [(text.encode(), get_expected_kind(text)) for text in texts],
    )
