"""Tests for scoring request validation and regression case parsing. Malformed bodies are synthetic."""

import json

from sievemill.frames import create_local_df
from sievemill.operators import requests
from sievemill.plans.scoring import check_model
from sievemill.sources.folders import new_work_folder
from tests.kernels import body, record
from tests.support import assert_rows


def test_validate_requests_assigns_status_and_reason(spark):
    expected = {
        body(1, 2.5, note="ignored"): (200, None, 2),
        '{"features": null, ' + body(1)[1:]: (200, None, 1),
        '{"features": 5, ' + body(1)[1:]: (200, None, 1),
        body(1).replace('"Area"', '"Area": "first", "Area"'): (200, None, 1),
        body(1)[:-1] + ', "features": 5}': (500, "bad_features", None),
        None: (400, "not_json", None),
        "Area=1": (400, "not_json", None),
        body(1) + " more": (400, "not_json", None),
        body(1)[:-1]: (400, "not_json", None),
        body(float("nan")): (400, "not_json", None),
        "null": (400, "no_features", None),
        f"[{body(1)}]": (400, "no_features", None),
        '{"Features": [], "a": 1, "a": 2}': (400, "no_features", None),
        body(features=None): (500, "bad_features", None),
        body(features=record(1)): (500, "bad_features", None),
        body(features=""): (500, "bad_features", None),
        body(): (500, "bad_features", 0),
        body(features=[record(1), None]): (500, "bad_features", 2),
        body(features=[record(1), 7, [1]]): (500, "bad_features", 3),
        body(features=[record(1, Area="1")]): (500, "bad_features", 1),
        body(features=[record(1, Area=True)]): (500, "bad_features", 1),
        body(1).replace("Area", "area"): (500, "bad_features", 1),
    }
    duplicated_df = create_local_df(
        spark, list(enumerate(expected)) * 2, "request_id bigint, body string"
    )
    assert_rows(
        requests.validate_requests(duplicated_df),
        [(i, *row) for i, row in enumerate(expected.values())],
    )


def test_invalid_case_value_does_not_affect_other_fields(spark):
    case = json.dumps(
        {
            "features": [record(1, Area="1"), json.dumps(record(5)), record(2)],
            "Type": [[3], [1, 2]],
        }
    )
    cases = create_local_df(
        spark, [("a.json", case), ("b.json", "{")], "file_name string, body string"
    )
    records = requests.parse_case_records(cases).select(
        "record_no", "area", "perimeter", "expected"
    )
    assert_rows(
        records, [(1, None, 1.0, 3), (2, None, None, None), (3, 2.0, 2.0, None)]
    )


def test_duplicate_json_key_in_case_uses_last_value(spark):
    case = '{"features": [{"Area": 2}, {"Area": "1", "n": 1, "n": 2}, {"Area": [], "Area": 3.5}], '
    case += '"Type": 1, "Type": [[1]]}'
    records = requests.parse_case_records(
        create_local_df(spark, [("a.json", case)], "file_name string, body string")
    )
    assert_rows(
        records.select("record_no", "area", "expected"),
        [(1, 2.0, 1), (2, None, None), (3, 3.5, None)],
    )
