"""Tests for column expressions against plain Python references. All malformed text is synthetic."""

import itertools
import math
import re

import pytest
from pyspark.sql.functions import col, expr, parse_json, transform

from sievemill.frames import create_local_df
from sievemill.functions import documents, numbers, text, times
from sievemill.functions.literals import array_literal, map_literal, sql_double
from sievemill.functions.names import column, normalize_column_names
from tests.support import assert_rows, utc_datetime


def assert_maps(spark, column_fn, input_type: str, expected: dict) -> None:
    """Assert that `column_fn` maps each key of `expected`, typed as `input_type`, to its value."""
    input_df = create_local_df(
        spark, enumerate(expected), f"at int, value {input_type}"
    )
    assert_rows(
        input_df.repartition(1).select("at", column_fn(col("value"))),
        list(enumerate(expected.values())),
    )


def test_strict_number_parsing_rejects_values_accepted_by_cast(spark):
    valid = {
        "1.5": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E3": -1000.0,
        "NAN": math.nan,
        "-Inf": -math.inf,
        "inf": math.inf,
    }
    invalid = dict.fromkeys(
        [
            "1.5d",
            "2f",
            " 2",
            "2\r",
            "1,5",
            "0x1A",
            "1e",
            ".",
            "",
            "Infinity",
            "+inf",
            "٣",
            None,
        ]
    )
    assert_maps(spark, numbers.double_or_null, "string", valid | invalid)
    assert_maps(
        spark, numbers.decimal_or_null, "string", {"1e2": 100.0, "NaN": None} | invalid
    )


def test_leading_number_parses_longest_numeric_prefix(spark):
    expected = {
        "1,5": 1.0,
        "  7 g": 7.0,
        "1e": 1.0,
        "2e3x": 2000.0,
        "1.2.3": 1.2,
        "n/a": 0.0,
        "NaN": 0.0,
        " ": 0.0,
    }
    assert_maps(
        spark, numbers.leading_number, "string", expected | {"": None, None: None}
    )


def test_integers_must_fit_64_bits(spark):
    expected = {
        "+007": True,
        str(2**63 - 1): True,
        str(-(2**63)): True,
        str(2**63): False,
        "1.0": False,
        " 1": False,
    }
    assert_maps(spark, numbers.is_integer, "string", expected)


def test_infinity_is_neither_missing_nor_finite(spark):
    assert_maps(
        spark,
        numbers.is_missing,
        "double",
        {None: True, math.nan: True, math.inf: False, 0.0: False},
    )
    assert_maps(
        spark,
        numbers.finite,
        "double",
        {None: None, math.nan: None, -math.inf: None, -2.0: -2.0},
    )
    assert_maps(
        spark,
        lambda _: numbers.fill_non_finite("value", 9),
        "double",
        {None: 9.0, math.inf: 9.0, 1.0: 1.0},
    )


def test_consecutive_invalid_bytes_become_one_replacement_character(spark):
    chunks = [
        b"a",
        b"&r",
        b"\xff",
        b"\xe9",
        b"\xa0",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
        "é".encode(),
        "�".encode(),
    ]
    samples = map(b"".join, itertools.product(chunks, repeat=3))
    expected = {
        raw: re.sub("[\udc80-\udcff]+", "�", raw.decode(errors="surrogateescape"))
        for raw in samples
    }
    assert_maps(spark, text.repair_utf8, "binary", expected)
    assert_maps(
        spark,
        lambda raw: text.from_byte_text(text.decode_latin1(raw)),
        "binary",
        expected,
    )


def reference_split_fields(line: str) -> list[str]:
    """Split a TSV line into fields, each the shortest fully quoted run of tokens (unquoted) or else a single token."""
    tokens = line.split("\t")
    for n in range(1, len(tokens) + 1):
        field = "\t".join(tokens[:n])
        if (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        ):
            first = field[1:-1].replace('""', '"')
            rest = tokens[n:]
            break
    else:
        first, rest = tokens[0], tokens[1:]
    return [first, *(reference_split_fields("\t".join(rest)) if rest else [])]


def test_quoted_field_splitting_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('a"\t', repeat=n)
    ]
    expected = {
        line: reference_split_fields(line)
        for line in [*lines, '"' + 'x""' * 50_000 + '"\tend']
    }
    assert_maps(
        spark,
        lambda line: transform(text.split_fields(line, True), text.unquote),
        "string",
        expected,
    )


def test_count_fields_operates_on_raw_bytes(spark):
    assert_maps(
        spark,
        text.count_fields,
        "binary",
        {b"": 1, b"\t": 2, b"\xe9\t\xf0\t\t": 4, b'"a\tb"': 2},
    )


def test_trailing_newline_does_not_add_empty_line(spark):
    expected = {
        "": [],
        "\n": [""],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r": ["a", ""],
        "a": ["a"],
        None: None,
    }
    assert_maps(spark, text.lines_of, "string", expected)


JSON_WITH_TRAILING_DATA = ["{} x", "{},{}", "{}]", '{}],"b":[1']
JSON_WITH_INVALID_STRINGS = ['{"b":"\t"}', '{"b":["\\x"]}']
INVALID_JSON = [
    *JSON_WITH_TRAILING_DATA,
    *JSON_WITH_INVALID_STRINGS,
    None,
    "",
    " ",
    "{'a':1}",
    '{"a":1,}',
    '{"a":01}',
    '{"a":NaN}',
    '{"a":',
]


def test_is_json_validates_entire_string(spark):
    valid = ["null", " 1 ", '"x"', "[1,2]", '{"a":1,"a":2}', '\r\n{"a":\n1}\n']
    assert_maps(
        spark,
        documents.is_json,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(INVALID_JSON, False),
    )


def test_parse_json_object_enforces_schema(spark):
    valid = {
        '{"a":1,"_seal":[]}': {"a": 1.0},
        '{"A":1}': {"a": None},
        '{"a":null}': {"a": None},
    }
    invalid = dict.fromkeys(
        [
            '{"a":"1"}',
            '{"a":""}',
            '{"a":"NaN"}',
            '{"a":true}',
            '[{"a":1}]',
            "null",
            "1",
            *INVALID_JSON,
        ]
    )

    def parse_object(value):
        return documents.parse_json_object(value, "a: double")

    assert_maps(spark, parse_object, "string", valid | invalid)


def test_json_extractors_return_null_on_type_mismatch(spark):
    def make_parser(extractor):
        return lambda value: extractor(parse_json(value))

    expected_numbers = {
        "1": 1.0,
        "100.0": 100.0,
        "0.001": 0.001,
        "1e3": 1000.0,
        '"1"': None,
        "true": None,
        "[1]": None,
    }
    assert_maps(spark, make_parser(documents.as_number), "string", expected_numbers)
    assert_maps(
        spark,
        make_parser(documents.as_integer),
        "string",
        {"-3": -3, "3.0": None, str(2**63): None, '"3"': None},
    )
    assert_maps(
        spark,
        make_parser(documents.as_string),
        "string",
        {'""': "", '"a"': "a", "1": None, "null": None},
    )


def test_only_bare_nan_becomes_null(spark):
    expected = {
        '{"a":NaN,"NaN":"x\\"NaN",  "b":[NaN]}': '{"a":null,"NaN":"x\\"NaN",  "b":[null]}',
        "{}": "{}",
    }
    assert_maps(spark, documents.bare_nan_to_null, "string", expected)


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        utc_datetime("2026-03-01T23:59:59.999999"),
        utc_datetime("2026-03-02"),
        utc_datetime("1969-12-31T23:59:59.5"),
    ]
    assert_maps(
        spark,
        times.utc_date,
        "timestamp",
        {timestamp: timestamp.date() for timestamp in timestamps},
    )
    expected_hours = {
        3599.9: utc_datetime("1970-01-01"),
        3600.0: utc_datetime("1970-01-01T01:00"),
    }
    assert_maps(
        spark,
        lambda seconds: times.period_start(seconds, times.HOUR),
        "double",
        expected_hours,
    )
    expected_strings = {
        0.0: "N/A",
        None: "N/A",
        0.9: "1970-01-01 00:00:00",
        253402300799.0: "9999-12-31 23:59:59",
    }
    assert_maps(spark, times.format_epoch, "double", expected_strings)


def test_literals_preserve_exact_values(spark):
    values = [0.1 + 0.2, -1e-300, 1e22]
    actual_df = spark.range(1).select(
        array_literal(values, "double"),
        expr(f"array({', '.join(map(sql_double, values))})"),
        map_literal({"it's": -(2**63)}, "string", "bigint"),
    )
    assert tuple(actual_df.first()) == (values, values, {"it's": -(2**63)})


def test_column_names_are_normalized_and_escaped(spark):
    assert normalize_column_names(["Kernel.Length", "energy-kcal"]) == (
        "kernel_length",
        "energy_kcal",
    )
    with pytest.raises(ValueError, match="collide as: a_b"):
        normalize_column_names(["A.b", "a-B"])
    assert spark.range(1).toDF("odd.`name").select(column("odd.`name")).first()[0] == 0
