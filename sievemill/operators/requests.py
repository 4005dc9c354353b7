"""Validating and responding to JSON scoring requests, and checking predictions against expected labels.

A request is a row whose `body` has the form `{"features": [record, ...]}`. An invalid request gets an error status
and never fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    forall,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sievemill.frames import with_column_evaluated_once
from sievemill.functions.documents import (
    as_integer,
    as_number,
    get_variant_elements,
    has_key,
    is_json,
    get_variant_field,
    parse_json_object,
)
from sievemill.functions.literals import map_literal
from sievemill.functions.names import quote_identifier
from sievemill.operators.classifier import Classifier
from sievemill.schemas import FEATURE_KEYS, FEATURES

OK, BAD_REQUEST, SCORING_ERROR = 200, 400, 500
# Maps each rejection reason to its status code and error message.
REJECTIONS = {
    "not_json": (BAD_REQUEST, "the body is not JSON"),
    "no_features": (BAD_REQUEST, "the body is no object with the key 'features'"),
    "bad_features": (
        SCORING_ERROR,
        "'features' is no non-empty array of records with all features as numbers",
    ),
}
EXPECTED_KEY = "Type"


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Add `status`, the rejection `reason`, `n_records`, and the `records` if they all match the schema.

    Only rejected bodies are parsed more than once, to determine the rejection reason.
    """

    def is_complete(record: Column) -> Column:
        return least(*(record[name].isNotNull() for name in FEATURES))

    body = col("body")
    n_parsed = array_size("records")
    records = parse_json_object(
        body, f"features: {_build_records_schema(FEATURE_KEYS)}"
    )["features"]
    n_records = coalesce(
        n_parsed,
        array_size(parse_json_object(body, "features: array<string>")["features"]),
    )
    reason = (
        when((n_parsed > 0) & forall("records", is_complete), None)
        .when(has_key(body, "features"), "bad_features")
        .when(is_json(body), "no_features")
        .otherwise("not_json")
    )
    status_by_reason = map_literal(
        {name: status for name, (status, _) in REJECTIONS.items()}, "string", "int"
    )
    parsed_df = with_column_evaluated_once(
        requests_df, "records", records.cast(_build_records_schema(FEATURES))
    )
    return with_column_evaluated_once(parsed_df, "reason", reason).withColumns(
        {
            "n_records": n_records,
            "status": coalesce(status_by_reason[col("reason")], lit(OK)),
        }
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Return the `status`, `reason` and `n_records` of each `request_id`. Bodies are dropped before deduplication."""
    return (
        parse_requests(requests_df)
        .select("request_id", "status", "reason", "n_records")
        .distinct()
    )


def score_records(
    parsed_df: DataFrame, model: Classifier, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record of a valid request, with its index `at` and `predicted`; one per invalid request."""
    records = posexplode_outer(when(col("status") == OK, col("records")))
    return model.predict(
        parsed_df.select(*passthrough_cols, records.alias("at", "record")).select(
            *passthrough_cols, "at", "record.*"
        )
    )


def ordered_predictions() -> Column:
    """Aggregate the output of `score_records` into a request's ordered `predictions`; null if it has none.

    `collect_set` deduplicates the records of a request captured more than once, so the set is no larger than the body.
    """
    predictions = collect_set(when(col("at").isNotNull(), struct("at", "predicted")))
    return when(size(predictions) > 0, sort_array(predictions)["predicted"]).alias(
        "predictions"
    )


def format_responses(scored_df: DataFrame) -> DataFrame:
    """Format scored requests as responses containing either `predictions` or an `error`."""
    error_by_reason = map_literal(
        {name: message for name, (_, message) in REJECTIONS.items()}, "string", "string"
    )
    return scored_df.select(
        "request_id",
        "status",
        "predictions",
        error_by_reason[col("reason")].alias("error"),
    )


def answer_requests(requests_df: DataFrame, model: Classifier) -> DataFrame:
    """Score the requests and return one response per `request_id`."""
    keys = ["request_id", "status", "reason"]
    return format_responses(
        score_records(parse_requests(requests_df), model, keys)
        .groupBy(*keys)
        .agg(ordered_predictions())
    )


def parse_case_records(cases_df: DataFrame) -> DataFrame:
    """Return one row per record of each case file, with `record_no`, its features and its `expected` label, if any.

    A feature that is not a JSON number becomes null without affecting the other features.
    """

    def extract_numeric_features(record: Column) -> Column:
        return struct(
            *(
                as_number(get_variant_field(record, key)).alias(name)
                for key, name in zip(FEATURE_KEYS, FEATURES)
            )
        )

    variant_records = parse_json_object(col("body"), "features: array<variant>")[
        "features"
    ]
    records = coalesce("records", transform(variant_records, extract_numeric_features))
    return (
        parse_requests(cases_df)
        .withColumn("labels", _expected_labels())
        .select("file_name", "labels", posexplode(records).alias("at", "record"))
        .select(
            "file_name",
            (col("at") + 1).alias("record_no"),
            "record.*",
            get("labels", "at").alias("expected"),
        )
    )


def check_cases(cases_df: DataFrame, model: Classifier) -> DataFrame:
    """Score each case file and mark it `passed` if it is valid and its `predictions` equal its `expected` labels.

    `expected` is an empty array if the case has no expected labels, and null if they cannot be parsed.
    """
    labels = col("labels")
    empty_labels = array().cast("array<int>")
    expected = when(forall(labels, isnotnull), labels).when(
        ~has_key(col("body"), EXPECTED_KEY), empty_labels
    )
    parsed_df = (
        parse_requests(cases_df)
        .withColumn("labels", _expected_labels())
        .withColumn("expected", expected)
    )
    keys = ["file_name", "status", "expected"]
    return (
        score_records(parsed_df, model, keys)
        .groupBy(*keys)
        .agg(ordered_predictions())
        .withColumn(
            "passed", coalesce(col("predictions") == col("expected"), lit(False))
        )
    )


def _expected_labels() -> Column:
    """Flatten a case's nested labels, such as `[[2], [1]]`. An entry that is not exactly one integer becomes null."""

    def parse_label(entry: Column) -> Column:
        elements = get_variant_elements(entry)
        return when(
            array_size(elements) == 1, as_integer(get(elements, 0)).try_cast("int")
        )

    return transform(
        parse_json_object(col("body"), f"{EXPECTED_KEY}: array<variant>")[EXPECTED_KEY],
        parse_label,
    )


def _build_records_schema(field_names: Sequence[str]) -> str:
    return f"array<struct<{', '.join(f'{quote_identifier(name)}: double' for name in field_names)}>>"
