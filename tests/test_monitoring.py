"""Tests for the skew-resistant dimension join and for monitoring reports on a small prediction log."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from sievemill.frames import create_local_df
from sievemill.operators import monitoring
from sievemill.operators.lookup import join_dimension
from tests.support import assert_rows, utc_datetime, collect_sorted, session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_dimension_balances_hot_and_null_keys_without_changing_result(spark, how):
    fact_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    dimension_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_dimension(fact_df, dimension_df, "key", row_id="id", how=how)
        partition_sizes = [
            n
            for _, n in collect_sorted(joined_df.groupBy(spark_partition_id()).count())
        ]
        assert_rows(joined_df, collect_sorted(fact_df.join(dimension_df, "key", how)))
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 8


@pytest.fixture
def log(spark):
    scored_at = utc_datetime("2026-03-01T23:30")
    rows = [
        (1, 10, 1, scored_at, 1.0, 2),
        (2, 10, 1, scored_at, 3.0, 1),
        (3, 20, 1, scored_at, math.nan, 1),
        (4, 20, 1, None, 9.0, None),
        (5, 30, 2, scored_at, math.inf, 1),
        (6, None, None, scored_at, None, 1),
    ]
    schema = "prediction_id bigint, run_id bigint, sample_id bigint, scored_at timestamp, area double, predicted int"
    return create_local_df(spark, rows, schema)


@pytest.fixture
def samples(spark):
    rows = [(1, 0.1, 1), (2, 50.0, None), (3, 0.1, 2), (4, 0.1, 2)]
    return create_local_df(spark, rows, "sample_id bigint, area double, target int")


def test_accuracy_is_null_for_run_without_labels(log, samples):
    expected = [(10, 2, 2, 1, 0.5), (20, 2, 1, 1, 1.0), (30, 1, 0, 0, None)]
    assert_rows(monitoring.accuracy_by_run(log, samples), expected)
    assert_rows(monitoring.accuracy_by_run(log.limit(0), samples), [])


def test_model_agreement_uses_latest_predictions(spark, log):
    runs_df = create_local_df(
        spark, [(10, "b"), (20, "B"), (30, None)], "run_id bigint, model_name string"
    )
    assert_rows(monitoring.model_agreement(log, runs_df), [("B", "b", 1, 1, 1.0)])


def test_drift_is_null_for_constant_reference_feature(log, samples):
    expected = [(utc_datetime("2026-03-01").date(), "area", 5, 2, 2.0, None)]
    assert_rows(monitoring.feature_drift(log, samples, ["area"]), expected)
