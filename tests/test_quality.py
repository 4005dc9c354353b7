"""Tests for column profiling, the quality gate, imputation and scaling."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql.functions import col

from sievemill.frames import create_local_df
from sievemill.operators import profile
from sievemill.operators.impute import fill_nulls, impute_missing
from sievemill.operators.quality import (
    QualityGate,
    ColumnQualityResult,
    compare_quality_gates,
    get_passing_columns,
    quality_report,
)
from sievemill.operators.scaling import Scaling
from sievemill.plans.mart import DataMart
from sievemill.sources.tables import ParquetDatabase
from tests.support import assert_rows

NAN, INF = math.nan, math.inf


@pytest.fixture
def odd_values(spark):
    rows = [
        (None, 2**60, Decimal("1.10"), "a"),
        (NAN, 2**60 + 1, Decimal("1.1"), "A"),
        (0.0, None, None, ""),
        (-0.0, None, None, None),
        (INF, None, None, None),
    ]
    return create_local_df(
        spark, rows, "`a.b` double, big bigint, money decimal(9,2), text string"
    )


def test_profiles_count_null_nan_and_large_integers_as_distinct(odd_values):
    expected = [("a.b", 5, 1, 2, 4), ("big", 5, 3, 3, 3), ("money", 5, 3, 3, 2)]
    columns = profile.numeric_columns(odd_values)
    assert_rows(profile.exact_profile(odd_values, columns), expected)
    assert_rows(
        profile.estimated_profile(odd_values, columns),
        [(*row[:2], *row[3:]) for row in expected],
    )


def test_column_stats_do_not_count_null(odd_values):
    df = odd_values.select("`a.b`", "text")
    assert_rows(
        profile.column_stats(df),
        [("a.b", "double", 5, 4, 3), ("text", "string", 5, 3, 3)],
    )
    assert_rows(
        profile.column_stats(df.limit(0)),
        [("a.b", "double", 0, 0, 0), ("text", "string", 0, 0, 0)],
    )


def test_quantiles_are_null_for_column_without_finite_values(spark):
    df = create_local_df(spark, [(NAN, 1.0), (INF, 1.0)], "x double, y double")
    assert_rows(
        profile.estimate_quantiles(df, ["x", "y"], [50]),
        [("x", 50, 0, None), ("y", 50, 2, 1.0)],
    )


def test_quality_gate_threshold_boundaries(spark):
    df = spark.range(10).selectExpr(
        "id",
        "IF(id < 3, NULL, id) AS sparse",
        "id % 3 AS varied",
        "id % 2 AS flat",
        "double(NULL) AS void",
    )
    expected_reasons = [
        ("sparse", "missing"),
        ("varied", ""),
        ("flat", "unique"),
        ("void", "missing; unique"),
    ]
    assert_rows(
        quality_report(df, QualityGate(), ["id"]).select("column_name", "reason"),
        expected_reasons,
    )
    assert get_passing_columns(df, QualityGate(), ["id"]) == ["varied"]
    sweep_df = compare_quality_gates(
        df, [QualityGate(0.5, 0.3), QualityGate(0.1, 0.9)], ["id"]
    )
    assert_rows(sweep_df, [(0.5, 0.3, 2, "sparse,varied", 7), (0.1, 0.9, 0, "", 10)])


def test_quality_gate_uses_exact_distinct_counts_near_threshold(spark):
    distinct_counts = range(29_996, 30_004)
    df = spark.range(100_000).select(
        *((col("id") % n * n).alias(f"c{n}") for n in distinct_counts)
    )
    assert get_passing_columns(df, QualityGate()) == [
        f"c{n}" for n in distinct_counts if n >= 30_000
    ]


@pytest.mark.parametrize(
    ("query", "message"),
    [
        ("SELECT id FROM range(0)", "no rows"),
        ("SELECT 'a' AS text", "no numeric column"),
        ("SELECT 1 AS one FROM range(10)", "no column passes"),
    ],
)
def test_quality_gate_raises_descriptive_errors(spark, query, message):
    with pytest.raises(ValueError, match=message):
        get_passing_columns(spark.sql(query), QualityGate())


def test_impute_missing_preserves_types_and_truncates_toward_zero(spark):
    rows = [(1.0, -1, 2**62), (NAN, -2, 2**62 + 2), (None, None, None)]
    df = create_local_df(spark, rows, "x double, n int, big bigint")
    imputed_df = impute_missing(df, df.columns)
    assert imputed_df.dtypes == df.dtypes
    assert_rows(
        imputed_df, [(1.0, -1, 2**62), (1.0, -2, 2**62 + 2), (1.0, -1, 2**62 + 1)]
    )
    with pytest.raises(ValueError, match="in: x, n"):
        impute_missing(df.filter("x IS NULL"), ["x", "n"])


def test_fill_nulls_widens_integers_and_propagates_nan(spark):
    df = create_local_df(
        spark,
        [(1.0, 1, None), (NAN, 2, None), (None, None, None)],
        "x double, n int, void double",
    )
    assert_rows(
        fill_nulls(df, df.columns),
        [(1.0, 1.0, None), (NAN, 2.0, None), (NAN, 1.5, None)],
    )


def test_one_pass_scaling_equals_mllib_imputer_and_scaler(spark):
    df = spark.range(50).selectExpr(
        "IF(id % 7 = 0, double('nan'), sqrt(id)) AS x", "int(nullif(id % 9, 2)) AS n"
    )
    imputed_df = (
        Imputer(inputCols=["x", "n"], outputCols=["x", "n"]).fit(df).transform(df)
    )
    raw_df = VectorAssembler(inputCols=["x", "n"], outputCol="raw_features").transform(
        imputed_df
    )
    expected_df = (
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
        .fit(raw_df)
        .transform(raw_df)
    )
    actual_df = Scaling.fit(df, ["x", "n"], truncate_integers=True).standardize(df)
    for name in ("raw_features", "features"):
        actual, expected = (
            [row[name].toArray() for row in frame.collect()]
            for frame in (actual_df, expected_df)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_constant_and_missing_features_scale_to_zero(spark, tmp_path):
    constant_expr = "IF(id = 0, double('inf'), 0.1D) AS `a-b`"
    df = spark.range(30, numPartitions=7).selectExpr(
        constant_expr, "double(NULL) AS void"
    )
    scaling = Scaling.fit(df, df.columns)
    assert_rows(scaling.standardize(df).select(df.columns).distinct(), [(0.0, 0.0)])
    with pytest.raises(ValueError, match="in: void"):
        scaling.require_values()
    scaling.save(spark, str(tmp_path))
    assert Scaling.load(spark, str(tmp_path)) == scaling


def test_mart_publish_replaces_existing_view(spark, tmp_path):
    table = ParquetDatabase(spark, str(tmp_path)).table("stock")
    create_local_df(
        spark, [(1, 1, 5.0), (2, 2, NAN), (3, None, None)], "id int, n int, x double"
    ).write.parquet(table.path)
    DataMart(QualityGate(max_missing=0.9), ["id"]).publish(table)
    assert_rows(
        spark.sql("SELECT * FROM stock_processed"),
        [(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 1.5, 5.0)],
    )
    DataMart(QualityGate(max_missing=0.5), ["id"]).publish(table)
    assert spark.table("stock_processed").columns == ["id", "n"]


def test_mart_reports_exact_ratios_unless_screening_is_enabled(spark):
    df = spark.range(200_000).selectExpr(
        "id % 197777 AS varied", "nullif(id % 8, 0) AS dull"
    )
    assert DataMart().publish_rows("wide", df).report == [
        ColumnQualityResult(
            "varied", 0.0, 197_777 / 200_000, kept=True, reason="", estimated=False
        ),
        ColumnQualityResult(
            "dull", 1 / 8, 8 / 200_000, kept=False, reason="unique", estimated=False
        ),
    ]
    screened = DataMart(screen=True).publish_rows("wide", df)
    assert [(result.kept, result.estimated) for result in screened.report] == [
        (True, True),
        (False, True),
    ]
    assert screened.scaling == Scaling.fit(df, ["varied"])


def test_correlations_use_pairwise_finite_rows_at_any_magnitude(spark):
    rows = [
        (1.0, -1e300, 0.1, None),
        (2.0, -2e300, 0.1, None),
        (4.0, -4e300, 0.1, 1),
        (NAN, INF, 7.0, 2),
    ]
    actual_df = profile.compute_correlations(
        create_local_df(spark, rows, "a double, b double, c double, d int"),
        list("abcd"),
    )
    zero_variance_pairs = [
        ("a", "c", 3, None),
        ("b", "c", 3, None),
        ("a", "d", 1, None),
        ("b", "d", 1, None),
    ]
    assert_rows(
        actual_df, [("a", "b", 3, -1.0), ("c", "d", 2, 1.0), *zero_variance_pairs]
    )
