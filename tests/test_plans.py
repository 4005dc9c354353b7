"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest

from sievemill.queries import (
    clustering,
    monitoring,
    quality,
    requests,
    summaries,
    words,
)
from tests.support import get_physical_plan

JIT_HUGE_METHOD_LIMIT = 8000


@pytest.mark.parametrize(
    "query",
    [
        quality.impute_missing_with_mean,
        quality.fill_nulls_with_mean,
        quality.standardize_measures,
        clustering.assign_to_saved_centres,
    ],
)
def test_fitted_statistics_are_applied_without_shuffle_join_or_python_udf(
    spark, tables, query
):
    assert not re.search(
        "Exchange|Join|Window|Python", get_physical_plan(query(spark, tables))
    )


@pytest.mark.parametrize(
    "query", [summaries.first_predictions_per_run, clustering.cluster_outliers]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tables, query):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(query(spark, tables)),
    )


def test_all_columns_are_profiled_in_one_scan(spark, tables):
    plan = get_physical_plan(quality.column_quality_report(spark, tables))
    assert plan.count("FileScan") == 1 and "Expand" not in plan


def test_top_words_avoids_global_sort(spark, tables):
    plan = get_physical_plan(words.top_words(spark, tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_accuracy_report_pushes_down_filter_and_prunes_columns(spark, tables):
    plan = get_physical_plan(monitoring.accuracy_by_run(spark, tables))
    assert "IsNotNull(run_id)" in plan and "perimeter" not in plan


def test_status_filter_does_not_reparse_json(spark, tables):
    status_df = requests.validate_requests(spark, tables)
    assert get_physical_plan(status_df.filter("status = 200")).count(
        "from_json"
    ) == get_physical_plan(status_df).count("from_json")


def test_cluster_assignment_codegen_stays_below_jit_method_limit(spark, tables, capsys):
    profiles_df = clustering.cluster_profiles(spark, tables)
    profiles_df.collect()
    profiles_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT
