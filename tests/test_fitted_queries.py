"""Tests for the built-in ML and approximate queries, using brute-force references and held-out accuracy."""

import inspect
import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from sievemill.queries import clustering, monitoring, quality, requests, training, words
from sievemill.queries.quality_sql import COLUMN_QUALITY_REPORT, QUALITY_GATE_SWEEP
from sievemill.queries.requests_sql import VALIDATE_REQUESTS
from sievemill.queries.storage_sql import stratified_split_sizes_sql
from sievemill.schemas import EXPORT_POSITIONS, FEATURE_KEYS, FEATURES, MEASURES
from tests import kmeans_by_hand as by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_pandas_table,
    collect_sorted,
    run_sql,
)


@pytest.fixture
def products(tables) -> pd.DataFrame:
    return read_pandas_table(tables, "products").set_index("product_id")


@pytest.fixture
def points(products) -> np.ndarray:
    return by_hand.standardized(products[list(MEASURES)])


@pytest.fixture
def labels(tables) -> pd.Series:
    return read_pandas_table(tables, "kernels").set_index("sample_id").target


def assert_close_counts(estimates, true_counts) -> None:
    assert list(estimates) == pytest.approx(list(true_counts), rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("query", "gate"),
    [
        (clustering.cluster_table_to_table, "0.3, 0.001"),
        (clustering.cluster_through_mart, "0.5, 0.0001"),
    ],
)
def test_clustering_uses_columns_passing_quality_gate(
    spark, tables, products, query, gate
):
    result = (
        query(spark, tables)
        .toPandas()
        .set_index("product_id", verify_integrity=True)
        .loc[products.index]
    )
    sweep = run_sql(
        f"FROM ({QUALITY_GATE_SWEEP}) WHERE (max_missing, min_unique) = ({gate})",
        tables,
    )
    (columns,) = sweep["kept_columns"].to_pylist()
    assert set(result.kept_columns) == {columns} and set(result.prediction) == set(
        range(11)
    )
    by_hand.assert_good_clustering(
        by_hand.standardized(products[columns.split(",")]), result.prediction, slack=1.4
    )


def test_fitted_centroids_match_reported_sizes_and_costs(spark, tables, points):
    result = (
        clustering.fit_kmeans_centres(spark, tables)
        .toPandas()
        .sort_values("cluster_id")
    )
    distances = by_hand.squared_distances(points, result[list(MEASURES)])
    assert list(result.n_products) == list(np.bincount(distances.argmin(axis=1)))
    assert list(result.within_ss) == pytest.approx(
        list(np.bincount(distances.argmin(axis=1), distances.min(axis=1)))
    )
    assert result.within_ss.sum() <= 1.75 * by_hand.best_cost(points)


def test_choose_cluster_count_has_near_reference_costs_and_picks_best_silhouette(
    spark, tables, points
):
    result = clustering.choose_cluster_count(spark, tables).toPandas()
    assert all(
        0.7 <= row.within_ss / by_hand.best_cost(points, row.k) <= 1.75
        for row in result.itertuples()
    )
    assert list(result.total_ss) == pytest.approx([(points**2).sum()] * 5)
    assert list(result.best) == list(result.index == result.silhouette.idxmax())


def test_new_export_rows_are_close_to_saved_centroids(spark, tables, products, points):
    result = (
        clustering.assign_export_clusters(spark, tables)
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    fields = (
        read_pandas_table(tables, "export_lines")
        .set_index("line_id")
        .line.str.decode("latin-1")
        .str.split("\t")
    )
    fields = fields[
        fields.str.len() == len(read_pandas_table(tables, "export_header"))
    ].sort_index()
    raw_values = pd.DataFrame(
        {name: fields.str[EXPORT_POSITIONS[name] - 1] for name in MEASURES}
    )
    values = raw_values.apply(
        lambda col: pd.to_numeric(
            col.where(col.str.fullmatch("[-+.0-9eE]*[.0-9]")), "coerce"
        )
    )
    assert result.n_filled.to_dict() == values.isna().sum(axis=1).to_dict()

    means = products[list(MEASURES)].mean()
    new_points = (
        ((values - means) / products[list(MEASURES)].fillna(means).std())
        .fillna(0)
        .to_numpy()
    )
    baseline_cost = np.median(
        [
            by_hand.cost(new_points, by_hand.fit_centres(points, 11, seed))
            for seed in range(10)
        ]
    )
    assert (result.distance**2).sum() <= 2 * baseline_cost


def test_streaming_centroid_updates_reduce_cost(spark, tables, points):
    result = clustering.stream_update_centres(spark, tables).toPandas()
    saved_centroids = read_pandas_table(tables, "saved_centres")
    assert result.n_products.sum() == len(points)
    assert by_hand.cost(points, result[list(MEASURES)]) < by_hand.cost(
        points, saved_centroids[list(MEASURES)]
    )


def test_smaller_micro_batches_reduce_streaming_kmeans_cost(
    spark, tables, points, tmp_path
):
    for name, n_files in [("products", 3), ("saved_centres", 1)]:
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(
            n_files
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    results = (
        clustering.stream_update_centres(spark, str(tmp_path), size).toPandas()
        for size in (1 << 30, 1)
    )
    one_batch_cost, three_batch_cost = (
        by_hand.cost(points, result[list(MEASURES)]) for result in results
    )
    assert three_batch_cost < one_batch_cost


def test_pca_projection_matches_numpy_svd(spark, tables, products, points):
    result = (
        clustering.project_clusters_pca(spark, tables)
        .toPandas()
        .set_index("product_id")
        .loc[products.index]
    )
    components = np.linalg.svd(points, full_matrices=False).Vh[:2]
    np.testing.assert_allclose(
        result[["pc1", "pc2"]],
        points @ components.T * np.sign(components[:, 0]),
        atol=1e-7,
    )
    centroids = read_pandas_table(tables, "saved_centres").set_index("cluster_id")[
        list(MEASURES)
    ]
    assert list(result.prediction) == list(
        centroids.index[by_hand.squared_distances(points, centroids).argmin(axis=1)]
    )


def test_approx_quality_gate_is_close_to_exact_report(spark, tables):
    exact = run_sql(COLUMN_QUALITY_REPORT, tables).to_pandas()
    joined = (
        quality.approx_quality_gate(spark, tables)
        .toPandas()
        .merge(exact, on=["column_name", "n_rows", "n_missing"])
    )
    assert len(joined) == len(exact)
    assert_close_counts(joined.approx_distinct, joined.n_distinct)


def test_approx_quantiles_are_within_rank_error(spark, tables, products):
    for name, percentile, n_values, value in quality.approx_measure_quantiles(
        spark, tables
    ).collect():
        values = products[name][np.isfinite(products[name])].sort_values().to_numpy()
        ranks = np.flatnonzero(values == value) + 1
        assert n_values == len(values)
        assert np.abs(ranks - percentile * n_values / 100).min() <= 0.001 * n_values + 1


def test_approx_daily_and_cumulative_distinct_counts_are_close_to_exact(spark, tables):
    result = monitoring.approx_distinct_scored_samples(spark, tables).toPandas()
    log = read_pandas_table(tables, "prediction_log").dropna(
        subset=["scored_at", "sample_id"]
    )
    dates = log.scored_at.dt.date
    assert dict(zip(result.score_date, result.n_predictions)) == Counter(dates)
    assert_close_counts(
        result.approx_samples,
        (log.sample_id[dates == day].nunique() for day in result.score_date),
    )
    cumulative_counts = (
        log.sample_id[dates <= day].nunique() for day in result.score_date
    )
    assert_close_counts(result.approx_samples_to_date, cumulative_counts)


def test_approx_frequent_words_are_within_error_bound(spark, tables):
    counts = Counter(
        word
        for line in read_pandas_table(tables, "text_lines").line
        for word in line.split(" ")
    )
    result = words.approx_frequent_words(spark, tables).collect()
    max_error = 0.0005 * counts.total()
    assert {word for word, count in counts.items() if count >= 2 * max_error} <= {
        row.word for row in result
    }
    for word, estimate, total in result:
        assert (
            total == counts.total()
            and abs(estimate - counts[word]) <= max_error <= counts[word]
        )


def test_classifier_is_accurate_on_exact_stratified_test_split(spark, tables):
    result = training.train_and_evaluate_classifier(spark, tables)
    sizes = (
        training.stratified_split(spark, tables)
        .groupBy("target")
        .pivot("split", ["train", "test"])
        .count()
    )
    assert_matches_sql(
        sizes.toDF("target", "train_rows", "test_rows"),
        stratified_split_sizes_sql("kernels"),
        tables,
    )
    test_split = result.where("split = 'test'").toPandas()
    assert test_split.test_accuracy[0] == pytest.approx(
        (test_split.predicted == test_split.target).mean()
    )
    assert test_split.test_accuracy[0] >= 0.88


def test_cross_validation_predicts_every_labelled_kernel(spark, tables, labels):
    result = training.cross_validate_classifier(spark, tables).toPandas()
    assert sorted(result.sample_id) == sorted(labels.dropna().index)
    assert (result.predicted == result.target).mean() >= 0.88


def test_tuning_selects_first_candidate_with_highest_accuracy(spark, tables, labels):
    result = (
        training.tune_classifier(spark, tables)
        .toPandas()
        .sort_values(["depth", "learning_rate"])
    )
    assert (
        set(result.n_held_out) == {math.ceil(labels.count() / 5)} and len(result) == 6
    )
    assert list(result.best) == list(result.index == result.accuracy.idxmax())
    assert result.accuracy.max() >= 0.88


def test_predicted_probabilities_have_low_log_loss(spark, tables, labels):
    result = training.score_with_probabilities(spark, tables).toPandas()
    assert result.chosen.sum() == len(labels)
    assert (
        -np.log(result.probability[result.label == result.sample_id.map(labels)]).mean()
        <= 0.5
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, tables):
    result = (
        training.rank_feature_importance(spark, tables).toPandas().sort_values("place")
    )
    assert (
        set(result.feature) == set(FEATURES)
        and result.importance.is_monotonic_decreasing
    )
    assert result.importance.sum() == pytest.approx(1)


def test_every_kernel_is_scored_and_logged(spark, tables, labels):
    result = training.score_and_log_predictions(spark, tables)
    assert_matches_sql(
        result.drop("id", "result"), "SELECT * EXCLUDE (target) FROM kernels", tables
    )
    predictions = result.toPandas()
    assert sorted(predictions.id) == list(range(1, len(labels) + 1))
    assert (
        predictions.result == predictions.sample_id.map(labels)
    ).sum() >= 0.88 * labels.count()


def test_every_request_is_fully_scored_or_rejected(spark, tables):
    responses_df = requests.serve_scoring_requests(spark, tables)
    expected_sql = f"""
        SELECT request_id, status, if(status = 200, n_records, 0) AS n_predictions, status = 200 AS accepted
        FROM ({VALIDATE_REQUESTS})
    """
    actual_df = responses_df.selectExpr(
        "request_id", "status", "n_predictions", "error IS NULL AS accepted"
    )
    assert_matches_sql(actual_df, expected_sql, tables)
    assert_rows(
        requests.score_requests(spark, tables),
        collect_sorted(responses_df.drop("n_predictions")),
    )

    kernels = read_pandas_table(tables, "kernels").set_index("target")[list(FEATURES)]
    class_means = kernels.groupby("target").mean() / kernels.std()
    request_bodies = read_pandas_table(tables, "scoring_requests").drop_duplicates()
    accepted = responses_df.where("status = 200").toPandas().merge(request_bodies)
    records = [
        [row[key] for key in FEATURE_KEYS]
        for body in accepted.body
        for row in json.loads(body)["features"]
    ]
    nearest = by_hand.squared_distances(
        records / kernels.std().to_numpy(), class_means
    ).argmin(axis=1)
    assert (
        class_means.index[nearest] == np.concatenate(accepted.predictions)
    ).mean() >= 0.8
