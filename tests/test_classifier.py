"""Test the classifier and its scoring job on small tables."""

import json
import math
import shutil
import time
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, rand, when
from sievemill.operators.binning import N_BINS, WEIGHT_COLUMN, Binning
from sievemill.operators.model_selection import (
    accuracy,
    cross_validate,
    loss_curve,
    tune,
)
from sievemill.plans.scoring import score_and_log
from sievemill.schemas import FEATURES
from tests.kernels import LARGE, SMALL
from tests.support import collect_sorted


@pytest.fixture
def scattered_kernels(spark):
    """Generate kernels of two varieties separable only by area. Nearly every row is binned into its own cell."""
    features = (rand(100 * i).alias(name) for i, name in enumerate(FEATURES))
    df = spark.range(80_000, numPartitions=4).select(
        col("id").alias("sample_id"), *features
    )
    return df.withColumn("target", when(col("area") < 0.5, SMALL).otherwise(LARGE))


@pytest.fixture
def tasks_on_four_cores(spark, monkeypatch):
    """Patch default parallelism to 4 and record the input partition count (tasks per pass) of each GBT fit."""
    partition_counts = []
    original_fit = GBTClassifier.fit

    def fit_spy(estimator, cells_df):
        partition_counts.append(cells_df.rdd.getNumPartitions())
        return original_fit(estimator, cells_df)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return partition_counts


def test_binning_bounds_cell_count_and_weights_sum_to_row_count(spark):
    df = spark.range(100_000).selectExpr(
        "id % 2 AS target", "sqrt(nullif(id, 5)) AS x", "double('nan') AS void"
    )
    weights = [
        weight
        for (weight,) in collect_sorted(
            Binning.fit(df, ["x", "void"]).cells(df, "target").select(WEIGHT_COLUMN)
        )
    ]
    assert (len(weights), sum(weights)) == (2 * N_BINS, 100_000)
