"""Classifier training, standalone or as an end-to-end pipeline from labelled files to a published run summary."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sievemill.frames import timed
from sievemill.operators.classifier import Classifier
from sievemill.operators.model_selection import accuracy
from sievemill.plans.config import ModelConfig, TrainingConfig
from sievemill.plans.scoring import log_predictions
from sievemill.plans.splits import (
    PREDICTION_TABLE,
    SIDE_TABLES,
    reload_tables,
    split_files,
)
from sievemill.sources.locations import open_database, open_topic

log = logging.getLogger(__name__)

_LOSS_LOG_INTERVAL = 100


@dataclass(frozen=True)
class TrainedModel:
    """A classifier reloaded from storage and its test set accuracy."""

    classifier: Classifier
    accuracy: float | None


def train_and_evaluate(
    train: DataFrame, test: DataFrame, features: Sequence[str], config: ModelConfig
) -> TrainedModel:
    """Fit on the training set, overwrite any saved model, and evaluate the reloaded model on the test set.

    Logs the training time, the training loss every 100 rounds, and the test accuracy.
    """
    spark = train.sparkSession
    with timed("training"):
        model = Classifier.fit(train, features, config.boosting)
    model.save(spark, config.path)
    if config.boosting.rounds >= _LOSS_LOG_INTERVAL:
        losses = model.loss_by_round(train)
        for n_rounds in range(_LOSS_LOG_INTERVAL, len(losses) + 1, _LOSS_LOG_INTERVAL):
            log.info(
                "training loss after %d rounds: %.6f", n_rounds, losses[n_rounds - 1]
            )
    saved_model = Classifier.load(spark, config.path)
    trained = TrainedModel(saved_model, accuracy(saved_model, test))
    log.info(
        "saved the classifier to %s; its test accuracy is %s",
        config.path,
        trained.accuracy,
    )
    return trained


def run_training(spark: SparkSession, config: TrainingConfig) -> TrainedModel:
    """Split and store the data, train and evaluate the model, then log test predictions and publish a run summary.

    The job stops at the first failure. A rerun overwrites the train/test split and the model, and appends
    another set of predictions.
    """
    database = open_database(spark, config.database)
    topic = open_topic(config.topic)
    split = split_files(spark, config.split)
    reload_tables(split, database)
    train, test = (database.table(name).read() for name in SIDE_TABLES.values())
    trained = train_and_evaluate(train, test, split.feature_names, config.model)
    log_predictions(
        split.features("test"),
        trained.classifier,
        database.table(PREDICTION_TABLE),
        topic,
    )
    return trained
