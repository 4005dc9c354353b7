"""Queries that split the labelled kernels and train, evaluate and apply the grain variety classifier."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sievemill.operators import model_selection, split
from sievemill.operators.classifier import SHORT_SCHEDULE, Boosting, Classifier
from sievemill.plans.config import ModelConfig
from sievemill.plans.scoring import score_and_log
from sievemill.plans.splits import KEY, PREDICTION_TABLE
from sievemill.plans.training import train_and_evaluate
from sievemill.queries.inputs import read, table
from sievemill.schemas import FEATURES, LABEL
from sievemill.sources.folders import new_work_folder
from sievemill.sources.topics import FolderTopic


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each labelled kernel to the train or test split."""
    return _split_kernels(spark, tables).select(KEY, LABEL, "split")


def train_and_evaluate_classifier(
    spark: SparkSession, tables: str, boosting: Boosting = SHORT_SCHEDULE
) -> DataFrame:
    """Fit a classifier on the train split and return predictions for both splits, with the test accuracy."""
    split_df = _split_kernels(spark, tables)
    config = ModelConfig(new_work_folder(spark, "classifier"), boosting)
    training_result = train_and_evaluate(
        *model_selection.get_train_test(split_df), FEATURES, config
    )
    accuracy = lit(training_result.accuracy).alias("test_accuracy")
    return training_result.classifier.predict(split_df).select(
        KEY, LABEL, "split", "predicted", accuracy
    )


def cross_validate_classifier(
    spark: SparkSession, tables: str, boosting: Boosting = SHORT_SCHEDULE
) -> DataFrame:
    """Run five-fold cross-validation and return the out-of-fold prediction for each labelled kernel."""
    return model_selection.cross_validate(
        read(spark, tables, "kernels"), KEY, FEATURES, boosting
    )


def tune_classifier(
    spark: SparkSession, tables: str, boosting: Boosting = SHORT_SCHEDULE
) -> DataFrame:
    """Grid-search depth and learning rate, save the best model and return each candidate's holdout accuracy."""
    param_grid = [
        replace(boosting, depth=depth, learning_rate=rate)
        for depth in (3, 5, 7)
        for rate in (0.01, 0.1)
    ]
    best_model, report_df = model_selection.tune(
        _split_kernels(spark, tables), FEATURES, param_grid
    )
    best_model.save(spark, new_work_folder(spark, "classifier"))
    return report_df.withColumn(
        "learning_rate", col("learning_rate").cast("decimal(3,2)")
    )


def boosting_loss_curve(
    spark: SparkSession,
    tables: str,
    boosting: Boosting = Boosting(),
    eval_interval: int = 100,
) -> DataFrame:
    """Return training and holdout loss over the schedule (full by default) to help choose the number of rounds."""
    return model_selection.loss_curve(
        _split_kernels(spark, tables), FEATURES, boosting, eval_interval
    )


def rank_feature_importance(
    spark: SparkSession, tables: str, boosting: Boosting = SHORT_SCHEDULE
) -> DataFrame:
    """Fit a classifier and rank its features by importance."""
    return Classifier.fit(
        read(spark, tables, "kernels"), FEATURES, boosting
    ).feature_importance(spark)


def score_with_probabilities(
    spark: SparkSession, tables: str, boosting: Boosting = SHORT_SCHEDULE
) -> DataFrame:
    """Return class probabilities for each kernel, so low-confidence and unlabelled samples can be reviewed."""
    kernels_df = read(spark, tables, "kernels")
    scored_df = Classifier.fit(kernels_df, FEATURES, boosting).predict_probabilities(
        kernels_df
    )
    return scored_df.select(KEY, "label", "probability", "chosen")


def score_and_log_predictions(
    spark: SparkSession, tables: str, boosting: Boosting = SHORT_SCHEDULE
) -> DataFrame:
    """Score all kernels, publish the run summary and return the prediction table."""
    work_folder = new_work_folder(spark, "scoring")
    prediction_table = table(spark, work_folder, PREDICTION_TABLE)
    model_path = train_and_save_classifier(spark, tables, boosting)
    score_and_log(
        read(spark, tables, "kernels"),
        model_path,
        prediction_table,
        FolderTopic(f"{work_folder}/topic"),
    )
    return prediction_table.read()


def train_and_save_classifier(
    spark: SparkSession, tables: str, boosting: Boosting = SHORT_SCHEDULE
) -> str:
    """Fit a classifier on all labelled kernels, save it and return its path."""
    path = new_work_folder(spark, "classifier")
    Classifier.fit(read(spark, tables, "kernels"), FEATURES, boosting).save(spark, path)
    return path


def _split_kernels(spark: SparkSession, tables: str) -> DataFrame:
    return split.stratified_split(read(spark, tables, "kernels"), KEY)
