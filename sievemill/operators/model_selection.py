"""Evaluating classifiers on held-out data: accuracy, cross-validation, hyperparameter tuning and loss curves."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from sievemill.frames import cached, run_in_parallel, create_local_df, union_by_name
from sievemill.functions.names import column
from sievemill.operators.classifier import Boosting, Classifier
from sievemill.operators.split import stratified_folds
from sievemill.schemas import LABEL
from sievemill.sources.folders import materialize, new_work_folder

log = logging.getLogger(__name__)

# One fold's ensembles already use all cores, and a second fold fills the idle time between their passes. More would
# only add executor memory pressure, as MLlib caches a copy of the training data for every ensemble.
_MAX_CONCURRENT_FOLDS = 2


def get_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, based on the `split` column."""
    return split_df.filter(col("split") == "train"), split_df.filter(
        col("split") == "test"
    )


def accuracy(model: Classifier, df: DataFrame) -> float | None:
    """Return the model's accuracy on the labelled rows, or None if there are none."""
    return model.predict(df).agg(_accuracy()).first()[0]


def cross_validate(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    boosting: Boosting = Boosting(),
    n_folds: int = 5,
) -> DataFrame:
    """Return the key, label, `fold` and out-of-fold prediction (`predicted`) of each labelled row.

    The required columns are cached once for all folds. Predictions are materialized in a work folder, so
    logging the per-fold accuracy does not recompute them.
    """
    spark = df.sparkSession
    projected_df = df.select(*map(column, [key, LABEL, *features]))
    with cached(
        stratified_folds(projected_df, key, n_folds=n_folds, seed=boosting.seed)
    ) as folds_df:

        def predict_fold(fold: int) -> DataFrame:
            in_fold = col("fold") == fold
            return Classifier.fit(
                folds_df.filter(~in_fold), features, boosting
            ).predict(folds_df.filter(in_fold))

        predictions_df = union_by_name(
            run_in_parallel(
                spark, predict_fold, range(1, n_folds + 1), _MAX_CONCURRENT_FOLDS
            )
        )
        result_df = materialize(
            predictions_df.select(key, LABEL, "fold", "predicted"),
            new_work_folder(spark, "folds"),
        )
    for fold, fold_accuracy in sorted(
        result_df.groupBy("fold").agg(_accuracy()).collect()
    ):
        log.info("fold %d: accuracy %s", fold, fold_accuracy)
    return result_df


def tune(
    split_df: DataFrame, features: Sequence[str], param_grid: Sequence[Boosting]
) -> tuple[Classifier, DataFrame]:
    """Return the classifier with the best test accuracy (the first on ties) and a report on all candidates."""
    train_df, test_df = get_train_test(split_df)
    models = Classifier.fit_each(train_df, features, param_grid)
    with cached(test_df.select(LABEL, *map(column, features))) as eval_df:
        n_test = eval_df.count()
        accuracies = run_in_parallel(
            split_df.sparkSession, lambda model: accuracy(model, eval_df), models
        )
    n_train = train_df.count()
    best_index = accuracies.index(max(accuracies))
    report_df = create_local_df(
        split_df.sparkSession,
        (
            [
                params.depth,
                params.learning_rate,
                params.rounds,
                n_train,
                n_test,
                accuracies[i],
                i == best_index,
            ]
            for i, params in enumerate(param_grid)
        ),
        "depth int, learning_rate double, n_rounds int, n_train bigint, n_held_out bigint, "
        "accuracy double, best boolean",
    )
    return models[best_index], report_df


def loss_curve(
    split_df: DataFrame,
    features: Sequence[str],
    boosting: Boosting,
    interval: int = 100,
) -> DataFrame:
    """Return one model's training and held-out loss after the first round, every `interval` rounds and the last.

    The loss is the one-vs-rest binary log loss, averaged over the classes. `best` marks the reported
    round with the lowest held-out loss: boosting past it overfits.
    """
    spark = split_df.sparkSession
    train_df, test_df = get_train_test(split_df)
    model = Classifier.fit(train_df, features, boosting)
    train_loss, held_out_loss = run_in_parallel(
        spark, model.loss_by_round, [train_df, test_df]
    )
    reported_rounds = sorted(
        {1, *range(interval, boosting.rounds, interval), boosting.rounds}
    )
    best_round = min(reported_rounds, key=lambda n: held_out_loss[n - 1])
    return create_local_df(
        spark,
        (
            [n, train_loss[n - 1], held_out_loss[n - 1], n == best_round]
            for n in reported_rounds
        ),
        "n_rounds int, train_loss double, held_out_loss double, best boolean",
    )


def _accuracy() -> Column:
    return avg((col("predicted") == col(LABEL)).cast("double"))
