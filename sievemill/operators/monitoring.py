"""Reports on the prediction log: accuracy, confusion matrices, model agreement, feature drift and distinct samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from sievemill.frames import folded
from sievemill.functions.times import utc_date
from sievemill.operators.lookup import join_dimension
from sievemill.operators.profile import (
    SKETCH_BITS,
    nullify_non_finite,
    aggregate_per_column,
)
from sievemill.schemas import LABEL


def attach_labels(log_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Add the sample's `target`, if known, to each log row and flag whether the prediction is `correct`."""
    labelled_df = join_dimension(
        log_df, _select_labels(samples_df), "sample_id", row_id="prediction_id"
    )
    return labelled_df.withColumn("correct", col("predicted") == col(LABEL))


def accuracy_by_run(log_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Return each run's accuracy and its counts of total, evaluated and correct predictions."""
    return (
        attach_labels(log_df.filter(col("run_id").isNotNull()), samples_df)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_predictions"),
            count("correct").alias("n_judged"),
            count_if("correct").alias("n_correct"),
        )
        .transform(with_accuracy)
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add `accuracy` as `n_correct` / `n_judged`; null if `n_judged` is zero."""
    return counts.withColumn("accuracy", try_divide("n_correct", "n_judged"))


def count_labelled_outcomes(
    log_df: DataFrame, samples_df: DataFrame, runs_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each (`target`, `predicted`) pair per run, for runs with a known `model_name`.

    Aggregating before the join with the runs reduces even a very large run to a few rows, which avoids skew.
    """
    predictions_df = log_df.dropna(subset=["predicted", "sample_id", "run_id"])
    return (
        join_dimension(
            predictions_df,
            _select_labels(samples_df),
            "sample_id",
            row_id="prediction_id",
            how="inner",
        )
        .groupBy("run_id", LABEL, "predicted", *by)
        .count()
        .join(_select_run_models(runs_df), "run_id")
    )


def daily_hits(
    log_df: DataFrame, samples_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return `n_judged` and `n_correct` for each UTC `score_date` and model."""
    return (
        count_labelled_outcomes(
            _with_score_date(log_df), samples_df, runs_df, by=["score_date"]
        )
        .groupBy("score_date", "model_name")
        .agg(
            F.sum("count").alias("n_judged"),
            _count_where(col("predicted") == col(LABEL)).alias("n_correct"),
        )
    )


def confusion_by_model(
    log_df: DataFrame, samples_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return each model's confusion matrix. On the diagonal, the two share columns are recall and precision."""

    def share_within(partition_col: str) -> Column:
        return col("n_rows") / F.sum("n_rows").over(
            Window.partitionBy("model_name", partition_col)
        )

    return (
        count_labelled_outcomes(log_df, samples_df, runs_df)
        .groupBy("model_name", LABEL, "predicted")
        .agg(F.sum("count").alias("n_rows"))
        .withColumns(
            {
                "share_of_target": share_within(LABEL),
                "share_of_predicted": share_within("predicted"),
            }
        )
    )


def model_agreement(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return how often the latest predictions of each pair of models agree on the samples that both have scored.

    Predictions are deduplicated per sample and model, and samples with identical predictions are counted together.
    Model pairs are generated only for those few distinct combinations, never per sample or per log row.
    """
    predictions_df = log_df.dropna(subset=["predicted", "sample_id", "run_id"])
    combination_counts_df = (
        join_dimension(
            predictions_df,
            _select_run_models(runs_df),
            "run_id",
            row_id="prediction_id",
            how="inner",
        )
        .groupBy("sample_id", "model_name")
        .agg(max_by("predicted", "prediction_id").alias("answer"))
        .groupBy("sample_id")
        .agg(sort_array(collect_list(struct("model_name", "answer"))).alias("answers"))
        .filter(size("answers") > 1)
        .groupBy("answers")
        .count()
    )
    remaining_predictions = F.slice("answers", col("at") + 2, size("answers"))
    models_agree = col("a.answer") == col("b.answer")
    return (
        combination_counts_df.select("*", posexplode("answers").alias("at", "a"))
        .select("count", "a", explode(remaining_predictions).alias("b"))
        .groupBy(
            col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
        )
        .agg(
            F.sum("count").alias("n_samples"),
            _count_where(models_agree).alias("n_agree"),
        )
        .withColumn("agreement", col("n_agree") / col("n_samples"))
    )


def feature_drift(
    log_df: DataFrame, samples_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return daily feature means and their `shift` from the labelled baseline, in baseline standard deviations."""
    labelled_df = nullify_non_finite(
        samples_df.filter(col(LABEL).isNotNull()), features
    )
    stddev_sql = "IF(min({0}) < max({0}), stddev_samp({0}), NULL)"
    baseline_stats_df = aggregate_per_column(
        labelled_df, features, usual="avg({0})", deviation=stddev_sql
    )
    scored_df = nullify_non_finite(_with_score_date(log_df), features)
    return (
        aggregate_per_column(
            scored_df,
            features,
            by=["score_date"],
            n_rows="count(*)",
            n_values="count({0})",
            mean="avg({0})",
        )
        .join(broadcast(baseline_stats_df), "column_name")
        .select(
            "score_date",
            col("column_name").alias("feature"),
            "n_rows",
            "n_values",
            "mean",
            try_divide(col("mean") - col("usual"), "deviation").alias("shift"),
        )
    )


def distinct_samples_by_day(log_df: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct samples scored. The window merges one HLL sketch per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("score_date"))
    return (
        folded(_with_score_date(log_df.filter(col("sample_id").isNotNull())))
        .groupBy("score_date")
        .agg(
            count("*").alias("n_predictions"),
            hll_sketch_agg("sample_id", SKETCH_BITS).alias("sketch"),
        )
        .select(
            "score_date",
            "n_predictions",
            hll_sketch_estimate("sketch").alias("approx_samples"),
            hll_sketch_estimate(cumulative_sketch).alias("approx_samples_to_date"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _select_labels(samples_df: DataFrame) -> DataFrame:
    return samples_df.filter(col(LABEL).isNotNull()).select("sample_id", LABEL)


def _select_run_models(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(col("model_name").isNotNull()).select("run_id", "model_name")


def _with_score_date(log_df: DataFrame) -> DataFrame:
    return log_df.filter(col("scored_at").isNotNull()).withColumn(
        "score_date", utc_date(col("scored_at"))
    )
