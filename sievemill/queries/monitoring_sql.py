"""DuckDB reference SQL for the model monitoring queries."""

from sievemill.queries.inputs_sql import format_each
from sievemill.schemas import FEATURES

_LABELLED_PREDICTIONS_FROM = """
FROM prediction_log JOIN kernels USING (sample_id) JOIN scoring_runs USING (run_id)
WHERE predicted IS NOT NULL AND target IS NOT NULL AND model_name IS NOT NULL
"""

ATTACH_LABELS = """
SELECT prediction_id, run_id, sample_id, predicted, target, predicted = target AS correct
FROM prediction_log LEFT JOIN kernels USING (sample_id)
"""

ACCURACY_BY_RUN = f"""
SELECT run_id, count(*) AS n_predictions, count(correct) AS n_judged, count(*) FILTER (correct) AS n_correct,
       n_correct / nullif(n_judged, 0) AS accuracy
FROM ({ATTACH_LABELS}) WHERE run_id IS NOT NULL GROUP BY run_id
"""

CONFUSION_BY_MODEL = f"""
SELECT model_name, target, predicted, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, target) AS share_of_target,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, predicted) AS share_of_predicted
{_LABELLED_PREDICTIONS_FROM} GROUP BY model_name, target, predicted
"""

MODEL_AGREEMENT = """
WITH answers AS (
    SELECT sample_id, model_name, arg_max(predicted, prediction_id) AS answer
    FROM prediction_log JOIN scoring_runs USING (run_id)
    WHERE sample_id IS NOT NULL AND predicted IS NOT NULL AND model_name IS NOT NULL
    GROUP BY sample_id, model_name
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_samples,
       count(*) FILTER (a.answer = b.answer) AS n_agree, n_agree / n_samples AS agreement
FROM answers a JOIN answers b ON a.sample_id = b.sample_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
"""

FEATURE_DRIFT_BY_DAY = format_each(
    FEATURES,
    """
SELECT timezone('UTC', scored_at)::DATE AS score_date, '{0}' AS feature, count(*) AS n_rows,
       count(*) FILTER (isfinite({0})) AS n_values, avg({0}) FILTER (isfinite({0})) AS mean,
       (mean - usual) / nullif(deviation, 0) AS shift
FROM prediction_log,
     (SELECT avg({0}) AS usual, stddev_samp({0}) AS deviation FROM kernels WHERE target IS NOT NULL AND isfinite({0}))
WHERE scored_at IS NOT NULL GROUP BY score_date, usual, deviation
""",
    "UNION ALL",
)

STREAM_DAILY_ACCURACY = f"""
SELECT timezone('UTC', scored_at)::DATE AS score_date, model_name, count(*) AS n_judged,
       count(*) FILTER (predicted = target) AS n_correct, n_correct / n_judged AS accuracy
{_LABELLED_PREDICTIONS_FROM} AND scored_at IS NOT NULL GROUP BY score_date, model_name
"""
