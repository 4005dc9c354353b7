"""DuckDB reference SQL for the expected results of publishing and consuming run summaries."""

from sievemill.queries.inputs_sql import JSON_INTEGERS, JSON_NUMBERS, format_each
from sievemill.schemas import FEATURES

_DECODED_CTE = rf"""
texts AS MATERIALIZED (
    SELECT *, regexp_replace(try(decode(payload)), '([:,\[]\s*)NaN\b', '\1null', 'g') AS text FROM summary_messages
),
typed AS MATERIALIZED (
    SELECT *, if(json_valid(text), text, NULL) AS document,
           coalesce(json_type(document, '$.timestamp'), 'NULL') AS time_type,
           coalesce(json_type(document, '$.num_predictions'), 'NULL') AS count_type,
           try_cast(json_extract_string(document, '$.timestamp') AS DOUBLE) AS seconds,
           try_cast(json_extract_string(document, '$.num_predictions') AS BIGINT) AS given_count,
           json_extract(document, '$.sample_predictions[*]') AS samples
    FROM texts
),
decoded AS (
    SELECT *, coalesce(given_count, 0) AS num_predictions,
           if(json_type(document, '$.metadata.producer') = 'VARCHAR',
              json_extract_string(document, '$.metadata.producer'), 'unknown') AS producer,
           CASE WHEN text IS NULL THEN 'undecodable'
                WHEN document IS NULL THEN 'non_json'
                WHEN json_type(document) = 'OBJECT'
                     AND (time_type = 'NULL' OR time_type IN {JSON_NUMBERS} AND seconds BETWEEN 0 AND 253402300799)
                     AND (count_type = 'NULL' OR count_type IN {JSON_INTEGERS} AND given_count IS NOT NULL)
                     AND coalesce(json_type(document, '$.metadata'), 'NULL') IN ('NULL', 'OBJECT')
                     AND coalesce(json_type(document, '$.sample_predictions'), 'NULL') IN ('NULL', 'ARRAY')
                     AND len([s FOR s IN samples IF json_type(s) = 'OBJECT']) = len(samples) THEN NULL
                ELSE 'wrong_shape' END AS kind
    FROM typed
),
good AS MATERIALIZED (SELECT * FROM decoded WHERE kind IS NULL)
"""
_RUN_TIME = "make_timestamp(floor(seconds)::BIGINT * 1000000)"
_NUMBERED_LOG_CTE = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prediction_id)::INT AS sample_no
    FROM prediction_log WHERE run_id IS NOT NULL
)
"""

FIRST_PREDICTIONS_PER_RUN = f"""
WITH {_NUMBERED_LOG_CTE}
SELECT run_id, sample_no, prediction_id, area, compactness, predicted FROM numbered WHERE sample_no <= 2
"""

PUBLISH_RUN_SUMMARIES = f"""
WITH {_NUMBERED_LOG_CTE}
SELECT run_id, epoch_us(finished_at) / 1e6 AS epoch_seconds, count(prediction_id) AS num_predictions, producer,
       'train_model' AS service,
       coalesce(list(struct_pack({format_each(FEATURES, "{0} := if(isnan({0}), NULL, {0})")}, target := predicted)
                     ORDER BY sample_no) FILTER (sample_no <= 2), []) AS sample_predictions
FROM scoring_runs LEFT JOIN numbered USING (run_id) GROUP BY run_id, finished_at, producer
"""

PUBLISH_THEN_CONSUME_TOTALS = f"""
SELECT coalesce(producer, 'unknown') AS producer, count(*) AS n_messages,
       sum(num_predictions)::BIGINT AS total_predictions, sum(least(2, num_predictions))::BIGINT AS total_samples
FROM ({PUBLISH_RUN_SUMMARIES}) GROUP BY 1
"""

CONSUME_RUN_SUMMARIES = f"""
WITH {_DECODED_CTE}
SELECT message_id, if(seconds <> 0, strftime({_RUN_TIME}, '%Y-%m-%d %H:%M:%S'), 'N/A') AS run_time,
       num_predictions, producer, len(samples)::INT AS n_samples
FROM good
"""

SUMMARY_SAMPLE_ROWS = f"""
WITH {_DECODED_CTE},
listed AS (SELECT *, unnest(samples) AS one, generate_subscripts(samples, 1) AS sample_no FROM good)
SELECT message_id, sample_no::INT AS sample_no, len(samples)::INT AS n_samples, num_predictions,
       if(json_type(one, '$.target') IN {JSON_INTEGERS}, one ->> 'target', 'unknown') AS target,
       if(json_type(one, '$.Area') IN {JSON_NUMBERS}, one ->> 'Area', NULL)::DOUBLE AS area,
       if(json_type(one, '$.Compactness') IN {JSON_NUMBERS}, one ->> 'Compactness', NULL)::DOUBLE AS compactness
FROM listed
"""

BAD_SUMMARY_MESSAGES = f"""
WITH {_DECODED_CTE}
SELECT message_id, kind, octet_length(payload)::INT AS n_bytes, left(hex(payload), 200) AS head_hex
FROM decoded WHERE kind IS NOT NULL
"""

CONSUMER_THROUGHPUT = """
WITH minutes AS (
    SELECT date_trunc('minute', timezone('UTC', arrived_at)) AS minute_start, count(*) AS n_messages,
           (epoch_us(max(arrived_at)) - (SELECT epoch_us(min(arrived_at)) FROM summary_messages)) / 1e6 AS elapsed
    FROM summary_messages GROUP BY minute_start
)
SELECT minute_start, n_messages, sum(n_messages) OVER (ORDER BY minute_start)::BIGINT AS total_messages,
       if(elapsed > 0, total_messages / elapsed, 0) AS rate
FROM minutes
"""

STREAM_HOURLY_PREDICTION_VOLUME = f"""
WITH {_DECODED_CTE}
SELECT date_trunc('hour', {_RUN_TIME}) AS hour_start, producer, count(*) AS n_messages,
       sum(num_predictions)::BIGINT AS total_predictions
FROM good WHERE seconds <> 0 GROUP BY hour_start, producer
"""

STREAM_DEDUPLICATE_SUMMARIES = f"""
WITH {_DECODED_CTE}
SELECT DISTINCT sha256(payload) AS payload_sha256, producer, num_predictions FROM good
"""
