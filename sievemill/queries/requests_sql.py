"""DuckDB reference SQL for the expected results of the scoring request queries."""

from sievemill.queries.inputs_sql import parsed_requests_cte

_PARSED_CTE = parsed_requests_cte("(SELECT DISTINCT * FROM scoring_requests)")

VALIDATE_REQUESTS = f"""
WITH {_PARSED_CTE}
SELECT request_id, status, reason, len(records)::INT AS n_records FROM parsed
"""

STREAM_REQUEST_STATUS_COUNTS = f"""
WITH {_PARSED_CTE}
SELECT timezone('UTC', received_at)::DATE AS request_date, coalesce(caller, 'unknown') AS caller,
       count(*) FILTER (status = 200) AS n_200, count(*) FILTER (status = 400) AS n_400,
       count(*) FILTER (status = 500) AS n_500, sum(if(status = 200, len(records), 0))::BIGINT AS n_records
FROM parsed GROUP BY 1, 2
"""
