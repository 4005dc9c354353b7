"""DuckDB reference SQL for the expected results of the data quality queries."""

from sievemill.queries.inputs_sql import (
    NUMERIC_PRODUCT_COLUMNS,
    STANDARDIZED_CTE,
    format_each,
)
from sievemill.schemas import MEASURES

_CELL_SELECT_TEMPLATE = "SELECT product_id, code, contributor, '{0}' AS column_name, {1} AS place, {0}::DOUBLE AS value FROM products"
_CELLS_CTE = f"""
cells AS (
    SELECT *, value IS NULL OR isnan(value) AS missing FROM ({format_each(NUMERIC_PRODUCT_COLUMNS, _CELL_SELECT_TEMPLATE, " UNION ALL ")})
)
"""
_COUNT_AGGREGATES = """
count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
count(DISTINCT value) + max((value IS NULL)::INT) AS n_distinct
"""
_PROFILE_CTE = f"{_CELLS_CTE}, profile AS (SELECT column_name, place, {_COUNT_AGGREGATES} FROM cells GROUP BY column_name, place)"
_QUALITY_GATE_PREDICATE = "n_missing / n_rows < 0.3 AND n_distinct / n_rows >= 0.001"

COLUMN_QUALITY_REPORT = f"""
WITH {_PROFILE_CTE}
SELECT column_name, n_rows, n_missing, n_distinct, n_missing / n_rows AS missing_ratio,
       n_distinct / n_rows AS unique_ratio, {_QUALITY_GATE_PREDICATE} AS kept,
       concat_ws('; ', if(missing_ratio >= 0.3, 'missing', NULL), if(unique_ratio < 0.001, 'unique', NULL)) AS reason
FROM profile
"""

QUALITY_GATE_SWEEP = f"""
WITH {_PROFILE_CTE},
gates AS (
    SELECT max_missing::DECIMAL(5, 4) AS max_missing, min_unique::DECIMAL(5, 4) AS min_unique
    FROM (VALUES (0.3), (0.5)) m(max_missing), (VALUES (0.3), (0.001), (0.0001)) u(min_unique)
),
kept AS (
    SELECT * FROM gates LEFT JOIN profile ON n_missing < n_rows * max_missing AND n_distinct >= n_rows * min_unique
),
incomplete AS (
    SELECT max_missing, min_unique, count(DISTINCT product_id) AS n_incomplete
    FROM kept JOIN cells USING (column_name) WHERE missing GROUP BY max_missing, min_unique
)
SELECT max_missing, min_unique, count(column_name)::INT AS n_kept,
       coalesce(string_agg(column_name, ',' ORDER BY place), '') AS kept_columns,
       (SELECT count(*) FROM products) - coalesce(max(n_incomplete), 0) AS n_complete_rows
FROM kept LEFT JOIN incomplete USING (max_missing, min_unique)
GROUP BY max_missing, min_unique
"""

QUALITY_BY_CONTRIBUTOR = f"""
WITH {_CELLS_CTE}
SELECT coalesce(contributor, 'unknown') AS contributor, column_name, {_COUNT_AGGREGATES}, {_QUALITY_GATE_PREDICATE} AS kept
FROM cells WHERE place <= {len(MEASURES)} GROUP BY 1, 2
"""

COLUMN_STATS = format_each(
    ("product_id", "code", "contributor", "modified_at", *NUMERIC_PRODUCT_COLUMNS),
    """
SELECT '{0}' AS column_name,
       CASE typeof(first({0})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(typeof(first({0}))) END AS column_type,
       count(*) AS n_rows, count({0}) AS n_non_null, count(DISTINCT {0}) AS n_distinct
FROM products
""",
    "UNION ALL",
)

ROWS_WITH_MISSING_MEASURES = f"""
WITH {_CELLS_CTE}
SELECT product_id, code, count(*)::INT AS n_missing, string_agg(column_name, ',' ORDER BY place) AS missing_columns
FROM cells WHERE missing AND place <= {len(MEASURES)} GROUP BY product_id, code
"""

STREAM_MISSING_PROFILE = f"""
WITH {_CELLS_CTE}
SELECT column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing, n_missing / n_rows AS missing_ratio,
       avg(value) FILTER (NOT missing) AS mean, missing_ratio >= 0.3 AS too_sparse
FROM cells WHERE place <= {len(MEASURES)} GROUP BY column_name
"""

COLUMN_MEANS = f"""
WITH {_PROFILE_CTE}
SELECT column_name, avg(value) AS mean
FROM cells WHERE NOT missing AND column_name IN (SELECT column_name FROM profile WHERE {_QUALITY_GATE_PREDICATE}) GROUP BY column_name
"""

IMPUTE_MISSING_WITH_MEAN = f"""
SELECT product_id,
       {format_each(MEASURES, "if(NOT isnan({0}), {0}, avg({0}) FILTER (NOT isnan({0})) OVER ()) AS {0}")},
       coalesce(additives_n, trunc(avg(additives_n) OVER ())::INT) AS additives_n,
       coalesce(scans_n, trunc(avg(scans_n) OVER ())::BIGINT) AS scans_n
FROM products
"""

FILL_NULLS_WITH_MEAN = f"""
SELECT product_id, {format_each((*MEASURES, "additives_n", "water_100g"), "coalesce({0}, avg({0}) OVER ()) AS {0}")}
FROM products
"""

STANDARDIZE_MEASURES = f"""
WITH {STANDARDIZED_CTE}
SELECT product_id, {format_each(MEASURES, "if(abs(z[{1}]) < 1e-7, 0, z[{1}]) AS {0}")} FROM points
"""

SAVE_AND_RELOAD_SCALING = f"""
WITH {STANDARDIZED_CTE}
SELECT DISTINCT name AS column_name, place AS feature_no, mean, std FROM standardized
"""

BUILD_DATA_MART = f"""
WITH {_PROFILE_CTE}
SELECT product_id, code, column_name,
       if(missing, avg(value) FILTER (NOT missing) OVER (PARTITION BY column_name), value) AS value
FROM cells WHERE column_name IN (SELECT column_name FROM profile WHERE {_QUALITY_GATE_PREDICATE})
"""

COLUMN_CORRELATIONS = f"""
WITH {_CELLS_CTE},
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, isfinite(a.value) AND isfinite(b.value) AS usable,
           if(usable, a.value, NULL) AS x, if(usable, b.value, NULL) AS y
    FROM cells a JOIN cells b ON a.product_id = b.product_id AND a.place < b.place
)
SELECT column_a, column_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN if(abs(corr(x, y)) < 1e-7, 0, corr(x, y)) END AS correlation
FROM pairs GROUP BY column_a, column_b
"""
