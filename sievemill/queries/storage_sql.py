"""DuckDB reference SQL for the expected results of the storage queries."""

from sievemill.queries.inputs_sql import format_each
from sievemill.queries.storage import STORED_TABLES
from sievemill.schemas import MEASURES


def stratified_split_sizes_sql(source_table: str) -> str:
    """Build SQL for the `train_rows` and `test_rows` per `target` in an 80/20 stratified split of `source_table`."""
    return f"""
WITH classes AS (SELECT target, count(*) AS n FROM {source_table} WHERE target IS NOT NULL GROUP BY target),
totals AS (SELECT *, sum(n) OVER () AS n_all, n_all - (n_all + 4) // 5 AS n_train FROM classes),
floors AS (SELECT *, n * n_train // n_all AS whole, n * n_train % n_all AS remainder FROM totals),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY remainder DESC, target) <= n_train - sum(whole) OVER () AS extra FROM floors
)
SELECT target, (whole + extra::INT)::BIGINT AS train_rows, n - train_rows AS test_rows FROM ranked
"""


ROW_COUNTS = format_each(
    STORED_TABLES,
    "SELECT '{0}' AS table_name, count(*) AS n_rows FROM {0}",
    " UNION ALL ",
)

APPEND_WITH_SERIAL_IDS = """
SELECT prediction_id, row_number() OVER (ORDER BY batch_no, prediction_id) AS id, batch_no, predicted AS result
FROM (SELECT *, if(scored_at < TIMESTAMPTZ '2026-03-15 00:00:00+00', 1, 2) AS batch_no FROM prediction_log)
"""

RELOAD_SPLIT_TABLES = f"""
WITH quotas AS ({stratified_split_sizes_sql("kernels")})
SELECT table_name, target, n_rows, (sum(n_rows) OVER (PARTITION BY table_name) + 1)::BIGINT AS table_min_id,
       (2 * sum(n_rows) OVER (PARTITION BY table_name))::BIGINT AS table_max_id
FROM (SELECT 'train_data' AS table_name, target, train_rows AS n_rows FROM quotas
      UNION ALL SELECT 'test_data', target, test_rows FROM quotas)
WHERE n_rows > 0
"""

COPY_PRODUCTS_THROUGH_DATABASE = f"""
SELECT product_id, code, {format_each(MEASURES, "if(isfinite({0}), {0}, NULL) AS {0}")}, NULL::FLOAT AS prediction
FROM products
"""
