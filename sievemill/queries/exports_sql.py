"""DuckDB reference SQL for the export data quality checks."""

from sievemill.queries.inputs_sql import (
    DECIMAL,
    EXPORT_FIELDS_CTE,
    format_each,
    leading_number_sql,
    decode_utf8_sql,
)
from sievemill.schemas import MEASURES

QUARANTINE_BAD_EXPORT_LINES = f"""
WITH {EXPORT_FIELDS_CTE}
SELECT line_id, len(plain)::INT AS n_fields, octet_length(line)::INT AS n_bytes,
       if(len(plain) < (SELECT count(*) FROM export_header), 'too_few_fields', 'too_many_fields') AS reason,
       count(*) OVER () > greatest(1000, (SELECT count(*) FROM export_lines) / 100) AS budget_exceeded
FROM export_fields
WHERE len(plain) <> (SELECT count(*) FROM export_header)
"""

EXPORT_FIELD_PROFILE = f"""
WITH {EXPORT_FIELDS_CTE},
cells AS (SELECT unnest(plain) AS text, generate_subscripts(plain, 1) AS field_no FROM complete_lines)
SELECT field_no, field_name, (SELECT count(*) FROM complete_lines) AS n_lines, count(text) AS n_filled,
       count(*) FILTER (regexp_full_match(text, '{DECIMAL}')) AS n_numeric, count(DISTINCT text) AS n_distinct,
       coalesce(max(length(text)), 0)::INT AS max_bytes
FROM export_header LEFT JOIN (SELECT * FROM cells WHERE text <> '') USING (field_no)
GROUP BY field_no, field_name
"""

EXPORT_NUMBER_AUDIT = f"""
WITH {EXPORT_FIELDS_CTE},
odd_texts AS MATERIALIZED (
    SELECT name, plain[field_no] AS text FROM complete_lines, positions
    WHERE name IN ({format_each(MEASURES, "'{0}'")}) AND text <> '' AND NOT regexp_full_match(text, '{DECIMAL}')
),
repaired AS (SELECT name AS column_name, {decode_utf8_sql("text")} AS raw_text FROM odd_texts)
SELECT column_name, raw_text, count(*) AS n_lines, {leading_number_sql("raw_text")} AS lenient_value
FROM repaired GROUP BY column_name, raw_text
"""
