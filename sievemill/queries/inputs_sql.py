"""SQL fragments shared by the DuckDB reference queries."""

from sievemill.schemas import FEATURE_KEYS, MEASURES

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
JSON_NUMBERS = "('DOUBLE', 'BIGINT', 'UBIGINT')"
JSON_INTEGERS = "('BIGINT', 'UBIGINT')"
NUMERIC_PRODUCT_COLUMNS = (
    *MEASURES,
    "fiber_100g",
    "calcium_100g",
    "alcohol_100g",
    "water_100g",
    "serving_quantity",
    "net_weight",
    "additives_n",
    "scans_n",
    "created_t",
    "schema_version",
)

# Matches one valid hex-encoded UTF-8 character.
_UTF8_CHAR_HEX_PATTERN = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB]."
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB]."
)


def format_each(names, template: str, separator: str = ", ") -> str:
    """Format `template` for each name and join the results. `{0}` is the name and `{1}` is its 1-based index."""
    return separator.join(
        template.format(name, index + 1) for index, name in enumerate(names)
    )


def leading_number_sql(text_expr: str) -> str:
    """Build SQL that parses a string's numeric prefix, returning 0 if there is none and NULL for empty input."""
    prefix = f"regexp_extract({text_expr}, '^ *({DECIMAL})', 1)"
    return f"CASE WHEN {text_expr} <> '' THEN coalesce(try_cast({prefix} AS DOUBLE), 0) END"


def decode_utf8_sql(latin1_expr: str) -> str:
    """Build SQL that decodes a Latin-1 string's bytes as UTF-8, replacing each run of invalid bytes with one U+FFFD."""
    as_hex = f"array_to_string([printf('%02X', unicode(c)) FOR c IN regexp_extract_all({latin1_expr}, '(?s).')], '')"
    tokens = f"regexp_extract_all({as_hex}, '{_UTF8_CHAR_HEX_PATTERN}|..')"
    marked = f"array_to_string([if(regexp_full_match(p, '{_UTF8_CHAR_HEX_PATTERN}'), p, '!') FOR p IN {tokens}], '')"
    return f"decode(unhex(regexp_replace({marked}, '!+', 'EFBFBD', 'g')))"


# Export lines decoded as Latin-1 and split on tabs, both ignoring quotes (`plain`) and respecting them (`quoted`).
EXPORT_FIELDS_CTE = r"""
byte_lines AS (
    SELECT line_id, line,
           array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(line), '..')], '') AS text
    FROM export_lines
),
export_fields AS MATERIALIZED (
    SELECT line_id, line, string_split(text, chr(9)) AS plain,
           [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)] AS quoted
    FROM byte_lines
),
complete_lines AS (SELECT * FROM export_fields WHERE len(plain) = (SELECT count(*) FROM export_header)),
positions AS (SELECT replace(field_name, '-', '_') AS name, min(field_no) AS field_no FROM export_header GROUP BY 1)
"""

# One row per product and measure, with the mean-imputed value and its z-score.
STANDARDIZED_CTE = f"""
cells AS ({format_each(MEASURES, "SELECT product_id, '{0}' AS name, {1} AS place, {0} AS raw FROM products", " UNION ALL ")}),
means AS (
    SELECT name, avg(raw) AS mean, min(raw) < max(raw) AS varies FROM cells WHERE isfinite(raw) GROUP BY name
),
filled AS (
    SELECT product_id, name, place, mean, varies, if(isfinite(raw), raw, mean) AS filled
    FROM cells LEFT JOIN means USING (name)
),
scales AS (SELECT name, if(bool_or(varies), stddev_samp(filled), 0) AS std FROM filled GROUP BY name),
standardized AS (SELECT *, if(std > 0, (filled - mean) / std, 0) AS z FROM filled JOIN scales USING (name)),
points AS MATERIALIZED (
    SELECT product_id, list(z ORDER BY place) AS z, list(filled ORDER BY place) AS filled
    FROM standardized GROUP BY product_id
)
"""

# Assigns each product to its nearest saved centroid.
ASSIGNED_CTE = f"""
{STANDARDIZED_CTE},
centres AS (SELECT cluster_id, [{format_each(MEASURES, "{0}")}] AS centre FROM saved_centres),
assigned AS MATERIALIZED (
    SELECT product_id, code, modified_at, z, filled, cluster_id, list_distance(z, centre) AS distance
    FROM points JOIN products USING (product_id), centres
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY distance, cluster_id) = 1
)
"""


def parsed_requests_cte(source: str) -> str:
    """Build the `parsed` CTE, which adds `document`, `records`, `reason` and `status` columns to `source`."""
    is_complete = format_each(
        FEATURE_KEYS, f"""json_type(r, '$."{{0}}"') IN {JSON_NUMBERS}""", " AND "
    )
    return f"""
bodies AS MATERIALIZED (SELECT *, if(json_valid(body), body, NULL) AS document FROM {source}),
listed AS (
    SELECT *, CASE WHEN json_type(document, '$.features') = 'ARRAY'
                   THEN json_extract(document, '$.features[*]') END AS records
    FROM bodies
),
parsed AS (
    SELECT *,
           CASE WHEN document IS NULL THEN 'not_json'
                WHEN json_type(document, '$.features') IS NULL THEN 'no_features'
                WHEN len(records) > 0 AND len([r FOR r IN records IF {is_complete}]) = len(records) THEN NULL
                ELSE 'bad_features' END AS reason,
           CASE WHEN reason IS NULL THEN 200 WHEN reason = 'bad_features' THEN 500 ELSE 400 END AS status
    FROM listed
)
"""
