"""DuckDB reference SQL for the expected results of the word frequency queries."""

TOP_WORDS = r"""
WITH words AS (
    SELECT unnest(string_split(regexp_replace(regexp_replace(text, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r', ' ', 'g'), ' '))
           AS word
    FROM documents WHERE text <> ''
)
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, word, count(*) AS count
FROM words GROUP BY word ORDER BY place LIMIT 20
"""
