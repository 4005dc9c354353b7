"""Column expressions for splitting text into words and shingles."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from sievemill.llm.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so Python code can decode it."""
    return make_valid_utf8(text_or_empty())


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`, which by default matches words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def hash_elements(values: Column) -> Column:
    """Hash each array element with XXH64, using Spark's seed of 42."""
    return transform(values, lambda value: xxhash64(value))


def build_shingles(words: Column, length: int) -> Column:
    """Return all space-joined shingles of `length` consecutive words, or an empty array if there are too few words."""

    def join_ngrams(word_array: Column) -> Column:
        starts = sequence(lit(0), size(word_array) - length)
        shingles = transform(
            starts,
            lambda start: concat_ws(
                " ", *(word_array[start + offset] for offset in range(length))
            ),
        )
        return when(size(word_array) >= length, shingles).otherwise(
            array().cast("array<string>")
        )

    return let(words, join_ngrams)
