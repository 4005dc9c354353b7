"""Word frequency queries over the stored text."""

from pyspark.sql import DataFrame, SparkSession

from sievemill.frames import ensure_parallelism
from sievemill.operators import words
from sievemill.queries.inputs import read


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent words across all documents."""
    lines_df = words.explode_lines(
        ensure_parallelism(read(spark, tables, "documents").select("text"))
    )
    return words.top_words(words.word_counts(lines_df))


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find words with a frequency of at least 0.1%, without counting the entire vocabulary."""
    return words.frequent_words(read(spark, tables, "text_lines"))
