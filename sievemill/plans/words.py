"""Word count job for text files."""

import logging

from pyspark.sql import Row, SparkSession

from sievemill.frames import cached
from sievemill.operators.words import sort_by_frequency, top_words, word_counts
from sievemill.sources.files import write_csv

log = logging.getLogger(__name__)


def count_words_in_files(
    spark: SparkSession, path: str, output: str | None = None, n_shown: int = 20
) -> list[Row]:
    """Log and return the most frequent words. If `output` is set, overwrite it with all counts as sorted CSV."""
    with cached(
        word_counts(spark.read.text(path).withColumnRenamed("value", "line"))
    ) as counts:
        top_rows = top_words(counts, n_shown).collect()
        if output is not None:
            write_csv(sort_by_frequency(counts), output)
    for rank, word, count in top_rows:
        log.info("%2d. %r: %d", rank, word, count)
    return top_rows
