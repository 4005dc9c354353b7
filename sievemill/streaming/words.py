"""Streaming word counts over incoming text files."""

from pyspark.sql import DataFrame, SparkSession

from sievemill.operators.words import word_counts
from sievemill.sources.files import file_stream_reader
from sievemill.streaming.job import StreamJob


def update_word_counts(
    spark: SparkSession, input_dir: str, job: StreamJob
) -> DataFrame:
    """Update the `word_counts` table from the unprocessed files in `input_dir`, and return it."""
    lines = file_stream_reader(spark).text(input_dir).withColumnRenamed("value", "line")
    return job.with_growing_state().keep_current(
        word_counts(lines), "word_counts", ["word"]
    )
