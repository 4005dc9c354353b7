"""Topics of unkeyed messages, backed by Kafka or a directory.

A subscription is a stream of `message_id`, `arrived_at` and binary `payload`. It starts at the earliest
message and tracks its progress in the stream's checkpoint.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, shiftleft, shiftright, xxhash64

from sievemill.functions.text import split_binary_lines
from sievemill.sources.files import file_stream_reader

_OFFSET_BITS = 48
_LINES_PER_FILE = 50_000


class Topic(Protocol):
    """Interface for publishing and subscribing to messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's string `payload` column as one UTF-8 message."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return all messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as text files, one message per line. The message id is the file name hash plus the line number.

    Line numbering requires reading each file whole, so `publish` keeps the files small.
    """

    folder: str

    def publish(self, messages: DataFrame) -> None:
        messages.select("payload").write.mode("append").option(
            "maxRecordsPerFile", _LINES_PER_FILE
        ).text(self.folder)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            file_stream_reader(spark).text(self.folder, wholetext=True)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far as a batch DataFrame."""
        return self._as_messages(spark.read.text(self.folder, wholetext=True))

    @staticmethod
    def _as_messages(files: DataFrame) -> DataFrame:
        lines = files.select(
            shiftright(xxhash64("_metadata.file_name"), 1).alias("first_id"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            posexplode(split_binary_lines(col("value").cast("binary"))).alias(
                "at", "payload"
            ),
        )
        return lines.select(
            (col("first_id") + col("at")).alias("message_id"), "arrived_at", "payload"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name, startingOffsets="earliest"
        )
        return kafka_records_to_messages(reader.options(**self._connection()).load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing the partition (high bits) and offset (low bits) into the id."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )
