"""Resolve database and topic URIs from configuration files and the command line."""

from pyspark.sql import SparkSession

from sievemill.sources.jdbc import JdbcDatabase
from sievemill.sources.tables import Database, ParquetDatabase
from sievemill.sources.topics import FolderTopic, KafkaTopic, Topic


def open_database(spark: SparkSession, uri: str) -> Database:
    """Open a `jdbc:` URL with credentials from the environment. Treat any other URI as a folder of Parquet tables."""
    if uri.startswith("jdbc:"):
        return JdbcDatabase.from_environment(spark, url=uri)
    return ParquetDatabase(spark, uri)


def open_topic(uri: str) -> Topic:
    """Open a `kafka://host:port,host:port/topic` URI. Treat any other URI as a folder of message files."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    bootstrap_servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
    if not bootstrap_servers or not topic_name:
        raise ValueError(f"expected kafka://servers/topic, not {uri!r}")
    return KafkaTopic(bootstrap_servers, topic_name)
