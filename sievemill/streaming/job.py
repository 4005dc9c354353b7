"""Streaming query execution: checkpoints, triggers, sinks and progress reporting."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from sievemill.frames import cached
from sievemill.streaming.tables import BatchLog, KeyedTable

ReportCallback = Callable[[], None]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger settings and the location of its checkpoint and output tables.

    Without an `interval`, the job processes all available data and stops. With one, such as '10 seconds', it
    runs until interrupted. In both modes, rerunning with the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None
    report_seconds: float = 60
    state_on_disk: bool = False

    def with_growing_state(self) -> "StreamJob":
        """Return a copy that stores state in RocksDB instead of on the heap, unless the session sets a provider."""
        return replace(self, state_on_disk=True)

    def path(self, table_name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table_name}"

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        report: ReportCallback | None = None,
    ) -> None:
        """Pass each micro-batch's new or updated rows to `write_batch`, which must be idempotent on replay.

        `report` is called every `report_seconds` while the stream runs, and once at shutdown.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with _with_default_conf(
            df.sparkSession, _ROCKSDB_STATE_STORE_CONF if self.state_on_disk else {}
        ):
            query = writer.start(checkpointLocation=self.path("_checkpoint"))
        try:
            while not query.awaitTermination(self.report_seconds):
                if report:
                    report()
        finally:
            query.stop()
            if report:
                report()

    def append(
        self, df: DataFrame, table_name: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Append every row of a stream to a table exactly once, and return the table."""
        sink = BatchLog(df.sparkSession, self.path(table_name), df.schema, file_format)
        self.for_each_batch(df, sink.write)
        return sink.read()

    def route(
        self, df: DataFrame, routes: Mapping[BatchLog, Callable[[DataFrame], DataFrame]]
    ) -> None:
        """Fan out each micro-batch to several sinks, computing it once and applying each sink's transform."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for sink, transform in routes.items():
                    sink.write(transform(batch_df), batch_id)

        self.for_each_batch(df, write_batch)

    def keep_current(
        self, agg_df: DataFrame, table_name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into a table, writing only the changed keys, and return the table."""
        sink = KeyedTable(
            agg_df.sparkSession, self.path(table_name), agg_df.schema, tuple(keys)
        ).create()
        self.for_each_batch(agg_df, sink.write)
        return sink.publish()


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it, however late its duplicates arrive.

    Unlike `dropDuplicates`, this uses an aggregation, so duplicates are combined before the shuffle and a
    hot key does not overload one task. There is no watermark, so state is retained for every key.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"), *aggregates
        )
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A query started in the block retains them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
