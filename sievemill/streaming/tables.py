"""Sink tables for streaming jobs. Each micro-batch writes to its own directory, so replays are idempotent."""

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from sievemill.frames import create_local_df
from sievemill.sources import folders

_BATCH_ID = "batch_id"
_CHANGES = "_changes"


@dataclass(frozen=True, eq=False)
class BatchLog:
    """An append-only table. Any Spark reader can load its path as a partitioned dataset."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(self.file_format).save(
            batch_folder(self.path, batch_id)
        )

    def read(self) -> DataFrame:
        if not folders.exists(self.spark, self.path):
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .load(self.path)
            .drop(_BATCH_ID)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, upserted by micro-batches.

    Each batch writes only its own rows, at most one per key, so its cost is independent of table size.
    Reads merge the versions of each key: they are summed if the table is `additive`; otherwise the latest by
    `newest_by`, then batch id, is kept. Every `snapshot_every` batches, a full snapshot is written instead,
    which bounds the read cost. The writer then deletes only the batches it wrote before the previous
    snapshot, so in-flight reads and replays do not lose data.

    Batches are stored in `<path>_changes`. `path` itself is for external readers: `publish` writes the merged
    table there as plain Parquet, and every job calls it when its stream stops.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    additive: bool = False
    newest_by: tuple[str, ...] = ()
    snapshot_every: int = 50
    _own_batches: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def create(self) -> "KeyedTable":
        """Write the manifest unless batch 0 exists, then open the table from the stored manifest."""
        if not folders.exists(self.spark, self._folder(0)):
            config = {
                name: getattr(self, name)
                for name in ("keys", "additive", "newest_by", "snapshot_every")
            }
            folders.write_manifest(
                self.spark,
                self.path + _CHANGES,
                config | {"schema": self.schema.jsonValue()},
            )
        return self.open(self.spark, self.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table from any session, even while its stream is running."""
        config = folders.read_manifest(spark, path + _CHANGES)
        schema = StructType.fromJson(config["schema"])
        keys = tuple(config["keys"])
        newest_by = tuple(config["newest_by"])
        return cls(
            spark,
            path,
            schema,
            keys,
            config["additive"],
            newest_by,
            config["snapshot_every"],
        )

    def write(self, changes: DataFrame, batch_id: int) -> None:
        is_snapshot = batch_id > 0 and batch_id % self.snapshot_every == 0
        if is_snapshot:
            previous_versions = self._versions(
                range(batch_id - self.snapshot_every, batch_id)
            )
            changes = self.merge(
                previous_versions.unionByName(
                    changes.withColumn(_BATCH_ID, lit(batch_id))
                )
            )
        writer = changes.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._folder(batch_id))
        self._own_batches.add(batch_id)
        if is_snapshot:
            for expired_id in [
                i for i in self._own_batches if i < batch_id - self.snapshot_every
            ]:
                folders.remove_folder(self.spark, self._folder(expired_id))
                self._own_batches.remove(expired_id)

    def publish(self) -> DataFrame:
        """Overwrite `path` with the current merged table as plain Parquet, and return the published copy."""
        self.read().write.mode("overwrite").parquet(self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        last_batch_id = self._last_batch()
        if last_batch_id is None:
            return create_local_df(self.spark, [], self.schema)
        ids_since_snapshot = range(
            last_batch_id - last_batch_id % self.snapshot_every, last_batch_id + 1
        )
        versions = self._versions(ids_since_snapshot)
        return (
            self.merge(versions)
            if len(ids_since_snapshot) > 1
            else versions.drop(_BATCH_ID)
        )

    def merge(self, versions: DataFrame) -> DataFrame:
        """Merge to one row per key, summing values if the table is `additive` and otherwise keeping the latest."""
        value_cols = [name for name in self.schema.names if name not in self.keys]
        if self.additive:
            merge_expr = struct(*(F.sum(name).alias(name) for name in value_cols))
        else:
            order_cols = [
                name
                for name in (*self.newest_by, _BATCH_ID)
                if name in versions.columns
            ]
            merge_expr = max_by(struct(*value_cols), struct(*order_cols))
        merged_df = versions.groupBy(*self.keys).agg(merge_expr.alias("_merged"))
        return merged_df.select(*self.keys, "_merged.*").select(*self.schema.names)

    def _last_batch(self) -> int | None:
        batch_ids = list_batch_ids(self.spark, self.path + _CHANGES)
        committed_ids = (
            i
            for i in reversed(batch_ids)
            if folders.exists(self.spark, f"{self._folder(i)}/_SUCCESS")
        )
        return next(committed_ids, None)

    def _versions(self, batch_ids: range) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.path + _CHANGES
        )
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return batch_folder(self.path + _CHANGES, batch_id)


def batch_folder(path: str, batch_id: int) -> str:
    """Return the partition directory for a batch under a table's path."""
    return f"{path}/{_BATCH_ID}={batch_id}"


def list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """List the batch ids that have a partition directory under a table's path, in ascending order."""
    matches = (
        re.fullmatch(rf"{_BATCH_ID}=(\d+)", name)
        for name in folders.list_folder(spark, path)
    )
    return sorted(int(match[1]) for match in matches if match)
