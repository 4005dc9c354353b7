"""Table abstractions. Jobs use the `Table` interface and run unchanged on Parquet directories and databases."""

import re
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, length, lit
from pyspark.sql.types import StructType

from sievemill.frames import create_local_df
from sievemill.functions.names import column
from sievemill.sources import folders
from sievemill.sources.files import BATCH_BYTES, file_stream_reader

LOAD_ID = "load_id"
_SEGMENT = "table_segment"
_MAIN_SEGMENT = "main"


class Table(ABC):
    """A named table whose writes resolve columns by name. A failed write leaves existing rows unchanged."""

    spark: SparkSession
    name: str

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows using the stored schema."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows. Table columns missing from `df` are written as null."""

    @abstractmethod
    def _replace(self, df: DataFrame, load_id: str | None) -> None:
        """Overwrite the rows of one load, or the whole table if `load_id` is None."""

    def reading(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that provides all rows for repeated scans."""
        return nullcontext(self.read())

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by `append_once` for a load id."""
        # Compare prefix and length because some databases do not support `=` on large object (CLOB) columns.
        return self.read().filter(
            col(LOAD_ID).startswith(load_id) & (length(LOAD_ID) == len(load_id))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows, preserving the table definition."""
        self._replace(df, None)

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append rows idempotently, overwriting any earlier attempt with the same load id.

        The table must have a string column named `load_id`.
        """
        if not re.fullmatch(r"[\w.-]{1,100}", load_id, re.ASCII):
            raise ValueError(
                f"a load id is up to 100 letters, digits, '.', '_' or '-', not {load_id!r}"
            )
        self._replace(df.withColumn(LOAD_ID, lit(load_id)), load_id)


class Database(Protocol):
    """A collection of tables accessed by name."""

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match `schema`. Raise ValueError for columns not in the schema."""
    input_names = {name.lower(): name for name in df.columns}
    unknown_names = input_names.keys() - {name.lower() for name in schema.names}
    if unknown_names:
        raise ValueError(
            f"the table has no column named: {', '.join(sorted(unknown_names))}"
        )
    columns = {key: column(name) for key, name in input_names.items()}
    return df.select(
        *(
            columns.get(field.name.lower(), lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


@dataclass(frozen=True)
class ParquetTable(Table):
    """A table backed by a Parquet file or directory.

    Tables created by this class have one partition per load id and one for all other rows. This
    allows rows to be replaced with a dynamic partition overwrite, which Spark writes to a staging
    directory and commits only after every task has succeeded.
    """

    spark: SparkSession
    name: str
    path: str

    def create(self, schema: StructType) -> None:
        if not folders.exists(self.spark, self.path):
            create_local_df(self.spark, [], schema).write.parquet(
                self._segment_path(_MAIN_SEGMENT)
            )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(_SEGMENT)

    def read_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream existing and newly appended rows in micro-batches of whole files totalling about `batch_bytes`."""
        # Use a glob pattern because, unlike a plain path, it can also refer to a single file.
        parent, slash, basename = self.path.rstrip("/").rpartition("/")
        reader = (
            file_stream_reader(self.spark, batch_bytes)
            .schema(self.read().schema)
            .option("recursiveFileLookup", True)
        )
        return reader.parquet(f"{parent}{slash}{{{basename}}}")

    def append(self, df: DataFrame) -> None:
        output_path = (
            self._segment_path(_MAIN_SEGMENT) if self._segments() else self.path
        )
        conform_to_schema(df, self.read().schema).write.mode("append").parquet(
            output_path
        )

    def _replace(self, df: DataFrame, load_id: str | None) -> None:
        segments = self._segments()
        if not segments:
            raise ValueError(
                f"{self.path} was not made by create(), so its rows cannot be replaced safely"
            )
        if load_id is None and segments != [_MAIN_SEGMENT]:
            raise ValueError(
                f"{self.path} holds rows under load ids, which are replaced one load at a time"
            )
        segment = _MAIN_SEGMENT if load_id is None else f"load-{load_id}"
        conformed_df = conform_to_schema(df, self.read().schema)
        metrics = Observation()
        observed_df = conformed_df.observe(
            metrics, count("*").alias("n_rows")
        ).withColumn(_SEGMENT, lit(segment))
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(_SEGMENT).parquet(self.path)
        if metrics.get["n_rows"] == 0:
            # Dynamic overwrite skips partitions with no incoming rows, so clear this one explicitly.
            conformed_df.limit(0).write.mode("overwrite").parquet(
                self._segment_path(segment)
            )

    def _segments(self) -> list[str]:
        partitions = [
            name.split("=", 1)
            for name in folders.list_folder(self.spark, self.path)
            if "=" in name
        ]
        if any(key != _SEGMENT for key, _ in partitions):
            raise ValueError(
                f"{self.path} is partitioned by its own columns, so it can only be read"
            )
        return [segment for _, segment in partitions]

    def _segment_path(self, segment: str) -> str:
        return f"{self.path}/{_SEGMENT}={segment}"


@dataclass(frozen=True)
class ParquetDatabase:
    """A directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, name, f"{str(self.folder).rstrip('/')}/{name}.parquet"
        )
