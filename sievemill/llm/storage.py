"""Storage helpers for intermediate tables and files written directly by tasks.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of exactly one attempt
per task to the folder's manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sievemill.sources.folders import (
    materialize,
    new_work_folder,
    temporary_work_folder,
)

MANIFEST = "_manifest"
_TASKS_PER_CORE = 4
_TEMP_DIR: ContextVar[str | None] = ContextVar(
    "folder of temporary tables", default=None
)


def stored(df: DataFrame, name_prefix: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it is computed once and survives executor loss."""
    temp_dir = _TEMP_DIR.get()
    path = (
        f"{temp_dir}/{name_prefix}-{uuid.uuid4().hex}"
        if temp_dir
        else new_work_folder(df.sparkSession, name_prefix)
    )
    return materialize(df, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables materialized in this context. Write out any results before exiting."""
    with temporary_work_folder(spark, "work-tables") as folder:
        token = _TEMP_DIR.set(folder)
        try:
            yield
        finally:
            _TEMP_DIR.reset(token)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with one row per file evenly across the tasks that will read the files."""
    n_tasks = _TASKS_PER_CORE * files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(max(1, min(files_df.count(), n_tasks)))


@contextmanager
def new_task_file(
    folder: str, number: int, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a uniquely named file in `folder` for the current task, and yield its name and output stream."""
    name = f"part-{TaskContext.get().partitionId():06d}-{number:04d}-{uuid.uuid4().hex[:12]}{suffix}"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    ) as stream:
        yield name, stream


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
