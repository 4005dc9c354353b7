"""Helpers for Hadoop file system paths and work folders shared by all executors."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MANIFEST = "_manifest.json"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob, including hidden files. Intended for small listings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The path must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def write_manifest(spark: SparkSession, folder: str, content: dict) -> None:
    """Write a folder's JSON manifest, which holds small metadata such as model parameters.

    It is written to a temporary file and then renamed, so a failed write leaves the previous manifest intact.
    """
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, json.dumps(content, indent=1).encode())
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, temp_path
    ), _resolve_hadoop_path(spark, f"{folder}/{_MANIFEST}")
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(source, target, options)


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the manifest written by `write_manifest`."""
    if not exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileNotFoundError(f"nothing was saved in {folder}")
    return json.loads(read_bytes(spark, f"{folder}/{_MANIFEST}"))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, setting it on the SparkContext if none is set yet.

    The setting is optional only in local mode, where executors share the machine's temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="sievemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new work folder path and delete the folder on exit."""
    folder = new_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created during the current run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back, so it is computed once and its rows stay fixed."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
