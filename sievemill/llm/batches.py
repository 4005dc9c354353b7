"""Helpers for running NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sievemill.sources.folders import new_work_folder, write_bytes

_PACKAGE = __name__.partition(".")[0]
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `applyInArrow`. The caller must bound group sizes."""
    _ship_package(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = 1 << 20,
    max_rows: int = 10_000,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to non-null strings or arrays, chunked by `iter_chunk_slices`."""
    _ship_package(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                func(values[chunk])
                for chunk in iter_chunk_slices(values, max_size, max_rows)
            ]
        )
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, return_type)


def iter_chunk_slices(
    values: pa.Array, max_size: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Split strings or arrays into slices that exceed `max_size` bytes or elements by at most one row."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    chunk_ids = (
        sizes_to_offsets(sizes)[:-1] // max_size + np.arange(len(values)) // max_rows
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index and the position of each element."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null lists into a values array and an offsets array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings into a byte array and an offsets array."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of `flat`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not have to be installed on them."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for archive_path, source_file in _iter_source_files(
            resources.files(_PACKAGE), _PACKAGE
        ):
            archive.writestr(archive_path, source_file.read_bytes())
    zip_path = f"{new_work_folder(spark, _PACKAGE)}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child
