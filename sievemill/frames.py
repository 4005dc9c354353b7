"""DataFrame helpers for caching, timing, partitioning and running jobs concurrently."""

import functools
import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Leaves enough tasks for a cluster that is still scaling up when the plan is built.
MIN_COALESCED_TASKS = 2000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as statistics or model parameters.

    Converting through Arrow produces a local relation: the optimizer knows its size, and reading it
    does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk within the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def timed(stage: str) -> Iterator[None]:
    """Log the block's elapsed time in seconds."""
    start_time = time.perf_counter()
    yield
    log.info("%s took %.2f seconds", stage, time.perf_counter() - start_time)


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter through a projection by inlining the projected expression wherever the
    filter references it. Wrapping the expression in a generator blocks this predicate pushdown.
    """
    return rows.withColumn(col_name, explode(array(expr)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few partitions so that expensive per-row work uses all cores.

    An input with more than one partition per two cores is returned unchanged, so large inputs are never shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if 2 * rows.rdd.getNumPartitions() <= n_cores
        else rows
    )


def folded(rows: DataFrame) -> DataFrame:
    """Coalesce a very large table into fewer partitions without a shuffle. Smaller tables are unaffected.

    Each task of an aggregation emits a partial sketch or histogram, and a single task merges them. Coalescing
    makes the merge cost scale with cluster size instead of table size.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(MIN_COALESCED_TASKS, 2 * n_cores))


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `func` to independent items in threads that inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
