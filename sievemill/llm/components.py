"""Connected components over a distributed edge list."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from sievemill.llm.batches import map_batches
from sievemill.llm.storage import stored
from sievemill.sources.folders import materialize, temporary_work_folder

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, links_at_once: int = 1 << 19) -> DataFrame:
    """Given (`node`, `root`) edges, return each `node` with the smallest node of its component as `root`.

    The smallest node itself gets no row. Each iteration contracts a partition's edges into stars, `links_at_once` at a
    time, and then points every edge at its root's root. Edges are partitioned by node, never by root, so components
    of any size stay distributed. Iterations are materialized in the shared folder, and their count grows
    logarithmically with the longest path.
    """
    with temporary_work_folder(edges.sparkSession, "component-steps") as folder:
        for iteration in itertools.count():
            partitioned = (
                edges.select("node", "root")
                .repartition("node")
                .sortWithinPartitions("node")
            )
            contracted = map_batches(
                partitioned,
                lambda batches: _contract_partition(batches, links_at_once),
                EDGE_SCHEMA,
            )
            stars = materialize(contracted, f"{folder}/stars-{iteration}")
            unconverged = materialize(
                _find_unconverged_nodes(stars), f"{folder}/unsettled-{iteration}"
            )
            if unconverged.isEmpty():
                return stored(stars.distinct(), "components")
            edges = stars.join(unconverged, "root", "left").select(
                "node", coalesce("lowest", "root").alias("root")
            )


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x n edge array to one edge per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _contract_partition(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, np.stack([values.to_numpy() for values in batch.columns])]
        )
        while edge_buffer.shape[1] > links_at_once:
            # Chunks overlap by one edge so that a node's edges stay connected across a chunk boundary.
            yield pa.record_batch(
                list(contract_to_stars(edge_buffer[:, : links_at_once + 1])),
                ["node", "root"],
            )
            edge_buffer = edge_buffer[:, links_at_once:]
    yield pa.record_batch(list(contract_to_stars(edge_buffer)), ["node", "root"])


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots, or are both a root and a child, each with its `lowest` root."""
    endpoints = stars.select(explode(array("node", "root")).alias("end"), "root")
    root_ranges = endpoints.groupBy("end").agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    return root_ranges.filter(col("lowest") < col("highest")).select(
        col("end").alias("root"), "lowest"
    )
