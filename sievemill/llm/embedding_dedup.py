"""Near-duplicate detection for embeddings within spherical k-means cells (based on Abbas et al., 2023).

Identical vectors are deduplicated into one weighted node. Each node is assigned to its few nearest cells so that pairs
near a cell boundary are still compared, and each pair is counted only in the first cell it shares. Cells are split into
blocks and each block pair is multiplied in row chunks, so even a skewed cell with a third of all vectors runs as many
bounded tasks. Tasks return edge counts and spanning edges, never the full set of pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from sievemill.frames import ensure_parallelism
from sievemill.llm.batches import (
    expand_ranges,
    flat,
    build_list_array,
    map_groups,
    make_chunked_udf,
)
from sievemill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from sievemill.llm.groups import join_group_aggregates
from sievemill.llm.storage import stored

_CONTENT_HASH_COLUMNS = ["high", "low"]
_MIN_SAMPLE_PER_CELL = 4
_FULL_SAMPLE_PER_CELL = 64
_KMEANS_ITERATIONS = 8
_SCORES_PER_BATCH = 1 << 22
_COSINES_PER_BATCH = 1 << 19


def find_embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    cells_per_vector: int = 4,
    sample_values: int = 1 << 24,
    block_rows: int = 8192,
) -> DataFrame:
    """Group `vectors` by `embedding` similarity, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they share a cell and their double-precision cosine similarity is at least `min_cosine`.
    There are no false positives, and raising `cells_per_vector` improves recall. `component_id` is the smallest id in
    the connected component, and a row is kept if it has that id. Vectors that are null, empty or zero, or contain null
    or non-finite values, are never linked, nor are vectors of different lengths. Rows with duplicate ids are treated
    as separate vectors. A null id never labels a component, and its row is kept only if all ids in the group are null.

    Centroids are fitted on a sample of at most `sample_values` scalar values. All vectors are assigned and compared.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"the cosine must be above 0 and at most 1, not {min_cosine}")
    vector = col("embedding").cast("array<double>")
    content_hashes = [
        xxhash64(lit(seed), vector).alias(name)
        for seed, name in enumerate(_CONTENT_HASH_COLUMNS)
    ]
    valid_vectors = vectors.filter(_is_finite_nonzero(vector)).select(
        "vec_id", "embedding", *content_hashes
    )
    distinct_vectors = valid_vectors.groupBy(*_CONTENT_HASH_COLUMNS, "embedding").agg(
        count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    nodes = stored(
        distinct_vectors.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )

    centroids = fit_centroids(nodes, min_cosine, cells_per_vector, sample_values)
    edges = stored(
        _compare_in_cells(nodes, centroids, min_cosine, cells_per_vector, block_rows),
        "vector-links",
    )
    roots = connected_components(edges.filter(col("node") != col("root")))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_others"))

    linked_nodes = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    linked_nodes = linked_nodes.withColumn("root", coalesce("root", "node")).fillna(
        0, "n_others"
    )
    labeled_nodes = join_group_aggregates(
        linked_nodes,
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    n_links = (col("n_others") + col("weight") - 1).alias("n_links")
    grouped_vectors = valid_vectors.join(labeled_nodes, _CONTENT_HASH_COLUMNS).select(
        "vec_id", n_links, "component_id"
    )
    invalid_vectors = vectors.filter(~_is_finite_nonzero(vector)).select(
        "vec_id", lit(0), "vec_id"
    )
    return grouped_vectors.union(invalid_vectors).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def fit_centroids(
    nodes: DataFrame, max_cosine: float, cells_per_vector: int, sample_values: int
) -> np.ndarray:
    """Fit unit-length centroids with spherical k-means, sampling the vectors with the smallest hashes.

    The cell count grows with the square root of the vector count, which balances assignment and comparison costs.
    Cosine similarity between centroids stays below `max_cosine`, since closer cells would split near-duplicate groups.
    """
    n_nodes, n_dimensions = nodes.agg(count("*"), mode(size("embedding"), True)).first()
    if not n_nodes:
        return np.ones((1, 1), np.float32)
    max_rows = max(1, sample_values // n_dimensions)
    n_cells = min(
        math.ceil(cells_per_vector * math.sqrt(n_nodes) / 2),
        math.ceil(max_rows / _MIN_SAMPLE_PER_CELL),
    )
    n_rows = min(max_rows, _FULL_SAMPLE_PER_CELL * n_cells)
    # Prefilter to a few times the required row count to keep the sort small.
    prefiltered = nodes.filter(
        col("high") / 2.0**64 + 0.5 <= (2 * n_rows + 100) / n_nodes
    )
    sample = (
        prefiltered.orderBy("high")
        .limit(n_rows)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    batch_size = max(1, _SCORES_PER_BATCH // max(n_cells, n_dimensions))
    batches = [
        _to_unit_vectors(sample[start : start + batch_size], n_dimensions).astype(
            np.float32
        )
        for start in range(0, len(sample), batch_size)
    ]

    centroids = _to_unit_vectors(sample[:n_cells], n_dimensions).astype(np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for points in batches:
            np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
        centroids = centroids[
            ~_flag_redundant_centroids(centroids, max_cosine, batch_size)
        ]
    return centroids


def _flag_redundant_centroids(
    centroids: np.ndarray, max_cosine: float, batch_size: int
) -> np.ndarray:
    blocks = (
        np.tril(
            centroids[start : start + batch_size] @ centroids.T >= max_cosine, start - 1
        )
        for start in range(0, len(centroids), batch_size)
    )
    return np.concatenate([block.any(axis=1) for block in blocks])


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _compare_in_cells(
    nodes: DataFrame,
    centroids: np.ndarray,
    min_cosine: float,
    cells_per_vector: int,
    block_rows: int,
) -> DataFrame:
    """Compare each cell's block pairs, returning the linked nodes with their `root` and `n_links` per block pair."""
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(centroids)
    nearest_cells_udf = make_chunked_udf(
        nodes.sparkSession,
        lambda vectors: _find_nearest_cells(
            vectors, centroids_bc.value, cells_per_vector
        ),
        "array<int>",
        max_rows=max(1, _SCORES_PER_BATCH // len(centroids)),
    )
    assigned = ensure_parallelism(
        nodes.select("node", "weight", "embedding")
    ).withColumn("cells", nearest_cells_udf(col("embedding")))
    members = stored(assigned, "vector-cells").withColumn("cell", explode("cells"))
    # One row per centroid, so this is small enough to broadcast.
    block_counts = members.groupBy("cell").agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )

    block_pairs = (
        members.join(broadcast(block_counts), "cell")
        .withColumns(
            {"block": pmod(xxhash64("node"), "n_blocks"), "length": size("embedding")}
        )
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .drop("n_blocks", "other")
    )
    group_keys = ["cell", "length", "left", "right"]
    return map_groups(
        block_pairs,
        group_keys,
        lambda block_pair: _compare_block_pair(block_pair, min_cosine),
        f"{EDGE_SCHEMA}, n_links bigint",
    )


def _find_nearest_cells(
    vectors: pa.ListArray, centroids: np.ndarray, k: int
) -> pa.ListArray:
    k = min(k, len(centroids))
    scores = (
        _to_unit_vectors(vectors, centroids.shape[1]).astype(np.float32) @ centroids.T
    )
    cells = np.argpartition(scores, -k, axis=1)[:, -k:].astype(np.int32)
    return build_list_array(cells.ravel(), np.arange(len(vectors) + 1) * k)


def _compare_block_pair(block_pair: pa.Table, min_cosine: float) -> pa.Table:
    block_pair = block_pair.sort_by("node")
    nodes, weights, blocks = (
        block_pair[name].to_numpy() for name in ("node", "weight", "block")
    )
    cell, n_dimensions, left, right = (
        block_pair[name][0].as_py() for name in ("cell", "length", "left", "right")
    )
    points = _to_unit_vectors(block_pair["embedding"].combine_chunks(), n_dimensions)
    cells = flat(block_pair["cells"].combine_chunks())[0].reshape(len(block_pair), -1)

    left_idx = np.flatnonzero(blocks == left)
    right_idx = np.flatnonzero(blocks == right)
    right_matrix = points[right_idx].T
    n_links = np.zeros(len(block_pair), np.int64)
    stars = np.empty((2, 0), np.int64)
    for left_chunk in np.array_split(
        left_idx, 1 + len(left_idx) * len(right_idx) // _COSINES_PER_BATCH
    ):
        left_matches, right_matches = np.nonzero(
            points[left_chunk] @ right_matrix >= min_cosine
        )
        pairs = np.stack([left_chunk[left_matches], right_idx[right_matches]])
        pairs = pairs[:, (pairs[0] < pairs[1]) | (left != right)]
        for assigned_cells in cells.T:
            earlier_cells = np.where(assigned_cells < cell, assigned_cells, -1)
            pairs = pairs[
                :, (earlier_cells[pairs[0], None] != cells[pairs[1]]).all(axis=1)
            ]
        n_links += np.bincount(
            pairs.ravel(), weights[pairs[::-1].ravel()], len(block_pair)
        ).astype(np.int64)
        stars = contract_to_stars(np.hstack([stars, pairs]))

    roots = np.arange(len(block_pair))
    roots[stars[0]] = stars[1]
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _to_unit_vectors(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to `n_dimensions` and return them as L2-normalized float64 rows."""
    values, offsets = flat(vectors)
    row_idx, value_idx = expand_ranges(
        offsets[:-1], np.minimum(np.diff(offsets), n_dimensions)
    )
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[row_idx, value_idx - offsets[row_idx]] = values[value_idx]
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    np.divide(matrix, max_abs, out=matrix, where=max_abs > 0)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
