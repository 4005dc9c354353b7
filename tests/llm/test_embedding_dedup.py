"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np

from sievemill.frames import create_local_df
from sievemill.llm.embedding_dedup import find_embedding_groups
from tests.llm.corpus import components_of, with_extra_columns
from tests.support import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def vectors_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=points.shape)
    return cosine * points + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * points).sum(1, keepdims=True) * points
    )


def brute_force_dedup(points: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= 0.95) & ~np.eye(
        len(points), dtype=bool
    )
    groups = components_of(len(points), list(zip(*np.nonzero(adjacency))))
    return [
        (i, int(adjacency[i].sum()), min(group), i == min(group))
        for i, group in enumerate(groups)
    ]


def test_groups_multi_block_cluster_transitive_chain_and_duplicates(spark):
    rng = np.random.default_rng(0)
    base_points = l2_normalize(rng.normal(size=(150, 16)))
    cluster = vectors_at_cosine(np.repeat(base_points[:1], 120, axis=0), 0.9999, rng)
    chain = [
        np.r_[math.cos(step * 0.3), math.sin(step * 0.3), np.zeros(14)]
        for step in range(6)
    ]
    points = np.vstack(
        [
            base_points,
            cluster,
            chain,
            base_points[:9],
            cluster[:5],
            3 * base_points[20:22],
            vectors_at_cosine(base_points[30:40], 0.9499, rng),
        ]
    )
    vectors_df = create_local_df(spark, enumerate(points.tolist()), SCHEMA)
    # With so few cells, every vector is assigned to all of them, but each pair must still be counted only once.
    assert_rows(
        find_embedding_groups(vectors_df, sample_values=16 * 16, block_rows=64),
        brute_force_dedup(points),
    )


def test_finds_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(2500, 64)))
    points = np.vstack(
        [
            points,
            vectors_at_cosine(points, 0.9501, rng),
            vectors_at_cosine(np.repeat(points[:1], 900, 0), 0.99, rng),
        ]
    )
    actual = (
        find_embedding_groups(
            create_local_df(spark, enumerate(points.tolist()), SCHEMA)
        )
        .toPandas()
        .sort_values("vec_id")
    )
    expected = (points @ points.T >= 0.95).sum(axis=1) - 1
    assert (actual.n_links.to_numpy() <= expected).all()
    assert (
        actual.n_links[actual.vec_id.between(1, 4999)].sum()
        >= 0.99 * expected[1:5000].sum()
    )
    assert actual.n_links.sum() >= 0.99 * expected.sum()


def test_splits_large_cells_without_double_counting_pairs(spark):
    rng = np.random.default_rng(2)
    points = l2_normalize(rng.normal(size=(2500, 64)))
    points = np.vstack(
        [
            points,
            vectors_at_cosine(points, 0.9501, rng),
            vectors_at_cosine(np.repeat(points[:1], 100, 0), 0.99, rng),
        ]
    )
    vectors_df = create_local_df(spark, enumerate(points.tolist()), SCHEMA)
    groups_df = find_embedding_groups(
        vectors_df, sample_values=64 * 24, block_rows=1500
    )
    assert_rows(
        groups_df,
        [
            tuple(row)
            for row in find_embedding_groups(
                vectors_df, sample_values=64 * 24
            ).collect()
        ],
    )
    actual = groups_df.toPandas().sort_values("vec_id").n_links
    expected = (points @ points.T >= 0.95).sum(axis=1) - 1
    assert (actual.to_numpy() <= expected).all()
    assert actual.iloc[1:5000].sum() >= 0.99 * expected[1:5000].sum()
    assert actual.sum() >= 0.99 * expected.sum()


def test_finds_all_edges_when_cluster_fills_multi_block_cell(spark):
    rng, n_pairs = np.random.default_rng(4), 10_000
    cluster = vectors_at_cosine(
        np.repeat(l2_normalize(rng.normal(size=(1, 64))), n_pairs, axis=0), 0.83, rng
    )
    points = np.vstack([cluster, vectors_at_cosine(cluster, 0.9501, rng)])
    vectors_df = create_local_df(spark, enumerate(points.tolist()), SCHEMA)
    # A sample this small yields a single cell. Each vector's only edge is to its rotated copy.
    groups_df = find_embedding_groups(vectors_df, sample_values=64 * 4, block_rows=2400)
    assert groups_df.where("n_links = 1").count() == len(points)
    assert_rows(
        groups_df, [(i, 1, i % n_pairs, i < n_pairs) for i in range(len(points))]
    )


def test_compares_all_pairs_in_large_cell_of_near_duplicates(spark):
    rng = np.random.default_rng(3)
    base_points = l2_normalize(rng.normal(size=(20, 16)))
    points = np.vstack(
        [
            base_points,
            vectors_at_cosine(np.repeat(base_points[:1], 300, axis=0), 0.999, rng),
        ]
    )
    vectors_df = create_local_df(spark, enumerate(points.tolist()), SCHEMA)
    assert_rows(
        find_embedding_groups(vectors_df, block_rows=100), brute_force_dedup(points)
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (21, [1e200, 0.0]),
        (22, [1e-200, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (30, [0.0, 1.0]),
        (30, [0.0, 1.0]),
        (None, [0.0, 2.0]),
        (20, [-1.0, 0.0]),
        (None, [5.0]),
    ]
    vectors_df = with_extra_columns(
        create_local_df(spark, rows, SCHEMA), "node", "high", "weight", "kept"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 20, None)]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (None, 2, 30, False),
    ]
    assert_rows(find_embedding_groups(vectors_df), expected + [(30, 2, 30, True)] * 2)


def test_handles_empty_table(spark):
    assert find_embedding_groups(create_local_df(spark, [], SCHEMA)).collect() == []
