"""Tests for connected components, using a simple set-union implementation as the reference."""

import random

from sievemill.frames import create_local_df
from sievemill.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpus import components_of
from tests.support import assert_rows, session_settings


def test_resolves_path_star_and_random_graphs_across_partitions_and_batches(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(400), 400)
    edges = list(zip(nodes[:40], nodes[1:40])) + [
        (nodes[40], leaf) for leaf in nodes[41:200]
    ]
    edges += [(rng.choice(nodes[200:]), rng.choice(nodes[200:])) for _ in range(90)] + [
        (7, 7),
        edges[0],
    ]
    expected = [
        (node, min(members))
        for node, members in enumerate(components_of(400, edges))
        if node != min(members)
    ]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        assert_rows(
            connected_components(
                create_local_df(spark, edges, EDGE_SCHEMA), links_at_once=25
            ),
            expected,
        )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(create_local_df(spark, [], EDGE_SCHEMA)).count() == 0
