"""Test SimHash grouping against bit-by-bit reference fingerprints and brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from sievemill.frames import create_local_df
from sievemill.llm import queries
from sievemill.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components_of,
    documents,
    preserves_extra_columns,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, read_pandas_table


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: list[int], max_distance: int = 3
) -> list[set[int]]:
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return components_of(
        len(fingerprints),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_rows(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_ids = [
        min((ids[i] for i in group if ids[i] is not None), default=None)
        for group in group_by_hamming_distance(fingerprints)
    ]
    return list(zip(ids, fingerprints, group_ids))


def test_groups_near_duplicates_and_edge_case_rows(spark):
    long_text = random_text(0, 60_000)
    short_texts = ["one", "One  TWO", "one two", "a b c d", "É b c", "é b c"]
    texts = [
        *EDGE_CASE_TEXTS,
        *short_texts,
        long_text,
        long_text + " more",
        random_text(1, 99),
    ]
    rows = [
        *enumerate(texts, 10),
        (10, "same id"),
        (10, "same id"),
        (None, "one"),
        (None, "no id at all"),
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_rows(rows)
    ]
    assert_rows(
        find_simhash_groups(
            with_extra_columns(documents(spark, rows), "fingerprint", "hashes")
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "max_subtrie"), [(3, 100_000), (3, 150), (0, 100_000), (6, 100_000)]
)
def test_trie_join_matches_brute_force_connected_components(
    spark, distance, max_subtrie
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for parent in [fingerprints[5]] * 400 + [None] * 500:
        flipped_bits = rng.sample(range(64), rng.randint(2, 7))
        fingerprints.append(
            (parent or rng.choice(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    node_ids = {to_signed_int64(value): i for i, value in enumerate(set(fingerprints))}
    fingerprints_df = create_local_df(
        spark, [[value] for value in node_ids], "fingerprint bigint"
    )
    edges = [
        (node_ids[a], node_ids[b])
        for a, b in find_hamming_edges(fingerprints_df, distance, max_subtrie).collect()
    ]
    assert components_of(len(node_ids), edges) == group_by_hamming_distance(
        [value % 2**64 for value in node_ids], distance
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = random_text(2, 3000)
    extra_columns = ("order", "copy", "first", "root", "tiebreak", "a.b")
    rows = [
        (4, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (None, "alone"),
        (8, None),
        (7, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(documents(spark, rows), *extra_columns)
    )
    assert preserves_extra_columns(deduplicated_df, *extra_columns)
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, text + " end"), (None, "alone"), (7, "")],
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_standard_table(spark, tables):
    rows = list(
        read_pandas_table(tables, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_rows(rows)
    ]
    assert_rows(queries.simhash_dedup(spark, tables), expected)
