"""Near-duplicate detection using SimHash fingerprints and a self-join on their binary trie.

The join traverses pairs of trie nodes top-down, accumulates the Hamming distance between their paths, and prunes pairs
that exceed `max_distance`. It is distributed using the pigeonhole principle (Manku et al., WWW 2007): if the bits are
split into `max_distance + 1` blocks, matching fingerprints agree on at least one whole block. Each block therefore
gets a trie with that block as its prefix, and each subtrie below it is joined only with itself, in a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from sievemill.frames import get_shuffle_partitions, ensure_parallelism, union_by_name
from sievemill.functions.names import column
from sievemill.llm.batches import flat, map_groups, sizes_to_offsets, make_chunked_udf
from sievemill.llm.columns import (
    DOC_KEY_COLUMNS,
    stash_columns,
    document_key,
    let,
    alias_columns,
    evaluate_once,
    restore_columns,
)
from sievemill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from sievemill.llm.groups import join_group_aggregates
from sievemill.llm.storage import stored
from sievemill.llm.text import (
    hash_elements,
    lower_ascii,
    extract_matches,
    build_shingles,
    text_or_empty,
)

_FINGERPRINT_BITS = 64
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_PAIRS_PER_BATCH = 1 << 15


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_subtrie: int = 100_000,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (signed 64-bit) and `component_id` for each row of `docs`.

    Fingerprints within a Hamming distance of `max_distance` share an edge, and `component_id` is the smallest id in the
    connected component. Null texts and texts without words get fingerprint zero and are matched like any other. Rows
    with duplicate ids are each matched on their own text. Null ids are ignored when choosing `component_id`, so it is
    null only if every id in the group is null.
    `max_subtrie` limits the number of fingerprints in each self-join and does not affect the result.
    """
    fingerprints_df, groups_df = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance, max_subtrie
    )
    component_id = col("first.doc_id").alias("component_id")
    return fingerprints_df.join(groups_df, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_subtrie: int = 100_000,
) -> DataFrame:
    """Keep exactly one row per `find_simhash_groups` group, choosing the smallest id and preserving all columns.

    Ties between equal ids are broken by row content, so the result is deterministic.
    """
    _, groups_df = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance, max_subtrie
    )
    representatives_df = groups_df.filter(col("fingerprint") == col("root")).select(
        "first.*"
    )
    non_text_values = struct(
        *(column(name) for name in docs.columns if name.lower() != "text")
    ).cast("string")
    keyed_df = stash_columns(docs, **document_key(), tiebreak=xxhash64(non_text_values))
    ranked_df = keyed_df.withColumn(
        "copy",
        row_number().over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("tiebreak")),
    )
    return restore_columns(
        ranked_df.filter(col("copy") == 1).join(
            representatives_df, DOC_KEY_COLUMNS, "left_semi"
        )
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with the bits that are set in more than half of a text's XXH64 shingle hashes.

    Repeated shingles count each time, and only ASCII letters are lowercased. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """

    def to_shingles(words: Column) -> Column:
        is_short = size(words).between(1, shingle_words - 1)
        return when(is_short, array(array_join(words, " "))).otherwise(
            build_shingles(words, shingle_words)
        )

    words = extract_matches(lower_ascii(text_or_empty()))
    hashed_df = stash_columns(
        docs, hashes=evaluate_once(hash_elements(let(words, to_shingles)))
    )
    majority_bits_udf = make_chunked_udf(
        docs.sparkSession, _majority_bits, "bigint", max_size=1 << 17, max_rows=2000
    )
    return restore_columns(hashed_df, fingerprint=majority_bits_udf(col("hashes")))


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, max_subtrie: int
) -> DataFrame:
    """Return (`node`, `root`) edges between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < 16:
        raise ValueError(f"the bit distance must be from 0 to 15, not {max_distance}")
    n_fingerprints = fingerprints_df.count()
    n_tasks = math.ceil((max_distance + 1) * n_fingerprints / max_subtrie)
    n_buckets = max(n_tasks, 4 * get_shuffle_partitions(fingerprints_df.sparkSession))
    # A subtrie with `max_distance` or fewer unmasked bits cannot be split further.
    subtries_df = _partition_into_subtries(
        fingerprints_df,
        n_fingerprints,
        max_distance + 1,
        max(max_subtrie, 1 << max_distance),
    )
    bucketed_df = subtries_df.withColumn(
        "bucket", pmod(xxhash64("mask", "prefix"), lit(n_buckets))
    )
    return map_groups(
        bucketed_df,
        ["bucket"],
        lambda bucket: _find_subtrie_edges(bucket, max_distance),
        EDGE_SCHEMA,
    )


def _compute_fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_subtrie: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and a mapping from each fingerprint to its group's `root` and `first` document."""
    keyed_df = ensure_parallelism(docs.select("doc_id", "text")).select(
        "*", *alias_columns(document_key())
    )
    fingerprints_df = stored(
        with_fingerprints(keyed_df, shingle_words).drop("text"), "simhash"
    )
    first_docs_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    )
    distinct_df = stored(first_docs_df, "simhash-distinct")

    roots_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance, max_subtrie)
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    return fingerprints_df, join_group_aggregates(
        components_df.drop("first"),
        components_df.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )


def _majority_bits(hash_lists: pa.ListArray) -> pa.Array:
    hashes, offsets = flat(hash_lists)
    sizes = np.diff(offsets)
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(sizes) * 256).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > sizes[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel())


def _partition_into_subtries(
    fingerprints_df: DataFrame, n_fingerprints: int, n_blocks: int, max_size: int
) -> DataFrame:
    """Assign each fingerprint to all of its subtries, keyed by `mask` (the fixed bits) and `prefix` (their values).

    Subtries larger than `max_size` are split recursively on blocks of their unmasked bits.
    """
    subtrie_keys = ["mask", "prefix"]
    pending_df, masks, completed_dfs = (
        fingerprints_df.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        extended_masks = create_map(
            *(
                expr
                for mask in masks
                for expr in (lit(mask), _extend_mask(mask, n_blocks))
            )
        )
        pending_df = pending_df.select(
            "fingerprint", explode(extended_masks[col("mask")]).alias("mask")
        )
        pending_df = pending_df.withColumn(
            "prefix", col("fingerprint").bitwiseAND(col("mask"))
        )
        if n_fingerprints <= max_size:
            return pending_df
        oversized_df = stored(
            pending_df.groupBy(*subtrie_keys).count().filter(col("count") > max_size),
            "large-subtries",
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        completed_dfs.append(pending_df.join(oversized_df, subtrie_keys, "left_anti"))
        pending_df = pending_df.join(oversized_df, subtrie_keys, "left_semi")
    return union_by_name(completed_dfs)


def _extend_mask(mask: int, n_blocks: int) -> Column:
    unmasked_bits = [
        1 << bit if bit < _FINGERPRINT_BITS - 1 else -1 << bit
        for bit in range(_FINGERPRINT_BITS)
        if not mask >> bit & 1
    ]
    return array(
        *(
            lit(mask | sum(unmasked_bits[block::n_blocks])).cast("bigint")
            for block in range(n_blocks)
        )
    )


def _find_subtrie_edges(bucket: pa.Table, max_distance: int) -> pa.Table:
    fingerprints, masks, prefixes = (
        bucket[name].to_numpy() for name in ("fingerprint", "mask", "prefix")
    )
    order = np.lexsort((fingerprints.view(np.uint64), prefixes, masks))
    fingerprints = fingerprints[order]
    masks = masks[order]
    prefixes = prefixes[order]
    subtrie_offsets = np.flatnonzero(
        np.r_[True, (masks[1:] != masks[:-1]) | (prefixes[1:] != prefixes[:-1]), True]
    )
    edges = np.empty((2, 0), np.int64)
    for leaf_pairs in _find_close_leaf_pairs(
        fingerprints, subtrie_offsets, max_distance
    ):
        edges = contract_to_stars(np.hstack([edges, fingerprints[leaf_pairs]]))
    return pa.table(list(edges), ["node", "root"])


def _find_close_leaf_pairs(
    fingerprints: np.ndarray, subtrie_offsets: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Self-join each subtrie and yield the indices of leaf pairs within `max_distance` as 2 x n arrays.

    The fingerprints are sorted, so a trie node is a contiguous range and its right child is the tail of that range
    where the next bit is set. Pairs are processed depth-first in batches, which bounds memory use regardless of the
    number of matches.
    """
    bit_prefix_sums = [
        sizes_to_offsets(fingerprints >> bit & 1).astype(np.int32)
        for bit in range(_FINGERPRINT_BITS)
    ]
    starts = subtrie_offsets[:-1]
    ends = subtrie_offsets[1:]
    stack = [
        (
            _FINGERPRINT_BITS - 1,
            np.stack([starts, ends, starts, ends, np.zeros_like(starts)]).astype(
                np.int32
            ),
        )
    ]
    while stack:
        bit, (a_start, a_end, b_start, b_end, distances) = stack.pop()
        if bit < 0:
            yield np.stack([a_start, b_start])
            continue
        prefix_sums = bit_prefix_sums[bit]
        a_bounds = (a_start, a_end - (prefix_sums[a_end] - prefix_sums[a_start]), a_end)
        b_bounds = (b_start, b_end - (prefix_sums[b_end] - prefix_sums[b_start]), b_end)
        children = [
            [*a_bounds[a : a + 2], *b_bounds[b : b + 2], distances + (a ^ b)]
            for a in (0, 1)
            for b in (0, 1)
        ]
        a_start, a_end, b_start, b_end, distances = pairs = np.hstack(children)
        # The last condition drops mirrored pairs and single leaves paired with themselves.
        pairs = pairs[
            :,
            (distances <= max_distance)
            & (a_start < a_end)
            & (b_start < b_end)
            & (a_start + 1 < b_end),
        ]
        stack += [
            (bit - 1, pairs[:, i : i + _PAIRS_PER_BATCH])
            for i in range(0, pairs.shape[1], _PAIRS_PER_BATCH)
        ]
