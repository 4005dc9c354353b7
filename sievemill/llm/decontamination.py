"""Detect short benchmark items in long documents using a size-partitioned MinHash containment search.

Jaccard similarity is unsuitable because even a fully contained item is a tiny fraction of the document. Instead, the
search counts how many of an item's MinHash values (its smallest shingle hashes) occur anywhere in a document. Items are
partitioned by size (Zhu et al., VLDB 2016), and each partition's upper bound sets its signature length: slightly more
than the number of shingles a matching document may be missing. This guarantees no false negatives, regardless of
document length. Candidates are then verified against the actual shingles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from sievemill.frames import (
    with_column_evaluated_once,
    ensure_parallelism,
    union_by_name,
)
from sievemill.llm.batches import (
    expand_ranges,
    flat,
    build_list_array,
    sizes_to_offsets,
    make_chunked_udf,
)
from sievemill.llm.columns import (
    DOC_KEY_COLUMNS,
    stash_columns,
    document_key,
    alias_columns,
    restore_columns,
)
from sievemill.llm.rolling import RollingHash
from sievemill.llm.storage import stored
from sievemill.llm.text import (
    hash_elements,
    extract_matches,
    build_shingles,
    text_or_empty,
)

# Signature values beyond the number a match may be missing, so one common phrase is not enough to produce a candidate.
_EXTRA_SIGNATURE_VALUES = 3
_FILTER_BITS = 24
_ROUNDING_TOLERANCE = 1e-9
_WORDS_PER_BATCH = 1 << 17


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for each row of `docs` and each benchmark item it contains.

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document. Words are lowercased
    runs of letters and digits. Text that is null or shorter than one shingle has no shingles and never matches.
    Items are deduplicated, and ids may be null or duplicated. Documents are never shuffled: the benchmark is broadcast
    in blocks of about `block_bytes` of text, with one scan of the documents per block.
    """
    return _find_benchmark_matches(
        docs, benchmark, shingle_words, min_containment, block_bytes
    ).drop(*DOC_KEY_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_contamination`, leaving the other rows unchanged."""
    matches = _find_benchmark_matches(
        docs, benchmark, shingle_words, min_containment, block_bytes
    )
    contaminated_keys = stored(
        matches.select(*DOC_KEY_COLUMNS).distinct(), "contaminated"
    )
    return restore_columns(
        stash_columns(docs, **document_key()).join(
            contaminated_keys, DOC_KEY_COLUMNS, "left_anti"
        )
    )


@dataclass(frozen=True)
class SignatureIndex:
    """Sorted MinHash values for a block of items, with the minimum hit count for each item to become a candidate."""

    values: np.ndarray
    owners: np.ndarray
    items: np.ndarray
    needed: np.ndarray
    # Prefilter on the low bits of a hash. Rejects most hashes that are not in `values`.
    maybe_present: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "SignatureIndex":
        """Build an index from a table with `item`, `signature` and `needed` columns."""
        values, offsets = flat(block["signature"].combine_chunks())
        order = np.argsort(values)
        maybe_present = np.zeros(
            1 << min(_FILTER_BITS, len(values).bit_length() + 6), bool
        )
        maybe_present[values & len(maybe_present) - 1] = True
        item_idx = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(offsets))[
            order
        ]
        return cls(
            values[order],
            item_idx,
            block["item"].to_numpy(),
            block["needed"].to_numpy(),
            maybe_present,
        )

    def candidates(self, shingle_hashes: pa.ListArray) -> pa.ListArray:
        """Return, for each document, the items with enough signature hits to be candidates."""
        hashes, offsets = flat(shingle_hashes)
        probe_positions = np.flatnonzero(
            self.maybe_present[hashes & len(self.maybe_present) - 1]
        )
        doc_idx, hashes = np.unique(
            [
                np.searchsorted(offsets, probe_positions, "right") - 1,
                hashes[probe_positions],
            ],
            axis=1,
        )
        match_starts = np.searchsorted(self.values, hashes)
        probe_idx, entry_idx = expand_ranges(
            match_starts, np.searchsorted(self.values, hashes, "right") - match_starts
        )
        pairs, n_hits = np.unique(
            doc_idx[probe_idx] << 32 | self.owners[entry_idx], return_counts=True
        )
        doc_idx, item_idx = np.divmod(pairs, 1 << 32)
        is_candidate = n_hits >= self.needed[item_idx]
        return build_list_array(
            self.items[item_idx[is_candidate]],
            np.searchsorted(doc_idx[is_candidate], np.arange(len(offsets))),
        )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    block_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the containment must be above 0 and at most 1, not {threshold}"
        )
    items = stored(
        _build_item_signatures(benchmark, shingle_words, threshold), "benchmark-items"
    )
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    blocks = (
        items.filter(pmod(xxhash64("item"), lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    return union_by_name(
        _match_benchmark_block(texts, block, shingle_words) for block in blocks
    )


def _build_item_signatures(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each item's `signature`, `min_shared` (shingles to match) and `needed` (hits to be a candidate)."""
    hash_shingles_udf = make_chunked_udf(
        benchmark.sparkSession,
        lambda words: _shingle_hashes(words, shingle_words),
        "array<bigint>",
    )
    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumn(
        "hashes",
        sort_array(array_distinct(hash_shingles_udf(hash_elements(_extract_words())))),
    )

    n_shingles = size("hashes")
    partition_bound = F.pow(2, ceil(log2(greatest(n_shingles, lit(1)))))
    max_missing = floor((1 - threshold) * partition_bound + _ROUNDING_TOLERANCE).cast(
        "int"
    )
    signature = F.slice("hashes", 1, max_missing + _EXTRA_SIGNATURE_VALUES)
    min_shared = ceil(threshold * n_shingles - _ROUNDING_TOLERANCE)
    return items.select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        "text",
        signature.alias("signature"),
        min_shared.alias("min_shared"),
        (size(signature) - (n_shingles - min_shared)).alias("needed"),
    )


def _match_benchmark_block(
    docs: DataFrame, block: DataFrame, shingle_words: int
) -> DataFrame:
    spark = docs.sparkSession
    index_bc = spark.sparkContext.broadcast(
        SignatureIndex.of(block.select("item", "signature", "needed").toArrow())
    )
    candidates_udf = make_chunked_udf(
        spark,
        lambda words: index_bc.value.candidates(_shingle_hashes(words, shingle_words)),
        "array<bigint>",
        _WORDS_PER_BATCH,
    )
    candidate_docs = with_column_evaluated_once(
        docs, "items", candidates_udf(hash_elements(_extract_words()))
    ).filter(size("items") > 0)
    candidate_docs = with_column_evaluated_once(
        candidate_docs.select("*", *alias_columns(document_key())),
        "held",
        build_shingles(_extract_words(), shingle_words),
    )
    pairs = candidate_docs.select(
        "doc_id", *DOC_KEY_COLUMNS, "held", explode("items").alias("item")
    )

    pairs = pairs.join(
        broadcast(block.select("item", "item_id", "text", "min_shared")), "item"
    )
    pairs = with_column_evaluated_once(
        pairs, "wanted", array_distinct(build_shingles(_extract_words(), shingle_words))
    )
    pairs = with_column_evaluated_once(
        pairs, "n_shared", size(array_intersect("held", "wanted"))
    )
    verified = pairs.filter(col("n_shared") >= col("min_shared"))
    return verified.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "item_id",
        (col("n_shared") / size("wanted")).alias("containment"),
    )


def _extract_words() -> Column:
    return extract_matches(lower(text_or_empty()), r"[\p{L}\p{M}\p{N}]+")


def _shingle_hashes(word_hashes: pa.ListArray, shingle_words: int) -> pa.ListArray:
    words, offsets = flat(word_hashes)
    shingle_counts = np.maximum(np.diff(offsets) - shingle_words + 1, 0)
    return build_list_array(
        RollingHash(words).of(
            expand_ranges(offsets[:-1], shingle_counts)[1], shingle_words
        ),
        sizes_to_offsets(shingle_counts),
    )
