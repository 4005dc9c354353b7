"""Byte-level BPE encoding and decoding as Spark expressions, for vocabularies in tiktoken's rank format.

A word is encoded by applying the ranked merges to its byte array, with the ranks embedded in the plan as a literal.
Only distinct words are encoded. A bounded number of common words are encoded once and broadcast. The remaining words
rarely repeat, so they are encoded in place, once per document. This avoids shuffling text or tokens.
Encoding costs word length times merge count, so long words are first split at boundaries that no merge can cross.
"""

import base64
import functools
import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    conv,
    desc,
    explode,
    flatten,
    format_string,
    get,
    length,
    lit,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sievemill.frames import ensure_parallelism
from sievemill.functions.literals import array_literal
from sievemill.llm.batches import (
    build_binary_array,
    expand_ranges,
    flat,
    flatten_bytes,
    build_list_array,
    map_batches,
    sizes_to_offsets,
    make_chunked_udf,
    iter_chunk_slices,
)
from sievemill.llm.columns import stash_columns, let, evaluate_once, restore_columns
from sievemill.llm.pieces import CharClass, PreTokenizer
from sievemill.llm.storage import stored, temporary_tables
from sievemill.llm.text import valid_utf8_text

# Each token of a word is packed into one integer cell: the rank of merging it with the next token, its position, and
# its id. The minimum cell is therefore the leftmost of the lowest-ranked merges.
_ID_BITS, _PLACE_BITS = 20, 10
_RANK_SHIFT = _ID_BITS + _PLACE_BITS
_NO_TOKEN_ID = (1 << _ID_BITS) - 1
_POSITION_MASK = (1 << _PLACE_BITS) - 1 << _ID_BITS
# Up to this length, one merge per step is cheapest. For longer words, each step applies all merges of the lowest rank.
_SHORT_WORD_BYTES = 256
_MAX_COMMON_WORD_BYTES = 32
_BYTES_PER_BATCH = 2 << 20
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by rank, and the merged rank for each mergeable pair of ranks."""

    tokens: Mapping[int, bytes]
    merges: Mapping[tuple[int, int], int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a file with one base64 token and its rank per line, on the machine that submits the job.

        The vocabulary must come from BPE training: merging a token's bytes must produce that token.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        if max(ranks.values()) >= _NO_TOKEN_ID or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"{path} must have a token for every byte, and ranks below {_NO_TOKEN_ID}"
            )
        merges = {
            _find_last_merge(token, ranks): rank
            for token, rank in ranks.items()
            if len(token) > 1
        }
        return cls({rank: token for token, rank in ranks.items()}, merges)

    def encode_words(self, words: Column) -> Column:
        """Return the token ids for each word in an array. Each word is an array of unsigned bytes."""
        ranks = {token: rank for rank, token in self.tokens.items() if len(token) == 1}
        byte_ids = array_literal(
            [ranks[bytes([byte])] for byte in range(256)], "bigint"
        )
        unmerged = transform(
            words, lambda word: transform(word, lambda byte: byte_ids[byte])
        )
        rank_map, n_buckets = self._rank_map
        return let(
            rank_map,
            lambda buckets: transform(
                unmerged, _MergeExpressionBuilder(buckets, n_buckets).fold
            ),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. A null array returns null; null or unknown ids are skipped."""
        ordered_tokens = (
            self.tokens.get(rank, b"") for rank in range(max(self.tokens) + 1)
        )
        token_bytes = array_literal(
            [base64.b64encode(token).decode() for token in ordered_tokens], "binary"
        )
        # `array_join` is linear, unlike repeated `concat`. The casts preserve the bytes even if they are invalid UTF-8.
        return array_join(
            transform(ids, lambda rank: get(token_bytes.cast("array<string>"), rank)),
            "",
        ).cast("binary")

    def seams(self) -> np.ndarray:
        """Return a 256 x 256 mask of safe split points: byte pairs that are never adjacent within a token."""
        can_split = np.ones((256, 256), bool)
        for left, right in self.merges:
            can_split[self.tokens[left][-1], self.tokens[right][0]] = False
        return can_split

    @functools.cached_property
    def _rank_map(self) -> tuple[Column, int]:
        """Bucket the merge ranks by pair into a prime number of small maps, since Spark map lookups are linear."""
        n_buckets = next(
            n
            for n in itertools.count(len(self.merges) // 4 + 2)
            if all(n % d for d in range(2, n))
        )
        buckets: list[dict[int, int]] = [{} for _ in range(n_buckets)]
        for (left, right), rank in self.merges.items():
            pair = left << _ID_BITS | right
            buckets[pair % n_buckets][pair] = rank
        return (
            array_literal(buckets, "map<string, bigint>").cast(
                "array<map<bigint, bigint>>"
            ),
            n_buckets,
        )


@dataclass(frozen=True)
class _MergeExpressionBuilder:
    """Builds the expression that applies BPE merges to a word, given a variable bound to the rank map."""

    buckets: Column
    n_buckets: int

    def fold(self, ids: Column) -> Column:
        return when(size(ids) <= _SHORT_WORD_BYTES, self._fold_singly(ids)).otherwise(
            self._fold_by_rank(ids)
        )

    def _rank(self, left: Column, right: Column) -> Column:
        pair = shiftleft(left, _ID_BITS).bitwiseOR(right)
        return coalesce(self.buckets[pair % self.n_buckets][pair], lit(_NO_TOKEN_ID))

    def _cell(self, position_bits: Column, token: Column, next_token: Column) -> Column:
        rank = shiftleft(self._rank(token, next_token), _RANK_SHIFT)
        return rank.bitwiseOR(position_bits).bitwiseOR(token)

    def _fold_singly(self, ids: Column) -> Column:
        def init_cell(token: Column, idx: Column) -> Column:
            return self._cell(
                shiftleft(idx, _ID_BITS),
                token,
                coalesce(get(ids, idx + 1), lit(_NO_TOKEN_ID)),
            )

        def merge(cells: Column, merge_idx: Column) -> Column:
            """Merge cell `merge_idx` with the next, then recompute the ranks of the merged and preceding cells."""
            merged_token = shiftright(cells[merge_idx], _RANK_SHIFT)
            next_token = coalesce(
                get(cells, merge_idx + 2), lit(_NO_TOKEN_ID)
            ).bitwiseAND(_NO_TOKEN_ID)

            def update_cell(cell: Column, idx: Column) -> Column:
                position_bits = cell.bitwiseAND(_POSITION_MASK)
                return (
                    when(idx > merge_idx, cell)
                    .when(
                        idx == merge_idx,
                        self._cell(position_bits, merged_token, next_token),
                    )
                    .when(
                        idx + 1 == merge_idx,
                        self._cell(
                            position_bits, cell.bitwiseAND(_NO_TOKEN_ID), merged_token
                        ),
                    )
                    .otherwise(cell)
                )

            return transform(array_remove(cells, cells[merge_idx + 1]), update_cell)

        def apply_best_merge(cells: Column, _: Column) -> Column:
            best = array_min(cells)
            merge_idx = array_position(cells, best).cast("int") - 1
            return when(
                best < _NO_TOKEN_ID << _RANK_SHIFT,
                aggregate(array(merge_idx), cells, merge),
            ).otherwise(cells)

        cells = aggregate(ids, transform(ids, init_cell), apply_best_merge)
        return transform(cells, lambda cell: cell.bitwiseAND(_NO_TOKEN_ID).cast("int"))

    def _fold_by_rank(self, word_ids: Column) -> Column:
        def build_merge_state(ids: Column) -> Column:
            def build_candidate(left: Column, idx: Column) -> Column:
                right = coalesce(get(ids, idx + 1), lit(_NO_TOKEN_ID))
                return struct(
                    self._rank(left, right).alias("rank"),
                    left.alias("left"),
                    right.alias("right"),
                )

            best = array_min(transform(ids, build_candidate)).alias("best")
            return struct(
                concat(lit("<"), array_join(ids, "><"), lit(">")).alias("text"), best
            )

        def parse_ids(text: Column) -> Column:
            return split(btrim(text, lit("<>")), "><").cast("array<bigint>")

        def apply_best_merge(state: Column, _: Column) -> Column:
            # String replacement runs left to right without overlaps, which matches BPE merge order.
            best = state["best"]
            pair = format_string("<%d><%d>", best["left"], best["right"])
            token = format_string("<%d>", best["rank"])
            merged = let(
                parse_ids(replace(state["text"], pair, token)), build_merge_state
            )
            return when(best["rank"] < _NO_TOKEN_ID, merged).otherwise(state)

        # `aggregate` cannot exit early and copies the word at every step, so steps are grouped into skippable batches.
        steps = sequence(lit(0), sqrt(size(word_ids)).cast("int"))

        def apply_merge_batch(state: Column, _: Column) -> Column:
            return when(
                state["best"]["rank"] < _NO_TOKEN_ID,
                aggregate(steps, state, apply_best_merge),
            ).otherwise(state)

        return parse_ids(
            aggregate(steps, build_merge_state(word_ids), apply_merge_batch)["text"]
        ).cast("array<int>")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = 500_000
) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, matching tiktoken's output for `SPLIT_PATTERN`.

    There are no special tokens. Null or empty text yields no ids, and invalid UTF-8 is read as U+FFFD. Each row is
    encoded independently, regardless of its other columns. `max_common_words` limits the broadcast size and never
    affects the result.
    """
    spark = docs.sparkSession
    df = stash_columns(_ensure_parallelism_eagerly(docs), text=valid_utf8_text())
    common_words_bc = spark.sparkContext.broadcast(
        _encode_common_words(df.select("text"), vocabulary, max_common_words)
    )
    result_type = (
        "known array<array<int>>, slots array<int>, rare array<array<smallint>>"
    )
    can_split = vocabulary.seams()
    lookup_udf = make_chunked_udf(
        spark,
        lambda texts: _lookup_common_words(texts, common_words_bc.value, can_split),
        result_type,
        _BYTES_PER_BATCH,
    )

    df = df.withColumn("found", evaluate_once(lookup_udf(col("text"))))
    df = df.withColumn(
        "folded", evaluate_once(vocabulary.encode_words(col("found.rare")))
    )
    segments = zip_with(
        "found.known",
        "found.slots",
        lambda known_ids, slot: when(slot.isNull(), array(known_ids)).otherwise(
            array(known_ids, col("folded")[slot])
        ),
    )
    return restore_columns(df, ids=flatten(flatten(segments)))


def _ensure_parallelism_eagerly(df: DataFrame) -> DataFrame:
    """Run `ensure_parallelism` as a separate job.

    If a plan contains a shuffle, Spark regenerates the plan string at every stage, including the rank map literal.
    """
    repartitioned = ensure_parallelism(df)
    return df if repartitioned is df else stored(repartitioned, "spread-rows")


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the pair of ranks in the final merge that produces `token`. No other pair produces it in any word."""
    parts = [token[idx : idx + 1] for idx in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _NO_TOKEN_ID)
            for left, right in itertools.pairwise(parts)
        ]
        idx = pair_ranks.index(min(pair_ranks))
        if pair_ranks[idx] == _NO_TOKEN_ID:
            raise ValueError(f"no merges lead to the token {token!r}")
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _encode_common_words(
    texts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.Table:
    """Return each common `word` with its `ids`, using the lowest frequency cutoff that keeps at most `max_words`."""
    partial_counts = map_batches(texts, _count_words, "word binary, n bigint")
    with temporary_tables(texts.sparkSession):
        counts = stored(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
        )
        # The unpartitioned window stays small: a corpus of N words has fewer than sqrt(2N) distinct frequencies.
        cumulative_counts = (
            counts.groupBy("n")
            .count()
            .withColumn("n_words", F.sum("count").over(Window.orderBy(desc("n"))))
        )
        (min_frequency,) = (
            cumulative_counts.filter(col("n_words") <= max_words)
            .agg(F.min("n"))
            .first()
        )
        positions = sequence(lit(1), length("word"))
        word_bytes = transform(
            positions,
            lambda pos: conv(F.hex(substring("word", pos, 1)), 16, 10).cast("int"),
        )
        common_words = _ensure_parallelism_eagerly(
            counts.filter(col("n") >= lit(min_frequency))
        )
        ids = explode(vocabulary.encode_words(array(word_bytes))).alias("ids")
        return common_words.select("word", ids).toArrow().combine_chunks()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of short words. Words seen only once in a partition are not worth shuffling."""
    buffered_counts: list[pa.RecordBatch] = []
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _BYTES_PER_BATCH)
    ):
        buffered_counts.append(
            pa.RecordBatch.from_struct_array(_splitter().split(texts)[0].value_counts())
        )
        if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
            yield from _aggregate_repeated_words(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from _aggregate_repeated_words(buffered_counts)


def _aggregate_repeated_words(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = (
        pa.Table.from_batches(counts)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    is_candidate = (pc.field("counts_sum") > 1) & (
        pc.binary_length(pc.field("values")) <= _MAX_COMMON_WORD_BYTES
    )
    return (
        totals.filter(is_candidate)
        .select(["values", "counts_sum"])
        .rename_columns(["word", "n"])
        .to_batches()
    )


def _split_long_words(
    words: pa.Array, offsets: np.ndarray, can_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split long words into parts that encode to the same ids, and adjust the per-text `offsets` to match."""
    data, starts = flatten_bytes(words)
    long_word_idx = np.flatnonzero(np.diff(starts) > _MAX_COMMON_WORD_BYTES)
    _, inner_positions = expand_ranges(
        starts[long_word_idx] + 1, starts[long_word_idx + 1] - starts[long_word_idx] - 1
    )
    split_points = inner_positions[
        can_split[data[inner_positions - 1], data[inner_positions]]
    ]
    if not len(split_points):
        return words, offsets
    parts = build_binary_array(
        data, np.insert(starts, np.searchsorted(starts, split_points), split_points)
    )
    return parts, offsets + np.searchsorted(split_points, starts[offsets])


def _lookup_common_words(
    texts: pa.Array, common_words: pa.Table, can_split: np.ndarray
) -> pa.StructArray:
    """Look up each text's words in `common_words` and return one struct per text.

    `rare` holds the distinct unmatched words, `known` holds the token id segments around their occurrences, and
    `slots` holds the index into `rare` for each occurrence.
    """
    pieces, offsets = _split_long_words(*_splitter().split(texts), can_split)
    dict_encoded = pieces.dictionary_encode()
    words = dict_encoded.dictionary
    codes = dict_encoded.indices.to_numpy()
    matched_words = common_words.filter(pc.is_in(common_words["word"], words))
    word_ids = (
        matched_words["ids"]
        .take(pc.index_in(words, matched_words["word"]))
        .combine_chunks()
    )
    ids, id_offsets = flat(word_ids.take(codes))

    miss_positions = np.flatnonzero(
        word_ids.is_null().to_numpy(zero_copy_only=False)[codes]
    )
    miss_offsets = np.searchsorted(miss_positions, offsets)
    miss_rows = np.repeat(np.arange(len(texts)), np.diff(miss_offsets))
    rare_keys, slots = np.unique(
        miss_rows << 32 | codes[miss_positions], return_inverse=True
    )
    rare_offsets = sizes_to_offsets(np.bincount(rare_keys >> 32, minlength=len(texts)))
    rare_bytes, byte_offsets = flatten_bytes(words.take(rare_keys & 0xFFFFFFFF))

    segments = build_list_array(
        ids, id_offsets[np.sort(np.concatenate([offsets, miss_positions]))]
    )
    fields = {
        "known": build_list_array(segments, miss_offsets + np.arange(len(offsets))),
        "slots": build_list_array(
            (slots - rare_offsets[miss_rows]).astype(np.int32), miss_offsets
        ),
        "rare": build_list_array(
            build_list_array(rare_bytes.astype(np.int16), byte_offsets), rare_offsets
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


@functools.cache
def _splitter() -> PreTokenizer:
    """Build a pre-tokenizer with tiktoken's character classes.

    An encoding only returns ids for text that matches its pattern, so it can be used to test class membership.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    patterns = {
        CharClass.LETTER: r"\p{L}",
        CharClass.NUMBER: r"\p{N}",
        CharClass.SPACE: r"\s",
    }
    encodings = {
        char_class: tiktoken.Encoding(
            char_class.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for char_class, pattern in patterns.items()
    }
    return PreTokenizer(
        lambda char: next(
            (
                char_class
                for char_class in encodings
                if encodings[char_class].encode_ordinary(char)
            ),
            CharClass.OTHER,
        )
    )
