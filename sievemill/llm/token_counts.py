"""Exact token counting with a finite-state transducer, without materializing tokens.

Each text is split into fixed-length chunks regardless of token boundaries, and all chunks in a batch are processed
together with vectorized operations. Each chunk yields a map from its possible entry states to an exit state and a token
count. A parallel prefix scan composes the maps, so a text of n chunks takes log n additional steps.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from sievemill.frames import ensure_parallelism
from sievemill.llm.batches import (
    expand_ranges,
    flatten_bytes,
    sizes_to_offsets,
    make_chunked_udf,
)
from sievemill.llm.columns import stash_columns, evaluate_once, restore_columns
from sievemill.llm.pieces import PreTokenizer, TokenizerFile, kind_in_tokenizers
from sievemill.llm.text import valid_utf8_text, text_or_empty
from sievemill.llm.transducer import (
    PADDING,
    PIECE_START,
    START_STATE,
    CountingTransducer,
)

# A prime size, so chunks of periodic text quickly cover every phase of the period.
_CHUNK_BYTES = 61
_BYTES_PER_BATCH = 1 << 20
_STATE_BITS = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, max_states: int = 60_000
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` for the full `text`, using a byte-level BPE tokenizer's JSON file.

    Counts match the tokenizers library with no special tokens added; a special token string within the text counts as
    one token. Null text is treated as empty and invalid UTF-8 as U+FFFD. Each row is counted independently, regardless
    of its other columns. A worker clears its state cache once it has compiled more than `max_states` states, which
    bounds memory use without affecting the counts.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    if not tokenizer_file.is_piecewise:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_file, max_states)
    )
    count_udf = make_chunked_udf(
        docs.sparkSession,
        lambda texts: counter.value.count(texts),
        "bigint",
        _BYTES_PER_BATCH,
    )
    docs_with_counts = stash_columns(
        ensure_parallelism(docs),
        n_bytes=octet_length(text_or_empty()),
        n_tokens=evaluate_once(count_udf(valid_utf8_text())),
    )
    n_tokens = col("n_tokens")
    return restore_columns(
        docs_with_counts,
        n_bytes=col("n_bytes").cast("bigint"),
        n_tokens=n_tokens,
        over_limit=n_tokens > limit,
    )


class TokenCounter:
    """Worker-side token counter. When broadcast, it reuses its compiled states across tasks."""

    def __init__(self, file: TokenizerFile, max_states: int):
        self._file, self._max_states = file, max_states

    @functools.cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._file)

    @functools.cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(kind_in_tokenizers)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        segments = pc.split_pattern_regex(texts, self._file.special_pattern())
        data, offsets = flatten_bytes(segments.flatten())
        is_piece_start = self._splitter.starts(data, offsets)
        symbols = data + is_piece_start[:-1] * np.uint16(PIECE_START)

        # Process long texts in blocks aligned to piece boundaries, so the state cache can be cleared between blocks.
        block_offsets = np.unique(
            [
                *(
                    offset + is_piece_start[offset:].argmax()
                    for offset in range(0, len(data), _BYTES_PER_BATCH)
                ),
                len(data),
            ]
        )
        boundaries = np.union1d(offsets, block_offsets)
        counts = [np.zeros(0, np.int64)]
        for start, end in zip(block_offsets, block_offsets[1:]):
            if self._transducer.n_states > self._max_states:
                self._transducer.forget()
            counts.append(
                self._count_stretches(
                    symbols[start:end],
                    np.diff(boundaries[(start <= boundaries) & (boundaries <= end)]),
                )
            )

        first_segments = segments.offsets.to_numpy()
        token_offsets = sizes_to_offsets(np.concatenate(counts))[
            np.searchsorted(boundaries, offsets[first_segments])
        ]
        n_special = np.diff(first_segments) - 1
        return pa.array(np.diff(token_offsets) + n_special)

    def _count_stretches(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Count tokens in consecutive non-empty spans of symbols, running each span from the start state."""
        n_chunks = -(-sizes // _CHUNK_BYTES)
        span_indices, chunk_positions = expand_ranges(np.zeros_like(sizes), n_chunks)
        remaining_bytes = sizes[span_indices] - chunk_positions * _CHUNK_BYTES
        chunks = np.full((len(span_indices), _CHUNK_BYTES), PADDING, np.uint16)
        chunks[np.arange(_CHUNK_BYTES) < remaining_bytes[:, None]] = symbols

        entries, targets, counts = self._state_maps(
            chunks, is_last=remaining_bytes <= _CHUNK_BYTES
        )
        # Pointer jumping: after k steps, each entry points 2 ** k chunks ahead or to the end sentinel.
        sentinel = len(entries)
        successors = np.append(
            np.where(targets < 0, sentinel, np.searchsorted(entries, targets)), sentinel
        )
        counts = np.append(counts, 0)
        for _ in range(int(n_chunks.max()).bit_length()):
            successors, counts = successors[successors], counts + counts[successors]
        return counts[
            np.searchsorted(
                entries, sizes_to_offsets(n_chunks)[:-1] << _STATE_BITS | START_STATE
            )
        ]

    def _state_maps(self, chunks: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Return sorted (chunk, state) entries, their successors in the next chunk (or -1), and their token counts.

        Each chunk is run from the start state, then from every new exit state of the previous chunk. All states
        converge at a piece boundary, so this finishes in two passes unless a piece spans whole chunks.
        """
        frontier = np.arange(len(chunks)) << _STATE_BITS | START_STATE
        state_maps = np.empty((3, 0), np.int64)
        while len(frontier):
            chunk_indices, states = np.divmod(frontier, 1 << _STATE_BITS)
            states, counts = self._transducer.run(states, chunks[chunk_indices])
            targets = np.where(
                is_last[chunk_indices], -1, chunk_indices + 1 << _STATE_BITS | states
            )
            state_maps = np.hstack([state_maps, [frontier, targets, counts]])
            frontier = np.setdiff1d(targets[targets >= 0], state_maps[0])
        return state_maps[:, np.argsort(state_maps[0])]
