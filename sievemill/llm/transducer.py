"""Compile a BPE vocabulary into a deterministic byte-level transducer whose transitions emit token counts.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of that pair's
bytes (Berglund and van der Merwe, 2023). This defines a nondeterministic automaton over token boundaries in which every
text has exactly one accepting path. Subset construction makes it deterministic: a state holds the last token of the
input so far and the partial tokens that may still replace the last few, each with a count relative to the current one.
A transition emits the change in token count, which is negative when a byte merges tokens.

The full transducer would have millions of states, and a given corpus visits few of them, so transitions are compiled
lazily on first use.
"""

import bisect
import functools
import json

import numpy as np
from tokenizers import Tokenizer

from sievemill.llm.pieces import TokenizerFile

START_STATE = 1
# A symbol is either a byte (plus the PIECE_START flag if it starts a piece) or PADDING, which is a no-op.
PIECE_START, PADDING = 512, 256

_WIDTH = PADDING + 1
_COUNT_BITS = 10
_COUNT_BIAS = 1 << _COUNT_BITS - 1
_INFINITE_RANK = 1 << 30
# Bytes that a vocabulary file maps to their own code points. The rest map, in order, to code points from U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

# A partial token: its byte prefix, a bitmask of candidate tokens with that prefix, and its relative token count.
Guess = tuple[bytes, int, int]


class CountingTransducer:
    """Token-counting transducer for a byte-level BPE tokenizer. Tokens are indexed in lexicographic byte order."""

    def __init__(self, file: TokenizerFile):
        model = json.loads(file.content)["model"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        bytes_to_token_str = {
            bytes(map(char_to_byte.get, token_str)): token_str
            for token_str in [*char_to_byte, *map("".join, pairs)]
        }
        self._tokens = sorted(bytes_to_token_str)
        token_to_index = {
            bytes_to_token_str[token]: i for i, token in enumerate(self._tokens)
        }
        merges = np.array(
            [
                (token_to_index[a], token_to_index[b], token_to_index[a + b])
                for a, b in pairs
            ],
            np.int32,
        ).reshape(-1, 3)

        self._rank = np.full(len(self._tokens), -1, np.int32)
        self._rank[merges[:, 2]] = np.arange(len(merges))
        self._left = merges[:, 0].copy()
        self._right = merges[:, 1].copy()
        merges_in_order = (
            self._rank[merges[:, :2]] < np.arange(len(merges))[:, None]
        ).all()
        if (
            len(bytes_to_token_str) != 256 + len(merges)
            or not merges_in_order
            or not char_to_byte.keys() <= model["vocab"].keys()
        ):
            raise ValueError(
                "every byte must be a token, and every other token one merge of two earlier ones"
            )

        bpe_model = Tokenizer.from_str(file.content).model
        self._encodes_itself = np.array(
            [
                len(bpe_model.tokenize(bytes_to_token_str[token])) == 1
                for token in self._tokens
            ]
        )
        edges = [
            (token, *entry)
            for token in range(len(self._tokens))
            for entry in self._edge(token, self._left)
        ]
        self._edge_owner, self._edge_part, self._edge_until = np.array(edges).T.copy()
        self._followers = functools.lru_cache(1 << 13)(self._find_followers)
        self._span = functools.cache(self._find_span)
        self.forget()

    @property
    def n_states(self) -> int:
        """The number of compiled states. Each uses about 2 KB of memory."""
        return len(self._states)

    def forget(self) -> None:
        """Clear all compiled states except the start state."""
        self._states: list[tuple[int, tuple[Guess, ...]]] = [(-1, ())] * (
            START_STATE + 1
        )
        self._numbers: dict[tuple[int, tuple[Guess, ...]], int] = {}
        self._table = np.zeros(_WIDTH << 10, np.int32)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of `symbols` from their initial states, vectorized. Return the final states and token counts."""
        counts = np.full(len(states), -_COUNT_BIAS * symbols.shape[1])
        for column in np.ascontiguousarray(symbols.T):
            table_indices = np.where(
                column >= PIECE_START, START_STATE, states
            ) * np.intp(_WIDTH) + (column & PIECE_START - 1)
            transitions = self._table.take(table_indices)
            if not transitions.all():
                for table_index in np.unique(table_indices[transitions == 0]).tolist():
                    target, count_delta = self._compile(*divmod(table_index, _WIDTH))
                    self._table[table_index] = (
                        target << _COUNT_BITS | count_delta + _COUNT_BIAS
                    )
                transitions = self._table.take(table_indices)
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Compile a transition and return its target state and token count delta."""
        if byte == PADDING:
            return state, 0
        last_token, partial_tokens = self._states[state]
        completed_tokens, next_partial_tokens = [], []
        for prefix, candidate_mask, count in (
            *partial_tokens,
            (b"", self._followers(last_token), 0),
        ):
            extended_prefix = prefix + bytes([byte])
            start, end = self._find_span(extended_prefix)
            candidate_mask = (
                candidate_mask >> start - self._span(prefix)[0] & (1 << end - start) - 1
            )
            if candidate_mask & 1 and self._tokens[start] == extended_prefix:
                completed_tokens.append((start, count + 1))
                candidate_mask -= 1
            if candidate_mask:
                next_partial_tokens.append((extended_prefix, candidate_mask, count))
        ((last_token, count_delta),) = completed_tokens
        target = last_token, tuple(
            (prefix, candidate_mask, count - count_delta)
            for prefix, candidate_mask, count in next_partial_tokens
        )
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            if len(self._states) * _WIDTH > len(self._table):
                self._table = np.concatenate(
                    [self._table, np.zeros(len(self._table) // 2, np.int32)]
                )
        return self._numbers[target], count_delta

    def _find_span(self, prefix: bytes) -> tuple[int, int]:
        """Return the half-open index range of tokens that start with `prefix`."""
        start = bisect.bisect_left(self._tokens, prefix)
        return start, bisect.bisect_right(
            self._tokens, prefix + b"\xff" * _COUNT_BIAS, start
        )

    def _find_followers(self, token: int) -> int:
        """Return a bitmask of tokens that can follow `token` with no cross-boundary merge preempting their merges."""
        min_cross_merge_rank = np.full(len(self._tokens), _INFINITE_RANK + 1, np.int32)
        for subtoken, merge_rank in (
            self._edge(token, self._right) if token >= 0 else []
        ):
            ranks = np.flatnonzero(self._left[:merge_rank] == subtoken).astype(np.int32)
            np.minimum.at(min_cross_merge_rank, self._right[ranks], ranks)
        allowed = self._encodes_itself.copy()
        # When two merges have the same rank, the leftmost takes precedence.
        allowed[
            self._edge_owner[
                min_cross_merge_rank.take(self._edge_part) <= self._edge_until
            ]
        ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")

    def _edge(self, token: int, side: np.ndarray) -> list[tuple[int, int]]:
        """Return the subtokens along one side of a token's merge tree, each with the rank of the merge consuming it."""
        subtokens = [(token, _INFINITE_RANK)]
        while (rank := int(self._rank[subtokens[-1][0]])) >= 0:
            subtokens.append((int(side[rank]), rank))
        return subtokens
