"""Pre-tokenization: split texts into the pieces that a byte-level BPE tokenizer encodes independently.

Whether a `SPLIT_PATTERN` match starts at a character depends only on a few surrounding characters, so the search for
a batch's split points is vectorized by comparing shifted arrays.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from sievemill.llm.batches import build_binary_array, flatten_bytes

# Pre-tokenization regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LAST_CODE_POINT = 0x10FFFF


class CharClass(IntEnum):
    """Character classes distinguished by `SPLIT_PATTERN`."""

    LETTER = 1
    NUMBER = 2
    OTHER = 3
    SPACE = 4


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class PreTokenizer:
    """Splits texts into pieces for BPE encoding.

    Libraries support different Unicode versions, so `classify_char` queries the library whose output must be matched.
    The result is cached per character.
    """

    def __init__(self, classify_char: Callable[[str], CharClass]):
        self._kind_of = classify_char
        self._kinds = np.zeros(_LAST_CODE_POINT + 1, np.uint8)
        self._kinds[0xD800:0xE000] = CharClass.OTHER
        self._byte_kinds = np.array(
            [
                *(classify_char(chr(byte)) for byte in range(128)),
                *[CharClass.OTHER] * 128,
            ],
            np.uint8,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all texts as one binary array, along with each text's offset into it."""
        data, offsets = flatten_bytes(texts)
        split_points = np.flatnonzero(self.starts(data, offsets))
        return build_binary_array(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a piece in concatenated UTF-8 texts, plus an entry for the end."""
        char_classes = self._kinds_of_bytes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True

        # Split off the last whitespace character before non-whitespace. If it is a space, it joins the next piece.
        is_start = np.zeros_like(is_boundary)
        ends_whitespace = (
            (char_classes[:-1] == CharClass.SPACE.value)
            & (char_classes[1:] != CharClass.SPACE.value)
            & ~is_boundary[1:-1]
        )
        is_start[1:-1] = (char_classes[1:] != char_classes[:-1]) & ~(
            ends_whitespace & (data[:-1] == ord(" "))
        )
        last_whitespace_idx = np.flatnonzero(ends_whitespace)
        for _ in range(2):
            last_whitespace_idx -= data[last_whitespace_idx] >> 6 == 0b10
        is_start[last_whitespace_idx] = True
        is_start |= is_boundary

        apostrophe_idx = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            match_idx = apostrophe_idx
            for i in range(1, len(contraction)):
                match_idx = match_idx[~is_boundary[match_idx + i]]
                match_idx = match_idx[data[match_idx + i] == contraction[i]]
            is_start[match_idx + 1], is_start[match_idx + len(contraction)] = (
                False,
                True,
            )
        return is_start

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._byte_kinds[data]
        lead_idx = np.flatnonzero(data >= 0xC0)
        n_continuation = 1 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        code_points = data[lead_idx] & 0x3F >> n_continuation
        for i in range(1, 4):
            code_points = np.where(
                i <= n_continuation,
                code_points << 6 | data.take(lead_idx + i, mode="clip") & 0x3F,
                code_points,
            )
        for code_point in np.unique(code_points[self._kinds[code_points] == 0]):
            self._kinds[code_point] = self._kind_of(chr(code_point))
        for i in range(4):
            char_classes[lead_idx[i <= n_continuation] + i] = self._kinds[
                code_points[i <= n_continuation]
            ]
        return char_classes


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition in the JSON format of the `tokenizers` library."""

    content: str
    # True for plain byte-level BPE, which encodes each piece between special tokens independently.
    is_piecewise: bool
    special_strings: tuple[str, ...]

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Load a tokenizer file on the driver, with padding and truncation disabled."""
        spec = json.loads(Path(path).read_bytes()) | {
            "padding": None,
            "truncation": None,
        }
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        is_piecewise = (
            (spec["normalizer"], pre_tokenizer.get("type"), model["type"])
            == (None, "ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                map(
                    model.get,
                    (
                        "dropout",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                        "ignore_merges",
                    ),
                )
            )
            and not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        )
        return cls(
            json.dumps(spec),
            is_piecewise,
            tuple(token["content"] for token in added_tokens),
        )

    def special_pattern(self) -> str:
        """Return a regex matching the special tokens, longest first. It never matches if there are none."""
        escaped = (
            "".join(rf"\x{{{ord(char):x}}}" for char in token)
            for token in self.special_strings
        )
        return "|".join(sorted(escaped, key=len, reverse=True)) or r"[^\s\S]"

    def holds_special(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that contain a special token."""
        return pc.match_substring_regex(texts, self.special_pattern()).to_numpy(
            zero_copy_only=False
        )


def kind_in_tokenizers(char: str) -> CharClass:
    """Infer a character's class in the `tokenizers` library by checking which example it forms a single piece with."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    examples = {CharClass.LETTER: "a", CharClass.NUMBER: "1", CharClass.OTHER: "!"}
    matches = (
        char_class
        for char_class, example in examples.items()
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1
    )
    return next(matches, CharClass.SPACE)
