"""Synthetic texts and reference implementations for testing the corpus operators."""

import base64
import functools
import random
import re
from collections.abc import Sequence
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sievemill.frames import create_local_df
from sievemill.llm.pieces import SPLIT_PATTERN, resolve_tokenizer_path

# Synthetic texts covering every branch of the split pattern and characters that differ across Unicode versions.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "it's they're we've I'm you'll he'd don't 'S ''s !'s 'sx 1's\n's ' 'r 'l",
    "  two  spaces \n\n and\ttabs \t x\xa0\xa0y\u3000z\u2028 \x85w\x1c\x1fv  ",
    "naïve Ünïcode e\u0301 İstanbul ß 数字123٣½ 🙂👩‍💻 \U0001e4d0\U00010d4a\U00011db0 \x00\x7f",
    "before<|endoftext|>after  <|endoftext|><|endoftext|> 's <|endoftext",
    "a" * 1001 + " " + "=" * 700 + "xy" * 400 + "0" * 333 + " " * 300,
    "'",
]


def random_words(seed: int, n: int) -> list[str]:
    """Generate `n` random words with very few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghijklmnoprstu", k=rng.randint(3, 9)))
        for _ in range(n)
    ]


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of space-separated random words."""
    return " ".join(random_words(seed, n_words))


def random_mixed_texts(n: int) -> list[str]:
    """Generate random texts that mix English fragments, whitespace, punctuation and other scripts."""
    parts = (
        "the ing tion er a b e s t ll ' ' . , ! - = 0 1 19 é ü 語 🙂 A In".split()
        + [" ", " ", " ", "\n", "\xa0"]
    )
    rng = random.Random(n)
    return ["".join(rng.choices(parts, k=rng.randint(1, 120))) for _ in range(n)]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def preserves_extra_columns(df: DataFrame, *names: str) -> bool:
    """Return whether each column added by `with_extra_columns` appears exactly once and is unchanged."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in names)


def components_of(n_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


@functools.cache
def json_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load a reference Hugging Face tokenizer from a JSON vocabulary file."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@functools.cache
def rank_tokenizer(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    """Load a reference tiktoken encoding from a BPE rank file."""
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
