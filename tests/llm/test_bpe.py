"""Tests for BPE implemented with Spark expressions, using tiktoken as the reference."""

import hashlib
import random
import string

import pytest
from pyspark.sql.functions import col

from sievemill.frames import create_local_df
from sievemill.llm import queries
from sievemill.llm.bpe import Vocabulary, encode
from sievemill.llm.pieces import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_mixed_texts,
    random_text,
    rank_tokenizer,
    with_extra_columns,
)
from tests.support import assert_rows, read_pandas_table


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    ("name", "n_common"),
    [("byte_bpe_50k.tiktoken", 300), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_encode_matches_tiktoken_and_round_trips(spark, name, n_common):
    long_words = ["z" * 500_001, random_text(1, 150).replace(" ", "")]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_mixed_texts(300),
        random_text(0, 20_000),
        *long_words,
    ]
    rows = [*enumerate(texts), (1, "same id"), (1, "same id"), (None, "no id")]
    docs_df = with_extra_columns(documents(spark, rows), "found", "folded", "ids")
    vocabulary = Vocabulary.read(resolve_tokenizer_path(name))
    encoded_df = encode(docs_df, vocabulary, n_common).withColumn(
        "decoded", vocabulary.decode(col("ids"))
    )
    tokenize = rank_tokenizer(name).encode_ordinary
    expected = [
        (doc_id, text, "found", "folded", tokenize(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(encoded_df, expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_handles_long_words_with_many_distinct_merges(spark, name):
    # Each synthetic word is a run of random characters from a single script, with no separators.
    scripts = [
        range(0x4E00, 0x5600),
        range(0x0E01, 0x0E2F),
        range(0x0430, 0x0450),
        range(0x1F600, 0x1F640),
    ]
    alphabets = [
        string.ascii_lowercase,
        string.punctuation,
        *([*map(chr, script)] for script in scripts),
    ]
    words = [
        "".join(random.Random(0).choices(alphabet, k=20_000)) for alphabet in alphabets
    ]
    texts = [
        text for word in words for text in (word, "", f"a {word[:33]} b {word[:300]}")
    ]
    encoded_df = encode(
        documents(spark, [*enumerate(texts)]),
        Vocabulary.read(resolve_tokenizer_path(name)),
    )
    assert_rows(
        encoded_df.select("doc_id", "ids"),
        [*enumerate(map(rank_tokenizer(name).encode_ordinary, texts))],
    )


def test_decode_keeps_partial_characters_and_skips_unknown_ids(spark, vocabulary):
    partial_emoji_ids = rank_tokenizer().encode_ordinary("🙂")[:1]
    ids_df = create_local_df(
        spark,
        [[partial_emoji_ids], [[64, None, -1, 10**6, 65]], [[]], [None]],
        "ids array<int>",
    )
    expected = [
        (rank_tokenizer().decode_bytes(partial_emoji_ids),),
        (b"ab",),
        (b"",),
        (None,),
    ]
    assert_rows(ids_df.select(vocabulary.decode(col("ids"))), expected)


def test_encode_handles_empty_input(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_round_trip_query_matches_tiktoken_on_standard_table(spark, tables):
    expected = []
    for doc in read_pandas_table(tables, "documents").itertuples():
        ids = rank_tokenizer().encode_ordinary(doc.text or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc.text or "")
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, tables), expected)
