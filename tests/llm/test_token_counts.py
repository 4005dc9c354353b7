"""Test the token-counting transducer against the tokenizers library."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sievemill.llm import queries
from sievemill.llm.pieces import TokenizerFile, resolve_tokenizer_path
from sievemill.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    json_tokenizer,
    random_mixed_texts,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, read_pandas_table


def expected_counts(text: str | None, limit: int = 512) -> tuple[int, int, bool]:
    n_tokens = len(json_tokenizer().encode(text or "", add_special_tokens=False))
    return len((text or "").encode()), n_tokens, n_tokens > limit


def test_counts_tokens_across_chunk_and_batch_boundaries_with_state_eviction():
    periodic_texts = [
        prefix + unit * n
        for prefix in ("", "x")
        for unit in ("a", "=", "-", "ab", "0", "é")
        for n in (61, 999)
    ]
    texts = [
        *random_mixed_texts(1000),
        *periodic_texts,
        random_text(0, 300).replace(" ", ""),
        "",
        "the longest text " * 70_000,
        "",
    ]
    counter = TokenCounter(
        TokenizerFile.read(resolve_tokenizer_path("byte_bpe_50k.json")), max_states=100
    )
    assert counter.count(pa.array(texts)).to_pylist() == [
        expected_counts(text)[1] for text in texts
    ]
    assert counter.count(pa.array(["", "<|endoftext|>"])).to_pylist() == [0, 1]


def test_handles_edge_case_rows_and_flags_texts_over_limit(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "one two three"),
        (1, "one two three"),
        (None, "one two three four"),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "n_tokens", "carried_text")
    expected = [
        (doc_id, text, "carried_text", *expected_counts(text, 3))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(docs_df, resolve_tokenizer_path("byte_bpe_50k.json"), limit=3),
        expected,
    )


def test_invalid_bytes_count_as_replacement_characters(spark):
    # Intentionally invalid UTF-8.
    docs_df = spark.range(1).select(lit(b"a\xff b").cast("string").alias("text"))
    assert (
        count_tokens(docs_df, resolve_tokenizer_path("byte_bpe_50k.json"))
        .first()
        .n_tokens
        == expected_counts("a\ufffd b")[1]
    )


def test_handles_empty_table_and_rejects_non_byte_level_tokenizer(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_on_standard_table(spark, tables):
    expected = [
        (doc.doc_id, *expected_counts(doc.text))
        for doc in read_pandas_table(tables, "documents").itertuples()
    ]
    assert_rows(queries.token_counts(spark, tables), expected)
