"""Test substring deduplication against a brute-force index of all sliding word windows."""

import hashlib
import math
import random

import pytest
from pyspark.sql.functions import col, lit, when

from sievemill.llm import queries
from sievemill.llm.substring_dedup import (
    cut_repeated_passages,
    find_duplicate_candidates,
    remove_repeated_passages,
)
from sievemill.sources.folders import materialize
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    random_text,
    random_words,
    with_extra_columns,
    split_words,
)
from tests.support import (
    assert_rows,
    read_pandas_table,
    get_physical_plan,
    session_settings,
)


def brute_force_dedup(rows: list[tuple], window_words: int) -> list[list[str]]:
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_doc_ids: dict[str, float] = {}
    for doc_id, words in sorted(tokenized_docs):
        for i in range(len(words) - window_words + 1):
            first_doc_ids.setdefault(" ".join(words[i : i + window_words]), doc_id)
    deduplicated = []
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - window_words + 1)
            if first_doc_ids[" ".join(words[i : i + window_words])] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_words)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


def assert_matches_brute_force(
    spark, rows: list[tuple], window_words: int, **options
) -> None:
    actual = remove_repeated_passages(
        documents(spark, rows), window_words, **options
    ).collect()
    expected = dict(zip(rows, brute_force_dedup(rows, window_words)))
    assert sorted(str((row.doc_id, row.text)) for row in actual) == sorted(
        map(str, rows)
    )
    for row in actual:
        words, expected_words = split_words(row.text), expected[row.doc_id, row.text]
        assert (
            split_words(row.kept_text)
            == expected_words
            == [word for start, end in row.kept_spans for word in words[start:end]]
        )
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )


def test_handles_repeated_passages_duplicates_and_edge_case_rows(spark):
    passage = random_words(0, 80)
    rows = [
        (5, " ".join(random_words(1, 30) + passage)),
        (9, "\t\n".join(passage[:50] + random_words(2, 10))),
        (10, " ".join(passage[:49] + random_words(3, 60))),
        (11, " ".join(passage).upper()),
        (
            12,
            " ".join(
                random_words(4, 100_000) + passage + random_words(5, 3) + passage[10:70]
            ),
        ),
        (13, " ".join(random_words(6, 60) * 2)),
        *[(14, random_text(7, 70))] * 2,
        (14, random_text(7, 90)),
        (15, random_text(7, 70)),
        (16, "again " * 500),
        (-3, "again " * 50),
        (None, " ".join(passage)),
        *[(17, None), (18, ""), (19, " \n"), (None, None)],
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(("length", "cells_per_run"), [(1, 8), (9, 0.01)])
def test_two_word_vocabulary_matches_brute_force_regardless_of_sketch_size(
    spark, length, cells_per_run
):
    rng = random.Random(length)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, rows, length, cells_per_run=cells_per_run)


def test_sketch_finds_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000).withColumn(
        "key", when(col("id") < 2000, col("id") % 1000).otherwise(col("id"))
    )
    candidate_ids = {
        row.id
        for row in find_duplicate_candidates(
            df, "key", depth=2, cells_per_row=8
        ).collect()
    }
    assert candidate_ids >= set(range(2000)) and len(candidate_ids) < 2500


def test_passage_removal_preserves_columns_and_whitespace_and_shuffles_documents_once(
    spark, tmp_path
):
    rows = [(1, " a b c\n"), (2, "x\n\ny a b c z"), (3, "a b  c"), (4, None)]
    extra_columns = (
        "order",
        "ranges",
        "words",
        "cut",
        "kept_text",
        "n_words",
        "carried_doc_id",
        "a.b",
    )
    docs_df = with_extra_columns(
        documents(spark, rows).withColumn("n_chars", lit(99).cast("bigint")),
        *extra_columns,
    )
    docs_df = materialize(docs_df, str(tmp_path / "docs"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = cut_repeated_passages(docs_df, window_words=3)
        assert deduplicated_df.dtypes == docs_df.dtypes and preserves_extra_columns(
            deduplicated_df, *extra_columns
        )
        assert (
            deduplicated_df.collect()
            and "ReusedExchange [carried_" in get_physical_plan(deduplicated_df)
        )
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_chars"),
        [(1, " a b c\n", 99), (2, "x\n\ny z", 6), (4, None, 99)],
    )


def test_handles_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_on_standard_table(spark, tables):
    rows = list(
        read_pandas_table(tables, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    expected = [
        (
            doc_id,
            n := len(split_words(text)),
            n - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for (doc_id, text), kept_words in zip(rows, brute_force_dedup(rows, 50))
    ]
    assert_rows(queries.substring_dedup(spark, tables), expected)
