"""Test contamination detection against brute-force shingle containment over all document-item pairs."""

import random

import pytest
import regex

from sievemill.frames import create_local_df
from sievemill.llm import queries
from sievemill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    random_text,
    random_words,
    with_extra_columns,
)
from tests.support import assert_rows, read_pandas_table

ITEM_SCHEMA = "item_id bigint, text string"


def word_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force_overlaps(
    docs: list[tuple], items: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    item_shingles = [
        (item_id, shingles)
        for item_id, text in set(items)
        if (shingles := word_shingles(text))
    ]
    doc_shingles = [(doc_id, word_shingles(text)) for doc_id, text in docs]
    overlaps = [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    ]
    return [row for row in overlaps if row[2] >= threshold]


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 1 << 20), (0.5, 8000)])
def test_matches_brute_force_for_perturbed_items_of_varying_length(
    spark, threshold, block_bytes
):
    rng = random.Random(0)
    items = [
        (i, random_text(i, n_words))
        for i, n_words in enumerate([5, 6, 9, 14, 20, 21, 36, 37, 70, 300] * 3)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        for i in rng.sample(range(len(words)), rng.randint(0, len(words) // 12 + 1)):
            words[i] = "changed"
        docs.append(
            (doc_id, " ".join(random_words(1000 + doc_id, 30) + words + words[:6]))
        )
    expected = brute_force_overlaps(docs, items, threshold)
    matches_df = find_contamination(
        documents(spark, docs),
        create_local_df(spark, items, ITEM_SCHEMA),
        5,
        threshold,
        block_bytes,
    )
    assert 100 < len(expected) < 300
    assert_rows(matches_df, expected)


def test_handles_edge_case_rows_and_short_item_in_long_document(spark):
    item = random_words(0, 9)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, random_text(1, 8)),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    contaminated = [
        (1, random_text(2, 100_000) + " " + ",\n".join(item).upper()),
        (2, " ".join(item[:8])),
        (None, random_text(1, 8)),
    ]
    clean = [
        (2, " ".join(item[:7])),
        (3, None),
        (4, ""),
        (None, "too short"),
        (6, random_text(3, 50)),
        (6, random_text(3, 50)),
    ]
    extra_columns = ("items", "held", "item", "order", "text_hash", "wanted")
    docs_df = with_extra_columns(documents(spark, contaminated + clean), *extra_columns)
    benchmark_df = with_extra_columns(
        create_local_df(spark, items, ITEM_SCHEMA), "hashes", "doc_id"
    )

    assert_rows(
        find_contamination(docs_df, benchmark_df),
        [(1, 1, 1.0), (2, 1, 0.8), (None, None, 1.0)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and preserves_extra_columns(
        clean_df, *extra_columns
    )
    assert_rows(clean_df.select("doc_id", "text"), clean)


def test_handles_empty_tables(spark):
    rows = [(1, random_text(0, 20))]
    assert_rows(
        drop_contaminated(
            documents(spark, rows), create_local_df(spark, [], ITEM_SCHEMA)
        ),
        rows,
    )
    assert (
        find_contamination(
            documents(spark, []), create_local_df(spark, rows, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_on_standard_table(spark, tables):
    docs = list(
        read_pandas_table(tables, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    items = list(read_pandas_table(tables, "benchmark").itertuples(index=False))
    assert_rows(
        queries.benchmark_contamination(spark, tables),
        brute_force_overlaps(docs, items),
    )
