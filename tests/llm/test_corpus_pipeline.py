"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from sievemill.frames import create_local_df
from sievemill.sources.folders import list_folder, get_checkpoint_folder
from tests.llm.corpus import (
    preserves_extra_columns,
    random_text,
    rank_tokenizer,
    with_extra_columns,
)
from tests.support import assert_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXTRA_COLUMNS = ("score", "order", "fingerprint", "kept_text", "items", "found")
FIRST = random_text(1, 20_000)
PASSAGE = random_text(1, 60)
ITEM = random_text(2, 20)


def run_pipeline(spark, folder, texts: list[tuple]):
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    with_extra_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), *EXTRA_COLUMNS
    ).write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(folder))


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [
        (1, FIRST),
        (7, random_text(3, 80)),
        (None, random_text(4, 80)),
        (8, "Short."),
    ]
    dropped = [
        (2, None),
        (3, "1 2 3"),
        (9, ""),
        (4, FIRST + " more"),
        (8, "Short."),
        (5, f"{random_text(5, 90)} {ITEM}"),
    ]
    result_df = run_pipeline(
        spark,
        tmp_path,
        [*clean, *dropped, (6, f"{PASSAGE}\n{random_text(6, 200)}"), (10, PASSAGE)],
    )
    expected = [
        (
            doc_id,
            len(text),
            token_ids := rank_tokenizer().encode_ordinary(text),
            len(token_ids),
            True,
        )
        for doc_id, text in [*clean, (6, random_text(6, 200))]
    ]
    assert_rows(
        result_df.select("doc_id", "n_chars", "ids", "n_tokens", "decodes_to_text"),
        expected,
    )
    assert preserves_extra_columns(result_df, *EXTRA_COLUMNS)


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_empty_result_leaves_no_intermediate_tables(spark, tmp_path, texts):
    existing_entries = set(list_folder(spark, get_checkpoint_folder(spark)))
    assert run_pipeline(spark, tmp_path, texts).collect() == []
    new_entries = (
        set(list_folder(spark, get_checkpoint_folder(spark))) - existing_entries
    )
    assert {name.rpartition("-")[0] for name in new_entries} <= {
        "corpus-pipeline",
        "sievemill",
    }
