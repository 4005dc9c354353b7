"""Test token file round trips against the tokenizers library."""

import shutil
import zlib

import numpy as np
import pytest

from sievemill.llm import queries
from sievemill.llm.pieces import resolve_tokenizer_path
from sievemill.llm.token_files import (
    TokenFileReader,
    read_token_documents,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    json_tokenizer,
    random_mixed_texts,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, read_pandas_table, session_settings


def expected_stored_rows(
    rows: list[tuple], tokenizer_name: str = "byte_bpe_50k.json", end_id: int = 0
) -> list[tuple]:
    """Return the rows expected when reading the token files back. The input rows must already be sorted."""
    result, offset = [], 0
    for doc_id, text in rows:
        ids = np.array(
            [
                *json_tokenizer(tokenizer_name)
                .encode(text or "", add_special_tokens=False)
                .ids,
                end_id,
            ],
            "<u4",
        )
        result.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    return result


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_round_trip_preserves_document_and_sequence_order(
    spark, tmp_path, name, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        "! holds id zero !",
        random_text(0, 30_000),
        *random_mixed_texts(200),
    ]
    rows = [*enumerate(texts, -5), (900, "twice"), (900, "twice"), (None, "no id")]
    docs_df = with_extra_columns(documents(spark, rows[::-1]), "ids", "start")
    folder = tmp_path / "token files"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            docs_df,
            str(folder),
            resolve_tokenizer_path(name),
            end_id,
            64,
            tokens_per_file=1000,
        )
    files = sorted(manifest_df.collect())
    expected = expected_stored_rows(rows, name, end_id)
    # Simulate an orphan file left by a lost executor.
    shutil.copy(folder / files[0].file, folder / "part-000000-0000-lost.arrow")
    assert len(files) > 8
    assert_rows(read_token_documents(spark, str(folder)), expected)

    token_chunks = []
    for file in files:
        sequences = TokenFileReader(str(folder / file.file))
        assert len(sequences) == file.n_sequences == -(-file.n_tokens // 64)
        for ids, mask in sequences:
            assert (
                len(ids) == len(mask) == 64
                and not ids.flags.owndata
                and not ids.flags.writeable
            )
            token_chunks.append(
                ids[mask.to_numpy(zero_copy_only=False)].astype("<u4").tobytes()
            )
    assert b"".join(token_chunks) == b"".join(row[3] for row in expected)


def test_writes_empty_table_and_refuses_to_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    assert (
        write_token_files(*args).count()
        == read_token_documents(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_query_matches_reference_on_standard_table(spark, tables):
    rows = sorted(
        read_pandas_table(tables, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    assert_rows(
        queries.token_files(spark, tables),
        [(*row[:3], zlib.crc32(row[3])) for row in expected_stored_rows(rows)],
    )
