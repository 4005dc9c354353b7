"""Test WARC round trips and recovery from intentionally corrupted archives."""

import gzip
import hashlib
import io
import itertools

import pytest

from sievemill.frames import create_local_df
from sievemill.llm import queries
from sievemill.llm.queries_sql import WARC_ROUND_TRIP
from sievemill.llm.warc import read_warc, write_warc
from sievemill.llm.warc_format import Gap, Record, encode_record, recover_records
from tests.llm.corpus import random_text, with_extra_columns
from tests.support import assert_matches_sql, assert_rows, write_files

PAGE_SCHEMA = "page_id bigint, url string, html string"


def encode_records(payloads: list[bytes], compression: int | None) -> list[bytes]:
    return [
        encode_record({"WARC-Type": "resource"}, payload, compression)
        for payload in payloads
    ]


def saved(content: bytes) -> list[bytes | tuple[int, int]]:
    entries = recover_records(io.BytesIO(content), max_record_bytes=1 << 20)
    return [
        entry.payload if isinstance(entry, Record) else (entry.offset, entry.length)
        for entry in entries
    ]


@pytest.mark.parametrize("compression", [None, 3])
def test_round_trip_stores_large_duplicates_as_revisit_records(
    spark, tmp_path, compression
):
    large = "é" * 500
    small = "x" * 999
    nested = encode_records([b"inner"], None)[0].decode()
    responses = [
        (9, large),
        (9, large),
        (4, small),
        (5, small),
        (6, None),
        (7, ""),
        (8, nested),
    ]
    responses += [(-1, random_text(0, 99_999))]
    revisits = [(1, large), (1, large), (None, large)]
    urls = itertools.cycle(
        [
            "http://a.example/WARC/1.1",
            None,
            "http://b.example/é \r\nWARC-Type: revisit",
            "",
        ]
    )
    rows = [
        (page_id, url, html) for (page_id, html), url in zip(responses + revisits, urls)
    ]
    pages_df = with_extra_columns(
        create_local_df(spark, rows, PAGE_SCHEMA), "payload", "original"
    )
    folder = str(tmp_path / "a b")

    manifest = write_warc(
        pages_df, folder, compression=compression, bytes_per_file=600
    ).collect()
    assert sum(file.n_records for file in manifest) == len(rows)
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha1(payload).hexdigest(),
        )
        + (
            ("revisit", 9, None)
            if (page_id, html) in revisits
            else ("response", None, payload)
        )
        for page_id, _, html in rows
    ]
    entries_df = read_warc(spark, folder)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows(entries_df.select(columns), expected)
    references = entries_df.select("page_id", "record_id", "refers_to_record").collect()
    assert {row[2] for row in references} == {None} | {
        row.record_id for row in references if row.page_id == 9
    }


@pytest.mark.parametrize("compression", [None, 6])
def test_truncated_or_corrupted_record_yields_single_gap(compression):
    payloads = [random_text(seed, 30).encode() for seed in range(3)]
    first, middle, last = encode_records(payloads, compression)
    flip_offsets = (
        range(10, len(middle))
        if compression
        else range(middle.index(payloads[1]), len(middle))
    )
    flipped = [
        middle[:i] + bytes([middle[i] ^ 0xFF]) + middle[i + 1 :] for i in flip_offsets
    ]
    for corrupted in flipped + [middle[:i] for i in range(1, len(middle))]:
        assert saved(first + corrupted + last) == [
            payloads[0],
            (len(first), len(corrupted)),
            payloads[2],
        ]


def test_handles_spurious_markers_oversized_records_and_multi_record_gzip_members():
    uncompressed = encode_records([b"one", b"two"], None)
    junk = b"\x00" * 9000 + b"\x1f\x8b\x08 WARC/1.0\r\nno header\r\n"
    assert saved(junk + gzip.compress(b"".join(uncompressed))) == [
        (0, len(junk)),
        b"one",
        b"two",
    ]
    assert saved(uncompressed[0] + uncompressed[1][:-1]) == [
        b"one",
        (len(uncompressed[0]), len(uncompressed[1]) - 1),
    ]
    assert list(recover_records(io.BytesIO(uncompressed[0]), max_record_bytes=2)) == [
        Gap(0, len(uncompressed[0]), "longer than 2 bytes")
    ]


def test_reports_gaps_in_external_files_as_rows(spark, tmp_path):
    first, second, third = encode_records([b"one", b"two", b"three"], 6)
    files = {
        "a b.warc.gz": first + second[:-9] + third,
        "junk.warc": b"no archive",
        "empty.warc": b"",
    }
    entries_df = read_warc(spark, write_files(tmp_path, files))
    actual_df = entries_df.selectExpr(
        "substring_index(file, '/', -1)",
        "offset",
        "record_type",
        "payload",
        "gap_bytes",
    )
    expected = [
        ("a b.warc.gz", 0, "resource", b"one", None),
        ("a b.warc.gz", len(first), "gap", None, len(second) - 9),
        ("a b.warc.gz", len(first) + len(second) - 9, "resource", b"three", None),
        ("junk.warc", 0, "gap", None, 10),
    ]
    assert_rows(actual_df, expected)


def test_writes_empty_table_and_refuses_to_overwrite(spark, tmp_path):
    write_warc(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_query_matches_sql(spark, tables):
    assert_matches_sql(queries.warc_round_trip(spark, tables), WARC_ROUND_TRIP, tables)
