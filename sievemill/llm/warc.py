"""Write pages to WARC archives with payload deduplication, and recover valid records from corrupt files."""

import hashlib
import io
import itertools
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievemill.frames import ensure_parallelism
from sievemill.llm.batches import map_batches, iter_chunk_slices
from sievemill.llm.storage import (
    MANIFEST,
    new_task_file,
    open_file,
    repartition_files,
    stored,
)
from sievemill.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    labelled,
    recover_records,
    parse_sha1_digest,
)
from sievemill.sources.folders import exists, materialize, qualify_path

GAP = "gap"

_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
_ENTRY_SCHEMA = """file string, offset bigint, record_type string, record_id string, url string, page_id bigint,
    payload binary, payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string,
    gap_bytes bigint, gap_reason string"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 4096


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    compression: int | None = 3,
    bytes_per_file: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory and return the file manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is written as a response
    and its duplicates as revisit records. Rows that share that ID are all responses, and null IDs sort lowest. Null
    HTML becomes an empty payload, a null ID or URL omits its header, and invalid URI characters are percent-encoded.
    Other columns are not stored. `compression` is the per-record gzip level, or None for uncompressed files.
    """
    spark = pages_df.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} already holds an archive")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(batch["payload"], _BYTES_PER_BATCH)
        )
        records = (
            _encode_page_record(page, output_dir, date, compression)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            with new_task_file(
                output_dir, file_index, ".warc" if compression is None else ".warc.gz"
            ) as (name, stream):
                n_records, n_bytes = 1, stream.write(first_record)
                while n_bytes < bytes_per_file and (record := next(records, None)):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    return materialize(
        map_batches(
            _with_revisit_targets(pages_df, min_revisit_bytes),
            write_partition,
            _MANIFEST_SCHEMA,
        ),
        f"{output_dir}/{MANIFEST}",
    )


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read WARC archives into one row per valid record and one "gap" `record_type` row per corrupt byte range.

    `path` is a directory written by `write_warc`, or a file, directory or glob of uncompressed or gzipped archives.
    A record is valid if its gzip member, headers, length and SHA-1 digests pass validation. Gap rows report `file`,
    `offset`, `gap_bytes` and `gap_reason`; records larger than `max_record_bytes` are also reported as gaps. Revisit
    records have no `payload`, but carry the original payload's size and digest. Each file is streamed by one task.
    """
    if exists(spark, f"{path}/{MANIFEST}"):
        manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST}")
        files_df = manifest_df.select(
            concat(lit(f"{qualify_path(spark, path)}/"), "file").alias("path")
        )
    else:
        files_df = spark.read.format("binaryFile").load(path).select("path")
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(open_file(uri), _BYTES_PER_BATCH) as stream:
                for entry in recover_records(stream, max_record_bytes):
                    rows.append(
                        {"file": uri, "offset": entry.offset}
                        | _extract_entry_fields(entry)
                    )
                    n_bytes += len(rows[-1].get("payload", b""))
                    if n_bytes >= _BYTES_PER_BATCH or len(rows) >= _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(repartition_files(files_df), read_partition, _ENTRY_SCHEMA)


def _with_revisit_targets(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with `payload`, `digest` and, for duplicates, the `original` page ID that the revisit refers to."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    df = ensure_parallelism(
        pages_df.select(col("page_id").cast("bigint"), url, payload.alias("payload"))
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    df = df.withColumns(
        {"content": unhex(sha2("payload", 256)), "digest": unhex(sha1("payload"))}
    )
    grouped = df.where(length("payload") >= min_bytes).groupBy("content")
    duplicates_df = (
        grouped.agg(F.max("page_id").alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    joined_df = df.join(
        stored(duplicates_df, "repeated-payloads"), "content", "left"
    ).drop("content")
    return joined_df.withColumn("original", nullif("original", "page_id"))


def _encode_page_record(
    page: dict, archive_path: str, date: str, compression: int | None
) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive_path}#{page_id}-{page['digest'].hex()}').urn}>"

    payload = page["payload"]
    original_id = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and quote(page["url"], safe=string.punctuation).replace("WARC/1.", "WARC/1%2E"),
        "WARC-Payload-Digest": labelled(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is None:
        return encode_record(headers, http_headers.encode() + payload, compression)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id),
        "Refers-To-Page-ID": original_id,
        "Payload-Length": len(payload),
    }
    return encode_record(headers, http_headers.encode(), compression)


def _extract_entry_fields(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {
            "record_type": GAP,
            "gap_bytes": entry.length,
            "gap_reason": entry.reason,
        }
    get_header = entry.headers.get
    fields = {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "page_id": _parse_int64(get_header("page-id")),
    }
    if get_header("warc-type") != "revisit":
        digest = hashlib.sha1(entry.payload).hexdigest()
        return fields | {
            "payload": entry.payload,
            "payload_bytes": len(entry.payload),
            "payload_digest": digest,
        }
    return fields | {
        "payload_bytes": _parse_int64(get_header("payload-length")),
        "payload_digest": (
            parse_sha1_digest(get_header("warc-payload-digest")) or b""
        ).hex()
        or None,
        "refers_to": _parse_int64(get_header("refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None for invalid or out-of-range input."""
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )
