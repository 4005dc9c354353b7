"""Token id storage: Arrow files of fixed-length sequences with zero-copy random access for training.

Each file is an Arrow stream with a footer that indexes its batches. Each row is one sequence, with the fixed-size lists
`input_ids` and `attention_mask`, and the `documents` that start in it. Documents can span sequences but not files, so
only a file's last sequence is padded. The folder's manifest lists the files and their offsets in the corpus.
"""

import bisect
import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from sievemill.llm.batches import (
    build_binary_array,
    flat,
    flatten_bytes,
    build_list_array,
    map_batches,
    sizes_to_offsets,
    iter_chunk_slices,
)
from sievemill.llm.pieces import PreTokenizer, TokenizerFile, kind_in_tokenizers
from sievemill.llm.storage import MANIFEST, new_task_file, open_file, repartition_files
from sievemill.llm.text import valid_utf8_text
from sievemill.sources.folders import (
    exists,
    materialize,
    qualify_path,
    temporary_work_folder,
)

_MANIFEST_SCHEMA = (
    "file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
_TOKENS_PER_BATCH = 1 << 20
_BYTES_PER_BATCH = 4 << 20
_MAX_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 24,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    Returns the manifest: each `file` with its counts and `start`, its token offset in the corpus. Null text is treated
    as empty and produces only `end_id`; invalid UTF-8 is replaced by U+FFFD. Rows with the same `doc_id` are all
    written, ordered by text hash, and null ids sort last. Other columns are not stored. Token ids are stored as 16-bit
    integers if the vocabulary fits.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = spark.sparkContext.broadcast(
        TokenEncoder(TokenizerFile.read(tokenizer_path), end_id)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, documents in enumerate(
            _encode_file_batches(batches, encoder.value, tokens_per_file)
        ):
            sequences = _pack_sequences(documents, sequence_length)
            with new_task_file(folder, file_index, ".arrow") as (file_name, stream):
                with pa.ipc.new_file(stream, sequences.schema) as writer:
                    writer.write_table(
                        sequences, max(1, _TOKENS_PER_BATCH // sequence_length)
                    )
            n_tokens = len(documents["ids"].flatten())
            counts = {
                "n_documents": [len(documents)],
                "n_tokens": [n_tokens],
                "n_sequences": [len(sequences)],
            }
            yield pa.record_batch({"file": [file_name]} | counts)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    file_stats = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    with temporary_work_folder(spark, "token-file-list") as work_folder:
        # File names sort in corpus order, and this unpartitioned window has only one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        return materialize(
            materialize(file_stats, work_folder).withColumn("start", start),
            f"{folder}/{MANIFEST}",
        )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian uint32 values)."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_file(f"{folder}/{entry['file']}") as source:
                sequences = pa.ipc.open_file(source).read_all()
                ids = pc.list_flatten(sequences["input_ids"]).filter(
                    pc.list_flatten(sequences["attention_mask"])
                )
                doc_ids, _, sizes = (
                    pc.list_flatten(sequences["documents"]).combine_chunks().flatten()
                )
                offsets = sizes_to_offsets(sizes.to_numpy())
                documents = build_list_array(ids.combine_chunks(), offsets)
                for chunk_slice in iter_chunk_slices(documents, _TOKENS_PER_BATCH):
                    chunk_ids, chunk_offsets = flat(documents[chunk_slice])
                    packed_ids = build_binary_array(
                        chunk_ids.astype("<u4").view(np.uint8), 4 * chunk_offsets
                    )
                    metadata = {
                        "doc_id": doc_ids[chunk_slice],
                        "start": entry["start"] + offsets[chunk_slice],
                        "n_tokens": sizes[chunk_slice],
                    }
                    yield pa.record_batch(metadata | {"ids": packed_ids})

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/{MANIFEST}"
    )
    return map_batches(
        repartition_files(manifest),
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFileReader:
    """Random-access reader for the training sequences in one token file. Does not require a Spark session."""

    def __init__(self, uri: str):
        self._reader = pa.ipc.open_file(open_file(uri))
        n_batches = self._reader.num_record_batches
        self._batch_rows = self._reader.get_batch(0).num_rows
        self._n_rows = (n_batches - 1) * self._batch_rows + self._reader.get_batch(
            n_batches - 1
        ).num_rows

    def __len__(self) -> int:
        return self._n_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. For local files, both are memory-mapped views."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class TokenEncoder:
    """Worker-side wrapper around the tokenizers library.

    A byte-level BPE tokenizer encodes each pre-tokenized piece independently, so pieces are deduplicated before
    encoding and the results are stored in a bounded cache. Other tokenizers encode the full text.
    """

    def __init__(self, file: TokenizerFile, end_id: int):
        self._file, self._end_id = file, end_id
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._file.content)

    @functools.cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(kind_in_tokenizers)

    @functools.cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(self._end_id, *vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, with `end_id` appended."""
        needs_fallback = self._file.holds_special(texts) | (not self._file.is_piecewise)
        fallback_ids = pa.array(
            [
                self._ask_library(text)
                for text in texts.filter(needs_fallback).to_pylist()
            ],
            self._ids.type,
        )
        encoded = pa.concat_arrays(
            [self._encode_piecewise(texts.filter(~needs_fallback)), fallback_ids]
        )
        ids, offsets = flat(
            encoded.take(np.argsort(np.argsort(needs_fallback, kind="stable")))
        )
        id_type = np.uint16 if len(self._token_bytes) <= 1 << 16 else np.uint32
        return build_list_array(
            np.insert(ids.astype(id_type), offsets[1:], self._end_id),
            offsets + np.arange(len(offsets)),
        )

    def _encode_piecewise(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = self._splitter.split(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_hit_mask = pc.is_in(self._pieces, dict_encoded.dictionary)
        cached_pieces = self._pieces.filter(cache_hit_mask)
        cached_ids = self._ids.filter(cache_hit_mask)
        new_pieces = dict_encoded.dictionary.filter(
            pc.invert(pc.is_in(dict_encoded.dictionary, cached_pieces))
        )
        new_ids = self._encode_pieces(new_pieces)
        if self._pieces.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, new_pieces]
            ), pa.concat_arrays([self._ids, new_ids])

        lookup_indices = pc.index_in(
            dict_encoded.dictionary, pa.concat_arrays([cached_pieces, new_pieces])
        ).take(dict_encoded.indices)
        ids, id_offsets = flat(
            pa.concat_arrays([cached_ids, new_ids]).take(lookup_indices)
        )
        return build_list_array(ids, id_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        piece_batches = itertools.batched(
            pieces.cast(pa.string()).to_numpy(zero_copy_only=False), _PIECES_PER_CALL
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(map(self._ask_library, piece_batches)),
            np.uint32,
        )
        return build_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), flatten_bytes(pieces)[1]
            ),
        )

    def _ask_library(self, text: str | tuple[str, ...]) -> list[int]:
        is_pretokenized = isinstance(text, tuple)
        return self._tokenizer.encode_batch_fast(
            [list(text) if is_pretokenized else text], is_pretokenized, False
        )[0].ids


def _encode_file_batches(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of `doc_id` and `ids` per output file, ending with the document that reaches `max_tokens`."""
    buffer, n_buffered_tokens = [], 0
    for texts in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], _BYTES_PER_BATCH)
    ):
        documents = pa.record_batch(
            {"doc_id": texts["doc_id"], "ids": encoder.encode(texts["text"])}
        )
        while len(documents):
            cumulative_tokens = n_buffered_tokens + np.cumsum(
                documents["ids"].value_lengths().to_numpy()
            )
            n_docs = min(
                bisect.bisect_left(cumulative_tokens, max_tokens) + 1, len(documents)
            )
            buffer = [*buffer, documents[:n_docs]]
            n_buffered_tokens = cumulative_tokens[n_docs - 1]
            documents = documents[n_docs:]
            if n_buffered_tokens >= max_tokens:
                file_batch = pa.concat_batches(buffer)
                buffer = []
                n_buffered_tokens = 0
                yield file_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_sequences(documents: pa.RecordBatch, sequence_length: int) -> pa.Table:
    ids, offsets = flat(documents["ids"])
    padding = (0, -len(ids) % sequence_length)
    sequence_indices, offsets_in_sequence = np.divmod(offsets[:-1], sequence_length)
    fields = {
        "doc_id": documents["doc_id"],
        "offset": offsets_in_sequence,
        "n_tokens": np.diff(offsets),
    }
    doc_metadata = pa.StructArray.from_arrays(fields.values(), list(fields))
    input_ids = pa.FixedSizeListArray.from_arrays(np.pad(ids, padding), sequence_length)
    return pa.table(
        {
            "input_ids": input_ids,
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), sequence_length
            ),
            "documents": build_list_array(
                doc_metadata,
                np.searchsorted(sequence_indices, np.arange(len(input_ids) + 1)),
            ),
        }
    )
