"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Each window is keyed by its anchor (minimizer), the minimum hash of the shorter word n-grams it contains. Identical
   windows have the same anchor, and adjacent windows usually share one, so they are shuffled together as a single run.
2. Each partition counts its anchors in a count-min sketch (Cormode and Muthukrishnan, 2005), and the sketches are
   merged. The sketch never underestimates, so dropping runs with an estimated count of one loses no duplicates.
3. The remaining candidates are grouped by content: first as whole runs, which resolves copied passages in bulk, and
   then, in a second pass over the text, as individual windows for runs that share an anchor but differ in content.

Content is compared by 128-bit hashes. All groupings use partial aggregation followed by a join, which avoids skew:
even a passage that occurs in a third of all documents is never collected in a single task.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sievemill.frames import ensure_parallelism
from sievemill.llm.batches import expand_ranges, flat, map_batches, iter_chunk_slices
from sievemill.llm.columns import (
    DOC_KEY_COLUMNS,
    carried,
    stash_columns,
    document_key,
    let,
    alias_columns,
    evaluate_once,
    restore_columns,
)
from sievemill.llm.groups import join_group_aggregates
from sievemill.llm.rolling import RollingHash
from sievemill.llm.storage import stored
from sievemill.llm.text import (
    WORD_PATTERN,
    hash_elements,
    extract_matches,
    text_or_empty,
)
from sievemill.sources.folders import materialize, temporary_work_folder

_CONTENT_HASH_COLUMNS = ["high", "low"]
_WINDOW_SCHEMA = (
    "order bigint, text_hash bigint, start int, n_windows int, high bigint, low bigint"
)
_RUN_SCHEMA = f"{_WINDOW_SCHEMA}, anchor bigint"
_WORDS_PER_BATCH = 1 << 17


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    sketch_depth: int = 2,
    cells_per_run: float = 8.0,
) -> DataFrame:
    """Add `n_words`, `n_removed`, `kept_spans` and `kept_text` to each row of `docs`.

    A word is removed if it lies in a window of `window_words` words that also occurs in a document with a smaller
    `doc_id`. Words are compared without normalization, and windows are matched against the original input.
    `kept_spans` holds the half-open ranges of retained word positions. `kept_text` holds each retained word with its
    trailing whitespace, or the original text (including null) if nothing is removed. Duplicates within a document or
    between rows with the same id are retained. Null ids sort last. The sketch size affects only performance, never
    the result.
    """
    word_hashes = hash_elements(extract_matches(text_or_empty())).alias("words")
    hashed_docs = ensure_parallelism(docs.select("doc_id", "text")).select(
        *alias_columns(document_key()), word_hashes
    )
    with temporary_work_folder(docs.sparkSession, "window-runs") as folder:
        runs = materialize(
            map_batches(
                hashed_docs,
                functools.partial(_iter_anchor_runs, window_words),
                _RUN_SCHEMA,
            ),
            folder,
        )
        candidates = stored(
            find_duplicate_candidates(runs, "anchor", sketch_depth, cells_per_run),
            "repeated-runs",
        )

    runs_with_bounds = join_group_aggregates(
        candidates, _aggregate_order_bounds(candidates), _CONTENT_HASH_COLUMNS
    )
    ambiguous_anchors = (
        candidates.groupBy("anchor")
        .agg((F.min("high") < F.max("high")).alias("differs"))
        .filter("differs")
    )
    unresolved_runs = join_group_aggregates(
        runs_with_bounds.filter(col("order") == col("first_order")),
        ambiguous_anchors,
        ["anchor"],
        "left_semi",
    )

    keyed_docs = stash_columns(docs, **document_key())
    # Both joins are outer joins and reference every column, so Spark reuses a single shuffle of the documents.
    all_column_refs = array(*(carried(name).isNull() for name in docs.columns)).alias(
        "unused"
    )
    unresolved_word_hashes = when(col("ranges").isNotNull(), word_hashes).alias("words")
    second_pass_docs = _with_ranges(keyed_docs, unresolved_runs).withColumn(
        "text", carried("text")
    )
    second_pass_docs = second_pass_docs.select(
        *DOC_KEY_COLUMNS, "ranges", unresolved_word_hashes, all_column_refs
    )
    windows = map_batches(
        second_pass_docs, functools.partial(_iter_windows, window_words), _WINDOW_SCHEMA
    )
    windows = join_group_aggregates(
        windows,
        _aggregate_order_bounds(windows).filter("first_order < last_order"),
        _CONTENT_HASH_COLUMNS,
    )

    duplicate_runs = (
        runs_with_bounds.drop("anchor")
        .unionByName(windows)
        .filter(col("order") > col("first_order"))
    )
    docs_with_ranges = restore_columns(
        _with_ranges(keyed_docs, duplicate_runs), kept_spans=col("ranges")
    )
    deduplicated = stash_columns(
        docs_with_ranges,
        cut=evaluate_once(_remove_windows(col("kept_spans"), window_words)),
    )
    return restore_columns(
        deduplicated,
        **{
            name: col("cut")[name]
            for name in ("n_words", "n_removed", "kept_spans", "kept_text")
        },
    )


def cut_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Replace `text` with the deduplicated text, and update `n_chars` if that column exists.

    Documents with all words removed are dropped. Documents with no words removed, including empty ones, are unchanged.
    """
    stashed_docs = stash_columns(docs, doc_id=col("doc_id"), text=col("text")).drop(
        carried("text")
    )
    deduplicated = remove_repeated_passages(stashed_docs, window_words)
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("kept_text")).otherwise(carried("n_chars"))
    updated_columns = {"text": col("kept_text"), "n_chars": n_chars}
    retained_docs = deduplicated.filter(
        ~is_changed | (col("n_removed") < col("n_words"))
    )
    return retained_docs.select(
        *(updated_columns.get(name, carried(name)).alias(name) for name in docs.columns)
    )


def find_duplicate_candidates(
    df: DataFrame, key: str, depth: int, cells_per_row: float
) -> DataFrame:
    """Return rows whose key has a count-min estimate of at least two: all duplicates, plus a few false positives.

    The sketch width scales with the row count, so the sketch is sparse and stays distributed: each partition's partial
    aggregate is its local sketch, and the final aggregate merges them cell by cell.
    """
    width = max(1, round(cells_per_row * df.count()))
    cells = [
        pmod(xxhash64(lit(level), key), lit(width)) + level * width
        for level in range(depth)
    ]
    sketch = df.select(explode(array(*cells)).alias("cell")).groupBy("cell").count()
    candidate_cells = stored(
        sketch.filter(col("count") > 1).select("cell"), "crowded-cells"
    )
    for cell in cells:
        df = (
            df.withColumn("cell", cell)
            .join(candidate_cells, "cell", "left_semi")
            .drop("cell")
        )
    return df


def _aggregate_order_bounds(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*_CONTENT_HASH_COLUMNS).agg(
        F.min("order").alias("first_order"), F.max("order").alias("last_order")
    )


def _with_ranges(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each document's sorted window-start `ranges`, or null. A document has fewer ranges than words."""
    ranges = sort_array(collect_set(struct("start", "n_windows"))).alias("ranges")
    return join_group_aggregates(
        docs, runs.groupBy(*DOC_KEY_COLUMNS).agg(ranges), DOC_KEY_COLUMNS, "left"
    )


def _remove_windows(ranges: Column, window_words: int) -> Column:
    """Remove the windows starting in `ranges` from `text`, returning word counts and the retained spans and text."""
    removed_ranges = coalesce(
        ranges, array().cast("array<struct<start: int, n_windows: int>>")
    )
    removed_ends = transform(
        removed_ranges, lambda run: run["start"] + run["n_windows"] + window_words - 1
    )

    def build_result(words: Column) -> Column:
        starts = array_prepend(removed_ends, 0)
        ends = array_append(removed_ranges["start"], size(words))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        spans = F.filter(gaps, lambda gap: gap["start"] < gap["end"])
        kept_indices = flatten(
            transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
        )
        kept_text = array_join(transform(kept_indices, lambda i: words[i]), "")
        n_words = size(words).cast("bigint")
        return struct(
            n_words.alias("n_words"),
            aggregate(
                spans, n_words, lambda acc, span: acc - (span["end"] - span["start"])
            ).alias("n_removed"),
            spans.alias("kept_spans"),
            when(ranges.isNull(), col("text")).otherwise(kept_text).alias("kept_text"),
        )

    return let(extract_matches(text_or_empty(), rf"{WORD_PATTERN}\s*"), build_result)


def _iter_anchor_runs(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor."""
    anchor_words = -(-window_words // 4)
    ngrams_per_window = window_words - anchor_words + 1
    for chunk in _split_batches(batches):
        words, offsets = flat(chunk["words"])
        row_indices, window_starts = expand_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window_words + 1, 0)
        )
        if not len(window_starts):
            continue
        hashers = [RollingHash(words, lane) for lane in (0, 1)]
        anchors = _sliding_min(
            hashers[0].of(np.arange(len(words) - anchor_words + 1), anchor_words),
            ngrams_per_window,
        )[window_starts]
        boundaries = np.flatnonzero(
            np.r_[
                True,
                (anchors[1:] != anchors[:-1]) | (row_indices[1:] != row_indices[:-1]),
                True,
            ]
        )
        # The anchor never changes in periodic text, so cap runs at the number of windows one occurrence can anchor.
        segment_indices, split_indices = expand_ranges(
            np.zeros(len(boundaries) - 1, np.int64),
            -(-np.diff(boundaries) // ngrams_per_window),
        )
        run_starts = boundaries[segment_indices] + split_indices * ngrams_per_window
        run_lengths = np.diff(run_starts, append=len(window_starts))
        run_batch = _build_run_batch(
            chunk,
            offsets,
            hashers,
            row_indices[run_starts],
            window_starts[run_starts],
            run_lengths,
            window_words,
        )
        yield run_batch.append_column("anchor", pa.array(anchors[run_starts]))


def _iter_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window in the documents' `ranges` as a single-window run."""
    for chunk in _split_batches(batch.drop_null() for batch in batches):
        words, offsets = flat(chunk["words"])
        starts, sizes = (
            values.to_numpy() for values in chunk["ranges"].flatten().flatten()
        )
        row_indices = np.repeat(
            np.arange(len(chunk)), chunk["ranges"].value_lengths().to_numpy()
        )
        run_indices, window_starts = expand_ranges(offsets[row_indices] + starts, sizes)
        hashers = [RollingHash(words, lane) for lane in (0, 1)]
        yield _build_run_batch(
            chunk,
            offsets,
            hashers,
            row_indices[run_indices],
            window_starts,
            np.ones_like(window_starts),
            window_words,
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["words"], _WORDS_PER_BATCH)
    )


def _build_run_batch(
    docs: pa.RecordBatch,
    offsets: np.ndarray,
    hashers: list[RollingHash],
    row_indices: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    window_words: int,
) -> pa.RecordBatch:
    """Build the document key, position and content hashes of each run. `starts` are word offsets within the batch."""
    position_columns = {
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "n_windows": n_windows.astype(np.int32),
    }
    hash_columns = {
        name: hasher.of(starts, n_windows + window_words - 1)
        for name, hasher in zip(_CONTENT_HASH_COLUMNS, hashers)
    }
    return pa.record_batch(
        {name: docs[name].take(row_indices) for name in DOC_KEY_COLUMNS}
        | position_columns
        | hash_columns
    )


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
