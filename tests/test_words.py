"""Tests for exact and approximate word counts."""

from collections import Counter

from sievemill.frames import create_local_df
from sievemill.operators import words
from sievemill.plans.words import count_words_in_files
from tests.support import assert_rows, collect_sorted, write_files


def test_word_counts_are_exact_and_written_in_descending_order(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": "b B b\n\nb  a,\ta \n"})
    top_words = count_words_in_files(spark, input_dir, str(tmp_path / "out"), n_shown=3)
    assert top_words == [(1, "", 3), (2, "b", 3), (3, "B", 1)]
    parts = [
        part.read_text().splitlines()
        for part in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert {lines[0] for lines in parts} == {"word,count"}
    assert [line for lines in parts for line in lines[1:]] == [
        '"",3',
        "b,3",
        "B,1",
        '"a,\ta",1',
    ]


def test_top_words_breaks_ties_by_code_point(spark):
    documents = create_local_df(
        spark, [("\U0001f600 ～\r\n",), ("",), (None,)], "text string"
    )
    top_words = words.top_words(words.word_counts(words.explode_lines(documents)))
    assert_rows(top_words, [(1, "～", 1), (2, "\U0001f600", 1)])


def test_frequent_word_counts_stay_within_error_bounds_when_sketch_overflows(spark):
    lines = spark.range(100_000, numPartitions=3).selectExpr(
        "concat('once', id, ' w', int(sqrt(id % 50000))) AS line"
    )
    true_counts = Counter(
        word for (line,) in collect_sorted(lines) for word in line.split(" ")
    )
    estimates = {
        word: count
        for word, count, total in collect_sorted(words.frequent_words(lines))
        if total == 200_000
    }
    assert {
        word for word, count in true_counts.items() if count >= 200
    } <= estimates.keys()
    assert all(
        true_counts[word] >= 100 and abs(true_counts[word] - count) <= 100
        for word, count in estimates.items()
    )
