"""Convert raw documents to token ids: language identification, near-duplicate removal, substring deduplication,
benchmark decontamination and tokenization.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the standard tables. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from sievemill.llm import bpe
from sievemill.llm.decontamination import drop_contaminated
from sievemill.llm.language_id import LanguageModel, filter_identified_languages
from sievemill.llm.pieces import resolve_tokenizer_path
from sievemill.llm.simhash import drop_near_duplicates
from sievemill.llm.storage import temporary_tables
from sievemill.llm.substring_dedup import cut_repeated_passages
from sievemill.queries.inputs import read
from sievemill.sources.folders import materialize, new_work_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents whose language it cannot identify."""
    return filter_identified_languages(docs, LanguageModel.fit(docs))


def drop_simhash_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents with no words left."""
    return cut_repeated_passages(docs, window_words=50)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), shingle_words=5, min_containment=0.8
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its token `ids` and `n_tokens`, and flag whether the ids decode to the original text."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    round_trips = vocabulary.decode(col("ids")) == coalesce(
        col("text").cast("binary"), lit(b"")
    )
    encoded_df = bpe.encode(docs, vocabulary)
    return encoded_df.withColumns(
        {"n_tokens": size("ids").cast("bigint"), "decodes_to_text": round_trips}
    ).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_simhash_duplicates),
    ("substring_dedup", cut_repeated_substrings),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared work directory."""
    docs = read(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
