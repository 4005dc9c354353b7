"""Predefined queries that each apply one operator to a full standard table and return per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    greatest,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    when,
)

from sievemill.llm import bpe
from sievemill.llm.decontamination import find_contamination
from sievemill.llm.embedding_dedup import find_embedding_groups
from sievemill.llm.language_id import LanguageModel
from sievemill.llm.pieces import resolve_tokenizer_path
from sievemill.llm.simhash import find_simhash_groups
from sievemill.llm.substring_dedup import remove_repeated_passages
from sievemill.llm.text import extract_matches
from sievemill.llm.token_counts import count_tokens
from sievemill.llm.token_files import read_token_documents, write_token_files
from sievemill.llm.url_filter import ALLOW, BLOCK, Reputation, Rule, filter_urls
from sievemill.llm.warc import GAP, read_warc, write_warc
from sievemill.queries.inputs import read
from sievemill.sources.folders import new_work_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read(spark, tables, "documents").select("doc_id", "text")
    )
    remaining_text = array_join(extract_matches(coalesce("kept_text", lit(""))), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group, and whether it is the representative."""
    return find_embedding_groups(read(spark, tables, "embeddings"), min_cosine=0.95)


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    folder = new_work_folder(spark, "token-files")
    write_token_files(
        read(spark, tables, "documents"),
        folder,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    tokenized_df = read_token_documents(spark, folder)
    return tokenized_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy.

    Documents with a null id are excluded from both the training set and the held-out set.
    """
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, tables, "documents")
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "family",
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return whether each page is allowed. For reputation, a page is bad if its id is labelled toxic or low quality."""
    pages_df = read(spark, tables, "pages").select("page_id", "url")
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    labels_df = (
        read(spark, tables, "labels")
        .groupBy(col("doc_id").alias("page_id"))
        .agg(F.max(is_bad).alias("is_bad"))
    )
    return filter_urls(
        pages_df, URL_RULES, Reputation.fit(pages_df.join(labels_df, "page_id"))
    ).drop("url")


def simhash_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups_df = find_simhash_groups(
        read(spark, tables, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode(
        read(spark, tables, "documents").select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join("ids", " "), 256).alias("ids_sha256"),
        sha2(vocabulary.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contaminated documents and the benchmark items each one contains."""
    return find_contamination(
        read(spark, tables, "documents"), read(spark, tables, "benchmark")
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return count_tokens(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), limit=512
    ).drop("text")


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files and read the records back. The files are new, so corruption raises an error."""
    folder = new_work_folder(spark, "warc")
    write_warc(read(spark, tables, "pages"), folder, min_revisit_bytes=1000)
    corruption_error = raise_error(
        format_string("%s is damaged at byte %d: %s", "file", "offset", "gap_reason")
    )
    record_type = (
        when(col("record_type") == GAP, corruption_error)
        .otherwise(col("record_type"))
        .alias("record_type")
    )
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", record_type, "refers_to"
    )
