"""Test language identification accuracy on held-out texts."""

import random
import zlib

import pytest

from sievemill.frames import create_local_df
from sievemill.llm import queries
from sievemill.llm.language_id import LanguageModel, filter_identified_languages
from tests.llm.corpus import documents, preserves_extra_columns, with_extra_columns
from tests.support import assert_rows, read_pandas_table

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages labelled with real codes. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "da": "sk en er og ha vi ør ej",
    "nb": "sk en er og ha vi kj ei",
    "sv": "sk en er og ha vi ör ck",
    "es": "la de co mi ta ra ña ll",
    "pt": "la de co mi ta ra ão lh",
    "xx": "да не ко ми жу ры",
}


def generate_text(language: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def noise_texts() -> list[str]:
    # Synthetic noise: random Cyrillic, Han, Latin and hexadecimal characters.
    alphabets = [
        [*map(chr, range(*bounds))]
        for bounds in ((0x430, 0x450), (0x4E00, 0x9FA0), (0x61, 0x7B))
    ]
    rng = random.Random(0)
    return [
        " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(150))
        for alphabet in [*alphabets, "0123456789abcdef"] * 10
    ]


@pytest.fixture(scope="module")
def language_model(spark) -> LanguageModel:
    rows = [
        (i, generate_text(language, i), language)
        for language in SYLLABLES
        for i in range(60)
    ]
    rows += [rows[0]] * 200 + [
        (None, None, "fi"),
        (1, "123", "et"),
        (2, "unlabelled", None),
    ]
    return LanguageModel.fit(
        with_extra_columns(create_local_df(spark, rows, SCHEMA), "hash", "rank"),
        texts_per_class=40,
    )


def test_predicts_family_then_language_within_family(spark, language_model):
    assert {
        family: len(pairwise_model.weights)
        for family, pairwise_model in language_model.within.items()
    } == {
        "germanic": 3,
        "romance": 1,
        "xx": 0,
    }
    rows = [
        (i, generate_text(language, i), language)
        for language in SYLLABLES
        for i in range(100, 130)
    ]
    predictions = language_model.predict(
        create_local_df(spark, rows, SCHEMA)
    ).toPandas()
    assert (
        predictions.lang == predictions.lang_pred
    ).all() and predictions.score.between(0.5, 1).all()
    assert set(predictions.family[predictions.lang == "pt"]) == {"romance"}


def test_scores_full_text_and_marks_texts_without_letters_undetermined(
    spark, language_model
):
    long_text = (
        generate_text("sv", 0, 2000) + " " + generate_text("es", 0, 100_000).upper()
    )
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "12 + 3 🙂"),
        (None, generate_text("xx", 0)),
        (None, generate_text("xx", 0)),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "verdict", "score", "family")
    predictions_df = language_model.predict(docs_df)
    expected = [
        (1, "es"),
        (2, "und"),
        (3, "und"),
        (4, "und"),
        (None, "xx"),
        (None, "xx"),
    ]
    assert_rows(predictions_df.select("doc_id", "lang_pred"), expected)
    assert_rows(
        predictions_df.where("lang_pred = 'und'").select("score", "family"),
        [(0.0, None)] * 3,
    )

    filtered_df = filter_identified_languages(docs_df, language_model)
    assert filtered_df.columns == docs_df.columns and preserves_extra_columns(
        filtered_df, "verdict", "score", "family"
    )
    assert_rows(filtered_df.select("doc_id"), [(1,), (None,), (None,)])


def test_rejects_text_in_unknown_script(spark, language_model):
    assert (
        filter_identified_languages(
            documents(spark, [(1, "語")]), language_model
        ).count()
        == 0
    )


@pytest.mark.parametrize("languages", [["da"], ["da", "es"], ["da", "sv", "es", "pt"]])
def test_rejects_long_noise_and_keeps_short_or_mixed_clean_texts(spark, languages):
    rows = [
        (i, generate_text(language, i), language)
        for language in languages
        for i in range(60)
    ]
    model = LanguageModel.fit(create_local_df(spark, rows, SCHEMA))
    noise = noise_texts()
    clean = [
        generate_text(language, seed, n)
        for language in languages
        for seed in range(100, 105)
        for n in (1, 2, 5, 150)
    ]
    clean.append(
        f"{generate_text(languages[0], 100, 90)} {generate_text(languages[-1], 100, 60)}"
    )
    clean += [f"{generate_text('da', 100, 150)} {text[:100]}" for text in noise[:4]]
    filtered_df = filter_identified_languages(
        documents(spark, list(enumerate(clean + noise))), model
    )
    assert sorted(
        doc_id for (doc_id,) in filtered_df.select("doc_id").collect()
    ) == list(range(len(clean)))


@pytest.mark.parametrize(("labels", "answer"), [([], "und"), (["de"], "de")])
def test_handles_fewer_than_two_languages(spark, labels, answer):
    model = LanguageModel.fit(
        create_local_df(spark, [(1, "text", label) for label in labels], SCHEMA)
    )
    docs_df = documents(spark, [(1, "word"), (2, "?")])
    assert_rows(
        model.predict(docs_df).select("doc_id", "lang_pred"), [(1, answer), (2, "und")]
    )
    assert_rows(filter_identified_languages(docs_df, model), [(1, "word")])
    assert model.predict(documents(spark, [])).collect() == []


def test_standard_table_profiles_reject_noise_but_no_training_documents(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    model = LanguageModel.fit(docs_df)
    assert (
        filter_identified_languages(
            documents(spark, list(enumerate(noise_texts()))), model
        ).count()
        == 0
    )
    assert (
        filter_identified_languages(docs_df, model).count()
        == model.predict(docs_df).where("score >= 0.3").count()
    )


def test_held_out_accuracy_on_standard_table(spark, tables):
    result = (
        queries.language_id(spark, tables)
        .toPandas()
        .merge(read_pandas_table(tables, "documents"), validate="1:1")
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].dropna(subset=["lang", "text"])
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() >= 0.98 and result.score.between(0, 1).all()
