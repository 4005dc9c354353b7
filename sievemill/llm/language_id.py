"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs over hashed byte n-grams. The SVM for two similar languages is trained on only
those two, so its weights focus on the features that distinguish them.

A one-vs-one classifier predicts a class even for noise, so each language also has an n-gram profile that is used to
detect out-of-distribution texts.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    row_number,
    when,
    xxhash64,
)

from sievemill.frames import create_local_df, ensure_parallelism
from sievemill.functions.literals import map_literal
from sievemill.llm.batches import (
    flatten_bytes,
    map_groups,
    make_chunked_udf,
    iter_chunk_slices,
)
from sievemill.llm.columns import stash_columns, evaluate_once, restore_columns
from sievemill.llm.text import valid_utf8_text, text_or_empty
from sievemill.sources.folders import materialize, temporary_work_folder

UNDETERMINED = "und"
# ISO 639-1 codes grouped by language family. An unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}
MAX_CLASSIFIERS = 4096

_FEATURE_BITS = 13
_NGRAM_SIZES = (2, 3, 4)
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = 2654435761
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)
_BYTES_AT_ONCE, _ROWS_AT_ONCE = 1 << 17, 256
_BYTES_PER_BATCH = 1 << 19
_EXCERPT_CHARS = 40
_COST, _EPOCHS = 1.0, 12
# Sigmoid slope, chosen so that a text on an SVM's margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
# Candidate weights of uniform noise for smoothing a profile. Smaller samples need more smoothing.
_NOISE_SHARES = (0.01, 0.03, 0.1, 0.3, 0.6, 1.0)
# Names, numbers and quotations lower a text's fit score, so only this fraction of the median score is required.
_TYPICAL_FIT_RATIO = 0.25
# The mixture has a stricter threshold: random letters fit it better than any single language, and multilingual
# texts still pass.
_MIXTURE_FIT_RATIO = 0.75
_STANDARD_ERRORS = 3.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per class pair, in `itertools.combinations` order. The first class of a pair is positive."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(self.classes), len(features)))
        min_confidences = np.ones((len(self.classes), len(features)))
        confidences = (
            1
            + np.tanh(
                _CONFIDENCE_SLOPE / 2 * (self.weights @ features.T).astype(np.float64)
            )
        ) / 2
        for pair, confidence in zip(
            itertools.combinations(range(len(self.classes)), 2), confidences
        ):
            for class_idx, class_confidence in zip(pair, (confidence, 1 - confidence)):
                votes[class_idx] += class_confidence > 0.5
                min_confidences[class_idx] = np.minimum(
                    min_confidences[class_idx], class_confidence
                )
        predicted_idx = (votes + min_confidences / 2).argmax(axis=0)
        return (
            np.array(self.classes, object)[predicted_idx],
            min_confidences[predicted_idx, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """Log odds of each hashed n-gram against noise, with one row per language and a final row for their mixture.

    A text's fit score is the mean log odds of its n-grams. The score thresholds (`bars`) and per-n-gram standard
    `deviations` are estimated from held-out texts. `unproven` lists the languages with too few texts to be
    distinguished from noise.
    """

    log_odds: np.ndarray
    bars: np.ndarray
    deviations: np.ndarray
    unproven: tuple[str, ...]

    def admit(
        self, features: np.ndarray, n_bytes: np.ndarray, languages: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that match any profile or whose language is `unproven`.

        Shorter texts have noisier scores, so they get a wider tolerance below the threshold.
        """
        tolerance = (
            _STANDARD_ERRORS
            * self.deviations
            / np.sqrt(np.maximum(n_bytes, 1))[:, None]
        )
        meets_threshold = np.square(features) @ self.log_odds.T + tolerance >= self.bars
        return (meets_threshold & (self.bars > 0)).any(axis=1) | np.isin(
            languages, self.unproven
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier, one language classifier per family, and n-gram profiles."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]
    profiles: LanguageProfiles

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_class: int = 500,
        families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
    ) -> "LanguageModel":
        """Train on the `text` and `lang` columns, ignoring duplicates, unlabelled rows and texts without letters.

        Each SVM is trained in its own task on at most `texts_per_class` texts per class, selected by smallest hash.
        No other sampling is applied, and the sample does not depend on how the input is partitioned.
        """
        spark = docs.sparkSession
        family_by_language = {
            language: family
            for family, languages in families.items()
            for language in languages
        }
        with temporary_work_folder(spark, "language-sample") as folder:
            sample_df = materialize(_sample_per_language(docs, texts_per_class), folder)
            languages_by_family: dict[str, list[str]] = {}
            for (language,) in sorted(sample_df.select("lang").distinct().collect()):
                languages_by_family.setdefault(
                    family_by_language.get(language, language), []
                ).append(language)
            class_maps = [
                languages_by_family,
                *(
                    {name: [name] for name in languages}
                    for languages in languages_by_family.values()
                ),
            ]
            family_classifier, *language_classifiers = _train_classifiers(
                sample_df, class_maps, texts_per_class
            )
            profiles = _fit_profiles(
                sample_df,
                list(itertools.chain(*languages_by_family.values())),
                texts_per_class,
            )
        return cls(
            family_classifier,
            dict(zip(languages_by_family, language_classifiers)),
            profiles,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `family`, `lang_pred` and `score` columns, predicted from the full `text` and no other column.

        The score ranges from 0 to 1 and is the product of the two stages' confidences. Null texts and texts without
        letters get `und`, a score of 0 and a null family, as do all texts if the model has no trained languages.
        """
        if not self.within:
            null_family = lit(None).cast("string")
            return restore_columns(
                stash_columns(docs),
                family=null_family,
                lang_pred=lit(UNDETERMINED),
                score=lit(0.0),
            )
        return restore_columns(
            stash_columns(
                ensure_parallelism(docs),
                verdict=_predict_language(docs.sparkSession, self),
            ),
            family=col("verdict.family"),
            lang_pred=coalesce("verdict.language", lit(UNDETERMINED)),
            score=coalesce("verdict.score", lit(0.0)),
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the family, language, score and in-distribution flag (`familiar`) for each text in a batch."""
        features = _extract_ngram_features(texts)
        families, scores = self.between.decide(features)
        languages = np.empty(len(texts), object)
        for family in set(families):
            in_family = families == family
            languages[in_family], confidence = self.within[family].decide(
                features[in_family]
            )
            scores[in_family] *= confidence
        in_distribution = self.profiles.admit(
            features, pc.binary_length(texts).to_numpy(), languages
        )
        field_names = ["family", "language", "score", "familiar"]
        return pa.StructArray.from_arrays(
            [families, languages, scores, in_distribution], field_names
        )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows whose language the model can identify, leaving their columns unchanged.

    Drops texts that have no letters, match no trained language (such as noise or an unknown script), or score below
    `min_score`. For reference, 50% confidence at both stages scores 0.25. If the model has no trained languages,
    every text that contains a letter is kept.
    """
    if not model.within:
        return docs.filter(has_letter())
    predictions_df = stash_columns(
        ensure_parallelism(docs), verdict=_predict_language(docs.sparkSession, model)
    )
    return restore_columns(
        predictions_df.filter(
            col("verdict.familiar") & (col("verdict.score") >= min_score)
        )
    )


def has_letter() -> Column:
    """Check whether `text` contains a letter in any script."""
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a column that evaluates `model.judge` on `text` once, or null if the text has no letters."""
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "family string, language string, score double, familiar boolean"
    predict_udf = make_chunked_udf(
        spark,
        lambda texts: broadcast_model.value.judge(texts),
        result_type,
        _BYTES_AT_ONCE,
        _ROWS_AT_ONCE,
    )
    return evaluate_once(when(has_letter(), predict_udf(valid_utf8_text())))


def _sample_per_language(docs: DataFrame, n: int) -> DataFrame:
    """Return the `n` distinct texts with the smallest hashes for each language, along with their `rank`.

    A first pass estimates the hash cutoff, so only a small multiple of `n` texts is shuffled and ranked.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & has_letter())
    hashed_df = labelled_df.select(
        col("lang").cast("string"), xxhash64("text").alias("hash"), "text"
    )
    distinct_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("hash"))
        .take(MAX_CLASSIFIERS + 1)
    )
    if len(distinct_counts) > MAX_CLASSIFIERS:
        raise ValueError(f"lang has more than {MAX_CLASSIFIERS} values")
    fractions = map_literal(
        {language: (2 * n + 100) / count for language, count in distinct_counts},
        "string",
        "double",
    )
    candidates_df = hashed_df.filter(
        col("hash") / 2.0**64 + 0.5 <= fractions[col("lang")]
    ).dropDuplicates(["lang", "hash"])
    rank = row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return candidates_df.select(
        "lang", rank.alias("rank"), valid_utf8_text().alias("text")
    ).filter(col("rank") <= n)


def _train_classifiers(
    sample_df: DataFrame, class_maps: list[dict[str, list[str]]], texts_per_class: int
) -> list[OneVsOneClassifier]:
    """Train a one-vs-one classifier for each class-to-languages mapping. All SVMs are trained in parallel."""
    class_pairs = [
        pair
        for class_map in class_maps
        for pair in itertools.combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need {len(class_pairs)} machines, over {MAX_CLASSIFIERS}; group them into families"
        )
    assignments = [
        (pair_id, language, sign, -(-texts_per_class // len(class_languages)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    training_df = sample_df.join(
        create_local_df(
            sample_df.sparkSession,
            assignments,
            "duel int, lang string, sign int, share int",
        ),
        "lang",
    )
    svms = map_groups(
        training_df.filter("rank <= share"),
        ["duel"],
        _train_binary_svm,
        "duel int, weights array<float>",
    ).toArrow()
    weights = (
        pc.list_flatten(svms.sort_by("duel")["weights"])
        .to_numpy()
        .reshape(len(class_pairs), 1 << _FEATURE_BITS)
    )
    end_offsets = np.cumsum(
        [len(class_map) * (len(class_map) - 1) // 2 for class_map in class_maps]
    )
    return [
        OneVsOneClassifier(tuple(class_map), pair_weights)
        for class_map, pair_weights in zip(class_maps, np.split(weights, end_offsets))
    ]


def _train_binary_svm(rows: pa.Table) -> pa.Table:
    """Train a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    The training set is augmented with a short prefix of each text, so the SVM also handles texts of a few words.
    """
    rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
    full_texts = rows["text"].combine_chunks()
    texts = pa.concat_arrays(
        [full_texts, pc.utf8_slice_codeunits(full_texts, 0, _EXCERPT_CHARS)]
    )
    features = np.empty((len(texts), 1 << _FEATURE_BITS), np.float32)
    for chunk in iter_chunk_slices(texts, _BYTES_AT_ONCE, _ROWS_AT_ONCE):
        features[chunk] = _extract_ngram_features(texts[chunk])
    features *= np.tile(rows["sign"].to_numpy(), 2)[:, None]

    weights = np.zeros(features.shape[1], np.float32)
    multipliers = np.zeros(len(features), np.float32)
    rng = np.random.default_rng(0)
    for i in np.concatenate([rng.permutation(len(features)) for _ in range(_EPOCHS)]):
        step = (
            min(max(multipliers[i] + 1 - features[i] @ weights, 0), _COST)
            - multipliers[i]
        )
        multipliers[i] += step
        weights += step * features[i]
    return pa.table({"duel": rows["duel"][:1], "weights": [weights]})


def _fit_profiles(
    sample_df: DataFrame, languages: list[str], texts_per_class: int
) -> LanguageProfiles:
    """Fit one n-gram profile per language and one for their mixture, each in its own task."""
    assignments = [
        (profile_id, language, -(-texts_per_class // len(group)))
        for profile_id, group in enumerate(
            [*([language] for language in languages), languages]
        )
        for language in group
    ]
    training_df = sample_df.join(
        create_local_df(
            sample_df.sparkSession, assignments, "profile int, lang string, share int"
        ),
        "lang",
    )
    schema = "profile int, log_odds array<float>, bar double, deviation double"
    profiles = (
        map_groups(
            training_df.filter("rank <= share"), ["profile"], _fit_profile, schema
        )
        .toArrow()
        .sort_by("profile")
    )
    log_odds = (
        pc.list_flatten(profiles["log_odds"])
        .to_numpy()
        .reshape(len(profiles), 1 << _FEATURE_BITS)
    )
    thresholds = profiles["bar"].to_numpy()
    deviations = profiles["deviation"].to_numpy()
    return LanguageProfiles(
        log_odds,
        thresholds,
        deviations,
        tuple(itertools.compress(languages, thresholds <= 0)),
    )


def _fit_profile(rows: pa.Table) -> pa.Table:
    """Fit a profile from mean n-gram frequencies, setting its threshold by leave-one-out cross-validation."""
    texts = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])[
        "text"
    ].combine_chunks()
    freqs = np.vstack(
        [
            np.square(_extract_ngram_features(texts[chunk]))
            for chunk in iter_chunk_slices(texts, _BYTES_AT_ONCE, _ROWS_AT_ONCE)
        ]
    )
    freq_sums = freqs.sum(axis=0, dtype=np.float64)

    def compute_log_odds(sums: np.ndarray, n_texts: int, noise: float) -> np.ndarray:
        return np.log((1 - noise) * sums / max(n_texts, 1) * len(freq_sums) + noise)

    def score_held_out(text_freqs: np.ndarray, noise: float) -> tuple[float, float]:
        nonzero_idx = np.flatnonzero(text_freqs)
        log_odds = compute_log_odds(
            freq_sums[nonzero_idx] - text_freqs[nonzero_idx], len(freqs) - 1, noise
        )
        score = text_freqs[nonzero_idx] @ log_odds
        return score, np.sqrt(text_freqs[nonzero_idx] @ np.square(log_odds - score))

    trials = (
        (
            *np.median(
                [score_held_out(text_freqs, noise) for text_freqs in freqs], axis=0
            ),
            noise,
        )
        for noise in _NOISE_SHARES
    )
    median_score, deviation, noise = max(trials)
    threshold = median_score * (
        _MIXTURE_FIT_RATIO if len(rows["lang"].unique()) > 1 else _TYPICAL_FIT_RATIO
    )
    log_odds = compute_log_odds(freq_sums, len(freqs), noise).astype(np.float32)
    return pa.table(
        {
            "profile": rows["profile"][:1],
            "log_odds": [log_odds],
            "bar": [threshold],
            "deviation": [deviation],
        }
    )


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return L2-normalized square roots of hashed n-gram counts, ignoring case and treating ASCII non-letters as spaces."""
    space = pa.scalar(" ", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    )
    text_bin_offsets = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    for start in range(0, len(data), _BYTES_PER_BATCH):
        letters = _LETTER_BYTE_TABLE[
            data[start : start + _BYTES_PER_BATCH + max(_NGRAM_SIZES)]
        ].astype(np.uint32)
        bin_offsets = np.repeat(
            text_bin_offsets, np.diff(offsets.clip(start, start + len(letters)))
        )
        # Skip n-grams with two consecutive spaces, so that no n-gram spans two texts.
        is_valid_bigram = (letters[:-1] != 32) | (letters[1:] != 32)
        ngrams = letters
        is_valid = np.arange(len(letters), dtype=np.int32) < _BYTES_PER_BATCH
        for length in _NGRAM_SIZES:
            ngrams = ngrams[:-1] << 8 | letters[length - 1 :]
            is_valid = is_valid[:-1] & is_valid_bigram[length - 2 :]
            bins = bin_offsets[: len(ngrams)] + (
                ngrams * np.uint32(_HASH_MULTIPLIER) >> 32 - _FEATURE_BITS
            )
            counts += np.bincount(bins[is_valid], minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
