"""Span-level language identification for multilingual text.

Candidate languages for a word are limited to those that used its script in the training data. The
word is scored against each candidate using character n-grams, and Viterbi decoding finds the
highest-scoring label sequence, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playmart.llm import arrays
from playmart.llm.scripts import SCRIPT_COUNT, script_number
from playmart.llm.sums import sum_over_rows
from playmart.llm.texts import (
    Texts,
    Words,
    casefold_char,
    iter_chunk_slices,
    apply_text_udf,
    prepare_text_for_udf,
)
from playmart.llm.viterbi import decode_spans

UNDETERMINED = "und"
# Caps the size of the model sent to each task, which has 2 ** _FEATURE_BITS weights per language.
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_NGRAM_SIZES = (1, 2, 3)
# Weight of the cross-language mean used to smooth each language's n-gram distribution.
_SMOOTHING = 0.02
# Minimum fraction of a language's words written in a script for it to count as using that script.
_MIN_SCRIPT_SHARE = 0.01
# Quantisation step for integer scores, in nats.
_SCORE_UNIT = 1 / 16
_EXCLUDED_SCORE = -(2**20)
_SPAN_TYPE = "struct<start: int, end: int, lang: string>"
_RESULT_SCHEMA = (
    f"lang string, score double, coverage double, spans array<{_SPAN_TYPE}>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model trained by `fit_languages`, with its decoding settings.

    Attributes:
        log_likelihoods: Log-probability of each hashed feature in each language.
        scripts: Boolean matrix of which languages use each script.
        switch_penalty: Penalty for switching language, in nats.
        word_limit: Maximum penalty a single word can give a candidate, in nats. Prevents a name or
            loanword from becoming its own span.
    """

    languages: list[str]
    log_likelihoods: np.ndarray
    scripts: np.ndarray
    switch_penalty: float = 10.0
    word_limit: float = 5.0

    def prediction(self) -> Column:
        """Return a struct column of predictions for `text`; see `identify_languages` for fields."""
        return apply_text_udf(self._predict, _RESULT_SCHEMA)

    def _word_scores(
        self, texts: Texts, words: Words, candidates: np.ndarray
    ) -> np.ndarray:
        unique_words, inverse_indices = _deduplicate_words(words)
        log_probs = np.zeros((len(unique_words), len(self.languages)), np.float32)
        for word_indices, features in _extract_features(texts, unique_words):
            word_offsets = np.flatnonzero(arrays.mark_run_starts(word_indices))
            log_probs += np.add.reduceat(
                self.log_likelihoods.take(features, axis=0), word_offsets
            )
        allowed = np.zeros(log_probs.shape, bool)
        allowed[inverse_indices] = candidates
        allowed[~allowed.any(axis=1)] = True
        # Each n-gram size covers the whole word, so normalise to avoid counting it several times.
        log_probs = np.where(allowed, log_probs / len(_NGRAM_SIZES), -np.inf)
        log_ratios = np.maximum(
            log_probs - log_probs.max(axis=1, keepdims=True), -self.word_limit
        )
        scores = np.where(allowed, np.rint(log_ratios / _SCORE_UNIT), _EXCLUDED_SCORE)
        return scores.astype(np.int32).take(inverse_indices, axis=0)

    def _predict(self, texts: Texts) -> pa.Array:
        words = _extract_words(texts)
        if not len(words) or not self.languages:
            return self._result(texts, words[:0], np.zeros(0, int), np.zeros(0))
        candidates = self.scripts[_get_word_scripts(texts, words)]
        scores = self._word_scores(texts, words, candidates)
        penalty = max(round(self.switch_penalty / _SCORE_UNIT), 1)
        span_starts, labels = decode_spans(
            scores, arrays.mark_run_starts(words.owners), penalty
        )

        span_scores = np.add.reduceat(scores, span_starts, dtype=float) * _SCORE_UNIT
        confidence = 1 / np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        lengths = words.ends - words.starts
        covered_chars = np.add.reduceat(lengths * candidates.any(axis=1), span_starts)
        spans = words.joined(span_starts)
        coverage = (
            confidence
            * covered_chars
            / texts.totals(words.owners, lengths)[spans.owners]
        )
        return self._result(texts, spans, labels, coverage)

    def _result(
        self, texts: Texts, spans: Words, labels: np.ndarray, coverage: np.ndarray
    ):
        language_names = pa.array([*self.languages, UNDETERMINED])
        language_scores = np.full((len(texts), len(language_names)), -2.0)
        language_scores[:, -1] = -1
        language_scores[spans.owners, labels] = 0
        np.add.at(language_scores, (spans.owners, labels), coverage)
        text_offsets = texts.bounds[spans.owners]
        span_structs = arrays.to_struct_array(
            start=(spans.starts - text_offsets).astype(np.int32),
            end=(spans.ends - text_offsets).astype(np.int32),
            lang=language_names.take(labels),
        )
        return arrays.to_struct_array(
            lang=language_names.take(language_scores.argmax(axis=1)),
            score=language_scores.max(axis=1).clip(0, 1),
            coverage=texts.totals(spans.owners, coverage).astype(float).clip(0, 1),
            spans=arrays.to_list_array(span_structs, texts.totals(spans.owners)),
        )


def fit_languages(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram and script counts of `text` per `lang`, ignoring null labels."""
    labelled_docs = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", prepare_text_for_udf()
    )
    language_rows = (
        labelled_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    languages = sorted(lang for (lang,) in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    def accumulate_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        lang_indices = arrays.lookup_indices(batch["lang"], languages)
        for lang_index in np.unique(lang_indices):
            lang_texts = batch["text"].filter(lang_indices == lang_index)
            for chunk in iter_chunk_slices(lang_texts):
                counts[lang_index] += _counts(Texts(lang_texts[chunk].to_pylist()))

    counts = sum_over_rows(
        labelled_docs,
        accumulate_counts,
        (len(languages), SCRIPT_COUNT + 2**_FEATURE_BITS),
    )
    seen = counts.any(axis=1)
    parts = np.split(counts[seen].T, [SCRIPT_COUNT])
    script_freqs, feature_freqs = (part / part.sum(axis=0) for part in parts)
    mean_freqs = (
        feature_freqs.sum(axis=1, keepdims=True) / max(seen.sum(), 1)
        + np.finfo(float).eps
    )
    return LanguageModel(
        [lang for lang, is_seen in zip(languages, seen) if is_seen],
        np.log(feature_freqs + _SMOOTHING * mean_freqs).astype(np.float32, order="C"),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, `coverage` and `spans`, scoring each row independently.

    Each span has a `lang` and `start` and `end` offsets in code points. A language's score is the
    fraction of the text's letters in its spans, weighted by span confidence; letters in unknown
    scripts contribute zero. `lang` is the top-scoring language, with ties broken by name, and
    `coverage` is the sum of all scores. If the text is null or has no letters, or the model has no
    languages, `lang` is "und", `spans` is empty, and `score` and `coverage` are 0.
    """
    return docs.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_coverage(
    docs: DataFrame, model: LanguageModel, min_coverage: float = 0.3
) -> DataFrame:
    """Keep rows whose total coverage across the model's languages is at least `min_coverage`.

    Coverage only compares known languages with each other. This drops texts with no letters or
    mostly unknown scripts, but not unknown languages or gibberish written in a known script.
    If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.prediction()["coverage"] >= min_coverage)


def _casefold_letter(char: str) -> str:
    return casefold_char(char, "LM")


def _extract_words(texts: Texts) -> Words:
    """Return runs of Unicode letters and marks that contain at least one letter."""
    words = texts.words(_casefold_letter)
    is_letter = texts.table(str.isalpha, bool).take(texts.codes)
    return words[np.logical_or.reduceat(is_letter, words.starts)]


def _get_word_scripts(texts: Texts, words: Words) -> np.ndarray:
    return texts.table(script_number, np.intp)[texts.codes[words.starts]]


def _deduplicate_words(words: Words) -> tuple[Words, np.ndarray]:
    """Return the unique words and the index of each input word among them."""
    encoded = pa.array(words.hashes).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), np.intp)
    unique_indices[inverse_indices] = np.arange(len(words))
    return words[unique_indices], inverse_indices


def _extract_features(
    texts: Texts, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashed features) for whole words, then for space-padded n-grams."""
    shift = np.uint64(64 - _FEATURE_BITS)
    yield np.arange(len(words)), (words.hashes >> shift).view(np.intp)
    padded_lengths = words.ends - words.starts + 2
    hash_lookup = arrays.splitmix64(
        texts.table(lambda char: ord((_casefold_letter(char) or " ")[0]), np.uint64)
    )
    char_hashes = hash_lookup.take(
        texts.codes.take(arrays.concat_ranges(words.starts - 1, padded_lengths))
    )
    word_indices = np.repeat(np.arange(len(words)), padded_lengths)
    for size in _NGRAM_SIZES:
        starts, hashes = arrays.window_hashes(char_hashes, word_indices, size)
        yield word_indices.take(starts), (hashes >> shift).view(np.intp)


def _counts(texts: Texts) -> np.ndarray:
    """Return per-script word counts concatenated with feature counts."""
    words = _extract_words(texts)
    unique_words, inverse_indices = _deduplicate_words(words)
    word_counts = np.bincount(inverse_indices).astype(float)
    feature_counts = sum(
        np.bincount(features, word_counts.take(word_indices), 2**_FEATURE_BITS)
        for word_indices, features in _extract_features(texts, unique_words)
    )
    return np.concatenate(
        [
            np.bincount(_get_word_scripts(texts, words), minlength=SCRIPT_COUNT),
            feature_counts,
        ]
    )
