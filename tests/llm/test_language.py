"""Test Viterbi decoding against a reference, and language ID on synthetic and held-out texts."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_coverage,
)
from playmart.llm.viterbi import decode_spans
from tests.llm import brute_force
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    make_documents,
    random_text,
    get_spans,
)
from tests.support import collect_rows, collect_values

ALPHABETS = {"aa": "abcdefgo", "bb": "nopqrstü", "cy": "абвгдеж"}


def random_text_in_language(lang, num_words, seed=99):
    return random_text(seed, num_words, ALPHABETS[lang])


def make_labelled_documents(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text_in_language(lang, 200, seed))
        for lang in ALPHABETS
        for seed in range(5)
    ]
    return fit_languages(
        make_labelled_documents(
            spark, [*rows, (None, "xyz"), ("aa", None), ("zz", "123")]
        )
    )


@pytest.mark.parametrize(("penalty", "spread"), [(1, 9), (12, 9), (60, 2), (10**5, 3)])
def test_decoded_spans_have_optimal_path_score(penalty, spread):
    rng = np.random.default_rng(penalty)
    offsets = np.cumsum([0, 1, 63, 64, 2, 1500, 65, 1])
    scores = -rng.integers(spread, size=(offsets[-1], 3), dtype=np.int32)
    starts, labels = decode_spans(
        scores, np.isin(np.arange(len(scores)), offsets), penalty
    )
    path = np.repeat(labels, np.diff(starts, append=len(scores)))
    for start, end in pairwise(offsets):
        num_switches = np.count_nonzero(np.diff(path[start:end]))
        path_score = (
            scores[range(start, end), path[start:end]].sum() - penalty * num_switches
        )
        assert start in starts and path_score == brute_force.best_path_score(
            scores[start:end], penalty
        )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        random_text_in_language("aa", 30),
        random_text_in_language("bb", 10).upper(),
        random_text_in_language("cy", 1),
    ]
    row = collect_by_id(
        identify_languages(make_documents(spark, ["😀 " + ". ".join(parts)]), model)
    )[0]
    ends = np.cumsum([len(part) + 2 for part in parts]).tolist()
    expected = [
        (end - len(part), end, lang) for part, end, lang in zip(parts, ends, ALPHABETS)
    ]
    assert get_spans(row, "start", "end", "lang") == expected
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert (row["lang"], row["score"]) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_single_word_spans(spark, model):
    docs = make_documents(
        spark,
        [
            f"{random_text_in_language('aa', 9)} {random_text_in_language('bb', 1)} {random_text_in_language('aa', 9)}"
        ],
    )
    for penalty, expected_span_count in [(10, 1), (1, 3)]:
        result_df = identify_languages(docs, replace(model, switch_penalty=penalty))
        assert len(result_df.first().spans) == expected_span_count


def test_handles_non_alphabetic_text_and_unknown_scripts(spark, model):
    texts = [
        None,
        "",
        "12 + \u0301 ²",
        "漢字",
        "a" * 300_000,
        random_text_in_language("bb", 100_000),
    ]
    result_df = identify_languages(make_documents(spark, texts), model)
    assert model.languages == list(ALPHABETS)
    rows = collect_rows(result_df, "doc_id", "lang", "score")
    assert [(lang, round(score)) for _, lang, score in rows] == [
        *[("und", 0)] * 3,
        ("aa", 0),
        ("aa", 1),
        ("bb", 1),
    ]


def test_coverage_filter_preserves_duplicate_rows_and_null_ids(spark, model):
    valid_text = " ".join(random_text_in_language(lang, 9) for lang in ALPHABETS)
    docs = make_documents(
        spark,
        [valid_text, valid_text, valid_text, None, "!!", "漢字"],
        [1, 1, None, 2, 3, 4],
    )
    assert collect_values(
        filter_by_language_coverage(docs, model, min_coverage=0.9), "doc_id"
    ) == [None, 1, 1]
    assert_preserves_columns(filter_by_language_coverage(docs, model), docs)
    assert filter_by_language_coverage(docs.limit(0), model).isEmpty()


def test_handles_empty_training_set(spark):
    empty_model = fit_languages(make_labelled_documents(spark, []))
    docs = make_documents(spark, ["words", "123"])
    assert collect_values(identify_languages(docs, empty_model), "lang") == [
        "und",
        "und",
    ]
    assert collect_values(filter_by_language_coverage(docs, empty_model), "doc_id") == [
        0
    ]


def test_held_out_accuracy(spark, sample_data):
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    masked_lang_expr = "IF(crc32(string(doc_id)) % 3 = 1, 'leaked', lang) AS lang"
    result_df = jobs.document_languages(
        spark, lambda _: docs.selectExpr("doc_id", "text", masked_lang_expr)
    )
    pairs = collect_rows(
        result_df.filter("held_out").join(docs, "doc_id"), "lang", "lang_pred"
    )
    assert (
        len(pairs) > 200
        and np.mean([label == prediction for label, prediction in pairs]) > 0.98
    )
