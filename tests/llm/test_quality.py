"""Test the positive-unlabelled quality classifier on held-out data. Low-quality text is synthetic."""

import random

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.quality import fit_quality, score_quality
from tests.llm.support import make_documents, random_text, random_words
from tests.support import collect_rows

GOOD, BAD = 900, 600
VOCABULARY = random_words(0, 3000)


def sentences(seed):
    rng = random.Random(seed)
    parts = (" ".join(rng.choices(VOCABULARY, k=9)) for _ in range(rng.randint(5, 20)))
    return ". ".join(part.capitalize() for part in parts) + "."


def junk(seed):
    text = sentences(seed)
    return [text.upper(), text.replace(" ", " | "), text[:60] * 15][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [*map(sentences, range(GOOD)), *map(junk, range(GOOD, GOOD + BAD))]
    )
    return fit_quality(docs, docs.filter(f"doc_id < {GOOD // 3}"))


def test_estimates_positive_class_prior(model):
    assert model.prior == pytest.approx(GOOD / (GOOD + BAD), abs=0.03)


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    seeds = range(5000, 5150)
    scored_df = score_quality(
        make_documents(spark, [*map(sentences, seeds), *map(junk, seeds)]), model
    )
    assert (
        np.mean(
            [(score >= 0.5) == (n < len(seeds)) for n, score in collect_rows(scored_df)]
        )
        > 0.98
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [
        None,
        "",
        " ",
        "x" * 300_000,
        random_text(1, 100_000),
        sentences(1),
        sentences(1),
    ]
    rows = collect_rows(
        score_quality(make_documents(spark, texts, [0, 1, 2, 3, 4, 5, None]), model)
    )
    scores = dict(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] and scores[5] == scores[None]


def test_scores_are_neutral_without_positive_examples(spark):
    docs = make_documents(spark, ["same", "same", None], [1, 1, None])
    for training_df in (docs, docs.limit(0)):
        neutral_model = fit_quality(training_df, docs.limit(0))
        assert collect_rows(score_quality(docs, neutral_model), "score") == [(0.5,)] * 3
    assert score_quality(docs.limit(0), neutral_model).isEmpty()


def test_handles_all_positive_training_set(spark):
    docs = make_documents(spark, ["same", "same", "same"], [1, 1, 2])
    scored_df = score_quality(docs, fit_quality(docs, docs, steps=3))
    assert all(0.5 <= score <= 1 for (score,) in collect_rows(scored_df, "score"))


def test_held_out_accuracy(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    held_out_df = (
        jobs.quality_scores(spark, sample_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pairs = collect_rows(held_out_df, "quality", "predicted")
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    prediction == target_class
                    for label, prediction in pairs
                    if label == target_class
                ]
            )
            > 0.93
        )
