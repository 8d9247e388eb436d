"""Test near-duplicate grouping against brute force, and HyperMinHash's theoretical properties."""

import random

import duckdb
import numpy as np
import pytest

from playmart.llm import jobs, near_duplicates, sql
from playmart.llm.arrays import splitmix64
from playmart.llm.hyperminhash import HyperMinHash
from playmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from playmart.scratch import materialize_with_count
from tests.llm import brute_force
from tests.llm.support import (
    assert_preserves_columns,
    make_documents,
    random_text,
    random_words,
)
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, collect_rows, settings


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def assert_matches_brute_force(spark, texts):
    result_df = find_near_duplicates(make_documents(spark, texts))
    assert collect_rows(result_df) == brute_force.near_duplicates(enumerate(texts))


def test_job_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'"
        )
        expected = connection.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_data).toArrow(), expected)


def test_variants_chains_and_boilerplate_match_brute_force(spark):
    rng = random.Random(1)
    original = random_words(1, 90)
    long_text = random_words(2, 500)
    variants = [
        apply_random_edits(original, rng.randint(1, 6), rng) for _ in range(300)
    ]
    chain = [" ".join(long_text[start : start + 100]) for start in range(0, 400, 12)]
    boilerplate = [
        f"{random_text(3, 60)} {random_text(100 + n, n % 30)}" for n in range(120)
    ]
    texts = [*variants, *chain, *boilerplate]
    rng.shuffle(texts)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_matches_brute_force(spark, texts)


def test_edge_cases_and_threshold_pairs_match_brute_force(spark):
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "É",
        "é",
        "a b",
        "b a",
        "a\u00a0b",
        "\0",
        "\0",
    ]
    threshold_texts = []
    for seed, (num_shingles, num_shared) in enumerate(
        [(4, 3), (100, 75), (100, 74), (80_000, 60_000)] * 2
    ):
        words = random_words(seed, num_shingles + 4)
        threshold_texts += [" ".join(words), "\n".join(words[: num_shared + 4]).upper()]
    assert_matches_brute_force(
        spark,
        [*edge_cases, *threshold_texts, "x" * 300_000, "la " * 5, "la " * 100_000],
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the candidate pair count of each pass: first against centres, then across groups."""
    pair_counts = []
    original_plausible = near_duplicates._plausible

    def plausible_spy(pairs_df, *args):
        pairs_df, count = materialize_with_count(pairs_df)
        pair_counts.append(count)
        return original_plausible(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_plausible", plausible_spy)
    return pair_counts


def test_texts_just_below_threshold_are_not_compared_with_group_members(
    spark, compared
):
    rng = random.Random(3)
    original = random_words(6, 100)
    edit_positions = [
        set(rng.sample(range(100), rng.randint(2, 3))) for _ in range(1200)
    ]
    texts = [
        " ".join(
            f"new{n}" if position in positions else word
            for position, word in enumerate(original)
        )
        for n, positions in enumerate(edit_positions)
    ]
    assert_matches_brute_force(spark, texts)
    assert 0 < compared[1] < len(texts) / 2


def test_comparison_count_is_linear_in_group_size(spark, compared):
    rng = random.Random(2)
    original = random_words(4, 200)
    group = [apply_random_edits(original, n % 3, rng) for n in range(1500)]
    non_duplicates = [
        f"{' '.join(original)} {random_text(n + 10, 80)}" for n in range(500)
    ]
    result_df = find_near_duplicates(make_documents(spark, group + non_duplicates))
    assert result_df.filter("kept").count() == 1 + len(non_duplicates)
    assert sum(compared) < 3 * len(group + non_duplicates)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = random_text(5, 50)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (9, None),
        (9, None),
    ]
    ids, texts = zip(*rows)
    docs = make_documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (3, f"{text} more"),
        (9, None),
    ]
    assert_preserves_columns(deduplicated_df, docs)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_register_encodes_leading_zeros_and_mantissa():
    hashes = np.array([5 << 56 | 0b1011 << 45, 5 << 56 | 1 << 51], np.uint64)
    (registers,) = HyperMinHash(mantissa_bits=3).sketch(hashes, np.array([2]))
    assert {int(n): int(registers[n]) for n in registers.nonzero()[0]} == {
        5: 4 << 3 | 0b011
    }


@pytest.mark.parametrize("size", [300, 20_000])
def test_similarity_corrects_for_random_collisions(size):
    hasher = HyperMinHash(mantissa_bits=1)
    sizes = np.full(60, size)
    left, right = (
        hasher.sketch(h, sizes) for h in np.split(splitmix64(np.arange(120 * size)), 2)
    )
    estimates, filled_counts = hasher.similarity(left, right, sizes, sizes)
    assert (((left == right) & (left > 0)).sum(axis=1) / filled_counts).mean() > 0.05
    assert abs(estimates.mean()) < 0.01


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_sets_at_threshold_share_lsh_band_and_have_accurate_jaccard_estimate(size):
    hasher, sizes = HyperMinHash(), np.full(300, size)
    unions = splitmix64(np.arange(300 * size * 8 // 7)).reshape(300, -1)
    left, right = (
        hasher.sketch(s.ravel(), sizes) for s in (unions[:, :size], unions[:, -size:])
    )
    assert (hasher.band_keys(left) == hasher.band_keys(right)).any(axis=1).all()
    assert hasher.similarity(left, right, sizes, sizes)[0].mean() == pytest.approx(
        0.75, abs=0.01
    )
