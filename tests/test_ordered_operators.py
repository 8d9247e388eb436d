"""Test that sliced window, run and interval operators match a single pass over each group."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playmart.operators.ordered import Sequences, with_global_row_number
from playmart.operators.runs import merge_intervals, runs
from playmart.operators.shares import with_share
from tests.support import CLUSTER_LIKE_CONF, collect_rows, settings

_RNG = random.Random(7)
ROWS = sorted(
    (_RNG.choice("aaaabcd"), seq, _RNG.choice([None, -2, 1, 1, 1, seq]))
    for seq in range(300)
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["by value", "evenly"])
def sequences(request, spark):
    df = spark.createDataFrame(ROWS, "key string, turn int, value int")
    if request.param == "evenly":
        return Sequences.evenly_sliced(df, ["key"], ["turn"])
    return Sequences.sliced_by(df, ["key"], ["turn"], expr("turn DIV 7"))


def with_column_per_key(compute):
    output_rows = []
    for _, group in groupby(ROWS, key=lambda row: row[0]):
        group = list(group)
        results = compute([value for *_, value in group])
        output_rows += [
            (*row, result) for row, result in zip(group, results, strict=True)
        ]
    return output_rows


def make_null_safe(combine):
    return lambda a, b: b if a is None else a if b is None else combine(a, b)


def test_next_value(sequences):
    expected = with_column_per_key(lambda values: [*values[1:], None])
    assert collect_rows(sequences.with_next("next", "value")) == expected


def test_following_values_span_multiple_slices(sequences):
    def get_following(values):
        windows = (values[i + 1 : i + 4] for i in range(len(values)))
        return [[value for value in window if value is not None] for window in windows]

    assert collect_rows(
        sequences.with_following("next", "value", 3)
    ) == with_column_per_key(get_following)


def test_running_sum(sequences):
    expected = with_column_per_key(
        lambda values: accumulate(values, make_null_safe(int.__add__))
    )
    assert collect_rows(sequences.with_running_sum(total=col("value"))) == expected


def test_running_max(sequences):
    expected = with_column_per_key(
        lambda values: accumulate(values, make_null_safe(max))
    )
    assert collect_rows(sequences.with_running_max(highest=col("value"))) == expected


def test_even_slicing_splits_hot_key(spark):
    df = spark.range(8000).select(lit("hot").alias("key"), "id")
    sliced_df = Sequences.evenly_sliced(df, ["key"], ["id"]).rows
    assert (
        sliced_df.groupBy(sliced_df.columns[-1]).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_global_row_number_orders_by_code_point(spark):
    words = ["b", "B", "", "😀", "～", "é", "a"]
    result = with_global_row_number(
        spark.createDataFrame(zip(words), "word string"), ["word"], "number"
    )
    assert collect_rows(result, "number", "word") == list(enumerate(sorted(words), 1))


@pytest.mark.parametrize("change_rate", [0.0, 0.02, 0.7])
def test_runs_continue_across_slices(spark, change_rate):
    rng = random.Random(3)
    values = accumulate(rng.random() < change_rate for _ in ROWS)
    rows = [(key, seq, value % 2) for (key, seq, _), value in zip(ROWS, values)]
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        key_runs = [
            (value, list(run)) for value, run in groupby(group, key=lambda row: row[2])
        ]
        starts = [run[0][1] for _, run in key_runs] + [None]
        for i, (value, run) in enumerate(key_runs):
            expected.append((key, i + 1, value, len(run), starts[i], starts[i + 1]))
    result = runs(
        spark.createDataFrame(rows, ["key", "turn", "value"]),
        ["key"],
        ["turn"],
        "value",
    )
    assert (
        collect_rows(result, "key", "run", "value", "size", "start", "next_start")
        == expected
    )


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    intervals = [
        ("a", 0, 50, 1),
        ("a", 5, 6, 1),
        ("a", 60, 60, 2),
        ("a", 71, 72, 1),
        ("b", 61, 61, 1),
    ]
    df = spark.createDataFrame(intervals, ["key", "started", "ended", "size"])
    merged = merge_intervals(df, ["key"], 10)
    assert collect_rows(merged) == [("a", 0, 60, 4), ("a", 71, 72, 1), ("b", 61, 61, 1)]


def test_shares_treat_null_as_a_group(spark):
    counts = spark.createDataFrame(
        [(None, 1), (None, 3), ("a", 5)], "key string, amount int"
    )
    shares = with_share(counts, ["key"], "amount")
    assert collect_rows(shares) == [(None, 1, 0.25), (None, 3, 0.75), ("a", 5, 1.0)]
