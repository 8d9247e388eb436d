"""Test market basket, similarity join and graph operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import pytest

from playmart.analytics.jobs import artist_communities
from playmart.operators import communities
from playmart.operators.baskets import (
    co_occurrences,
    find_frequent_itemsets,
    top_co_occurring_items,
)
from playmart.operators.communities import bipartite_communities
from playmart.operators.graph import connected_components, page_rank
from playmart.operators.similarity import find_similar_sets, match_within_one_edit
from playmart.scratch import materialize
from tests.support import collect_rows


def random_sets(seed, count, items, sizes):
    rng = random.Random(seed)
    return [sorted(rng.sample(range(items), rng.choice(sizes))) for _ in range(count)]


def make_memberships(spark, sets, id_column):
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    return spark.createDataFrame(rows, f"{id_column} int, item int")


def collect_groups(labels_df):
    nodes_by_label = {}
    for node, label in collect_rows(labels_df):
        nodes_by_label.setdefault(label, []).append(node)
    return sorted(nodes_by_label.values())


@pytest.mark.parametrize(
    ("min_support", "tile_size"), [(3, 100), (3, 4), (5, 1), (1, 4)]
)
def test_co_occurrences_include_all_baskets_for_frequent_pairs(
    spark, min_support, tile_size
):
    baskets = random_sets(1, count=40, items=25, sizes=[1, 2, 3, 4, 6, 9, 22])
    basket_pairs = [
        (i, *pair) for i, items in enumerate(baskets) for pair in combinations(items, 2)
    ]
    support = Counter(row[1:] for row in basket_pairs)
    memberships_df = make_memberships(spark, baskets, "basket")
    result_df = co_occurrences(
        memberships_df, ["basket"], min_support, tile_size=tile_size
    )
    actual = collect_rows(result_df, "basket", "item", "other")
    assert set(actual) <= set(basket_pairs)
    assert [row for row in actual if support[row[1:]] >= min_support] == [
        row for row in basket_pairs if support[row[1:]] >= min_support
    ]


def test_co_occurrences_prune_pairs_unique_to_large_basket(spark):
    memberships_df = make_memberships(
        spark, [range(20_000), [1, 2], [1, 2, 3]], "basket"
    )
    assert collect_rows(
        co_occurrences(memberships_df, ["basket"], 3), "basket", "item", "other"
    ) == [
        (0, 1, 2),
        (1, 1, 2),
        (2, 1, 2),
        (2, 1, 3),
        (2, 2, 3),
    ]


@pytest.mark.parametrize("tile_size", [100, 5, 1])
def test_top_co_occurring_items_counts_small_and_large_baskets(spark, tile_size):
    baskets = random_sets(6, count=50, items=40, sizes=[2, 3, 5])
    baskets += [range(30), range(30), range(10, 50), range(20, 60), range(25, 60, 2)]
    support = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in range(60):
        ranked = sorted(
            (-n, right)
            for (left, right), n in support.items()
            if left == item and n > 2
        )
        expected += [
            (item, rank, other, -n) for rank, (n, other) in enumerate(ranked[:4], 1)
        ]
    result_df = top_co_occurring_items(
        make_memberships(spark, baskets, "basket"), ["basket"], 3, 4, tile_size
    )
    assert collect_rows(result_df, "item", "position", "other", "together") == expected


def test_top_co_occurring_items_avoids_pair_explosion_for_identical_large_baskets(
    spark,
):
    memberships_df = make_memberships(
        spark, [*[range(20_000)] * 3, [7, 19_999]], "basket"
    )
    result_df = top_co_occurring_items(memberships_df, ["basket"], 3, 10)
    assert result_df.count() == 10 * 20_000
    top_items = collect_rows(
        result_df.filter("item = 7"), "position", "other", "together"
    )
    assert [row[1:] for row in top_items] == [
        (19_999, 4),
        *((n, 3) for n in range(10) if n != 7),
    ]


@pytest.mark.parametrize("tile_size", [100, 3])
def test_frequent_itemsets_match_brute_force(spark, tile_size):
    baskets = random_sets(2, count=40, items=12, sizes=[1, 3, 5, 7, 12])
    support = Counter(
        itemset
        for items in baskets
        for k in (2, 3, 4)
        for itemset in combinations(items, k)
    )
    expected = sorted(
        (list(items), count) for items, count in support.items() if count >= 10
    )
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    result_df = find_frequent_itemsets(
        make_memberships(spark, baskets, "basket"), ["basket"], 10, 4, tile_size
    )
    assert collect_rows(result_df) == expected


@pytest.mark.parametrize("threshold", [0.35, 0.6, 1.0])
def test_similar_sets_match_brute_force(spark, threshold):
    sets = random_sets(3, count=80, items=10, sizes=[1, 2, 3, 4, 5, 8, 10])
    sets += [range(300), range(75, 375), range(76, 376)]
    expected = []
    for (left_id, left), (right_id, right) in combinations(
        enumerate(map(set, sets)), 2
    ):
        similarity = len(left & right) / len(left | right)
        if min(len(left), len(right)) >= 2 and similarity >= threshold:
            expected.append((left_id, right_id, len(left & right), similarity))
    assert (
        collect_rows(
            find_similar_sets(make_memberships(spark, sets, "owner"), threshold, 2)
        )
        == expected
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target, 1):
            substitution_cost = previous_costs[column - 1] + (
                source_char != target_char
            )
            costs.append(
                min(previous_costs[column] + 1, costs[-1] + 1, substitution_cost)
            )
    return costs[-1]


def test_match_within_one_edit_finds_nearest_entry(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("1:😀", repeat=size)
    ]
    entries = [
        (text, n) for n, text in enumerate(["", *random.Random(4).sample(texts, 12)])
    ]
    nearest = [
        (text, *min((edit_distance(text, candidate), n) for candidate, n in entries))
        for text in texts
    ]
    matches_df = match_within_one_edit(
        spark.createDataFrame(zip(texts), "text string"),
        spark.createDataFrame(entries, "text string, entry int"),
    )
    assert collect_rows(matches_df) == sorted(
        match for match in nearest if match[1] <= 1
    )


def test_match_within_one_edit_handles_very_long_strings(spark):
    name = "".join(random.Random(7).choices("abé ", k=100_000))
    texts = [name, name[:60_000] + name[60_001:], f"x{name}", f"x{name}x"]
    matches_df = match_within_one_edit(
        spark.createDataFrame(zip(texts), "text string"),
        spark.createDataFrame([(name, 1)], "text string, entry int"),
    )
    assert dict(collect_rows(matches_df, "text", "distance")) == dict(
        zip(texts, [0, 1, 1])
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(100, leaf) for leaf in range(101, 300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (500, 500), (1, 0)], "a int, b int"
    )
    components = collect_groups(connected_components(edges_df))
    assert components == [list(range(61)), list(range(100, 300)), [500]]


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2)]
    scores = dict.fromkeys("abcd", 0.25)
    for _ in range(4):
        contributions = {
            "a": scores["b"],
            "b": 0.75 * scores["a"],
            "c": 0.25 * scores["a"],
            "d": 0,
        }
        dangling_share = (scores["c"] + scores["d"]) / 4
        scores = {
            node: 0.15 / 4 + 0.85 * (contributions[node] + dangling_share)
            for node in scores
        }
    ranks_df = page_rank(
        spark.createDataFrame(zip("abcd"), "node string"),
        spark.createDataFrame(edges, "source string, target string, weight int"),
        iterations=4,
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(scores)


def test_hub_linked_to_all_items_does_not_merge_communities(spark):
    item_sets = [
        [10 * (owner_id % 4) + item for item in items]
        for owner_id, items in enumerate(
            random_sets(5, count=160, items=10, sizes=[3, 5, 7])
        )
    ]
    edges_df = make_memberships(spark, [*item_sets, range(40)], "owner").selectExpr(
        "*", "1 AS weight"
    )
    actual = collect_groups(bipartite_communities(edges_df))
    assert actual == [list(range(start, start + 10)) for start in (0, 10, 20, 30)]


def test_communities_are_merged_until_convergence(spark, large_data, monkeypatch):
    merge_counts = []
    original_mergers = communities._mergers

    def record_merge_count(*args):
        merges_df = materialize(original_mergers(*args))
        merge_counts.append(merges_df.count())
        return merges_df

    monkeypatch.setattr(communities, "_mergers", record_merge_count)
    artist_communities(spark, large_data)
    assert len(merge_counts) > 4 and merge_counts[-1] == 0 and all(merge_counts[:-1])
