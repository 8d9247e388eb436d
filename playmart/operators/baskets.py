"""Exact co-occurrence counting for baskets of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from playmart.operators.joins import lookup_join, target_parallelism, union_all
from playmart.operators.ordered import with_global_row_number
from playmart.operators.ranking import top_n_per_key
from playmart.scratch import materialize_with_count, materialize

# Approximate items per tile for pair generation. A basket with several tiles is considered large.
TILE_SIZE = 256


def co_occurrences(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_support: int,
    scope_cols: Sequence[str] = (),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per item pair and basket, for pairs sharing at least `min_support` baskets.

    `basket_items` must have distinct rows of `basket_cols`, `scope_cols` and `item`. Pairs are
    generated and counted within each scope. The result adds `other`, where `other > item`. It may
    include some rows for infrequent pairs, so callers must count and filter it. The result is
    materialized to avoid regenerating the pairs on every read.

    A huge basket would produce a quadratic number of pairs, nearly all infrequent. However, a
    frequent pair must also co-occur outside the `min_support - 1` largest baskets of either item.
    Each item's biggest large baskets are therefore deferred: they generate no candidate pairs and
    are only probed for candidates from other baskets.
    """
    group_cols = [*basket_cols, *scope_cols]
    sized_items = _with_group_sizes(basket_items, group_cols)
    large_basket_items = sized_items.filter(col("size") > tile_size)
    largest_baskets = top_n_per_key(
        large_basket_items,
        [*scope_cols, "item"],
        [desc("size"), *basket_cols],
        min_support - 1,
    )
    deferred, deferred_count = materialize_with_count(largest_baskets)
    items_to_pair = sized_items.join(deferred, [*group_cols, "item"], "left_anti")
    candidate_pairs = materialize(
        _generate_tiled_pairs(items_to_pair, group_cols, tile_size)
    )
    if deferred_count == 0:
        return candidate_pairs

    probes = _get_deferred_baskets(
        candidate_pairs, deferred, basket_cols, scope_cols, min_support
    )
    for side in ("item", "other"):
        memberships = large_basket_items.select(*group_cols, col("item").alias(side))
        probes = lookup_join(probes, memberships, [*group_cols, side], "left_semi")
    return candidate_pairs.unionByName(materialize(probes))


def top_co_occurring_items(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_support: int,
    top_n: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the `top_n` most frequently co-occurring items for each `item`.

    Each row has the paired item (`other`), the support (`together`) and the rank (`position`).

    Items in exactly the same large baskets form an equivalence class, and only one representative
    per class is paired in those baskets. A co-occurring item either shares a small basket with
    `item` or ties with the rest of its class, in which case only the first few class members can
    rank in the top `top_n`.
    """
    sized_items = _with_group_sizes(basket_items, basket_cols)
    large_basket_items, small_basket_items = (
        sized_items.filter(f"size {op} {tile_size}") for op in (">", "<=")
    )
    item_classes = _group_equivalent_items(large_basket_items, basket_cols)
    representatives = materialize(
        lookup_join(
            large_basket_items,
            item_classes.filter("item = eldest"),
            ["item"],
            "left_semi",
        )
    )
    representatives = representatives.select(*basket_cols, "item")

    pair_counts = _count_pairs(
        _generate_tiled_pairs(small_basket_items, basket_cols, tile_size)
    )
    pair_counts = _add_large_basket_support(
        pair_counts, item_classes, representatives, basket_cols, min_support
    )
    large_basket_pairs = _top_pairs_in_large_baskets(
        co_occurrences(representatives, basket_cols, min_support, (), tile_size),
        item_classes,
        top_n,
    )
    candidates = (
        _symmetrise_pairs(pair_counts)
        .unionByName(large_basket_pairs)
        .filter(col("together") >= min_support)
        .groupBy("item", "other")
        .agg(F.max("together").alias("together"))
    )
    return _top_pairs_per_item(candidates, top_n)


def _with_group_sizes(basket_items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sizes = basket_items.groupBy(*group_cols).agg(count("*").alias("size"))
    return materialize(
        lookup_join(basket_items, sizes.filter("size > 1"), group_cols, "inner")
    )


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("item", "other").agg(count("*").alias("together"))


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "together"
    )


def _top_pairs_per_item(pairs: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_key(pairs, ["item"], [desc("together"), "other"], top_n)


def _group_equivalent_items(
    basket_items: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Return each `item` with its basket count (`baskets`) and class representative (`eldest`).

    The representative is the smallest item with an identical set of baskets.
    """
    signature = struct(
        *(bit_xor(xxhash64(lit(seed), *basket_cols)) for seed in range(2))
    )
    item_signatures = basket_items.groupBy("item").agg(
        count("*").alias("baskets"), signature.alias("set")
    )
    representatives = item_signatures.groupBy("set").agg(F.min("item").alias("eldest"))
    return materialize(
        lookup_join(item_signatures, representatives, ["set"]).select(
            "item", "eldest", "baskets"
        )
    )


def _top_pairs_in_large_baskets(
    occurrences: DataFrame, item_classes: DataFrame, top_n: int
) -> DataFrame:
    """Expand the top representative pairs into item pairs, keeping one extra for the self-pair."""
    self_pairs = item_classes.filter("item = eldest").toDF("item", "other", "together")
    class_pairs = _top_pairs_per_item(
        _symmetrise_pairs(_count_pairs(occurrences)).union(self_pairs), top_n + 1
    )
    top_members = top_n_per_key(item_classes, ["eldest"], ["item"], top_n + 1)
    top_members = top_members.selectExpr("eldest", "item AS other")
    candidates = lookup_join(
        class_pairs.selectExpr("item", "other AS eldest", "together"),
        top_members,
        ["eldest"],
    )
    top_candidates = _top_pairs_per_item(candidates, top_n + 1).selectExpr(
        "item AS eldest", "other", "together"
    )
    pairs = lookup_join(item_classes, top_candidates, ["eldest"], "inner").filter(
        "item != other"
    )
    return pairs.select("item", "other", "together")


def _add_large_basket_support(
    pairs: DataFrame,
    item_classes: DataFrame,
    representatives: DataFrame,
    basket_cols: Sequence[str],
    min_support: int,
) -> DataFrame:
    """Add shared large baskets to the pair counts, for pairs that could reach `min_support`."""
    for side in ("item", "other"):
        item_class = struct("baskets", "eldest").alias(f"of_{side}")
        pairs = lookup_join(
            pairs, item_classes.select(col("item").alias(side), item_class), [side]
        )
    less_frequent, more_frequent = (
        sort_array(array("of_item", "of_other"))[index] for index in range(2)
    )
    candidates = pairs.filter(
        col("together") + nvl(less_frequent["baskets"], lit(0)) >= min_support
    )
    class_cols = {"rarer": less_frequent["eldest"], "commoner": more_frequent["eldest"]}
    candidates = materialize(
        candidates.withColumns(class_cols).drop("of_item", "of_other")
    )

    class_pairs = candidates.select(*class_cols).dropna().distinct()
    probes = lookup_join(
        class_pairs, representatives.toDF(*basket_cols, "rarer"), ["rarer"], "inner"
    )
    shared_baskets = lookup_join(
        probes,
        representatives.toDF(*basket_cols, "commoner"),
        [*basket_cols, "commoner"],
        "left_semi",
    )
    pair_counts = lookup_join(
        candidates, shared_baskets.groupBy(*class_cols).count(), list(class_cols)
    )
    return pair_counts.selectExpr(
        "item", "other", "together + nvl(count, 0) AS together"
    )


def _get_deferred_baskets(
    candidate_pairs: DataFrame,
    deferred: DataFrame,
    basket_cols: Sequence[str],
    scope_cols: Sequence[str],
    min_support: int,
) -> DataFrame:
    """Return the baskets deferred for either item of each pair that could reach `min_support`.

    Each item has fewer than `min_support` deferred baskets, so the collected arrays stay small.
    """
    pairs = candidate_pairs.groupBy(*scope_cols, "item", "other").count()
    deferred_by_item = deferred.groupBy(*scope_cols, "item").agg(
        collect_list(struct(*basket_cols))
    )
    for side in ("item", "other"):
        pairs = lookup_join(
            pairs,
            deferred_by_item.toDF(*scope_cols, side, f"unseen_{side}"),
            [*scope_cols, side],
        )
    deferred_baskets = array_union(
        *(coalesce(f"unseen_{side}", array()) for side in ("item", "other"))
    )
    viable_pairs = pairs.filter(col("count") + F.size(deferred_baskets) >= min_support)
    return viable_pairs.select(inline(deferred_baskets), *scope_cols, "item", "other")


def _generate_tiled_pairs(
    sized_items: DataFrame, group_cols: Sequence[str], tile_size: int
) -> DataFrame:
    """Generate item pairs by splitting baskets into tiles and distributing tile pairs to tasks."""
    tiled = sized_items.withColumn("tiles", ceil(col("size") / tile_size))
    tiles = tiled.groupBy(
        *group_cols, "tiles", pmod(xxhash64("item"), "tiles").alias("tile")
    ).agg(collect_list("item").alias("items"))
    tile_pair_cols = {
        "low": least("tile", "partner"),
        "high": greatest("tile", "partner"),
    }
    return (
        tiles.withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(tile_pair_cols)
        .repartition(
            target_parallelism(sized_items.sparkSession), *group_cols, *tile_pair_cols
        )
        .groupBy(*group_cols, *tile_pair_cols)
        .agg(
            *(
                expr(f"any_value(items) FILTER (WHERE tile = {side}) AS of_{side}")
                for side in tile_pair_cols
            )
        )
        .withColumn("a", explode("of_low"))
        .withColumn("b", explode("of_high"))
        .filter("low < high OR a < b")
        .select(
            *group_cols,
            least("a", "b").alias("item"),
            greatest("a", "b").alias("other"),
        )
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_support: int,
    max_size: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the sorted `items` and the `support` of each frequent itemset of size 2 to `max_size`.

    `basket_items` must have distinct rows of `basket_cols` and `item`. Itemsets grow one item at a
    time: two frequent itemsets that differ only in their last item form a pair scoped to their
    shared prefix. Items are ordered by ascending frequency, which keeps those scopes small (Zaki,
    TKDE 2000). Spark ML's FP-growth cannot limit itemset size and is exponential on large baskets.
    """
    basket_items = materialize(basket_items)
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    item_codes = materialize(
        with_global_row_number(frequent_items, ["count", "item"], "code").drop("count")
    )
    occurrences = lookup_join(basket_items, item_codes, ["item"], "inner").select(
        *basket_cols, col("code").alias("item")
    )

    itemset_dfs, prefix_cols = [], []
    for size in range(2, max_size + 1):
        pairs = co_occurrences(
            materialize(occurrences), basket_cols, min_support, prefix_cols, tile_size
        )
        itemset_cols = [*prefix_cols, "item", "other"]
        supports = pairs.groupBy(*itemset_cols).agg(count("*").alias("support"))
        frequent = materialize(supports.filter(col("support") >= min_support))
        itemset_dfs.append(
            frequent.select(array(*itemset_cols).alias("codes"), "support")
        )
        prefix_cols = [*prefix_cols, f"item_{size - 1}"]
        occurrences = lookup_join(pairs, frequent, itemset_cols, "left_semi").select(
            *basket_cols, *itemset_cols
        )
        occurrences = occurrences.toDF(*basket_cols, *prefix_cols, "item")

    decoded = lookup_join(
        union_all(itemset_dfs).withColumn("code", explode("codes")),
        item_codes,
        ["code"],
    )
    itemsets = decoded.groupBy("codes", "support").agg(
        collect_list("item").alias("items")
    )
    return itemsets.select(sort_array("items").alias("items"), "support")
