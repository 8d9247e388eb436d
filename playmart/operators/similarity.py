"""Exact similarity joins that avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup_join, spread
from playmart.operators.ordered import Sequences
from playmart.scratch import materialize

_SKETCH_WORDS = ("sketch_0", "sketch_1")


def match_within_one_edit(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each distinct `text` to the nearest of `entries` (`text`, `entry`) within one edit.

    Two strings are within edit distance 1 if and only if both can be split into the same prefix
    and suffix, dropping at most the character at the split point. Both sides enumerate their splits
    as join keys. Only the minimum entry per split is kept, so the join cannot fan out, no matter
    how similar the entries are.

    Returns:
        `text`, `distance` (0 or 1) and the minimum `entry` at that distance.
    """
    queries = queries.select("text", md5("text").alias("asker")).distinct()
    query_splits = materialize(_with_split_hashes(queries))
    entry_splits = _with_split_hashes(
        entries.groupBy("text").agg(F.min("entry").alias("entry"))
    )
    entry_splits = lookup_join(
        entry_splits, query_splits.select("cut").distinct(), ["cut"], "left_semi"
    )
    min_entry_per_split = entry_splits.groupBy("cut").agg(F.min("entry").alias("entry"))
    matches = lookup_join(query_splits, min_entry_per_split, ["cut"], "inner")
    best_matches = matches.groupBy("asker").agg(
        F.min(struct("distance", "entry")).alias("nearest")
    )
    return queries.join(best_matches, "asker").select("text", "nearest.*")


def _with_split_hashes(df: DataFrame) -> DataFrame:
    """Explode each row's unique `text` into hashed splits, at a cost linear in its length.

    Prefix hashes use character positions from the start, and suffix hashes use positions from the
    end. Both are therefore running XORs, which avoids rescanning the text for each split.
    """
    passthrough_cols = [name for name in df.columns if name != "text"]
    chars_with_sentinel = regexp_extract_all("text", lit(r"(?s).|\z"), 0)
    characters = (
        spread(df.withColumns({"digest": md5("text"), "size": length("text")}))
        .select(
            *passthrough_cols,
            "digest",
            "size",
            posexplode(chars_with_sentinel).alias("place", "letter"),
        )
        .withColumn("rest", col("size") - col("place"))
    )

    def build_running_hashes(position_col: str) -> tuple[Column, Column]:
        char_hash = xxhash64("letter", position_col)
        running_hash = bit_xor(char_hash).over(
            Window.partitionBy("digest").orderBy(position_col)
        )
        return running_hash, running_hash.bitwiseXOR(char_hash)

    (_, prefix_hash), (suffix_hash, next_suffix_hash) = build_running_hashes(
        "place"
    ), build_running_hashes("rest")
    hashed_df = characters.withColumns(
        {"head": prefix_hash, "tail": suffix_hash, "shortened": next_suffix_hash}
    )
    splits = hashed_df.selectExpr(
        *passthrough_cols,
        "place",
        "head",
        "stack(3, 1, tail, 1, shortened, IF(place = 0, 0, NULL), tail) AS (distance, tail)",
    )
    split_key = struct("distance", "place", "head", "tail").alias("cut")
    return splits.filter("distance IS NOT NULL").select(
        *passthrough_cols, "distance", split_key
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`.

    `members` has distinct (`owner`, `item`) rows. With each set's items sorted by ascending
    frequency, two similar sets must share an item in their prefixes (prefix filtering; Xiao, Wang,
    Lin and Yu, WWW 2008). Sets are therefore joined only on their rarest items, avoiding hot keys.
    Size, position and bit sketch bounds prune most candidate pairs within the join. The remaining
    overlaps are counted exactly, row by row, so no set is ever collected in one place.

    Returns:
        `owner` and `other_owner` (`owner` < `other_owner`), `shared` item count and `similarity`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    members = materialize(members)
    prefixes = materialize(_get_prefix_items(members, threshold, min_size))
    index_prefixes = prefixes.filter(
        _meets_jaccard_threshold(
            _suffix_length(""), col("size"), col("size"), threshold
        )
    )
    probe_prefixes = prefixes.select(
        "item", *(col(c).alias(f"other_{c}") for c in prefixes.columns[1:])
    )

    size = col("size")
    other_size = col("other_size")
    hamming_distance = sum(
        bit_count(col(w).bitwiseXOR(col(f"other_{w}"))) for w in _SKETCH_WORDS
    )
    sketch_bound = shiftright(size + other_size - hamming_distance, 1)
    max_overlap = least(_suffix_length(""), _suffix_length("other_"), sketch_bound)
    is_ordered_pair = expr("(size, owner) < (other_size, other_owner)")
    candidates = (
        lookup_join(probe_prefixes, index_prefixes, ["item"], "inner")
        .filter(
            is_ordered_pair
            & _meets_jaccard_threshold(max_overlap, size, other_size, threshold)
        )
        .select("owner", "other_owner", "size", "other_size")
        .distinct()
    )

    other_members = members.withColumnRenamed("owner", "other_owner")
    candidate_items = lookup_join(members, candidates, ["owner"], "inner")
    overlap = col("shared")
    return (
        lookup_join(
            candidate_items, other_members, ["other_owner", "item"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(overlap, size, other_size, threshold))
        .select(
            least("owner", "other_owner").alias("owner"),
            greatest("owner", "other_owner").alias("other_owner"),
            overlap,
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    """Check Jaccard similarity >= `threshold`, using integers to avoid boundary rounding errors."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    return (
        overlap * ratio.denominator >= (size + other_size - overlap) * ratio.numerator
    )


def _suffix_length(col_prefix: str) -> Column:
    """Return the number of items remaining in the set, including the current one."""
    return col(f"{col_prefix}size") - col(f"{col_prefix}place") + 1


def _get_prefix_items(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return each set's prefix: the items that could be its first match with a similar set."""
    bit_index = pmod(xxhash64("item"), lit(64 * len(_SKETCH_WORDS))).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    sketch_exprs = [
        bit_xor(when(shiftright(bit_index, 6) == index, mask).otherwise(0)).alias(word)
        for index, word in enumerate(_SKETCH_WORDS)
    ]
    set_stats = members.groupBy("owner").agg(count("*").alias("size"), *sketch_exprs)
    item_frequencies = members.groupBy("item").agg(count("*").alias("owners"))
    items_by_frequency = Sequences.evenly_sliced(
        lookup_join(members, item_frequencies, ["item"]), ["owner"], ["owners", "item"]
    )
    eligible_sets = set_stats.filter(col("size") >= min_size)
    ranked_items = lookup_join(
        items_by_frequency.with_row_number("place"), eligible_sets, ["owner"], "inner"
    )
    prefixes = ranked_items.filter(
        _meets_jaccard_threshold(
            _suffix_length(""), col("size"), _suffix_length(""), threshold
        )
    )
    return prefixes.select("item", "owner", "place", "size", *_SKETCH_WORDS)
