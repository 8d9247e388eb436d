"""Near-duplicate detection using HyperMinHash LSH, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are linked to a single representative.
2. Documents that share a sketch band fall in the same LSH bucket. Each is compared only with the
   bucket's most central member: first by estimated similarity, then on the full shingle sets.
3. A bucket is resolved if all its members end up in one connected component. For the other
   buckets, exact prefix and parity filters generate cross-component candidate pairs, which are
   verified the same way. No bucket is capped, collected into one task or expanded into all pairs.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bit_count,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    max_by,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
)

from playmart.llm import arrays
from playmart.llm.documents import unwrap_documents, wrap_documents
from playmart.llm.hyperminhash import HyperMinHash
from playmart.llm.texts import Texts, ascii_lower, apply_text_udf
from playmart.operators.graph import connected_components
from playmart.operators.joins import LookupTable, lookup_join
from playmart.operators.ranking import first_per_key
from playmart.scratch import materialize

# Number of 64-bit words in a shingle set's parity signature.
_PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for linking two documents as near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace, with A-Z
            lowercased. A text with fewer words produces a single shingle.
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        sketch: HyperMinHash parameters used to generate candidate pairs.
        tolerance: Pairs whose estimate is more than this many standard errors below the threshold
            are pruned before exact verification.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch: HyperMinHash = HyperMinHash()
    tolerance: float = 5.0

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words are never linked. Rows with the same id form one node with all
    their edges. Rows with a null id are never linked, have no component and are kept.
    """
    docs = docs.select(col("doc_id").cast("long").alias("node"), "text")
    sketches = materialize(_compute_sketches(docs, similarity))
    valid_sketches = sketches.filter("node IS NOT NULL AND size > 0")
    representatives = valid_sketches.groupBy("fingerprint").agg(
        F.min("node").alias("b"), count("*").alias("rows")
    )
    duplicate_lookup = LookupTable.of(
        representatives.filter("rows > 1").drop("rows"), ["fingerprint"]
    )
    exact_edges = duplicate_lookup.paired_with(valid_sketches).selectExpr(
        "node AS a", "b"
    )
    unique_sketches = duplicate_lookup.add_to(valid_sketches).filter(
        "b IS NULL OR b = node"
    )

    members = materialize(_bucket_members(unique_sketches, similarity.sketch))
    shingle_sets = materialize(_compute_shingle_sets(docs, members, similarity))
    edges = _verify_candidate_pairs(
        _pair_with_bucket_centres(members), shingle_sets, similarity
    )
    components = materialize(connected_components(edges))

    unresolved = LookupTable.of(
        _find_unresolved_members(members, components), ["node"]
    ).paired_with(shingle_sets)
    cross_edges = _verify_candidate_pairs(
        _find_cross_group_candidates(unresolved, similarity), shingle_sets, similarity
    )
    components = connected_components(
        materialize(components.toDF("a", "b").union(cross_edges).union(exact_edges))
    )

    min_ids = components.groupBy("label").agg(F.min("node").alias("smallest"))
    labelled = lookup_join(
        sketches, lookup_join(components, min_ids, ["label"]), ["node"]
    )
    component_id = coalesce("smallest", "node")
    return labelled.select(
        col("node").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate component, ordered by id and then by text."""
    assignments = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = assignments.groupBy("doc_id", "kept").count()
    duplicate_lookup = LookupTable.of(
        id_counts.filter("NOT kept OR count > 1").drop("count"), ["doc_id"]
    )
    wrapped_docs = wrap_documents(docs, doc_id=col("doc_id").cast("long"))
    unique_docs = unwrap_documents(
        duplicate_lookup.add_to(wrapped_docs).filter("kept IS NULL")
    )
    repeated_ids = duplicate_lookup.rows.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = LookupTable.of(repeated_ids, ["doc_id"]).matching(wrapped_docs)
    return unique_docs.union(
        unwrap_documents(first_per_key(repeated_docs, ["doc_id"], ["document.text"]))
    )


def compute_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles and the count per text."""
    words = texts.words(lambda char: "" if char in " \t\n\v\f\r" else ascii_lower(char))
    counts = texts.totals(words.owners)
    padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[
        arrays.concat_ranges(arrays.sizes_to_offsets(padded_counts)[:-1], counts)
    ] = words.hashes
    text_indices = np.repeat(np.arange(len(texts)), padded_counts)

    starts, hashes = arrays.window_hashes(padded, text_indices, width)
    text_indices = text_indices[starts]
    for start, end in pairwise(arrays.sizes_to_offsets(texts.totals(text_indices))):
        hashes[start:end].sort()
    is_distinct = arrays.mark_run_starts(text_indices, hashes)
    return hashes[is_distinct], texts.totals(text_indices[is_distinct])


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, with_shingles: bool = False
) -> DataFrame:
    """Return each `node` with its shingle set's `size`, 128-bit `fingerprint` and `registers`."""

    def sketch_batch(texts: Texts) -> pa.Array:
        hashes, sizes = compute_shingles(texts, similarity.shingle_words)
        shingle_sets = np.split(hashes, np.cumsum(sizes)[:-1])
        return arrays.to_struct_array(
            size=sizes,
            fingerprint=pa.array(
                hashlib.blake2b(shingles, digest_size=16).hexdigest()
                for shingles in shingle_sets
            ),
            registers=arrays.matrix_to_binary_array(
                similarity.sketch.sketch(hashes, sizes)
            ),
            **(
                {"shingles": arrays.to_list_array(hashes.view(np.int64), sizes)}
                if with_shingles
                else {}
            ),
        )

    schema = "size bigint, fingerprint string, registers binary"
    sketch_col = apply_text_udf(
        sketch_batch, f"{schema}, shingles array<bigint>" if with_shingles else schema
    )
    return docs.select("node", sketch_col.alias("described")).select(
        "node", "described.*"
    )


def _bucket_members(sketches: DataFrame, sketch: HyperMinHash) -> DataFrame:
    """Return `node` and `bucket` for LSH buckets with multiple members.

    `count` is the bucket size, and `company` is the node's total collisions across all buckets.
    """

    @arrow_udf("array<bigint>")
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        matrix = arrays.binary_array_to_matrix(registers, np.uint16, sketch.buckets)
        return arrays.matrix_to_list_array(sketch.band_keys(matrix))

    bands = sketches.select(
        "node", explode_outer(compute_band_keys("registers")).alias("bucket")
    )
    shared_buckets = LookupTable.of(
        bands.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    collision_count = F.sum(col("count") - 1).over(Window.partitionBy("node"))
    return (
        shared_buckets.paired_with(bands)
        .distinct()
        .withColumn("company", collision_count)
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the one with the most collisions, the most likely original."""
    centre = max_by("node", struct("company", "node")).alias("b")
    pairs = lookup_join(
        members, members.groupBy("bucket").agg(centre), ["bucket"], "inner"
    )
    return pairs.selectExpr("node AS a", "b").filter("a != b").distinct()


def _compute_shingle_sets(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingles for bucket members; this is cheaper than storing them for all documents."""
    member_ids = LookupTable.of(members.select("node").distinct(), ["node"])
    return _compute_sketches(
        member_ids.matching(docs).distinct(), similarity, with_shingles=True
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs by estimated similarity, then by exact Jaccard similarity."""
    pairs = _join_pair_nodes(
        _plausible(pairs, shingle_sets, similarity), shingle_sets, "shingles", "size"
    )
    overlap = F.size(array_intersect("of_a.shingles", "of_b.shingles"))
    is_similar = similarity.is_reached(overlap, col("of_a.size"), col("of_b.size"))
    return materialize(pairs.filter(is_similar).select("a", "b"))


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        node_attrs = nodes.select(
            col("node").alias(side), struct(*columns).alias(f"of_{side}")
        )
        pairs = lookup_join(pairs, node_attrs, [side], "inner")
    return pairs


def _plausible(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketch = similarity.sketch
    threshold = similarity.percent / 100

    @arrow_udf("boolean")
    def passes_sketch_filter(a: pa.Array, b: pa.Array) -> pa.Array:
        estimates, buckets = sketch.similarity(
            *(
                arrays.binary_array_to_matrix(
                    side.field("registers"), np.uint16, sketch.buckets
                )
                for side in (a, b)
            ),
            *(side.field("size").to_numpy() for side in (a, b)),
        )
        std_errors = np.sqrt(threshold * (1 - threshold) / buckets) + 1 / buckets**2
        return pa.array(estimates >= threshold - similarity.tolerance * std_errors)

    pairs = _join_pair_nodes(pairs, sketches, "registers", "size")
    return pairs.filter(passes_sketch_filter("of_a", "of_b")).select("a", "b")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `label` for members of buckets with unchecked cross-component pairs."""
    candidates = lookup_join(members.filter("count > 2"), components, ["node"])
    candidates = candidates.select(
        "bucket", "node", coalesce("label", "node").alias("label")
    )
    mixed_buckets = (
        candidates.groupBy("bucket")
        .agg(_has_multiple_labels().alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(candidates, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "label")
        .distinct()
    )


def _has_multiple_labels() -> Column:
    return F.min("label") != F.max("label")


def _parity_signature() -> Column:
    """Return a node's shingle count and a bitmap of the count's parity in each hash bin."""
    node_window = Window.partitionBy("node")
    word_index = pmod(shiftright("shingle", 6), _PARITY_WORDS)
    bit = expr("shiftleft(1L, int(shingle & 63))")
    masks = (when(word_index == i, bit).otherwise(0) for i in range(_PARITY_WORDS))
    parities = array(*(bit_xor(mask).over(node_window) for mask in masks))
    return struct(
        count("*").over(node_window).alias("count"), parities.alias("parities")
    )


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Bound the overlap of two sets using parity signatures (Sandes, Teodoro and Melo, 2020).

    Each differing parity bit implies at least one shingle in the symmetric difference.
    """
    diff_bits = (
        left["parities"][i].bitwiseXOR(right["parities"][i])
        for i in range(_PARITY_WORDS)
    )
    return (left["count"] + right["count"] - sum(map(bit_count, diff_bits))) / 2


def _select_prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest it shares with a similar set.

    `at_most` is the upper bound on the overlap in that case (Xiao et al., WWW 2008). Shingles found
    in only one component cannot match across components, so a text with many of them has no prefix.
    `outline` is the parity signature of the set's shingles that occur in multiple components.
    """
    postings = shingle_sets.select(
        "node", "label", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), _has_multiple_labels().alias("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    return (
        lookup_join(postings, shingle_stats.filter("mixed"), ["shingle"], "inner")
        .select(
            *postings.columns,
            max_overlap.alias("at_most"),
            _parity_signature().alias("outline"),
        )
        .filter(similarity.is_reached(col("at_most"), col("size"), col("at_most")))
    )


def _find_cross_group_candidates(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component pairs that pass the prefix and parity filters.

    For each shingle, the component where it is most frequent is excluded from the probe side of the
    join, which avoids self-joining a very large component. A text just below the threshold still
    collides with many of that component's members; the parity filter prunes those within the join.
    """
    prefixes = materialize(_select_prefix_shingles(shingle_sets, similarity))
    component_stats = prefixes.groupBy("shingle", "label").agg(
        count("*").alias("holders"), F.min("size").alias("least")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        max_by("label", struct("holders", "label")).alias("leader"),
        F.min("least").alias("least"),
        _has_multiple_labels().alias("mixed"),
    )
    prefix_bound = col("at_most")
    size = col("size")
    candidates = lookup_join(
        prefixes, shingle_stats.filter("mixed"), ["shingle"], "inner"
    )
    candidates = candidates.filter(
        similarity.is_reached(prefix_bound, size, col("least"))
    )
    probes = candidates.filter("label != leader")
    postings = candidates.select(
        "shingle", struct(*prefixes.drop("shingle").columns).alias("other")
    )
    parity_bound = _overlap_upper_bound(col("outline"), col("other.outline"))
    max_overlap = least(prefix_bound, "other.at_most", parity_bound)
    can_match = similarity.is_reached(max_overlap, size, col("other.size"))
    node_cols = ("node", "other.node")
    return (
        lookup_join(probes, postings, ["shingle"], "inner")
        .filter((col("label") != col("other.label")) & can_match)
        .select(least(*node_cols).alias("a"), greatest(*node_cols).alias("b"))
        .distinct()
    )
