"""Detect benchmark items in documents, including variants with different numbers, units or names.

Items and documents are normalized to templates, whose token windows (n-grams) are hashed and
joined. Windows that match at the same offset form an alignment. An alignment is valid if it has
enough literal words and binds the item's slots consistently: a document may replace Tom with Ann
throughout, but not with Ann in one place and Bob in another. Names are detected by capitalization,
so the plain words are also joined to catch copies with different casing.

The result depends only on a text's `footprint`, a fingerprint of the benchmark windows it contains
and their relative positions. Each distinct fingerprint is evaluated once, so an instruction shared
by many items and documents costs O(items + documents) rather than O(items * documents).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bit_xor,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    expr,
    flatten,
    lag,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from playmart.llm import arrays
from playmart.llm.bloom import BloomFilter
from playmart.llm.documents import text_digest, unwrap_documents, wrap_documents
from playmart.llm.templates import SENTENCE_STARTERS, Canonicaliser, Tokens
from playmart.llm.texts import iter_chunk_slices, prepare_text_for_udf
from playmart.operators.joins import LookupTable, lookup_join
from playmart.scratch import materialize_with_count, materialize

_WINDOW_SCHEMA = "window bigint, position bigint, slots array<bigint>"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: The window size in tokens. A shorter item forms a single window.
        min_item_tokens: Items with fewer tokens are ignored because they would match by chance.
        min_tokens, min_coverage: The document must match at least this number or this fraction of
            the item's tokens.
        min_consistency: The minimum ratio of distinct slot values on either side of an alignment
            to distinct value pairs. The ratio is 1 for a one-to-one mapping.
        min_literals: The minimum number of non-placeholder words an alignment must match, because
            any sequence of numbers or names matches any other.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.75
    min_literals: int = 3


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Check each row of `docs_df` for the items (`item_id`, `text`) in `benchmark_df`.

    Returns `doc_id`, `contaminated` and `n_items`, plus `item_id`, `coverage` and `reparameterised`
    for the item with the most `matched_tokens` (ties go to the smallest id). The result depends
    only on the text, so ids may be null or duplicated. Null or empty documents are clean, and null
    or empty items never match. Items that share an id are counted once.
    """
    digests_df = docs_df.select("doc_id", text_digest().alias("digest"))
    return (
        _build_contamination_lookup(docs_df, benchmark_df, criteria)
        .add_to(digests_df)
        .selectExpr(
            "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "best.*"
        )
        .fillna(
            {
                "n_items": 0,
                "matched_tokens": 0,
                "coverage": 0.0,
                "reparameterised": False,
            }
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated."""
    joined_df = _build_contamination_lookup(docs_df, benchmark_df, criteria).add_to(
        wrap_documents(docs_df, digest=text_digest())
    )
    return unwrap_documents(joined_df.filter("n_items IS NULL"))


def _build_contamination_lookup(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: ContaminationCriteria
) -> LookupTable:
    """Build a lookup from each contaminated text's `digest` to `n_items` and its `best` match."""
    items_df = benchmark_df.select(col("item_id").cast("long"), prepare_text_for_udf())
    common_words = BloomFilter.of(
        *materialize_with_count(_extract_lowercase_words(items_df))
    )
    index_df = materialize(_item_windows(items_df.distinct(), common_words, criteria))
    num_windows, widths, max_item_tokens = index_df.agg(
        count("*"), collect_set(size("slots")), F.max("item.tokens")
    ).first()
    window_lookup = LookupTable.of(index_df.select("window").distinct(), ["window"])
    candidates_df = _document_windows(
        docs_df, common_words, BloomFilter.of(window_lookup.rows, num_windows), widths
    )
    windows_df = materialize(
        _with_window_fingerprints(
            window_lookup.matching(candidates_df).distinct(), max_item_tokens or 0
        )
    )

    index_df = index_df.selectExpr(
        "window", "item", "position AS item_position", "slots AS item_slots"
    )
    matches_df = _find_item_matches(
        _find_window_hits(windows_df.drop("digest").distinct(), index_df), criteria
    )
    match_struct = struct(
        "item.item_id", "matched_tokens", "coverage", "reparameterised"
    )
    sort_key = struct(
        -col("matched_tokens"), "item.item_id", "reparameterised", "coverage"
    )
    summary_df = matches_df.groupBy("footprint").agg(
        count_distinct(struct("item.item_id")).alias("n_items"),
        min_by(match_struct, sort_key).alias("best"),
    )
    contaminated_df = lookup_join(
        windows_df.select("digest", "footprint").distinct(),
        summary_df,
        ["footprint"],
        "inner",
    )
    return LookupTable.of(contaminated_df.drop("footprint"), ["digest"])


def _with_window_fingerprints(windows_df: DataFrame, max_item_tokens: int) -> DataFrame:
    """Add `footprint`, a 128-bit fingerprint of each text's windows and their relative positions.

    No alignment can span a gap as long as the longest item, so gaps are capped at that length.
    """
    text_spec = Window.partitionBy("digest")
    ordered_spec = text_spec.orderBy("is_template", "position")
    is_same_form = lag("is_template").over(ordered_spec) == col("is_template")
    gap = when(is_same_form, col("position") - lag("position").over(ordered_spec))
    gaps_df = windows_df.withColumn("gap", least(gap, lit(max_item_tokens)))
    normalized_df = gaps_df.withColumn(
        "position", F.sum("gap").over(ordered_spec)
    ).drop("gap", "is_template")
    hashes = (
        bit_xor(xxhash64(lit(seed), "window", "position", "slots")) for seed in (0, 1)
    )
    return normalized_df.withColumn(
        "footprint", concat_ws(":", *(h.over(text_spec) for h in hashes))
    )


def _extract_lowercase_words(items_df: DataFrame) -> DataFrame:
    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                canonicaliser = Canonicaliser(
                    [SENTENCE_STARTERS, *batch["text"][chunk].to_pylist()]
                )
                yield pa.record_batch(
                    {"word": canonicaliser.lower_case_words().view(np.int64)}
                )

    return items_df.mapInArrow(extract_words, "word bigint").distinct()


def _iter_token_forms(
    batches: Iterator[pa.RecordBatch], common_words: BloomFilter
) -> Iterator[tuple[pa.RecordBatch, bool, Tokens]]:
    """Yield (rows, is_template, tokens) for each chunk, in verbatim and then template form."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            canonicaliser = Canonicaliser(batch["text"][chunk].to_pylist())
            yield batch[chunk], False, canonicaliser.verbatim()
            yield batch[chunk], True, canonicaliser.template(common_words)


def _hash_windows(
    tokens: Tokens, is_template: bool, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window start offsets and hashes. Verbatim and template forms hash differently."""
    starts, hashes = arrays.window_hashes(tokens.symbols, tokens.owners, width)
    return starts, (~hashes if is_template else hashes)


def _build_window_columns(
    tokens: Tokens, starts: np.ndarray, hashes: np.ndarray, width: int
) -> dict:
    return {
        "window": hashes.view(np.int64),
        "position": starts - np.searchsorted(tokens.owners, tokens.owners[starts]),
        "slots": arrays.matrix_to_list_array(
            tokens.slots[starts[:, None] + np.arange(width)].view(np.int64)
        ),
    }


def _item_windows(
    items_df: DataFrame, common_words: BloomFilter, criteria: ContaminationCriteria
) -> DataFrame:
    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_template, tokens in _iter_token_forms(batches, common_words):
            token_counts = np.bincount(tokens.owners)
            widths = np.minimum(token_counts, criteria.window) * (
                token_counts >= criteria.min_item_tokens
            )
            for width in set(widths.tolist()) - {0}:
                starts, hashes = _hash_windows(tokens, is_template, width)
                width_mask = widths[tokens.owners[starts]] == width
                row_indices = tokens.owners[starts[width_mask]]
                item = arrays.to_struct_array(
                    item_id=batch["item_id"].take(row_indices),
                    wording=batch["wording"].to_numpy()[row_indices] ^ is_template,
                    tokens=token_counts[row_indices],
                )
                windows = _build_window_columns(
                    tokens, starts[width_mask], hashes[width_mask], width
                )
                yield pa.record_batch({"item": item, **windows})

    item_schema = "item struct<item_id: bigint, wording: bigint, tokens: bigint>"
    return items_df.withColumn("wording", xxhash64("text")).mapInArrow(
        build_index, f"{item_schema}, {_WINDOW_SCHEMA}"
    )


def _document_windows(
    docs_df: DataFrame,
    common_words: BloomFilter,
    window_filter: BloomFilter,
    widths: list[int],
) -> DataFrame:
    """Hash every window of every document, emitting only those that pass `window_filter`."""

    def probe_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_template, tokens in _iter_token_forms(batches, common_words):
            for width in widths:
                starts, hashes = _hash_windows(tokens, is_template, width)
                hit_indices = window_filter.admitted(hashes)
                digests = batch["digest"].take(tokens.owners[starts[hit_indices]])
                windows = _build_window_columns(
                    tokens, starts[hit_indices], hashes[hit_indices], width
                )
                template_flags = np.full(len(hit_indices), is_template)
                yield pa.record_batch(
                    {"digest": digests, "is_template": template_flags, **windows}
                )

    texts_df = docs_df.select(text_digest().alias("digest"), prepare_text_for_udf())
    return texts_df.mapInArrow(
        probe_windows, f"digest string, is_template boolean, {_WINDOW_SCHEMA}"
    )


def _find_window_hits(windows_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join document windows to equal item windows in every alignment that has a literal word.

    Placeholder-only windows are looked up at the positions those alignments imply. Joining them on
    hash alone would pair every position in a numeric table with every item that lists numbers.
    """
    has_literal, item_has_literal = (
        array_contains(side, 0) for side in ("slots", "item_slots")
    )
    literal_hits_df = lookup_join(
        windows_df.filter(has_literal),
        index_df.filter(item_has_literal),
        ["window"],
        "inner",
    )
    alignments_df = literal_hits_df.selectExpr(
        "footprint", "item", "position - item_position AS shift"
    )
    placeholders_df = lookup_join(
        alignments_df.distinct(), index_df.filter(~item_has_literal), ["item"], "inner"
    )
    expected_df = placeholders_df.withColumn(
        "position", expr("item_position + shift")
    ).drop("shift")
    placeholder_hits_df = lookup_join(
        expected_df,
        windows_df.filter(~has_literal),
        ["footprint", "window", "position"],
        "inner",
    )
    return literal_hits_df.unionByName(placeholder_hits_df)


def _collect_distinct_elements(array_col: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Each group here covers only one item."""
    return array_distinct(flatten(collect_set(array_col)))


def _find_item_matches(
    hits_df: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return the (`footprint`, `item`) pairs whose consistent alignments meet `criteria`."""
    covered = expr("sequence(item_position, item_position + size(slots) - 1)")
    bindings = expr("filter(arrays_zip(item_slots, slots), pair -> pair.slots != 0)")
    literals = F.filter(covered, lambda _, i: col("slots")[i] == 0)
    alignments_df = hits_df.groupBy(
        "footprint", "item", expr("position - item_position AS shift")
    ).agg(
        _collect_distinct_elements(covered).alias("covered"),
        _collect_distinct_elements(bindings).alias("bindings"),
        size(_collect_distinct_elements(literals)).alias("literals"),
    )
    distinct_counts = (
        size(array_distinct(f"bindings.{side}")) for side in ("item_slots", "slots")
    )
    return (
        alignments_df.filter(
            least(*distinct_counts) >= criteria.min_consistency * size("bindings")
        )
        .filter(f"literals >= least({criteria.min_literals}, item.tokens)")
        .groupBy("footprint", "item")
        .agg(
            size(_collect_distinct_elements(col("covered")))
            .cast("long")
            .alias("matched_tokens"),
            bool_or(expr("bindings.item_slots != bindings.slots")).alias(
                "reparameterised"
            ),
        )
        .withColumn("coverage", expr("matched_tokens / item.tokens"))
        .filter(
            f"matched_tokens >= {criteria.min_tokens} OR coverage >= {criteria.min_coverage}"
        )
    )
