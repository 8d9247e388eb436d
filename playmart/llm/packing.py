"""Pack documents into as few fixed-length training sequences as possible.

Bin packing is planned for the whole corpus from a histogram of piece lengths, which has at most one
entry per possible length. Each piece is then assigned a slot by its rank among pieces of the same
length. The result does not depend on how the corpus is partitioned.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.llm import arrays
from playmart.llm.bins import Pattern, plan_bins
from playmart.llm.texts import BATCH_BYTES, iter_chunk_slices, prepare_text_for_udf
from playmart.llm.tokens import Encoder, validate_tokenizer_definition
from playmart.operators.joins import target_parallelism
from playmart.operators.ordered import Sequences
from playmart.scratch import materialize

CAPACITY = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "offset",
)
_SLICES_PER_TASK = 8


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    match_special_tokens: bool = True,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset within the document), `length` and
    `ids` (little-endian uint32). All pieces except the first are full. Null or empty text yields
    only the EOS token. Rows with null or duplicate ids are kept. If `match_special_tokens` is
    false, special token strings are encoded as ordinary text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition, match_special_tokens)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], BATCH_BYTES):
                token_ids, doc_lengths = encoder.encode(batch["text"][chunk])
                token_ids = np.insert(
                    token_ids, np.cumsum(doc_lengths), eos_token_id
                ).astype("<u4")
                yield _build_piece_batch(
                    batch["doc_id"][chunk], token_ids, doc_lengths + 1, capacity
                )

    return docs.select(col("doc_id").cast("long"), prepare_text_for_udf()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to rows whose `length` is between 1 and `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Bins that provably belong
    to an optimal packing are fixed first; the remainder is packed by best fit. Pieces of equal
    length are assigned slots in hash order of their `keys`, which also interleaves the sources.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: the plan has a few patterns per possible length, regardless of row count.
    slots = spark.createDataFrame(_build_slot_table(plan_bins(histogram, capacity)))
    ranked = _rank_within_length(pieces, histogram, keys)
    joined = ranked.join(broadcast(slots), "length")
    return joined.filter("rank BETWEEN first_rank AND last_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `ids`, `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": arrays.to_binary_array(token_ids, ends - starts),
        }
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], keys: Sequence[str]
) -> DataFrame:
    """Rank pieces from 1 within each length, splitting frequent lengths across tasks to avoid skew."""
    num_slices = _SLICES_PER_TASK * target_parallelism(pieces.sparkSession)
    counts = np.array(
        [histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)]
    )
    slices_per_length = lit(np.ceil(counts / max(counts.sum(), 1) * num_slices))
    rows = pieces.select(
        struct("*").alias("row"),
        col("length").cast("long"),
        (xxhash64(*keys) / 2.0**64 + 0.5).alias("draw"),
    )
    slice_id = floor(col("draw") * get(slices_per_length, col("length").cast("int")))
    return Sequences.sliced_by(rows, ["length"], ["draw"], slice_id).with_row_number(
        "rank"
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a table mapping each run of each pattern to the range of piece ranks that fills it."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_bin in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += pieces_per_bin * pattern.bins
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    pieces_per_bin,
                    offset,
                )
            )
            offset += length * pieces_per_bin
        sequence_id += pattern.bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
