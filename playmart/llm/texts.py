"""NumPy representations of text batches for vectorised word processing within a task."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from playmart.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    position_multipliers,
    mark_run_starts,
)

# A task's arrays use a few dozen times the larger of this size and the size of the longest text.
CHUNK_BYTES = 2**19
BATCH_BYTES = 2**21
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Words:
    """Words in reading order, as parallel arrays of code point offsets, text indices and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> "Words":
        return Words(*(column[index] for column in vars(self).values()))

    def joined(self, run_starts: np.ndarray) -> "Words":
        """Merge each run of words into a single word, given the start index of each run."""
        ends = self.ends[np.roll(run_starts, -1) - 1]
        hashes = np.add.reduceat(self.hashes, run_starts)
        return Words(self.starts[run_starts], ends, self.owners[run_starts], hashes)


class Texts:
    """A batch of newline-terminated texts in one code point array. Nulls are treated as empty."""

    def __init__(self, texts: Iterable[str | None]):
        strings = [text or "" for text in texts]
        encoded = "\n".join([*strings, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(encoded, "<u4").astype(np.intp)
        self.bounds = sizes_to_offsets([len(text) + 1 for text in strings])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def table(self, convert: Callable[[str], int], dtype: type) -> np.ndarray:
        """Build a code point lookup table by applying `convert` to each distinct character."""
        table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        table[self._alphabet] = [convert(chr(code)) for code in self._alphabet]
        return table

    def words(
        self,
        normalise: Callable[[str], str],
        is_standalone: Callable[[str], bool] | None = None,
    ) -> Words:
        """Split the texts into words and hash each word.

        `normalise` maps a character to its canonical form, or to "" for a separator. A character
        matching `is_standalone` forms its own word, along with any combining marks that follow it.
        """
        normalised_table = self.table(
            lambda char: ord(normalise(char)[0]) + 1 if normalise(char) else 0,
            np.uint64,
        )
        is_word_char = (normalised_table > 0).take(self.codes)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_char, prepend=False)).reshape(-1, 2).T.copy()
        )
        if (
            is_standalone
            and (standalone_table := self.table(is_standalone, bool)).any()
        ):
            is_base = self.table(
                lambda char: unicodedata.category(char)[0] != "M", bool
            )
            base_positions = np.flatnonzero(is_base.take(self.codes))
            standalone_mask = standalone_table.take(self.codes.take(base_positions))
            splits = base_positions[1:][standalone_mask[1:] | standalone_mask[:-1]]
            splits = splits[is_word_char[splits] & is_word_char[splits - 1]]
            starts, ends = (
                np.sort(np.append(offsets, splits)) for offsets in (starts, ends)
            )
        text_indices = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self.bounds))
        )

        strides = np.diff(starts, prepend=0, append=len(self.codes))
        positions_in_word = np.arange(len(self.codes)) - np.repeat(
            np.append(0, starts), strides
        )
        hash_terms = (splitmix64(normalised_table) * (normalised_table > 0)).take(
            self.codes
        )
        hash_terms *= position_multipliers(strides.max()).take(positions_in_word)
        return Words(
            starts, ends, text_indices, splitmix64(np.add.reduceat(hash_terms, starts))
        )

    def totals(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the item count per text, or the sum of `weights` per text if given."""
        return np.bincount(text_indices, weights, minlength=len(self))


def ascii_lower(char: str) -> str:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return char.lower() if char.isascii() else char


def casefold_char(char: str, categories: str) -> str:
    """Case-fold a character if its major Unicode category is in `categories`; else return ""."""
    return char.casefold() if unicodedata.category(char)[0] in categories else ""


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a column into chunks of about `chunk_bytes` bytes without splitting any text."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(mark_run_starts(starts // chunk_bytes)), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def prepare_text_for_udf() -> Column:
    """Return the `text` column as valid UTF-8 and limit the Arrow batch size for Python UDFs.

    A default batch of documents is tens of megabytes, and the executor and its Python worker each
    hold several off-heap copies. The limit is only set if the session does not already have one.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return make_valid_utf8(col("text").cast("string")).alias("text")


def apply_text_udf(func: Callable[[Texts], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(Texts(texts[chunk].to_pylist()))
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return arrow_udf(apply_in_chunks, result_type)(prepare_text_for_udf())
