"""A Bloom filter built with Spark and probed with NumPy inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# Cap the filter at 2 ** 22 words (32 MB). Additional keys only raise the false positive rate.
_MAX_WORD_BITS = 22
_MIN_WORD_BITS = 10
_BIT_SHIFTS = (8, 14, 20, 26)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives. Each 64-bit hash sets four bits of a word."""

    words: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys_df: DataFrame, num_keys: int) -> "BloomFilter":
        """Build a filter from a single column of about `num_keys` uniformly distributed hashes."""
        word_bits = min(max(num_keys.bit_length() + 1, _MIN_WORD_BITS), _MAX_WORD_BITS)
        shift = 64 - word_bits
        mask_sql = " | ".join(
            f"shiftleft(1L, int((key >> {offset}) & 63))" for offset in _BIT_SHIFTS
        )
        by_word = keys_df.toDF("key").groupBy(shiftrightunsigned("key", shift))
        indices, masks = by_word.agg(bit_or(expr(mask_sql))).toArrow().columns
        words = np.zeros(2**word_bits, np.int64)
        words[indices.to_numpy()] = masks.to_numpy()
        return cls(words.view(np.uint64), shift)

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        words = self.words.take((hashes >> np.uint64(self.shift)).view(np.intp))
        for offset in _BIT_SHIFTS:
            bits = words >> (hashes >> np.uint64(offset) & np.uint64(63)) & np.uint64(1)
            hits = np.flatnonzero(bits > 0)
            indices = indices[hits]
            hashes = hashes[hits]
            words = words[hits]
        return indices
