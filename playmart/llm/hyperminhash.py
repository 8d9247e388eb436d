"""HyperMinHash sketches (Yu and Weber, TKDE 2022): MinHash in floating-point notation."""

from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import splitmix64, position_multipliers

_COUNTER_BITS = 6
# Low hash bits that a double represents exactly. The bucket index comes from the higher bits.
_VALUE_BITS = 52


@dataclass(frozen=True)
class HyperMinHash:
    """Parameters and operations for HyperMinHash sketches.

    A set's hashes are partitioned into buckets. Each bucket's minimum is encoded in a 16-bit
    register as its leading-zero count plus one, followed by the `mantissa_bits` after its leading
    one. Empty buckets store 0. With the defaults, the probability that two sets with similarity
    0.75 share none of their 51 LSH bands is about one in a million.
    """

    bucket_bits: int = 8
    mantissa_bits: int = 10
    band_size: int = 5

    def __post_init__(self):
        if (
            self.mantissa_bits + _COUNTER_BITS > 16
            or self.bucket_bits + _VALUE_BITS > 64
        ):
            raise ValueError("A sketch has at most 12 bucket bits and 10 mantissa bits")
        if not 0 < self.band_size <= self.buckets:
            raise ValueError("A band has at least one register and at most all of them")

    @property
    def buckets(self) -> int:
        """The number of registers."""
        return 2**self.bucket_bits

    def sketch(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a row of registers per set, given concatenated 64-bit hashes and set sizes."""
        bucket_ids = (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.intp)
        flat_indices = (
            np.repeat(np.arange(len(sizes)) * self.buckets, sizes) + bucket_ids
        )
        values = (
            hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(1)
        ) / 2**_VALUE_BITS
        bucket_mins = np.ones(len(sizes) * self.buckets)
        np.minimum.at(bucket_mins, flat_indices, values)
        fractions, exponents = np.frexp(bucket_mins)
        mantissas = ((2 * fractions - 1) * 2**self.mantissa_bits).astype(np.int32)
        registers = (1 - exponents) << self.mantissa_bits | mantissas
        return registers.astype(np.uint16).reshape(-1, self.buckets)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Hash each LSH band of each sketch to a key. The sketched sets must be non-empty.

        Densification fills each empty bucket from the first non-empty one in its own random probe
        order (Shrivastava, ICML 2017). Otherwise all short texts would collide on empty bands.
        """
        bucket_ids = np.arange(self.buckets)
        sort_keys = splitmix64(np.arange(self.buckets**2)).reshape(self.buckets, -1)
        sort_keys[bucket_ids, bucket_ids] = 0
        probe_order = sort_keys.argsort(axis=0)
        probe_ranks = probe_order.argsort(axis=0).astype(
            np.min_scalar_type(self.buckets - 1)
        )
        source_buckets = probe_order[
            [probe_ranks[row > 0].min(axis=0) for row in registers], bucket_ids
        ]
        dense = splitmix64(
            np.take_along_axis(registers, source_buckets, axis=1) | source_buckets << 16
        )

        num_bands = self.buckets // self.band_size
        terms = (dense * position_multipliers(self.buckets))[
            :, : num_bands * self.band_size
        ]
        return terms.reshape(-1, num_bands, self.band_size).sum(axis=2).view(np.int64)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's estimated Jaccard similarity and the number of buckets used.

        Narrow registers can match by chance, so the expected number of collisions is subtracted.
        """
        num_filled = np.count_nonzero(left | right, axis=1)
        num_matches = np.count_nonzero((left == right) & (left > 0), axis=1)
        return (
            num_matches - self.expected_collisions(left_sizes, right_sizes)
        ) / num_filled, num_filled

    def expected_collisions(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of matching registers for disjoint sets of the given sizes.

        A bucket's minimum is approximately exponentially distributed. The product of the two
        densities is integrated over the value range of each leading-zero count, then multiplied by
        the mantissa step size in that range.
        """
        left_rate = left_sizes[:, None] / self.buckets
        right_rate = right_sizes[:, None] / self.buckets
        lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
        tail_prob = np.exp(-(left_rate + right_rate) * lower_bounds)
        overlap = (
            left_rate
            * right_rate
            / (left_rate + right_rate)
            * (tail_prob - tail_prob**2)
        )
        return (
            self.buckets * (overlap * lower_bounds).sum(axis=1) / 2**self.mantissa_bits
        )
