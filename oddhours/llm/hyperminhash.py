"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

The top eight bits of a hash select one of 256 buckets. For the minimum hash in a bucket, the register stores only
the leading zero count and the ten bits after the first set bit: 16 bits instead of MinHash's 64. Registers of
different hashes can therefore collide, so the similarity estimate subtracts the expected number of collisions.
"""

import math

import numpy as np

from oddhours.llm.batches import key_change_mask
from oddhours.llm.words import combine

BUCKETS = 256
MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_FRACTION_BITS = 53


def compute_registers(sorted_hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch of a set of hashes, which must be sorted in ascending order."""
    buckets = sorted_hashes >> np.uint64(56)
    is_bucket_min = key_change_mask(buckets)
    fraction = sorted_hashes[is_bucket_min] << np.uint64(8) >> np.uint64(
        64 - _FRACTION_BITS
    ) | np.uint64(1)
    mantissa, exponent = np.frexp(fraction.astype(np.float64))
    leading_zeros = _FRACTION_BITS - exponent
    registers = np.full(BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[buckets[is_bucket_min]] = ((leading_zeros + 1) << MANTISSA_BITS) + (
        2 * mantissa - 1
    ) * 2**MANTISSA_BITS
    return registers


class LshBanding:
    """Splits sketches into the longest LSH bands that satisfy ``MAX_FALSE_NEGATIVE_RATE`` at ``threshold``."""

    def __init__(self, threshold: float):
        band_sizes = (
            rows
            for rows in range(1, 17)
            if (1 - threshold**rows) ** (BUCKETS // rows) <= MAX_FALSE_NEGATIVE_RATE
        )
        self.rows = max(band_sizes, default=1)
        self.bands = BUCKETS // self.rows
        # Densification: small sets leave buckets empty, so each empty bucket copies the first non-empty one in its own
        # fixed random order. This keeps the match probability equal to the sets' similarity (Shrivastava, 2017).
        source, target = np.indices((BUCKETS, BUCKETS), np.uint64).reshape(2, -1)
        order = np.where(source == target, 0, combine([source, target])).reshape(
            BUCKETS, BUCKETS
        )
        self._preference = (
            order.argsort(0).argsort(0) << 8 | np.arange(BUCKETS)[:, None]
        ).astype(np.uint16)

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return a key per sketch and band, with the band index in its lowest byte. Sketches must be non-empty."""
        sources = (
            np.array(
                [
                    self._preference[sketch != EMPTY_REGISTER].min(0)
                    for sketch in sketches
                ],
                np.uint32,
            )
            & 0xFF
        )
        densified = sources << 16 | np.take_along_axis(sketches, sources, 1)
        hashes = combine(
            densified[:, : self.bands * self.rows].reshape(-1, self.rows).T
        ).view(np.int64)
        return hashes.reshape(-1, self.bands) << 8 | np.arange(self.bands)


def _collision_table() -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the expected width of the register cell containing the minimum hash, by log2 of hashes per bucket."""
    log_load = np.arange(-8, 40, 0.125)
    lower_bounds = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    tail_probs = np.exp(-np.outer(2**log_load, lower_bounds))
    return log_load, (tail_probs - tail_probs**2) @ lower_bounds / 2**MANTISSA_BITS


_LOG_LOAD, _CELL_WIDTH = _collision_table()


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    load_a = size_a / BUCKETS
    load_b = size_b / BUCKETS
    return (
        BUCKETS
        * load_a
        * load_b
        / (load_a + load_b)
        * np.interp(np.log2(load_a + load_b), _LOG_LOAD, _CELL_WIDTH)
    )


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and the number of buckets occupied in either."""
    n_occupied = _count_true((a | b) != EMPTY_REGISTER)
    n_matching = n_occupied - _count_true(a != b)
    return (n_matching - expected_collisions(size_a, size_b)) / n_occupied, n_occupied


def may_reach_threshold(
    threshold: float, estimate: np.ndarray, n_occupied: np.ndarray
) -> np.ndarray:
    """Check whether an estimate reaches ``threshold``, with a tolerance of five standard errors plus one bucket."""
    return (
        estimate
        >= threshold
        - 5 * math.sqrt(threshold * (1 - threshold)) / np.sqrt(n_occupied)
        - 1 / n_occupied
    )


def _count_true(mask: np.ndarray) -> np.ndarray:
    return mask.view(np.uint8).sum(1, dtype=np.uint16).astype(np.int64)
