"""Deterministic random values derived from a seed and a row key.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddhours.functions.cells import named
from oddhours.functions.literals import array_literal
from oddhours.functions.ranges import find_range_bucket

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Draws:
    """Random column generator that hashes the ``key`` columns. Different salts give independent values."""

    key: Sequence[str]
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return a random bigint."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), *map(named, self.key))

    def uniform(self, salt: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        return F.shiftrightunsigned(self.bits(salt), 11) / float(2**53)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return (low + F.pmod(self.bits(salt), F.lit(high - low + 1))).cast("int")

    def choice(self, salt: str, weights: Mapping) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(salt) * sum(weights.values())
        cumulative_weights = array_literal(
            list(accumulate(weights.values()))[:-1], "array<double>"
        )
        # Use binary search because a long comparison chain generates code that exceeds the JVM's compilation limit.
        return F.get(
            F.lit(list(weights)),
            F.shiftright(
                find_range_bucket(sample, cumulative_weights, len(weights)), 1
            ),
        )

    def normal(self, salt: str, mean: float, stddev: float) -> Column:
        """Sample a normally distributed double using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(1 - self.uniform(f"{salt} radius")))
        return mean + stddev * radius * F.cos(
            2 * math.pi * self.uniform(f"{salt} angle")
        )

    def poisson(self, salt: str, mean: float) -> Column:
        """Sample a Poisson count from a probability table truncated far into the tail."""
        counts = range(math.ceil(mean + 8 * math.sqrt(mean) + 8))
        return self.choice(
            salt,
            {
                k: math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
                for k in counts
            },
        )
