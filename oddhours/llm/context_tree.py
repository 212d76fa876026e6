"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted from n-gram counts.

Each byte is decomposed into eight binary decisions, each with its own context tree over the preceding bytes. A node
with ``a`` zeros and ``b`` ones has the Krichevsky-Trofimov probability ``Pe(a, b)`` and the weighted probability

    Pw = (Pe + product of its children's Pw) / 2,    or Pe at full depth.

``Pe / (2 Pw)`` is then the posterior probability that longer contexts add no information. To predict a bit, a node
gives this weight to its own estimate ``(count + 1/2) / (a + b + 1)`` and the remaining weight to its child's
prediction. This averages over all pruned trees.

A *gram* packs a context and the following byte into one integer, with the most recent byte most significant. The
subtrees below the two most recent context bytes are independent, so tasks solve them in parallel. Only the top two
levels, at most 65,535 nodes regardless of corpus size, are solved on the driver.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddhours.llm.batches import totals, rebatch_by_key

MIN_DEPTH, MAX_DEPTH = 2, 6

_NODE_SCHEMA = "key bigint, zeros bigint, ones bigint, log_children double"


class _Nodes(NamedTuple):
    """Nodes at one tree level. Keys pack the decision (a 1, then the bits so far) and the context, latest first."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def log_estimated(self) -> np.ndarray:
        return _log_kt_estimate(self.zeros, self.ones)

    def log_weighted(self) -> np.ndarray:
        return np.logaddexp(self.log_estimated(), self.log_children) - math.log(2)

    def mixture(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients of the prediction ``local_term[node, bit] + child_weight[node] * child_prob``."""
        log_odds = self.log_children - self.log_estimated()
        estimates = (np.column_stack([self.zeros, self.ones]) + 0.5) / (
            self.zeros + self.ones + 1
        )[:, None]
        return np.exp(-np.logaddexp(0, log_odds))[:, None] * estimates, np.exp(
            -np.logaddexp(0, -log_odds)
        )

    def parents(self) -> tuple["_Nodes", np.ndarray]:
        """Return the parent level and the index of each node's parent."""
        parent_columns, parent_idx = totals(
            self.key >> 8, self.zeros, self.ones, self.log_weighted()
        )
        return _Nodes(*parent_columns), parent_idx


def log10_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Add log10 P(byte | context) as ``value`` to n-grams (``key``) with training counts (``n``, possibly 0)."""
    subtree = (
        F.shiftright("key", 8 * (depth - MIN_DEPTH)).bitwiseAND(0xFFFF).alias("subtree")
    )
    partitioned_df = (
        grams.select("key", "n", subtree)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )
    partials_df = partitioned_df.mapInArrow(
        partial(_compute_first_level_partials, depth=depth), _NODE_SCHEMA
    )
    first_level_df = partials_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _Nodes._fields[1:])
    )
    top_mixtures = _compute_top_level_mixtures(
        _Nodes(
            *(
                column.to_numpy()
                for column in first_level_df.toArrow().sort_by("key").columns
            )
        )
    )
    return partitioned_df.mapInArrow(
        partial(_predict, depth=depth, crown=top_mixtures),
        "key bigint, n bigint, value double",
    )


def _compute_first_level_partials(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "subtree"):
        for roots, *_ in _solve_subtrees(batch, depth):
            yield pa.record_batch(list(roots.parents()[0]), _Nodes._fields)


def _compute_top_level_mixtures(first_level: _Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Combine the depth-0 and depth-1 mixtures into lookup tables indexed by depth-1 key."""
    roots, root_idx = first_level.parents()
    (root_local_term, root_child_weight), (local_term, child_weight) = (
        roots.mixture(),
        first_level.mixture(),
    )
    combined_local_term = np.zeros((2**16, 2))
    combined_child_weight = np.ones(2**16)
    combined_local_term[first_level.key] = (
        root_local_term[root_idx] + root_child_weight[root_idx, None] * local_term
    )
    combined_child_weight[first_level.key] = root_child_weight[root_idx] * child_weight
    return combined_local_term, combined_child_weight


def _predict(
    batches: Iterator[pa.RecordBatch], depth: int, crown: tuple
) -> Iterator[pa.RecordBatch]:
    local_term, child_weight = crown
    for batch in rebatch_by_key(batches, "subtree"):
        log10_probs = np.zeros(batch.num_rows)
        for roots, root_idx, bit, prediction in _solve_subtrees(batch, depth):
            parent_keys = roots.key[root_idx] >> 8
            log10_probs += np.log10(
                local_term[parent_keys, bit] + child_weight[parent_keys] * prediction
            )
        yield pa.record_batch(
            [batch["key"], batch["n"], log10_probs], ["key", "n", "value"]
        )


def _solve_subtrees(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[_Nodes, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits, yield the subtree roots and each n-gram's root index, bit and root prediction."""
    grams = batch["key"].to_numpy()
    counts = batch["n"].to_numpy()
    byte, context = np.divmod(grams, 256**depth)
    for shift in range(7, -1, -1):
        bit = byte >> shift & 1
        keys = (256 + byte) >> (shift + 1) << (8 * depth) | context
        order = np.argsort(keys)
        (keys, zeros, ones), sorted_node_idx = totals(
            keys[order], (counts * (1 - bit))[order], (counts * bit)[order]
        )
        node_idx = np.empty_like(sorted_node_idx)
        node_idx[order] = sorted_node_idx

        nodes = _Nodes(keys, zeros, ones, _log_kt_estimate(zeros, ones))
        prediction = (np.where(bit, ones[node_idx], zeros[node_idx]) + 0.5) / (
            (zeros + ones)[node_idx] + 1
        )
        for _ in range(depth - MIN_DEPTH):
            nodes, parent_idx = nodes.parents()
            node_idx = parent_idx[node_idx]
            local_term, child_weight = nodes.mixture()
            prediction = local_term[node_idx, bit] + child_weight[node_idx] * prediction
        yield nodes, node_idx, bit, prediction


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (
        _log_gamma(zeros, 0.5)
        + _log_gamma(ones, 0.5)
        - _log_gamma(zeros + ones, 1)
        - math.log(math.pi)
    )


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    encoded = pa.array(counts).dictionary_encode()
    values = np.array(
        [math.lgamma(count + shift) for count in encoded.dictionary.to_pylist()]
    )
    return values[encoded.indices.to_numpy()]
