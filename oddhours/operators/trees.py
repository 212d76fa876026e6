"""NumPy routines that build and traverse Isolation Forest trees inside Spark tasks.

The method is from Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. A forest is an array of
``NODE`` records, sorted by tree and node. The root is node 1, and the children of k are 2k and 2k + 1.

This module is pickled by value and sent to the executors with the functions that use it. It therefore
imports nothing else from the package, and the package does not need to be installed on the executors.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1
NODE = np.dtype(
    [
        ("tree_id", "i8"),
        ("node_id", "i8"),
        ("feature", "i8"),
        ("cut", "f8"),
        ("n_rows", "i8"),
        ("null_right", "?"),
    ],
    align=True,
)
_EULER_GAMMA = 0.5772156649
# Trees are traversed in small batches so that their row bitsets fit in the CPU cache.
_BYTES_PER_TRAVERSAL = 2**20
# Minimum batch size at which it is worth deduplicating splits that partition the rows identically.
_SPLIT_DEDUP_ROW_THRESHOLD = 192


def average_path_length(num_rows):
    """Return the average number of splits needed to isolate one of ``num_rows`` rows."""
    n = np.maximum(num_rows, 2)
    return np.where(
        num_rows > 2,
        2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n,
        num_rows == 2,
    )


def compute_node_depths(nodes: np.ndarray) -> np.ndarray:
    """Return the depth of each node, with the root at depth 0."""
    return np.frexp(nodes["node_id"])[1] - 1


def compute_path_lengths(nodes: np.ndarray) -> np.ndarray:
    """Return, for each node, the path length of a row that terminates there."""
    return compute_node_depths(nodes) + average_path_length(nodes["n_rows"])


def grow_trees(
    training_data: np.ndarray,
    tree_ids: Sequence[int],
    sample_size: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow all trees level by level, each on its own sample of ``sample_size`` rows from ``training_data``."""
    if sample_size < len(training_data):
        sample_idx = np.concatenate(
            [
                rng.choice(len(training_data), sample_size, replace=False)
                for _ in tree_ids
            ]
        )
    else:
        sample_idx = np.tile(np.arange(sample_size), len(tree_ids))
    # For each sampled row, the index of its node within the current level.
    node_idx = np.repeat(np.arange(len(tree_ids)), sample_size)
    levels = [_create_leaf_nodes(tree_ids, 1, node_idx)]
    codes = _encode_values(training_data)

    for _ in range(max(sample_size - 1, 1).bit_length()):
        level = levels[-1]
        split_nodes, features = _sample_split_features(
            codes, sample_idx, node_idx, len(level), rng
        )
        node_to_split = np.full(len(level), -1)
        node_to_split[split_nodes] = np.arange(len(split_nodes))
        active_samples = np.flatnonzero(node_to_split[node_idx] >= 0)
        sample_idx = sample_idx[active_samples]
        node_idx = node_to_split[node_idx[active_samples]]

        values = training_data[sample_idx, features[node_idx]]
        thresholds = _sample_split_thresholds(values, node_idx, len(split_nodes), rng)
        level["feature"][split_nodes], level["cut"][split_nodes] = features, thresholds
        node_idx = 2 * node_idx + (values > thresholds[node_idx])
        child_ids = 2 * level["node_id"][split_nodes, None] + [0, 1]
        levels.append(
            _create_leaf_nodes(
                level["tree_id"][split_nodes].repeat(2), child_ids.ravel(), node_idx
            )
        )
    nodes = np.concatenate(levels, dtype=NODE)
    return nodes.take(np.argsort(nodes["tree_id"], kind="stable"))


def _create_leaf_nodes(tree_ids, node_ids, node_idx: np.ndarray) -> np.ndarray:
    level = np.zeros(len(tree_ids), NODE)
    level["tree_id"], level["node_id"] = tree_ids, node_ids
    level["feature"], level["n_rows"] = LEAF, np.bincount(node_idx)
    return level


def _encode_values(training_data: np.ndarray) -> np.ndarray:
    """Encode values as small integers that preserve equality, padding rows so they can be compared 8 bytes at a time."""
    codes = np.zeros(
        (len(training_data), training_data.shape[1] + -training_data.shape[1] % 8),
        np.min_scalar_type(len(training_data)),
    )
    for feature, (sorted_values, values) in enumerate(
        zip(np.sort(training_data.T), training_data.T)
    ):
        codes[:, feature] = sorted_values.searchsorted(values)
    return codes


def _sample_split_features(
    codes: np.ndarray,
    sample_idx: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    rng: np.random.Generator,
):
    """Return the indices of nodes whose samples are not all equal, and a random non-constant feature for each."""
    reference_by_node = np.empty(num_nodes, np.intp)
    reference_by_node[node_idx] = sample_idx
    reference_idx = reference_by_node[node_idx]
    differences = np.zeros((num_nodes, codes.shape[1]), codes.dtype)
    for words, diff_words in zip(
        codes.view(np.uint64).T, differences.view(np.uint64).T
    ):
        np.bitwise_or.at(diff_words, node_idx, words[sample_idx] ^ words[reference_idx])

    nodes, features = np.divmod(np.flatnonzero(differences != 0), codes.shape[1])
    candidate_counts = np.bincount(nodes)
    split_nodes = np.flatnonzero(candidate_counts)
    return (
        split_nodes,
        features[
            candidate_counts.cumsum()[split_nodes]
            - 1
            - rng.integers(candidate_counts[split_nodes])
        ],
    )


def _sample_split_thresholds(
    values: np.ndarray, node_idx: np.ndarray, num_nodes: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample each node's threshold uniformly from the half-open range [min, max) of its values."""
    low = np.full(num_nodes, np.inf)
    high = np.full(num_nodes, -np.inf)
    np.minimum.at(low, node_idx, values)
    np.maximum.at(high, node_idx, values)
    return np.minimum(
        low + (high - low) * rng.random(num_nodes), np.nextafter(high, low)
    )


def mean_path_lengths(
    nodes: np.ndarray, vectors: np.ndarray, tree_counts: Sequence[int]
) -> np.ndarray:
    """Return each vector's mean path length over the first n trees, with one column per n in ``tree_counts``.

    NaN represents a missing value. Trees are summed in a fixed order, so vectors that reach the same leaves tie exactly.
    Every tree is padded to the same depth with splits that send all rows to the left.
    """
    tree_idx = np.cumsum(nodes["node_id"] == 1) - 1
    depth = compute_node_depths(nodes)
    is_leaf = nodes["feature"] == LEAF
    num_leaves = 1 << int(depth.max())
    path_lengths = np.zeros((tree_idx[-1] + 1, num_leaves))
    leaf_idx = (nodes["node_id"] << (depth.max() - depth)) - num_leaves
    path_lengths[tree_idx[is_leaf], leaf_idx[is_leaf]] = compute_path_lengths(nodes)[
        is_leaf
    ]

    bitsets, bitset_idx = _build_right_branch_bitsets(nodes.compress(~is_leaf), vectors)
    node_to_bitset = np.zeros((num_leaves, len(path_lengths)), np.intp)
    node_to_bitset[nodes["node_id"][~is_leaf], tree_idx[~is_leaf]] = bitset_idx
    node_to_bitset = node_to_bitset[_traversal_order(num_leaves)]

    total, means = np.zeros(len(vectors)), {}
    batch_size = max(_BYTES_PER_TRAVERSAL // (num_leaves * bitsets[0].nbytes), 1)
    for start in range(0, max(tree_counts), batch_size):
        for tree, leaves in enumerate(
            _traverse_trees(
                bitsets[node_to_bitset[:, start : start + batch_size]], len(vectors)
            ),
            start,
        ):
            total += path_lengths[tree].take(leaves)
            if tree + 1 in tree_counts:
                means[tree + 1] = total / (tree + 1)
    return np.column_stack([means[count] for count in tree_counts])


def _build_right_branch_bitsets(
    splits: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitsets of the rows that take the right branch, and each split's bitset index. Bitset 0 is empty."""
    columns = np.zeros((vectors.shape[1], len(vectors) // 64 * 64 + 64))
    columns[:, : len(vectors)] = vectors.T
    features = splits["feature"].copy()
    thresholds = splits["cut"]
    if np.isnan(columns).any():
        # Each split reads one of two copies of its feature, with NaN replaced by -inf (go left) or +inf (go right).
        features += len(columns) * splits["null_right"]
        columns = np.vstack(
            [
                np.where(np.isnan(columns), fill_value, columns)
                for fill_value in (-np.inf, np.inf)
            ]
        )

    bitsets = [np.zeros((1, columns.shape[1] // 8), np.uint8)]
    bitset_idx = np.arange(1, len(splits) + 1)
    if len(vectors) < _SPLIT_DEDUP_ROW_THRESHOLD:
        bitsets.append(np.packbits(columns[features] > thresholds[:, None], axis=1))
    else:
        for feature, values in enumerate(columns):
            split_idx = np.flatnonzero(features == feature)
            threshold_ranks = np.unique(values).searchsorted(
                thresholds[split_idx], "right"
            )
            _, unique_idx, inverse_idx = np.unique(
                threshold_ranks, return_index=True, return_inverse=True
            )
            bitset_idx[split_idx] = sum(map(len, bitsets)) + inverse_idx
            bitsets.append(
                np.packbits(values > thresholds[split_idx[unique_idx], None], axis=1)
            )
    return np.concatenate(bitsets).view(np.uint64), bitset_idx


def _traversal_order(num_leaves: int) -> np.ndarray:
    """Return an unused 0 followed by node IDs level by level, with each level's left children before its right children."""
    order = np.array([0, 1])
    while len(order) < num_leaves:
        parents = order[len(order) // 2 :]
        order = np.concatenate([order, 2 * parents, 2 * parents + 1])
    return order[:num_leaves]


def _traverse_trees(bitsets: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the index of the leaf that each row reaches in each tree, given the nodes' right-branch bitsets.

    ``bitsets`` is indexed by node (in traversal order) and tree. It is modified in place to track the rows at each node.
    """
    leaf_idx = np.zeros(
        (bitsets.shape[1], num_rows), np.min_scalar_type(len(bitsets) - 1)
    )
    bitsets[0] = ~bitsets[0]
    for depth in range(len(bitsets).bit_length() - 1):
        left = bitsets[: 1 << depth]
        right = bitsets[1 << depth : 2 << depth]
        right &= left
        left ^= right
        leaf_idx += leaf_idx
        leaf_idx += np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8), axis=1, count=num_rows
        )
    return leaf_idx
