"""Test the Isolation Forest against its definition and a recursive reference implementation."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oddhours import ForestSettings, NoUsableRowsError
from oddhours.operators import trees
from oddhours.operators.explain import shapley_values
from oddhours.operators.forest import Forest, assemble_measure_vector
from oddhours.queries import modelling
from oddhours.queries.inputs import records, saved_forest
from oddhours.schema import MEASURES
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import collect_sorted_rows

TREE_SCHEMA = "tree_id bigint, nodes array<struct<node_no int, feature string, cut double, if_null double, n_rows int>>"


def average_path_length(n):
    return (
        {1: 0, 2: 1}.get(n)
        if n < 3
        else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
    )


def group_nodes_by_tree(nodes):
    forest = {}
    for node in nodes:
        forest.setdefault(node["tree_id"], {})[int(node["node_id"])] = node
    return list(forest.values())


def reference_path_length(tree, vector, node_id=1):
    node = tree[node_id]
    if node["feature"] == trees.LEAF:
        return average_path_length(node["n_rows"])
    value = vector[node["feature"]]
    goes_right = node["null_right"] if math.isnan(value) else value > node["cut"]
    return 1 + reference_path_length(tree, vector, 2 * node_id + int(goes_right))


def assert_tree_fits_rows(tree, rows, max_depth, node_id=1):
    node = tree[node_id]
    assert node["n_rows"] == len(rows) > 0
    expect_leaf = node_id.bit_length() - 1 == max_depth or (rows == rows[0]).all()
    assert (node["feature"] == trees.LEAF) == expect_leaf
    if not expect_leaf:
        goes_left = rows[:, node["feature"]] <= node["cut"]
        assert_tree_fits_rows(tree, rows[goes_left], max_depth, 2 * node_id)
        assert_tree_fits_rows(tree, rows[~goes_left], max_depth, 2 * node_id + 1)


@pytest.mark.parametrize(
    ("rows", "max_depth"), [(1, 1), (2, 1), (3, 2), (17, 5), (256, 8)]
)
def test_trees_split_until_rows_are_identical_or_max_depth(rows, max_depth):
    rng = np.random.default_rng(rows)
    adjacent_floats = rng.choice([1.0, np.nextafter(1.0, 2.0)], rows)
    pool = np.column_stack(
        [
            np.ones((rows, 9)),
            rng.integers(0, 3, rows),
            rng.normal(size=rows).round(),
            adjacent_floats,
        ]
    )
    fitted_trees = group_nodes_by_tree(trees.grow_trees(pool, range(20), rows, rng))
    assert len(fitted_trees) == 20
    for tree in fitted_trees:
        assert_tree_fits_rows(tree, pool, max_depth)


def test_split_features_and_thresholds_are_sampled_uniformly():
    pool = np.array([[0.0, 5.0, 0.0, 0.0], [1.0, 5.0, 1.0, 1.0]])
    nodes = trees.grow_trees(pool, range(6000), 2, np.random.default_rng(0))
    roots = nodes[nodes["node_id"] == 1]
    assert np.bincount(roots["feature"]) == pytest.approx(
        [2000, 0, 2000, 2000], rel=0.1
    )
    assert np.histogram(roots["cut"], bins=4, range=(0, 1))[0] == pytest.approx(
        [1500] * 4, rel=0.1
    )


@pytest.mark.parametrize("rows", [1, 300, 5000])
def test_batch_scoring_matches_row_by_row_reference(spark, rows):
    rng = np.random.default_rng(0)
    pool = np.column_stack(
        [rng.normal(size=(400, 3)), rng.integers(0, 4, 400), rng.random(400) < 0.02]
    )
    nodes = trees.grow_trees(pool, range(40), 256, rng)
    nodes["null_right"] = rng.random(len(nodes)) < 0.5
    samples = np.where(rng.random((60, 5)) < 0.1, np.nan, pool[:60])
    samples[0, nodes["feature"][0]] = nodes["cut"][0]
    lengths = np.array(
        [
            [reference_path_length(tree, vector) for tree in group_nodes_by_tree(nodes)]
            for vector in samples
        ]
    )

    vectors = [
        (row % 60, [None if math.isnan(x) else x for x in samples[row % 60]])
        for row in range(rows)
    ]
    df = create_small_dataframe(
        spark, vectors, "source int, vector array<double>"
    ).coalesce(1)
    mean_lengths = Forest(spark, nodes).mean_path_lengths(F.col("vector"), [7, 40])
    actual = df.select("source", mean_lengths).distinct().collect()
    assert len(actual) == min(rows, 60)
    for source, means in actual:
        assert means == pytest.approx(
            [lengths[source, :7].mean(), lengths[source].mean()], rel=1e-12
        )


def test_small_forest_scores_match_hand_computed_values(spark):
    stump = [
        (1, "login_hour", 18.0, 20.0, 256),
        (2, None, None, None, 255),
        (3, None, None, None, 1),
    ]
    forest = Forest.from_tree_table(
        create_small_dataframe(
            spark, [(0, stump), (1, [(1, None, None, None, 256)])], TREE_SCHEMA
        )
    )
    hours = create_small_dataframe(spark, [[18.0], [18.5], [None]], "login_hour double")
    inlier_score, outlier_score = (
        2 ** (-(path + average_path_length(256)) / 2 / average_path_length(256))
        for path in (1 + average_path_length(255), 1)
    )
    scores = dict(
        hours.select(
            "login_hour",
            forest.isolation_score(assemble_measure_vector(["login_hour"])),
        ).collect()
    )
    assert scores == pytest.approx(
        {18.0: inlier_score, 18.5: outlier_score, None: outlier_score}
    )


def test_rejects_forest_with_unknown_features_or_no_trees(spark):
    stump = [
        (1, "shoe_size", 1.0, 1.0, 2),
        (2, None, None, None, 1),
        (3, None, None, None, 1),
    ]
    with pytest.raises((ValueError, PySparkException), match="shoe_size"):
        Forest.from_tree_table(create_small_dataframe(spark, [(0, stump)], TREE_SCHEMA))
    with pytest.raises(ValueError):
        Forest.from_tree_table(create_small_dataframe(spark, [], TREE_SCHEMA))


def test_rejects_forest_too_deep_to_broadcast(spark):
    splits = [(1 << depth, "login_hour", 1.0, 1.0, 30 - depth) for depth in range(29)]
    leaves = [(2 * node[0] + 1, None, None, None, 1) for node in splits] + [
        (1 << 29, None, None, None, 1)
    ]
    with pytest.raises(ValueError, match="at most"):
        Forest.from_tree_table(
            create_small_dataframe(spark, [(0, splits + leaves)], TREE_SCHEMA)
        )


def test_supports_trees_with_more_than_256_leaves():
    rng = np.random.default_rng(0)
    pool = rng.random((3000, 2))
    nodes = trees.grow_trees(pool, range(3), len(pool), rng)
    expected = [
        np.mean(
            [reference_path_length(tree, vector) for tree in group_nodes_by_tree(nodes)]
        )
        for vector in pool[:200]
    ]
    assert trees.compute_node_depths(nodes).max() == 12
    assert trees.mean_path_lengths(nodes, pool[:200], [3])[:, 0] == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("rows", [1, 100, 600, 5000, 300_000])
def test_fit_depends_on_seed_but_not_row_order(spark, rows):
    df = spark.range(rows)
    vector = F.expr("array(double(id), double(id % 7))")
    forest = Forest.fit(df, vector, ["id"])
    roots = forest.nodes[forest.nodes["node_id"] == 1]
    assert list(roots["tree_id"]) == list(range(250)) and set(roots["n_rows"]) == {
        min(rows, 256)
    }
    assert (
        Forest.fit(df.orderBy(F.rand(1)), vector, ["id"]).nodes == forest.nodes
    ).all()
    if rows > 1:
        assert not np.array_equal(
            Forest.fit(df, vector, ["id"], ForestSettings(seed=43)).nodes, forest.nodes
        )


def test_fit_samples_from_entire_table(spark):
    settings = ForestSettings(trees=2000, sample_size=2)
    nodes = Forest.fit(
        spark.range(400_000), F.expr("array(id / 400000)"), ["id"], settings
    ).nodes
    thresholds = nodes["cut"][nodes["node_id"] == 1]
    # A uniform point between two uniform draws has mean 1/2 and variance 1/18.
    assert (thresholds.mean(), thresholds.var()) == pytest.approx(
        (1 / 2, 1 / 18), rel=0.08
    )


def test_fit_rejects_empty_input(spark):
    with pytest.raises(NoUsableRowsError):
        Forest.fit(spark.range(0), F.expr("array(double(id))"), ["id"])


def test_fit_rejects_low_cardinality_key(spark):
    with pytest.raises(ValueError, match="apart"):
        Forest.fit(
            spark.range(20_000).withColumn("half", F.col("id") % 2),
            F.expr("array(double(id))"),
            ["half"],
        )


def test_stored_node_table_contains_complete_forest(spark, sample_dir):
    nodes = modelling.fit_isolation_forest(spark, sample_dir).collect()
    sizes = {(node.tree_id, node.node_id): node.n_rows for node in nodes}
    assert (
        len(sizes) == len(nodes)
        and [sizes[tree_id, 1] for tree_id in range(250)] == [256] * 250
    )
    for tree_id, node_id, feature, threshold, n_rows, path_length in nodes:
        if feature is None:
            assert (
                threshold is None
                and (tree_id, 2 * node_id) not in sizes
                and node_id < 512
            )
            assert path_length == pytest.approx(
                node_id.bit_length() - 1 + average_path_length(n_rows)
            )
        else:
            assert path_length is None and 0 <= feature < 42
            assert (
                n_rows == sizes[tree_id, 2 * node_id] + sizes[tree_id, 2 * node_id + 1]
            )


def test_shapley_values_average_marginal_contributions_over_permutations(
    spark, awkward_dir
):
    forest = saved_forest(spark, awkward_dir)
    schema = "id int, " + ", ".join(f"{name} double" for name in MEASURES)
    record = create_small_dataframe(spark, [(1, 3.0, 30.0, None, 0.5, 9.0)], schema)
    values = [3.0, 30.0, math.nan, 0.5, 9.0]
    forest_trees = group_nodes_by_tree(forest.nodes)

    def score_coalition(feature_indices):
        vector = [
            value if index in feature_indices else math.nan
            for index, value in enumerate(values)
        ]
        return 2 ** (
            -np.mean([reference_path_length(tree, vector) for tree in forest_trees])
            / average_path_length(256)
        )

    expected = dict.fromkeys(MEASURES, 0.0)
    for order in permutations(range(5)):
        for step, index in enumerate(order):
            expected[MEASURES[index]] += (
                score_coalition(order[: step + 1]) - score_coalition(order[:step])
            ) / 120
    actual = dict(
        collect_sorted_rows(
            shapley_values(record, forest, ["id"]), "feature", "contribution"
        )
    )
    assert (
        actual == pytest.approx(expected, abs=1e-12) and actual["email_sent_count"] == 0
    )


def test_forest_round_trips_through_node_table(spark, awkward_dir):
    df = records(spark, awkward_dir).fillna(0.0)
    forest = Forest.fit(df, assemble_measure_vector(), ["record_id"])
    loaded = Forest.from_node_table(forest.node_table())
    assert df.filter(
        forest.isolation_score(assemble_measure_vector())
        != loaded.isolation_score(assemble_measure_vector())
    ).isEmpty()
