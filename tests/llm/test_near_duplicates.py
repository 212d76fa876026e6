"""Tests that near-duplicate groups match an all-pairs comparison for any blocking options. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from oddhours.llm import hyperminhash, queries, queries_sql
from oddhours.llm.components import connected_components
from oddhours.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_word,
    generate_text,
)


def brute_force_near_duplicates(texts, shingle_size):
    words_per_doc = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in words_per_doc
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (len(shingles), label, label == doc_id)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus of copies above and below the threshold, a long transitive chain and many partial overlaps."""
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "Two\n\twords",
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    source = generate_text(100, 1)
    texts += [
        source,
        *(apply_random_edits(source, rng.randrange(9), rng) for _ in range(120)),
    ]
    variant = apply_random_edits(source, 10, rng)
    texts += [apply_random_edits(variant, 2, rng) for _ in range(60)]
    texts += [
        " ".join(generate_text(400, 2).split()[start : start + 60])
        for start in range(0, 300, 5)
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(rng.randrange(2, 40), 100 + seed)}"
        for seed in range(80)
    ]
    texts += [
        generate_text(4000, 4),
        apply_random_edits(generate_text(4000, 4), 200, rng),
        apply_random_edits(generate_text(4000, 4), 260, rng),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "shingle_words, cutting",
    [
        (2, {"block_documents": 16, "crowded_bucket": 8}),
        (2, {"block_documents": 7}),
        (5, {}),
    ],
    ids=["through hubs", "in small tiles", "as in production"],
)
def test_groups_match_brute_force(spark, shingle_words, cutting):
    texts = make_near_duplicate_corpus()
    result_df = find_near_duplicates(
        create_documents(spark, texts), shingle_words=shingle_words, **cutting
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(texts, shingle_words)


def test_groups_rows_with_same_id_and_keeps_null_ids(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, f"{text_b} more"),
        (None, text_a),
        (9, None),
        (10, None),
    ]
    rows += [(1, text_a), (11, "later"), (11, "earlier")]
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, text_a),
        (1, text_a),
        (9, None),
        (10, None),
        (11, "earlier"),
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        sample_dir,
    )


def test_connected_components_of_shuffled_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(100, 200)),
        (500, 500),
        (chain[1], chain[0]),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 200), 999]
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
        == expected
    )


def make_sketch_pairs(n_shared, n_exclusive, n_pairs):
    hashes = np.random.default_rng(n_shared).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_exclusive), dtype=np.uint64
    )
    sides = hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:]
    return [
        np.array([hyperminhash.compute_registers(np.sort(row)) for row in side])
        for side in sides
    ]


@pytest.mark.parametrize("shared", [8, 80, 800, 8000])
def test_jaccard_estimate_at_threshold_is_unbiased_with_no_false_negatives(shared):
    a, b = make_sketch_pairs(shared, shared // 8, 600)
    sizes = np.full(len(a), shared + shared // 8)
    estimate, used_registers = hyperminhash.estimate_jaccard(a, b, sizes, sizes)
    assert (
        estimate.mean() == pytest.approx(0.8, abs=0.005)
        and hyperminhash.may_reach_threshold(0.8, estimate, used_registers).all()
    )
    banding = hyperminhash.LshBanding(0.8)
    band_matches = banding.keys(a) == banding.keys(b)
    assert (
        band_matches.mean() == pytest.approx(0.8**banding.rows, abs=0.015)
        and band_matches.any(1).all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    a, b = make_sketch_pairs(0, 3000, 150)
    collisions = ((a[:, None] == b) & (b != hyperminhash.EMPTY_REGISTER)).sum(2)
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(3000, 3000), rel=0.1
    )
