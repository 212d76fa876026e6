"""Tests that scores match a reference context tree weighting (CTW) model. The small texts are synthetic."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddhours.llm import queries
from oddhours.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)

END_BYTE = 0xFF


def get_bit_contexts(text, depth):
    """Yield ``(context, bit)`` for each bit of a text.

    The context is the bit prefix of the current byte, followed by the preceding bytes, most recent first.
    """
    data = [END_BYTE] * depth + list((text or "").encode().lower()) + [END_BYTE]
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            ((bits[:k], *reversed(data[i - depth : i])), int(bits[k])) for k in range(8)
        )


def reference_ctw_scores(train_texts, texts, depth):
    """Compute CTW scores directly from the definition.

    A bit's probability is the factor by which observing it would change the root's weighted probability.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for leaf, bit in (
        observation
        for text in train_texts
        for observation in get_bit_contexts(text, depth)
    ):
        for size in range(1, depth + 2):
            counts[leaf[:size]][bit] += 1
            children[leaf[: size - 1]].add(leaf[:size])

    @cache
    def log_weighted(node, leaf=None, bit=None):
        a, b = (count + (value == bit) for value, count in enumerate(counts[node]))
        log_kt_estimate = (
            math.lgamma(a + 0.5)
            + math.lgamma(b + 0.5)
            - math.lgamma(a + b + 1)
            - math.log(math.pi)
        )
        if len(node) > depth:
            return log_kt_estimate
        path_child = leaf and leaf[: len(node) + 1]
        log_off_path = sum(
            log_weighted(child) for child in children[node] - {path_child}
        )
        return np.logaddexp(
            log_kt_estimate,
            log_off_path + (log_weighted(path_child, leaf, bit) if leaf else 0),
        ) - math.log(2)

    return [
        sum(
            log_weighted(leaf[:1], leaf, bit) - log_weighted(leaf[:1])
            for leaf, bit in get_bit_contexts(text, depth)
        )
        / math.log(10)
        for text in texts
    ]


def reference_unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    counts_per_doc = ([counts[token] for token in tokenize(text)] for text in texts)
    return [
        (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            np.log10(np.add(token_counts, 1) / (total + len(counts) + 1)).sum(),
        )
        for token_counts in counts_per_doc
    ]


@pytest.mark.parametrize("depth, max_broadcast_entries", [(4, 10**6), (3, 100), (2, 0)])
def test_scores_match_reference_for_any_broadcast_limit(
    spark, depth, max_broadcast_entries
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(40, seed, vocabulary=300).title() for seed in range(21)),
    ]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3 != 1]
    scored_df = score_documents(
        create_documents(spark, texts),
        F.col("doc_id") % 3 == 1,
        depth=depth,
        max_broadcast_entries=max_broadcast_entries,
    )
    actual = np.array(
        collect_by_id(
            scored_df, "score", "n_tokens", "n_known", "train_tokens", "base_score"
        )
    )
    assert actual[:, 0] == pytest.approx(
        reference_ctw_scores(train_texts, texts, depth), rel=1e-9
    )
    assert actual[:, 1:] == pytest.approx(
        np.array(reference_unigram_scores(train_texts, texts)), rel=1e-9
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = score_documents(create_documents(spark, ["", "some text"]), F.lit(True))
    assert (
        collect_by_id(
            scored_df, "bits_per_byte", "n_known", "train_tokens", "base_score"
        )
        == [(pytest.approx(8), 0, 0, 0)] * 2
    )


def test_report_counts_are_exact_and_model_compresses_held_out_text(
    spark, sample_dir, sample_texts
):
    report = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(report["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in report["doc_id"]
    ]
    train_texts = [
        text for text, held_out in zip(sample_texts, report["held_out"]) if not held_out
    ]
    unigram_stats = report[
        ["n_tokens", "n_known", "train_tokens", "base_score"]
    ].to_numpy()
    assert unigram_stats == pytest.approx(
        np.array(reference_unigram_scores(train_texts, sample_texts)), rel=1e-9
    )
    assert report[report["held_out"]]["bits_per_byte"].median() < 2.5


def test_rejects_invalid_depth(spark):
    with pytest.raises(ValueError, match="depth"):
        score_documents(create_documents(spark, []), depth=7)
