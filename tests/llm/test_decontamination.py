"""Tests that winnowing gives the same results as brute-force n-gram matching. All texts are synthetic."""

import random
import re

import numpy as np
import pytest

from oddhours.llm import queries, queries_sql
from oddhours.llm.decontamination import drop_contaminated, find_contamination, winnow
from oddhours.llm.words import ngram_starts
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import assert_matches_sql, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id int, text string"


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
    ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return (
        len(words),
        len(hit_positions),
        spans,
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 0], ids=["in the scan", "by shuffle"]
)
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(1)
    items = [
        (size, generate_text(size, size)) for size in (1, 2, 3, 7, 12, 13, 14, 40, 100)
    ]
    items += [
        (100, generate_text(20, 0)),
        (9, generate_text(40, 40)),
        (None, generate_text(15, 15)),
        (200, generate_text(300, 2, vocabulary=2)),
    ]
    items += list(enumerate(EDGE_CASE_TEXTS, 300))
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(200, seed, vocabulary=2) for seed in range(10)),
    ]
    for seed in range(150):
        item_words = rng.choice(items[:12])[1].split()
        start = rng.choice([0, rng.randrange(len(item_words))])
        passage = rng.choice([" ", ",\n"]).join(
            item_words[start : start + rng.choice([12, 13, 14, 100])]
        )
        texts.append(
            f"{generate_text(rng.choice([0, 5, 300]), 1000 + seed)} {passage.upper()} {generate_text(seed % 3, -seed)}"
        )
    # An n-gram must not span the boundary between two adjacent documents.
    texts += [
        " ".join(generate_text(13, 13).split()[:6]),
        " ".join(generate_text(13, 13).split()[6:]),
    ]

    benchmark = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        create_documents(spark, texts),
        benchmark,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_by_id(result_df, *result_df.columns[1:]) == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_drops_document_at_five_percent_overlap(spark):
    passage = generate_text(13, 1)
    docs = create_documents(
        spark,
        [
            f"{passage} {generate_text(n_filler_words, 2)}"
            for n_filler_words in (247, 248)
        ],
    )
    assert collect_by_id(
        drop_contaminated(
            docs, create_small_dataframe(spark, [(1, passage)], ITEMS_SCHEMA)
        ),
        "doc_id",
    ) == [1]


def test_empty_benchmark_keeps_all_documents_without_shuffle(spark):
    clean_df = drop_contaminated(
        create_documents(spark, EDGE_CASE_TEXTS),
        create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and collect_by_id(clean_df, "text") == EDGE_CASE_TEXTS
    )


def test_fingerprint_density_is_about_one_quarter():
    hashes = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    starts = ngram_starts(np.array([0, len(hashes)]), 13)
    fingerprints = winnow(hashes, starts, 13)
    assert fingerprints.counts.sum() == len(starts) and len(fingerprints.values) / len(
        starts
    ) == pytest.approx(0.25, abs=0.01)


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(report, queries_sql.BENCHMARK_CONTAMINATION, sample_dir)
