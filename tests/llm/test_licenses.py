"""Tests that licences are detected in synthetic text and that pruning loses no match found by brute force."""

import random
import re
import textwrap
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest

from oddhours.llm import queries
from oddhours.llm.license_templates import COPYLEFT, TEMPLATES, LicenseTemplate
from oddhours.llm.licenses import (
    LicenseMatcher,
    drop_licensed,
    find_licenses,
    normalise,
)
from tests.llm.corpus import collect_by_id, create_documents, generate_text


@pytest.fixture(scope="module")
def scan():
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    return lambda text: matcher.scan(pa.array([text]))[0].as_py()


def test_detects_every_template_reformatted_as_comment(scan):
    for template in TEMPLATES:
        comment = textwrap.fill(
            template.text.upper(), 50, initial_indent=" * ", subsequent_indent=" * "
        )
        text = f"É {generate_text(50, 1)}.\n{comment.replace('LICENSE', 'LICENCE')}\n{generate_text(50, 2)}"
        [match] = scan(text)
        assert (match["license"], match["dice"]) == (template.license, 1)
        assert normalise(text[match["start"] : match["end"]]) == normalise(
            template.text
        )


def test_detects_edited_license_but_not_truncated_license(scan):
    full_text = max(
        (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
        key=len,
    )
    [match] = scan(re.sub("(?i)the copyright holders?", "Example Works", full_text))
    assert match["license"] == "BSD-3-Clause" and 0.9 < match["dice"] < 1
    assert scan(full_text[: len(full_text) // 2]) == []


@pytest.mark.parametrize(
    "text",
    [
        "This work is licensed under the GNU General Public License, version 1.",
        "This work is licensed under the Example License.",
        "We spent the whole afternoon on whether software released under the MIT License can ever be sold.",
    ],
)
def test_similar_sentence_is_not_detected_as_license(scan, text):
    assert scan(text) == []


def test_best_passage_matches_brute_force():
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{size}", "made-up", generate_text(size, size, vocabulary=30))
        for size in (3, 5, 8, 13, 21)
    ]
    texts = []
    for seed in range(400):
        words = [
            *generate_text(seed % 9, seed, 30).split(),
            *rng.choice(templates).text.split(),
            *generate_text(3, -seed, 30).split(),
        ]
        texts.append(
            "".join(word + rng.choice("   \n") for word in words if rng.random() < 0.93)
        )

    def find_best_match(text):
        words, candidates = text.split(), []
        for start, end in combinations(
            sorted({0, *accumulate(len(line.split()) for line in text.split("\n"))}), 2
        ):
            for template in templates:
                bigrams = set(pairwise(words[start:end]))
                template_bigrams = set(pairwise(template.text.split()))
                if (
                    dice := 2
                    * len(bigrams & template_bigrams)
                    / (len(bigrams) + len(template_bigrams))
                ) >= 0.7:
                    candidates.append(
                        (
                            len(bigrams ^ template_bigrams)
                            - len(bigrams & template_bigrams),
                            -dice,
                            start,
                            end,
                            template.license,
                            dice,
                        )
                    )
        return min(candidates)[-2:] if candidates else None

    matches_per_doc = LicenseMatcher(templates, 0.7).scan(pa.array(texts)).to_pylist()
    assert [
        (matches[0]["license"], matches[0]["dice"]) if matches else None
        for matches in matches_per_doc
    ] == list(map(find_best_match, texts))
    assert 100 < sum(map(bool, matches_per_doc)) < 400


def test_lists_all_notices_and_breaks_primary_license_tie_by_position(spark):
    text = (
        "All rights reserved. Released under the ISC License.\n"
        + "Released under the MIT License\n" * 2
    )
    [(primary_license, matches)] = collect_by_id(
        find_licenses(create_documents(spark, [text])), "license", "matches"
    )
    assert primary_license == "ISC"
    assert [match["license"] for match in matches] == [
        "ISC",
        "MIT",
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_drops_documents_with_any_excluded_license(spark):
    mit = "This work is licensed under the MIT License."
    texts = [
        None,
        "",
        mit,
        f"{mit} All rights reserved.",
        "Released under the GNU GPL v3.",
    ]
    docs = create_documents(spark, texts).selectExpr("*", "'unrelated' AS matches")
    assert collect_by_id(drop_licensed(docs), "doc_id", "matches") == [
        (doc_id, "unrelated") for doc_id in (0, 1, 2, 4)
    ]
    assert collect_by_id(drop_licensed(docs, [COPYLEFT]), "text") == texts[:4]
    assert (
        collect_by_id(drop_licensed(docs, []), "text") == texts
        and drop_licensed(docs.limit(0)).isEmpty()
    )


def test_report_finds_license_notices_in_sample_data(spark, sample_dir, sample_texts):
    license_by_phrase = {
        "MIT L": "MIT",
        "Apache L": "Apache-2.0",
        "GNU G": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    license_by_phrase["All rights"] = "LicenseRef-All-Rights-Reserved"
    expected = [
        next(
            (
                license_id
                for phrase, license_id in license_by_phrase.items()
                if phrase in text
            ),
            None,
        )
        for text in sample_texts
    ]
    assert collect_by_id(
        queries.license_findings(spark, sample_dir), "license"
    ) == expected and any(expected)
