"""Detect licences in documents using the Dice coefficient over word bigrams.

Texts and templates are both normalised to lower-case ASCII words, without punctuation or layout, and with canonical
spellings for a few words. A passage is a run of whole lines or sentences, so a notice can be found inside a long text.
With bigram sets ``P`` and ``T``, the coefficient is ``2 |P & T| / (|P| + |T|)``. It can reach a threshold ``t`` only if

    |T| * t / (2 - t)  <=  |P & T|  <=  |P|  <=  |T| * (2 - t) / t.

These bounds prune most templates for a text up front and limit how far a passage is extended. The templates ship in
the task closure, so there is no shuffle. See :mod:`oddhours.llm` for how edge-case rows are handled.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.llm.batches import distinct, map_texts, positions_to_rows
from oddhours.llm.license_templates import RESTRICTED, TEMPLATES, LicenseTemplate
from oddhours.llm.words import ASCII_ALPHANUMERIC, split_words

MIN_DICE = 0.8

# Maps spelling variants to their canonical form.
_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "unlicence": "unlicense",
    "https": "http",
}
_WORD_PATTERN = re.compile(r"[A-Za-z0-9]+")
_SEGMENT_END_PATTERN = re.compile(r"\n|[.!?](?=\s)")
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "array<struct<license: string, category: string, dice: double, start: int, end: int>>"
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "dice": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class LicenseMatch(NamedTuple):
    license: str
    category: str
    dice: float
    start: int
    end: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each document's primary ``license``, ``category`` and ``dice`` (null if no match), and all ``matches``.

    Matches do not overlap, and their ``start`` and ``end`` are code point offsets. They are ranked by the number of
    shared bigrams minus differing bigrams, with ties broken by higher coefficient, then by earlier position. The first
    is the primary match. A null or empty text has no matches.
    """
    matches_df = docs.select(
        "doc_id", _match_licenses(templates, min_dice).alias("matches")
    )
    primary = F.get("matches", 0)
    return matches_df.select(
        "doc_id",
        *(primary[name].alias(name) for name in ("license", "category", "dice")),
        "matches",
    )


def drop_licensed(
    docs: DataFrame,
    categories: Sequence[str] = (RESTRICTED,),
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Drop the rows of ``docs`` with a licence in ``categories``. All matches are checked, not only the primary one."""
    excluded = F.lit(list(categories)).cast("array<string>")
    return docs.where(
        ~F.arrays_overlap(_match_licenses(templates, min_dice)["category"], excluded)
    )


def _match_licenses(templates: Sequence[LicenseTemplate], min_dice: float) -> Column:
    if not 0 < min_dice <= 1:
        raise ValueError(
            f"The least Dice coefficient must be above 0 and at most 1, not {min_dice}."
        )
    return map_texts("text", LicenseMatcher(templates, min_dice).scan, _MATCHES_SCHEMA)


def normalise(text: str) -> list[str]:
    """Split a text into lower-case ASCII words with canonical spellings."""
    return [
        _SPELLINGS.get(word, word)
        for word in map(str.lower, _WORD_PATTERN.findall(text))
    ]


class LicenseMatcher:
    """Matches texts against licence templates using an inverted index of bigrams."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        self.templates = templates
        self.min_dice = min_dice
        self.bigrams = [
            set(pairwise(normalise(template.text))) for template in templates
        ]
        self.required = [
            " ".join(["", *normalise(template.required), ""]) for template in templates
        ]
        sizes = np.array([len(bigrams) for bigrams in self.bigrams])
        self.least_shared = np.maximum(
            np.ceil(sizes * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE), 1
        )
        self.largest_passage = np.floor(
            sizes * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
        )

        words = sorted(
            {word for bigrams in self.bigrams for bigram in bigrams for word in bigram}
        )
        word_to_id = {word: word_id for word_id, word in enumerate(words, 1)}
        word_to_id |= {
            variant: word_to_id[word]
            for variant, word in _SPELLINGS.items()
            if word in word_to_id
        }
        self.words = pa.array([word.encode() for word in word_to_id], pa.large_binary())
        self.word_numbers = np.array([*word_to_id.values(), 0])
        inverted_index = {}
        for template_id, bigrams in enumerate(self.bigrams):
            for first, second in bigrams:
                inverted_index.setdefault(
                    word_to_id[first] << 32 | word_to_id[second], []
                ).append(template_id)
        self.known_bigrams = pd.Index(list(inverted_index), dtype=np.int64)
        self.templates_of_bigram = pa.array(
            list(inverted_index.values()), pa.list_(pa.int64())
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text."""
        matches = [[] for _ in range(len(texts))]
        for row, template_ids in self._candidates(texts).items():
            matches[row] = self._matches(texts[row].as_py(), template_ids)
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _candidates(self, texts: pa.Array) -> dict[int, list[int]]:
        """Map each row to the templates that share enough bigrams with it. Rows without candidates are omitted."""
        words = split_words(texts, ASCII_ALPHANUMERIC)
        word_ids = self.word_numbers[
            pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        ][words.codes]
        starts = np.flatnonzero((word_ids[:-1] > 0) & (word_ids[1:] > 0))
        bigram_ids = self.known_bigrams.get_indexer(
            word_ids[starts] << 32 | word_ids[starts + 1]
        )
        row_bigrams = distinct(
            positions_to_rows(starts[bigram_ids >= 0], words.offsets) << 32
            | bigram_ids[bigram_ids >= 0]
        )
        postings = self.templates_of_bigram.take(row_bigrams & 0xFFFFFFFF)
        rows = np.repeat(row_bigrams >> 32, postings.value_lengths().to_numpy())
        pairs, n_shared = np.unique(
            rows << 32 | postings.values.to_numpy(), return_counts=True
        )
        candidates = {}
        for pair in pairs[n_shared >= self.least_shared[pairs & 0xFFFFFFFF]].tolist():
            candidates.setdefault(pair >> 32, []).append(pair & 0xFFFFFFFF)
        return candidates

    def _matches(self, text: str, template_ids: list[int]) -> list[LicenseMatch]:
        """Greedily select the best non-overlapping matches for the given templates."""
        words = normalise(text)
        normalised_text = " ".join(["", *words, ""])
        template_ids = [
            template_id
            for template_id in template_ids
            if self.required[template_id] in normalised_text
        ]
        if not template_ids:
            return []
        spans = np.array([match.span() for match in _WORD_PATTERN.finditer(text)])
        segment_ends = [match.start() for match in _SEGMENT_END_PATTERN.finditer(text)]
        bounds = distinct(
            np.searchsorted(spans[:, 0], [0, *segment_ends, len(text)])
        ).tolist()

        matches = []
        is_matched = np.zeros(len(words), bool)
        passages = (
            passage
            for template_id in template_ids
            for passage in self._passages(words, bounds, template_id)
        )
        for *_, start, end, template_id, dice in sorted(passages):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                matches.append(
                    LicenseMatch(
                        *self.templates[template_id][:2],
                        dice,
                        spans[start, 0],
                        spans[end - 1, 1],
                    )
                )
        return matches

    def _passages(
        self, words: list[str], bounds: list[int], template_id: int
    ) -> Iterator[tuple]:
        """Yield each run of segments that matches the template, as a tuple that starts with its sort key."""
        template_bigrams = self.bigrams[template_id]
        for start_segment, start in enumerate(bounds[:-1]):
            # Starting on a segment with no template bigram, even including the next word, can only lower the score.
            if template_bigrams.isdisjoint(
                pairwise(words[start : bounds[start_segment + 1] + 1])
            ):
                continue
            passage_bigrams = set()
            for end_segment in range(start_segment + 1, len(bounds)):
                end = bounds[end_segment]
                passage_bigrams.update(
                    pairwise(words[max(bounds[end_segment - 1] - 1, start) : end])
                )
                # Repeated lines add no new bigrams, so limit the number of segments as well.
                if (
                    max(len(passage_bigrams), (end_segment - start_segment) / 2)
                    > self.largest_passage[template_id]
                ):
                    break
                n_shared = len(passage_bigrams & template_bigrams)
                n_total = len(passage_bigrams) + len(template_bigrams)
                dice = 2 * n_shared / n_total
                if dice >= self.min_dice and self.required[template_id] in " ".join(
                    ["", *words[start:end], ""]
                ):
                    yield n_total - 3 * n_shared, -dice, start, end, template_id, dice
