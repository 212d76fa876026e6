"""Rule-based quality filtering using only built-in Spark expressions.

Thresholds are compiled into a single projection over per-text counts, so the filter needs no shuffle or Python
worker. Words are runs of non-space characters. Lines are split on line feeds, and blank lines are not counted. A ratio
with a zero denominator is null and never fails a threshold. Edge cases are handled as described in
:mod:`oddhours.llm`, so a null text has no words and fails the length check.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Threshold(NamedTuple):
    """Bounds on a count or ratio. A text fails if its ``measure`` is below ``at_least`` or above ``at_most``."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


# Ratio name -> (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_word_ratio": ("n_capital_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# Reject texts that are too short or mostly repetition.
BASE_THRESHOLDS = (
    Threshold("n_words", at_least=50),
    Threshold("repeat_word_ratio", at_most=0.5),
)
# Based on Rae et al. (2021), but without a maximum length so that books are retained.
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", 3, 10),
    Threshold("symbol_ratio", at_most=0.1),
    Threshold("stop_word_ratio", at_least=0.02),
    Threshold("letterless_word_ratio", at_most=0.2),
    Threshold("capital_word_ratio", at_most=0.6),
    Threshold("dup_line_ratio", at_most=0.5),
    Threshold("bullet_line_ratio", at_most=0.9),
    Threshold("ellipsis_line_ratio", at_most=0.3),
)

# Common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be
    der die und den von zu das mit sich des auf für ist im
    de la le et les en un du une que est pour dans
    el y los las se del por con no
    """.split())

_SPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_SPACE}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = f"^[{_SPACE}]*[-*\N{BULLET}]"
_ELLIPSIS_SUFFIXES = ("...", "\N{HORIZONTAL ELLIPSIS}")


def judge_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each document's counts and ``RATIOS``, the measures it ``failed``, and a ``kept`` flag.

    Thresholds are inclusive. A null or empty text has zero counts and null ratios.
    """
    counts_df = docs.select(
        "doc_id", F.inline(F.array(_compute_text_counts(F.col("text"), stop_words)))
    )
    failed = _failed_thresholds(thresholds)
    ratios = [_measure_column(name).alias(name) for name in RATIOS]
    return counts_df.select(
        "*", *ratios, failed.alias("failed"), (F.size(failed) == 0).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`judge_quality`."""
    counts_df = docs.select(
        F.struct("*").alias("doc"),
        F.inline(F.array(_compute_text_counts(F.col("text"), stop_words))),
    )
    return counts_df.filter(F.size(_failed_thresholds(thresholds)) == 0).select("doc.*")


def _measure_column(name: str) -> Column:
    return F.try_divide(*RATIOS[name]) if name in RATIOS else F.col(name)


def _failed_thresholds(thresholds: Sequence[Threshold]) -> Column:
    violations = [
        F.when(
            (_measure_column(name) < F.lit(at_least))
            | (_measure_column(name) > F.lit(at_most)),
            name,
        )
        for name, at_least, at_most in thresholds
    ]
    return F.array_compact(F.array(*violations).cast("array<string>"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. The optimizer would otherwise inline it into every lambda."""
    return F.transform(F.array(value), func)[0]


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct column with all counts for a text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    stop_word_forms = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )

    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        non_lowercase_words = parts["no_lower_case"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": count_matching(
                words, lambda word: word.isin(stop_word_forms)
            ),
            "n_letterless_words": count_matching(
                non_lowercase_words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_capital_words": count_matching(
                non_lowercase_words, lambda word: word.rlike(r"\p{Lu}")
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": count_matching(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def build_parts(words: Column) -> Column:
        non_lowercase_words = F.filter(words, lambda word: ~word.rlike(r"\p{Ll}"))
        return F.struct(
            words.alias("words"),
            lines.alias("lines"),
            non_lowercase_words.alias("no_lower_case"),
        )

    return _evaluate_once(_evaluate_once(words, build_parts), build_counts)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith(_ELLIPSIS_SUFFIXES[0]) | trimmed.endswith(
        _ELLIPSIS_SUFFIXES[1]
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.size(words) - 2
    trigrams = F.transform(
        F.slice(words, 1, n_trigrams),
        lambda word, start: F.struct(
            F.concat_ws(" ", word, words[start + 1], words[start + 2]).alias("window"),
            start.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_trigram, next_trigram = (
                F.get(sorted_trigrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_trigram) | (entry["window"] == next_trigram)

        return F.filter(sorted_trigrams, is_duplicate)["start"]

    def count_covered(starts: Column) -> Column:
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    return F.when(
        n_trigrams > 1,
        count_covered(_evaluate_once(F.sort_array(trigrams), find_duplicate_starts)),
    ).otherwise(0)
