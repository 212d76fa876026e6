"""Check Spark-native counts against plain Python, and each quality threshold against synthetic low-quality text."""

import re
from collections import Counter

from oddhours.llm import queries
from oddhours.llm.quality import Threshold, drop_low_quality, judge_quality
from oddhours.sources.tables import read_table
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentences(count=12):
    return [
        f"The {generate_text(4, seed)} of {generate_text(4, -seed - 100)}"
        for seed in range(count)
    ]


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c A b c",
        "ab c d a bc d",
        "<#> $%&|*",
        generate_text(30_000, 0, 40),
    ]
    texts += [generate_text(size, size, vocabulary=4) for size in range(40)]
    assert collect_by_id(
        judge_quality(create_documents(spark, texts)), *COUNT_COLUMNS
    ) == [brute_force(text or "") for text in texts]


def test_each_threshold_rejects_text_that_violates_it(spark):
    valid_text = "\n".join(generate_sentences())
    failing_texts = {
        "n_words": " ".join(valid_text.split()[:49]),
        "repeat_word_ratio": f"{valid_text} {valid_text}",
        "mean_word_length": f"{valid_text} {'x' * 900}",
        "symbol_ratio": valid_text.replace("a", "a#"),
        "stop_word_ratio": generate_text(100, 1),
        "letterless_word_ratio": " ".join([valid_text, *map(str, range(1000, 1040))]),
        "capital_word_ratio": valid_text.upper(),
        "dup_line_ratio": "".join(
            f"{line}\nHome\n{line[::-1]}\nHome\n" for line in generate_sentences()
        )
        + "Home\nHome\nHome",
        "bullet_line_ratio": "\n".join(
            f" \N{BULLET} {line}" for line in generate_sentences()
        ),
        "ellipsis_line_ratio": "\n".join(
            f"{line}... " for line in generate_sentences()
        ),
    }
    quality_df = judge_quality(
        create_documents(
            spark,
            [valid_text, " ".join(valid_text.split()[:50]), *failing_texts.values()],
        )
    )
    assert collect_by_id(quality_df, "failed", "kept") == [([], True)] * 2 + [
        ([metric], False) for metric in failing_texts
    ]


def test_custom_thresholds_filter_without_python_udf_or_shuffle(spark):
    docs_df = create_documents(spark, ["one", "one two", "one two three"]).coalesce(1)
    filtered_df = drop_low_quality(docs_df, [Threshold("n_words", 2, 2)])
    assert collect_by_id(filtered_df, "text") == ["one two"] and not re.search(
        "Python|Arrow|Exchange", get_executed_plan(filtered_df)
    )


def test_quality_report_matches_brute_force_and_labels(spark, sample_dir, sample_texts):
    report_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (*counts, counts[0] < 50 or 100 * counts[-1] > 50 * counts[0])
        for counts in map(brute_force, sample_texts)
    ]
    assert collect_by_id(report_df, *COUNT_COLUMNS, "base_failed") == expected
    labelled_pdf = report_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    pass_rate = (
        labelled_pdf[~labelled_pdf["base_failed"]].groupby("quality")["kept"].mean()
    )
    assert (
        pass_rate[1] > 0.99
        and pass_rate[0] < 0.05
        and not labelled_pdf[labelled_pdf["base_failed"]]["kept"].any()
    )
