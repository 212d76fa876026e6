"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from oddhours.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Word",
    "two words",
    "tie tie tie tie tie tie tie tie tie tie tie tie tie tie tie",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 日本語のテキスト 😀 e\u0301\u00a0no\u2003break\x00nul\x1c\x85",
    "same line\nsame line\r\n\n  \nsame line",
]


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(generate_word(rng.randrange(vocabulary)) for _ in range(n_words))


def generate_word(word_id: int) -> str:
    syllables = ["ba", "ne", "ri", "lo", "tu", "ska", "fen", "dor", "mi", "pra"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def create_documents(spark, texts: Iterable[str | None]):
    """Create a DataFrame with one document per text, using its index as ``doc_id``."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_id(df, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by ``doc_id``."""
    rows = sorted(
        df.select("doc_id", *columns).toArrow().to_pylist(),
        key=lambda row: row["doc_id"],
    )
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]
