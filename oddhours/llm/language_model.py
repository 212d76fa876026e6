"""Score documents by their likelihood under a language model trained on the corpus.

The model uses context-tree weighting (:mod:`oddhours.llm.context_tree`) over the UTF-8 bytes of a text with A-Z
lower-cased, followed by an end marker. The baseline is a unigram model with add-one smoothing, whose tokens are
the runs of non-space characters plus one end token. Words are identified by a 64-bit hash.

Both models are lookup tables that grow with the corpus, and a score is a sum of their entries. The most frequent
entries are broadcast, up to a fixed limit. Only the rest, which are too rare to cause skew, go through a shuffle
join. Nothing is pruned, and no text is shuffled. See :mod:`oddhours.llm` for how edge-case rows are handled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oddhours.llm import context_tree
from oddhours.llm.batches import (
    flatten_bytes,
    list_array,
    map_texts,
    struct_array,
    slice_by_bytes,
    totals,
    sanitize_text,
)
from oddhours.llm.words import NON_SPACE, hash_words
from oddhours.sources.scratch import materialize

DEPTH = 4
MAX_BROADCAST_ENTRIES = 1_000_000

# Sentinel byte that never occurs in UTF-8. It pads the context at the start of a text and marks its end.
_BOUNDARY_BYTE = 0xFF
_END_TOKEN = 0
_SLICE_BYTES = 2 * 2**20
_MAX_KEYS_IN_TASK = 1_500_000
_MODEL_COMPONENTS = ("words", "grams")
_LOOKUP_SCHEMA = "struct<size: bigint, total: double, missing: array<bigint>>"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    depth: int = DEPTH,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on all documents except those for which ``held_out`` is true, then score every document.

    ``score`` is the log10 probability of the text given ``depth`` bytes of context, and ``bits_per_byte`` is its code
    length per byte, including the end marker. ``base_score`` sums ``log10((c + 1) / (N + V + 1))`` over the text's
    ``n_tokens``, where ``c`` is the token's training count, ``N`` (``train_tokens``) is the total training count and
    ``V`` is the vocabulary size. ``n_known`` counts tokens with ``c > 0``. With no training data, a byte costs eight
    bits. A null or empty text is scored as just the end marker, which is one token.

    All n-grams that share their last two context bytes are processed together in one task. At the default depth there
    are at most ``256**3`` of them, regardless of corpus size; each extra byte of depth multiplies that bound by 256.
    """
    if not context_tree.MIN_DEPTH <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(
            f"The depth must be {context_tree.MIN_DEPTH} to {context_tree.MAX_DEPTH} bytes, not {depth}."
        )
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")

    partial_counts = texts.select("held_out", sanitize_text("text").alias("text"))
    partial_counts = partial_counts.mapInArrow(
        partial(_count_keys, depth=depth), "part tinyint, key bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("part", "key").agg(F.sum("n").alias("n"))
    )
    words = counts.where("part = 0 AND n > 0").withColumn(
        "value", F.log10(F.col("n") + 1)
    )
    ngrams = materialize(
        context_tree.log10_probabilities(counts.where("part = 1"), depth)
    )
    entries = words.unionByName(ngrams.withColumn("part", F.lit(1).cast("tinyint")))

    buckets = entries.groupBy("part", _frequency_bucket().alias("level")).agg(
        F.count("*").alias("entries"), F.sum("n")
    )
    buckets = buckets.withColumnRenamed("sum(n)", "n").collect()
    word_buckets, ngram_buckets = (
        [row for row in buckets if row.part == part]
        for part in range(len(_MODEL_COMPONENTS))
    )
    train_tokens = sum(row.n for row in word_buckets)
    vocab_size = sum(row.entries for row in word_buckets)
    frequent_entries = [
        _collect_most_frequent(words, word_buckets, max_broadcast_entries),
        _collect_most_frequent(ngrams, ngram_buckets, max_broadcast_entries),
    ]

    doc_totals = _sum_entries(texts, entries, frequent_entries, depth)
    return doc_totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("word_sum")
            - F.col("n_tokens") * F.log10(F.lit(train_tokens + vocab_size + 1))
        ).alias("base_score"),
        "score",
        (-F.col("score") / F.log10(F.lit(2)) / F.col("n_grams")).alias("bits_per_byte"),
    )


def _frequency_bucket() -> Column:
    return F.ceil(4 * F.log2(F.col("n") + 1))


def _collect_most_frequent(
    entries: DataFrame, buckets: list[Row], limit: int
) -> pd.Series:
    """Collect the most frequent entries' values by key, taking as many whole frequency buckets as fit in ``limit``."""
    levels = []
    for row in sorted(buckets, key=lambda row: -row.level):
        limit -= row.entries
        if limit < 0:
            break
        levels.append(row.level)
    top_entries = (
        entries.where(_frequency_bucket().isin(levels)).select("key", "value").toArrow()
    )
    return pd.Series(top_entries["value"].to_numpy(), top_entries["key"].to_numpy())


def _sum_entries(
    texts: DataFrame, entries: DataFrame, frequent_entries: list[pd.Series], depth: int
) -> DataFrame:
    """Sum each text's model entries, using a broadcast lookup for frequent keys and a shuffle join for the rest."""
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(frequent_entries)

    def look_up_batch(batch: pa.Array) -> pa.Array:
        results = [
            _look_up_keys(*keys, table)
            for keys, table in zip(_extract_keys(batch, depth), broadcast_tables.value)
        ]
        return struct_array(**dict(zip(_MODEL_COMPONENTS, results)))

    lookups = map_texts(
        "text",
        look_up_batch,
        f"struct<words: {_LOOKUP_SCHEMA}, grams: {_LOOKUP_SCHEMA}>",
    )
    lookup_df = texts.select("doc_id", "held_out", lookups.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
    partial_sums = materialize(
        lookup_df.withColumn("row", F.monotonically_increasing_id())
    )

    missing = partial_sums.select(
        "row",
        F.posexplode(F.array("words.missing", "grams.missing")).alias("part", "keys"),
    )
    missing = missing.select(
        "row", F.col("part").cast("tinyint"), F.explode("keys").alias("key")
    )
    word_value, ngram_value = (
        F.when(F.col("part") == part, F.col("value"))
        for part in range(len(_MODEL_COMPONENTS))
    )
    rare_sums = (
        missing.join(entries.hint("merge"), ["part", "key"])
        .groupBy("row")
        .agg(
            F.count(word_value).alias("rare_words"),
            F.sum(word_value).alias("rare_word_sum"),
            F.sum(ngram_value).alias("rare_gram_sum"),
        )
    )
    return partial_sums.join(rare_sums.hint("merge"), "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "words.size AS n_tokens",
        "words.size - size(words.missing) + coalesce(rare_words, 0) AS n_known",
        "words.total + coalesce(rare_word_sum, 0) AS word_sum",
        "grams.size AS n_grams",
        "grams.total + coalesce(rare_gram_sum, 0) AS score",
    )


def _extract_keys(texts: pa.Array, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and byte n-gram keys, with per-text offsets. Every text has at least one of each."""
    hashes, word_offsets = hash_words(texts, NON_SPACE)
    tokens = np.insert(hashes.view(np.int64), word_offsets[1:], _END_TOKEN)
    end_marker_counts = np.arange(len(texts) + 1)

    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    padded = np.insert(
        data, np.repeat(offsets, depth + 1)[1:], _BOUNDARY_BYTE
    ).tobytes() + bytes(8)
    windows = np.ndarray(len(padded) - 8, "<i8", padded, strides=(1,))
    ngram_offsets = offsets + end_marker_counts
    ngrams = np.empty(ngram_offsets[-1], np.int64)
    for row, (start, end) in enumerate(
        zip(ngram_offsets[:-1].tolist(), ngram_offsets[1:].tolist())
    ):
        np.bitwise_and(
            windows[start + row * depth : end + row * depth],
            256 ** (depth + 1) - 1,
            out=ngrams[start:end],
        )
    return [(tokens, word_offsets + end_marker_counts), (ngrams, ngram_offsets)]


def _look_up_keys(keys: np.ndarray, offsets: np.ndarray, table: pd.Series) -> pa.Array:
    indices = table.index.get_indexer(keys)
    missing = np.flatnonzero(indices < 0)
    values = table.to_numpy()[indices] if len(table) else np.zeros(len(keys))
    values[missing] = 0
    return struct_array(
        size=np.diff(offsets),
        total=np.add.reduceat(values, offsets[:-1]),
        missing=list_array(keys[missing], np.searchsorted(missing, offsets)),
    )


def _count_keys(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's keys in bounded memory. Held-out n-grams get weight 0 so they still receive a probability."""
    word_counter = _KeyCounter(0)
    ngram_counter = _KeyCounter(1)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            texts = batch["text"][row_slice]
            is_held_out = batch["held_out"][row_slice]
            (train_words, _), (train_ngrams, _) = _extract_keys(
                texts.filter(pc.invert(is_held_out)), depth
            )
            _, (held_out_ngrams, _) = _extract_keys(texts.filter(is_held_out), depth)
            yield from word_counter.add(train_words, 1)
            yield from ngram_counter.add(train_ngrams, 1)
            yield from ngram_counter.add(held_out_ngrams, 0)
    yield from word_counter.flush()
    yield from ngram_counter.flush()


class _KeyCounter:
    """Map-side combiner that emits partial counts when its buffer holds too many distinct keys."""

    def __init__(self, part: int):
        self.part = part
        self.counts = pa.table(
            {"key": np.empty(0, np.int64), "n": np.empty(0, np.int64)}
        )

    def add(self, keys: np.ndarray, weight: int) -> list[pa.RecordBatch]:
        keys, counts = np.unique(keys, return_counts=True)
        self.counts = pa.concat_tables(
            [self.counts, pa.table({"key": keys, "n": weight * counts})]
        )
        if self.counts.num_rows <= _MAX_KEYS_IN_TASK:
            return []
        self._merge()
        return self._hand_on() if self.counts.num_rows > _MAX_KEYS_IN_TASK // 2 else []

    def flush(self) -> list[pa.RecordBatch]:
        self._merge()
        return self._hand_on()

    def _merge(self) -> None:
        keys = self.counts["key"].to_numpy()
        counts = self.counts["n"].to_numpy()
        order = np.argsort(keys, kind="stable")
        (keys, counts), _ = totals(keys[order], counts[order])
        self.counts = pa.table({"key": keys, "n": counts})

    def _hand_on(self) -> list[pa.RecordBatch]:
        buffered, self.counts = self.counts, self.counts.schema.empty_table()
        return buffered.add_column(
            0, "part", [np.full(buffered.num_rows, self.part, np.int8)]
        ).to_batches(2**16)
