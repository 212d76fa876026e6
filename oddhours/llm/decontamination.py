"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Identical windows have identical
fingerprints, so there are no false negatives. Adjacent windows usually share a fingerprint, so only about a
quarter of the positions take part in the join with the benchmark. Each matching fingerprint is then expanded to
the windows it covers, which are verified by a 64-bit hash of the full window.

Words are runs of digits, a-z and non-ASCII characters, after lower-casing A-Z. An item shorter than a window is
treated as a single window, and an item without words has none. Rows that share an ``item_id`` form one item.
Matches against an item with a null id count as hits, but the item is omitted from ``item_ids``. See
:mod:`oddhours.llm` for how edge-case documents are handled.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddhours.llm.batches import (
    key_change_mask,
    distinct,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    positions_to_rows,
    broadcast_with_code,
    struct_array,
    sanitize_text,
)
from oddhours.llm.words import (
    ALPHANUMERIC,
    combine,
    ngram_hashes,
    ngram_starts,
    hash_words,
)
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import MAX_BROADCAST_BYTES, measure_size_bytes

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: bigint, span: int, start: int, windows: array<bigint>>>"
)
_OVERLAP_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)


class Fingerprints(NamedTuple):
    """Run-length encoded fingerprints: each covers ``counts`` consecutive windows, beginning at ``starts``."""

    values: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def winnow(hashes: np.ndarray, window_starts: np.ndarray, span: int) -> Fingerprints:
    """Compute the fingerprints of the windows of ``span`` words that begin at the given positions."""
    ngram_size = (span + 1) // 2
    ngrams = ngram_hashes(hashes, ngram_size)
    n_positions = max(len(hashes) - span + 1, 0)
    shifted = (
        ngrams[shift : shift + n_positions] for shift in range(span - ngram_size + 1)
    )
    minima = reduce(np.minimum, shifted)[window_starts]
    run_starts = np.flatnonzero(
        key_change_mask(minima)
        | key_change_mask(window_starts - np.arange(len(window_starts)))
    )
    return Fingerprints(
        minima[run_starts].view(np.int64),
        window_starts[run_starts],
        np.diff(run_starts, append=len(minima)),
    )


def expand_fingerprints(
    hashes: np.ndarray, fingerprints: Fingerprints, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every window that the fingerprints cover."""
    starts = concat_ranges(fingerprints.starts, fingerprints.counts)
    return starts, combine([hashes[starts + shift] for shift in range(span)]).view(
        np.int64
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A word is a hit if it lies in any occurrence of an item's window. The result has ``n_words``, ``n_hit``,
    ``hit_spans`` (word positions, end exclusive), ``item_ids`` (sorted strings) and ``contaminated``, which is true
    if there are hits and they make up at least ``min_hit_percent`` of the words. A null or empty text has no words
    and no hits.

    If the benchmark's windows fit in ``max_broadcast_bytes``, they are broadcast and joined map-side to avoid a
    shuffle. Otherwise a shuffle join on the fingerprints is used. Both strategies give the same result.
    """
    hits = F.col("overlap.hit_words")
    hit_ends = F.transform(hits, lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except(hits, hit_ends).alias("start"),
        F.array_except(hit_ends, hits).alias("end"),
    )
    return _with_overlap(
        docs.select("doc_id", "text"), benchmark, window_words, max_broadcast_bytes
    ).select(
        "doc.doc_id",
        "overlap.n_words",
        F.size(hits).cast("bigint").alias("n_hit"),
        spans.alias("hit_spans"),
        F.sort_array("overlap.item_ids").alias("item_ids"),
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated."""
    overlap_df = _with_overlap(docs, benchmark, window_words, max_broadcast_bytes)
    return overlap_df.where(~_is_contaminated(min_hit_percent)).select("doc.*")


def _is_contaminated(min_hit_percent: int) -> Column:
    n_hit = F.size("overlap.hit_words").cast("bigint")
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("overlap.n_words"))


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Wrap each input row in a ``doc`` struct and add its ``overlap`` with the benchmark."""
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")
    items = benchmark.select(
        F.col("item_id").cast("string"),
        map_texts(
            "text",
            partial(_item_fingerprints, window_words=window_words),
            _FINGERPRINTS_SCHEMA,
        ).alias("found"),
    )
    windows = items.select("item_id", F.inline("found"))
    windows = materialize(
        windows.select(
            "item_id", "fingerprint", "span", F.explode("windows").alias("window")
        )
    )
    nested = docs.select(F.struct("*").alias("doc"))
    if measure_size_bytes(windows) > max_broadcast_bytes:
        return _join_by_shuffle(nested, windows)
    index = broadcast_with_code(docs.sparkSession, _BenchmarkIndex(windows.toArrow()))
    return nested.withColumn(
        "overlap",
        map_texts(
            "doc.text", lambda texts: index.value.overlaps(texts), _OVERLAP_SCHEMA
        ),
    )


class _BenchmarkIndex:
    """In-memory index of all benchmark windows, broadcast for the map-side join."""

    def __init__(self, windows: pa.Table):
        windows = windows.sort_by("window")
        encoded_ids = windows["item_id"].combine_chunks().dictionary_encode()
        self.spans = distinct(windows["span"].to_numpy()).tolist()
        self.fingerprints = pd.Index(distinct(windows["fingerprint"].to_numpy()))
        self.windows = windows["window"].to_numpy()
        self.item_ids = encoded_ids.dictionary
        self.item_of_window = encoded_ids.indices.fill_null(-1).to_numpy()

    def overlaps(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(hashes), bool)
        items_by_row = [set() for _ in range(len(texts))]
        for span in self.spans:
            fingerprints = winnow(hashes, ngram_starts(offsets, span), span)
            is_candidate = self.fingerprints.get_indexer(fingerprints.values) >= 0
            starts, windows = expand_fingerprints(
                hashes,
                Fingerprints(*(field[is_candidate] for field in fingerprints)),
                span,
            )
            left, right = (
                np.searchsorted(self.windows, windows, side)
                for side in ("left", "right")
            )
            is_match = right > left
            is_hit[starts[is_match, None] + np.arange(span)] = True
            occurrences = np.column_stack(
                [
                    positions_to_rows(starts[is_match], offsets),
                    left[is_match],
                    right[is_match],
                ]
            )
            for row, low, high in np.unique(occurrences, axis=0).tolist():
                items_by_row[row].update(self.item_of_window[low:high].tolist())

        hit_positions = np.flatnonzero(is_hit)
        relative_positions = (
            hit_positions - offsets[positions_to_rows(hit_positions, offsets)]
        ).astype(np.int32)
        item_codes = pa.array(
            [list(codes - {-1}) for codes in items_by_row], pa.list_(pa.int32())
        )
        return struct_array(
            n_words=np.diff(offsets),
            hit_words=list_array(
                relative_positions, np.searchsorted(hit_positions, offsets)
            ),
            item_ids=list_array(
                self.item_ids.take(item_codes.values), item_codes.offsets
            ),
        )


def _join_by_shuffle(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the overlap with a shuffle join. Hits are joined back to the documents on a digest of the text."""
    spans = [row.span for row in windows.select("span").distinct().collect()]
    keyed = docs.withColumn("digest", F.unhex(F.sha2(sanitize_text("doc.text"), 256)))
    fingerprints = map_texts(
        "doc.text", partial(_document_fingerprints, spans=spans), _FINGERPRINTS_SCHEMA
    )
    doc_fingerprints = keyed.select("digest", fingerprints.alias("found")).select(
        "digest", F.inline("found")
    )
    candidates = doc_fingerprints.join(windows.hint("merge"), "fingerprint", "semi")
    candidate_windows = candidates.select(
        "digest", "span", "start", F.posexplode("windows").alias("shift", "window")
    )
    window_start = F.col("start") + F.col("shift")
    hits = (
        candidate_windows.join(
            windows.select("window", "item_id").hint("merge"), "window"
        )
        .select(
            "digest",
            "item_id",
            F.explode(F.sequence(window_start, window_start + F.col("span") - 1)).alias(
                "word"
            ),
        )
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit_words"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_words = map_texts(
        "doc.text",
        lambda texts: pa.array(np.diff(hash_words(texts, ALPHANUMERIC)[1])),
        "bigint",
    )
    overlap = F.struct(
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )
    with_counts = keyed.withColumn("n_words", n_words)
    return with_counts.join(materialize(hits).hint("merge"), "digest", "left").select(
        "doc", overlap.alias("overlap")
    )


def _item_fingerprints(texts: pa.Array, window_words: int) -> pa.Array:
    hashes, offsets = hash_words(texts, ALPHANUMERIC)
    lengths = np.diff(offsets)
    item_spans = np.clip(lengths, 1, window_words)
    starts_by_span = {
        span: concat_ranges(
            offsets[:-1], np.where(item_spans == span, lengths - span + 1, 0)
        )
        for span in distinct(item_spans).tolist()
    }
    return _fingerprint_lists(hashes, offsets, starts_by_span)


def _document_fingerprints(texts: pa.Array, spans: list[int]) -> pa.Array:
    hashes, offsets = hash_words(texts, ALPHANUMERIC)
    return _fingerprint_lists(
        hashes, offsets, {span: ngram_starts(offsets, span) for span in spans}
    )


def _fingerprint_lists(
    hashes: np.ndarray, offsets: np.ndarray, starts_by_span: dict[int, np.ndarray]
) -> pa.Array:
    entries, rows = [], []
    for span, window_starts in starts_by_span.items():
        fingerprints = winnow(hashes, window_starts, span)
        rows.append(positions_to_rows(fingerprints.starts, offsets))
        entries.append(
            struct_array(
                fingerprint=fingerprints.values,
                span=np.full(len(fingerprints.values), span, np.int32),
                start=(fingerprints.starts - offsets[rows[-1]]).astype(np.int32),
                windows=list_array(
                    expand_fingerprints(hashes, fingerprints, span)[1],
                    lengths_to_offsets(fingerprints.counts),
                ),
            )
        )
    rows = np.concatenate(rows)
    sorted_entries = pa.concat_arrays(entries).take(np.argsort(rows, kind="stable"))
    return list_array(
        sorted_entries,
        lengths_to_offsets(np.bincount(rows, minlength=len(offsets) - 1)),
    )
