"""Compute exact token counts for every prefix of a text, so truncation and token budgets need no re-encoding.

The vocabulary is a Hugging Face tokenizers file: byte-level BPE with an end-of-word suffix, applied to NFC-normalized,
lowercased text with whitespace dropped. Counts match that library's without added special tokens; a special token that
appears in the text counts as one token. :mod:`oddhours.llm.prefix_table` computes the counts for each distinct word in
a batch.

Offsets are in code points of the NFC-normalized text, which is usually identical to the input. See
:mod:`oddhours.llm` for how edge-case rows are handled.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from oddhours.llm.batches import (
    binary_array,
    key_change_mask,
    to_code_points,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    broadcast_with_code,
    struct_array,
    sanitize_text,
)
from oddhours.llm.prefix_table import PrefixTable
from oddhours.llm.vocabulary_files import read_vocabulary_file
from oddhours.llm.words import split_before_spaces

_SLICE_BYTES = 4 * 2**20

# Normalization and pre-tokenization steps that a supported tokenizer must apply before BPE.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SYMBOL, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
_COMPOSABLE_PATTERN = r"[^\x00-\x{02FF}]"
# The only character that lowercases to two code points.
_DOTTED_CAPITAL_I = 0x130


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``n_bytes``, ``n_tokens``, the NFC-normalized ``text`` and ``prefix_tokens`` for each document.

    ``prefix_tokens[i]`` is the token count of the first ``i`` characters of ``text``, encoded on their own. It starts
    at 0 and is not monotonic, because a word may need fewer tokens than one of its prefixes. Null or empty text has
    0 bytes, 0 tokens and ``prefix_tokens`` of ``[0]``.
    """
    spark = docs.sparkSession
    counter = broadcast_with_code(
        spark, PrefixCounter(read_vocabulary_file(spark, tokenizer_path))
    )
    result_type = "struct<composed: string, prefix_tokens: array<int>>"
    counts_col = map_texts(
        "text", lambda texts: counter.value.count(texts), result_type, _SLICE_BYTES
    )
    return docs.select("doc_id", "text", counts_col.alias("counted")).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        F.element_at("counted.prefix_tokens", -1).cast("bigint").alias("n_tokens"),
        F.coalesce("counted.composed", sanitize_text("text")).alias("text"),
        "counted.prefix_tokens",
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter.

    Applies to the output of :func:`count_prefix_tokens`.
    """
    return F.get(
        "prefix_tokens",
        F.least(F.greatest(F.lit(n_chars), F.lit(0)), F.size("prefix_tokens") - 1),
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens.

    Applies to the output of :func:`count_prefix_tokens`.
    """
    valid_lengths = F.transform(
        "prefix_tokens",
        lambda tokens, n_chars: F.when(tokens <= budget, n_chars).otherwise(0),
    )
    return F.array_max(valid_lengths)


def truncate_to_budget(counts_df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text from :func:`count_prefix_tokens` to its longest prefix with at most ``budget`` tokens."""
    with_length_df = counts_df.withColumn("n_chars", max_prefix_length(budget))
    return with_length_df.select(
        "doc_id",
        F.left("text", "n_chars").alias("text"),
        tokens_in_prefix(F.col("n_chars")).cast("bigint").alias("n_tokens"),
        (F.col("n_chars") < F.size("prefix_tokens") - 1).alias("truncated"),
    )


class PrefixCounter:
    """Computes prefix token counts for batches of texts."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or not model.get("end_of_word_suffix")
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "normalized")
            )
        ):
            raise ValueError(
                "Only lower-casing byte-level BPE vocabularies with word ends are supported."
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.table = PrefixTable(merges, model["end_of_word_suffix"])
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``prefix_tokens`` and its NFC form ``composed``, which is null if unchanged."""
        normalized = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _COMPOSABLE_PATTERN)
        ).to_pylist():
            normalized[row] = self._composed(texts[row].as_py())
        normalized = pa.array(normalized, pa.string())
        texts = pc.coalesce(normalized, texts.cast(pa.string()))

        # Tokens never span a space, so each distinct space-delimited segment is only counted once.
        segments = split_before_spaces(texts)
        distinct_segments = segments.distinct.cast(pa.large_string())
        segment_offsets = lengths_to_offsets(
            pc.utf8_length(distinct_segments).to_numpy()
        )
        deltas = self._tokens_added(
            " ".join([*distinct_segments.to_numpy(zero_copy_only=False), ""])
        )
        deltas = np.delete(
            deltas, segment_offsets[1:] + np.arange(len(distinct_segments))
        )
        deltas = (
            list_array(deltas, segment_offsets).take(segments.codes).values.to_numpy()
        )

        lengths = pc.utf8_length(texts).to_numpy()
        offsets = lengths_to_offsets(lengths + 1)
        counts = np.zeros(offsets[-1], np.int32)
        for row, (start, length) in enumerate(zip(offsets.tolist(), lengths.tolist())):
            np.cumsum(
                deltas[start - row : start - row + length],
                out=counts[start + 1 : start + 1 + length],
            )
        return struct_array(
            composed=normalized, prefix_tokens=list_array(counts, offsets)
        )

    def _composed(self, text: str) -> str | None:
        normalized = "".join(
            map(normalizers.NFC().normalize_str, self.special.split(text))
        )
        return normalized if normalized != text else None

    def _tokens_added(self, text: str) -> np.ndarray:
        """Return the change in token count contributed by each character."""
        # A special token is treated as plain text until its last character, where it becomes one token and ends
        # the word.
        special_spans = [match.span() for match in self.special.finditer(text)]
        text = self.special.sub(lambda match: match[0][:-1] + " ", text)
        counts = self._running_counts(_lower_case(text))
        if chr(_DOTTED_CAPITAL_I) in text:
            counts = counts[
                np.cumsum(1 + (to_code_points(text) == _DOTTED_CAPITAL_I)) - 1
            ]
        deltas = np.diff(counts, prepend=0).astype(np.int32)
        for start, end in special_spans:
            deltas[end - 1] = 1 - deltas[start : end - 1].sum()
        return deltas

    def _running_counts(self, text: str) -> np.ndarray:
        """Return the token count after each character. ``text`` must be lowercased and free of special tokens."""
        code_points = to_code_points(text)
        char_classes = _classify_characters(code_points)
        is_word_start = np.append(
            key_change_mask(char_classes) | (char_classes == _NUMBER), True
        )
        partial_contractions = []
        for start, end in (match.span() for match in _CONTRACTION.finditer(text)):
            if is_word_start[start]:
                is_word_start[start + 1], is_word_start[end] = False, True
                partial_contractions += range(start + 1, end - 1)
        is_word_start = is_word_start[:-1]
        is_non_space = char_classes != _SPACE

        data = np.frombuffer(
            code_points[is_non_space].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        words = binary_array(
            data, char_offsets[np.append(is_word_start[is_non_space], True)]
        )
        word_prefix_counts = np.zeros(len(code_points), np.int64)
        word_prefix_counts[is_non_space] = self._word_counts(words)[
            char_offsets[1:] - 1
        ]
        # A partial contraction, such as 'r, is two tokens: a symbol and a letter.
        word_prefix_counts[partial_contractions] = 2
        prev_word_counts = np.where(is_word_start, np.roll(word_prefix_counts, 1), 0)
        prev_word_counts[:1] = 0
        return np.cumsum(prev_word_counts) + word_prefix_counts

    def _word_counts(self, words: pa.Array) -> np.ndarray:
        """Return the prefix token count at each byte of ``words``, querying the prefix table in sorted order."""
        order = pc.sort_indices(words).to_numpy()
        lengths = pc.binary_length(words).to_numpy()
        positions = concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])
        data = np.frombuffer(words.buffers()[2], np.uint8)
        counts = np.empty(len(data), np.int32)
        counts[positions] = self.table.prefix_counts(
            data[positions], lengths_to_offsets(lengths[order])
        )
        return counts


def _distinct_characters(code_points: np.ndarray) -> str:
    return "".join(map(chr, np.flatnonzero(np.bincount(code_points)).tolist()))


def _lower_case(text: str) -> str:
    """Lowercase each distinct character with the tokenizers library, whose Unicode tables may differ from Python's."""
    lower = normalizers.Lowercase().normalize_str
    code_points = to_code_points(
        text.replace(chr(_DOTTED_CAPITAL_I), lower(chr(_DOTTED_CAPITAL_I)))
    )
    alphabet = _distinct_characters(code_points)
    lowercase_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lowercase_lookup[to_code_points(alphabet)] = to_code_points(lower(alphabet))
    return lowercase_lookup[code_points].tobytes().decode("utf-32-le")


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as a letter, number, whitespace or symbol according to the tokenizers library."""
    alphabet = _distinct_characters(code_points)
    class_lookup = np.full(code_points.max(initial=0) + 1, _SYMBOL, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matches = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(alphabet)
        class_lookup[to_code_points("".join(chars for chars, _ in matches))] = (
            char_class
        )
    return class_lookup[code_points]
