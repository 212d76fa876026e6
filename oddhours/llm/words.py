"""Tokenize text batches into words, either hashed or dictionary-encoded so each distinct word is processed once."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from oddhours.llm.batches import binary_array, flatten_bytes, concat_ranges


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Lookup tables of the bytes allowed in a word. The first two classes include all non-ASCII characters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9a-z\x80-\xFF]")
ASCII_ALPHANUMERIC = _byte_class(rb"[0-9a-z]")

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 64


class EncodedWords(NamedTuple):
    """A dictionary-encoded batch: the distinct words, a dictionary index per occurrence, and per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes) -> EncodedWords:
    """ASCII-lowercase each text and split it into maximal runs of ``word_bytes``."""
    data, offsets, in_word, is_start = _mark_words(texts, word_bytes)
    return _dictionary_encode(
        data[in_word],
        np.flatnonzero(is_start[in_word]),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def hash_words(texts: pa.Array, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word from :func:`split_words`, stable across batches, and per-text offsets."""
    data, offsets, in_word, is_start = _mark_words(texts, word_bytes)
    starts = np.flatnonzero(is_start)
    lengths = (
        np.flatnonzero(in_word & np.append((is_start | ~in_word)[1:], True))
        + 1
        - starts
    )
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(starts))
    for byte_offset in range(0, _MAX_VECTORIZED_HASH_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        chunk = (
            uint64_view[starts[pending] + byte_offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine([hashes[pending], chunk])
        pending = pending[remaining_bytes > 8]
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            padded[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, np.searchsorted(starts, offsets)


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Split each text before every run of spaces. The split is lossless: the parts concatenate to the original."""
    data, offsets = flatten_bytes(texts)
    is_start = _run_starts(data == ord(" "))
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    return _dictionary_encode(data, starts, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words. Use :func:`ngram_starts` to select those within a single text."""
    count = max(len(hashes) - size + 1, 0)
    return combine([hashes[shift : shift + count] for shift in range(size)])


def ngram_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return the start positions of the n-grams of ``size`` words that do not cross a text boundary."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))


def combine(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Combine unsigned integer columns into one well-mixed 64-bit hash per row. Column order matters."""
    mixed = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        mixed *= _GOLDEN_RATIO
        mixed += column
    # Apply the SplitMix64 finalizer.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _mark_words(texts: pa.Array, word_bytes: bytes) -> tuple[np.ndarray, ...]:
    """Return the lowercased bytes, the text offsets, and boolean masks of word bytes and word starts."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    is_start = _run_starts(in_word)
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    return data, offsets, in_word, is_start


def _run_starts(mask: np.ndarray) -> np.ndarray:
    is_start = mask.copy()
    is_start[1:] &= ~mask[:-1]
    return is_start


def _dictionary_encode(
    data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> EncodedWords:
    encoded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
