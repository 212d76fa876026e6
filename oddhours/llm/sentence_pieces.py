"""Encode and decode text with a SentencePiece BPE vocabulary (Kudo and Richardson, 2018).

Each word starts as a sequence of characters. Its merge candidates are the adjacent pairs that form a vocabulary piece.
The highest-scoring candidate is merged, with ties going to the leftmost, and the two resulting pairs are considered as
new candidates. This repeats until none remain. Out-of-vocabulary characters use byte fallback.

Each distinct word in a batch is encoded once, and merges are vectorized across all short words. The sentencepiece
library is only used to load the model file and verify the results. See :mod:`oddhours.llm` for how edge-case rows are
handled; empty text yields no token ids.
"""

import heapq
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from oddhours.llm.batches import (
    make_arrow_udf,
    binary_array,
    flatten_bytes,
    flatten_code_points,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_key_runs,
    broadcast_with_code,
    struct_array,
    slice_by_bytes,
)
from oddhours.llm.vocabulary_files import read_vocabulary_file
from oddhours.llm.words import split_before_spaces

CHECK_INTERVAL = 16

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SLICE_BYTES = 4 * 2**20
_SLICE_IDS = 2**20
# Vectorized merges run on chunks of words small enough for their arrays to fit in the CPU cache.
_VECTORIZED_CHUNK_BYTES = 2**15
_MAX_VECTORIZED_SYMBOLS = 48
_WORDS_PER_CHECKED_LINE = 32
_REMOVED_SYMBOL = -1
_NO_MERGE_RANK = 2**30
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Probe input that reveals whether a model normalizes text or uses a different segmentation algorithm.
_PROBE_TEXT = "  Unmerged  pieces\tof \N{LATIN SMALL LIGATURE FI}ne text,\n2048 \N{SNOWMAN}\U0010ffff "


class PieceTokenizer:
    """Column functions for a SentencePiece model, which must be BPE with byte fallback and no normalizer.

    Every distinct word in every batch is also encoded by the sentencepiece library, so all merges are verified. Word
    splitting, concatenation and decoding are verified on a sample of full texts: the first in each batch and every
    ``check_every``-th after it. Set ``check_every`` to 1 to verify every text. Any mismatch fails the job.
    """

    def __init__(
        self, spark: SparkSession, model_path: str, check_every: int = CHECK_INTERVAL
    ):
        self._vocabulary = broadcast_with_code(
            spark, PieceVocabulary(read_vocabulary_file(spark, model_path))
        )
        self._check_every = check_every

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens."""
        encode_batch = partial(_encode, self._vocabulary, self._check_every)
        return map_texts(text, encode_batch, "array<int>", _SLICE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Nulls are skipped, and out-of-range ids raise an error."""
        vocabulary = self._vocabulary
        check_every = self._check_every

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in find_key_runs(batch.offsets.to_numpy()[1:] // _SLICE_IDS):
                    yield _decode(vocabulary, check_every, batch[chunk])

        return make_arrow_udf(decode_batches, "string")(
            F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of ``ids`` and ``decoded``."""
        vocabulary = self._vocabulary
        check_every = self._check_every

        def round_trip_batch(texts):
            ids = _encode(vocabulary, check_every, texts)
            return struct_array(ids=ids, decoded=_decode(vocabulary, check_every, ids))

        return map_texts(
            text,
            round_trip_batch,
            "struct<ids: array<int>, decoded: string>",
            _SLICE_BYTES,
        )


def encode_documents(
    docs: DataFrame, model_path: str, check_every: int = CHECK_INTERVAL
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each document. Null or empty text has 0 tokens."""
    tokenizer = PieceTokenizer(docs.sparkSession, model_path, check_every)
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("token_ids"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


def _encode(vocabulary: Broadcast, check_every: int, texts: pa.Array) -> pa.Array:
    ids = vocabulary.value.encode(texts)
    expected = vocabulary.value.library.encode(
        texts[::check_every].to_pylist(), num_threads=1
    )
    if not ids[::check_every].equals(pa.array(expected, ids.type)):
        raise RuntimeError(
            "The ids of a text differ from those of the sentencepiece library."
        )
    return ids


def _decode(vocabulary: Broadcast, check_every: int, ids: pa.Array) -> pa.Array:
    texts = vocabulary.value.decode(ids)
    sampled_ids = ids[::check_every].to_numpy(zero_copy_only=False)
    if texts[::check_every].to_pylist() != [
        vocabulary.value.library.decode(row.tolist()) for row in sampled_ids
    ]:
        raise RuntimeError(
            "A decoded text differs from that of the sentencepiece library."
        )
    return texts


class PieceVocabulary:
    """Vocabulary and BPE merge table of a SentencePiece model.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        id_to_byte = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        piece_to_id, surfaces = {}, []
        for piece_id in range(self.size):
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            elif piece_id in id_to_byte:
                surfaces.append(id_to_byte[piece_id])
            else:
                piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
                piece_to_id[piece] = piece_id
                surfaces.append(piece.encode())
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.opens_word = np.zeros(self.size, bool)
        self.opens_word[
            [
                piece_id
                for piece, piece_id in piece_to_id.items()
                if piece.startswith(" ")
            ]
        ] = True

        self.symbol_of_character = np.arange(
            self.size, self.size + 0x110000, dtype=np.int32
        )
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self.symbol_of_character[ord(piece)] = piece_id
        symbols = {
            char: int(self.symbol_of_character[ord(char)])
            for char in set("".join(piece_to_id))
        } | piece_to_id
        ranks = np.unique(
            [-processor.get_score(i) for i in range(self.size)], return_inverse=True
        )[1].tolist()
        self.merges = {
            symbols[piece[:split_idx]] << 32
            | symbols[piece[split_idx:]]: (ranks[piece_id], piece_id)
            for piece, piece_id in piece_to_id.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in symbols and piece[split_idx:] in symbols
        }
        self.pairs = pd.Index(list(self.merges), dtype=np.int64)
        self.rank_of_pair, self.piece_of_pair = np.array(
            [*self.merges.values(), (_NO_MERGE_RANK, _REMOVED_SYMBOL)]
        ).T.copy()

        probe = split_before_spaces(pa.array([f" {_PROBE_TEXT}"]))
        if self._encode_words(probe.distinct).take(
            probe.codes
        ).flatten().to_pylist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "Only merge-type models with byte fallback and without a normaliser are supported."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, verifying every distinct word against the sentencepiece library."""
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.utf8_replace_slice(unescaped, 0, 0, " ")
        words = split_before_spaces(
            pc.if_else(pc.equal(pc.binary_length(unescaped), 0), unescaped, prefixed)
        )
        chunks = slice_by_bytes(words.distinct, _VECTORIZED_CHUNK_BYTES) or [slice(0)]
        encoded = pa.concat_arrays(
            [self._checked_ids(words.distinct[chunk]) for chunk in chunks]
        ).take(words.codes)
        return list_array(encoded.values, encoded.offsets.to_numpy()[words.offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < self.size:
            raise ValueError(f"Token ids must lie between 0 and {self.size - 1}.")
        data, piece_offsets = flatten_bytes(self.surfaces.take(flat_ids))
        offsets = piece_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        # Encoding prepends a space (the dummy prefix) to each text; strip it from the first non-empty piece.
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_offsets = starts[
            self.opens_word[
                flat_ids[np.searchsorted(piece_offsets, starts, side="right") - 1]
            ]
        ]
        # Pieces on either side of an empty piece, such as a control token, are decoded separately.
        boundaries = np.union1d(
            offsets, piece_offsets[:-1][np.diff(piece_offsets) == 0]
        )
        parts = binary_array(
            np.delete(data, prefix_offsets),
            boundaries - np.searchsorted(prefix_offsets, boundaries),
        )
        try:
            parts = parts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                part.decode(errors="surrogateescape") for part in parts.to_pylist()
            )
            parts = pa.array(
                [
                    _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", part)
                    for part in escaped
                ]
            )
        return pc.binary_join(
            list_array(parts, np.searchsorted(boundaries, offsets)), ""
        )

    def _checked_ids(self, words: pa.Array) -> pa.Array:
        """Encode each word and verify its token ids against the sentencepiece library.

        Words are passed to the library in lines, each starting with a period that absorbs the dummy prefix.
        """
        ids = self._encode_words(words)
        data, offsets = flatten_bytes(words)
        # End the line after a word made only of spaces, which would otherwise merge with the next word.
        after_spaces = np.flatnonzero(data[offsets[1:] - 1] == ord(" ")) + 1
        line_bounds = np.union1d(
            [*range(0, len(words), _WORDS_PER_CHECKED_LINE), len(words)], after_spaces
        )
        lines = [
            f".{line.decode()}"
            for line in binary_array(data, offsets[line_bounds]).to_pylist()
        ]
        expected = pa.array(self.library.encode(lines, num_threads=1), ids.type)
        if not ids.flatten().equals(
            pc.list_slice(expected, len(self.library.encode("."))).flatten()
        ):
            raise RuntimeError(
                "The ids of a word differ from those of the sentencepiece library."
            )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = flatten_code_points(words)
        symbols = self.symbol_of_character[code_points].astype(np.int64)
        word_bounds = np.column_stack([offsets[:-1], offsets[1:]])
        is_short = np.diff(offsets) <= _MAX_VECTORIZED_SYMBOLS
        merged = self._merge_in_step(symbols, word_bounds[is_short])
        for start, end in word_bounds[~is_short].tolist():
            merged[start:end] = self._merge_with_heap(symbols[start:end].tolist())
        return self._spell(merged, offsets)

    def _merge_in_step(
        self, symbols: np.ndarray, word_bounds: np.ndarray
    ) -> np.ndarray:
        """Run vectorized BPE, applying the best-ranked merge in every word on each iteration.

        The right symbol of each merged pair is replaced with ``_REMOVED_SYMBOL``.
        """
        sentinel_idx = len(symbols)
        symbols = np.append(symbols, _REMOVED_SYMBOL)
        positions = np.arange(sentinel_idx + 1)
        next_idx = np.minimum(positions + 1, sentinel_idx)
        prev_idx = positions - 1
        prev_idx[word_bounds[:, 0]] = next_idx[word_bounds[:, 1] - 1] = sentinel_idx
        priorities = np.empty_like(symbols)
        merged_ids = np.empty_like(symbols)

        def update_candidates(left):
            pair_idx = self.pairs.get_indexer(
                symbols[left] << 32 | symbols[next_idx[left]]
            )
            priorities[left], merged_ids[left] = (
                self.rank_of_pair[pair_idx] << 32 | left,
                self.piece_of_pair[pair_idx],
            )

        update_candidates(positions)
        while len(word_bounds):
            best = np.minimum.reduceat(priorities, word_bounds.ravel())[::2]
            can_merge = best >> 32 != _NO_MERGE_RANK
            word_bounds, left = word_bounds[can_merge], best[can_merge] & 0xFFFFFFFF
            right = next_idx[left]
            symbols[left], symbols[right], priorities[right] = (
                merged_ids[left],
                _REMOVED_SYMBOL,
                _NO_MERGE_RANK << 32,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            update_candidates(np.concatenate([left, prev_idx[left]]))
        return symbols[:sentinel_idx]

    def _merge_with_heap(self, word: list[int]) -> list[int]:
        """Run BPE on one long word, keeping merge candidates in a heap to avoid a linear scan per merge."""
        sentinel_idx = len(word)
        symbols = [*word, _REMOVED_SYMBOL]
        next_idx = [*range(1, sentinel_idx + 1), sentinel_idx]
        prev_idx = [sentinel_idx, *range(sentinel_idx)]
        heap = []

        def get_pair_key(left):
            return symbols[left] << 32 | symbols[next_idx[left]]

        def push_candidate(left):
            if (pair_key := get_pair_key(left)) in self.merges:
                heapq.heappush(heap, (self.merges[pair_key][0], left, pair_key))

        for position in range(sentinel_idx):
            push_candidate(position)
        while heap:
            _, left, pair_key = heapq.heappop(heap)
            if get_pair_key(left) == pair_key:
                right = next_idx[left]
                symbols[left], symbols[right] = (
                    self.merges[pair_key][1],
                    _REMOVED_SYMBOL,
                )
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(left)
                push_candidate(prev_idx[left])
        return symbols[:sentinel_idx]

    def _spell(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Convert each word's symbols to token ids, using byte fallback for out-of-vocabulary characters."""
        token_counts = (symbols != _REMOVED_SYMBOL).astype(np.int64)
        oov_idx = np.flatnonzero(symbols >= self.size)
        data, byte_offsets = flatten_bytes(
            pa.array(map(chr, (symbols[oov_idx] - self.size).tolist()), pa.string())
        )
        token_counts[oov_idx] = np.diff(byte_offsets)
        token_offsets = lengths_to_offsets(token_counts)
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        ids[concat_ranges(token_offsets[oov_idx], token_counts[oov_idx])] = (
            self.byte_ids[data]
        )
        return list_array(ids, token_offsets[offsets])
