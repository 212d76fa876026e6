"""Count the BPE tokens in every prefix of a word using dynamic programming.

This relies on two properties of BPE. First, removing the last token of an encoding leaves the encoding of the shorter
prefix. Second, a token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding the
pair's text yields the same two tokens. So among the tokens that are suffixes of a prefix, exactly one is compatible
with the last token of the preceding text:

    count[end] = count[end - length of that token] + 1

With end-of-word markers, a prefix has two encodings: *open*, as the start of a longer word, and *closed*, as a
complete word. Both build on the open encodings of shorter prefixes. The returned counts use the closed encodings.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd

from oddhours.llm.batches import key_change_mask

_OPEN, _CLOSED = 0, 1
_NONE = -1
_NO_MERGE_RANK = 2**31
_BYTE_TOKENS = 512
# Below this many words, a vectorized step is slower than processing each word individually.
_MIN_VECTORIZED_WORDS = 200

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class PrefixTable:
    """Lookup tables built from a list of byte-level BPE merges.

    Token ids are assigned in creation order: open bytes, closed bytes, then one per merge.
    """

    def __init__(self, merges: Sequence[Sequence[str]], end_of_word_suffix: str):
        token_ids = _CHAR_TO_BYTE | {
            char + end_of_word_suffix: byte + 256
            for char, byte in _CHAR_TO_BYTE.items()
        }
        token_bytes = [bytes([token % 256]) for token in range(_BYTE_TOKENS)]
        token_kinds = [_OPEN] * 256 + [_CLOSED] * 256
        parts = [(token, token) for token in range(_BYTE_TOKENS)]
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token from earlier ones."
                )
            token_ids[left + right] = len(parts)
            parts.append((token_ids[left], token_ids[right]))
            token_bytes.append(
                token_bytes[token_ids[left]] + token_bytes[token_ids[right]]
            )
            token_kinds.append(token_kinds[token_ids[right]])
        self.parts = parts
        self.left_part, self.right_part = np.array(parts).T.copy()
        self.length = np.array([len(text) for text in token_bytes])
        self.merged = {
            pair: token for token, pair in enumerate(parts) if token >= _BYTE_TOKENS
        }
        self.pairs = pd.Index((self.left_part << 32 | self.right_part)[_BYTE_TOKENS:])

        # A token is reachable only if both parts are and no earlier merge crosses the boundary between them.
        is_reachable = self._fit(
            self.left_part, self.right_part, np.arange(len(parts))
        ).tolist()
        self.edges, self.token_at = {}, [_NONE, _NONE]
        for token, (left, right) in enumerate(parts):
            is_reachable[token] &= is_reachable[left] and is_reachable[right]
            if is_reachable[token]:
                self._add_to_trie(token, token_bytes[token], token_kinds[token])
        self.edge_index = pd.Index(list(self.edges))
        self.token_at_edge = np.array(self.token_at[2:])

    def _add_to_trie(self, token: int, token_bytes: bytes, root: int) -> None:
        """Insert a token's bytes in reverse. Nodes 0 and 1 are the roots, and edge ``k`` leads to node ``k + 2``."""
        node = root
        for byte in reversed(token_bytes):
            node = self.edges.setdefault(node << 8 | byte, len(self.token_at))
            if node == len(self.token_at):
                self.token_at.append(_NONE)
        self.token_at[node] = token

    def prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the token count of its word truncated after that byte.

        Sorting the words lets common prefixes share computation.
        """
        lengths = np.diff(offsets)
        n_steps = (
            int(np.sort(lengths)[-_MIN_VECTORIZED_WORDS])
            if len(lengths) >= _MIN_VECTORIZED_WORDS
            else 0
        )
        is_short = lengths <= n_steps
        counts = self._count_in_step(
            data, offsets[:-1][is_short], lengths[is_short], n_steps
        )
        is_compatible = cache(self._fits)
        for start, end in zip(
            offsets[:-1][~is_short].tolist(), offsets[1:][~is_short].tolist()
        ):
            counts[start:end] = self._count_one(
                data[start:end].tobytes(), is_compatible
            )
        return counts

    def _count_in_step(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_steps: int
    ) -> np.ndarray:
        """Count prefix tokens for all words, one byte per vectorized step, computing each distinct prefix once."""
        last_token, open_count, closed_count = (
            np.zeros(len(data), np.int32) for _ in range(3)
        )
        prefix_ids = np.zeros(len(starts), np.int64)
        for prefix_len in range(1, n_steps + 1):
            is_active = lengths >= prefix_len
            starts = starts[is_active]
            lengths = lengths[is_active]
            ends = starts + prefix_len - 1
            is_new = key_change_mask(prefix_ids[is_active] << 8 | data[ends])
            prefix_ids = np.cumsum(is_new) - 1
            new_ends = ends[is_new]
            for root, count in ((_CLOSED, closed_count), (_OPEN, open_count)):
                token = self._last_tokens(data, new_ends, prefix_len, root, last_token)
                token_len = self.length[token]
                count[ends] = np.where(
                    token_len < prefix_len, open_count[new_ends - token_len] + 1, 1
                )[prefix_ids]
            last_token[ends] = token[prefix_ids]
        return closed_count

    def _last_tokens(
        self,
        data: np.ndarray,
        ends: np.ndarray,
        prefix_len: int,
        root: int,
        last_token: np.ndarray,
    ):
        """Return the last token of each prefix of ``prefix_len`` bytes ending at ``ends``."""
        rows = np.arange(len(ends))
        node = np.full(len(ends), root)
        candidates = []
        while len(rows) and len(candidates) < prefix_len:
            edge = self.edge_index.get_indexer(
                node << 8 | data[ends[rows] - len(candidates)]
            )
            rows, edge = rows[edge >= 0], edge[edge >= 0]
            node = edge + 2
            candidates.append((rows, self.token_at_edge[edge]))

        selected = np.full(len(ends), _NONE)
        for token_len, (rows, token) in reversed(list(enumerate(candidates, 1))):
            is_pending = (token != _NONE) & (selected[rows] == _NONE)
            rows, token = rows[is_pending], token[is_pending]
            # No check is needed for a whole-prefix token (no predecessor) or a single byte (the last candidate).
            if 1 < token_len < prefix_len:
                is_compatible = self._fit(
                    last_token[ends[rows] - token_len].astype(np.int64),
                    token,
                    np.full(len(rows), _NO_MERGE_RANK),
                )
                rows = rows[is_compatible]
                token = token[is_compatible]
            selected[rows] = token
        return selected

    def _fit(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Vectorized :meth:`_fits` that only considers merges with a token id below ``rank_limit``."""
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            merge_idx = self.pairs.get_indexer(left << 32 | right)
            crosses_boundary = (merge_idx >= 0) & (
                merge_idx + _BYTE_TOKENS < rank_limit
            )
            is_compatible[rows[crosses_boundary]] = False
            active_idx = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= _BYTE_TOKENS)
            )
            rows = rows[active_idx]
            left = left[active_idx]
            right = right[active_idx]
            undo_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(undo_left, self.right_part[left], left)
            right = np.where(undo_left, right, self.left_part[right])
        return is_compatible

    def _fits(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges next to their boundary, latest first, checking that no merge across it takes priority.
        """
        rank_limit = _NO_MERGE_RANK
        while self.merged.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if max(left, right) < _BYTE_TOKENS:
                return True
            rank_limit = max(left, right + 1)
            left, right = (
                (self.parts[left][1], right)
                if left > right
                else (left, self.parts[right][0])
            )
        return False

    def _count_one(self, word: bytes, is_compatible) -> list[int]:
        """Count prefix tokens for a single long word, using the scalar form of the recurrence."""
        last_token = [_NONE]
        open_count = [0]
        closed_count = []

        def find_last_token(end, root):
            node = root
            for start in range(end - 1, -1, -1):
                node = self.edges[node << 8 | word[start]]
                token = self.token_at[node]
                if token != _NONE and (
                    start == 0 or is_compatible(last_token[start], token)
                ):
                    return token, open_count[start] + 1

        for end in range(1, len(word) + 1):
            closed_count.append(find_last_token(end, _CLOSED)[1])
            token, count = find_last_token(end, _OPEN)
            last_token.append(token)
            open_count.append(count)
        return closed_count
