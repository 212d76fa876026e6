"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is only tried at positions where one of its
keywords starts, and a match is only reported if it passes the rule's validator, which for most token formats verifies
an embedded checksum. Secrets without a fixed prefix are located by searching the text's *shape*, a mask in which
every hex digit is mapped to ``0``.

Matches of the same kind are leftmost and non-overlapping; a match that fails validation still consumes its span.
Offsets are in code points and end-exclusive. See :mod:`oddhours.llm` for how edge-case rows are handled.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddhours.llm.batches import map_texts

PLACEHOLDER = "[REDACTED]"

# Standard encoding alphabets, and the Bech32 checksum generator (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_SHAPE_TABLE = bytes(
    ord("0" if chr(byte) in "0123456789abcdef" else " ") for byte in range(256)
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords`` or with the ``shape``. Keywords are ASCII and
    case-insensitive. The secret is the pattern's named group ``value`` if it has one, otherwise the whole match;
    this is the part that is validated by ``is_valid`` and redacted.
    """

    kind: str
    pattern: str
    keywords: Sequence[str] = ()
    shape: str = ""
    is_valid: Callable[[str], bool] = bool


class SecretSpan(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last 6 characters are the Base62-encoded CRC-32 of the preceding 30."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], _BASE62)


def has_base58_check(key: str) -> bool:
    """Return whether the last 4 decoded bytes match the first 4 of the payload's double SHA-256 (Base58Check)."""
    decoded = _decode_base_n(key, _BASE58)
    data = decoded.to_bytes((decoded.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(key: str) -> bool:
    """Return whether the Bech32 checksum over the prefix and data is valid."""
    prefix, _, data = key.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ]:
        terms = (
            term
            for bit, term in enumerate(_BECH32_GENERATOR)
            if remainder >> (25 + bit) & 1
        )
        remainder = reduce(int.__xor__, terms, (remainder & 0x1FFFFFF) << 5 ^ value)
    return remainder == 1


# Heuristic rules that detect secrets by pattern alone.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
        is_valid=lambda value: len(value) >= 6,
    ),
    SecretRule(
        "access",
        r"AKIA[A-Z0-9]+",
        keywords=("AKIA",),
        is_valid=lambda key: len(key) >= 20,
    ),
    SecretRule("hex", r"[0-9a-f]{24,}", shape="0" * 24),
)
# Rules for published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "github_token",
        r"gh[pousr]_[A-Za-z0-9]{36}",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        is_valid=has_crc32_suffix,
    ),
    SecretRule(
        "npm_token",
        r"npm_[A-Za-z0-9]{36}",
        keywords=("npm_",),
        is_valid=has_crc32_suffix,
    ),
    SecretRule(
        "wallet_key",
        rf"xprv[{_BASE58}]{{107}}",
        keywords=("xprv",),
        is_valid=has_base58_check,
    ),
    SecretRule(
        "age_key",
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        keywords=("AGE-SECRET-KEY-1",),
        is_valid=has_bech32_check,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+-----END (?:[A-Z]+ )?PRIVATE KEY-----",
        keywords=("-----BEGIN ",),
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return the ``spans`` of the secrets in each document, ordered by start offset and then by rule.

    Each span has ``kind``, ``start``, ``end`` and ``value_start``. Null or empty text yields an empty array.
    """
    scanner = SecretScanner(rules)
    span_type = pa.struct(
        [
            ("kind", pa.string()),
            *((name, pa.int32()) for name in SecretSpan._fields[1:]),
        ]
    )

    def scan_batch(texts):
        return pa.array(
            [scanner.scan(text) for text in texts.to_pylist()], pa.list_(span_type)
        )

    return docs.select(
        "doc_id", map_texts("text", scan_batch, _SPANS_SCHEMA).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``. Overlapping secrets are merged; null text stays null."""
    scanner = SecretScanner(rules)

    def redact_batch(texts):
        return pa.array(
            [scanner.redacted(text, placeholder) for text in texts.to_pylist()],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts("text", redact_batch, "string"), "text")
    )


class SecretScanner:
    """Scans text for secrets using a precompiled list of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(str.lower, rule.keywords):
                self.keywords.add_word(
                    keyword, [*self.keywords.get(keyword, []), (len(keyword), rule_idx)]
                )
        self.keywords.make_automaton()

    def scan(self, text: str) -> list[SecretSpan]:
        """Return the spans of all secrets in ``text``."""
        spans, last_match_end = [], [0] * len(self.rules)
        for start, rule_idx in sorted(self._hits(text)):
            if start >= last_match_end[rule_idx] and (
                match := self.patterns[rule_idx].match(text, start)
            ):
                last_match_end[rule_idx] = match.end()
                value_group = match.re.groupindex.get("value", 0)
                if self.rules[rule_idx].is_valid(match[value_group]):
                    spans.append(
                        SecretSpan(
                            self.rules[rule_idx].kind,
                            start,
                            match.end(),
                            match.start(value_group),
                        )
                    )
        return spans

    def redacted(self, text: str, placeholder: str) -> str | None:
        """Return ``text`` with its secrets replaced by ``placeholder``, or ``None`` if it contains none."""
        segments, position = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self.scan(text)
        ):
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return placeholder.join([*segments, text[position:]]) if segments else None

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each keyword or shape match."""
        # Encoding one byte per character preserves offsets and excludes non-ASCII letters from case folding.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self.keywords):
            for last_idx, matched_rules in self.keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_idx + 1 - length, rule_idx)
                    for length, rule_idx in matched_rules
                )
        hex_mask = ascii_bytes.translate(_SHAPE_TABLE)
        for rule_idx, rule in enumerate(self.rules):
            start = hex_mask.find(rule.shape.encode()) if rule.shape else -1
            while start >= 0:
                yield start, rule_idx
                start = hex_mask.find(rule.shape.encode(), start + len(rule.shape))
