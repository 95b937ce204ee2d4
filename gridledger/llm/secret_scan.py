"""Credentials in texts: a keyword automaton points to places, patterns match only there."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_LENGTH = 24


def ends_in_own_checksum(token: bytes) -> bool:
    """True when the last six signs are the base-62 CRC-32 of the part between prefix and checksum."""
    body, check = token.partition(b"_")[2][:-6], token[-6:].decode()
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


@dataclass(frozen=True)
class Kind:
    """One kind of secret: keywords that start it, its anchored pattern, and what a match must pass."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


# In the order in which spans with the same start are listed.
KINDS = (
    Kind(
        "assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= HEX_LENGTH),
    Kind(
        "checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(rb"(?:gh[opusr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: ends_in_own_checksum(m[0]),
    ),
)
BASE_KINDS = ("assign", "access", "hex")
ORDER = {k.name: n for n, k in enumerate(KINDS)}
# Maps every hexadecimal digit in lower case to one letter, so that a keyword can stand for a run of any of them.
HEX_SHAPE = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(".") for b in range(256))


def _automaton(words: dict[str, int]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for word, kind in words.items():
        out.add_word(word, (len(word), kind))
    out.make_automaton()
    return out


class Scanner:
    """Finds the spans of every kind in one pass of two keyword automata."""

    def __init__(self) -> None:
        self.keywords = _automaton({w: n for n, k in enumerate(KINDS) for w in k.keywords})
        self.runs = _automaton({"h" * HEX_LENGTH: ORDER["hex"]})

    def _starts(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Where a keyword starts, and its kind. Latin-1 keeps one character a byte."""
        for last, (size, kind) in self.keywords.iter(data.lower().decode("latin-1")):
            yield last - size + 1, kind
        for last, (size, kind) in self.runs.iter(data.translate(HEX_SHAPE).decode("latin-1")):
            yield last - size + 1, kind

    def scan(self, text: str | None) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` in code points, by start, then kind.

        Per kind, matches are the leftmost ones that do not overlap; those
        that fail their kind's test still use up their characters.
        """
        data = (text or "").encode("utf-8", "replace")
        used, found = [0] * len(KINDS), []
        for start, kind in self._starts(data):
            if start >= used[kind] and (m := KINDS[kind].pattern.match(data, start)):
                used[kind] = m.end()
                if KINDS[kind].valid(m):
                    found.append((start, m.end(), KINDS[kind].name))
        found.sort(key=lambda s: (s[0], ORDER[s[2]]))
        if not found or data.isascii():
            return found
        # Byte positions become code points, counting from one position to the next.
        points, last, count = {}, 0, 0
        for at in sorted({p for s in found for p in s[:2]}):
            count += len(data[last:at].decode("utf-8"))
            points[at], last = count, at
        return [(points[a], points[b], k) for a, b, k in found]


def _written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, b, k in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Counts, a digest and the list of secrets of every row; nothing is shuffled.

    ``n_assign`` (assignments to password-like names), ``n_access`` (access key
    ids) and ``n_hex`` (long hexadecimal strings) count the base kinds, whose
    spans ``base_sha256`` digests. ``spans`` lists them and the tokens that
    carry a valid checksum of their own (``checked``), as ``kind:start:end``.
    NULL and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            spans = [scanner.scan(t) for t in batch.column(1).to_pylist()]
            base = [[s for s in each if s[2] in BASE_KINDS] for each in spans]
            counts = [pa.array([sum(s[2] == k for s in each) for each in base], pa.int64()) for k in BASE_KINDS]
            digests = [hashlib.sha256(_written(each).encode()).hexdigest() for each in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([_written(s) for s in spans], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
