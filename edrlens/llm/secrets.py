"""Secret scans that link the parts of a credential.

Three kinds of secrets are plain enough to report by themselves: values assigned to a
telling name, access key identifiers, and long hexadecimal strings. Others are weak: a
random-looking string may be a secret key or just an identifier. Such a candidate is
reported only if complementary parts stand in the same scope: an access identifier or a
user name, or an endpoint, within ``scope`` characters of the same text.

Parts of a credential share a document, so the interval join runs inside each task over
the parts' sorted positions; no row moves.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from math import log2
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm.columns import map_texts

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Lower-case pieces of which one is in every text that ASSIGN matches.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")

#: Parts that say who signs in, and where. A user name needs an assignment to be told from prose.
IDENTIFIER = re.compile(r"""(?ai)\b(?:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""")
ENDPOINT = re.compile(r"(?a)\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|ssh|s3)://[^\s\"'<>]{4,}")
#: Random-looking strings that could be a secret key, a session token or a part of a signed one.
WEAK = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])")
#: What stands before a file embedded in a text, as in ``data:image/png;base64,``.
_EMBEDS = re.compile(r"(?ai)data:[a-z0-9.+-]+/[a-z0-9.+-]+(?:;[a-z0-9.+_-]+=[^;,\s]*)*;base64,")

KINDS = ("assign", "access", "hex", "linked")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def strong_secrets(text: str) -> list[Span]:
    """Secrets that need no context, by kind, leftmost first."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def _looks_random(value: str) -> bool:
    """Digits and both letter cases mixed, with at least 3.5 bits of entropy per character."""
    if not (re.search(r"[0-9]", value) and re.search(r"[a-z]", value) and re.search(r"[A-Z]", value)):
        return False
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= 3.5


def _is_file(text: str, start: int) -> bool:
    """Whether a random-looking string is the content of an embedded file: that of a ``data:`` address with a media type."""
    if text[max(0, start - 8) : start].lower() != ";base64,":
        return False
    address = text.rfind("data:", 0, start)
    return address >= 0 and _EMBEDS.fullmatch(text, address, start) is not None


class _Intervals:
    """Answers whether any of a set of intervals overlaps a range."""

    def __init__(self, intervals: list[tuple[int, int]]):
        ordered = sorted(intervals)
        self.starts = [a for a, _ in ordered]
        self.reach = list(accumulate((b for _, b in ordered), max))

    def overlap(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def linked_secrets(text: str, strong: list[Span], scope: int) -> list[Span]:
    """Weak candidates with an identifier or endpoint at most ``scope`` characters away.

    A candidate that overlaps a strong secret or the complementary part itself adds nothing.
    """
    parts = [(s.start, s.end) for s in strong if s.kind == "access"]
    if ":" in text or "=" in text:
        parts += [m.span(1) for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        parts += [m.span() for m in ENDPOINT.finditer(text)]
    if not parts:
        return []
    near, taken = _Intervals(parts), _Intervals([*parts, *((s.start, s.end) for s in strong)])
    weak = (Span("linked", *m.span()) for m in WEAK.finditer(text) if not _is_file(text, m.start()) and _looks_random(m[0]))
    return [w for w in weak if near.overlap(w.start - scope, w.end + scope) and not taken.overlap(w.start, w.end)]


def find_secrets(text: str | None, scope: int = 200) -> list[Span]:
    """All secrets of a text by start, then kind. NULL has none."""
    if not text:
        return []
    strong = strong_secrets(text)
    return sorted(strong + linked_secrets(text, strong, scope), key=lambda s: (s.start, KINDS.index(s.kind)))


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def scan_secrets(documents: DataFrame, scope: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the ``spans`` of its secrets: kind, start and end in characters.

    NULL and empty texts have an empty list. Rows stay apart even if ids repeat.
    """

    def start():
        return lambda texts: {"spans": [[s._asdict() for s in find_secrets(t, scope)] for t in texts.to_pylist()]}

    return map_texts(documents, start, {"spans": SPANS}, [doc_id], text)


def redact_secrets(documents: DataFrame, scope: int = 200, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mark``; nothing else changes."""

    def redact(value: str | None) -> str | None:
        parts, at = [], 0
        for span in find_secrets(value, scope):
            if span.start >= at:
                parts += [value[at : span.start], mark]
            at = max(at, span.end)
        return "".join([*parts, value[at:]]) if parts else value

    def start():
        return lambda texts: {text: [redact(t) for t in texts.to_pylist()]}

    out = map_texts(documents, start, {text: T.StringType()}, documents.columns, text)
    return out.select(*(F.col(f"`{c}`") for c in documents.columns))
