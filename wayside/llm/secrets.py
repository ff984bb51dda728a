"""Credentials in texts: sure patterns, and weak parts that only count together.

Three patterns stand on their own: an assignment to a secret-like name, a
cloud access key id and a long run of hex digits. Other parts are weak alone:
a random-looking string may be anything, an account name is no secret, an
address even less. They are reported only when complementary parts meet: a
random string with an access identifier within the same scope (a paragraph,
and no more than ``REACH`` characters from its start or end), and then also the nearest
service address of that scope, which tells where the pair opens a door.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.llm.texts import map_texts, rewrite_texts

ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
ASSIGNED_LENGTH = 12
#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

IDENTIFIER = re.compile(rb"""(?:client_?id|access_?key(?:_?id)?|account(?:_?(?:id|name))?|user(?:_?(?:id|name))?|login)"""
                        rb"""["']?\x20*[:=]\x20*["']?([a-z0-9@._-]{3,})""")
#: A whole run of any length; it counts if it mixes digits, capitals and small letters.
WEAK_SECRET = re.compile(rb"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}+={0,2}+(?![A-Za-z0-9+/=])")
MIXED = [re.compile(letters) for letters in (rb"[0-9]", rb"[A-Z]", rb"[a-z]")]
ENDPOINT = re.compile(rb"(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+")
PARAGRAPH = re.compile(rb"\n\s*\n")
#: Characters between parts that still belong together.
REACH = 400

Span = tuple[int, int, str]


def sure_spans(text: bytes, lower: bytes) -> list[Span]:
    """Spans that count on their own; each kind's are leftmost and do not overlap."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(lower) if m.end(1) - m.start(1) >= ASSIGNED_LENGTH]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def linked_spans(text: bytes, lower: bytes, sure: list[Span]) -> list[Span]:
    """Weak parts whose complement lies in reach within the same paragraph."""
    named = [(m.start(1), m.end(1), "identifier") for m in IDENTIFIER.finditer(lower)]
    keys = sorted(named + [span for span in sure if span[2] == "access"])
    if not keys:
        return []
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]
    scope = lambda at: bisect_right(breaks, at)
    key_starts = [start for start, _, _ in keys]
    addresses = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(lower)]
    address_starts = [start for start, _, _ in addresses]

    def nearest(parts: list[Span], starts: list[int], at: int) -> Span | None:
        near = parts[max(0, (i := bisect_left(starts, at)) - 1):i + 1]
        near = [p for p in near if abs(p[0] - at) <= REACH and scope(p[0]) == scope(at)]
        return min(near, key=lambda p: abs(p[0] - at), default=None)

    sure_starts = [start for start, _, _ in sure]
    around = lambda at: sure[max(0, (i := bisect_right(sure_starts, at)) - 3):i + 1]
    linked = set()
    for m in WEAK_SECRET.finditer(text):
        if not all(letters.search(text, m.start(), m.end()) for letters in MIXED):
            continue
        key = nearest(keys, key_starts, m.start()) or nearest(keys, key_starts, m.end())
        if key and not any(start < m.end() and m.start() < end for start, end, _ in (key, *around(m.start()))):
            linked |= {(m.start(), m.end(), "secret"), key}
            if address := nearest(addresses, address_starts, m.start()) or nearest(addresses, address_starts, m.end()):
                linked.add(address)
    return [span for span in linked if span[2] != "access"]


def all_spans(text: bytes) -> tuple[list[Span], list[Span]]:
    """Sure spans and linked weak spans of a UTF-8 text, in bytes, each sorted by start and kind."""
    lower = text.lower()
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    sure = sorted(sure_spans(text, lower), key=order)
    return sure, sorted(linked_spans(text, lower, sure), key=order)


def _characters(text: bytes, spans: list[Span]) -> dict[int, int]:
    """Code point positions of the spans' byte positions."""
    places, position, characters = {}, 0, 0
    for at in sorted({at for start, end, _ in spans for at in (start, end)}):
        characters += len(text[position:at].decode("utf-8", "replace"))
        places[at], position = characters, at
    return places


def scan(text: bytes) -> tuple[int, int, int, int, str, str]:
    """Counts per sure kind and of linked parts, then both span lists as ``kind:start:end`` in code points."""
    sure, linked = all_spans(text)
    at = _characters(text, sure + linked)
    written = lambda spans: ",".join(f"{kind}:{at[start]}:{at[end]}" for start, end, kind in spans)
    kinds = [kind for _, _, kind in sure]
    both = sorted(sure + linked, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
    return *(kinds.count(kind) for kind in KINDS[:3]), len(linked), written(sure), written(both)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every whole text of ``docs(doc_id, text)``.

    ``base_spans`` lists the sure ones and ``spans`` all, as ``kind:start:end``
    with code point positions and an exclusive end, joined by commas. A NULL
    text counts as empty, a text without findings gives zeros and empty lists,
    repeated rows give repeated results; other columns are ignored.
    """
    return map_texts(docs, lambda: scan, "n_assign long, n_access long, n_hex long, n_linked long, "
                                         "base_spans string, spans string")


def masked(text: bytes, mask: bytes = b"[removed]") -> bytes:
    """``text`` with every credential replaced; service addresses and account names stay."""
    sure, linked = all_spans(text)
    pieces, position = [], 0
    for start, end, kind in sorted(sure + [span for span in linked if span[2] == "secret"]):
        if start >= position:
            pieces += [text[position:start], mask]
        position = max(position, end)
    return b"".join([*pieces, text[position:]]) if pieces else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced and ``n_chars``, if there, counted anew.

    Every row and column stays; NULL texts stay NULL.
    """
    clean = rewrite_texts(docs, masked)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
