"""Find personal data in whole texts by expanding anchors.

One Aho-Corasick pass finds the anchors: at-signs, ``://`` after a scheme,
pairs of digits and words that announce an identifier.  A small parser for
each kind expands an anchor to its left and right boundaries and validates
what it found.  The work for each anchor ends at the previous match of its
kind, so a text is read about once, however long it is.

Kinds and their rules (spans count code points, the end is exclusive):

``email``    local part, ``@``, domain of two labels or more
``ip``       four dotted numbers of at most 255
``card``     14 to 19 digits, single blanks or hyphens between, valid by Luhn
``phone``    ``+`` and 10 to 15 digits with blanks, dots, hyphens, brackets
``login``    user name and password in a URL
``account``  identifier with at least four digits after a cue such as ``IBAN``
``secret``   value assigned to a cue such as ``password=``
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_rows

KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE_KINDS = KINDS[:4]

ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn", "social security", "customer id", "user id", "tax id")
SECRET_CUES = ("password", "passwd", "token", "secret", "api key", "api_key", "apikey", "access key", "access_key")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
ACCOUNT = re.compile(r"(?: ?(?:number|no|nr))?[ .:#=]{1,3}([A-Za-z]{0,4}[0-9][A-Za-z0-9-]{3,33})(?![A-Za-z0-9])")
SECRET = re.compile(r"""["']? ?[:=] ?["']?([^\s"',;]{6,})""")


@lru_cache(maxsize=1)
def anchors():
    """The automaton; each anchor carries its kind and length."""
    import ahocorasick

    found = ahocorasick.Automaton()
    digits = "0123456789"
    for first in digits:
        found.add_word("+" + first, ("phone", 2))
        for second in digits:
            found.add_word(f"{first}.{second}", ("ip", 3))
            for between in ("", " ", "-"):
                found.add_word(first + between + second, ("card", 2 + len(between)))
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for written in {cue, cue.upper(), cue.capitalize(), cue.title()}:
                found.add_word(written, (kind, len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Check sum of card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def expand(kind: str, text: str, at: int, length: int, free: int) -> tuple[int, int, bool] | None:
    """Expand the anchor at ``at`` to (start, end, valid); ``free`` is where the last match of its kind ended."""
    if kind == "email":
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        return match and (start, match.end(), True)
    if kind == "ip":
        start = max(at, free)
        while start > free and text[start - 1] in DIGITS:
            start -= 1
        match = ADDRESS.match(text, start)
        return match and (start, match.end(), all(len(n) <= 3 and int(n or 0) <= 255 for n in (p.lstrip("0") for p in match[0].split("."))))
    if kind == "card":
        match = CARD.match(text, at)
        digits = match[0].replace(" ", "").replace("-", "")
        return at, match.end(), 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        match = PHONE.match(text, at)
        return match and (at, match.end(), 10 <= sum(c in DIGITS for c in match[0]) <= 15)
    if kind == "login":
        match = LOGIN.match(text, at)
        return match and (*match.span(1), True)
    if at and text[at - 1].isalnum():
        return None
    match = (ACCOUNT if kind == "account" else SECRET).match(text, at + length)
    return match and (*match.span(1), kind == "secret" or sum(c in DIGITS for c in match[1]) >= 4)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    free, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in anchors().iter(text):
        at = last - length + 1
        if at < free[kind] and kind != "ip" or last < free[kind]:
            continue
        if match := expand(kind, text, at, length, free[kind]):
            start, free[kind], valid = match
            if valid:
                found.append((kind, start, free[kind]))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


SPANS = "array<struct<kind:string,start:int,stop:int>>"


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` of every row.

    ``spans`` lists kind, start and stop, in text order.  Spans of one kind
    never overlap; those of different kinds can.  A null or empty text has an
    empty list.  Every input row gives one row; other columns are ignored.
    """
    key_type = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), lambda: lambda one, content: (
        one, [{"kind": k, "start": a, "stop": b} for k, a, b in find_spans(content)]), f"`{key}` {key_type}, spans {SPANS}")


def mask(text: str | None) -> str | None:
    """The text with each run of overlapping spans replaced by its first kind in brackets."""
    spans = find_spans(text)
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, the text with personal data replaced by ``[KIND]``; a null text stays null."""
    columns = docs.columns
    place = columns.index(text)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_rows(docs, lambda: lambda *row: (*row[:place], mask(row[place]), *row[place + 1:]), schema)


def span_count(spans: Column | str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column | str, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:stop`` of the spans of some kinds, joined by commas."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    wanted = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
