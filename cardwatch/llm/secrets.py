"""Secrets in text: exact patterns, and literals that source code or configuration gives to sensitive names.

The patterns find well-known spellings. Beyond them, each line is lexed into names, literals and
signs, from which pairs of a name and its literal follow: assignments, keyword arguments, mapping
entries, subscripts and tagged values. A name may also stand for a constant defined elsewhere in the
text; its literal then counts for every name that uses it. A literal is a secret if the most
sensitive name it reaches and its own randomness make it likely enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
LIKELY = 0.6

_PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
SHORTEST_ASSIGNED = 8

# How much each word of a name says that its value is secret.
SENSITIVE_WORDS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0,
    "secrets": 1.0, "token": 0.9, "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "auth": 0.5, "key": 0.5,
    "private": 0.5, "access": 0.4, "api": 0.4, "signing": 0.5, "encryption": 0.5, "bearer": 0.5, "license": 0.3,
}
# A name that ends in one of these describes a secret, or something else altogether.
DESCRIBING_WORDS = frozenset(
    "name names id ids count length size type url uri path file files dir hint label field header prompt policy limit "
    "expiry expires ttl index pattern regex format version status enabled required min max env var".split())
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Values that stand for a secret given elsewhere.
_STAND_IN = re.compile(r"\$[({\w]|\{\{|%[({]|<[^<>]*>$|\*\*\*|xxx|\.\.\.|(?:your|my|change|example|dummy|placeholder|none|null|todo)(?![a-z])",
                       re.IGNORECASE)

_LINE = re.compile(r"[^\n]+")
_LEXEME = re.compile(r"""
    (?<![\w\\])[bBfFrRuU]{0,2}+(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`)
  | (?P<name>(?:--|[$@])?[^\W\d][\w-]*+(?:\.[^\W\d][\w-]*+)*+)
  | (?P<sign>=>|:=|[=!<>]=+|->|[][=:+(){},;])
""", re.VERBOSE)
_BARE_VALUE = re.compile(r"""[\x20\t]*+([^\s"'`,;(){}<>\[\]]++)""")
_TAGGED = re.compile(r"<([^\W\d][\w:.-]*+)[^<>\n]*+>([^<>\n]++)</\1>")
_ASSIGNING = ("=", ":", ":=", "=>")

Span = tuple[str, int, int]


class Lexeme(NamedTuple):
    kind: str
    text: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Secrets in well-known spellings, leftmost first and not overlapping within a kind; offsets in code points."""
    spans = [(kind, m.start(), m.end()) for kind, pattern in _PATTERNS.items() for m in pattern.finditer(text)
             if kind != "assign" or m.end(1) - m.start(1) >= SHORTEST_ASSIGNED]
    return sorted(spans, key=_position)


def _position(span: tuple) -> tuple:
    return span[1], KINDS.index(span[0]), span[2]


def _lexemes(text: str, start: int, end: int) -> list[Lexeme]:
    found = []
    for m in _LEXEME.finditer(text, start, end):
        kind = m.lastgroup
        found.append(Lexeme("literal" if kind in ("double", "single", "back") else kind, m[kind], m.start(kind), m.end(kind)))
    return found


def _target(line: list[Lexeme], sign: int) -> Lexeme | None:
    """What the value after line[sign] is given to: `name`, `"key"`, `x["key"]` or `name: type`."""
    at = sign - 1
    if at >= 2 and line[sign].text == "=" and line[at].kind == "name" and line[at - 1].text == ":":
        at -= 2
    if at >= 1 and line[at].text == "]":
        at -= 1
    return line[at] if at >= 0 and line[at].kind != "sign" else None


def assignments(text: str) -> Iterator[tuple[str, Lexeme]]:
    """(name, value) for every value given to a name; a value is a literal, a bare word or another name.

    A sum gives each of its terms. What a call returns is not a value.
    """
    for row in _LINE.finditer(text):
        if not any(sign in row.group() for sign in "=:"):
            continue
        line, done = _lexemes(text, *row.span()), 0
        for i, sign in enumerate(line):
            if sign.start < done or sign.text not in _ASSIGNING or not (target := _target(line, i)):
                continue
            term = i + 1
            if term == len(line) or line[term].kind != "literal":
                bare = _BARE_VALUE.match(text, sign.end, row.end())
                done = bare.end() if bare else done
                if bare and text[bare.end():bare.end() + 1] not in ("(", "["):
                    yield target.text, Lexeme("bare", bare[1], bare.start(1), bare.end(1))
                term += 1
                if term >= len(line) or line[term].text != "+":
                    continue
                term += 1
            while term < len(line) and line[term].kind in ("literal", "name"):
                if line[term].kind == "literal" or term + 1 == len(line) or line[term + 1].text != "(":
                    yield target.text, line[term]
                term += 2
                if term > len(line) or line[term - 1].text != "+":
                    break
    for m in _TAGGED.finditer(text):
        yield m[1], Lexeme("literal", m[2], m.start(2), m.end(2))


def sensitivity(name: str) -> float:
    """How likely a value under this name is secret, from 0 to 1."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIBING_WORDS:
        return 0.0
    return min(1.0, sum(SENSITIVE_WORDS.get(w, 0.0) for w in words))


def randomness(value: Lexeme) -> float:
    """How likely a value is a secret rather than a word, a sentence or a stand-in, from 0 to 1."""
    text = value.text
    if len(text) < 6 or _STAND_IN.search(text) or (value.kind == "bare" and not any(map(str.isdigit, text))):
        return 0.0
    bits = sum(n * math.log2(len(text) / n) for n in Counter(text).values())
    return min(1.0, bits / 20) * (0.5 if any(map(str.isspace, text)) else 1.0)


def assigned_secrets(text: str) -> list[tuple[str, int, int, str, float]]:
    """(kind, start, end, name, score) of each literal that reaches a sensitive name and looks random."""
    values = defaultdict(list)
    for name, value in assignments(text):
        values[name].append(value)
    found, seen = {}, set()
    # The most sensitive names first, so each constant is followed once, for the name that says most.
    for score, origin in sorted(((sensitivity(name), name) for name in values), reverse=True):
        if score < LIKELY:
            break
        waiting = [origin]
        while waiting:
            name = waiting.pop()
            if name in seen:
                continue
            seen.add(name)
            for value in values[name]:
                if value.kind != "literal" and value.text in values:
                    waiting.append(value.text)
                elif value.kind != "name" and score * randomness(value) >= LIKELY:
                    found.setdefault(value[2:], (origin, score * randomness(value)))
    return [("assign", start, end, *why) for (start, end), why in sorted(found.items())]


def find_all(text: str | None) -> list[tuple[str, int, int, str | None, float]]:
    """All secrets of a text in order: those of the patterns, without a name and with score 1, and
    those of the lexer that touch none of them."""
    base = pattern_spans(text or "")
    more, reach, at = [], 0, 0
    for span in assigned_secrets(text or ""):
        while at < len(base) and base[at][1] < span[2]:
            reach = max(reach, base[at][2])
            at += 1
        if reach <= span[1]:
            more.append(span)
    return sorted([(*span, None, 1.0) for span in base] + more, key=_position)


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("name", pa.string()), ("score", pa.float64())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every document's whole text; a missing text is empty.

    Each secret has its kind, its place in code points (end exclusive), the sensitive name its
    value was given to, where the patterns alone did not find it, and a score from 0 to 1.
    """
    @F.arrow_udf("array<struct<kind string, start long, end long, name string, score double>>")
    def find(texts: pa.Array) -> pa.Array:
        names = [field.name for field in _FOUND.value_type]
        return pa.array([[dict(zip(names, secret)) for secret in find_all(text.as_py())] for text in texts], _FOUND)

    return docs.select("doc_id", find("text").alias("secrets"))


def secrets_with_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_added): a record of every document that
    repeats none of its secrets.

    Counts and digest are those of the patterns; `spans` also has the `n_added` secrets of the lexer.
    """
    def listed(secrets) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["name"].isNull())
    return find_secrets(docs).select(
        "doc_id", *[count_of(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(base)).cast("long").alias("n_added"))
