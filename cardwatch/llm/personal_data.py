"""Personal data in text: exact patterns, and a conditional random field over word shapes.

The patterns find well-formed email addresses, IP addresses, payment cards and phone numbers. The
linear-chain random field labels words by their shape and their neighbours' shapes; it finds the
same kinds of data in other spellings, such as a phone number without its country code. What it
finds must still pass the kind's own check (Luhn digit, number of digits), and never replaces or
overlaps a pattern's span.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.personal_data_examples import LINES

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))
FEATURES = 1 << 12
# Words further than this from a digit, an address sign or a dotted name are always ordinary text.
CONTEXT = 3

Span = tuple[str, int, int]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# Nothing without one of these can pass a kind's check.
_CLUE = re.compile(r"[0-9@]|\b[Dd][Oo][Tt]\b|[A-Za-z-]\.[A-Za-z-]")
_WORD = re.compile(r"\S+")


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[Span]:
    """As a search for local part, @ and dotted domain, in time linear in the text."""
    found, begin, at = [], 0, text.find("@")
    while at >= 0:
        before = text[begin:at]
        start = begin + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        begin = domain.end() if domain else at + 1
        at = text.find("@", begin)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Well-formed data, leftmost first and not overlapping within a kind; offsets in code points."""
    spans = _emails(text)
    if _DIGIT.search(text):
        for kind, pattern, check in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if check(m.group())]
    return sorted(spans, key=_position)


def _position(span: Span) -> tuple:
    return span[1], KINDS.index(span[0]), span[2]


class Tagger(NamedTuple):
    """Weights of the random field: feature to label, and label to next label."""

    emit: np.ndarray
    follow: np.ndarray


_SHAPE = str.maketrans({**dict.fromkeys(map(chr, range(48, 58)), "9"),
                        **dict.fromkeys(map(chr, range(65, 91)), "A"), **dict.fromkeys(map(chr, range(97, 123)), "a")})
_REPEATED = re.compile(r"(.)\1+")


def _shape(word: str) -> tuple[str, int, str]:
    short = _REPEATED.sub(r"\1", word.translate(_SHAPE))
    plain = word.strip(".,:;!?()[]").lower()
    return short, min(sum(map(str.isdigit, word)), 20), plain if len(plain) < 8 and plain.isalpha() else ""


def _features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its shape, digits and short text, and those of its neighbours."""
    shapes = [("", -1, ""), *map(_shape, words), ("", -1, "")]
    rows = [[zlib.crc32(f.encode()) % FEATURES for f in (
                "any", f"s{own[0]}", f"d{own[1]}", f"w{own[2]}", f"ps{last[0]}", f"ns{after[0]}", f"pd{last[1]}",
                f"nd{after[1]}", f"pw{last[2]}", f"sd{own[0]}{own[1]}", f"o{own[1]} {after[1]}", f"q{last[1]} {own[1]}")]
            for last, own, after in zip(shapes, shapes[1:], shapes[2:])]
    return np.array(rows)


def _allowed() -> np.ndarray:
    """An I- label only continues its own kind."""
    return np.array([[b[0] != "I" or a[1:] == b[1:] for b in LABELS] for a in LABELS])


def _labelled(line: str) -> tuple[list[str], list[int]]:
    words, labels = [], []
    for kind, marked, plain in re.findall(r"\[(email|ip|card|phone):(.*?)\](?= |$)|(\S+)", line):
        for i, word in enumerate((marked or plain).split()):
            words.append(word)
            labels.append(LABELS.index(f"{'I' if i else 'B'}-{kind}") if kind else 0)
    return words, labels


@lru_cache(maxsize=1)
def trained(steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> Tagger:
    """Fit the random field to the labelled lines by gradient ascent on their likelihood."""
    lines = [_labelled(line) for line in LINES]
    size, n, k = max(len(w) for w, _ in lines), len(lines), len(LABELS)
    features = np.zeros((n, size, _features(["x"]).shape[1]), dtype=int)
    truth, real = np.zeros((n, size), dtype=int), np.zeros((n, size), dtype=bool)
    for i, (words, labels) in enumerate(lines):
        features[i, :len(words)], truth[i, :len(words)], real[i, :len(words)] = _features(words), labels, True
    emit, follow = np.zeros((FEATURES, k)), np.where(_allowed(), 0.0, -1e4)
    start = np.where([label[0] == "I" for label in LABELS], -1e4, 0.0)
    seen = [np.full_like(emit, 1e-6), np.full_like(follow, 1e-6)]

    def total(x, axis):
        top = x.max(axis=axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)

    for _ in range(steps):
        score = emit[features].sum(axis=2)
        forward, backward = np.zeros((n, size, k)), np.zeros((n, size, k))
        forward[:, 0] = score[:, 0] + start
        for t in range(1, size):
            moved = total(forward[:, t - 1, :, None] + follow, 1) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], moved, forward[:, t - 1])
        for t in range(size - 2, -1, -1):
            moved = total(follow + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], moved, 0.0)
        all_paths = total(forward[:, -1], 1)
        expected = np.exp(forward + backward - all_paths[:, None, None]) * real[:, :, None]
        error = np.eye(k)[truth] * real[:, :, None] - expected
        change = np.zeros_like(emit)
        np.add.at(change, features, error[:, :, None, :])
        moves = np.zeros_like(follow)
        for t in range(1, size):
            pair = forward[:, t - 1, :, None] + follow + (score[:, t] + backward[:, t])[:, None, :]
            pair = np.exp(pair - all_paths[:, None, None]) * real[:, t, None, None]
            moves -= pair.sum(axis=0)
            np.add.at(moves, (truth[:, t - 1][real[:, t]], truth[:, t][real[:, t]]), 1)
        for weights, gradient, squares in ((emit, change - decay * emit, seen[0]),
                                           (follow, np.where(_allowed(), moves - decay * follow, 0), seen[1])):
            squares += gradient ** 2
            weights += rate * gradient / np.sqrt(squares)
    return Tagger(emit, follow)


def viterbi(score: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """The likeliest labels of many sequences at once; `score` holds their words one after another."""
    order = np.argsort(-lengths, kind="stable")
    start, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    begin = np.where([label[0] == "I" for label in LABELS], -1e4, 0.0)
    best, back = score[start] + begin, np.zeros(score.shape, dtype=np.int8)
    for t in range(1, size[0]):
        live = np.searchsorted(-size, -t)
        paths = best[:live, :, None] + follow
        back[start[:live] + t] = paths.argmax(axis=1)
        best[:live] = paths.max(axis=1) + score[start[:live] + t]
    labels, state = np.zeros(len(score), dtype=int), best.argmax(axis=1)
    for t in range(size[0] - 1, -1, -1):
        live = np.searchsorted(-size, -t)
        at = start[:live] + t
        labels[at] = state[:live]
        state[:live] = back[at, state[:live]]
    return labels


def _normal_email(text: str) -> bool:
    plain = re.sub(r"\s*[(\[]at[)\]]\s*|\s+at\s+", "@", text, flags=re.IGNORECASE)
    return len(_emails(re.sub(r"\s+dot\s+", ".", plain, flags=re.IGNORECASE))) == 1


_CHECKS = {"email": _normal_email, "card": _is_card, "phone": _is_phone,
           "ip": lambda text: _IP.fullmatch(text) is not None and _is_ip(text)}


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the random field finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    owners, runs = [], []
    for i, text in enumerate(texts):
        if not _CLUE.search(text):
            continue
        words = list(_WORD.finditer(text))
        clues = [j for j, w in enumerate(words) if _CLUE.search(w.group())]
        begin = end = 0
        for j in [*clues, None]:
            if j is None or j - CONTEXT > end:
                if end:
                    owners.append(i)
                    runs.append(words[begin:end])
                begin = max(0, (j or 0) - CONTEXT)
            end = min(len(words), (j or 0) + CONTEXT + 1)
    if not runs:
        return found
    score = np.concatenate([tagger.emit[_features([w.group() for w in run])].sum(axis=1) for run in runs])
    lengths = np.array([len(run) for run in runs])
    labels = viterbi(score, lengths, tagger.follow)
    for i, run, last in zip(owners, runs, np.cumsum(lengths)):
        own = labels[last - len(run):last]
        for j in np.flatnonzero(own % 2 == 1):
            until = j + 1
            while until < len(run) and own[until] == own[j] + 1:
                until += 1
            kind, start, end = KINDS[own[j] // 2], run[j].start(), run[until - 1].end()
            text = texts[i][start:end]
            start, end = end - len(text.lstrip(".,:;!?\"'<>=")), start + len(text.rstrip(".,:;!?\"'<>="))
            if _CHECKS[kind](texts[i][start:end]):
                found[i].append((kind, start, end))
    return found


def find_all(texts: list[str | None], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and the further spans of the random field that touch none of them."""
    texts = [t or "" for t in texts]
    out = []
    for text_spans, more in zip(map(pattern_spans, texts), tagged_spans(texts, tagger)):
        taken = sorted((s[1], s[2]) for s in text_spans)
        starts = np.array([s for s, _ in taken])
        ends = np.maximum.accumulate([e for _, e in taken]) if taken else starts
        free = [s for s in more if not (k := np.searchsorted(starts, s[2])) or ends[k - 1] <= s[1]]
        out.append((text_spans, free))
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=_position))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added) of every document's whole text.

    The counts and the digest are those of the patterns; `spans` also has the `n_added` spans of
    the random field. Spans read kind:start:end, in code points, end exclusive. A missing text is empty.
    """
    tagger = trained()
    kinds = ", ".join(f"n_{k} long" for k in KINDS)

    @F.pandas_udf(f"{kinds}, base_sha256 string, spans string, n_added long")
    def find(column: pd.Series) -> pd.DataFrame:
        rows = []
        for base, more in find_all(column.tolist(), tagger):
            rows.append((*(sum(s[0] == k for s in base) for k in KINDS),
                         hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + more), len(more)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=_position):
        if a >= end:
            out += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with personal data in `text` replaced by its kind; n_chars follows, if present."""
    tagger = trained()

    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        texts = column.tolist()
        return pd.Series([None if text is None else mask(text, base + more)
                          for text, (base, more) in zip(texts, find_all(texts, tagger))], dtype=object)

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.length("text").cast(kind))
    return out
