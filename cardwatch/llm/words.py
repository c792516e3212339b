"""Words of whole texts as numpy arrays, for many texts at once.

A word is a run of letters and digits, compared in lower case. Hashes are 64-bit and depend on the
text alone, so they agree between machines. Any slice of the text can be hashed in constant time
from running sums, which is what n-grams and shingles use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# No character from this code point on is a letter or digit.
KNOWN_CHARACTERS = 0x34000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of several texts: word i of text t has an index from first[t] up to first[t + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    sums: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: is it part of a word, and its lower-case form."""
    chars = [chr(c) for c in range(KNOWN_CHARACTERS)]
    in_word = np.array([c.isalnum() for c in chars])
    in_word[-1] = False
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in chars], dtype=np.uint64)
    return in_word, lower + np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def _power_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 1 << 22:
            _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each slice [start, end) of the joined texts."""
    return mixed((sums[end] - sums[start]) * _power_of(INVERSE, len(sums))[start])


def split_words(texts: Sequence[str | None]) -> Words:
    """All words of the texts; a missing text has none."""
    texts = [t or "" for t in texts]
    offset = np.cumsum([0] + [len(t) + 1 for t in texts])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.minimum(codes, KNOWN_CHARACTERS - 1)
    in_word, lower = _characters()
    edges = np.flatnonzero(np.diff(in_word[codes].view(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(lower[codes] * _power_of(BASE, len(codes)), out=sums[1:])
    return Words(slice_hashes(sums, start, end), start, end, np.searchsorted(start, offset), offset, sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and where each text's runs begin (one more entry than texts).

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    n = np.diff(words.first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(first[-1], dtype=np.uint64)
    factors = _power_of(BASE, size)
    whole = np.repeat(n >= size, counts)
    if whole.any():
        runs = len(words.hashes) - size + 1
        sums = np.zeros(runs, dtype=np.uint64)
        for j in range(size):
            sums += words.hashes[j:j + runs] * factors[j]
        left = np.repeat(words.first[1:], n)[:runs] - np.arange(runs)
        out[whole] = sums[left >= size]
    for t in np.flatnonzero((n > 0) & (n < size)):
        w = words.hashes[words.first[t]:words.first[t + 1]]
        out[first[t]] = (w * factors[:len(w)]).sum() + np.uint64(len(w))
    return mixed(out), first


def slices(texts: Sequence[str | None], max_chars: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about max_chars characters, to bound memory."""
    begin = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= max_chars:
            yield slice(begin, i + 1)
            begin, chars = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
