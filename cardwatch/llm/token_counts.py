"""Number of tokens of whole texts under greedy longest-match tokenisation, without building the tokens.

A word is cut from the left into the longest pieces that the vocabulary holds. The automaton is a
trie of the vocabulary whose failure links jump to what is left after the longest pieces of a
prefix are taken off; each link knows how many pieces it takes. So every byte of a word is read once,
and counting is linear in the text.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are cut at these borders before matching, as byte-level vocabularies expect.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Counts of words kept by a task, so that a frequent word runs through the automaton once.
REMEMBERED_WORDS = 500_000


class Automaton(NamedTuple):
    """next[state << 8 | byte] is the state that follows; link and popped say where a dead end goes on and its pieces."""

    next: dict[int, int]
    link: list[int]
    popped: list[int]


def build(vocabulary: list[bytes]) -> Automaton:
    """The automaton of a vocabulary, to which every single byte is added that it lacks."""
    follow: dict[int, int] = {}
    piece, parent = [False], [(0, 0)]
    for token in [*vocabulary, *(bytes([b]) for b in range(256))]:
        state = 0
        for byte in token:
            at = follow.setdefault(state << 8 | byte, len(piece))
            if at == len(piece):
                piece.append(False)
                parent.append((state, byte))
            state = at
        piece[state] = state > 0
    link, popped = [0] * len(piece), [0] * len(piece)
    children: list[list[int]] = [[] for _ in piece]
    for state in range(1, len(piece)):
        children[parent[state][0]].append(state)
    queue = deque(children[0])
    while queue:
        state = queue.popleft()
        queue.extend(children[state])
        if piece[state]:
            popped[state] = 1
            continue
        before, byte = parent[state]
        taken, back = popped[before], link[before]
        while (at := follow.get(back << 8 | byte)) is None:
            taken, back = taken + popped[back], link[back]
        link[state], popped[state] = at, taken
    return Automaton(follow, link, popped)


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """How many pieces the greedy longest match cuts the word into."""
    follow, link, popped = automaton
    state = pieces = 0
    for byte in word:
        while (at := follow.get(state << 8 | byte)) is None:
            pieces += popped[state]
            state = link[state]
        state = at
    while state:
        pieces += popped[state]
        state = link[state]
    return pieces


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: a line for each, base64 and rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_bytes) of every document's whole text; a missing or empty text has 0 tokens.

    `vocabulary` is the path of a rank file, by default the one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    sent = spark.sparkContext.broadcast(build(read_vocabulary(path)))

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        automaton, words = sent.value, regex.compile(WORDS)
        counts: dict[str, int] = {}
        out = []
        for text in column:
            n = 0
            for match in words.finditer(text or ""):
                word = match.group()
                if (pieces := counts.get(word)) is None:
                    pieces = count_pieces(automaton, word.encode())
                    if len(counts) < REMEMBERED_WORDS and len(word) < 64:
                        counts[word] = pieces
                n += pieces
            out.append(n)
        return pd.Series(out, dtype="int64")

    return docs.select("doc_id", count("text").alias("n_tokens"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
