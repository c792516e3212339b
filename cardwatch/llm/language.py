"""Language identification, words first: each known word votes with its frequency in every language;
a word never seen votes through its character n-grams, the longest length that is known.

The model is learned from labelled documents in a Spark aggregation and holds a bounded number of
words and n-grams, so it can be sent to every executor whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.storage import in_share
from cardwatch.llm.words import Words, slice_hashes, slices, split_words

UNDETERMINED = "und"
LONGEST_NGRAM = 5
WHOLE_WORD = 0


class LanguageModel(NamedTuple):
    """For each length (0: whole words), sorted hashes and their evidence for every language."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _ngrams(words: Words, length: int, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside the words `of`, and each n-gram's position in `of`."""
    size = words.end[of] - words.start[of]
    count = np.maximum(size - length + 1, 0)
    owner = np.repeat(np.arange(len(of)), count)
    start = words.start[of][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return slice_hashes(words.sums, start, start + length), owner


def _has_letter(texts: list[str | None]) -> np.ndarray:
    return np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)


def _by_language(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(v) for pair in values.items() for v in pair]).cast("map<string,double>")


def learn(docs: DataFrame, max_documents: int = 5000, max_entries: int = 200_000, min_count: int = 3) -> LanguageModel:
    """Learn from the columns text and lang of labelled documents.

    Of each language about `max_documents` different texts are counted, drawn by a hash of the text,
    or all where it has fewer: a rare language is learned however large the others are. Copies of a
    text count once. Of the words and n-grams of each length that occur `min_count` times, those
    `max_entries` are kept that make up the largest share of any one language.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    large = (labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
             .where(F.col("n") > max_documents).collect())
    share = F.coalesce(_by_language({r["lang"]: max_documents / r["n"] for r in large})[F.col("lang")], F.lit(1.0))
    drawn = labelled.where(in_share(F.xxhash64("text", F.lit(11)), share)).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, own in pdf.groupby("lang"):
                texts = own["text"].tolist()
                for part in slices(texts):
                    words = split_words(texts[part])
                    everything = np.arange(len(words.hashes))
                    for length in range(LONGEST_NGRAM + 1):
                        hashes = _ngrams(words, length, everything)[0] if length else words.hashes
                        entry, n = np.unique(hashes, return_counts=True)
                        yield pd.DataFrame({"length": length, "entry": entry.view(np.int64), "lang": lang, "n": n})

    counts = (drawn.repartition(32).mapInPandas(count, "length int, entry long, lang string, n long")
              .groupBy("length", "entry", "lang").agg(F.sum("n").alias("n"))
              .groupBy("length", "entry").agg(F.sum("n").alias("total"),
                                              F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
              .where(F.col("total") >= min_count).persist())
    sizes = (counts.select("length", F.explode("by_lang").alias("lang", "n"))
             .groupBy("length", "lang").agg(F.sum("n").alias("size")).collect())
    kept = []
    # One query for each length, which keeps the driver's plans small.
    for length in range(LONGEST_NGRAM + 1):
        size = _by_language({r["lang"]: float(r["size"]) for r in sizes if r["length"] == length})
        share = F.array_max(F.transform(F.map_entries("by_lang"), lambda e: e["value"] / size[e["key"]]))
        top = counts.where(F.col("length") == length).orderBy(share.desc(), "entry").limit(max_entries)
        kept.append(top.select("length", "entry", F.explode("by_lang").alias("lang", "n")).toPandas())
    counts.unpersist()
    return _model(pd.concat(kept))


def _model(rows: pd.DataFrame) -> LanguageModel:
    languages = sorted(rows["lang"].unique())
    tables = {}
    for length, own in rows.groupby("length"):
        entry, at = np.unique(own["entry"].to_numpy().view(np.uint64), return_inverse=True)
        n = np.zeros((len(entry), len(languages)))
        n[at, np.searchsorted(languages, own["lang"])] = own["n"]
        # What a language lacks counts the same in all of them, so that one with few documents gains nothing by it.
        size = np.maximum(n.sum(axis=0), 1)
        logs = np.log(n / size + 0.1 / size.max())
        tables[int(length)] = entry, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, tables)


def _known(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes the table has, and the rows of those."""
    at = np.minimum(np.searchsorted(table[0], hashes), len(table[0]) - 1)
    known = table[0][at] == hashes
    return known, at[known]


def evidence(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Mean evidence per word for each text (rows) and language (columns); 0 for a text without words."""
    words = split_words(texts)
    # Each different word is scored once.
    hashes, one, every = np.unique(words.hashes, return_index=True, return_inverse=True)
    if not len(hashes) or not model.tables:
        return np.zeros((len(texts), len(model.languages)))
    scores = np.zeros((len(hashes), len(model.languages)), dtype=np.float32)
    known, rows = _known(model.tables[WHOLE_WORD], hashes) if WHOLE_WORD in model.tables else (np.zeros(len(hashes), bool), [])
    if known.any():
        scores[known] = model.tables[WHOLE_WORD][1][rows]
    left = np.flatnonzero(~known)
    for length in range(LONGEST_NGRAM, 0, -1):
        if not len(left) or length not in model.tables:
            continue
        grams, owner = _ngrams(words, length, one[left])
        seen, rows = _known(model.tables[length], grams)
        found = np.bincount(owner[seen], minlength=len(left))
        for k in range(len(model.languages)):
            total = np.bincount(owner[seen], model.tables[length][1][rows, k], minlength=len(left))
            scores[left, k] = total / np.maximum(found, 1)
        left = left[found == 0]
    votes = scores[every]
    sums = np.zeros((len(votes) + 1, votes.shape[1]))
    np.cumsum(votes, axis=0, out=sums[1:])
    n = np.diff(words.first)
    return (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(n, 1)[:, None]


def predict(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of docs and lang_pred, lang_score, lang_evidence: the likeliest learned language, its share of
    the belief, and its mean evidence per word, which says how much better than the average language it fits.

    The belief is the softmax of the mean evidence per word. A missing text, one without letters,
    or a model that learned nothing gives `und` with score 0. Equal evidence goes to the language
    that sorts first.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double, lang_evidence double")
    def judge(column: pd.Series) -> pd.DataFrame:
        known = sent.value
        texts = column.tolist()
        out = []
        for part in slices(texts):
            letters = _has_letter(texts[part])
            if not known.languages:
                out.append(pd.DataFrame({"lang_pred": [UNDETERMINED] * len(letters), "lang_score": 0.0, "lang_evidence": 0.0}))
                continue
            found = evidence(known, texts[part])
            belief = np.exp(found - found.max(axis=1, keepdims=True))
            best = found.argmax(axis=1)
            out.append(pd.DataFrame({
                "lang_pred": np.where(letters, np.array(known.languages, dtype=object)[best], UNDETERMINED),
                "lang_score": np.where(letters, 1 / belief.sum(axis=1), 0.0),
                "lang_evidence": np.where(letters, found.max(axis=1), 0.0)}))
        return pd.concat(out, ignore_index=True)

    return docs.select("*", judge("text").alias("_language")).select(
        *[docs[c] for c in docs.columns], "_language.lang_pred", "_language.lang_score", "_language.lang_evidence")


def held_out():
    """A fixed quarter of the documents, by id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, by a model of the documents not held out.

    Documents without a doc_id are judged but never learned from.
    """
    model = learn(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict(spark, rows, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def keep_identified(spark: SparkSession, docs: DataFrame, min_evidence: float = 0.5) -> DataFrame:
    """The documents, all columns, whose language is recognised.

    A document's words must fit its language better than the average language, by this much evidence
    per word. That does not depend on how many languages there are, nor on whether some are close
    relatives. With only one learned language, every document with letters is kept.
    """
    model = learn(docs)
    judged = predict(spark, docs.select(F.struct("*").alias("row"), "text"), model).where(F.col("lang_pred") != UNDETERMINED)
    return (judged if len(model.languages) == 1 else judged.where(F.col("lang_evidence") >= min_evidence)).select("row.*")
