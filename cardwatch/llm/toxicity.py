"""Severity of abusive language by ordinal regression on the words of a text.

One weight for each word or beginning of a word is shared by all thresholds between grades: a text
of strength s is at most of grade g with probability sigmoid(threshold[g] - s). The result is the
expected grade. Grade 0 is harmless; labelled abusive texts are graded 1 to 3 by how many words
they hold that are typical of abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.storage import in_share
from cardwatch.llm.words import slice_hashes, slices, split_words

GRADES = 4
# Beginnings of words catch inflected forms.
BEGINNINGS = (4, 5)
# Abusive documents the model is fitted to, and as many harmless ones.
MAX_DOCUMENTS = 20_000


class Severity(NamedTuple):
    """Sorted feature hashes with their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text position, feature) for every word, and for each beginning of longer words."""
    words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    owners, hashes = [owner], [words.hashes]
    for n in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > n)
        start = words.start[longer]
        owners.append(owner[longer])
        hashes.append(slice_hashes(words.sums, start, start + n) ^ np.uint64(n))
    return np.concatenate(owners), np.concatenate(hashes)


def _typical(drawn: DataFrame) -> np.ndarray:
    """Features found in abusive texts far more often than chance: six standard deviations."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, toxic = pdf["text"].tolist(), pdf["toxic"].to_numpy()
            for part in slices(texts):
                owner, hashes = features(texts[part])
                entry, at = np.unique(hashes, return_inverse=True)
                feature, owner = np.divmod(np.unique(at * (part.stop - part.start) + owner), part.stop - part.start)
                yield pd.DataFrame({"feature": entry.view(np.int64), "n": np.bincount(feature, minlength=len(entry)),
                                    "bad": np.bincount(feature, toxic[part][owner], len(entry)).astype(int)})

    share = drawn.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("n") * share
    found = (drawn.mapInPandas(count, "feature long, n long, bad long").groupBy("feature")
             .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where("bad >= 5")
             .withColumn("z", (F.col("bad") - expected) / F.sqrt(expected * (1 - share) + 1e-9)).where("z >= 6")
             .select("feature").toPandas())
    return np.sort(found["feature"].to_numpy(np.int64).view(np.uint64))


def _match(known: np.ndarray, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text position, position in `known`) for every occurrence of a known feature."""
    owner, hashes = features(texts)
    if not len(known):
        return owner[:0], owner[:0]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    return owner[hit], at[hit]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(row: np.ndarray, column: np.ndarray, grades: np.ndarray, width: int, steps: int = 1000,
                rate: float = 0.1, decay: float = 5e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades likeliest; `row`, `column` name the features present."""
    weights, gaps = np.zeros(width), np.array([1.0] + [0.0] * (GRADES - 2))
    squares = np.full(width + len(gaps), 1e-6)
    for _ in range(steps):
        thresholds = gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])
        strength = np.bincount(row, weights[column], minlength=len(grades))
        upto = np.concatenate([np.zeros((len(grades), 1)), _sigmoid(thresholds - strength[:, None]),
                               np.ones((len(grades), 1))], axis=1)
        slope = upto * (1 - upto)
        every = np.arange(len(grades))
        likely = np.maximum(upto[every, grades + 1] - upto[every, grades], 1e-12)
        by_strength = -(slope[every, grades + 1] - slope[every, grades]) / likely
        by_threshold = np.array([(slope[:, g + 1] * ((grades == g).astype(float) - (grades == g + 1)) / likely).sum()
                                 for g in range(GRADES - 1)])
        after = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(column, by_strength[row], minlength=width) - decay * len(grades) * weights,
            [after[0]], after[1:] * np.exp(gaps[1:])])
        squares += gradient ** 2
        step = rate * gradient / np.sqrt(squares)
        weights, gaps = weights + step[:width], gaps + step[width:]
    return weights, gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])


def learn(docs: DataFrame, labels: DataFrame) -> Severity:
    """Fit to about MAX_DOCUMENTS abusive and as many harmless documents, drawn by a hash of their id.

    `labels` has doc_id and toxic (0 or 1). A document labelled both ways counts as abusive. Abusive
    ones are drawn on their own, so however rare they are, the model learns from them; the
    thresholds are then moved to the shares that all labels have.
    """
    usable = (labels.select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = dict(usable.groupBy("toxic").count().collect())
    clean_share, toxic_share = (min(1.0, MAX_DOCUMENTS / max(1, counts.get(value, 0))) for value in (0, 1))
    drawn = usable.where(in_share(F.xxhash64("doc_id", F.lit(5)), F.when(F.col("toxic") == 1, toxic_share).otherwise(clean_share)))
    # The drawn labels are bounded by twice MAX_DOCUMENTS.
    drawn = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").persist()
    known = _typical(drawn)

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].tolist()
            for part in slices(texts):
                owner, at = _match(known, texts[part])
                n = np.bincount(owner, minlength=part.stop - part.start)
                of = np.split(at[np.argsort(owner, kind="stable")], np.cumsum(n)[:-1])
                yield pd.DataFrame({"toxic": pdf["toxic"].to_numpy()[part], "n": n,
                                    "found": [np.unique(x).astype(np.int32) for x in of]})

    rows = drawn.mapInPandas(present, "toxic int, n int, found array<int>").toPandas()
    drawn.unpersist()
    toxic, n = rows["toxic"].to_numpy() > 0, rows["n"].to_numpy()
    cuts = np.quantile(n[toxic], np.arange(1, GRADES - 1) / (GRADES - 1)) if toxic.any() else np.zeros(GRADES - 2)
    grades = np.where(toxic, 1 + (n[:, None] > cuts).sum(axis=1), 0) if len(rows) else np.zeros(0, dtype=int)
    row = np.repeat(np.arange(len(rows)), [len(f) for f in rows["found"]])
    column = np.concatenate([np.zeros(0, dtype=int), *rows["found"]]).astype(int)
    weights, thresholds = fit_ordinal(row, column, grades.astype(int), len(known))
    return Severity(known, weights, thresholds + np.log(toxic_share / clean_share))


def grade(spark: SparkSession, docs: DataFrame, model: Severity) -> DataFrame:
    """(doc_id, severity, grade, toxic): the expected grade from 0 to 3, the likeliest, and if one above 0 is likelier than 0.

    A missing or empty text is harmless: severity 0, grade 0.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def judge(column: pd.Series) -> pd.DataFrame:
        known, texts, out = sent.value, column.tolist(), []
        for part in slices(texts):
            n = part.stop - part.start
            owner, at = _match(known.features, texts[part])
            present = np.unique(owner * max(len(known.features), 1) + at)
            owner, at = np.divmod(present, max(len(known.features), 1))
            strength = np.bincount(owner, known.weights[at], minlength=n)
            above = 1 - _sigmoid(known.thresholds - strength[:, None])
            chance = -np.diff(above, axis=1, prepend=1, append=0)
            some = np.array([bool(t) for t in texts[part]])
            out.append(pd.DataFrame({"severity": above.sum(axis=1) * some, "grade": chance.argmax(axis=1) * some,
                                     "toxic": (above[:, 0] > 0.5) & some}))
        return pd.concat(out, ignore_index=True)

    return docs.select("doc_id", judge("text").alias("judged")).select(
        "doc_id", "judged.severity", "judged.grade", "judged.toxic")
