"""Exact top-k search by inner product: long vectors first, with Cauchy-Schwarz bounds on rotated parts.

Vectors are rotated so that their first coordinates carry most of their length. An inner product is
then a partial sum over those coordinates plus a rest that cannot exceed the product of the two
remaining lengths. Vectors are read by descending length: once the longest one left times the
query's length cannot reach the k-th best score, the query is done. The others are dropped as soon
as partial sum plus bound falls below it, and what remains is scored exactly in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import JobTables

# Queries sent to the executors at once; more are searched in several passes over the vectors.
QUERIES_AT_ONCE = 8192
# Vectors that the rotation is fitted to. The rotation decides the speed only, never the result.
FITTED_VECTORS = 5000
CHUNK = 1024
# Pairs of a query and a vector that are looked at together, which bounds the memory of a search.
PAIRS_AT_ONCE = 1 << 18


class Search(NamedTuple):
    """Queries in integers and rotated, with the length left after each cut of the coordinates."""

    ids: np.ndarray
    exact: np.ndarray
    rotation: np.ndarray
    rotated: np.ndarray
    cuts: list[int]
    k: int
    known: np.ndarray


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, or null if the vector is, or holds, null or a non-finite number."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector, filled up with zeros or cut to `width`."""
    sizes = np.array([len(v) for v in vectors])
    if len(sizes) and (sizes == width).all():
        return np.stack(vectors.to_list()).astype(np.int64)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[:min(len(v), width)] = v[:width]
    return out


def _left(rotated: np.ndarray, cuts: list[int]) -> list[np.ndarray]:
    """The length of each row beyond each cut."""
    return [np.sqrt((rotated[:, c:] ** 2).sum(axis=1)) for c in [0, *cuts]]


def _rank(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's k best scores, ties to smaller ids, ordered by row."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    first = np.searchsorted(rows, rows)
    return order[np.arange(len(rows)) - first < k]


def search_part(search: Search, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, vector id, score) of the best k of these vectors, leaving out what cannot be among them.

    `known` holds scores that k vectors are already known to reach, per query.
    """
    rotated = vectors @ search.rotation
    own, theirs = _left(search.rotated, search.cuts), _left(rotated, search.cuts)
    order = np.argsort(-theirs[0], kind="stable")
    floor = search.known.copy()
    best = (np.zeros(0, dtype=np.int64),) * 3
    # Room for the rounding of floating-point sums, far below 1, the step of exact scores.
    slack = 1e-9 * (1 + own[0].max(initial=0) * theirs[0].max(initial=0))

    def best_of(queries: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best k of a chunk for each of these queries."""
        first = search.cuts[0]
        sums = search.rotated[queries, :first] @ rotated[chunk, :first].T
        near = sums + np.outer(own[1][queries], theirs[1][chunk]) + slack >= floor[queries, None]
        partial = sums[near]
        q, v = np.nonzero(near)
        q, v = queries[q], chunk[v]
        for step, (lo, hi) in enumerate(zip(search.cuts, search.cuts[1:]), start=2):
            partial = partial + np.einsum("ij,ij->i", search.rotated[q, lo:hi], rotated[v, lo:hi])
            keep = partial + own[step][q] * theirs[step][v] + slack >= floor[q]
            q, v, partial = q[keep], v[keep], partial[keep]
        other = search.ids[q] != ids[v]
        q, v = q[other], v[other]
        scores = np.einsum("ij,ij->i", search.exact[q], vectors[v])
        top = _rank(q, ids[v], scores, search.k)
        return q[top], ids[v[top]], scores[top]

    for begin in range(0, len(order), CHUNK):
        chunk = order[begin:begin + CHUNK]
        open_ = np.flatnonzero(own[0] * theirs[0][chunk[0]] + slack >= floor)
        if not len(open_):
            break
        at_once = max(1, PAIRS_AT_ONCE // len(chunk))
        parts = [best_of(open_[i:i + at_once], chunk) for i in range(0, len(open_), at_once)]
        found = [np.concatenate(column) for column in zip(best, *parts)]
        top = _rank(*found, search.k)
        best = tuple(x[top] for x in found)
        floor = np.maximum(floor, _reached(best, len(floor), search.k))
    return best


def _reached(best: tuple[np.ndarray, np.ndarray, np.ndarray], n_queries: int, k: int) -> np.ndarray:
    """The score that k vectors reach for each query, minus infinity where fewer were found."""
    reached = np.full(n_queries, -np.inf)
    full = np.flatnonzero(np.bincount(best[0], minlength=n_queries) == k)
    reached[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
    return reached


def top_inner_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the highest inner product, itself left out.

    `vectors` has vec_id and numbers, an array of integers; `is_query` selects the queries among
    them. Vectors without id or numbers take no part. Of rows that share an id, the vector that
    sorts last counts. A shorter vector is taken to end in zeros. Equal scores rank by smaller id.
    """
    tables = JobTables(spark, "vector-search")
    usable = vectors.select("vec_id", "numbers").where("vec_id IS NOT NULL AND numbers IS NOT NULL")
    usable = tables.store(usable.groupBy("vec_id").agg(F.max("numbers").alias("numbers"))
                          .withColumn("length", F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x * x))
                          .repartitionByRange(F.desc("length")))
    width, n_queries, n = usable.agg(F.max(F.size("numbers")), F.count_if(is_query), F.count("*")).first()
    rounds = max(1, math.ceil(n_queries / QUERIES_AT_ONCE))
    width = max(width or 1, 1)
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))) < FITTED_VECTORS).select("numbers").toPandas()
    fitted = _matrix(sample["numbers"], width).astype(float)
    rotation = np.linalg.eigh(fitted.T @ fitted)[1][:, ::-1]
    cuts = sorted({max(1, width // 4), max(1, width // 2), width})
    longest = usable.orderBy(F.desc("length"), "vec_id").limit(CHUNK).select("vec_id", "numbers").toPandas()
    shared = spark.sparkContext.broadcast((rotation, longest["vec_id"].to_numpy(np.int64), _matrix(longest["numbers"], width)))

    def prepared(ids: np.ndarray, numbers: pd.Series, known: np.ndarray, rotation: np.ndarray) -> Search:
        exact = _matrix(numbers, width)
        return Search(ids, exact, rotation, exact @ rotation, cuts, k, known)

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The longest vectors set a first floor for every query."""
        turn, *vectors = shared.value
        for pdf in batches:
            search = prepared(pdf["vec_id"].to_numpy(np.int64), pdf["numbers"], np.full(len(pdf), -np.inf), turn)
            yield pdf.assign(known=_reached(search_part(search, *vectors), len(pdf), k))

    queries = tables.store(usable.where(is_query).select("vec_id", "numbers")
                           .mapInPandas(with_floor, "vec_id long, numbers array<long>, known double"))
    for r in range(rounds):
        own = queries.where(F.pmod(F.xxhash64("vec_id", F.lit("round")), F.lit(rounds)) == r).toPandas()
        sent = spark.sparkContext.broadcast(prepared(own["vec_id"].to_numpy(np.int64), own["numbers"], own["known"].to_numpy(), rotation))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                q, ids, scores = search_part(sent.value, pdf["vec_id"].to_numpy(np.int64), _matrix(pdf["numbers"], width))
                yield pd.DataFrame({"query_id": sent.value.ids[q], "vec_id": ids, "score": scores})

        found = usable.select("vec_id", "numbers").mapInPandas(find, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score").write.parquet(f"{tables.folder}/found/round={r}")
        sent.destroy()
    return spark.read.parquet(f"{tables.folder}/found").drop("round")
