"""Similarity join of texts on their word n-grams: a MinHash LSH forest, then exact verification.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is at least
0.8. Each tree of the forest is a prefix trie of MinHash labels, kept as sorted labels. Texts are
matched on whole labels first; the matched prefix is then shortened step by step, which leaves only
texts that are not joined yet to be compared, down to the length at which a pair exactly at the
threshold meets in some tree with the target probability.

Work is kept linear in the corpus, apart from counting true links inside a group of similar texts:
1. identical texts are one node;
2. texts that meet in a subtree are compared by signature, in blocks of bounded size, and each text
   keeps one link to the smallest text it was joined with; this gives families of likely similar texts;
3. within a family all pairs are compared exactly, again in bounded blocks, and each task returns
   link counts and spanning links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components, local_components
from cardwatch.llm.storage import JobTables
from cardwatch.llm.words import mixed, shingles, slices, split_words

TREES = 20
LABEL_LENGTH = 8
# A block of a crowded subtree or family holds at most two chunks of this many texts.
CHUNK_TEXTS = 1024
CHUNK_CHARS = 2_000_000


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = LABEL_LENGTH) -> int:
    """The longest prefix at which a pair of this similarity still meets in some tree with probability `recall`."""
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def sketched(texts: DataFrame, prefix: int, size: int) -> DataFrame:
    """(node, subtrees, signature) of each text that has words; texts has each node once.

    The signature holds a byte of every MinHash, tree by tree in the order of the labels. A subtree
    is one tree's label cut to the shortest prefix.
    """
    factors = mixed(np.arange(1, TREES * LABEL_LENGTH + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].tolist()
            for part in slices(texts):
                hashes, first = shingles(split_words(texts[part]), size)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                low = np.empty((len(full), len(factors)), dtype=np.uint64)
                for k, f in enumerate(factors):
                    low[:, k] = np.minimum.reduceat(hashes * f, first[full])
                low = mixed(low)
                tree = low.reshape(len(full), TREES, LABEL_LENGTH)
                label = np.broadcast_to(np.arange(TREES, dtype=np.uint64), tree.shape[:2])
                for k in range(prefix):
                    label = mixed(label * np.uint64(31) + tree[:, :, k])
                yield pd.DataFrame({
                    "node": pdf["node"].to_numpy()[part][full],
                    "subtrees": list(label.view(np.int64)),
                    "signature": [row.tobytes() for row in low.astype(np.uint8)],
                })

    return texts.mapInPandas(sketch, "node long, subtrees array<long>, signature binary")


def _blocks(chunks: str, key: str):
    """Every pair of chunks that a row's own chunk takes part in, as structs (i, j) with i <= j."""
    own = f"pmod(xxhash64({key}, 7), {chunks})"
    return F.explode(F.expr(
        f"transform(sequence(0, {chunks} - 1), c -> struct(least(c, {own}) AS i, greatest(c, {own}) AS j))"))


def matched(labels: np.ndarray, group: np.ndarray, signatures: np.ndarray, prefix: int, least_alike: float) -> np.ndarray:
    """For texts sorted by group and label: the first text each is joined with, by links of like signatures.

    Prefixes are shortened from the whole label to `prefix`. At each length, texts that share it and
    are not joined yet are compared.
    """
    root = np.arange(len(group))
    links: list[list[np.ndarray]] = [[], []]
    for length in range(labels.shape[1], prefix - 1, -1):
        new = np.append(True, (group[1:] != group[:-1]) | (labels[1:, :length] != labels[:-1, :length]).any(axis=1))
        left = np.append(np.flatnonzero(new)[1:], len(group))[np.cumsum(new) - 1] - np.arange(len(group)) - 1
        at, step = np.flatnonzero(left > 0), 1
        while len(at):
            apart = at[root[at] != root[at + step]]
            alike = [part[(signatures[part] == signatures[part + step]).mean(axis=1) >= least_alike]
                     for part in np.array_split(apart, len(apart) // 100_000 + 1)]
            links[0] += alike
            links[1] += [part + step for part in alike]
            step += 1
            at = at[left[at] >= step]
            # Neighbours in a trie are the most alike, so most texts are joined after few steps.
            if step & (step - 1) == 0 or not len(at):
                root = local_components(len(root), np.concatenate(links[0]), np.concatenate(links[1]))
    return root


def likely_links(sketches: DataFrame, prefix: int, least_alike: float) -> DataFrame:
    """(a, b): links that join all texts which share a subtree and agree in enough of their signatures.

    Each text has one link, to the smallest text it was joined with anywhere; the other texts that
    played this part for it are linked to that one. So there are about as many links as texts,
    however large a family is.
    """
    entries = sketches.select("node", F.posexplode("subtrees").alias("tree", "subtree"))
    crowd = entries.groupBy("subtree").agg(F.count("*").alias("n")).where("n > 1")
    groups = (entries.join(crowd, "subtree")
              .withColumn("chunks", F.ceil(F.col("n") / CHUNK_TEXTS))
              .select("tree", "subtree", "node", _blocks("chunks", "node").alias("block"))
              .join(sketches.select("node", "signature"), "node")
              .groupBy("tree", "subtree", "block")
              .agg(F.collect_list("node").alias("nodes"), F.collect_list("signature").alias("signatures"))
              .where("size(nodes) > 1").select("tree", "nodes", "signatures"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            if not len(nodes):
                continue
            signatures = np.frombuffer(b"".join(batch.column(2).flatten().to_pylist()), dtype=np.uint8).reshape(len(nodes), -1)
            sizes = batch.column(1).value_lengths().to_numpy()
            group = np.repeat(np.arange(len(sizes)), sizes)
            tree = np.repeat(batch.column(0).to_numpy(), sizes)
            labels = signatures.reshape(len(nodes), TREES, LABEL_LENGTH)[np.arange(len(nodes)), tree]
            order = np.lexsort([*labels.T[::-1], group])
            nodes = nodes[order]
            root = matched(labels[order], group[order], signatures[order], prefix, least_alike)
            smallest = np.full(len(nodes), np.iinfo(np.int64).max)
            np.minimum.at(smallest, root, nodes)
            centre = smallest[root]
            yield pa.RecordBatch.from_pydict({"a": nodes[centre != nodes], "b": centre[centre != nodes]})

    joined = groups.mapInArrow(compare, "a long, b long").groupBy("a").agg(F.sort_array(F.collect_set("b")).alias("centres"))
    return joined.select(F.explode(F.expr(
        "concat(array(struct(a, centres[0] AS b)), transform(slice(centres, 2, size(centres)), c -> struct(c AS a, centres[0] AS b)))"))
        .alias("link")).select("link.*").distinct()


def count_links(pdf: pd.DataFrame, size: int, similarity: float) -> pd.DataFrame:
    """Exact links of one block of texts: (node, links, root) with the smallest linked node of the block.

    A block of one chunk compares all its pairs, a block of two chunks only pairs across them.
    """
    pdf = pdf.sort_values("node", ignore_index=True)
    n = len(pdf)
    hashes, first = shingles(split_words(pdf["text"].tolist()), size)
    ids, inverse = np.unique(hashes, return_inverse=True)
    cells = np.unique(np.repeat(np.arange(n), np.diff(first)) * len(ids) + inverse)
    text, shingle = np.divmod(cells, len(ids))
    sizes = np.bincount(text, minlength=n)
    shared = np.bincount(shingle, minlength=len(ids)) > 1
    column = np.cumsum(shared) - 1
    text, shingle = text[shared[shingle]], column[shingle[shared[shingle]]]
    order = np.argsort(shingle, kind="stable")
    text, shingle = text[order], shingle[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 2048
    for begin in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(shingle, [begin, begin + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[text[lo:hi], shingle[lo:hi] - begin] = 1
        common += part @ part.T
    linked = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    i, j, own = pdf["i"].iat[0], pdf["j"].iat[0], pdf["chunk"].to_numpy()
    if i != j:
        linked &= own[:, None] != own[None, :]
    a, b = np.nonzero(np.triu(linked))
    node = pdf["node"].to_numpy()
    return pd.DataFrame({"node": node, "links": linked.sum(axis=1), "root": node[local_components(n, a, b)]})


def text_node():
    """Identical texts share a node; a missing or blank text has none and is like no other.

    A node is a 64-bit hash: two different texts among a billion share one with a chance of 3 %.
    """
    return F.when(F.length(F.trim(F.col("text"))) > 0, F.xxhash64("text"))


def similar_texts(spark: SparkSession, docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                  recall: float = 0.999) -> DataFrame:
    """(node, root, links) of each different text that is similar to another one.

    `links` counts the other texts that are similar; `root` is the same for texts joined by a chain of links.
    """
    tables = JobTables(spark, "near-duplicates")
    # One row for each different text leaves a task, however many copies it has.
    texts = (docs.select(text_node().alias("node"), "text").where("node IS NOT NULL")
             .groupBy("node").agg(F.first("text").alias("text")))
    prefix = prefix_length(similarity, recall)
    sketches = tables.store(sketched(texts, prefix, shingle_words))
    # Five standard deviations of the estimate below the threshold: no true link is lost here.
    least_alike = similarity - 5 * (similarity * (1 - similarity) / (TREES * LABEL_LENGTH)) ** 0.5
    families = connected_components(tables, likely_links(sketches, prefix, least_alike))
    # Families grow with the corpus: the join never sends them to every task, however small they are.
    members = tables.store(texts.join(families.hint("merge"), "node").select("node", F.col("root").alias("family"), "text"))
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / CHUNK_TEXTS, F.sum(F.length("text")) / CHUNK_CHARS)).alias("chunks"))
    blocks = (members.join(sizes, "family")
              .select("family", "node", "text", F.expr("pmod(xxhash64(node, 7), chunks)").alias("chunk"),
                      _blocks("chunks", "node").alias("block"))
              .select("family", "node", "text", "chunk", "block.i", "block.j"))
    counted = tables.store(blocks.groupBy("family", "i", "j").applyInPandas(
        lambda pdf: count_links(pdf, shingle_words, similarity), "node long, links long, root long"))
    roots = connected_components(tables, counted.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return roots.join(counted.groupBy("node").agg(F.sum("links").alias("links")), "node")


def similarity_join(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """One row per document: doc_id, class_id, links, copies.

    class_id is the smallest doc_id among documents joined by a chain of links or by equal text;
    `links` counts the different texts that are similar to the document's own, `copies` the
    documents with exactly its text, itself included. A document with a missing or blank text is a
    class of its own with no links. Documents without a doc_id keep their row; a class in which no
    document has one has no class_id. Repeated rows count as copies.
    """
    similar = similar_texts(spark, docs, **settings)
    rows = docs.select("doc_id", text_node().alias("node"))
    nodes = (rows.where("node IS NOT NULL").groupBy("node")
             .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("copies"))
             .join(similar, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    classes = nodes.groupBy("root").agg(F.min("lowest").alias("class_id"))
    nodes = nodes.join(classes, "root").select("node", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies")
    return (rows.join(nodes, "node", "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The documents with all their columns, one for each class of similar or equal texts: the smallest doc_id.

    Documents with a missing or blank text are all kept.
    """
    similar = similar_texts(spark, docs, **settings).select("node", "root")
    rows = docs.select("doc_id", text_node().alias("node")).where("node IS NOT NULL")
    # The choice is made on ids alone; a text's copies then go to many tasks, each with its own id.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first")
    nodes = rows.groupBy("node").agg(F.count("*").alias("copies"), first).join(similar, "node", "left")
    nodes = nodes.where("copies > 1 OR root IS NOT NULL").select("node", F.coalesce("root", "node").alias("root"), "first")
    chosen = nodes.groupBy("root").agg(F.min("first").alias("chosen"))
    grouped = nodes.join(chosen, "root").select("node", "root", "chosen")
    places = (rows.distinct().join(grouped, "node")
              .select(F.col("node").alias("of"), F.col("doc_id").alias("id"), "root",
                      (F.col("node").eqNullSafe(F.col("chosen.node")) & F.col("doc_id").eqNullSafe(F.col("chosen.doc_id"))).alias("stays")))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), text_node().alias("node"))
    judged = keyed.join(places.hint("merge"), (F.col("node") == F.col("of")) & F.col("own").eqNullSafe(F.col("id")), "left")
    repeated = judged.where("stays").groupBy("root").agg(F.first("row").alias("row"))
    return judged.where("stays IS NULL").select("row.*").unionByName(repeated.select("row.*"))
