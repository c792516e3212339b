"""Vector search, chat rendering and the URL filter on small made-up rows."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import chat_formatting, url_filter, vector_search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CHUNK", 16)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 20)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 8)) * rng.exponential(size=(300, 1)) * 3).tolist()
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(None, vectors[0]), (400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8), rows[5]]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, score int")
    df = df.select("*", vector_search.whole_numbers(F.col("embedding")).alias("numbers"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score)
           for r in vector_search.top_inner_products(spark, df, F.col("vec_id") % 5 == 0).collect()}
    whole = np.floor(256 * np.array(vectors)).astype(int)
    want = {}
    for q in range(0, 300, 5):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, rank): (i, scores[i]) for rank, i in enumerate(order, 1)}
    assert got == want


def test_search_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3])], "vec_id long, numbers array<long>")
    assert [tuple(r) for r in vector_search.top_inner_products(spark, df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 3)]
    assert vector_search.top_inner_products(spark, df.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_memory_does_not_grow_with_the_pairs():
    numbers = np.random.default_rng(0).integers(-128, 128, (5024, 16))
    queries, vectors = numbers[:4000], numbers[4000:]
    search = vector_search.Search(np.arange(4000), queries, np.eye(16), queries.astype(float), [4, 8, 16], 5, np.full(4000, -np.inf))
    tracemalloc.start()
    found = vector_search.search_part(search, np.arange(4000, 5024), vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    scores = np.sort(queries @ vectors.T, axis=1)[:, :-6:-1]
    assert np.array_equal(found[2].reshape(4000, 5), scores)
    assert peak < 100_000_000


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "ann", None),
             (1, 2, "bob", "Hello"), (1, None, None, "late"), (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, part string")
    got = {r.perspective: r for r in chat_formatting.render_perspectives(df).where("part = 0").collect()}
    assert set(got) == {"ann", "bob"}
    assert got["bob"].rendered == ("<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n"
                                   "<|user name=ann|>\n<|end|>\n")
    trained, at = [], 0
    for run in got["bob"].mask:
        trained += [got["bob"].rendered[at:at + run.length]] * run.trained
        at += run.length
    assert trained == ["Hello<|end|>\n"] and at == len(got["bob"].rendered)


def test_long_dialogue_is_rendered_in_parts(spark):
    df = spark.range(1000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("ann").alias("role"),
                                  F.col("id").cast("string").alias("text"))
    parts = chat_formatting.render_perspectives(df, turns_per_part=64).collect()
    assert len(parts) == 16 and sum(p.n_messages for p in parts) == 1000
    crowd = chat_formatting.render_perspectives(df.withColumn("turn", F.lit(0)), turns_per_part=64).collect()
    assert len(crowd) > 8 and sum(p.n_messages for p in crowd) == 1000


def test_urls_are_judged_by_the_longest_rule_then_by_terms(spark):
    urls = {
        "http://a.example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/fr/1?x": ("a.example.net", "/fr/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/#t": ("example.com", "/de/", "example.com/de/", "block"),
        "http://casino.example.com/": ("casino.example.com", "/", None, "block"),
        "http://cheap.example.com/a": ("cheap.example.com", "/a", None, "allow"),
        "http://cheap-cheap.example.com/a": ("cheap-cheap.example.com", "/a", None, "allow"),
        "http://cheap-pills.example.com": ("cheap-pills.example.com", "", None, "block"),
        "http://sussex.example.com/freedom": ("sussex.example.com", "/freedom", None, "allow"),
        "example.org/fr/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = url_filter.judge_urls(df).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())


def test_crowded_dialogue_is_cut_in_order_of_turn(spark):
    # Made up: 600 messages in 60 turns of ten speakers.
    rows = [(1, i // 10, f"s{i % 10}", f"message {i:03}") for i in range(600)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    seen = chat_formatting.render_perspectives(df, turns_per_part=64).where("perspective = 's0'").orderBy("part", "split").collect()
    assert len(seen) > 3 and max(r.n_messages for r in seen) <= 128
    texts = [line for r in seen for line in r.rendered.split("<|end|>\n") if line]
    assert [t.rsplit("\n", 1)[1] for t in texts] == [row[3] for row in rows]


def test_repeated_messages_without_a_turn_are_kept(spark):
    df = spark.createDataFrame([(1, None, "ann", "again")] * 3 + [(1, 4, "ann", "once")] * 2, "conv_id long, turn int, role string, text string")
    assert sum(r.n_messages for r in chat_formatting.render_perspectives(df).collect()) == 4
