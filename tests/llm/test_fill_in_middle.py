"""Fill-in-the-middle examples against a plain version, and back to the original texts."""

import hashlib
import random
import re

import pytest

from cardwatch.llm import fill_in_middle

SCHEMA = "doc_id long, text string, output string, form string, moved int"


def plain_version(doc_id, text, seed=7, suffix_first=50):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text or ""
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if draws[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    pieces = ["a", "é", "😀", "\n", "<", "P", ">", "S>", "<P", "\n\n", " ", "\r"]
    made = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))) for i in range(2000)]
    return made + [(2000, None), (2001, "x" * 300_000 + "\ny"), (2002, "a<M>b"), (None, "one\ntwo\n"), (5, "same id\n"), (5, "same id\n")]


@pytest.mark.parametrize("slice_bytes", [1 << 22, 50])
def test_examples_equal_the_plain_version(spark, texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(fill_in_middle, "SLICE_BYTES", slice_bytes)
    docs = spark.createDataFrame([(*row, "x", "y", 1) for row in texts], SCHEMA)
    got = [tuple(r) for r in fill_in_middle.fill_in_middle(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, *plain_version(i, text)) for i, text in texts), key=str)


def test_every_text_comes_back(spark, texts):
    docs = spark.createDataFrame([(*row, "x", "y", 1) for row in texts], SCHEMA)
    got = fill_in_middle.examples_with_digests(docs).collect()
    want = [(str(i), hashlib.sha256((text or "").encode()).hexdigest()) for i, text in texts]
    assert sorted((str(r.doc_id), r.restored_sha256) for r in got) == sorted(want)
    assert fill_in_middle.examples_with_digests(docs.limit(0)).count() == 0


def test_rate_and_foreign_outputs(spark):
    docs = spark.createDataFrame([(i, f"first {i}\nsecond\nthird") for i in range(2000)], "doc_id long, text string")
    forms = {r.form: r["count"] for r in fill_in_middle.fill_in_middle(docs, rate=40, suffix_first=25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 1200) < 100 and abs(forms["spm"] - 200) < 60
    foreign = spark.createDataFrame([("<P>a<S>b", "psm"), ("<P>a<S>b<M>c", "psm"), ("<P>", "plain")], "output string, form string")
    assert [r[0] for r in foreign.select(fill_in_middle.restore("output", "form")).collect()] == [None, "acb", "<P>"]
