"""Operators on documents against brute-force results, and on odd rows. All texts are made up."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm import (decontamination, language, near_duplicates, personal_data, source_mixing, token_counts,
                           toxicity)
from cardwatch.llm.storage import in_share
from cardwatch.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, row int, tokens string"


def sentence(rng, n, stem=""):
    return " ".join(stem + "".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source); the other columns' names clash with names used inside."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", 1, None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(1)
    long_text = sentence(rng, 50_000)
    return documents(spark, [
        (1, None, "en", "a"), (2, "", "en", "a"), (3, "  \n", None, None), (4, "?!", "en", None), (5, "one", "en", "b"),
        (None, "a text without id " * 3, "en", "b"), (6, long_text, "en", "b"), (6, long_text, "en", "b"),
        (7, long_text, None, "c"), (8, "é" * 70_000, "fr", "c"), (9, "tiny ☃ 😀 text", "fr", "c")])


def shingle_set(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similarity_join_finds_every_link(spark):
    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(3, 80)) for _ in range(40)]
    for base in texts[:12]:
        for changes in (1, 1, 2, 3, 6):
            words = base.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = sentence(rng, 1)
            texts.append(" ".join(words))
    texts += texts[:5]
    sets = {t: shingle_set(t) for t in texts}
    linked = {t: {u for u in sets if u != t and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])} for t in sets}
    lowest = {t: texts.index(t) for t in sets}
    for _ in sets:
        lowest = {t: min([lowest[t], *(lowest[u] for u in linked[t])]) for t in sets}
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    got = {r.doc_id: (r.class_id, r.links, r.copies) for r in near_duplicates.similarity_join(spark, docs).collect()}
    assert got == {i: (lowest[t], len(linked[t]), texts.count(t)) for i, t in enumerate(texts)}
    kept = near_duplicates.keep_one_of_each_class(spark, docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(lowest.values()))


def test_similarity_join_of_odd_rows(spark, odd):
    got = near_duplicates.similarity_join(spark, odd).collect()
    assert len(got) == odd.count()
    assert {r.doc_id: r.class_id for r in got}[7] == 6
    assert [r.copies for r in got if r.doc_id == 6] == [3, 3]
    assert near_duplicates.keep_one_of_each_class(spark, odd).count() == odd.count() - 2


def test_crowded_family_is_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 7)
    rng = random.Random(3)
    base = sentence(rng, 200).split()
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(30)]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    assert {(r.class_id, r.links) for r in near_duplicates.similarity_join(spark, docs).collect()} == {(0, 29)}


def test_links_grow_with_a_family_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 20)
    rng = random.Random(5)
    base = sentence(rng, 300).split()
    texts = spark.createDataFrame([(i, " ".join([*base[:i % 290], "other", str(i), *base[i % 290 + 2:]])) for i in range(400)],
                                  "node long, text string")
    prefix = near_duplicates.prefix_length(0.8, 0.999)
    sketches = near_duplicates.sketched(texts, prefix, 5).persist()
    for size in (40, 400):
        links = near_duplicates.likely_links(sketches.where(F.col("node") < size), prefix, 0.6).collect()
        assert size - 1 <= len(links) < 1.5 * size
        assert len({link.a for link in links} | {link.b for link in links}) == size


def test_forest_finds_pairs_at_the_threshold(spark):
    rng = random.Random(13)
    rows = []
    for pair in range(400):
        words = sentence(rng, 94).split()
        # 80 of 100 shingles are shared: 90 each, of which 10 at the end differ.
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:84], *sentence(rng, 10).split()]))]
    found = near_duplicates.similar_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("links = 1").count() >= 0.99 * len(rows)


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    judged = language.identify(spark, docs).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(spark, odd):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(spark, odd).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [("und", 0.0)] * 4
    assert language.keep_identified(spark, odd).columns == odd.columns
    assert language.learn(odd.where("lang IS NULL")).languages == []


def test_a_tiny_share_of_many_rows_is_drawn(spark):
    n = spark.range(30_000_000).where(in_share(F.xxhash64("id"), 1e-6)).count()
    assert 10 < n < 60
    assert spark.range(100).where(in_share(F.xxhash64("id"), 1.0)).count() == 100


def test_language_model_counts_copies_once(spark):
    rows = [(1, "uno dos tres cuatro", "es", None), (2, "one two three four", "en", None)]
    one = language.learn(documents(spark, rows), min_count=1)
    many = language.learn(documents(spark, rows + [(i, *rows[0][1:]) for i in range(3, 40)]), min_count=1)
    assert one.languages == many.languages == ["en", "es"]
    assert all((one.tables[n][1] == many.tables[n][1]).all() for n in one.tables)


def test_a_rare_language_is_learned_beside_large_ones(spark):
    rng = random.Random(8)
    words = {lang: [sentence(rng, 1, stem) for _ in range(300)] for lang, stem in (("aa", "k"), ("bb", "m"), ("cc", "p"))}
    langs = ["aa"] * 2000 + ["bb"] * 2000 + ["cc"] * 4
    docs = documents(spark, [(i, " ".join(rng.choices(words[lang], k=30)), lang, None) for i, lang in enumerate(langs)])
    model = language.learn(docs, max_documents=40, max_entries=400)
    assert model.languages == ["aa", "bb", "cc"]
    judged = language.predict(spark, docs, model)
    assert judged.where("lang <> lang_pred").isEmpty()


def test_clean_documents_stay_however_many_languages_there_are(spark):
    rng = random.Random(12)
    words = [[sentence(rng, 1, rng.choice("klmnoprstu")) for _ in range(60)] for _ in range(150)]
    clean = [(i, " ".join(rng.choices(words[i % 150], k=25)), f"l{i % 150:03}", None) for i in range(1500)]
    junk = [(5000 + i, " ".join("".join(rng.choice("vwxyz0123456789#%") for _ in range(6)) for _ in range(25)), None, None) for i in range(50)]
    kept = {r.doc_id for r in language.keep_identified(spark, documents(spark, clean + junk)).collect()}
    assert kept == {row[0] for row in clean}
    few = documents(spark, [row for row in clean if row[2] == "l007"])
    assert language.keep_identified(spark, few).count() == few.count()


def test_pattern_spans_equal_plain_regular_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@-% ") for _ in range(rng.randint(1, 18)))
        assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == "email"] == \
            [m.span() for m in email.finditer(text)]
    text = "ip 192.0.2.300 or 192.0.2.30, card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (212) 555-0147"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("ip", "192.0.2.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0147")]


def test_random_field_adds_other_spellings():
    text = "please call (415) 555-0133 or mail bob.k at example dot org before 2024"
    (base, more), = personal_data.find_all([text], personal_data.trained())
    assert not base
    assert [(k, text[a:b]) for k, a, b in more] == [("phone", "(415) 555-0133"), ("email", "bob.k at example dot org")]


def test_random_field_reads_addresses_without_any_sign():
    texts = ["you can write to bob at example.org for the keys", "take a look at example.org and see", "he works at example.com since then"]
    found = personal_data.find_all(texts, personal_data.trained())
    assert [[(k, text[a:b]) for k, a, b in more] for text, (_, more) in zip(texts, found)] == [[("email", "bob at example.org")], [], []]


def test_every_letter_and_digit_belongs_to_a_word():
    text = "".join(map(chr, range(0x110000))).encode("utf-32-le", "surrogatepass").decode("utf-32-le", "surrogatepass")
    words = split_words([text])
    inside = [c for a, b in zip(words.start, words.end) for c in text[a:b]]
    assert inside == [c for c in text if c.isalnum()]


def test_personal_data_of_odd_rows(spark, odd):
    rows = personal_data.find_personal_data(odd).collect()
    assert len(rows) == odd.count() and all(r.spans == "" and r.n_email == 0 for r in rows)
    masked = personal_data.mask_personal_data(documents(spark, [(1, "to x@y.example now", None, None)])).first()
    assert (masked.text, masked.n_chars) == ("to <email> now", 14)


def test_benchmark_items_are_found_with_their_place(spark, odd):
    rng = random.Random(9)
    item, other = sentence(rng, 30), sentence(rng, 30)
    almost, half = item.split(), item.split()
    almost[-1] = "changed"
    half[10] = half[20] = "changed"
    text = sentence(rng, 40)
    docs = documents(spark, [(1, f"{text} {item}. {text}", None, None), (2, text, None, None),
                             (3, " ".join(almost), None, None), (4, " ".join(half), None, None)]).union(odd)
    bench = spark.createDataFrame([(1, item), (2, other), (3, "one"), (4, None)], "item_id long, text string")
    got = sorted(decontamination.benchmark_passages(spark, docs, bench).collect())
    assert [(r.doc_id, r.item_id) for r in got] == [(1, 1), (3, 1)]
    assert (got[0].start_char, got[0].end_char) == (len(text) + 1, len(text) + 1 + len(item))
    assert decontamination.drop_contaminated(spark, docs, bench).count() == docs.count() - 2
    assert decontamination.benchmark_passages(spark, docs, bench.limit(0)).count() == 0


def test_mix_meets_weights_and_repetition(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 20), None, "big" if i % 10 else "small") for i in range(1000)]
    docs = documents(spark, rows)
    used = source_mixing.mix(spark, docs, entropy=1.0, max_repetition=3.0)
    n = {r["source"]: r["count"] for r in used.groupBy("source").count().collect()}
    assert abs(n["small"] - 300) <= 1 and abs(n["big"] - 700) <= 1
    assert used.groupBy("doc_id", "mix_epoch").count().where("count > 1").isEmpty()
    natural = source_mixing.mix(spark, docs, entropy=0.0)
    assert abs(natural.where("source = 'small'").count() - 100) <= 1


def test_every_stretch_of_the_mix_has_the_target_weights(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 20), None, "big" if i % 10 else "small") for i in range(4000)]
    used = source_mixing.mix(spark, documents(spark, rows), entropy=1.0, max_repetition=3.0)
    order = [r.source for r in used.orderBy("mix_order").select("source").collect()]
    for at in range(0, len(order) - 800, 400):
        assert abs(order[at:at + 800].count("small") / 800 - 0.3) < 0.07
    again = source_mixing.mix(spark, used, entropy=0.0)
    assert again.columns == used.columns and again.select("mix_epoch").count() > 0


def test_mix_of_odd_rows(spark, odd):
    used = source_mixing.mix(spark, odd, entropy=0.0)
    assert used.columns == [*odd.columns, "mix_epoch", "mix_order", "mix_weight"]
    assert source_mixing.mix(spark, odd.limit(0)).count() == 0


def test_piece_counts_equal_greedy_matching():
    def greedy(vocabulary, word):
        n = at = 0
        while at < len(word):
            at = next(j for j in range(len(word), at, -1) if word[at:j] in vocabulary or j == at + 1)
            n += 1
        return n

    rng = random.Random(4)
    for _ in range(200):
        vocabulary = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(0, 14))}
        automaton = token_counts.build(sorted(vocabulary))
        for _ in range(30):
            word = bytes(rng.choice(b"abcd") for _ in range(rng.randint(0, 16)))
            assert token_counts.count_pieces(automaton, word) == greedy(vocabulary, word)


def test_token_counts_of_odd_rows(spark, odd):
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(spark, odd).collect()}
    assert got[1] == got[2] == 0 and got[5] == 1 and got[6] > 50_000


def test_toxicity_orders_severity(spark, odd):
    rng = random.Random(6)
    insults = ["grobblewit", "snoutface", "mudbrained"]
    rows, labels = [], []
    for i in range(600):
        bad = i % 5 == 0
        words = sentence(rng, 30).split() + rng.sample(insults * 3, 1 + i % 7) * bad
        rows.append((i, " ".join(words), None, None))
        labels.append((i, int(bad)))
    docs = documents(spark, rows)
    model = toxicity.learn(docs, spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int"))
    got = toxicity.grade(spark, docs, model).toPandas()
    truth = got["doc_id"] % 5 == 0
    assert not got[~truth]["toxic"].any() and got[truth]["toxic"].mean() > 0.8
    assert (pd.Series(model.thresholds).diff().dropna() > 0).all()
    judged = {r.doc_id: r.severity for r in toxicity.grade(spark, odd, model).collect()}
    assert judged[1] == judged[2] == 0
    assert toxicity.grade(spark, odd, toxicity.learn(odd, spark.createDataFrame([], "doc_id long, toxic int"))).count() == odd.count()


def test_toxicity_is_learned_from_rare_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_DOCUMENTS", 300)
    rng = random.Random(8)
    rows = [(i, sentence(rng, 20) + " you grobblewit, snoutface grobblewit" * (i % 500 == 0), None, None) for i in range(6000)]
    docs = documents(spark, rows)
    model = toxicity.learn(docs, spark.createDataFrame([(i, int(i % 500 == 0)) for i in range(6000)], "doc_id long, toxic int"))
    got = toxicity.grade(spark, docs, model).toPandas()
    assert (got["toxic"] == (got["doc_id"] % 500 == 0)).all()


def test_pipeline_stages_keep_columns(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
    assert corpus_pipeline.run(spark, tables).count() > 0.7 * docs.count()
