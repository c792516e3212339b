"""The secret scanner. All credentials here are made up."""

import hashlib
import random
import re
import time

from cardwatch.llm import secrets

PLAIN = {
    "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA)[A-Z0-9]+", "hex": r"()[0-9a-f]+"}
ENOUGH = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}


def plain_spans(text):
    found = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if ENOUGH[kind](m)]
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(5)
    pieces = ["password", "PassWd", "token", "api_key", "apiKey", "=", ":", " ", '"', "'", "abc123", "AKIA", "AKIAIOSFODNN7EXA",
              "0123456789abcdef", "f", "\n", "é", "toKen"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert secrets.pattern_spans(text) == plain_spans(text)


def added(text):
    return [(text[start:end], name) for _, start, end, name, _ in secrets.find_all(text) if name]


def test_literals_of_sensitive_names():
    for line, want in {
            'DB_PASS = "h7#kQ!zz93"': ("h7#kQ!zz93", "DB_PASS"),
            "connect(user='bob', passphrase='t0p;Sekrit!', port=5432)": ("t0p;Sekrit!", "passphrase"),
            'cfg["client_credentials"] = "Q!w2e3r4#t5"': ("Q!w2e3r4#t5", "client_credentials"),
            '{"name": "x", "accessToken": "ya29!A0ARrdaM"}': ("ya29!A0ARrdaM", "accessToken"),
            "signing_secret: str = PREFIX + 'zz81!kd82#jw'": ("zz81!kd82#jw", "signing_secret"),
            "pwd: k8s!9dkw2": ("k8s!9dkw2", "pwd"),
            "<privateKey>MIIEv!gIBADANB</privateKey>": ("MIIEv!gIBADANB", "privateKey")}.items():
        assert added(line) == [want], line


def test_constants_are_followed_to_the_name_that_uses_them():
    text = "material = b'9fQ!x77__aLpZ'\nalias = material\nother = 'Zk1!mm20$aa'\nsigning_key = alias\n"
    assert added(text) == [("9fQ!x77__aLpZ", "signing_key")]
    assert added("a = b\nb = a\npwd = a\n") == []


def test_other_values_are_left_alone():
    for line in ('token_count = "abc123def!456"', 'passphrase = "${DB_PASSWORD}!1"', "pwd = get_secret()", "the key: nothing here",
                 'title = "h7#kQ!zz93"', "pwd = '********'", "Pass: we will see him again at 9", "credentials: see below"):
        assert added(line) == [], line


def test_time_grows_with_the_text():
    begin = time.process_time()
    for text in ('"\\' * 200_000, "key='" * 100_000, "token" + " " * 300_000, "<a" * 200_000, 'x="' * 100_000, "a:" * 100_000 + "key",
                 "a.b" * 100_000, "AKIA" * 80_000, "k" * 400_000, "key = a + " * 50_000):
        secrets.find_all(text)
    assert time.process_time() - begin < 20


def test_documents(spark):
    text = "é😀 token = 'abcdefgh12'\npwd = 'h7#kQ!zz93'"
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (2, "", "b"), (None, "word " * 200_000, "c")],
                                 "doc_id long, text string, secrets string")
    got = sorted(secrets.secrets_with_digests(docs).collect(), key=str)
    base = "assign:3:22"
    assert got[0].asDict() == {"doc_id": 1, "n_assign": 1, "n_access": 0, "n_hex": 0, "spans": f"{base},assign:31:41", "n_added": 1,
                               "base_sha256": hashlib.sha256(base.encode()).hexdigest()}
    assert [(r.doc_id, r.spans, r.base_sha256) for r in got[1:]] == [(i, "", hashlib.sha256(b"").hexdigest()) for i in (2, 2, None)]
    assert secrets.find_secrets(docs.limit(0)).count() == 0
