"""Judge web addresses by host rules first, then by a weighted vocabulary found with an Aho-Corasick automaton.

A strict term rejects an address on its own; soft terms reject it when several different ones occur.
A term counts only as a whole word: the characters beside it are neither letters nor digits.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT = ("adult casino escort escorts gambling hentai malware phishing porn porno sex spam viagra warez xxx").split()
SOFT = ("ad ads bet bets betting bonus cam cams cheap click crack dating discount farm free jackpot keygen loan loans "
        "pills poker popup prize promo replica slots torrent track tracker tracking win winner").split()
# A strict term weighs as much as this many different soft ones; from there on an address is rejected.
REJECT_AT = 2


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, where the path begins with `path`."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _vocabulary(strict: list[str], soft: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for weight, terms in ((1, soft), (REJECT_AT, strict)):
        for term in terms:
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def weight(url: str, vocabulary: ahocorasick.Automaton) -> int:
    """Summed weight of the different terms that stand as whole words in a lower-case address."""
    found = {}
    for last, (term, value) in vocabulary.iter(url):
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
            found[term] = value
    return sum(found.values())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only) and the path; both empty if there is no `://`."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, strict: list[str] = STRICT,
               soft: list[str] = SOFT) -> DataFrame:
    """(page_id, host, path, rule, verdict, term_weight) of every page.

    The longest rule that fits decides; `rule` is its host and path. Without one the vocabulary
    does: from REJECT_AT on the verdict is block. A missing address is allowed, with empty host and path.
    """
    @F.pandas_udf("int")
    def weigh(urls: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(strict, soft)
        return pd.Series([weight((url or "").lower(), vocabulary) for url in urls], dtype="int32")

    host, path = host_and_path(F.coalesce("url", F.lit("")))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    fitting = None
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = (((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path))
        value = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fitting = F.when(fits, value) if fitting is None else fitting.when(fits, value)
    fitting = fitting if fitting is not None else F.lit(None).cast("struct<rule: string, verdict: string>")
    by_terms = F.when(F.col("term_weight") >= REJECT_AT, "block").otherwise("allow")
    return (pages.select("page_id", "host", "path", fitting.alias("fit"), weigh("url").alias("term_weight"))
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", by_terms).alias("verdict"), "term_weight"))
