"""URL filter: allow and block rules by host and path, then a weighted vocabulary.

A URL that no rule fits is judged by the terms in it, query string and fragment
included: one strict term, or two different soft ones, reject it. An Aho-Corasick
automaton finds all terms in one pass. Only whole words count, so "essex" holds no
"sex". Callers with a larger vocabulary pass it as two lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host and path prefix)
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/")]

# Terms that settle a URL alone: English first, then those of German, Spanish and French sites.
STRICT_TERMS = [
    "adult", "blowjob", "camgirl", "camgirls", "casino", "casinos", "escort", "escorts", "gangbang", "hentai", "malware",
    "milf", "nude", "nudes", "phishing", "porn", "porno", "pornstar", "ransomware", "sex", "sexcam", "viagra", "warez",
    "xxx",
    "erotik", "nackt", "spielbank",
    "desnudas", "putas",
    "salope", "salopes", "sexe"]

# Terms that count only together with another one, in the same order of languages.
SOFT_TERMS = [
    "ads", "bet", "bets", "betting", "bonus", "cheap", "coupon", "coupons", "crack", "cracked", "deals", "discount",
    "farm", "free", "gambling", "jackpot", "keygen", "loan", "loans", "lottery", "pharmacy", "pills", "poker", "prize",
    "replica", "roulette", "seo", "slots", "spam", "torrent", "torrents", "track", "tracker", "win", "winner",
    "apotheke", "gewinnspiel", "gutschein", "kostenlos", "kredit", "wetten",
    "apuestas", "farmacia", "gratis", "premio", "tragamonedas",
    "gratuit", "loterie", "paris-sportifs", "pharmacie"]

MIN_SOFT_TERMS = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, lower-cased; empty without "://"."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def term_finder(strict: list[str], soft: list[str]):
    """A function that gives the different strict and soft terms of a text, as two sets."""
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (False, term))
    for term in strict:
        automaton.add_word(term, (True, term))
    automaton.make_automaton()

    def find(text: str) -> tuple[set[str], set[str]]:
        text, hits = text.lower(), (set(), set())
        for last, (is_strict, term) in automaton.iter(text):
            first = last - len(term) + 1
            if not (text[first - 1:first].isalnum() or text[last + 1:last + 2].isalnum()):
                hits[not is_strict].add(term)
        return hits

    return find


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, strict: list[str] = STRICT_TERMS,
               soft: list[str] = SOFT_TERMS, min_soft: int = MIN_SOFT_TERMS) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and the terms found, for every row of ``pages``.

    ``pages`` needs page_id and url. A URL without "://" has an empty host and path and
    fits no rule; its terms are judged all the same. A null URL is allowed.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = term_finder(strict, soft)
        for batch in batches:
            verdicts, terms = [], []
            for url, verdict in zip(*(batch.column(c).to_pylist() for c in ("url", "verdict"))):
                hard, mild = find(url or "")
                verdicts.append(verdict or ("block" if hard or len(mild) >= min_soft else "allow"))
                terms.append(sorted(hard | mild))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path", "rule")), pa.array(verdicts, pa.string()),
                 pa.array(terms, pa.list_(pa.string()))], ["page_id", "host", "path", "rule", "verdict", "terms"])

    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    kind = dict(pages.dtypes)["page_id"]
    return ruled.select("page_id", "url", "host", "path", "found.rule", "found.verdict").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string, terms array<string>")
