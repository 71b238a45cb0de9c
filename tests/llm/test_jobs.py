"""Whole jobs over small tables, compared with plain Python. All texts, names and numbers are made up for the test."""

import collections
import hashlib
import random
import re
import zlib

import pytest

from cardlake.llm import jobs, pii, url_filter

WORDS = "river stone cloud amber violet market candle forest window bridge copper thunder meadow lantern harbor".split()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ids and texts: some share passages, one is over 1 MB long, and some ids are null or repeat."""
    rng = random.Random(21)
    passage = prose(rng, 60)
    contacts = ["a.b@mail.example.org", "@x@y.zz@q", "10.0.0.1 and 10.0.0.256.", "4111 1111 1111 1111", "+1 (555) 010-1234", "1.2.3.4.5"]
    texts = [prose(rng, 50) + " é " + rng.choice(contacts) + " " + prose(rng, 5) for _ in range(20)]
    long = prose(rng, 140_000) + " ü " + passage + " c@d.example 10.1.1.1"
    return [*enumerate(texts), (30, long), (31, f"ä {passage}\n{passage}"), (32, passage), (33, passage), (33, prose(rng, 40)),
            (33, passage + " more"), (None, texts[3] + "!"), (None, prose(rng, 45)), (None, passage), (40, None), (41, ""), (None, None)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else "de", "site") for i, t in rows],
                          "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_repeated_strings_of_every_row(spark, rows, folder):
    data = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(hash(t[i:i + 200]) for t in data for i in range(len(t) - 199))
    want = []
    for (doc_id, _), t in zip(rows, data):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[hash(t[i:i + 200])] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((doc_id, len(t), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept)))
    assert sum(row[2] > 0 for row in want) == 8
    assert sorted(map(tuple, jobs.repeated_strings(spark, folder).collect()), key=str) == sorted(want, key=str)


def plain_spans(text):
    """The fixed formats, each by one pattern."""
    def digits(s):
        return re.sub("[^0-9]", "", s)

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and pii.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)}
    return sorted(((m.start(), list(tests).index(kind), f"{kind}:{m.start()}:{m.end()}")
                   for kind, (pattern, right) in tests.items() for m in re.finditer(pattern, text) if right(m[0])))


def test_personal_data_in_fixed_formats(spark, rows, folder):
    want = []
    for doc_id, text in rows:
        found = [span for *_, span in plain_spans(text or "")]
        counts = [sum(span.startswith(kind) for span in found) for kind in pii.KINDS]
        want.append((doc_id, *counts, sha256(",".join(found).encode())))
    assert all(sum(row[k] for row in want) for k in range(1, 5))
    got = jobs.personal_data(spark, folder).drop("spans").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_many_signs_without_an_address_take_no_longer(spark):
    text = "a@" * 200_000 + "b@c.d"
    assert pii.format_spans(text) == [("email", len(text) - 5, len(text))]


def test_held_out_documents_follow_their_id(spark, rows, folder):
    got = jobs.document_languages(spark, folder).where("doc_id is not null").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert {r.lang_pred for r in got if r.doc_id in (40, 41)} == {"und"}


def test_url_verdicts_equal_a_search_for_each_term(spark, tmp_path):
    rng = random.Random(2)
    pieces = [*url_filter.STRICT_TERMS[:4], *url_filter.SOFT_TERMS[:12], *WORDS, "Example", "com", "net", "en", "Fr"]
    urls = [None, "", "no scheme casino", "x://", "x://y", "x://A.B/c?d://e/#f"]
    urls += ["http://" + "".join(rng.choice(pieces) + rng.choice("/.?#-=&x") for _ in range(rng.randrange(1, 7))) for _ in range(600)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))

    def has(term, url):
        return re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", url.lower())

    blocked = collections.Counter()
    for row in jobs.url_verdicts(spark, str(tmp_path)).collect():
        url = urls[row.page_id] or ""
        rest = url.partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        assert (row.host, row.path) == (host.lower(), re.match(r"[^?#]*", rest[len(host):])[0])
        if row.rule is None:
            bad = any(has(t, url) for t in url_filter.STRICT_TERMS) or sum(bool(has(t, url)) for t in url_filter.SOFT_TERMS) > 1
            assert row.verdict == ("block" if bad else "allow"), url
            blocked[row.verdict] += 1
    assert min(blocked.values()) > 50


def discovered(spark, texts):
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    return {texts[r.doc_id][s.start:s.end] for r in found.collect() for s in r.discovered}


def test_contexts_are_followed_to_the_end(spark):
    texts = [f"first gate 10.0.0.{i} end" for i in range(40)]
    known: list[str] = []
    for step, name in enumerate(["first", "second", "third", "fourth", "fifth", "sixth"]):
        new = [f"{name[:2]}-{step}{i}" for i in range(3)]
        texts += [f"{name} gate {word} end" for word in new + 15 * known]
        known = new
    assert set(known) <= discovered(spark, texts)


def test_long_words_before_an_identifier_are_read_whole(spark):
    name = "é" + "x" * 300
    texts = [f"the {name} line 10.0.0.{i}" for i in range(5)] + [f"our {name} line K5-1, now"]
    assert discovered(spark, texts) == {"K5-1"}
