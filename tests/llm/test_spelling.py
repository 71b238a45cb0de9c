"""Spelling variants against a comparison of all word pairs, on small made-up texts."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from cardlake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:])


def expected(texts, min_length, min_count):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in collections.Counter(runs).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def found(docs, **limits):
    rows = spelling.spelling_variants(docs, **limits).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize("long", [spelling.LONG, 9, 7])
def test_variants_equal_all_pairs(spark, long):
    rng = random.Random(4)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randrange(6, 12))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa"]
    for _ in range(250):
        word = rng.choice(words)
        place = rng.randrange(len(word))
        words.append(word[:place] + rng.choice(["", "a", "É", word[place] + "b"]) + word[place + rng.randrange(2):])
    written = [w for w in words for _ in range(rng.choice([1, 2, 3, 40]))]
    texts = [" ".join(written[i::4]) for i in range(4)] + [None, ""]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")
    rows = expected(texts, 7, 2)
    assert sum(r[3] is not None for r in rows) > 20 and sum(r[2] > 1 for r in rows) > 20
    assert found(docs, long=long) == rows


def test_forms_lead_to_a_root(spark):
    chain = ["settlement", "settlemant", "setlemant", "setlemamt"]
    texts = [" ".join([w] * n) for w, n in zip(chain, [2000, 200, 20, 2])]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[5] for r in found(docs)} == dict.fromkeys(chain, "settlement")


def test_very_long_words_and_empty_tables(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("acgt") for _ in range(60_000))
    texts = [f"{long} {long} {long[:500]}x{long[501:]} {long[1:]} {long[:-1]}"] * 2
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(r[1:3] for r in found(docs)) == sorted([(4, 3), (2, 1), (2, 1), (2, 1)])
    assert found(docs.limit(0)) == set()
    assert found(docs.select(F.lit(None).cast("string").alias("text"))) == set()


@pytest.mark.parametrize("pair", [("abcdefg", "abcdefgh"), ("abcdefgh", "abcdefghi"), ("bcdefgh", "abcdefgh"), ("abcdefg", "abxcdefg")])
def test_two_words_alone(spark, pair):
    docs = spark.createDataFrame([(" ".join(pair * 2),)], "text string")
    assert {r[:3] for r in found(docs)} == {(w, 2, 1) for w in pair}
