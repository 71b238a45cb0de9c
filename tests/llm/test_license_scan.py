"""License notices against a search of every position, on small made-up texts."""

import random
import re

import pytest
import regex

from cardlake.llm.jobs import license_labels
from cardlake.llm.license_scan import LICENSE_NAMES, SHORT_NOTICES, Notice, NoticeFinder, find_notices

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def misspelt(rng, phrase, edits):
    for _ in range(edits):
        i = rng.randrange(len(phrase))
        phrase = phrase[:i] + rng.choice(["", rng.choice(LETTERS), phrase[i] + rng.choice(LETTERS)]) + phrase[i + 1:]
    return phrase


def test_misspelt_notices_equal_a_search_without_seeds():
    rng = random.Random(5)
    notices = [n for n in SHORT_NOTICES if n.edits]
    finder = NoticeFinder(notices)
    hits = 0
    for _ in range(300):
        notice = rng.choice(notices)
        words = [rng.choice(["open", "source", "license", "public", "under", "the"]) for _ in range(12)]
        words.insert(rng.randrange(12), misspelt(rng, notice.phrase, rng.randrange(notice.edits + 3)))
        text = " ".join(" ".join(words).split())
        found = {(n["label"], n["phrase"]) for n in finder.find(text)[1]}
        expected = {(n.label, n.phrase) for n in notices if regex.search(f"(?b) ({n.phrase}){{e<={n.edits}}} ", f" {text} ")}
        assert found == expected
        hits += bool(expected)
    assert 100 < hits < 300


def test_places_are_those_of_the_text():
    text = "Ünder the (MIT-License), GNU  Genral\nPublic License or CC-BY-NC cc by"
    n_words, found = NoticeFinder((*LICENSE_NAMES, *SHORT_NOTICES)).find(text)
    assert n_words == 14
    assert {(n["label"], n["word"], text[n["start"]:n["end"]], n["edits"]) for n in found} == {
        ("mit", 2, "MIT-License", 0), ("gpl", 4, "GNU  Genral\nPublic License", 1), ("cc-by", 9, "CC-BY", 0), ("cc-by", 12, "cc by", 0)}


def test_odd_rows_stay(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (1, "", "x"), (None, "mit license", None), (2, "mit license", "x"), (2, "mit license", "x"),
         (3, "word " * 300_000 + "MIT license", "x")], "doc_id long, text string, notices string")
    rows = sorted(find_notices(docs).collect(), key=str)
    assert len(rows) == 6 and sum(bool(r.notices) for r in rows) == 4
    assert [n.word for r in rows if r.doc_id == 3 for n in r.notices] == [300_000]
    assert find_notices(docs.limit(0)).collect() == []
    assert find_notices(docs, [Notice("x", "no such words")]).where("size(notices) > 0").count() == 0


def test_license_labels_equal_a_search_by_words(spark, tmp_path):
    rng = random.Random(2)
    parts = ["MIT License", "gnu general public license", "Apache", "license", "cc", "by", "permit", "é", ",", "mit licence"]
    texts = {i: rng.choice([" ", ", "]).join(rng.choice(parts) for _ in range(rng.randrange(30))) for i in range(100)}
    texts[100] = None
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in license_labels(spark, str(tmp_path)).collect()}
    for i, text in texts.items():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(j, n.label) for n in LICENSE_NAMES for j in range(len(words))
                  if words[j:j + n.phrase.count(" ") + 1] == n.phrase.split()]
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == 1 if places else 0 <= row.score <= 1


@pytest.mark.parametrize("text", ["the permit license", "committed license", "gnu public library", "submit licenses"])
def test_similar_words_are_no_notice(text):
    assert NoticeFinder((*LICENSE_NAMES, *SHORT_NOTICES)).find(text)[1] == []
