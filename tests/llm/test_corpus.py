"""Corpus operators on small made-up texts, against brute-force versions, round trips and held-out labels."""

import collections
import hashlib
import os
import random
import re

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from cardlake.llm import (bpe, decontamination, language_id, line_dedup, near_dedup, pii, quality_rules, suffix_dedup,
                          toxicity, url_filter)

WORDS = "river stone cloud amber violet market candle forest window bridge copper thunder meadow lantern harbor".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, lines string, kept string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id: plain ones, copies, near copies, shared passages and odd ones."""
    rng = random.Random(3)
    out = {i: sentence(rng, rng.randrange(20, 150)) for i in range(30)}
    long = sentence(rng, 200)
    out |= {40: long, 41: long, 42: long.replace(" ", "  ", 1), 43: long.rsplit(" ", 3)[0] + " other ending here"}
    out |= {50: out[1] + "\n" + long[:600], 51: "ééé " * 200, 60: None, 61: "", 62: " \n\t ", 63: "one two", 64: "one two"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "site", None, "x", "y") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("hot_lead", [suffix_dedup.HOT_LEAD, 2])
def test_repeated_strings_equal_a_count_of_all_strings(docs, texts, hot_lead):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(t[i:i + 200] for t in data.values() for i in range(len(t) - 199))
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, hot_lead).collect()}
    for i, t in data.items():
        gone = {b for a in range(len(t) - 199) if seen[t[a:a + 200]] > 1 for b in range(a, a + 200)}
        assert (t if found[i].kept is None else bytes(found[i].kept)) == bytes(t[b] for b in range(len(t)) if b not in gone)
        assert sum(s.end - s.start for s in found[i].spans) == len(gone)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(sets):
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = groups_by_all_pairs(sets)
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert group[41] == group[43] == 40 and group[64] == 63 and group[62] == 62


@pytest.mark.parametrize("rare", [near_dedup.RARE, 2])
def test_links_in_a_large_group_of_loosely_similar_texts(spark, monkeypatch, rare):
    """Variants of one made-up text: most are too far from each other, some are linked in pairs away from the centre."""
    monkeypatch.setattr(near_dedup, "RARE", rare)
    rng = random.Random(8)
    base = sentence(rng, 150).split()
    variants = []
    for _ in range(120):
        words = list(rng.choice(variants) if variants and rng.random() < 0.4 else base)
        for place in rng.sample(range(150), rng.choice([1, 2, 4, 6])):
            words[place] = rng.choice(WORDS)
        variants.append(words)
    texts = {i: " ".join(words) for i, words in enumerate(variants)}
    group = groups_by_all_pairs({i: shingles(t) for i, t in texts.items()})
    assert len({g for g in group.values() if list(group.values()).count(g) > 1}) > 2
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_one_of_each_pair_stays_from_four_fifths_similarity_on(spark):
    rng = random.Random(12)
    rows = []
    for i in range(60):
        words = sentence(rng, 104).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:93 + i % 2] + sentence(rng, 11 - i % 2).split()))]
    similar = [100 * len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for (_, a), (_, b) in zip(rows[::2], rows[1::2])]
    assert 80 <= min(similar) and max(similar) < 85
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, frame, "").collect()} == set(range(0, 120, 2))
    for percent in range(31, 86):
        assert (1 - (percent / 100) ** near_dedup.band_length(percent)) ** near_dedup.BANDS < 1e-5


def test_documents_without_an_id_stay_and_repeated_rows_go(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, c), (None, a)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.keep_one_of_each(spark, frame, "").collect()
    assert sorted(map(tuple, out), key=str) == sorted([(1, a), (3, b), (None, c), (None, a)], key=str)


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \x0b ", "a b", "# | a\na\nb\n\na\n", " ".join(rng.choice("abc") for _ in range(200)),
             sentence(rng, 60), "Very Loud " * 30]
    rows = quality_rules.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeats = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats))
        assert row.kept == (row.doc_id == 6)


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    rng = random.Random(9)
    texts = ["", "it's  we'll\n\n 'tis 'stop'  ", "<|endoftext|>a <|endoftext|>", "漢字 😀 é\u00a0x\u2003y", "a" * 3000,
             *("".join(rng.choice("aab 'sr1!\n") for _ in range(80)) for _ in range(300))]
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string")
    library = tokenizers.Tokenizer.from_file(path)
    for row in bpe.tokenize(frame, list(bpe.OUTPUTS), path).collect():
        text = texts[row.doc_id] if row.doc_id >= 0 else ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == text and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_boilerplate_goes_and_text_stays(spark):
    rows = [(i, f"menu\nown text {i}\n\nfooter {i % 2}", "a") for i in range(20)] + [(99, None, "a"), (98, "menu", None)]
    rows += [(100 + i, "crawled often", "a") for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, source string").withColumn("lines", F.lit(1))
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame).collect()}
    assert out[3] == "own text 3\n" and out[99] is None and out[98] == "menu" and out[100] == "crawled often"


def test_a_line_on_about_a_tenth_of_the_pages_goes_on_every_host(spark):
    rows = [(1000 * h + i, f"own text {i}" + ("\nsection menu" if i < 8 + h else "") + ("\nquoted" if i < 4 else ""), f"host {h}")
            for h in range(6) for i in range(100)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, source string")
    out = [r.text for r in line_dedup.drop_boilerplate(frame).collect()]
    assert not any("section menu" in text for text in out) and sum("quoted" in text for text in out) == 24


def test_the_menu_of_a_site_with_four_pages_goes(spark):
    rows = [(i, f"menu\nown text {i}" + ("\nquoted" if i < 2 else ""), "small") for i in range(4)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, source string")
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame).collect()}
    assert out == {0: "own text 0\nquoted", 1: "own text 1\nquoted", 2: "own text 2", 3: "own text 3"}


def test_examples_come_from_every_language_and_stay_few(spark):
    rows = [(i, "de" if i % 500 == 0 else "en", f"text {i}") for i in range(2000)] + [(7, "en", "text 7")] * 300
    rows += [(None, "fr", "no id"), (3000, None, "no language")]
    drawn = language_id.draw_examples(spark.createDataFrame(rows, "doc_id long, lang string, text string"), 40).collect()
    count = collections.Counter(r.lang for r in drawn)
    assert count["en"] == 40 and 1 <= count["de"] <= 4 and set(count) == {"en", "de"}
    assert all(r.text == f"text {r.doc_id}" for r in drawn)


def test_blank_lines_stay_in_texts_with_carriage_returns(spark):
    rows = [(i, f"menu\r\n\r\nown text {i}\r\n\t\r\nend {i}", "a") for i in range(5)]
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert out == {i: f"\r\nown text {i}\r\n\t\r\nend {i}" for i in range(5)}


def test_boilerplate_equals_a_count_of_all_lines(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choice(["", " ", *WORDS, f"line {rng.randrange(300)}"]) for _ in range(rng.randrange(5))),
             rng.choice(["a", "a", "b", None])) for i in range(300)]
    hosts = collections.defaultdict(set)
    for _, text, host in rows:
        hosts[host].add(text)
    want = {}
    for i, text, host in rows:
        pages = hosts[host]

        def common(line):
            n = sum(line in page.split("\n") for page in pages)
            return host and line.strip() and n >= 3 and n > line_dedup.MAX_RATIO * len(pages)
        want[i] = "\n".join(line for line in text.split("\n") if not common(line))
    frame = spark.createDataFrame(rows, "doc_id int, text string, source string")
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame).collect()} == want


def test_leaked_documents_go_whatever_their_id(spark):
    rng = random.Random(4)
    passage = sentence(rng, 30)
    rows = [(None, f"intro {passage}"), (1, passage), (1, sentence(rng, 30)), (None, sentence(rng, 30)), (None, None), (2, "")]
    left = decontamination.without_benchmark(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(0, passage)], "item_id int, text string")).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, rows[2:]))


def test_benchmark_matches_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(12)
    items = [(i, sentence(rng, rng.randrange(13, 40)).split()) for i in range(6)]
    docs = []
    for i in range(150):
        words = sentence(rng, rng.randrange(60)).split()
        copied = list(rng.choice(items)[1])
        for place in rng.sample(range(len(copied)), rng.randrange(len(copied) // 3)):
            copied[place] = "changed"
        docs.append((i, words[:20] + copied + words[20:]))

    def windows(words, outside):
        words = [outside] * 12 + words + [outside] * 12
        return [words[i:i + 13] for i in range(len(words) - 12)]
    want = {(i, j) for i, doc in docs for j, item in items
            if any(sum(map(str.__eq__, a, b)) >= 11 for a in windows(doc, "<") for b in windows(item, ">"))}
    found = decontamination.benchmark_matches(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id int, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id int, text string")).collect()
    assert 20 < len(want) < 150 and {(r.doc_id, r.item_id) for r in found} == want


def test_benchmark_passages_are_found_despite_two_changed_words(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, 30)) for i in range(5)]
    rows = []
    for a in range(13):
        for b in range(a):
            words = items[a % 5][1].split()[5:18]
            words[a], words[b] = "changed", "too"
            rows.append((len(rows), f"{sentence(rng, 9)} {' '.join(words)} {sentence(rng, 9)}"))
    clean = [(1000 + i, sentence(rng, 40)) for i in range(40)] + [(2000, None), (2001, "")]
    found = decontamination.benchmark_matches(spark.createDataFrame(rows + clean, "doc_id int, text string"),
                                              spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id for r in found} == {i for i, _ in rows}


def test_url_rules_and_terms(spark):
    want = {"https://a.com/x": ("com/", "allow"), "http://Example.com/en/1": ("example.com/en/", "block"),
            "http://www.example.com/en/1?x": ("www.example.com/en/", "allow"), "x://free-bets.org/": (None, "block"),
            "x://essex.org/free": (None, "allow"), "x://a.org/xxx#y": (None, "block"), "no scheme": (None, "allow"),
            None: (None, "allow"), "x://b.net/fr/": ("net/fr/", "block"), "x://a.com?q": (None, "allow")}
    frame = spark.createDataFrame(list(enumerate(want)), "page_id int, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(frame).collect()}
    assert list(got.values()) == list(want.values())


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    # All names and numbers here are made up for the test.
    rows = [(i, f"please call hotline number +1 (555) 010-{1000 + i} today") for i in range(8)]
    rows += [(20, "our hotline number X7-4411. is new"), (21, "version 2.0 of it"), (22, None), (23, "@ a@b @c a@b.co_x@y.z"),
             (24, "4111 1111 1111 1111 and 10.0.0.256 or 10.0.0.1")]
    out = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s.start, s.end) for s in out[20].discovered] == [(19, 26)] and not out[21].discovered
    assert all(len(out[i].spans) == 1 and not out[i].discovered for i in range(8))
    assert [tuple(s) for s in out[23].spans] == [("email", 9, 15), ("email", 15, 21)]
    assert [s.kind for s in out[24].spans] == ["card", "ip"]


def test_identifiers_found_by_context_reveal_further_contexts(spark):
    # All names and numbers here are made up for the test.
    rows = [(i, f"please call hotline number +1 (555) 010-{1000 + i} today") for i in range(8)]
    rows += [(20 + i, f"our hotline number K{i}-77, is new") for i in range(4)]
    rows += [(30 + i, f"ask for member code K{i}-77 there") for i in range(4)] + [(40, "with member code Q9-31 only")]
    rows += [(50, "now under desk line +1 (555) 010-2000 again"), (55, "now under desk line Z5-08 again")]
    rows += [(51 + i, f"now under desk line K{i}-77 again") for i in range(3)]
    rows += [(60 + i, f"there were about {i}0 of them") for i in range(5)]
    out = {r.doc_id: r.discovered for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s.start, s.end) for s in out[40]] == [(17, 22)] and [(s.start, s.end) for s in out[55]] == [(20, 25)]
    assert all(len(out[i]) == 1 for i in (*range(20, 24), *range(30, 34), 51, 52, 53))
    assert not any(out[i] for i in (*range(8), 50, *range(60, 65)))


def test_held_out_languages_and_toxicity(spark):
    rng = random.Random(8)
    stems = {"aa": "thing ouring whell", "bb": "chung sterei gebau", "cc": "ción mente ado"}
    rows = [(i, " ".join(rng.choice(stems[lang].split()) + rng.choice(["", "s", "er"]) for _ in range(40))
             + (rng.choice([" you idiots", " idiotic"]) if i % 4 == 0 else ""), lang, int(i % 4 == 0))
            for i, lang in enumerate(rng.choice(list(stems)) for _ in range(240))]
    rows += [(900, None, None, None), (901, "123 !", None, None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    learn = F.col("doc_id") % 3 != 0
    languages = {r.doc_id: r for r in language_id.identify_language(frame, learn).collect()}
    held = [r for r in rows[:240] if r[0] % 3 == 0]
    assert sum(languages[i].lang_pred == lang for i, _, lang, _ in held) > 0.95 * len(held)
    assert languages[900].lang_pred == languages[901].lang_pred == "und"
    labels = frame.where(learn).select("doc_id", "toxic", (F.col("toxic") * 1).alias("rude"))
    scores = {r.doc_id: r.toxic for r in toxicity.score_toxicity(frame, labels, ["rude", "toxic"]).collect()}
    assert sum(scores[i] == bool(toxic) for i, _, _, toxic in held) > 0.95 * len(held) and not scores[900]


def test_empty_tables_give_empty_results(spark, empty):
    tests = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (suffix_dedup.remove_repeats(empty), near_dedup.near_duplicate_groups(empty), bpe.tokenize(empty),
                line_dedup.drop_boilerplate(empty), decontamination.benchmark_matches(empty, tests),
                language_id.identify_language(empty, F.lit(True)), toxicity.score_toxicity(empty, labels, ["toxic"]),
                pii.find_personal_data(empty), quality_rules.judge_quality(empty)):
        assert out.count() == 0


def test_filtering_stages_keep_clean_documents_and_all_columns(spark, docs, tmp_path):
    spark.createDataFrame([(0, sentence(random.Random(77), 30))], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, str(tmp_path))
        assert out.columns == docs.columns
    left = {r.doc_id for r in out.collect()}
    assert set(range(30)) <= left and 41 not in left and 61 not in left
