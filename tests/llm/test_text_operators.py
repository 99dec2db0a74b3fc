"""Text operators on small made-up rows, against plain computations."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    languages,
    licenses,
    line_dedup,
    page_text,
    secret_scan,
    toxicity,
)
from ledgerline.llm.components import components

SCHEMA = "doc_id long, text string"


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def words(rng, n, prefix="w"):
    return [f"{prefix}{i}" for i in rng.integers(0, 5000, n)]


@pytest.mark.parametrize("seed, shingle, percent", [(1, 3, 90), (2, 3, 90), (3, 5, 80), (4, 2, 60)])
def test_similar_texts_equal_brute_force(spark, seed, shingle, percent):
    rng = np.random.default_rng(seed)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", "a b c d"]
    for n in (8, 12, 14, 15, 16, 17, 40, 150, 600):
        base = words(rng, n)
        for edits in (0, 0, 1, 1, 2, 3, 5, n // 60, n // 40):
            copy = list(base)
            for at in rng.integers(0, n, edits):
                copy[at] = f"x{rng.integers(0, 10**6)}"
            texts.append(" ".join(copy if edits != 5 else copy[: n - 1]))
    found = jaccard_join.group_similar(frame(spark, texts), shingle=shingle, percent=percent)
    got = {r.doc_id: r for r in found.collect()}

    sets = []
    for text in texts:
        parts = re.findall(r"[^ \t\n]+", (text or "").lower())
        runs = {*zip(*(parts[i:] for i in range(shingle)))}
        sets.append(runs if len(parts) >= shingle else {tuple(parts)} - {()})
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_corpus_keeps_one_of_near_copies(spark):
    """One changed word of 54 leaves 82 % of the runs of five words, and 89 % of those of three."""
    rng = np.random.default_rng(8)
    text = words(rng, 54)
    copy = [*text[:20], "changed", *text[21:]]
    docs = frame(spark, [" ".join(text), " ".join(copy), " ".join(words(rng, 54))])
    assert sorted(r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == [0, 2]


def test_corpus_keeps_one_row_of_shared_and_missing_ids(spark):
    a, b, c, d = (" ".join(words(np.random.default_rng(i), 30)) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (None, d)]
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (3, b), (0, c), (0, d)])


def test_large_group_of_near_copies(spark):
    """More sets than a short list holds, chained by single edits."""
    rng = np.random.default_rng(5)
    text = words(rng, 200)
    texts = []
    for _ in range(120):
        text[int(rng.integers(0, 200))] = f"y{rng.integers(0, 10**6)}"
        texts.append(" ".join(text))
    found = jaccard_join.group_similar(frame(spark, texts)).select("component_id").distinct()
    assert [r[0] for r in found.collect()] == [0]


@pytest.mark.parametrize("at_once", [10, 10_000])
def test_components_of_chains_and_stars(spark, at_once):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    rows = spark.createDataFrame(links, "a long, b long")
    got = {r.u: r.v for r in components(rows, at_once).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_benchmark_windows(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame(
        [(1, item), (2, "short item"), (3, None), (4, "..."), (1, "again")], "item_id long, text string"
    )
    texts = [None, "", f"x {item.upper()}! y", item[6:], item[:30], "a short, item short item", "again again"]
    found = decontamination.find_benchmark(frame(spark, texts), items).orderBy("doc_id").collect()
    assert [sum(h.end - h.start for h in r.hits) for r in found] == [0, 0, 12, 11, 0, 4, 2]
    assert [list(r["items"]) for r in found] == [[], [], ["1"], ["1"], [], ["2"], ["1"]]
    none = decontamination.find_benchmark(frame(spark, texts), items.limit(0)).collect()
    assert not any(r.hits for r in none)


def test_blocks_of_benchmark_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"item number {i} here") for i in range(5)], "item_id long, text string")
    texts = ["item number 1 here item number 3 here", "item number 9 here"]
    whole = decontamination.find_benchmark(frame(spark, texts), items).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)
    assert decontamination.find_benchmark(frame(spark, texts), items).orderBy("doc_id").collect() == whole
    assert list(whole[0]["items"]) == ["1", "3"]


def test_secrets():
    """All of these credentials are made up for the test."""
    text = 'key = "q8Zr71LmPw04TxVb"\ndb_password = key\nname = "plain words"\ntoken: abcdefghijkl'
    assert secret_scan.find_secrets(text) == [("literal", 7, 23), ("assign", 64, 83)]
    assert secret_scan.find_secrets("token: password: abcdefghijklmnop") == []
    assert [s[0] for s in secret_scan.find_secrets("AKIA" + "A1" * 7 + " " + "0f" * 8)] == ["access", "hex"]
    assert secret_scan.find_secrets("") == []


def test_fingerprints(spark):
    rng = np.random.default_rng(3)
    a, b = " ".join(words(rng, 2000)), " ".join(words(rng, 2000))
    x, y, both = (fingerprints.sketch(t) for t in (a, a[: len(a) // 2] + b[: len(b) // 2], a + b))
    assert fingerprints.resemblance(x, x) == 1 and 0.2 < fingerprints.resemblance(x, y) < 0.5
    assert fingerprints.containment(x, both) > 0.8
    own = len({a[max(0, i - 8) : i + 1] for i in range(len(a))})
    assert abs(fingerprints.distinct_shingles(x) / own - 1) < 0.3
    assert (fingerprints.unpacked(fingerprints.packed(x)) == x).all()
    parts = spark.createDataFrame([(1, a), (1, b), (2, None), (3, "x")], "k int, text string")
    merged = fingerprints.merge_fingerprints(fingerprints.fingerprint_texts(parts), "k").collect()
    union = np.union1d(x, fingerprints.sketch(b))[: fingerprints.SIZE]
    assert {r.k: r.fingerprint for r in merged}[1] == fingerprints.packed(union)


def test_neighbours(spark):
    texts = ["abcdefghi", None, "123456", "xy"]
    rows = {r.doc_id: r for r in fingerprints.compare_neighbours(frame(spark, texts)).collect()}
    assert len(rows) == 4 and rows[0].n_chars == 9 and rows[1].near_edited == 1
    assert not fingerprints.compare_neighbours(frame(spark, texts).limit(0)).collect()


def test_boilerplate_lines(spark):
    body = "a body of text that is longer than all the lines around it"
    rows = [(i, f"{body} {i}\nmenu \n\nonly {i}", f"s{i % 12}", "x") for i in range(24)]
    rows += [(90, None, "s1", "x"), (91, "", None, "x"), (92, "menu", "s2", "x")]
    rows += [(93 + i, f"{body}\ntwo sites", f"s{i % 2}", "x") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines string")
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(df).collect()}
    assert len(got) == len(rows)
    assert got[3].text == f"{body} 3\n\nonly 3" and (got[3].n_lines, got[3].n_removed) == (4, 1)
    assert got[90].text is None and got[91].text == "" and got[92].text == "menu"
    assert got[100].text == f"{body}\ntwo sites"


def test_boilerplate_over_half_of_a_text(spark):
    passage = "\n".join(f"line {i} of a long passage that many sites have" for i in range(5))
    rows = [(i, f"{passage}\nown {i}", f"s{i}") for i in range(12)]
    article = "an article\nthat was copied\nas a whole"
    rows += [(20 + i, article, f"s{i}") for i in range(12)]
    rows += [(40, f"{passage}\nas a whole", "s1"), (41, "own", "s1"), (None, f"{passage}\nmine", "s2")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(df).collect()}
    assert (got[3].text, got[3].n_lines, got[3].n_removed) == ("own 3", 6, 5)
    assert (got[25].text, got[25].n_removed) == (article, 0)
    assert (got[40].text, got[40].n_removed) == ("", 6)
    assert got[41].text == "own" and got[None].text == "mine"


def test_language_of_texts(spark):
    rng = np.random.default_rng(0)
    def make(prefix):
        return " ".join(words(rng, 80, prefix))

    known = [(i, make(p), p) for i in range(40) for p in ("ab", "cd")] + [(99, None, "ab"), (98, "x", None)]
    learnt = languages.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = [make("ab"), make("cd"), None, "12 34", ""]
    got = languages.identify_language(frame(spark, texts), learnt).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["ab", "cd", "und", "und", "und"]
    assert [r.reliable for r in got] == [True, True, False, False, False]


def test_unknown_language_is_rejected(spark):
    """Made-up languages that have a tenth of their words in common."""
    rng = np.random.default_rng(6)

    def make(prefix):
        own, common = words(rng, 180, prefix), words(rng, 20, "all")
        return " ".join(rng.permutation(own + common))

    known = [(i, make(p), p) for i in range(60) for p in ("ab", "cd", "ef")]
    learnt = languages.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = [make(p) for p in ("ab", "cd", "ef", "gh") for _ in range(25)]
    got = languages.identify_language(frame(spark, texts), learnt).orderBy("doc_id").collect()
    assert sum(r.reliable for r in got[:75]) >= 73
    assert sum(r.reliable for r in got[75:]) <= 2


def test_licenses(spark):
    texts = [
        "Some text. Released under the MIT License. ALL RIGHTS RESERVED",
        "Licensed under the old Apache License, Version 2.0.",
        "no license here", None,
    ]
    got = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[m.license for m in r.licenses] for r in got] == [["MIT", "All-rights-reserved"], ["Apache-2.0"], [], []]
    first = got[0].licenses[0]
    assert texts[0][first.start : first.end] == "Released under the MIT License"


def test_whole_licenses_and_their_versions():
    known = licenses.known_templates()
    index = licenses.TemplateIndex(known)

    def found(text):
        return [(m["license"], m["start"], m["end"]) for m in index.find(text)]

    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"):
        text = known[name][-1].strip(" .!>\n")
        assert found(f"Some words before. {text}. And after.") == [(name, 19, 19 + len(text))]
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        for notice in licenses.TEMPLATES[name]:
            assert found(notice) == [(name, 0, len(notice))]
    owned = known["BSD-3-Clause"][-1].replace("the copyright holder", "the Institute of Long Names and Other Things")
    assert [m[0] for m in found(f"{owned} x {owned}")] == ["BSD-3-Clause"] * 2


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><p>menu</p></nav>"
        "<article><h1>Title &amp; more</h1><p><b>First<br>part <i>on</i>e<p>x &lt; y</p>"
        "<div class='comments'><p>a comment</p></div></article><footer>f</footer></body></html>"
    )
    rows = [("http://a.example/1", page), ("http://a.example/2", None), (None, "plain  text"), (None, "")]
    df = spark.createDataFrame(rows, "url string, html string")
    got = [r.text for r in page_text.extract_text(df).collect()]
    assert sorted(got) == ["", "", "Title & more First part one x < y", "plain text"]


def test_toxicity(spark):
    """The insults are made-up examples."""
    rng = np.random.default_rng(4)
    texts = [" ".join(words(rng, 30) + (["stupid", "trash"][: 1 + i % 2] if i % 5 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    learnt = toxicity.learn_toxicity(frame(spark, texts), labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, [*texts, None, ""]), learnt).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400))
    assert got[400] == got[401] < 0.5
    empty = toxicity.learn_toxicity(frame(spark, []), labels.limit(0))
    assert toxicity.score_toxicity(frame(spark, ["x"]), empty).first().score < 0.5
