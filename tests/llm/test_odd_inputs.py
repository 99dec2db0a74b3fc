"""Layout classes, deep pages, joined credentials, odd letters and texts just too different."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import jaccard_join, languages, line_dedup, secret_scan
from ledgerline.llm.page_text import Page

ARTICLE = "running words " * 40


@pytest.mark.parametrize(
    "page",
    [
        '<main class="content with-sidebar"><h1 class="entry-header">Title</h1><p id="social">{}</p></main>',
        '<div id="page-comments-enabled"><h2 id="menu">Title</h2>{}</div>',
    ],
)
def test_layout_names_do_not_hide_the_article(page):
    source = f'<body>{page.format(ARTICLE)}<div class="sidebar">more</div><p class="cookie-notice">ok?</p></body>'
    assert Page(source).text(None) == f"Title {ARTICLE}".strip()


def test_deeply_nested_page():
    assert Page("<font>" * 50_000 + ARTICLE).text(None) == ARTICLE.strip()
    deep = Page('<div class="a">' * 2_000 + ARTICLE)
    path = deep.path(deep.best_container()[0])
    assert deep.text(path) == ARTICLE.strip()


def test_all_parts_of_a_credential_are_found():
    """Made-up credentials: a hundred constants joined under a sensitive name."""
    lines = [f'part{i} = "Zx{i:04d}qW9rT{i}"' for i in range(100)]
    text = "\n".join([*lines, "passphrase = " + " + ".join(f"part{i}" for i in range(100))])
    assert sum(kind == "literal" for kind, _, _ in secret_scan.find_secrets(text)) == 100
    # each constant holds the one before, and every name is sensitive
    chain = "\n".join(["secret0 = 'aB3dE5gH7j'"] + [f"secret{i} = secret{i - 1} + 'aB3dE{i}H7j'" for i in range(1, 3000)])
    assert sum(kind == "literal" for kind, _, _ in secret_scan.find_secrets(chain)) == 3000


def test_calls_are_no_literals_and_escapes_are():
    """Made-up code."""
    assert secret_scan.literal_secrets("passphrase = read_passphrase_2_from_vault()\n") == set()
    assert secret_scan.literal_secrets(r'passphrase = "ab\"cD3fGh1jK"') == {("literal", 14, 27)}


def test_numbers_in_circles_are_no_letters(spark):
    known = spark.createDataFrame([(i, "some known words", "en") for i in range(9)], "doc_id int, text string, lang string")
    learnt = languages.learn_languages(known)
    df = spark.createDataFrame([(1, "²½①Ⅷ"), (2, "² a")], "doc_id int, text string")
    found = languages.identify_language(df, learnt).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "en"]


def test_texts_of_one_template_give_few_pairs(spark):
    """Each text shares 88 % with all others, just less than similar ones would."""
    rng = np.random.default_rng(4)
    template = " ".join(f"t{i}" for i in rng.integers(0, 10**6, 470))
    texts = [(i, template + " " + " ".join(f"x{i}y{j}" for j in range(30))) for i in range(400)]
    like = jaccard_join.Likeness(3, 90)
    df = spark.createDataFrame(texts, "doc_id long, text string")
    enter = jaccard_join._entries(jaccard_join._frequent(df.select("text"), 3), like)
    sets = df.select(F.col("doc_id").alias("id"), enter(F.col("text")).alias("e")).select("id", "e.*")
    listed = sets.select("id", "n", F.posexplode("lists").alias("at", "list"))
    entries = listed.select("id", "list", (F.col("n") - F.col("at")).alias("rest"))
    labelled = sets.select("id", "n", "classes", "fine", F.col("id").alias("label"))
    assert jaccard_join._near_pairs(entries, labelled, like, forest=False).count() < 400
    assert jaccard_join.group_similar(df).where("component_id != doc_id").count() == 0


def test_lines_beside_columns_of_any_name(spark):
    rows = [(i, f"site{i}", f"own {i}\nthe same line", "a", "b") for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id int, source string, text string, _doc string, _removed string")
    cleaned = line_dedup.remove_boilerplate(df).collect()
    assert {(r.text, r._doc, r._removed, r.n_removed) for r in cleaned} == {(f"own {i}", "a", "b", 1) for i in range(12)}
