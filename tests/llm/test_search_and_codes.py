"""Ranked search, BPE by certain cuts and vector codes against plain computations."""

from __future__ import annotations

import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import fragment_bpe, ranked_search, vector_codes
from ledgerline.sources.tables import read_table
from tests.conftest import sf_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, best):
    """Score every document for every query."""
    held = [(key, Counter(plain_terms(text))) for key, text in docs]
    n = sum(1 for _, c in held if c)
    length = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for key, c in held:
            m = 25 + 75 * sum(c.values()) * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in plain_terms(text)
                if c[t]
            )
            if score and key is not None:
                scores.append((-score, key))
        rows += [(item, at, key, -score) for at, (score, key) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("width, postings", [(1, 200), (3, 1), (256, 10**6)])
def test_search_equals_scoring_everything(spark, monkeypatch, width, postings):
    """Also with copies that tie, and with many small segments."""
    rng = random.Random(postings)
    words = ["Ab", "cd", "é", "12", "x-y", "Zz", "ß9", "lo"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(150)]
    docs += [(1000 - i, "lo Ab Ab") for i in range(25)]
    docs += [(2000, None), (2001, ""), (2002, " .,;\n"), (None, "Ab cd"), (7, "cd cd"), (2003, "cd " * 5000)]
    queries = [(1, "ab AB cd"), (1, "lo"), (2, None), (3, "nowhere"), (None, "é 12! zz"), (4, "ab lo")]
    ranked_search_best = 10
    monkeypatch.setattr(ranked_search, "WIDTH", width)
    monkeypatch.setattr(ranked_search, "POSTINGS_AT_ONCE", postings)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 9)
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id int, text string"))
    asked = spark.createDataFrame(queries, "item_id int, text string")
    found = ranked_search.search(index, asked, best=ranked_search_best)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, queries, ranked_search_best)


def test_search_of_given_tables_equals_scoring_everything(spark):
    docs, items = (read_table(spark, sf_dir("odd"), name) for name in ("documents", "benchmark"))
    found = ranked_search.search(ranked_search.build_index(docs), items)
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    asked = [tuple(r) for r in items.select("item_id", "text").collect()]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(texts, asked, 10)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert ranked_search.search(ranked_search.build_index(none), one, key="doc_id").count() == 0
    assert ranked_search.search(ranked_search.build_index(one), none, key="doc_id").count() == 0


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_fragments_encode_like_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file())
    codec = fragment_bpe.FragmentCodec(library.to_str())
    rng = random.Random(5)
    letters = [chr(c) for c in rng.choices([*range(0xD800), *range(0xE000, 0x110000)], k=2000)]
    letters += list(" \n\t\r'sdtlmve.!?12abcXYZ  　\x1c\x85<|>") * 20
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(5000)]
    texts += ["", "a<|endoftext|>  b <|endoftext|>", "  \n\n They'll 'S don't", "a" * 3000, "՘x Ⅳ"]
    # every character below the limit has to split like the library's
    texts += [f"a{chr(c)}1{chr(c)}  {chr(c)}!{chr(c)}" for c in range(ord(fragment_bpe.SETTLED))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == packed(ids), ascii(text)
        assert codec.decode(packed(ids)) == library.decode(ids, skip_special_tokens=False)


def test_cuts_lie_where_no_token_joins(spark):
    with open(tokenizer_file(), encoding="utf-8") as file:
        codec = fragment_bpe.FragmentCodec(file.read())
    assert codec.fragments("there") == ["there"]
    assert len(codec.fragments("ÿþ" * 3)) == 6


def test_encoded_rows_keep_their_other_columns(spark, monkeypatch):
    monkeypatch.setattr(fragment_bpe, "KEPT_BYTES", 500)  # the store gets emptied all the time
    rows = [(1, "Two words", "x"), (2, None, "y"), (2, "", None), (None, "Two words " * 2000, "z")]
    df = spark.createDataFrame(rows, "doc_id int, text string, IDs string")
    with open(tokenizer_file(), encoding="utf-8") as file:
        coded = fragment_bpe.encode_texts(df, file.read())
    assert coded.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]
    got = coded.collect()
    assert [r.decoded for r in got] == [text or "" for _, text, _ in rows]
    assert [r.n_tokens for r in got][:3] == [2, 0, 0]


def plain_codes(vectors, parts, entries, rounds):
    """Codes and errors of (key, vector) rows, with Python's own whole numbers."""
    rows = sorted((k is None, k or 0, v) for k, v in vectors if v and None not in v and all(map(math.isfinite, v)))
    cut = len(rows[0][2]) // parts
    pieces = [
        [[math.floor(x * 1024) for x in v[p * cut : (p + 1) * cut]] for p in range(parts)] for _, _, v in rows
    ]
    books = [[list(piece[p]) for piece in pieces[:entries]] for p in range(parts)]

    def choose(piece, book):
        return min((sum((x - y) ** 2 for x, y in zip(piece, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            chosen = {}
            for piece in pieces:
                chosen.setdefault(choose(piece[p], books[p])[1], []).append(piece[p])
            for i, members in chosen.items():
                books[p][i] = [sum(xs) // len(members) for xs in zip(*members)]
    found = [[choose(piece[p], books[p]) for p in range(parts)] for piece in pieces]
    codes = sorted(("".join(f"{i:02x}" for _, i in f), sum(e for e, _ in f)) for f in found)
    return codes, books


@pytest.mark.parametrize("scale", [1.0, 50_000.0])
def test_codes_equal_plain_whole_numbers(spark, scale):
    """Small components take one limb, large ones two."""
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-scale, scale) for _ in range(8)]) for i in range(120)]
    rows += [(5, rows[5][1])] * 3 + [(i, [scale] * 8) for i in range(200, 210)]
    rows += [(300, None), (301, [0.1] * 7 + [None]), (302, [math.nan] * 8), (303, [-math.inf] * 8), (None, [0.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>").repartition(5)
    books = vector_codes.learn_codebooks(df, parts=4, entries=16, rounds=3)
    coded = vector_codes.encode_vectors(df, books)
    codes, plain = plain_codes(rows, 4, 16, 3)
    assert books.tolist() == plain
    assert sorted((r.code, r.error) for r in coded.collect()) == codes


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-(2**29), 2**29, (20, 16)) for _ in range(2))
    assert (vector_codes.exact_products(a, b) == (a.astype(object) @ b.T.astype(object))).all()


def test_codes_of_an_empty_table(spark):
    df = spark.createDataFrame([(1, None)], "vec_id int, embedding array<float>")
    coded = vector_codes.encode_vectors(df, vector_codes.learn_codebooks(df))
    assert coded.columns == ["vec_id", "embedding", "code", "error"] and coded.count() == 0


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        vector_codes.whole_numbers(np.array([1e30] * 8), 8)
