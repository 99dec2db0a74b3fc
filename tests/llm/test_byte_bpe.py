"""Ids equal those of a plain BPE library; decoding gives the text back."""

from __future__ import annotations

import base64
import os
import struct

import pytest
import tiktoken

from ledgerline.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

TEXTS = [
    None,
    "",
    " ",
    "It's   2 spaces\n\n\tand tabs  ",
    "naïve Übermut 日本語 🙂🙂 ​\x00\x1f",
    "<|endoftext|> is plain text, ▁ too",
    "x" * 5000,
    "word " * 20000,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(PATH)


@pytest.fixture(scope="module")
def coded(spark, ranks):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    return byte_bpe.encode_texts(df, ranks)


def test_ids_and_round_trip(coded, ranks):
    own = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    got = {r.doc_id: r for r in coded.collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = own.encode_ordinary(text or "")
        assert bytes(got[i].ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert got[i].n_tokens == len(ids)
        assert bytes(got[i].decoded) == (text or "").encode()


def test_clashing_column_is_replaced(coded):
    assert coded.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]


def test_empty_table(spark, ranks):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_texts(df, ranks).count() == 0


def test_every_token_is_its_own_piece(ranks):
    codec = byte_bpe.Codec(byte_bpe.piece_model(ranks))
    assert codec.bytes_of == sorted(ranks, key=ranks.get)


def test_gaps_in_ranks_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.piece_model({b"a": 0, b"b": 2})


def test_reads_base64_lines(tmp_path):
    path = tmp_path / "own.ranks"
    path.write_bytes(base64.b64encode(b"ab") + b" 0\n\n")
    assert byte_bpe.read_ranks(str(path)) == {b"ab": 0}
