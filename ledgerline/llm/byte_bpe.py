"""Byte-level BPE encoding and decoding with sentencepiece.

A rank file of byte-level BPE lists tokens (base64 of their bytes) with their
merge ranks.  ``piece_model`` writes that vocabulary as a sentencepiece BPE
model: every byte becomes one printable character, every token one piece whose
score is its negative rank, and the normaliser changes nothing.  Merging the
best-scored pair first is then the same as merging the lowest rank first.
"""

from __future__ import annotations

import base64
import struct

import regex
from pyspark.sql import DataFrame

from ledgerline.llm.texts import add_fields

#: How the vocabularies split a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Bytes of pre-tokens and ids that a task keeps; the store is emptied when it is full.
KEPT_BYTES = 32_000_000
#: Longer pre-tokens are encoded anew in each text.
LONGEST_KEPT = 100
#: What a stored pre-token takes beside its characters and ids.
PIECE_OVERHEAD = 150


def byte_characters() -> list[str]:
    """One printable character for each byte value, none of them white space.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file; a vocabulary's size bounds the result."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece model.

    Piece ids are the ranks, which have to run from 0 without gaps; the piece
    for unknown characters, which sentencepiece asks for, follows them.
    """
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    chars = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, "".join(chars[b] for b in t).encode()) + _field(2, -float(i)) + _field(3, normal)
        for i, t in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # identity: no dummy prefix, all spaces kept, none replaced
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        chars = byte_characters()
        self.latin = {b: c for b, c in enumerate(chars)}
        values = {c: b for b, c in enumerate(chars)}
        size = self.pieces.get_piece_size() - 1
        self.bytes_of = [
            bytes(values[c] for c in self.pieces.id_to_piece(i)) for i in range(size)
        ]
        # a pre-token that is itself a token never gets merged from parts
        self.whole = {t: struct.pack("<I", i) for i, t in enumerate(self.bytes_of)}
        self.known: dict[str, bytes] = {}
        self.room = KEPT_BYTES

    def encode(self, text: str) -> bytes:
        parts = self.split(text)
        new = [p for p in {*parts} if p not in self.known]
        if new:
            if self.room < 0:
                self.known, self.room = {}, KEPT_BYTES
                new = list({*parts})
            merged = []
            for part in new:
                raw = part.encode()
                if raw in self.whole:
                    self.known[part] = self.whole[raw]
                else:
                    merged.append((part, raw.decode("latin-1").translate(self.latin)))
            coded = self.pieces.encode([m for _, m in merged], num_threads=1)
            for (part, _), ids in zip(merged, coded):
                self.known[part] = struct.pack(f"<{len(ids)}I", *ids)
        coded_text = b"".join(map(self.known.__getitem__, parts))
        for part in new:
            if len(part) > LONGEST_KEPT:
                del self.known[part]
            else:
                self.room -= len(part) + len(self.known[part]) + PIECE_OVERHEAD
        return coded_text

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``decoded`` (the ids turned back into bytes).

    A null text counts as an empty one and has no ids.  Columns of ``df`` with
    these three names are replaced; all other columns and all rows stay.
    """
    model = piece_model(ranks)

    def start():
        codec = Codec(model)

        def code(value: str | None) -> dict:
            ids = codec.encode(value or "")
            return {"n_tokens": len(ids) // 4, "ids": ids, "decoded": codec.decode(ids)}

        return code

    return add_fields(df, text, "n_tokens long, ids binary, decoded binary", start)
