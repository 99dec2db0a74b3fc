"""BPE encoding and decoding by certain cuts, for tokenizer files of byte-level BPE.

A merge can only join two bytes that stand side by side inside some token of the
vocabulary.  Every other pair of bytes marks a certain cut: whatever stands on
either side is encoded by itself, and the ids are put together.  Most fragments
are a few bytes long and come again, so that a task encodes them once.
"""

from __future__ import annotations

import json
import re
import struct
from itertools import pairwise
from operator import add

import regex
from pyspark.sql import DataFrame

from ledgerline.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from ledgerline.llm.texts import add_fields

#: Bytes of words and ids that a task keeps; the store is emptied when it is full.
KEPT_BYTES = 48_000_000
#: Longer words are encoded anew each time.
LONGEST_KEPT = 100
#: What a stored word takes beside its characters and ids.
WORD_OVERHEAD = 150
#: White space by Unicode, which hasn't changed for long, as a character class.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the space before them, and white space as the split pattern takes it.
WORDS = rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
#: Below this character, letters and numbers are the same in all Unicode versions.
#: Above it, only the tokenizer knows which ones its version has.
SETTLED = "\u0530"


def check_supported(spec: dict) -> None:
    """Raise ValueError if a tokenizer file isn't plain byte-level BPE."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain_tokens = all(
        not any(t.get(flag) for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        for t in spec.get("added_tokens") or []
    )
    odd = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if not (
        spec.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and (spec.get("decoder") or {}).get("type") == "ByteLevel"
        and model["type"] == "BPE"
        and not any(model.get(name) for name in odd)
        and plain_tokens
    ):
        raise ValueError("the tokenizer file must be byte-level BPE without normaliser or prefix space")


class FragmentCodec:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        check_supported(spec)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = tokenizer.model.tokenize
        self.newer_split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = re.compile(WORDS).findall
        chars = byte_characters()
        self.printable = {b: c for b, c in enumerate(chars)}
        vocabulary = spec["model"]["vocab"]
        self.joined = {a + b for token in vocabulary for a, b in pairwise(token)}
        values = {c: b for b, c in enumerate(chars)}
        self.bytes_of = {i: bytes(values[c] for c in token) for token, i in vocabulary.items()}
        self.added = {t["content"]: struct.pack("<I", t["id"]) for t in spec.get("added_tokens") or []}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens") or []}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile("|".join(map(re.escape, longest_first))) if self.added else None
        self.known: dict[str, bytes] = {}
        self.room = KEPT_BYTES

    def fragments(self, piece: str) -> list[str]:
        """Parts of a piece (one character for each byte) between its certain cuts."""
        if self.joined.issuperset(map(add, piece, piece[1:])):
            return [piece]
        cuts = [at for at, (a, b) in enumerate(pairwise(piece), 1) if a + b not in self.joined]
        return [piece[a:b] for a, b in pairwise([0, *cuts, len(piece)])]

    def _pieces(self, word: str) -> list[str]:
        if max(word) < SETTLED:
            return [p.encode().decode("latin-1").translate(self.printable) for p in self.split(word)]
        return [piece for piece, _ in self.newer_split(word)]

    def _encode_word(self, word: str) -> bytes:
        ids = [
            token.id
            for piece in self._pieces(word)
            for fragment in self.fragments(piece)
            for token in self.merge(fragment)
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, text: str) -> bytes:
        out = []
        for word in self.words(text):
            ids = self.known.get(word)
            if ids is None:
                ids = self._encode_word(word)
                if len(word) <= LONGEST_KEPT:
                    self.room -= len(word) + len(ids) + WORD_OVERHEAD
                    if self.room < 0:
                        self.known, self.room = {}, KEPT_BYTES
                    self.known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        if self.find_added is None:
            return self._encode_plain(text)
        out, at = [], 0
        for found in self.find_added.finditer(text):
            out += [self._encode_plain(text[at : found.start()]), self.added[found.group()]]
            at = found.end()
        return b"".join([*out, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of some ids; bytes that aren't UTF-8 become U+FFFD."""
        raw = b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))
        return raw.decode("utf-8", "replace")


def encode_texts(df: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``decoded`` (the text that the ids give).

    ``tokenizer_json`` is the content of a tokenizer file.  Its added tokens are
    found in texts too.  A null text counts as an empty one and has no ids.
    Columns of ``df`` with these three names are replaced; all other columns and
    all rows stay.
    """
    check_supported(json.loads(tokenizer_json))

    def start():
        codec = FragmentCodec(tokenizer_json)

        def code(value: str | None) -> dict:
            ids = codec.encode(value or "")
            return {"n_tokens": len(ids) // 4, "ids": ids, "decoded": codec.decode(ids)}

        return code

    return add_fields(df, text, "n_tokens long, ids binary, decoded string", start)
