"""Secrets in texts: fixed token shapes and literals given to sensitive names.

Three token shapes are always searched: ``assign`` (a password-like word, a
sign of assignment and a long value), ``access`` (cloud access key ids) and
``hex`` (long hexadecimal runs).  On top of that, source code and configuration
lines are read as assignments: each literal is followed through the constants
that it is stored in, and counts as a secret (``literal``) if it ends up under a
sensitive name and looks like a credential rather than a word or a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, with_fields

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: Only the longest match of a run can be long enough, so the length is asked for here.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

#: A name, a sign of assignment, and the place where its value begins.
_TARGET = re.compile(
    r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*)["'\]]{0,2}[ \t]{0,40}(?::=|=>|=(?![=~>])|:(?![:=]))[ \t]{0,40}"""
)
#: One part of a value: a quoted literal, a reference, or a bare word.
_PART = re.compile(
    r"""(?:[rbuf]{0,2})(?:"((?:[^"\n\\]|\\.)*+)"|'((?:[^'\n\\]|\\.)*+)'|`((?:[^`\n\\]|\\.)*+)`)|\$?\{?([A-Za-z_][\w.]*)\}?(?![\w/+=@!-])|([^\s"'`,;(){}\[\]<>]+)"""
)
_JOIN = re.compile(r"[ \t]{0,40}\+[ \t]{0,40}")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

#: How strongly a word in a name points to a credential.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3,
    "token": 2, "apikey": 3, "credential": 3, "credentials": 3, "bearer": 2, "auth": 1,
    "private": 1, "access": 1, "api": 1, "signing": 1, "encryption": 1, "key": 1,
}
#: Words of names that hold facts about a credential, not the credential.
HARMLESS = {
    "type": 3, "name": 3, "hint": 3, "length": 3, "count": 3, "max": 3, "min": 3, "url": 3,
    "path": 3, "file": 3, "label": 3, "field": 3, "public": 3, "expiry": 3, "id": 1,
}
PLACEHOLDER = re.compile(
    r"change.?me|example|placeholder|your[_-]|x{4}|\*{3}|\.{3}|^(none|null|true|false|todo|test)$",
    re.IGNORECASE,
)
LEAST_SCORE = 4.0
LEAST_LITERAL = 8


def name_score(name: str) -> int:
    """Weight of the sensitive words of a name, less that of the harmless ones."""
    words = {w.lower() for w in _WORD.findall(name)}
    return sum(SENSITIVE.get(w, 0) - HARMLESS.get(w, 0) for w in words)


def literal_score(value: str) -> float:
    """Bits per character, plus one each for mixed letters and digits and for length."""
    if len(value) < LEAST_LITERAL or PLACEHOLDER.search(value) or re.search(r"\s", value):
        return -10.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    mixed = bool(re.search(r"[0-9]", value)) and bool(re.search(r"[A-Za-z]", value))
    return bits - 2 + mixed + (n >= 20)


class Value(list):
    """Parts of an assigned value: places (start, end) of literals, and other values."""


def assigned_values(text: str) -> list[tuple[str, Value]]:
    """Names with what is assigned to them, in text order.

    A value may be a literal, a constant assigned further up, or such parts joined
    by ``+``.  Constants stay references, so that chains of them take no more room
    than the text.  What a call or a lookup gives isn't in the text.
    """
    known: dict[str, Value] = {}
    pairs = []
    at = 0
    while target := _TARGET.search(text, at):
        at, value = target.end(), Value()
        while part := _PART.match(text, at):
            at = part.end()
            quoted = next((g for g in (1, 2, 3, 5) if part[g]), None)
            if quoted:
                value.append(part.span(quoted))
            elif part[4] in known:
                value.append(known[part[4]])
            elif part[4] and text[at : at + 1] not in ("(", "["):
                # a name not assigned before is a bare word
                value.append(part.span(4))
            joined = _JOIN.match(text, at)
            if not joined:
                break
            at = joined.end()
        if value:
            known[target[1]] = value
            pairs.append((target[1], value))
    return pairs


def literal_secrets(text: str) -> set[tuple[str, int, int]]:
    """Literals that reach a sensitive name and look like a credential.

    The most sensitive names come first, so that each value is looked through once.
    """
    found, seen = set(), set()
    scored = [(name_score(name), value) for name, value in assigned_values(text)]
    for sensitive, value in sorted(scored, key=lambda s: -s[0]):
        if sensitive < 2:
            break
        waiting = [value]
        while waiting:
            part = waiting.pop()
            if isinstance(part, Value):
                if id(part) not in seen:
                    seen.add(id(part))
                    waiting += part
            elif part not in seen:
                seen.add(part)
                if sensitive + literal_score(text[slice(*part)]) >= LEAST_SCORE:
                    found.add(("literal", *part))
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All secrets as (kind, start, end) in code points, by start, then kind."""
    found = {("access", *m.span()) for m in _ACCESS.finditer(text)} if "AKIA" in text else set()
    found |= {("hex", *m.span()) for m in _HEX.finditer(text)}
    low = text.lower()
    if any(w in low for w in ("passw", "secret", "token", "apikey", "api_key")):
        found |= {
            ("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED
        }
    if ("=" in text or ":" in text) and any(w in low for w in ("pass", "pwd", "secret", "token", "key", "cred", "auth", "bearer")):
        found |= literal_secrets(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to every row.

    Null and empty texts have an empty array.  A column named ``secrets`` is
    replaced; all rows and all other columns stay.
    """

    def start():
        return lambda value: {
            "secrets": [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(value or "")]
        }

    scan = column_function("struct<secrets:array<struct<kind:string,start:int,end:int>>>", start)
    return with_fields(df, scan(F.col(text)), ["secrets"])
