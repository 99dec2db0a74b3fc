"""License notices in texts.

Templates are indexed by winnowed fingerprints: of each few neighbouring
shingles only the one with the smallest hash.  A text that has an indexed shingle
is aligned with the template in a narrow band around the place where it would
have to lie, so that changed, missing and extra words are allowed for.

Whole licenses are too long for that, and words that were put in shift their later
parts.  All their shingles are indexed, and the longest chain of shingles that are
in the same order in both texts tells how much of the license is there.

Licenses share passages.  Where matches overlap, the fullest one counts, so the
words that only one version has decide.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, with_fields

SHINGLE = 3
NEIGHBOURS = 4
BAND = 6
LEAST_COVERAGE = 0.8
#: Templates of more words are matched by chains of shingles.
LONG = 60
#: Part of a long template's shingles that a text needs to have for a closer look.
#: A changed word takes three shingles away, so few are left at the least coverage.
LEAST_SHINGLES = 0.25


def _gnu_notices(work: str, name: str, version: str) -> list[str]:
    """The standard notice of a GNU license: its first sentence, and all of it."""
    first = f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} Public License as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version"""
    return [
        first,
        f"""{first}. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU {name} Public License for more details. You should have received a copy of
        the GNU {name} Public License along with this {work}""",
    ]


#: Notices by SPDX identifier, as their licenses word them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ],
    "BSD-3-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        *_gnu_notices("program", "General", "3"),
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        *_gnu_notices("program", "General", "2"),
    ],
    "LGPL-2.0": _gnu_notices("library", "Library General", "2"),
    "LGPL-2.1": _gnu_notices("library", "Lesser General", "2.1"),
    "LGPL-3.0": _gnu_notices("library", "Lesser General", "3"),
    "AGPL-3.0": _gnu_notices("program", "Affero General", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["released into the public domain under CC0 1.0"],
    "All-rights-reserved": ["All rights reserved"],
}

_WORD = re.compile(r"\w+")


def known_templates() -> dict[str, list[str]]:
    """The notices and the whole texts of licenses."""
    known = {name: list(texts) for name, texts in TEMPLATES.items()}
    for file in resources.files("ledgerline.llm").joinpath("license_texts").iterdir():
        known.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return known


class TemplateIndex:
    """Places of the winnowed shingles of all templates."""

    def __init__(self, templates: dict[str, list[str]]):
        self.templates = [
            (name, _WORD.findall(text.lower())) for name, texts in templates.items() for text in texts
        ]
        self.places: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        self.long_places: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        for t, (_, words) in enumerate(self.templates):
            grams = list(zip(*(words[i:] for i in range(SHINGLE))))
            if not grams:
                raise ValueError(f"a template needs {SHINGLE} words: {' '.join(words)}")
            if len(words) > LONG:
                for i, gram in enumerate(grams):
                    self.long_places[gram].append((t, i))
                continue
            hashes = [(zlib.crc32(" ".join(g).encode()), i) for i, g in enumerate(grams)]
            for i in {min(hashes[i : i + NEIGHBOURS])[1] for i in range(max(1, len(grams) - NEIGHBOURS + 1))}:
                self.places[grams[i]].append((t, i))
        self.keys = frozenset(self.places)
        self.long_keys = frozenset(self.long_places)

    def find(self, text: str) -> list[dict]:
        """Matches that don't overlap, in text order; of overlapping ones the fullest."""
        low = text.lower()
        words = _WORD.findall(low)
        grams = list(zip(*(words[i:] for i in range(SHINGLE))))
        found = self._find_long(grams)
        if not found and self.keys.isdisjoint(grams):
            return []
        tried = set()
        for p, gram in enumerate(grams):
            for t, q in self.places[gram] if gram in self.keys else ():
                # shingles a few words apart lead to the same band
                band = (t, (p - q) // BAND)
                if band in tried:
                    continue
                tried.add(band)
                name, template = self.templates[t]
                matched, start, end = align(words, template, p - q)
                if matched >= LEAST_COVERAGE * len(template):
                    found.append((matched / len(template), matched, -start, name, start, end))
        best: list[tuple] = []
        taken: set[int] = set()
        for match in sorted(found, key=lambda m: (-round(m[0] * m[1], 6), m[3], m[4])):
            if taken.isdisjoint(range(match[4], match[5])):
                taken.update(range(match[4], match[5]))
                best.append(match)
        # lower case may have more characters than the text, so places are taken from the text
        spans = [m.span() for m in _WORD.finditer(text)]
        if len(spans) != len(words):
            spans = [m.span() for m in _WORD.finditer(low)]
        return [
            {"license": m[3], "coverage": m[0], "words": m[1], "start": spans[m[4]][0], "end": spans[m[5] - 1][1]}
            for m in sorted(best, key=lambda m: m[4])
        ]


    def _find_long(self, grams: list[tuple]) -> list[tuple]:
        """Matches of long templates, also those that overlap."""
        if self.long_keys.isdisjoint(grams):
            return []
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for p, gram in enumerate(grams):
            if gram in self.long_keys:
                for t, q in self.long_places[gram]:
                    hits[t].append((p, q))
        found = []
        for t, places in hits.items():
            name, template = self.templates[t]
            least, width = LEAST_SHINGLES * len(template), len(template) // 4
            while len(places) >= least:
                # a copy's shingles are shifted by about the same number of words
                shifts = Counter((p - q) // width for p, q in places)
                at = max(shifts, key=lambda s: (shifts[s] + shifts[s + 1], -s))
                near = [(p, q) for p, q in places if 0 <= (p - q) // width - at <= 1]
                if len(near) < least:
                    break
                matched, start, end = chain(near)
                if matched >= LEAST_COVERAGE * len(template):
                    found.append((matched / len(template), matched, -start, name, start, end))
                places = [(p, q) for p, q in places if not 0 <= (p - q) // width - at <= 1]
        return found


def chain(places: list[tuple[int, int]]) -> tuple[int, int, int]:
    """The longest chain of shingles in the same order in a text and a template.

    ``places`` are those of equal shingles in both.  Returns the number of the
    template's words in the chain and its place in the text (start, end).
    """
    lowest: list[int] = []  # the template's place that ends a chain of each length
    ends: list[int] = []
    before = [-1] * len(places)
    places = sorted(places, key=lambda x: (x[0], -x[1]))
    last = 0
    for i, (_, q) in enumerate(places):
        at = bisect_left(lowest, q)
        before[i] = ends[at - 1] if at else -1
        if at == len(lowest):
            lowest.append(q)
            ends.append(i)
            last = i
        else:
            lowest[at], ends[at] = q, i
    end, covered = places[last][0] + SHINGLE, set()
    while last >= 0:
        start, q = places[last]
        covered.update(range(q, q + SHINGLE))
        last = before[last]
    return len(covered), start, end


def align(words: list[str], template: list[str], offset: int) -> tuple[int, int, int]:
    """Align the template with the words from ``offset`` on, shifted by up to ``BAND``.

    Returns the number of equal words and their place (start, end).  A skipped
    or changed word costs half as much as an equal one earns.
    """
    none = (0.0, 0, 0, 0)  # score, equal words, -start, end
    above = [none] * (2 * BAND + 1)
    best = none
    for i, word in enumerate(template):
        row = []
        for k in range(2 * BAND + 1):
            j = offset + i + k - BAND
            score, equal, start, end = above[k]
            if 0 <= j < len(words) and words[j] == word:
                cell = (score + 1, equal + 1, start if equal else -j, j + 1)
            else:
                cell = (score - 0.5, equal, start, end)
            if k + 1 < len(above):
                cell = max(cell, (above[k + 1][0] - 0.5, *above[k + 1][1:]))
            if k:
                cell = max(cell, (row[k - 1][0] - 0.5, *row[k - 1][1:]))
            cell = max(cell, none)
            row.append(cell)
            best = max(best, cell)
        above = row
    return best[1], -best[2], best[3]


def find_licenses(df: DataFrame, templates: dict[str, list[str]] | None = None, text: str = "text") -> DataFrame:
    """Add ``licenses``, an array of matches with their coverage and place in characters.

    Null and empty texts have an empty array.  A column named ``licenses`` is
    replaced; all rows and all other columns stay.
    """
    given = templates or known_templates()

    def start():
        index = TemplateIndex(given)
        return lambda value: {"licenses": index.find(value or "")}

    kind = "struct<license:string,coverage:double,words:int,start:int,end:int>"
    return with_fields(df, column_function(f"struct<licenses:array<{kind}>>", start)(F.col(text)), ["licenses"])
