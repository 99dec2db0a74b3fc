"""Benchmark passages inside documents: a prefix-filtered set join.

Every run of ``WINDOW`` words of a benchmark item is a window; a document word
is hit if it lies in a place where a whole window occurs.  A window's shingles
are ordered by how often they occur in the documents.  Since all of them have to
occur, the rarest one alone is the necessary prefix: only where a document has
that shingle, and enough words on both sides of it, are the words compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, with_fields

WINDOW = 10
SHINGLE = 3
#: Benchmark text that one pass over the documents looks for.  More text takes
#: more passes; what a task holds stays the same.
BLOCK_BYTES = 16_000_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def windows_of(words: list[bytes]) -> list[tuple[bytes, ...]]:
    """All windows of an item; a shorter item is one window, an empty one has none."""
    if len(words) <= WINDOW:
        return [tuple(words)] if words else []
    return [tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1)]


def shingles_of(words: list[bytes] | tuple[bytes, ...], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(size)))


def shingle_counts(df: DataFrame, text: str, wanted: frozenset) -> dict[tuple, int]:
    """How often each wanted shingle occurs in all documents."""
    sizes = sorted({len(s) for s in wanted})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, int] = defaultdict(int)
        for batch in batches:
            for value in batch.column(0):
                words = words_of(value.as_py())
                for size in sizes:
                    grams = list(shingles_of(words, size))
                    if not wanted.isdisjoint(grams):
                        for gram in grams:
                            if gram in wanted:
                                counts[gram] += 1
        keys = [b" ".join(k).decode() for k in counts]
        yield pa.RecordBatch.from_pydict({"shingle": keys, "n": list(counts.values())})

    rows = (
        df.select(text)
        .mapInArrow(count, "shingle string, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pydict()
    )
    return {tuple(s.encode().split()): n for s, n in zip(rows["shingle"], rows["n"])}


class WindowIndex:
    """Windows by their rarest shingle, with its place in the window."""

    def __init__(self, items: dict[str, list[tuple[bytes, ...]]], counts: dict[tuple, int]):
        owners: dict[tuple, set[str]] = defaultdict(set)
        for item, windows in items.items():
            for window in windows:
                owners[window].add(item)
        self.owners = dict(owners)
        self.prefixes: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        for window in self.owners:
            size = min(SHINGLE, len(window))
            grams = enumerate(shingles_of(window, size))
            at, gram = min(grams, key=lambda g: (counts.get(g[1], 0), g[1]))
            if (at, len(window)) not in self.prefixes[gram]:
                self.prefixes[gram].append((at, len(window)))
        self.keys = frozenset(self.prefixes)
        self.sizes = sorted({len(k) for k in self.keys})

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Places (start, end) of the windows that occur, and their items."""
        places, items = set(), set()
        for size in self.sizes:
            grams = list(shingles_of(words, size))
            if self.keys.isdisjoint(grams):
                continue
            for p, gram in enumerate(grams):
                for at, length in self.prefixes.get(gram, ()) if gram in self.keys else ():
                    start = p - at
                    if start >= 0 and start + length <= len(words):
                        owners = self.owners.get(tuple(words[start : start + length]))
                        if owners:
                            places.add((start, start + length))
                            items |= owners
        return merged(places), items


def merged(places: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places as spans that don't overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(items: DataFrame, item: str, text: str) -> Iterator[dict[str, list]]:
    """The windows of the items, in blocks of about ``BLOCK_BYTES`` of text."""
    block: dict[str, list] = defaultdict(list)
    held = 0
    rows = items.where(F.col(item).isNotNull()).select(F.col(item).cast("string"), text)
    for key, value in rows.toLocalIterator():
        if windows := windows_of(words_of(value)):
            block[key] += windows
            held += len(value)
        if held >= BLOCK_BYTES:
            yield block
            block, held = defaultdict(list), 0
    if block:
        yield block


def find_benchmark(
    df: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``hits`` (word spans) and ``items`` (ids as sorted strings).

    Null texts have no words.  Items without words or id are left out; items
    that share an id count as one.  Columns of ``df`` with the three names are
    replaced; all rows and all other columns stay.
    """
    found: DataFrame = df
    names = []
    for k, block in enumerate(benchmark_blocks(items, item, item_text)):
        wanted = frozenset(
            g for ws in block.values() for w in ws for g in shingles_of(w, min(SHINGLE, len(w)))
        )
        index = df.sparkSession.sparkContext.broadcast(
            WindowIndex(block, shingle_counts(df, text, wanted))
        )
        found = found.withColumn(name := f"_benchmark_block_{k}", _search(index)(F.col(text)))
        names.append(name)
    if not names:
        found = found.withColumn("_benchmark_block_0", _search(None)(F.col(text)))
        names = ["_benchmark_block_0"]
    blocks = F.array(*names)
    return with_fields(
        found,
        F.struct(
            F.col(names[0])["n_words"].alias("n_words"),
            _merge(F.flatten(F.transform(blocks, lambda b: b["hits"]))).alias("hits")
            if len(names) > 1
            else F.col(names[0])["hits"].alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(blocks, lambda b: b["items"])))).alias("items"),
        ),
        ["n_words", "hits", "items"],
    ).drop(*names)


_SPANS = "array<struct<start:int,end:int>>"


def _rows(spans: list[tuple[int, int]]) -> list[dict]:
    return [{"start": s, "end": e} for s, e in spans]


def _search(index):
    def start():
        find = index.value.find if index else lambda words: ([], set())

        def search(value: str | None) -> dict:
            words = words_of(value)
            hits, items = find(words)
            return {"n_words": len(words), "hits": _rows(hits), "items": sorted(items)}

        return search

    return column_function(f"struct<n_words:long,hits:{_SPANS},items:array<string>>", start)


def _merge(spans):
    def start():
        return lambda value: _rows(merged({(s["start"], s["end"]) for s in value}))

    return column_function(_SPANS, start)(spans)
