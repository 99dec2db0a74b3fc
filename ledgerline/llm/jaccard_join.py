"""Texts that share most of their word n-grams, joined exactly.

A text's set has its distinct shingles.  Equal sets are one set from the start.
For the others there are two ways, and a set takes the one that costs less for
its size:

* Small sets are joined by fixed-size subsets.  Sets that are similar enough
  share a subset that lacks only a few shingles, so all of those are listed.
* Large sets are joined by inverted lists.  Each set is entered under a few of
  its shingles, the rarest ones first, which similar sets can't all differ in.
  A list is scanned for sets that have enough shingles left from there on, and
  whose shingles, counted in a few classes, differ by no more than similar ones
  may; these pairs are then compared in full.

Members of a large group of near copies need not all be compared: a list gives
the links of a spanning forest.  Only where one of them fails the comparison, the
pairs between the parts that fell apart are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.texts import column_function
from ledgerline.session import work_dir

#: What an entry in an inverted list costs, in subsets of a small set.
ENTRY_COST = 8
#: Classes that shingles are counted in.  Few are enough to tell most sets apart,
#: long ones need many.
CLASSES = 32
FINE_CLASSES = 128
#: Frequent shingles that are put last; more of them only make lists shorter.
FREQUENT = 200_000
#: Shingles that a task gathers before it counts them.
COUNTED_AT_ONCE = 2_000_000
#: Lists up to this size are scanned together.
SHORT_LIST = 48
#: Ids sent to all tasks at most; beyond that, texts are joined by shuffling.
SENT_IDS = 2_000_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _M1
    h = (h ^ (h >> np.uint64(33))) * _M2
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, as many as were asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Hashes of the distinct shingles of so many words, ascending.

    A text of fewer words is one shingle as a whole; without words there is none.
    """
    raw = np.frombuffer((text or "").encode().translate(_FOLD) + b" ", np.uint8)
    inside = raw != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * up, dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    n = min(shingle, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = _mixed(grams + words[i : len(words) - n + 1 + i] * np.uint64(2 * i + 3))
    return np.unique(grams)


@dataclass(frozen=True)
class Likeness:
    """When two texts are alike: words of a shingle, and percent of all shingles shared."""

    shingle: int
    percent: int

    def __post_init__(self):
        if self.shingle < 1 or not 1 <= self.percent <= 99:
            raise ValueError(f"shingles need a word, and the share has to be 1 to 99 percent: {self}")

    def least_shared(self, n: int) -> int:
        """Shingles that a set of n has in common with any similar set, at least."""
        return -(-self.percent * n // 100)

    def alike(self, shared, n, m):
        return 100 * shared >= self.percent * (n + m - shared)

    def most_different(self, total):
        """Shingles that only one of two similar sets has, at most, by the sum of their sizes."""
        return total - 2 * -(-self.percent * total // (100 + self.percent))

    def subsets_cost(self, n: int) -> int:
        return sum(comb(n, k) for k in range(n - self.least_shared(n) + 1))

    @cached_property
    def small(self) -> int:
        """The size up to which listing subsets costs less than inverted lists."""
        n = 1
        while self.subsets_cost(n) <= ENTRY_COST * (n - self.least_shared(n) + 1):
            n += 1
        return n - 1

    @cached_property
    def listed(self) -> int:
        """Sets from this size on can be similar to a large one."""
        return self.least_shared(self.small + 1)

    @cached_property
    def long(self) -> int:
        """The size from which few classes can't tell unlike sets apart.

        The classes of unlike sets differ by the root of the size, those of
        similar sets by a fixed part of it.
        """
        return round(4.155 * ((100 + self.percent) / (100 - self.percent)) ** 2)


def _digest(hashes: np.ndarray) -> int:
    """One 64-bit hash of a set."""
    return int(_mixed(np.array([np.bitwise_xor.reduce(_mixed(hashes + np.uint64(7)))], np.uint64) + np.uint64(len(hashes)))[0].view(np.int64))


def _frequent(texts: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are frequent within a task's rows, ascending, with their counts.

    This only decides the order of shingles, which may be any as long as it is
    the same for all texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            often = n >= 3
            return pa.RecordBatch.from_pydict(
                {"shingle": values[often].view(np.int64), "n": n[often].astype(np.int64)}
            )

        for batch in batches:
            for text in batch.column(0):
                held.append(shingle_set(text.as_py(), shingle))
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        yield counted()

    found = (
        texts.mapInArrow(count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(FREQUENT)
        .toArrow()
    )
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def _entries(frequent: tuple[np.ndarray, np.ndarray], like: Likeness):
    """For a text: its set's size and digest, subsets or list entries, and classes."""
    shingles, counts = frequent

    def start():
        def enter(text: str | None) -> dict:
            own = shingle_set(text, like.shingle)
            n = len(own)
            row = {"n": n, "digest": _digest(own) if n else None, "subsets": [], "lists": [], "classes": b"", "fine": b""}
            if not n:
                return row
            spare = n - like.least_shared(n)
            if n <= like.small:
                row["subsets"] = [
                    {"subset": _digest(np.delete(own, gone)), "size": n - k}
                    for k in range(spare + 1)
                    for gone in map(list, combinations(range(n), k))
                ]
            if n >= like.listed:
                often = np.zeros(n, np.int64)
                if len(shingles):
                    at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                    often = np.where(shingles[at] == own, counts[at], 0)
                first = np.lexsort((own, often))[: spare + 1]
                row["lists"] = own[first].view(np.int64).tolist()
                fine = np.bincount((own >> np.uint64(57)).astype(np.int64), minlength=FINE_CLASSES)
                row["fine"] = fine.astype(np.uint8).tobytes()
                row["classes"] = fine.reshape(CLASSES, -1).sum(axis=1).astype(np.uint8).tobytes()
            return row

        return enter

    return column_function(
        "struct<n:int,digest:long,subsets:array<struct<subset:long,size:int>>,lists:array<long>,classes:binary,fine:binary>",
        start,
    )


def _difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shingles that the sets differ in, at least: the difference of their classes.

    Counts are kept as bytes, which go round, so a difference is the shorter way.
    """
    return np.minimum(a - b, b - a).sum(axis=-1, dtype=np.int64)


class _Sets:
    """Sizes and classes of the sets of some entries.

    ``rest`` counts a set's shingles from the entry's own on, in the order in which
    lists are filled.
    """

    def __init__(
        self,
        like: Likeness,
        sizes: np.ndarray,
        rest: np.ndarray,
        classes: np.ndarray,
        fine: np.ndarray,
        is_fine: np.ndarray,
    ):
        self.like, self.sizes, self.rest = like, sizes, rest
        self.classes, self.fine, self.is_fine = classes, fine, is_fine

    def __getitem__(self, at) -> _Sets:
        columns = (self.sizes, self.rest, self.classes, self.fine, self.is_fine)
        return _Sets(self.like, *[c[at] for c in columns])

    def compare(self, other: _Sets) -> tuple[np.ndarray, np.ndarray]:
        """The least difference from the other sets, and whether they may be alike.

        Sets share no shingle before the first list that they have in common.  So
        where too few are left, they are unlike or meet in an earlier list.
        """
        total = self.sizes + other.sizes
        most = self.like.most_different(total)
        enough = 2 * np.minimum(self.rest, other.rest) >= total - most
        d = np.where(enough, _difference(self.classes, other.classes), total + 1)
        more = np.flatnonzero((d <= most) & self.is_fine & other.is_fine)
        if len(more):
            against = other.fine if other.fine.ndim == 1 else other.fine[more]
            d[more] = _difference(self.fine[more], against)
        return d, d <= most


def _scan(ids: np.ndarray, sets: _Sets, labels: np.ndarray, forest: bool) -> list[np.ndarray]:
    """Near pairs of one list: a spanning forest with the least differences, or all with unlike labels."""
    m = len(ids)
    out = []
    if not forest:
        for i in range(1, m):
            near = sets[:i].compare(sets[i])[1]
            at = np.flatnonzero(near & (labels[:i] != labels[i]))
            out.append(np.stack([np.full(len(at), ids[i]), ids[at]]))
        return out
    far = np.iinfo(np.int64).max
    distance, source, left = np.full(m, far), np.zeros(m, np.int64), np.ones(m, bool)
    i = 0
    pairs = []
    for _ in range(m):
        if distance[i] < far:
            pairs.append((ids[i], ids[source[i]]))
        left[i] = False
        d, near = sets.compare(sets[i])
        closer = left & near & (d < distance)
        distance[closer], source[closer] = d[closer], i
        i = int(np.argmin(np.where(left, distance, far))) if left.any() else 0
        if left.any() and not left[i]:
            i = int(np.flatnonzero(left)[0])
    return [np.array(pairs, np.int64).reshape(-1, 2).T]


def _scan_short(
    lists: np.ndarray, ids: np.ndarray, sets: _Sets, labels: np.ndarray, forest: bool
) -> np.ndarray:
    """The same for many short lists at once; rows of a list are neighbours."""
    found = []
    for shift in range(1, SHORT_LIST):
        i = np.flatnonzero(lists[shift:] == lists[:-shift]) if shift < len(lists) else []
        if not len(i):
            break
        j = i + shift
        d, near = sets[i].compare(sets[j])
        near &= labels[i] != labels[j]
        found.append(np.stack([i[near], j[near], d[near]]))
    if not found:
        return np.empty((2, 0), np.int64)
    i, j, d = np.concatenate(found, axis=1)
    if forest:
        order = np.lexsort((j, i, d))
        top: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := top.get(x, x)) != x:
                top[x] = top.get(up, up)
                x = up
            return x

        kept = []
        for k, a, b in zip(order.tolist(), i[order].tolist(), j[order].tolist()):
            if (x := root(a)) != (y := root(b)):
                top[x] = y
                kept.append(k)
        i, j = i[kept], j[kept]
    return np.stack([ids[i], ids[j]])


def _near_pairs(entries: DataFrame, sets: DataFrame, like: Likeness, forest: bool) -> DataFrame:
    """Pairs (a, b) to compare, of entries (list, rest, id) of ``sets`` (id, n, classes, fine, label).

    Most shingles are in one set only.  Their lists are dropped while entries are
    still small, before the classes are added.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            lists = rest.column("list").to_numpy()
            whole = int(np.searchsorted(lists, lists[-1])) if len(lists) else 0
            if whole:  # the last list may go on in the next batch
                yield from scanned(rest.slice(0, whole))
                rest = rest.slice(whole).combine_chunks()
        if rest is not None:
            yield from scanned(rest)

    def scanned(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lists, ids, labels = (table.column(c).to_numpy() for c in ("list", "id", "label"))
        sizes, left = (table.column(c).to_numpy().astype(np.int64) for c in ("n", "rest"))
        raw = b"".join(table.column("classes").to_pylist())
        classes = np.frombuffer(raw, np.uint8).reshape(-1, CLASSES)
        many = table.column("fine").to_pylist()
        is_fine = np.array([m is not None for m in many])
        fine = np.zeros((len(many), FINE_CLASSES), np.uint8)
        fine[is_fine] = np.frombuffer(b"".join(m for m in many if m), np.uint8).reshape(-1, FINE_CLASSES)
        sets = _Sets(like, sizes, left, classes, fine, is_fine)
        _, first, count = np.unique(lists, return_index=True, return_counts=True)
        short = np.repeat((count > 1) & (count <= SHORT_LIST), count)
        pairs = [
            _scan_short(lists[short], ids[short], sets[short], labels[short], forest)
        ]
        for at, m in zip(first[count > SHORT_LIST], count[count > SHORT_LIST]):
            part = slice(at, at + m)
            pairs += _scan(ids[part], sets[part], labels[part], forest)
        a, b = np.concatenate(pairs, axis=1)
        yield pa.RecordBatch.from_pydict({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    sets_in_list = F.count("*").over(Window.partitionBy("list"))
    shared = entries.withColumn("sets", sets_in_list).where("sets > 1").drop("sets")
    return (
        # by a shuffle at every size, as the sets grow with the texts
        shared.join(sets.hint("merge"), "id")
        .repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(scan, "a long, b long")
        .distinct()
    )


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several steps read, so that none computes it again."""
    folder = work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _nearer(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) that may be alike by their many classes too."""

    def start():
        def near(x: bytes, y: bytes, total: int) -> bool:
            a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
            return bool(_difference(a, b) <= like.most_different(total))

        return near

    held = sets.select("id", "n", "fine")
    return (
        pairs.join(held.toDF("a", "n", "x"), "a")
        .join(held.toDF("b", "m", "y"), "b")
        .where(column_function("boolean", start)(F.col("x"), F.col("y"), F.col("n") + F.col("m")))
        .select("a", "b")
    )


def _alike(pairs: DataFrame, texts: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) that are alike, by the full sets of both texts (id, text)."""
    pairs = _stored(_nearer(pairs, sets, like), "nearer-pairs")
    ids = _stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    few = ids.count() <= SENT_IDS
    whole = column_function("binary", lambda: lambda text: shingle_set(text, like.shingle).tobytes())
    full = texts.join(F.broadcast(ids) if few else ids, "id", "left_semi").select(
        "id", whole(F.col("text")).alias("own")
    )
    full = _stored(full, "compared-sets")

    def start():
        def compare(x: bytes, y: bytes) -> bool:
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            return like.alike(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))

        return compare

    return (
        pairs.join(full.toDF("a", "x"), "a")
        .join(full.toDF("b", "y"), "b")
        .where(column_function("boolean", start)(F.col("x"), F.col("y")))
        .select("a", "b")
    )


def _small_links(sets: DataFrame, like: Likeness) -> DataFrame:
    """Links (a, b) of small sets, by way of the smallest set with the same subset."""
    listed = sets.select("id", "n", F.inline("subsets"))
    middle = (
        listed.groupBy("subset", "size")
        .agg(F.min(F.struct("n", "id")).alias("first"), F.count("*").alias("sets"))
        .where("sets > 1")
    )
    # both sets have the subset, and any two that are alike because of it are like the first
    enough = like.alike(F.col("size"), F.col("n"), F.col("first.n"))
    return (
        listed.join(middle, ["subset", "size"])
        .where(enough & (F.col("id") != F.col("first.id")))
        .select(F.col("id").alias("a"), F.col("first.id").alias("b"))
    )


def group_similar(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, percent: int = 90
) -> DataFrame:
    """One row (``key``, ``n_shingles``, ``component_id``) for each row of ``df``.

    Texts are linked if they share at least ``percent`` % of all their shingles of
    ``shingle`` words, and the component is the smallest key that can be reached over links, the own one
    included.  Null, empty and blank texts have no shingles and no links.  Rows
    that share a key count as linked; rows without a key have no component.
    """
    like = Likeness(shingle, percent)
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    enter = _entries(_frequent(texts.select("text"), shingle), like)
    entered = _stored(texts.select("id", enter(F.col("text")).alias("e")).select("id", "e.*"), "sets")

    filled = entered.where("n > 0 and id is not null")
    # equal sets are merged before the shuffle, and nothing has to look them up again
    held = F.struct("subsets", "lists", "classes", "fine")
    merged = filled.groupBy("digest", "n").agg(F.min("id").alias("id"), F.min_by(held, "id").alias("e"))
    sets = _stored(merged.select("digest", "n", "id", "e.*"), "distinct-sets")
    first = sets.select("digest", "n", F.col("id").alias("first"))

    def entries(of: DataFrame) -> DataFrame:
        listed = of.select("id", "n", F.posexplode("lists").alias("at", "list"))
        return listed.select("id", "list", (F.col("n") - F.col("at")).alias("rest"))

    of_long = F.when(F.col("n") >= like.long, F.col("fine")).alias("fine")
    coarse = sets.select("id", "n", "classes", of_long, F.col("id").alias("label"))
    pairs = _stored(_near_pairs(entries(sets), coarse, like, forest=True), "near-pairs")
    alike_pairs = _stored(_alike(pairs, texts, sets, like), "alike-pairs")
    links = _stored(alike_pairs.unionByName(_small_links(sets, like)).distinct(), "links")
    found = components(links)

    # where a forest broke, its parts may still be linked elsewhere
    label = found.withColumnRenamed("v", "label")
    broken = pairs.join(alike_pairs, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        other = label.select(F.col("u").alias(end), F.col("label").alias(f"{end}_label"))
        broken = broken.join(other, end, "left")
    parts = broken.select(
        F.coalesce("a_label", "a").alias("x"), F.coalesce("b_label", "b").alias("y")
    ).where("x != y")
    parts = _stored(parts.select(F.explode(F.array("x", "y")).alias("label")).distinct(), "broken-parts")
    if not parts.isEmpty():
        again = (
            sets.select("id", "n", "classes", "fine", "lists")
            .join(label.withColumnRenamed("u", "id"), "id", "left")
            .withColumn("label", F.coalesce("label", "id"))
            .join(parts, "label", "left_semi")
        )
        labelled = again.select("id", "n", "classes", "fine", "label")
        more = _near_pairs(entries(again), labelled, like, forest=False).join(pairs, ["a", "b"], "left_anti")
        more = _stored(more, "more-pairs")
        joined = _stored(_alike(more, texts, sets, like), "more-links")
        if not joined.isEmpty():
            found = components(found.toDF("a", "b").unionByName(joined))

    return (
        entered.select("id", "n", "digest")
        .join(first, ["digest", "n"], "left")
        .join(found.withColumnRenamed("u", "first"), "first", "left")
        .select(
            F.col("id").alias(key),
            F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("v", "first", "id")).alias("component_id"),
        )
    )
