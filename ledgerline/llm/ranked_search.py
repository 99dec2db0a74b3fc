"""Ranked search for whole texts over an inverted index.

``build_index`` turns documents into segments, each with the posting lists of some
thousand documents.  ``search`` finds the best documents of each query without
scoring all of them.  A range-maximum table over every posting list tells where in
any interval of documents a term weighs most.  The sum of these maxima over the
query's terms bounds what a document in the interval can score.  The most promising
intervals come first: each is split at the document where its weightiest term peaks,
that document is scored, and what can't reach the best ones found so far is dropped.

Scores are whole numbers.  With N documents that have terms, L terms in all of them
and df documents that have a term, the term weighs floor(1000 ln((2N + 2) / (2df + 1))).
A document of n terms has m = 25 + 75nN div L.  A term that it has tf times adds
its weight times (10^9 tf div (1000 tf + 8m)), for each time that the query has it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ledgerline.functions.layout import shuffle_partitions
from ledgerline.llm.texts import quoted, small_batches
from ledgerline.session import work_dir

#: Documents that a query returns.
BEST = 10
#: Entries of posting lists in a segment, some 200 MB while it is made or searched.
POSTINGS_AT_ONCE = 3_000_000
#: Posting lists that leave a task at a time.
LISTS_AT_ONCE = 20_000
#: Intervals that a search splits at a time.
WIDTH = 256
#: Bytes of query texts that are searched for at a time.
QUERY_BYTES = 4_000_000
#: ASCII capitals become small, and all ASCII but letters and digits becomes a space.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
#: One row for each term of a segment: the documents that have it by position, and
#: how often.  The row without a term has the ids and lengths of the segment's
#: documents, in order of ids.  ``held`` counts documents and ``total`` occurrences.
INDEX = StructType(
    [
        StructField("segment", LongType()),
        StructField("term", StringType()),
        StructField("held", LongType()),
        StructField("total", LongType()),
        StructField("docs", ArrayType(IntegerType())),
        StructField("counts", ArrayType(IntegerType())),
        StructField("ids", ArrayType(LongType())),
    ]
)


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits, made small, and of characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


class _Builder:
    """Collects the terms of documents until they fill a segment."""

    def __init__(self):
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.vocabulary: dict[bytes, int] = {}
        self.found: list[np.ndarray] = []
        self.postings = 0

    def add(self, ids: list[int | None], texts: list[str | None]) -> None:
        split = [terms(text) for text in texts]
        lengths = [len(words) for words in split]
        coded = pa.array(chain.from_iterable(split), pa.large_binary()).dictionary_encode()
        code = np.fromiter(
            (self.vocabulary.setdefault(t, len(self.vocabulary)) for t in coded.dictionary.to_pylist()), "i8"
        )
        place = np.repeat(np.arange(len(texts)), lengths)
        pairs, counts = np.unique(
            coded.indices.to_numpy().astype("i8") * len(texts) + place, return_counts=True
        )
        found = [code[pairs // len(texts)], pairs % len(texts) + len(self.ids), counts]
        self.found.append(np.stack(found).astype("i4"))
        self.postings += len(pairs)
        self.ids += ids
        self.lengths += lengths

    def segment(self, number: int) -> Iterator[pa.RecordBatch]:
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i] or 0))
        lengths = np.array(self.lengths, "i8")
        whole = {
            "segment": number, "term": None, "held": int((lengths > 0).sum()), "total": int(lengths.sum()),
            "docs": None, "counts": lengths[order], "ids": [self.ids[i] for i in order],
        }
        yield pa.RecordBatch.from_struct_array(pa.array([whole], to_arrow_type(INDEX)))
        place = np.empty(len(order), "i4")
        place[order] = np.arange(len(order))
        code, doc, count = np.concatenate(self.found, axis=1)
        doc = place[doc]
        by_term = np.argsort(code.astype("i8") * len(order) + doc)
        code, doc, count = code[by_term], doc[by_term], count[by_term]
        held = np.bincount(code, minlength=len(self.vocabulary))
        ends = np.concatenate([[0], np.cumsum(held)])
        names = list(self.vocabulary)
        for a in range(0, len(names), LISTS_AT_ONCE):
            z = min(a + LISTS_AT_ONCE, len(names))
            inside = slice(ends[a], ends[z])
            offsets = pa.array((ends[a : z + 1] - ends[a]).astype("i4"))
            columns = [
                pa.array(np.full(z - a, number)),
                pa.array(names[a:z], pa.binary()).cast(pa.string()),
                pa.array(held[a:z]),
                pa.array(np.add.reduceat(count[inside].astype("i8"), ends[a:z] - ends[a])),
                pa.ListArray.from_arrays(offsets, pa.array(doc[inside])),
                pa.ListArray.from_arrays(offsets, pa.array(count[inside])),
                pa.nulls(z - a, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=INDEX.names)


def build_index(
    df: DataFrame, text: str = "text", key: str = "doc_id", folder: str | None = None
) -> DataFrame:
    """Write an index of ``text`` to ``folder`` (by default a new one) and read it back.

    Null texts have no terms.  Documents without a key count in the statistics but
    can't be found.  Rows that share a key are documents of their own.
    """
    spark = df.sparkSession
    folder = folder or work_dir(spark, "search-index")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        now = _Builder()
        for batch in batches:
            for part in small_batches(batch, 1):
                now.add(part.column(0).to_pylist(), part.column(1).to_pylist())
                if now.postings >= POSTINGS_AT_ONCE:
                    yield from now.segment(number)
                    number, now = number + 1, _Builder()
        if now.ids:
            yield from now.segment(number)

    docs = df.select(F.col(quoted(key)).cast("long"), F.col(quoted(text)))
    docs.mapInArrow(run, INDEX).write.parquet(folder)
    return spark.read.schema(INDEX).parquet(folder)


class _Best:
    """The best documents of one query so far: higher scores first, then smaller ids."""

    def __init__(self, size: int):
        self.size = size
        self.scores = np.zeros(0, "i8")
        self.ids = np.zeros(0, "i8")

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort([ids, -scores])[: self.size]
        self.scores, self.ids = scores[first], ids[first]

    def last(self) -> tuple[int, int | None]:
        """Score and id that a document has to beat; a score above 0 will do at first."""
        if len(self.scores) < self.size:
            return 0, None
        return int(self.scores[-1]), int(self.ids[-1])


class _Segment:
    """Posting lists of one segment behind each other, with their range-maximum tables."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, documents: int, length: int):
        head, lists = rows.slice(0, 1), rows.slice(1).combine_chunks()
        ids = head.column("ids").combine_chunks().flatten()
        self.unnamed = np.asarray(ids.is_null())
        self.ids = ids.drop_null().to_numpy()  # those without an id come last
        n = head.column("counts").combine_chunks().flatten().to_numpy().astype("i8")
        m = 25 + 75 * n * documents // length
        self.terms = lists.column("number").to_numpy()
        held = lists.column("held").to_numpy()
        docs, counts = (
            pa.concat_arrays(lists.column(c).chunks or [pa.array([], pa.list_(pa.int32()))]).flatten().to_numpy()
            for c in ("docs", "counts")
        )
        self.docs = docs.astype("i8")
        tf = counts.astype("i8")
        self.impact = np.repeat(weights[self.terms], held) * (10**9 * tf // (1000 * tf + 8 * m[self.docs]))
        self.impact[self.unnamed[self.docs]] = 0
        self.ends = np.cumsum(held)
        self.starts = self.ends - held
        self.size = len(n)
        self.places = np.repeat(np.arange(len(held)), held) * self.size + self.docs
        # peaks[k, i]: where the highest of the 2^k impacts from i on stands
        levels = int(held.max(initial=1)).bit_length()
        self.peaks = np.tile(np.arange(len(docs), dtype="i4"), (levels, 1))
        for k in range(levels - 1):
            self.peaks[k + 1, : -(1 << k)] = self._higher(self.peaks[k, : -(1 << k)], self.peaks[k, 1 << k :])

    def _higher(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impact[b] > self.impact[a], b, a)

    def _highest(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest impact between entries a and b (exclusive), and where it stands."""
        filled = b > a
        first, last = np.where(filled, a, 0), np.where(filled, b, 1)
        level = np.frexp((last - first).astype("f8"))[1] - 1
        at = self._higher(self.peaks[level, first], self.peaks[level, last - (1 << level)])
        return self.impact[at] * filled, at

    def search(self, lists: np.ndarray, times: np.ndarray, best: _Best) -> None:
        """Put this segment's best documents of a query into ``best``.

        ``lists`` are the query's posting lists and ``times`` how often it has
        their terms.  An interval is a pair of entries in each of these lists.
        """
        a, b = self.starts[lists][None], self.ends[lists][None]
        low = np.zeros(1, "i8")
        waiting = None
        while len(a):
            value, at = self._highest(a, b)
            value *= times
            peak = self.docs[at[np.arange(len(a)), value.argmax(axis=1)]]
            new = (value.sum(axis=1), low, peak, a, b)
            waiting = new if waiting is None else tuple(map(np.concatenate, zip(waiting, new)))
            score, last = best.last()
            bound = waiting[0]
            # equal scores go by id, in which the documents are in order
            before = self.size if last is None else np.searchsorted(self.ids, last)
            open_ = np.flatnonzero((bound > score) | ((bound == score) & (score > 0) & (waiting[1] < before)))
            if len(open_) > WIDTH:
                open_ = open_[np.argsort(-bound[open_], kind="stable")]
            _, low, peak, a, b = (x[open_[:WIDTH]] for x in waiting)
            waiting = tuple(x[open_[WIDTH:]] for x in waiting)
            if not len(a):
                return
            place = lists * self.size + peak[:, None]
            cut = np.searchsorted(self.places, place)
            found = self.places[np.minimum(cut, len(self.places) - 1)] == place
            scores = (np.where(found, self.impact[np.minimum(cut, len(self.places) - 1)], 0) * times).sum(axis=1)
            best.add(scores, self.ids[peak])
            a, b = np.concatenate([a, cut + found]), np.concatenate([cut, b])
            low = np.concatenate([low, peak + 1])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each segment, from rows in order of segments."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        numbers = batch.column("segment").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
        for a, z in zip(cuts, cuts[1:]):
            if a == z:
                continue
            if held and held[0].column("segment")[0].as_py() != numbers[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, z - a))
    if held:
        yield pa.Table.from_batches(held)


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Rows (key, text) some at a time, by the length of their texts."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(
    index: DataFrame, queries: DataFrame, text: str = "text", key: str = "item_id", best: int = BEST
) -> DataFrame:
    """The ``best`` documents of each query: ``key``, ``rank``, ``doc_id`` and ``score``.

    Equal scores are in order of ids.  Documents without any of the query's terms
    aren't returned, so that a query may have fewer rows, and one without terms
    has none.  Queries that share a key are each answered.  A key that is named like
    another column is returned with the prefix ``query_``.  Queries are searched for in
    blocks of a bounded length, each block in all segments.
    """
    spark = index.sparkSession
    folder = work_dir(spark, "search-results")
    name = f"query_{key}" if key.lower() in ("rank", "doc_id", "score", "query") else key
    asked = queries.select(F.col(quoted(key)).alias(name), F.col(quoted(text)))
    schema = StructType(
        [asked.schema[0]]
        + [StructField("rank", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())]
    )
    whole = index.where("term IS NULL").agg(F.sum("held"), F.sum("total")).first()
    if not whole[1]:
        return spark.createDataFrame([], schema)
    for block in _blocks(asked):
        found = _search_block(index, block, asked.schema[0], int(whole[0]), int(whole[1]), best)
        found.select(schema.names).write.mode("append").parquet(folder)
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _search_block(
    index: DataFrame, block: list[tuple], key: StructField, documents: int, length: int, best: int
) -> DataFrame:
    spark = index.sparkSession
    wanted = [Counter(terms(text)) for _, text in block]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(wanted)))}
    rows = [(term.decode(), i) for term, i in numbers.items()]
    # as long as the block's texts at most, which have a bounded length
    numbered = F.broadcast(spark.createDataFrame(rows, "term string, number int"))
    lists = index.join(numbered, "term")
    weights = np.zeros(len(numbers), "i8")
    for number, df in lists.groupBy("number").agg(F.sum("held")).collect():
        weights[number] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    queries = [
        (np.array([numbers[t] for t in w], "i8"), np.array(list(w.values()), "i8")) for w in wanted
    ]
    keys = pa.array([k for k, _ in block], to_arrow_type(key.dataType))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = [_Best(best) for _ in queries]
        for rows in _segments(batches):
            segment = _Segment(rows, weights, documents, length)
            place = np.full(len(weights), -1)
            place[segment.terms] = np.arange(len(segment.terms))
            for (asked, times), answer in zip(queries, answers):
                here = place[asked]
                if (here >= 0).any():
                    segment.search(here[here >= 0], times[here >= 0], answer)
        query = np.repeat(np.arange(len(answers)), [len(a.ids) for a in answers])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(query.astype("i4")),
                keys.take(pa.array(query)),
                pa.array(np.concatenate([a.ids for a in answers])),
                pa.array(np.concatenate([a.scores for a in answers])),
            ],
            names=["query", key.name, "doc_id", "score"],
        )

    columns = ["segment", "number", "held", "docs", "counts", "ids"]
    heads = index.where("term IS NULL").withColumn("number", F.lit(-1))
    ready = (
        lists.select(columns)
        .unionByName(heads.select(columns))
        .repartition(shuffle_partitions(index), "segment")
        .sortWithinPartitions("segment", "number")
    )
    out = StructType(
        [StructField("query", IntegerType()), key, StructField("doc_id", LongType()), StructField("score", LongType())]
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        ready.mapInArrow(run, out).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    )
