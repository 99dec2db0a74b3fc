"""Compressing vectors to one byte for each of a few parts, in whole numbers.

Components become whole numbers, vectors are cut into equal parts, and each part
is replaced by the index of the nearest entry in its own codebook.  The codebooks
start as the parts of the first vectors and move to the means of the parts that
choose them, a fixed number of times.

All results are exact, so that they don't depend on how rows are spread over
tasks.  Distances come from matrix products, which are fast in floating point
only.  There numbers are broken into limbs, small enough that no product of two
limb matrices passes 2^53; these products are put together as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.llm.texts import quoted

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are kept to 1/1024.
SCALE = 1024
#: Vectors compared with a codebook at a time, some 10 MB of distances.
VECTORS_AT_ONCE = 2048


def usable(vector: Column) -> Column:
    """True for vectors that are there and whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def whole_numbers(values: np.ndarray, dims: int) -> np.ndarray:
    """Components as 64-bit integers, one row for each vector of ``dims`` components."""
    scaled = np.floor(np.asarray(values, dtype="f8") * SCALE).reshape(-1, dims)
    largest = math.isqrt(2**63 // dims) // 2  # squared distances have to stay below 2^63
    if len(scaled) and np.abs(scaled).max() > largest:
        raise ValueError(f"components beyond {largest / SCALE} are too large for exact distances")
    return scaled.astype("i8")


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Matrices in floating point whose sum, each shifted ``bits`` further, is ``numbers``."""
    out = []
    while True:
        low = np.fmod(numbers, 1 << bits)
        out.append(low.astype("f8"))
        numbers = (numbers - low) >> bits
        if not numbers.any():
            return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``a`` with every row of ``b``, in 64-bit integers."""
    bits = (53 - math.ceil(math.log2(a.shape[1] + 1))) // 2
    total = np.zeros((len(a), len(b)), dtype="i8")
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype("i8") << bits * (i + j)
    return total


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the first of equal ones, and the summed errors.

    ``books`` has the codebooks by part, entry and position within the part.
    """
    parts, _, width = books.shape
    codes = np.empty((len(vectors), parts), dtype="i8")
    errors = (vectors * vectors).sum(axis=1)
    for p in range(parts):
        part, book = vectors[:, p * width : (p + 1) * width], books[p]
        # without the part's own square, which is the same for all entries
        distances = (book * book).sum(axis=1) - 2 * exact_products(part, book)
        codes[:, p] = distances.argmin(axis=1)
        errors += distances[np.arange(len(part)), codes[:, p]]
    return codes, errors


def _vectors(column: pa.Array, dims: int) -> Iterator[np.ndarray]:
    for at in range(0, len(column), VECTORS_AT_ONCE):
        yield whole_numbers(column.slice(at, VECTORS_AT_ONCE).flatten().to_numpy(), dims)


def _part_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Number and sums of the parts that choose each entry, of a table with one column."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width), dtype="i8")
        counts = np.zeros((parts, entries), dtype="i8")
        for batch in batches:
            for block in _vectors(batch.column(0), parts * width):
                codes, _ = nearest(block, books)
                for p in range(parts):
                    np.add.at(sums[p], codes[:, p], block[:, p * width : (p + 1) * width])
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = counts.nonzero()
        chosen = sums[part, entry].reshape(-1)
        offsets = np.arange(0, len(chosen) + 1, width, dtype="i4")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part.astype("i4")),
                pa.array(entry.astype("i4")),
                pa.array(counts[part, entry]),
                pa.ListArray.from_arrays(offsets, pa.array(chosen)),
            ],
            names=["part", "entry", "n", "sums"],
        )

    found = vectors.mapInArrow(run, "part int, entry int, n long, sums array<long>")
    wide = [F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(width)]
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*wide).alias("sums"))


def learn_codebooks(
    df: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> np.ndarray:
    """Codebooks of whole numbers by part, entry and position within the part.

    They start as the parts of the ``entries`` vectors with the smallest keys
    (equal keys by vector, missing ones last).  Each round moves an entry to the
    floor of the mean of the parts nearest to it; an entry that none chooses
    stays.  Vectors that aren't ``usable`` are left out; the others must have the
    same length, a multiple of ``parts``.  With fewer vectors there are fewer
    entries, and none for an empty table.
    """
    kept = df.select(F.col(quoted(key)).alias("key"), F.col(quoted(vector)).alias("vector")).where(
        usable(F.col("vector"))
    )
    first = kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    lengths = {len(row["vector"]) for row in first}
    if not lengths:
        return np.zeros((parts, 0, 0), dtype="i8")
    dims = lengths.pop()
    if lengths or dims == 0 or dims % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    start = whole_numbers(np.array([row["vector"] for row in first]), dims)
    books = np.ascontiguousarray(start.reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        # one row for each entry, however many vectors there are
        for row in _part_sums(kept.select("vector"), books).collect():
            books[row["part"], row["entry"]] = [int(s) // row["n"] for s in row["sums"]]
    return books


def encode_vectors(df: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Add ``code`` (two hexadecimal digits for each part) and ``error``.

    ``error`` is the squared distance between the vector in whole numbers and
    what its code stands for.  Rows whose vector isn't ``usable`` are left out.
    Columns named ``code`` and ``error`` are replaced.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("an index must fit into one byte")
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in ("code", "error")]
    new = [StructField("code", StringType()), StructField("error", LongType())]
    schema = StructType([df.schema[i] for i in kept] + new)
    source = df.columns.index(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for block in _vectors(batch.column(source), parts * width):
                indexes, error = nearest(block, books)
                text = indexes.astype("u1").tobytes().hex()
                codes += [text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)]
                errors.append(error)
            columns = [batch.column(i) for i in kept]
            columns += [pa.array(codes, pa.string()), pa.array(np.concatenate([*errors, np.zeros(0, "i8")]))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.where(usable(F.col(quoted(vector)))).mapInArrow(run, schema)
