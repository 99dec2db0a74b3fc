"""Running Python over columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

#: Rows handled at a time, so that a batch of very long texts stays small.
ROWS_AT_ONCE = 500
#: Bytes of text handled at a time, where results are as long as the texts.
BYTES_AT_ONCE = 2_000_000


def column_function(returns: str, start: Callable[[], Callable]) -> Callable[..., Column]:
    """A column function of type ``returns`` that runs Python on Arrow batches.

    ``start`` runs once in every task and returns the function to apply; that
    one gets the values of a row and returns the row's result, a dict where
    ``returns`` is a struct.  Tasks keep nothing that a lost executor could
    take with it.  Marked as not deterministic only so that a filter on the
    result doesn't make Spark compute it twice.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        apply = start()
        for columns in batches:
            done = []
            for at in range(0, len(columns[0]), ROWS_AT_ONCE):
                part = [c.slice(at, ROWS_AT_ONCE).to_pylist() for c in columns]
                done.append(pa.array([apply(*row) for row in zip(*part)], type=kind))
            yield pa.concat_arrays(done) if done else pa.array([], type=kind)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run((column,) for column in batches)

    def call(*columns: Column) -> Column:
        many = len(columns) > 1
        return F.arrow_udf(run if many else one, returns).asNondeterministic()(*columns)

    # The kind of function is read from the annotations, which have to be types.
    one.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    run.__annotations__ = {
        "batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]
    }
    return call


def small_batches(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few rows and a bounded length of texts, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        fit = int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right"))
        end = min(max(fit, at + 1), at + ROWS_AT_ONCE)
        yield batch.slice(at, end - at)
        at = end


def add_fields(
    df: DataFrame, text: str, fields: str, start: Callable[[], Callable]
) -> DataFrame:
    """Add ``fields`` (as DDL), which Python makes of each row's ``text``.

    ``start`` runs once in every task and returns the function to apply, which
    gives a dict.  Results leave the task in small batches, so that it never
    holds those of many long texts.  Columns of the same names are replaced.
    """
    new = StructType.fromDDL(fields)
    kind = to_arrow_type(new)
    names = {f.name.lower() for f in new}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in names]
    schema = StructType([df.schema[i] for i in kept] + new.fields)
    source = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for part in small_batches(batch, source):
                made = pa.array(map(apply, part.column(source).to_pylist()), type=kind)
                columns = [part.column(i) for i in kept] + made.flatten()
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)


def with_fields(df: DataFrame, value: Column, names: list[str]) -> DataFrame:
    """Add the fields of a struct column; columns of the same names are replaced."""
    held = "_fields"
    while held in df.columns:
        held += "_"
    wide = df.select("*", value.alias(held))
    kept = [wide[quoted(c)] for c in df.columns if c.lower() not in {n.lower() for n in names}]
    return wide.select(*kept, *[wide[held][n].alias(n) for n in names])


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def free_names(df: DataFrame, *names: str) -> dict[str, str]:
    """For each name, one like it that no column of ``df`` has."""
    taken = "_"
    while any(c.lower() == taken + name for c in df.columns for name in names):
        taken += "_"
    return {name: taken + name for name in names}
