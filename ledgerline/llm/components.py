"""Connected components of a table of links, by alternating stars.

First each task joins up the links that it holds, a bounded number at a time; if
one task can hold them all, that is the whole answer.  Otherwise every pass points the neighbours of a node to their smallest neighbour, first
the larger ones, then the smaller ones.  After a number of passes that grows with
the logarithm of the longest chain, each node is linked to the smallest node of
its component and to nothing else.  Links stay in tables all the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir

#: Links that a task joins up at a time, some 50 MB with what that takes.
LINKS_AT_ONCE = 500_000


def join_up(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked node but the smallest of its component, and that smallest node."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = at[: len(u)], at[len(u) :]
    label = np.arange(len(nodes))
    while len(a := a[apart := label[a] != label[b]]):
        b = b[apart]
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, np.maximum(label[a], label[b]), low)
        while (label[label] != label).any():
            label = label[label]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _joined_up(links: DataFrame, at_once: int) -> DataFrame:
    """Fewer links with the same components, from the links that tasks hold together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= at_once:
                yield done(held)
                held, size = [], 0
        if held:
            yield done(held)

    def done(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        u, v = join_up(table.column("u").to_numpy(), table.column("v").to_numpy())
        return pa.RecordBatch.from_pydict({"u": u, "v": v})

    return links.mapInArrow(run, "u long, v long")


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, of rows (u, v) in both directions."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.join(_smallest(both), "u")
    return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from larger to smaller nodes."""
    joined = links.join(_smallest(links), "u")
    turned = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    kept = joined.select("u", F.col("m").alias("v"))
    return turned.unionByName(kept).where("u > v").distinct()


def components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """Rows (u, v) of every linked node and the smallest node of its component.

    ``links`` has two columns of long ids; the smallest nodes themselves have no
    row.  Links to null or to itself count for nothing.
    """
    spark = links.sparkSession
    a, b = links.columns

    def stored(df: DataFrame) -> DataFrame:
        folder = work_dir(spark, "components")
        df.write.parquet(folder)
        return spark.read.schema("u long, v long").parquet(folder)

    now = stored(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where("u > v")
    )
    if now.count() < at_once:
        return stored(_joined_up(now.coalesce(1), at_once))
    now = stored(_joined_up(now, at_once))
    before = None
    while True:
        state = now.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return now
        before = state
        now = stored(_small_star(_large_star(now)))
