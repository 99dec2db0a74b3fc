"""Removing boilerplate: lines that many sites have.

How far a line has spread is the number of distinct sites that have it.  That is
estimated by HyperLogLog sketches, one for each line's hash, which tasks make for
their own rows and Spark merges.  Lines whose estimate is too near the threshold
to tell get an exact count.  Everything here is DataFrame expressions.

Lines that occur fewer times than the threshold can't be on that many sites, so
only the others get a sketch.

The lines of a document that many sites have copied as a whole are on many sites
too.  Such copies stay as they are, as otherwise no copy would be left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import free_names, quoted
from ledgerline.session import work_dir

#: A line on so many distinct sites is boilerplate.
LEAST_SITES = 10
#: 2^11 registers: a standard error of 2.3 %.
SKETCH_BITS = 11
STANDARD_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several steps read, so that none computes it again."""
    folder = work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def boilerplate_lines(held: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines on at least ``least_sites`` sites, of rows (line, site)."""
    sketches = held.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    )
    slack = max(1.0, 4 * STANDARD_ERROR * least_sites)
    near = F.abs(F.col("sites") - least_sites) <= slack
    sketches = _stored(sketches.where(F.col("sites") >= least_sites - slack), "line-spread")
    exact = (
        held.join(sketches.where(near).select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= least_sites)
    )
    return sketches.where(~near).select("line").unionByName(exact.select("line"))


def _without_copies(found: DataFrame) -> DataFrame:
    """Rows (doc, removed) of ``found``, but for documents that are copies as a whole.

    ``found`` has the boilerplate lines of documents (doc, line, whole, n), with a
    hash of all lines of the document and their number.
    """
    docs = found.groupBy("doc").agg(
        F.collect_set("line").alias("removed"),
        F.first("whole").alias("whole"),
        F.first("n").alias("n"),
        F.count("*").alias("times"),
    )
    docs = _stored(docs, "removed-lines")
    copied = (
        docs.where(F.size("removed") == F.col("n"))
        .groupBy("whole", "n")
        .agg(F.sum("times").alias("times"))
        # a single line that is boilerplate is in other documents anyway
        .where((F.col("n") == 1) | (F.col("times") > F.col("n")))
    )
    return docs.join(copied, "whole", "left_anti").select("doc", "removed")


def remove_boilerplate(
    df: DataFrame,
    text: str = "text",
    site: str = "source",
    key: str = "doc_id",
    least_sites: int = LEAST_SITES,
) -> DataFrame:
    """Take boilerplate lines out of ``text`` and add ``n_lines`` and ``n_removed``.

    Lines are compared without surrounding spaces; blank ones always stay.  Rows
    without a site count as one site together.  All rows stay, also those with
    null or empty texts, which have no lines.  Rows that share a key are each
    judged by their own lines.  A document with nothing but boilerplate stays as
    it is if others have exactly the same lines, or if it is a single line, and
    becomes empty otherwise.  Columns named ``n_lines`` and ``n_removed`` are
    replaced.
    """
    doc = F.xxhash64(F.col(key), F.col(text))
    filled = F.filter(F.split(F.col(text), "\n"), lambda line: F.trim(line) != "")
    lines = df.select(
        doc.alias("doc"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.array_sort(F.array_distinct(F.transform(filled, _hash))).alias("all"),
    ).select(
        "doc",
        "site",
        F.xxhash64("all").alias("whole"),
        F.size("all").alias("n"),
        F.explode("all").alias("line"),
    )
    frequent = (
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), F.min("site").alias("a"), F.max("site").alias("z"))
        .where((F.col("n") >= least_sites) & ((F.col("a") != F.col("z")) | F.lit(least_sites < 2)))
        .select("line")
    )
    held = _stored(lines.join(_stored(frequent, "frequent-lines"), "line", "left_semi"), "held-lines")
    spread = boilerplate_lines(held.select("line", "site"), least_sites)
    found = held.join(_stored(spread, "boilerplate-lines"), "line", "left_semi")
    own = free_names(df, "doc", "removed", "kept")
    # always by a shuffle: what is removed grows with the documents
    removed = _without_copies(found).toDF(own["doc"], own["removed"]).hint("merge")
    joined = df.withColumn(own["doc"], doc).join(removed, own["doc"], "left")
    parts = F.split(F.col(text), "\n")
    kept = F.filter(
        parts, lambda line: ~F.array_contains(own["removed"], _hash(line)) | (F.trim(line) == "")
    )
    split = joined.withColumn(own["kept"], F.when(F.col(own["removed"]).isNotNull(), kept))
    cleaned = F.col(own["kept"]).isNotNull()
    rest = F.when(cleaned, F.array_join(own["kept"], "\n")).otherwise(F.col(text))
    n_lines = F.when(F.coalesce(F.col(text), F.lit("")) == "", 0).otherwise(F.size(parts))
    columns = [c for c in df.columns if c.lower() not in ("n_lines", "n_removed")]
    return split.select(
        *[rest.alias(c) if c == text else F.col(quoted(c)) for c in columns],
        n_lines.cast("long").alias("n_lines"),
        F.when(cleaned, F.size(parts) - F.size(own["kept"])).otherwise(0).cast("long").alias("n_removed"),
    )
