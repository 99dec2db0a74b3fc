"""From raw documents to token ids, in five stages.

Each stage reads what the one before it kept, and its result is stored before
the next one starts:

1. ``language``: documents whose language can't be told are dropped;
2. ``lines``: lines that many sites have are taken out;
3. ``near_copies``: of each group of near copies one document stays;
4. ``benchmark``: documents with passages of the benchmark are dropped;
5. ``tokens``: texts become token ids, and the text is what the ids decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    languages,
    line_dedup,
)
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_table

#: Near copies share so many percent of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    known = languages.learn_languages(docs.where(~languages.held_out(F.col("doc_id"))))
    return languages.identify_language(docs, known).where("reliable").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    # rows without an id go by their text, with keys that are larger than usual ids
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), by_text))
    groups = jaccard_join.group_similar(keyed, "_key", shingle=COPY_WORDS, percent=COPY_PERCENT)
    copies = groups.where("component_id != _key").select("_key")
    kept = keyed.join(copies, "_key", "left_anti")
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key")
    if not repeated.isEmpty():
        one_each = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
        kept = kept.join(repeated, "_key", "left_anti").unionByName(one_each)
    return kept.select(docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    found = decontamination.find_benchmark(docs, read_table(spark, source_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    coded = byte_bpe.encode_texts(docs, ranks)
    return coded.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("language", language),
    ("lines", lines),
    ("near_copies", near_copies),
    ("benchmark", benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
