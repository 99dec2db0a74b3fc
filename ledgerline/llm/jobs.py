"""Jobs over one folder of Parquet tables: documents, pages, labels, benchmark."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    fragment_bpe,
    jaccard_join,
    languages,
    licenses,
    line_dedup,
    page_text,
    ranked_search,
    secret_scan,
    toxicity,
    vector_codes,
)
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_table


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's BPE ids and the text they decode to, as digests."""
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_texts(docs, ranks)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    found = decontamination.find_benchmark(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan_secrets(read_table(spark, source_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        places = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.concat_ws(",", places)

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a fifth of them isn't learnt from."""
    docs = read_table(spark, source_dir, "documents")
    known = languages.learn_languages(docs.where(~languages.held_out(F.col("doc_id"))))
    found = languages.identify_language(docs.select("doc_id", "text"), known)
    return found.select(
        "doc_id",
        languages.held_out(F.col("doc_id")).alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "reliable",
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and the next document."""
    return fingerprints.compare_neighbours(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_text(read_table(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents, one row each."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select("doc_id", F.inline("licenses"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic; a fifth of them isn't learnt from."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    held_out = languages.held_out(F.col("doc_id"))
    learnt = toxicity.learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, learnt)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def boilerplate_free(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that many sources have."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return jaccard_join.group_similar(read_table(spark, source_dir, "documents"))


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    index = ranked_search.build_index(read_table(spark, source_dir, "documents"))
    return ranked_search.search(index, read_table(spark, source_dir, "benchmark"))


def fragment_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's ids by the tokenizer file and the text they decode to, as digests."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return fragment_bpe.encode_texts(docs, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and the codebooks."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn_codebooks(vectors)
    folder = work_dir(spark, "vector-codes")
    vector_codes.encode_vectors(vectors, books).drop("embedding").write.parquet(folder)
    coded = spark.read.parquet(folder)
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digits = ",".join(map(str, books.reshape(-1).tolist())).encode()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(digits).hexdigest()).alias("codebooks_sha256"),
    )
