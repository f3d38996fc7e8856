"""The corpus operations applied to the given tables with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import (additive_quality, backoff_lm, decontamination, exact_dedup, language_id, line_dedup, packing,
                           secret_scan, shingle_join, source_mixing, token_alignment, url_filter)
from cellscope.llm.storage import small_batches, stored


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names; the lower-case word vocabulary by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id that chains of near copies lead to."""
    return shingle_join.similarity_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def repeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one of its exact copies that stays."""
    return exact_dedup.exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with small_batches(spark):
        pieces = stored(spark, packing.token_pieces(docs, tokenizer_file()), "token-pieces")
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _remainder(divisor: int):
    """A stable split of the documents: the remainder of their id's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log-probability, learned from six of seven documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = backoff_lm.score_texts(docs, _remainder(7) != 2)
    return scores.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from three of four documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return language_id.identify_languages(docs, _remainder(4) != 2) \
        .select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of two of three documents."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "labels"))
    scores = additive_quality.score_quality(docs, labels, _remainder(3) != 1)
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with what it shares with the benchmark."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return decontamination.find_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def page_text_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's text without the lines that its host repeats."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return line_dedup.drop_boilerplate(pages, line_dedup.visible_text("html"), url_filter.host_of("url"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's credentials: counts by kind, and where they are."""
    found = secret_scan.scan_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *(count(x).alias(f"n_{x}") for x in ("assign", "access", "hex")),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL with its rule and verdict."""
    return url_filter.judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with how well its tokens in two vocabularies match, measured on all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_alignment.score_alignment(token_alignment.aligned_blocks(
        docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes of it."""
    mixed = source_mixing.mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "part")
