"""From raw documents to packed training sequences.

Each stage gets the documents that the one before kept, as a table that has been
written and read back, and returns them with the same columns; the last returns
the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import decontamination, exact_dedup, language_id, packing, shingle_join
from cellscope.llm.queries import tokenizer_file
from cellscope.llm.storage import small_batches, stored, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: list[str] | None = None) -> DataFrame:
    """Keep documents in the given languages, by default in any that the labels know.
    Null texts and texts without any letter have no language."""
    wanted = F.col("lang_pred") != language_id.UNKNOWN if languages is None else F.col("lang_pred").isin(languages)
    with small_batches(spark):
        found = language_id.identify_languages(docs, F.lit(True))
        return without(docs, found.where(~wanted), "doc_id")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each distinct text."""
    with small_batches(spark):
        return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    with small_batches(spark):
        classes = shingle_join.similarity_classes(docs)
        return without(docs, classes.where("doc_id != component_id"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.where(decontamination.is_contaminated()), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    with small_batches(spark):
        pieces = stored(spark, packing.token_pieces(docs, tokenizer_file()), "token-pieces")
    return packing.pack(pieces)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
