"""Exact removal of repeated texts with composable polynomial fingerprints.

A text's bytes are the coefficients of a polynomial, evaluated at a fixed point
modulo two primes. Chunks are hashed on their own and combine by shifting the
later value by the length before it, so no text is ever hashed as a whole. Equal
fingerprints only nominate copies: their texts are then compared chunk by chunk,
and those that differ are grouped again until every group holds one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import copies_for, free_memory, small_or_shuffled, stored, without

CHUNK_BYTES = 1 << 20
PRIMES = (2147483647, 2147483629)
POINTS = (1103515245, 1597334677)


def _powers(point: int, prime: int, n: int) -> np.ndarray:
    """``point ** 0 .. point ** (n - 1)`` modulo ``prime``, by doubling."""
    out = np.ones(n, np.int64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = out[:more] * pow(point, have, prime) % prime
        have += more
    return out


def _fingerprints(primes: tuple[int, int], chunk_bytes: int):
    """Combine the chunk hashes of each text; its chunks follow each other in the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [_powers(x, p, chunk_bytes) for x, p in zip(POINTS, primes)]
        length, state, shift = 0, [0, 0], [1, 1]
        for batch in batches:
            ended, out = [], []
            for row, (last, chunk) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3))):
                data = np.frombuffer(chunk.as_buffer() or b"", np.uint8) if chunk.is_valid else np.empty(0, np.uint8)
                for k, prime in enumerate(primes):
                    value = int(np.dot(data, powers[k][:len(data)])) % prime
                    state[k] = (state[k] + shift[k] * value) % prime
                    if not last:
                        shift[k] = shift[k] * pow(POINTS[k], len(data), prime) % prime
                length += len(data)
                if last:
                    ended.append(row)
                    out.append((length, *state))
                    length, state, shift = 0, [0, 0], [1, 1]
            if ended:
                rows = pa.array(ended)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(x, pa.int64()) for x in zip(*out))],
                    ["id", "sha256", "n_bytes", "hash_a", "hash_b"])
        del powers
        free_memory()
    return run


def _chunks(text: str, chunk_bytes: int):
    """A text column as an array of ``(last, chunk)``; an empty text has one empty chunk."""
    raw = F.col(text).cast("binary")
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / chunk_bytes).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("chunk_no"), (i == last).alias("last"), F.substring(raw, i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("chunk")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 primes: tuple[int, int] = PRIMES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when identical byte for byte; null counts as empty. Of equal
    texts the one with the largest id stays. Rows are told apart by their id, so
    rows repeating both id and text are all marked alike; a row without id is
    never kept nor counted as another's copy. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunked = docs.select("id", F.sha2("text", 256).alias("sha256"), F.inline(_chunks("text", chunk_bytes)))
    prints = stored(spark, chunked.select("id", "sha256", "last", "chunk").mapInArrow(
        _fingerprints(primes, chunk_bytes), "id long, sha256 string, n_bytes long, hash_a long, hash_b long"), "fingerprints")

    key = ["n_bytes", "hash_a", "hash_b"]
    pending, settled = prints.where("id is not null").select("id", *key), None
    while True:
        groups = pending.groupBy(*key).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        nominated = stored(spark, pending.join(groups, key).where("id != keep_id").select("id", "keep_id", *key), "nominated")
        equal = _equal_texts(docs, nominated, chunk_bytes)
        judged = stored(spark, nominated.join(equal, ["id", "keep_id"], "left")
                        .withColumn("same", F.coalesce("same", F.lit(False))), "judged")
        copies = judged.where("same").select("id", "keep_id")
        settled = copies if settled is None else settled.unionByName(copies)
        pending = judged.where("not same").select("id", *key)
        if pending.isEmpty():
            break
    sizes = settled.groupBy("keep_id").agg((F.count(F.lit(1)) + 1).alias("_size"))
    return prints.select("id", "sha256").join(settled.distinct(), "id", "left") \
        .withColumn("keep_id", F.coalesce("keep_id", "id")).join(sizes, "keep_id", "left") \
        .select(F.col("id").alias(id_col), "keep_id", F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), F.col("sha256").alias("text_sha256"))


def _equal_texts(docs: DataFrame, nominated: DataFrame, chunk_bytes: int) -> DataFrame:
    """Whether each nominated text equals that of its ``keep_id``, chunk by chunk."""
    counts = nominated.groupBy("keep_id").agg(F.count(F.lit(1)).alias("_n"))
    copies = counts.select("keep_id", copies_for("_n").alias("_copies"))
    members = nominated.join(copies, "keep_id").select(
        "id", "keep_id", F.pmod(F.xxhash64("id"), F.col("_copies")).cast("int").alias("copy"), F.lit(True).alias("member"))
    kept = copies.select(F.col("keep_id").alias("id"), "keep_id",
                         F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy"), F.lit(False).alias("member"))
    wanted = small_or_shuffled(stored(docs.sparkSession, members.unionByName(kept), "texts-to-compare"))
    chunks = docs.join(wanted, "id").select("id", "keep_id", "copy", "member", F.inline(_chunks("text", chunk_bytes)))
    on = ["keep_id", "copy", "chunk_no"]
    ours = chunks.where("member").select("id", *on, F.col("chunk").alias("_ours"))
    theirs = chunks.where("not member").select(*on, F.col("chunk").alias("_theirs")).dropDuplicates(on)
    return ours.join(theirs, on).groupBy("id", "keep_id").agg(F.bool_and(F.expr("_ours = _theirs")).alias("same"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every distinct text, all columns kept.

    Of rows that repeat both id and text, any one stays. Rows without id stay.
    """
    copies = exact_copies(docs, id_col, text_col).where(F.col(id_col) != F.col("keep_id"))
    left = without(docs, copies, id_col)
    repeated = stored(docs.sparkSession, docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
                      .select(id_col), "repeated-ids")
    if repeated.isEmpty():
        return left
    return without(left, repeated, id_col).unionByName(
        left.join(small_or_shuffled(repeated), id_col, "left_semi").dropDuplicates([id_col, text_col]))
