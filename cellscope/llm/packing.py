"""Packing of tokenized documents into sequences of one length, by bulk best fit.

Pieces and the gaps of open sequences are whole numbers of tokens, so pieces of
one length are interchangeable and so are gaps of one size. Best fit therefore
runs in bulk: from the longest pieces down, all pieces of a length move at once
into the smallest gaps that take them (the successors of their length), the gaps
shrink, and the next length follows. Which piece gets which gap is settled by
rank: the k-th piece of a length takes the k-th place. The sweep sees only counts
per length, at most as many as a sequence has tokens, whatever the table's size;
counting, ranking and placing the pieces run as distributed joins and windows.
The result equals best-fit decreasing over single pieces.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import CACHES, free_memory

#: Pieces ranked in one task.
RANKED_TOGETHER = 100_000
#: Words whose ids a Python worker remembers, at about 200 bytes each.
REMEMBERED_WORDS = 300_000

PIECES = "id long, piece int, start long, length long, ids binary"
#: Latin letters, which the vocabulary's rules neither part nor change but for case, and the marks after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_encoders: dict[str, WordEncoder] = {}
CACHES.append(_encoders.clear)


class WordEncoder:
    """Token ids of texts, as 32-bit little-endian numbers, with each distinct word tokenized once.

    For vocabularies that fold case, split at spaces and between letters and
    punctuation, and work on bytes. Plain words go straight to the merge rules;
    all others take the tokenizer's whole way.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_of = {x: letters.pre_tokenize_str(chr(x))[0][0] for x in (*range(0x61, 0x7B), *range(0xDF, 0x100))}

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain[2]:
            return self._known_word(plain[1].lower()) + self._known_word(plain[2])
        elif (lower := word.lower()) != word:
            return self._known_word(lower)
        else:
            ids = [x.id for x in self.model.tokenize(word if word.isascii() else word.translate(self.bytes_of))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _known_word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._word(word)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        rows = [x.replace("\n", " ").split(" ") for x in texts]
        words = set(chain.from_iterable(rows))
        for word in words.difference(self.known):
            self._known_word(word)
        ids = [b"".join(map(self.known.__getitem__, row)) for row in rows]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {word: self.known[word] for word in words}  # frequent words are among the latest
        return ids


def _cut(tokenizer_path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder, end = _encoders[tokenizer_path], np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                out: list[tuple] = []
                for id_, ids in zip(batch.column(0).to_pylist(), encoder.encode(pc.fill_null(batch.column(1), "").to_pylist())):
                    ids += end
                    out += [(id_, k, k * length, len(part := ids[4 * k * length:4 * (k + 1) * length]) // 4, part)
                            for k in range(-(-len(ids) // (4 * length)))]
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["id", "piece", "start", "length", "ids"])
        encoder.known.clear()
        free_memory(caches=False)  # the tokenizer itself serves the next task
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids)``: the token ids of every text and ``end_id`` after them.

    Only documents of more than ``length`` ids are cut, every ``length`` ids;
    ``start`` counts the document's ids before a piece. ``ids`` holds 32-bit
    little-endian numbers. A null or empty text is one piece with ``end_id``
    alone. Rows repeating an id give their own pieces. ``tokenizer_path`` must be
    readable on every executor; :class:`WordEncoder` says which vocabularies it suits.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_cut(tokenizer_path, length, end_id), PIECES).withColumnRenamed("id", id_col)


def best_fit(counts: dict[int, int], length: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Places for all pieces of each length, and the number of sequences.

    A place ``(length, first rank, last rank, first sequence, per sequence,
    offset)`` puts consecutive ranks of a length into consecutive sequences,
    ``per sequence`` of them one after the other from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> (first sequence, how many)
    open_gaps = np.zeros(length + 1, bool)
    places, sequences = [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            fitting = np.flatnonzero(open_gaps[size:])
            if not len(fitting):
                per = length // size
                gaps[length].append((sequences, -(-left // per)))
                sequences += -(-left // per)
                open_gaps[length] = True
                continue
            gap = size + int(fitting[0])
            first, many = gaps[gap].pop()
            per = gap // size
            if left < per:
                per, taken = left, 1
            else:
                taken = min(many, left // per)
            if taken < many:
                gaps[gap].append((first + taken, many - taken))
            open_gaps[gap] = bool(gaps[gap])
            places.append((size, rank, rank + taken * per - 1, first, per, length - gap))
            rank, left = rank + taken * per, left - taken * per
            if rest := gap - per * size:
                gaps[rest].append((first, taken))
                open_gaps[rest] = True
    return places, sequences


def pack(pieces: DataFrame, length: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens.

    The pieces of a sequence lie gapless from 0 on. Ties between pieces of one
    length go by id and piece number; repeated rows each get their own place.
    All other columns are kept. ``pieces`` should be a stored table: it is read
    twice and must not change in between.
    """
    spark = pieces.sparkSession
    counts = {x.length: x["count"] for x in pieces.groupBy("length").count().collect()}  # at most `length` rows
    places, _ = best_fit(counts, length)
    slots = spark.createDataFrame([(k, -(-n // RANKED_TOGETHER)) for k, n in counts.items()], "length long, _slots int")
    dealt = pieces.join(F.broadcast(slots), "length").withColumn(
        "_slot", F.pmod(F.xxhash64(id_col, "piece"), F.col("_slots")).cast("int"))
    before = dealt.groupBy("length", "_slot").count().selectExpr(
        "length", "_slot", "sum(count) over (partition by length order by _slot) - count as _before")
    ranked = dealt.selectExpr("*", f"row_number() over (partition by length, _slot order by `{id_col}`, piece) - 1 as _at") \
        .join(before, ["length", "_slot"]).withColumn("_rank", F.col("_at") + F.col("_before"))
    table = spark.createDataFrame(places, "length long, _from long, _to long, _first long, _per long, _offset long")
    return ranked.join(F.broadcast(table), "length").where("_rank between _from and _to").select(
        *pieces.columns, F.expr("_first + (_rank - _from) div _per").alias("sequence_id"),
        F.expr("_offset + (_rank - _from) % _per * length").alias("offset"))
