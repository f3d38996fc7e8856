"""Hard negatives: vectors of another class that score almost as high as true matches.

For every anchor the best rows of its own label are its positives, and for each
positive the best rows of other labels within a band below its score are
returned. All scores are exact inner products of whole numbers; one-bit codes
only decide which pairs need one.

A vector is turned by a fixed random rotation and described by the signs of its
components and by its alignment with them (the inner product of vector and
signs). What the signs leave over is turned again and described in the same way,
several times, each time shrinking by two fifths. An anchor, turned alike and
cut into binary digits, is then compared with the codes by counting bits. That
estimates the inner product, and the length of what the codes leave over bounds
the error (Cauchy-Schwarz). A pair is dropped only if its whole interval lies
where it cannot matter, so no result is lost.

Anchors are taken in blocks of bounded size, each compared with all rows where
they lie; a task passes on the best few rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellscope.llm.storage import stored

#: Sign codes that describe a vector, one after the other, and binary digits of an anchor's components.
CODES = 6
DIGITS = 8
#: Anchors compared with all rows in one pass, on average, and rows compared at once.
BLOCK_ANCHORS = 1024
BLOCK_ROWS = 2048
#: Whole components up to this size keep every score within 64 bits; vectors with larger ones take no part.
LARGEST = 1 << 24
#: Room for rounding in the bounds; scores are whole numbers.
SLACK = 0.25

CODED = "id long, label long, vector binary, codes binary, alignments binary, left double"


def rotations(width: int) -> np.ndarray:
    """A random rotation for each code, the same in every run."""
    rnd = np.random.default_rng(7)
    return np.stack([np.linalg.qr(rnd.standard_normal((width, width)))[0] for _ in range(CODES)])


def encode(vectors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes as 64-bit words, alignments, and the length of what is left over, of each row."""
    rest, codes, alignments = vectors, [], []
    for turn in turns:
        rest = rest @ turn
        signs = rest >= 0
        unit = np.where(signs, 1.0, -1.0) / np.sqrt(len(turn))
        alignment = np.einsum("ij,ij->i", rest, unit)
        rest = rest - alignment[:, None] * unit
        codes.append(np.packbits(signs, axis=1).view(np.uint64))
        alignments.append(alignment)
    return np.stack(codes, 1), np.stack(alignments, 1), np.linalg.norm(rest, axis=1)


class Vectors:
    """Whole vectors with their codes, as numpy arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, width: int) -> None:
        n = batch.num_rows
        column = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
        self.id, self.label = (batch.column(x).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch)
                               else batch.column(x).to_numpy() for x in ("id", "label"))
        self.vector = column("vector", "<i4").reshape(n, width).astype(np.int64)
        self.codes = column("codes", "<u8").reshape(n, CODES, width // 64)
        self.alignments = column("alignments", "<f8").reshape(n, CODES)
        self.left = np.asarray(batch.column("left").to_pylist(), float)
        self.size = np.linalg.norm(self.vector.astype(float), axis=1)

    def take(self, at) -> Vectors:
        part = object.__new__(Vectors)
        part.__dict__ = {name: value[at] for name, value in self.__dict__.items()}
        return part


def intervals(rows: Vectors, anchors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of all rows with all anchors."""
    width = len(turns[0])
    turned = anchors.astype(float)
    estimate = np.zeros((len(rows.id), len(anchors)))
    sizes = np.linalg.norm(turned, axis=1)
    error = np.outer(rows.left, sizes) + SLACK + 1e-9 * np.outer(rows.size, sizes)
    for code, turn in enumerate(turns):
        turned = turned @ turn
        largest = np.abs(turned).max(axis=1, initial=0)
        step = np.maximum(largest, 1e-9) * 2 / (2 ** DIGITS - 1)
        whole = np.rint((turned + largest[:, None]) / step[:, None]).astype(np.int64)
        missed = np.linalg.norm(turned - (whole * step[:, None] - largest[:, None]), axis=1)
        bits = rows.codes[:, code]
        positive = np.zeros(estimate.shape, np.int32)  # components of the anchor where the row has a positive sign
        for digit in range(DIGITS):
            plane = np.packbits((whole >> digit & 1).astype(bool), axis=1).view(np.uint64)
            for word in range(width // 64):
                positive += np.bitwise_count(bits[:, word, None] & plane[None, :, word]).astype(np.int32) << digit
        signs = 2 * np.bitwise_count(bits).sum(axis=1, dtype=np.int64) - width
        alignment = rows.alignments[:, code, None] / np.sqrt(width)
        estimate += alignment * ((2 * positive - whole.sum(axis=1)) * step - np.outer(signs, largest))
        error += np.outer(np.abs(rows.alignments[:, code]), missed)
    return estimate - error, estimate + error


def _best(group: np.ndarray, score: np.ndarray, id_: np.ndarray, count: int) -> np.ndarray:
    """Where the first ``count`` rows of each group are, by falling score, then id."""
    order = np.lexsort((id_, -score, group))
    starts = np.r_[True, group[order][1:] != group[order][:-1]] if len(order) else np.zeros(0, bool)
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    return order[place < count]


def _kth(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count``-th largest value of each column; minus infinity if there are fewer."""
    return np.partition(values, -count, axis=0)[-count] if len(values) >= count else np.full(values.shape[1], -np.inf)


def _search(anchors: pa.Table, turns: np.ndarray, count: int, same_label: bool):
    """Each anchor's best ``count`` rows of a task, within the anchor's band of scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(turns[0])
        wanted = Vectors(anchors, width)
        numbers, low, high = (anchors.column(x).to_numpy() for x in ("number", "low", "high"))
        # An anchor has a line for each of its bands; the estimates are made once for all.
        _, first, line = np.unique(wanted.id, return_index=True, return_inverse=True)
        unique = wanted.take(first)
        found = [np.zeros(0, np.int64)] * 3
        floor = np.full(len(numbers), -np.inf)
        for batch in batches:
            every = Vectors(batch, width)
            for at in range(0, len(every.id), BLOCK_ROWS):
                rows = every.take(slice(at, at + BLOCK_ROWS))
                below, above = intervals(rows, unique.vector, turns)
                allowed = (rows.label[:, None] == unique.label) == same_label
                allowed &= rows.id[:, None] != unique.id
                below[~allowed] = above[~allowed] = -np.inf
                parts = [found]
                for lines in np.array_split(np.arange(len(numbers)), -(-len(numbers) // BLOCK_ANCHORS)):
                    lower, upper = below[:, line[lines]], above[:, line[lines]]
                    sure = np.where((lower >= low[lines]) & (upper <= high[lines]), lower, -np.inf)
                    least = np.maximum(np.maximum(_kth(sure, count), floor[lines]), low[lines])
                    row, to = np.nonzero((upper >= least) & (lower <= high[lines]) & (upper > -np.inf))
                    score = np.einsum("ij,ij->i", rows.vector[row], unique.vector[line[lines[to]]])
                    inside = (score >= low[lines[to]]) & (score <= high[lines[to]])
                    parts.append([lines[to][inside], score[inside], rows.id[row[inside]]])
                found = [np.concatenate(x) for x in zip(*parts)]
                best = _best(*found, count)
                found = [x[best] for x in found]
                full = np.bincount(found[0], minlength=len(numbers)) >= count
                lowest = np.full(len(numbers), np.inf)
                np.minimum.at(lowest, found[0], found[1].astype(float))
                floor = np.where(full, lowest, -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[found[0]], pa.int64()), pa.array(found[1]), pa.array(found[2])],
                                         ["number", "score", "id"])
    return run


def _code(turns: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(turns[0])
        for batch in batches:
            lists = batch.column(2)
            whole = np.zeros((len(batch), width), np.int64)
            lengths = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), lengths)
            column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            whole[row, column] = lists.flatten().to_numpy()
            codes, alignments, left = encode(whole.astype(float), turns)
            packed = [pa.array([x.tobytes() for x in y], pa.binary())
                      for y in (whole.astype("<i4"), codes.astype("<u8"), alignments.astype("<f8"))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *packed, pa.array(left)],
                                             ["id", "label", "vector", "codes", "alignments", "left"])
    return run


def coded_vectors(rows: DataFrame, scale: float = 256.0) -> tuple[DataFrame, np.ndarray]:
    """A stored table of ``(id, label, vector)`` rows with whole components
    ``floor(scale * x)`` and their codes, and the rotations of the codes.

    Rows with a null id, label or vector, or a component that is null, not finite
    or too large take no part. Shorter vectors are filled up with zeros.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(usable)
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    turns = rotations(-(-max(longest, 1) // 64) * 64)
    coded = usable.select(F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector")) \
        .mapInArrow(_code(turns), CODED)
    return stored(rows.sparkSession, coded, "coded-vectors"), turns


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: float = 256.0) -> DataFrame:
    """Hard negatives of the rows that meet ``is_anchor``, a condition on ``id``.

    ``rows`` has ``id``, ``label`` and ``vector``. The score of two rows is the inner
    product of their whole components ``floor(scale * x)``; higher scores come
    first, ties by smaller id. An anchor's positives are its first ``positives``
    other rows of its label. For each of them the first ``negatives`` rows of
    other labels are returned whose score is between ``least`` and ``most`` percent
    of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    :func:`coded_vectors` says which rows take part. Ids should be distinct: of
    anchor rows that repeat an id one counts, as candidates all do. An anchor
    without positives, or a positive without rows in its band, gives no row;
    neither does an empty table.
    """
    spark = rows.sparkSession
    coded, turns = coded_vectors(rows, scale)
    anchors = coded.where(is_anchor)
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    results = []
    for block in range(blocks):
        # About BLOCK_ANCHORS rows, which every task needs.
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        results.append(_mine_block(coded, table, turns, positives, negatives, least, most))
    found = reduce(DataFrame.unionByName, results)
    return stored(spark, found, "hard-negatives") if blocks > 1 else found


def _mine_block(coded: DataFrame, anchors: pa.Table, turns: np.ndarray, positives: int, negatives: int, least: int,
                most: int) -> DataFrame:
    spark = coded.sparkSession
    n = anchors.num_rows
    search = lambda table, count, same: _ranked(coded.mapInArrow(
        _search(table, turns, count, same), "number long, score long, id long"), count)
    everything = anchors.append_column("number", pa.array(range(n), pa.int64())) \
        .append_column("low", pa.array(np.full(n, -np.inf))).append_column("high", pa.array(np.full(n, np.inf)))
    matches = search(everything, positives, True).orderBy("number", "rank").toArrow()  # at most `positives` an anchor
    number, score = matches.column("number").to_numpy(), matches.column("score").to_numpy()
    bands = anchors.take(pa.array(number)) \
        .append_column("number", pa.array(range(len(number)), pa.int64())) \
        .append_column("low", pa.array(np.ceil(least * score / 100))).append_column("high", pa.array(np.floor(most * score / 100)))
    pairs = spark.createDataFrame(pa.table({
        "number": bands.column("number"), "anchor_id": bands.column("id"), "positive_id": matches.column("id"),
        "positive_score": matches.column("score")}))
    return search(bands, negatives, False).join(F.broadcast(pairs), "number").select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
