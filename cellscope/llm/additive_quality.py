"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text falls into one of a few bins, and the model holds a table
of points per feature and per chosen pair of features. A score is the sum of the
points of a text's bins. The tables are learned by cyclic boosting: shallow trees
on one feature at a time, in turn, each nudging that feature's table; then the
same on the pairs that explain most of what is left. Each table can be read and
plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import sample_share, stored
from cellscope.llm.text_arrays import GROUP_BYTES, utf8_buffers, word_hashes

#: About so many labelled texts teach the model.
TRAINING_TEXTS = 20_000
BINS = 32

#: Share of a text's bytes in each of these groups.
BYTE_GROUPS = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "space": (0x20, 0x09),
    "line_end": (0x0A, 0x0D), "non_ascii": range(0x80, 0x100), "stop": b".,;:", "mark": b"!?", "bar": b"|\\/_=<>{}[]",
    "symbol": b"#$%&*+@^~`",
}
FEATURES = ("log_bytes", *BYTE_GROUPS, "word_bytes", "repeats_last", "repeats_second_last", "distinct_words", "words_per_line")
_GROUPS = np.array([[byte in group for group in BYTE_GROUPS.values()] for byte in range(256)], float)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text, from its whole bytes and words; null is empty."""
    data, offsets = utf8_buffers(texts)
    sizes = np.diff(offsets)
    shares = np.zeros((len(texts), 256))
    for row in range(len(texts)):
        for at in range(offsets[row], offsets[row + 1], GROUP_BYTES):
            shares[row] += np.bincount(data[at:min(at + GROUP_BYTES, offsets[row + 1])], minlength=256)
    lines = shares[:, 0x0A] + 1
    words = np.zeros((len(texts), 5))
    for first, hashes, counts in word_hashes(texts):
        at = 0
        for row, n in enumerate(counts.tolist(), first):
            if n:
                own = hashes[at:at + n]
                words[row] = (sizes[row] / n, (own[1:] == own[:-1]).mean() if n > 1 else 0,
                              (own[2:] == own[:-2]).mean() if n > 2 else 0, len(np.unique(own)) / n, n / lines[row])
            at += n
    return np.column_stack([np.log1p(sizes), shares @ _GROUPS / np.maximum(sizes, 1)[:, None], words])


@dataclass
class AdditiveModel:
    """Points by bin; ``edges`` part each feature's values into bins."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        points = self.base + sum(table[bins[:, k]] for k, table in enumerate(self.tables))
        points = points + sum(table[bins[:, a], bins[:, b]] for (a, b), table in self.pairs.items())
        return 1 / (1 + np.exp(-np.broadcast_to(points, len(features))))


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> tuple[np.ndarray, float]:
    """A tree over one row of bins, grown by the best split of any leaf: its values by bin, and its gain."""
    slopes, weights = np.concatenate([[0], np.cumsum(slope)]), np.concatenate([[0], np.cumsum(weight)])
    worth = lambda a, b: (slopes[b] - slopes[a]) ** 2 / (weights[b] - weights[a] + 1)
    cuts, gained = [0, len(slope)], 0.0
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = worth(a, at) + worth(at, b) - worth(a, b)
                best = max(best, (float(gains.max()), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        gained += best[0]
        cuts = sorted([*cuts, best[1]])
    values = np.zeros(len(slope))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = (slopes[b] - slopes[a]) / (weights[b] - weights[a] + 1)
    return values, gained


def _square(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over a table of bins: the best cut of one feature, then of the other on each side."""
    best = (np.zeros_like(slope), 0.0)
    for turned in (False, True):
        s, w = (slope.T, weight.T) if turned else (slope, weight)
        down = s.cumsum(0).sum(1) ** 2 / (w.cumsum(0).sum(1) + 1) + (s.sum() - s.cumsum(0).sum(1)) ** 2 / (w.sum() - w.cumsum(0).sum(1) + 1)
        cut = int(down[:-1].argmax()) + 1
        values, gained = np.zeros_like(s), 0.0
        for part in (slice(0, cut), slice(cut, None)):
            row, gain = _tree(s[part].sum(0), w[part].sum(0), 2)
            values[part] = row
            gained += gain
        if gained > best[1]:
            best = (values.T if turned else values, gained)
    return best


def learn_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 5) -> AdditiveModel:
    """Boost the tables of single features in turn, then those of the most telling pairs."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T] if len(labels) else \
        [np.empty(0)] * features.shape[1]
    model = AdditiveModel(edges, tables=[np.zeros(len(e) + 1) for e in edges])
    if not len(labels) or labels.min() == labels.max():
        model.base = 0.0 if not len(labels) else float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        return model
    model.base = float(np.log(labels.mean() / (1 - labels.mean())))
    bins, points = model.bins(features), np.full(len(labels), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-points))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            values, _ = _tree(*sums(bins[:, k], len(table)))
            table += rate * values
            points += rate * values[bins[:, k]]
    shapes = {(a, b): (len(model.tables[a]), len(model.tables[b])) for a in range(len(edges)) for b in range(a)}
    flat = lambda a, b: bins[:, a] * shapes[a, b][1] + bins[:, b]
    boost = lambda a, b: _square(*(x.reshape(shapes[a, b]) for x in sums(flat(a, b), shapes[a, b][0] * shapes[a, b][1])))
    telling = sorted(shapes, key=lambda x: -boost(*x)[1])[:pairs]
    model.pairs = {x: np.zeros(shapes[x]) for x in telling}
    for _ in range(rounds // 3):
        for x, table in model.pairs.items():
            values, _ = boost(*x)
            table += rate * values
            points += rate * values.ravel()[flat(*x)]
    return model


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))], ["label", "features"])


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.score(text_features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``(id, score)`` for every row of ``docs``: the chance that its label is 1.

    Learns from about ``training_texts`` rows of ``labels`` (id and a 0/1 label)
    where ``training``, an expression over the id, is true. Only the whole text is
    looked at. Null and empty texts are scored as texts without any byte; with no
    label every score is 0.5. Rows repeating an id are scored each.
    """
    spark = docs.sparkSession
    usable = labels.where(training & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)) \
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = stored(spark, usable.where(sample_share("id", usable.count(), training_texts)), "labelled-sample")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # The sample has a fixed size, so it may always be broadcast.
    rows = texts.join(F.broadcast(picked), "id").select("label", "text") \
        .mapInArrow(_featurize, "label int, features array<double>").toPandas()
    features = np.array(rows["features"].tolist()).reshape(len(rows), len(FEATURES))
    order = np.lexsort((*features.T, rows["label"]))  # the same sums in the same order on every run
    model = spark.sparkContext.broadcast(learn_model(features[order], rows["label"].to_numpy(float)[order]))
    return texts.mapInArrow(_score(model), "id long, score double").withColumnRenamed("id", id_col)
