"""Language identification by sparse multinomial logistic regression.

A text is the TF-IDF vector of its hashed character n-grams. Document
frequencies come from all texts that may be learned from; the weights are
learned on a bounded sample of them with the follow-the-regularised-leader rule,
whose elastic-net penalty leaves most weights at zero. A temperature fitted on
part of the sample makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import free_memory, sample_share, sum_counts

#: About so many labelled texts, in all languages together, teach the weights.
TRAINING_TEXTS = 4000
FEATURES = 1 << 15
N_GRAMS = (1, 2, 3)
#: Places at which n-grams are taken to begin at once, which bounds the memory for a long text.
PART = 1 << 18

UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole text, and how often each occurs."""
    total = np.zeros(FEATURES, np.int64)
    text = text.lower()
    for at in range(0, len(text), PART):
        part = np.frombuffer(text[at:at + PART + max(N_GRAMS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        for n in N_GRAMS:
            codes = part[:PART + n - 1]
            if len(codes) >= n:
                mixed = np.full(len(codes) - n + 1, n, np.uint32)
                for k in range(n):
                    mixed = (mixed ^ codes[k:len(codes) - n + 1 + k]) * _FACTORS[k]
                total += np.bincount((mixed >> 17).astype(np.int64), minlength=FEATURES)
    at = np.flatnonzero(total)
    return at, total[at]


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FEATURES + 1, np.int64)  # the last counts texts
    for batch in batches:
        for text in batch.column(0):
            if text := text.as_py():
                counts[gram_counts(text)[0]] += 1
                counts[-1] += 1
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, counts = gram_counts(text)
    weights = np.sqrt(counts) * idf[at]
    return at, weights / max(np.sqrt((weights * weights).sum()), 1e-12)


def _vectors(idf):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_vector(x, idf.value) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a.astype(np.int32).tobytes() for a, _ in found], pa.binary()),
                 pa.array([w.astype(np.float32).tobytes() for _, w in found], pa.binary())], ["lang", "at", "weights"])
    return run


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def learn_weights(examples: list[tuple[int, np.ndarray, np.ndarray]], classes: int, passes: int = 3, rate: float = 0.5,
                  l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Follow the regularised leader over ``(class, places, values)`` examples; features by classes."""
    lead, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at):
        z = lead[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for label, at, values in examples:
            now = weights(at)
            error = _softmax(values @ now)
            error[label] -= 1
            step = values[:, None] * error
            lead[at] += step - (np.sqrt(squares[at] + step * step) - np.sqrt(squares[at])) / rate * now
            squares[at] += step * step
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """What to divide scores by so that their softmax is most likely on held-back examples."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 5, 60)
    return float(min(tried, key=lambda t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-9).mean()))


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, weights, languages, temperature = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if not languages or not _has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at, values = _vector(text, idf)
                chances = _softmax(values @ weights[at] / temperature)
                names.append(languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])
        free_memory()
    return run


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``(id, lang_pred, score)`` for every row of ``docs``.

    Learns from the text and language of rows where ``training`` is true and the
    language isn't null; about ``training_texts`` of them, evenly over languages,
    teach the weights. ``lang_pred`` is a learned language, or ``und`` with score 0
    if the text is null or has no letter, or if there was nothing to learn from.
    Rows repeating an id are predicted each.
    """
    spark = docs.sparkSession
    labelled = docs.where(training & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {x.lang: x["count"] for x in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    frequencies = sum_counts(labelled.select("text").mapInArrow(_document_frequencies, "at long, n long"), FEATURES + 1)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    picked = F.lit(False)
    for lang, n in sizes.items():
        picked |= (F.col("lang") == lang) & sample_share("id", n, training_texts // len(languages))
    rows = labelled.where(picked & F.col("text").rlike(r"\p{L}")).select("lang", "text") \
        .mapInArrow(_vectors(spark.sparkContext.broadcast(idf)), "lang string, at binary, weights binary").collect()
    examples = [(languages.index(x.lang), np.frombuffer(x.at, np.int32), np.frombuffer(x.weights, np.float32).astype(float))
                for x in rows]
    examples = [examples[k] for k in np.random.default_rng(7).permutation(len(examples))]
    held, taught = examples[::5], [x for k, x in enumerate(examples) if k % 5]
    weights = learn_weights(taught, max(len(languages), 1))
    scores = np.array([values @ weights[at] for _, at, values in held])
    temperature = fit_temperature(scores, np.array([x[0] for x in held], int))
    model = spark.sparkContext.broadcast((idf, weights, languages, temperature))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_predict(model), "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
