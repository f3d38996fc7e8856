"""Language-model scores of texts with a weighted backoff automaton.

A state is a run of words already read. An arc adds a word with its log-probability,
and where there is no arc, a failure arc leads to the state of a shorter run. With
``c`` for counts and ``s`` for :data:`STRENGTH`, a word ``w`` after a run ``r`` has the
probability ``(c(r w) + s * p) / (c(r) + s)``, where ``p`` is its probability after the
shorter run. So a failure costs ``s / (c(r) + s)``, and each state's probabilities sum to one.

Every run of the corpus counts, however rare, so the automaton grows with the corpus
and no task holds it. Texts are taken in blocks. A block asks for each of its distinct
runs once; the runs are dealt out by hash, added up over all blocks and sent back. The
block then builds the states and failure arcs that its texts need and follows each text
from left to right, carrying the state. A run that is frequent everywhere costs its task
one entry per block. Runs of one length are handled at a time, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import free_memory
from cellscope.llm.text_arrays import mix, word_hashes

#: How many observations the probability after the shorter run is worth.
STRENGTH = 64.0
#: Tokens of a block, and tokens of the corpus for each task that adds up runs.
BLOCK_TOKENS, PART_TOKENS = 1 << 21, 1 << 21

_U = np.uint64
END = _U(2**64 - 1)  # the token after every text, and the state before its first word
_PIECE = "part int, block long, at int, runs binary, counts binary"
_TEXTS = "block long, words binary, places binary, texts binary"
_SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Integers by byte position, so that bytes which hardly vary take no room."""
    planes = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True) if len(values) else b""


def _unpack(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, np.int64)
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def _blocks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, whether they train, token counts and tokens (each text's words and :data:`END`) of texts with ``least`` tokens or more."""
    held, size = [], 0
    for batch in batches:
        ids, train = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
        for first, words, counts in word_hashes(batch.column(2)):
            rows = slice(first, first + len(counts))
            held.append((ids[rows], train[rows].astype(bool), counts + 1, np.insert(words, np.cumsum(counts), END)))
            size += len(held[-1][3])
            if size >= least:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, train, sizes, tokens in _blocks(batches, BLOCK_TOKENS):
        words, counts = np.unique(tokens[np.repeat(train, sizes)], return_counts=True)
        # The first row also carries the tokens of all texts; it has a null word.
        yield pa.RecordBatch.from_arrays([pa.array([None, *words.view(np.int64).tolist()], pa.int64()),
                                          pa.array(np.concatenate([[len(tokens)], counts]))], ["word", "n"])


def _runs(tokens: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the runs of 1, 2, ... tokens that end at each token, and which of them lie in one text.

    The state before a text is its :data:`END`, which only begins runs. Keys have 56 bits.
    """
    padded = np.concatenate([np.full(order, END), tokens])
    code, fits = mix(tokens), np.ones(len(tokens), bool)
    yield code >> _U(8), fits
    for size in range(2, order + 1):
        at = order - size + 1
        if size > 2:
            fits = fits & (padded[at + 1:at + 1 + len(tokens)] != END)
        code = mix(code * _U(0x100000001B3) + padded[at:at + len(tokens)])
        yield code >> _U(8), fits


def _numbered_blocks(batches: Iterator[pa.RecordBatch], block_tokens: int):
    """Blocks with a number that every reading of the same table gives them."""
    for number, block in enumerate(_blocks(batches, block_tokens)):
        yield TaskContext.get().partitionId() << 32 | number, block
        del block
        free_memory()


def _ask(order: int, parts: int, block_tokens: int):
    """Each block's distinct runs with their counts in training texts, cut by key."""
    bounds = np.array([(k << 56) // parts for k in range(1, parts)], _U)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("at", pa.int32()),
                            ("runs", pa.binary()), ("counts", pa.binary())])
        for block, (_, train, sizes, tokens) in _numbered_blocks(batches, block_tokens):
            trains = np.repeat(train, sizes).astype(_U)
            for size, (keys, fits) in enumerate(_runs(tokens, order)):
                runs = (keys << _U(1) | trains)[fits]
                runs.sort()
                keys = runs >> _U(1)
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
                if not len(starts):
                    continue
                counts, keys = np.add.reduceat((runs & _U(1)).astype(np.int64), starts), keys[starts]
                cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                rows = [(k, block, size * parts + k, _pack(np.diff(keys[a:b], prepend=_U(0))), _pack(counts[a:b]))
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
    return run


def _texts(block_tokens: int):
    """Each block's texts as numbers of its words, frequent words first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (ids, _, sizes, tokens) in _numbered_blocks(batches, block_tokens):
            words, places, often = np.unique(tokens, return_inverse=True, return_counts=True)
            by_count = np.argsort(-often)
            rank = np.empty(len(words), np.int64)
            rank[by_count] = np.arange(len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), *[pa.array([_pack(x)], pa.binary()) for x in (
                    words[by_count], rank[places], np.concatenate([ids, sizes]))]], ["block", "words", "places", "texts"])
    return run


def _answer(parts: int):
    """The counts of a part's runs over all blocks, in each block's order."""
    def run(pieces: pa.Table) -> pa.Table:
        counts = pieces["counts"].to_pylist()
        lengths = pieces["at"].to_numpy() // parts
        for length in set(lengths.tolist()):
            asked = np.flatnonzero(lengths == length).tolist()
            keys = [np.cumsum(_unpack(pieces["runs"][k].as_py())) for k in asked]
            ends = np.cumsum([len(x) for x in keys])
            keys = np.concatenate(keys)
            order = np.argsort(keys)
            keys = keys[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sums = np.add.reduceat(np.concatenate([_unpack(counts[k]) for k in asked])[order], starts)
            found = np.empty(len(keys), np.int64)
            found[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
            for k, part in zip(asked, np.split(found, ends[:-1])):
                counts[k] = _pack(part)
        free_memory()
        return pa.table({"block": pieces["block"], "at": pieces["at"], "counts": pa.array(counts, pa.binary())})
    return run


def _follow(order: int, parts: int, total: int):
    """Scores of a block's texts from the counts of its runs."""
    def run(answers: pa.Table, block: pa.Table) -> pa.Table:
        answers = answers.sort_by("at")
        lengths = answers["at"].to_numpy() // parts
        words, places, texts = (_unpack(block[x][0].as_py()) for x in ("words", "places", "texts"))
        ids, sizes = np.split(texts, 2)
        starts = np.cumsum(sizes) - sizes
        for length, (keys, fits) in enumerate(_runs(words.view(_U)[places], order)):
            pieces = [_unpack(answers["counts"][k].as_py()) for k in np.flatnonzero(lengths == length).tolist()]
            _, at = np.unique(keys[fits], return_inverse=True)
            n = np.concatenate(pieces)[at] if pieces else np.empty(0, np.int64)
            if not length:
                chance = (n + 1) / total
                base = np.add.reduceat(np.log10(chance), starts)
                known = np.add.reduceat((n > 0).astype(np.int64), starts)
                state = n
                continue
            # The run before a token ends one place earlier; before the first text it is the END that also ends the block.
            before = np.roll(state, 1)[fits]
            chance[fits] = (n + STRENGTH * chance[fits]) / (before + STRENGTH)
            state = np.zeros(len(places), np.int64)
            state[fits] = n
        score = np.add.reduceat(np.log10(chance), starts)
        free_memory()
        return pa.table([pa.array(x) for x in (ids, sizes, known, base, score)],
                        names=["id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, training: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Tokens are the words of the whole text (A-Z as a-z) and one end. ``score`` is
    the automaton's log10 probability of the text, learned from the rows where
    ``training`` is true. ``base_score`` sums ``log10((c + 1) / (N + V + 1))``, with
    the token's count ``c``, all ``N`` and the ``V`` distinct training tokens; it is
    also the automaton's lowest level. A null or empty text is its end alone. Rows
    repeating an id are scored each. With no training row every token is unknown, and an
    empty table gives an empty one. ``docs`` should be a stored table: its texts are read
    again for scoring, in the same order.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    words = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    is_word = F.col("word").isNotNull()
    tokens, distinct, size = (x or 0 for x in words.agg(F.sum(F.when(is_word, F.col("n"))), F.count("word"), F.sum(F.when(~is_word, F.col("n")))).first())
    parts = size // PART_TOKENS + 1
    answers = texts.mapInArrow(_ask(order, parts, BLOCK_TOKENS), _PIECE).groupBy("part") \
        .applyInArrow(_answer(parts), "block long, at int, counts binary").withColumnRenamed("block", "to")
    return answers.groupBy("to").cogroup(texts.mapInArrow(_texts(BLOCK_TOKENS), _TEXTS).groupBy("block")) \
        .applyInArrow(_follow(order, parts, tokens + distinct + 1), _SCORES) \
        .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
