"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Tokens of both tokenizers that overlap in a text are linked. How often two ids
are linked in the corpus tells which id of one vocabulary stands for an id of
the other, for example to start a new model from another one's embeddings.

The counts come from an inverted index. Documents are taken in blocks; for each
pair of ids a block has the bitmap of the documents that link the pair, and
further bitmaps, one per binary digit, for how often they do. A bitmap is
stored as positions while few documents are in it, else as bits. Counting
bits gives a pair's documents and links. Only these counts travel to be summed
over the corpus; the sums go back to the blocks, where the bitmaps hand them on
to the documents. A pair that is in every document therefore costs one small
row a block.

Both tokenizers are byte-exact and join no letters across a space, so texts are
cut before spaces, and each worker tokenizes a word that it remembers only once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import free_memory, stored

#: Documents of a block, and the characters that end a block early.
BLOCK_DOCUMENTS = 2048
BLOCK_CHARACTERS = 8_000_000
#: Words whose alignment a Python worker remembers.
REMEMBERED_WORDS = 450_000
#: A bitmap is stored as bits once one in so many of a block's documents is in it.
DENSE = 16

STATS = ("n_a", "n_b", "n_groups", "n_links")
DOCS = pa.struct([("id", pa.int64()), *[(x, pa.int64()) for x in STATS], ("groups_sha256", pa.string())])
BLOCKS = pa.schema([("block", pa.int64()), ("docs", pa.list_(DOCS)), ("pairs", pa.list_(pa.int64())),
                    ("documents", pa.list_(pa.int64())), ("links", pa.list_(pa.int64())),
                    ("postings", pa.list_(pa.binary()))])
BLOCKS_SQL = ("block long, docs array<struct<id long, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string>>, pairs array<long>, documents array<long>, links array<long>, postings array<binary>")

#: Where a byte-level vocabulary cuts a text before it merges bytes: endings after an apostrophe,
#: letters, numbers and other characters, each with a space before them, and white space.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Before a space that follows something else.
_CUT = re.compile(r"(?<=\S) ")


def _byte_of() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters stand for themselves, the others in order for 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [x for x in range(256) if x not in own]
    return {chr(x): x for x in own} | {chr(256 + k): x for k, x in enumerate(rest)}


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order (numpy's own search for them hashes, which takes longer)."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


class Aligner:
    """Alignments of words, each a space and what follows it up to the next cut."""

    def __init__(self, a_path: str, b_path: str) -> None:
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters, special = _byte_of(), {x.content for x in self.a.get_added_tokens_decoder().values()}
        entries = sorted((k, x) for x, k in self.a.get_vocab().items())
        self.a_bytes = [b""] * (entries[-1][0] + 1)
        for k, x in entries:
            self.a_bytes[k] = x.encode() if x in special else bytes(letters[c] for c in x)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(k) else x.replace("▁", " ").encode()
                        for k, x in enumerate(pieces)]
        self.space = pieces.index("▁")
        merges = json.loads(self.a.to_str())["model"]["merges"]
        merged = [self.a.token_to_id("".join(x) if isinstance(x, list) else x.replace(" ", "")) for x in merges]
        if merged != sorted(merged):
            raise ValueError(f"{a_path}: the ids aren't in the order of the merge rules")
        # Merging by ids is then the same as by rules, and this encoder is twice as fast.
        ranks = {x: k for k, x in enumerate(self.a_bytes) if x and self.a.id_to_token(k) not in special}
        self.encode_a = tiktoken.Encoding("a", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in y]) for y in (self.a_bytes, self.b_bytes))
        count = max(len(self.a_bytes), len(self.b_bytes))
        self.texts = {end: [f"{k}{end}" for k in range(count)] for end in ",|;"}
        self.digits = np.array([len(str(k)) for k in range(count)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # the word's groups as text, each with its end; None if its bytes change
        self.stats = np.zeros((0, 4), np.int64)
        self.pairs = np.zeros(0, np.int64)  # the distinct pairs
        self.links = np.zeros(0, np.int64)  # the pairs of all words, as places in `pairs`

    def _exact(self, words: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> list[bool]:
        """Whether both tokenizers keep a word's bytes."""
        joined = [b"".join(chain.from_iterable(map(of.__getitem__, x) for x in ids))
                  for of, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))]
        if joined[0] == joined[1] == ("".join([" " + x for x in words])).encode():
            # A space begins each word and ends none of them, so words agree where the whole does.
            return [True] * len(words)
        return [b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) ==
                (" " + word).encode() for word, a, b in zip(words, a_ids, b_ids)]

    def learn(self, words: list[str]) -> None:
        """Align words that aren't known yet."""
        a_ids = [self.encode_a(" " + x) for x in words]
        # The encoder takes an empty word for no text, not for its space.
        b_ids = [ids or [self.space] for ids in self.b.encode(words, num_threads=1)]
        exact = self._exact(words, a_ids, b_ids)
        if not all(exact):
            a_ids, b_ids = ([x if ok else [] for x, ok in zip(y, exact)] for y in (a_ids, b_ids))
        (a, n_a), (b, n_b) = ((np.fromiter(chain.from_iterable(x), np.int64), np.fromiter(map(len, x), np.int64))
                              for x in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        word_ends = np.append(0, a_ends)[np.cumsum(n_a)]
        # Between two neighbouring token ends of either kind lies one overlap of an A and a B token.
        ends = _distinct(np.concatenate([a_ends, b_ends]))
        a_at, b_at = (np.searchsorted(x, ends) for x in (a_ends, b_ends))
        both = (np.append(a_ends, 0)[a_at] == ends) & (np.append(b_ends, 0)[b_at] == ends)
        linked = a[a_at] << 32 | b[b_at]
        pairs = _distinct(np.concatenate([self.pairs, linked]))
        self.links = np.concatenate([np.searchsorted(pairs, self.pairs)[self.links], np.searchsorted(pairs, linked)])
        self.pairs = pairs
        n_links, n_groups = (np.diff(np.searchsorted(x, word_ends, "right"), prepend=0) for x in (ends, ends[both]))
        self.stats = np.vstack([self.stats, np.column_stack([n_a, n_b, n_groups, n_links])])
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        texts = self._group_texts(a, b, *(both[np.searchsorted(ends, x)] for x in (a_ends, b_ends)), n_a, n_b)
        self.groups += texts if all(exact) else [x if ok else None for x, ok in zip(texts, exact)]

    def _group_texts(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, n_a: np.ndarray,
                     n_b: np.ndarray) -> list[str]:
        """The groups of each word as ``a1,a2|b1;``, from the tokens and whether each ends a group."""
        more, a_end, b_end = (self.texts[x] for x in ",|;")
        parts = [a_end[k] if last else more[k] for k, last in zip(a.tolist(), a_last.tolist())] + \
                [b_end[k] if last else more[k] for k, last in zip(b.tolist(), b_last.tolist())]
        # In order: group by group, first its A tokens, then its B tokens.
        group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        order = np.argsort(group, kind="stable")
        joined = "".join(map(parts.__getitem__, order.tolist()))
        lengths = self.digits[np.concatenate([a, b])[order]] + 1
        ends = np.append(0, np.cumsum(lengths))[np.cumsum(n_a + n_b)].tolist()
        return [joined[x:y] for x, y in zip([0, *ends], ends)]

    def align(self, texts: list[str | None]) -> tuple[list[list[int]], np.ndarray]:
        """The known words of each text (none for a text without tokens) and where a word's links begin."""
        rows = [_CUT.split(x) if x else [] for x in texts]
        words = set(chain.from_iterable(rows))
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = words
        if new:
            self.learn(list(new))
        found = [list(map(self.known.__getitem__, row)) for row in rows]
        changed = {k for k in map(self.known.__getitem__, words) if self.groups[k] is None}
        if changed:
            found = [[] if changed.intersection(row) else row for row in found]
        return found, np.cumsum(self.stats[:, 3]) - self.stats[:, 3]


def compress(pair: np.ndarray, doc: np.ndarray, n_docs: int) -> list[bytes]:
    """Bitmaps of documents, one for each pair that occurs; the input is sorted by pair, then document.

    The four parts are the pairs, how many documents each has, the positions of
    the sparse ones, and the bits of the dense ones.
    """
    pairs, sizes = np.unique(pair, return_counts=True)
    dense = sizes * DENSE > n_docs
    in_dense = np.repeat(dense, sizes)
    bits = np.zeros((int(dense.sum()), n_docs), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), doc[in_dense]] = True
    return [pairs.astype("<u4").tobytes(), sizes.astype("<u2").tobytes(),
            doc[~in_dense].astype("<u2").tobytes(), np.packbits(bits, axis=1).tobytes()]


def decompress(parts: list[bytes], n_docs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(pairs, documents)`` of the sparse and of the dense bitmaps of :func:`compress`."""
    pairs, sizes, docs, bits = (np.frombuffer(x, t) for x, t in zip(parts, ("<u4", "<u2", "<u2", np.uint8)))
    dense = sizes * np.int64(DENSE) > n_docs
    yield np.repeat(pairs[~dense], sizes[~dense]), docs
    if dense.any():
        row, doc = np.nonzero(np.unpackbits(bits.reshape(int(dense.sum()), -1), axis=1, count=n_docs))
        yield pairs[dense][row], doc


def _popcounts(parts: list[bytes], n_pairs: int, n_docs: int) -> np.ndarray:
    """How many documents each pair's bitmap has."""
    pairs, sizes, _, bits = (np.frombuffer(x, t) for x, t in zip(parts, ("<u4", "<u2", "<u2", np.uint8)))
    dense = sizes * np.int64(DENSE) > n_docs
    counts = np.zeros(n_pairs, np.int64)
    counts[pairs[~dense]] = sizes[~dense]
    if dense.any():
        counts[pairs[dense]] = np.bitwise_count(bits.reshape(int(dense.sum()), -1)).sum(axis=1)
    return counts


_aligners: dict[tuple[str, str], Aligner] = {}


def _block(aligner: Aligner, number: int, ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
    found, first_pair = aligner.align(texts)
    words = np.fromiter(chain.from_iterable(found), np.int64)
    lengths = np.array([len(x) for x in found])
    ends = np.cumsum(lengths)
    sums = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(aligner.stats[words], axis=0)])
    stats = sums[ends] - sums[ends - lengths]
    digests = [hashlib.sha256("".join(map(aligner.groups.__getitem__, x))[:-1].encode()).hexdigest() if x else ""
               for x in found]
    docs = pa.StructArray.from_arrays(
        [pa.array(ids, pa.int64()), *[pa.array(stats[:, k]) for k in range(4)], pa.array(digests, pa.string())], fields=list(DOCS))
    # Every word's pairs, with the document they are in.
    links = aligner.stats[words, 3]
    at = np.arange(int(links.sum())) + np.repeat(first_pair[words] - (np.cumsum(links) - links), links)
    doc = np.repeat(np.repeat(np.arange(len(found)), lengths), links)
    entries, times = np.unique(aligner.links[at] * BLOCK_DOCUMENTS + doc, return_counts=True)
    pair, doc = np.divmod(entries, BLOCK_DOCUMENTS)
    used = _distinct(pair)
    pair, pairs = np.searchsorted(used, pair), aligner.pairs[used]
    planes = [compress(pair[has], doc[has], len(found)) for digit in range(int(times.max(initial=0)).bit_length())
              for has in [(times >> digit & 1).astype(bool)]]
    counts = sum((_popcounts(x, len(pairs), len(found)) << digit for digit, x in enumerate(planes)), np.zeros(len(pairs), np.int64))
    row = [pa.array([number]), pa.ListArray.from_arrays([0, len(docs)], docs),
           *[pa.ListArray.from_arrays([0, len(pairs)], pa.array(x)) for x in (
               pairs, np.bincount(pair, minlength=len(pairs)), counts)],
           pa.array([list(chain.from_iterable(planes))], pa.list_(pa.binary()))]
    return pa.RecordBatch.from_arrays([x.cast(t) for x, t in zip(row, BLOCKS.types)], schema=BLOCKS)


def _parts(texts: list[str | None]) -> Iterator[slice]:
    """Blocks of texts, each ended by its documents or its characters."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if k - start == BLOCK_DOCUMENTS or (size > BLOCK_CHARACTERS and k > start):
            yield slice(start, k)
            start, size = k, len(text or "")
    yield slice(start, len(texts))


def _blocks(a_path: str, b_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = a_path, b_path
        if key not in _aligners:
            _aligners[key] = Aligner(*key)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in _parts(texts):
                yield _block(_aligners[key], number, ids[part], texts[part])
                number += 1
        _aligners[key].forget()
        free_memory()
    return run


def aligned_blocks(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index of linked pairs, a row for each block of documents, as a stored table.

    ``a_path`` is a byte-level vocabulary of the tokenizers library and
    ``b_path`` a sentencepiece model; both must be readable on every executor.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return stored(docs.sparkSession, rows.mapInArrow(_blocks(a_path, b_path), BLOCKS_SQL), "aligned-blocks")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``(a_id, b_id, documents, links, best)`` of every linked pair in the corpus.

    ``best`` marks the pairs whose links are the most that their ``b_id`` has;
    ties are all marked.
    """
    counts = blocks.select(F.inline(F.arrays_zip("pairs", "documents", "links"))).groupBy("pairs").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links")).select(
        F.shiftright("pairs", 32).cast("int").alias("a_id"), F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b_id"), "documents", "links")
    return counts.join(counts.groupBy("b_id").agg(F.max("links").alias("_most")), "b_id").select(
        "a_id", "b_id", "documents", "links", (F.col("links") == F.col("_most")).alias("best"))


def _sums(doc: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
    """Whole-number sums per document; doubles add up halves of 32 bits exactly."""
    low, high = (np.bincount(doc, x, n_docs).astype(np.int64) for x in (values & 0xFFFFFFFF, values >> 32))
    return low + (high << 32)


def _return_scores(counts: pa.Table, block: pa.Table) -> pa.Table:
    """Add up the corpus counts of each document's links, by way of the block's bitmaps."""
    docs = block.column("docs").combine_chunks().flatten()
    at = counts.column("at").to_numpy()
    links, best = np.zeros((2, int(at.max(initial=-1)) + 1), np.int64)
    links[at], best[at] = counts.column("links").to_numpy(), counts.column("best").to_numpy()
    n_best, count_sum = np.zeros((2, len(docs)), np.int64)
    postings = block.column("postings")[0].as_py()
    for digit in range(len(postings) // 4):
        for pair, doc in decompress(postings[4 * digit:4 * digit + 4], len(docs)):
            n_best += np.bincount(doc, best[pair], len(docs)).astype(np.int64) << digit
            count_sum += _sums(doc, links[pair], len(docs)) << digit
    columns = dict(zip(DOCS.names, docs.flatten()))
    return pa.table({**{x: columns[x] for x in ("id", *STATS)}, "n_best": n_best, "count_sum": count_sum,
                     "groups_sha256": columns["groups_sha256"]})


def score_alignment(blocks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How each document of :func:`aligned_blocks` is aligned, measured on the corpus.

    ``n_a``, ``n_b``: its tokens; ``n_groups``: the parts that both tokenizers
    end together; ``n_links``: overlapping pairs of tokens; ``n_best``: those
    links whose pair is the most frequent of its B id (ties included);
    ``count_sum``: the corpus-wide links of each link's pair, added up;
    ``groups_sha256``: a digest of the groups, ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one whose bytes a tokenizer changes, has no tokens:
    zeros and an empty digest. Rows that repeat an id are rows of their own.
    Other columns of the documents are ignored. An empty table gives an empty one.
    """
    links = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    counts = pair_counts(blocks).select(
        (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair"), "links", "best")
    back = links.join(counts, "pair").select(F.col("block").alias("to"), "at", "links", "best")
    return back.groupBy("to").cogroup(blocks.select("block", "docs", "postings").groupBy("block")).applyInArrow(
        _return_scores, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                        "groups_sha256 string").withColumnRenamed("id", id_col)
