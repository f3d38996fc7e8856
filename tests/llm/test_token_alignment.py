"""Token alignment against whole texts tokenized and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from cellscope.llm import token_alignment as ta

A, B = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _spans(ids, byte_of):
    at, spans = 0, []
    for k in ids:
        spans.append((at, at + len(byte_of[k]), k))
        at += len(byte_of[k])
    return spans


def _expected(rows):
    """The result from whole texts."""
    aligner = ta.Aligner(A, B)
    aligner.a.encode_special_tokens = True
    links, found = Counter(), []
    for id_, text in rows:
        a, b = [], []
        if text:
            a = _spans(aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.a_bytes)
            b = _spans(aligner.b.encode(text), aligner.b_bytes)
            want = (" " + text).encode()
            if any(b"".join(of[x[2]] for x in y) != want for of, y in ((aligner.a_bytes, a), (aligner.b_bytes, b))):
                a, b = [], []
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = [[",".join(str(k) for _, end, k in side if start < end <= cut) for side in (a, b)]
                  for start, cut in zip([0, *cuts], cuts)]
        pairs = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        links.update(pairs)
        found.append((id_, len(a), len(b), groups, pairs))
    most = Counter()
    for (_, k), n in links.items():
        most[k] = max(most[k], n)
    return sorted((id_ or 0, n_a, n_b, len(groups), len(pairs), sum(links[x] == most[x[1]] for x in pairs),
                   sum(links[x] for x in pairs),
                   hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "")
                  for id_, n_a, n_b, groups, pairs in found)


ODD = ["", None, " ", "  ", "a", "a ", " a", "a  b", "a\nb", "a \n\n  b\t c", "\n", "word word 　 x", "▁ literal", "a ▁b",
       "don't  stop<|endoftext|> now</s>", "naïve 東京タワー 😀👍🏽 ﬁ ½ é é", "x" * 5000, "​ ﻿", "0.5%  --- !!!\r\n end\n "]


def test_blocks_end_by_documents_or_characters(monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(ta, "BLOCK_CHARACTERS", 10)
    texts = ["a", None, "a", "a", "a" * 12, "a", "a"]
    assert [texts[x] for x in ta._parts(texts)] == [["a", None, "a"], ["a"], ["a" * 12], ["a", "a"]]


def test_alignment_equals_whole_texts(spark):
    rnd = random.Random(3)
    alphabet = ["the", " ", "  ", "\n", "Straße", "token", "izer", "ing", ".", ",", "'s", "42", "über", "\t", "é", "中"]
    rows = list(enumerate([*ODD, *["".join(rnd.choices(alphabet, k=rnd.randrange(1, 60))) for _ in range(60)]]))
    rows += [(3, "the the the"), (3, "the the the"), (None, "the end")]
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, text string, block string").repartition(3)
    got = ta.score_alignment(ta.aligned_blocks(docs, A, B)).collect()
    assert sorted((r.doc_id or 0, *tuple(r)[1:]) for r in got) == _expected(rows)


def test_alignment_of_real_texts_and_pair_counts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("length(text) < 3000").limit(60).cache()
    rows = [tuple(x) for x in docs.select("doc_id", "text").collect()]
    blocks = ta.aligned_blocks(docs, A, B)
    assert sorted(tuple(r) for r in ta.score_alignment(blocks).collect()) == _expected(rows)
    pairs = ta.pair_counts(blocks).collect()
    assert sum(p.links for p in pairs) == sum(x[4] for x in _expected(rows))
    assert all(0 < p.documents <= min(p.links, len(rows)) for p in pairs)


def test_alignment_of_an_empty_table(spark):
    assert ta.score_alignment(ta.aligned_blocks(spark.createDataFrame([], "doc_id long, text string"), A, B)).count() == 0
