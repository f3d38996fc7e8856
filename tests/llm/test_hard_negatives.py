"""Hard negatives against all pairs scored one by one. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellscope.llm import hard_negatives as hn

ROWS = "id long, label int, vector array<float>, number int"


def _expected(rows, every, positives=5, negatives=10):
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for anchor in whole:
        if anchor[0] % every:
            continue
        ranked = sorted((-score(anchor, row), row[0], row[1]) for row in whole if row[0] != anchor[0])
        for s, positive, _ in [x for x in ranked if x[2] == anchor[1]][:positives]:
            fit = [x for x in ranked if x[2] != anchor[1] and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            found += [(anchor[0], positive, k, i, -s, -n) for k, (n, i, _) in enumerate(fit, 1)]
    return sorted(found)


def _vectors(n, width, labels, seed=0):
    rnd = np.random.default_rng(seed)
    centres = rnd.standard_normal((labels, width))
    label = rnd.integers(0, labels, n)
    vectors = centres[label] * 0.6 + rnd.standard_normal((n, width))
    return [(i, int(k), (v / np.linalg.norm(v)).tolist(), 0) for i, (k, v) in enumerate(zip(label, vectors))]


@pytest.mark.parametrize("width,block", [(64, 1024), (70, 9), (3, 1024)])
def test_negatives_equal_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block)
    rows = _vectors(400, width, 4)
    # Copies (ties), and rows that take no part.
    rows += [(1000 + i, label, rows[i % 3][2], 0) for i, label in enumerate([0, 1, 2, 3] * 20)]
    odd = [0.1] * (width - 1)
    rows += [(2000, None, rows[0][2], 0), (2001, 1, None, 0), (2002, 1, [None, *odd], 0), (2003, 1, [math.nan, *odd], 0),
             (2004, 1, [math.inf, *odd], 0), (2005, 1, [], 0), (2010, 9, rows[5][2], 0), (None, 1, rows[0][2], 0)]
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    got = sorted(tuple(r) for r in hn.mine_negatives(table, hn.F.col("id") % 10 == 0).collect())
    assert got == _expected(rows, 10)
    assert got


def test_bounds_hold_and_exclude_most_pairs():
    rows = np.floor(256 * np.array([x[2] for x in _vectors(500, 64, 5)])).astype(np.int64)
    turns = hn.rotations(64)
    codes, alignments, left = hn.encode(rows.astype(float), turns)
    vectors = object.__new__(hn.Vectors)
    vectors.__dict__ = {"id": np.arange(500), "vector": rows, "codes": codes, "alignments": alignments, "left": left,
                        "size": np.linalg.norm(rows, axis=1)}
    low, high = hn.intervals(vectors, rows, turns)
    exact = rows @ rows.T
    assert ((low <= exact) & (exact <= high)).all()
    tenth = np.partition(low, -10, axis=0)[-10]
    assert (high >= tenth).mean() < 0.2


def test_no_rows(spark):
    assert hn.mine_negatives(spark.createDataFrame([], ROWS), hn.F.col("id") % 10 == 0).count() == 0
    lonely = spark.createDataFrame([(10, 1, [1.0], 0), (11, 2, [1.0], 0)], ROWS)
    assert hn.mine_negatives(lonely, hn.F.col("id") % 10 == 0).count() == 0
