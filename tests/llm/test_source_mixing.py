"""Source mixing against budgets worked out one source after another. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cellscope.llm import source_mixing


def _targets(sizes: dict, share=1.0, most=3.0):
    """Share by weight; whoever is above the limit stops there, and the excess is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        target = fixed | {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if target[s] > most * sizes[s]]
        if not above:
            return target
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("per_range", [20_000, 7])
def test_budgets_are_met(spark, monkeypatch, per_range):
    monkeypatch.setattr(source_mixing, "RANGE_DOCUMENTS", per_range)
    rnd = random.Random(1)
    rows = [(k, rnd.choice(["a", "a", "a", "a", "b", "Z", "é", None]), " \n".join(["w"] * rnd.randrange(30)), 1)
            for k in range(300)]
    rows += [(7, "a", "x  y", 1), (7, "a", "x  y", 1), (None, None, None, 1), (301, "tiny", "word", 1), (302, "none", "", 1),
             (303, "b", "word " * 4000, 1), (304, "none", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, weight int")
    first, again = (sorted(map(str, source_mixing.mix_sources(x).collect())) for x in (docs, docs.repartition(5)))
    assert first == again and len(first) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in source_mixing.mix_sources(docs).collect():
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.passes * r.size + r.part
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(sizes.values()) == sum(len((text or "").split()) for _, _, text, _ in rows)
    want = _targets(sizes)
    for source in sizes:
        assert targets[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) < 1 + 1e-6


def test_mixing_nothing(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
    only = source_mixing.mix_sources(spark.createDataFrame([(1, "a", None)], "doc_id long, source string, text string"))
    assert [tuple(r) for r in only.select("size", "source_size", "target", "taken").collect()] == [(0, 0, 0.0, 0)]
