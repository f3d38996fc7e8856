"""The recursion of the near-duplicate join, on texts made up for the test."""

import random

from cellscope.llm import shingle_join


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def smallest_linked(texts: list[str]) -> list[int]:
    """By comparing all pairs."""
    sets, label = [shingles(x) for x in texts], list(range(len(texts)))
    links = [(a, b) for a in label for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def count_levels(monkeypatch, limit: int) -> list:
    """Lower the size of regions whose pairs are compared; the list grows with every level of the recursion."""
    levels, part = [], shingle_join.part_regions

    def counted(docs, regions, *args):
        levels.append(regions.groupBy("region").count().agg({"count": "max"}).first()[0])
        return part(docs, regions, *args)

    monkeypatch.setattr(shingle_join, "PAIR_REGION", limit)
    monkeypatch.setattr(shingle_join, "part_regions", counted)
    return levels


def test_large_region_of_unlinked_documents_is_parted_at_once(spark):
    # All share one passage, and five pairs nearly everything.
    rng = random.Random(5)
    passage = " ".join(f"p{k}" for k in range(12))
    texts = [passage + " " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(30)) for _ in range(200)]
    texts += [texts[k] + " more" for k in range(0, 200, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    region = docs.selectExpr("7L as region", "id", "cast(size(split(text, ' ')) - 4 as int) as n", "id as class")
    parts, links = shingle_join.part_regions(docs, region, 5, (80, 100))
    assert {x["count"] for x in parts.groupBy("region").count().collect()} == {2}
    assert {tuple(sorted(x.ids)) for x in parts.groupBy("region").agg({"id": "collect_set"})
            .toDF("region", "ids").collect()} == {(k, 200 + k // 40) for k in range(0, 200, 40)}
    assert links.isEmpty()


def test_recursion_matches_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    phrases = [" ".join(f"q{k}x{i}" for i in range(rng.choice([6, 9, 14]))) for k in range(14)]
    texts = [" ".join(phrases[k] for k in sorted(rng.sample(range(14), rng.choice([6, 9, 10, 11])))) for _ in range(150)]
    levels = count_levels(monkeypatch, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.component_id for x in shingle_join.similarity_classes(docs).collect()}
    print("levels", levels, "classes", len(set(got.values())))
    assert got == dict(enumerate(smallest_linked(texts)))
    assert 1 <= len(levels) <= 8


def test_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    # Copies of one text with one to six of 150 words changed; the text itself comes last.
    rng = random.Random(3)
    words, texts = [f"w{k}" for k in range(150)], []
    for k in range(200):
        copy = list(words)
        for at in rng.sample(range(10, 140), 3 if k == 0 else rng.randrange(1, 7)):
            copy[at] = f"c{k}x{at}"
        texts.append(" ".join(copy))
    texts.append(" ".join(words))
    pairs, likely = [], shingle_join.likely_pairs

    def counted(found, *args):
        pairs.append(found.count())
        return likely(found, *args)

    monkeypatch.setattr(shingle_join, "likely_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.component_id for x in shingle_join.similarity_classes(docs).collect()}
    assert got == dict(enumerate(smallest_linked(texts)))
    assert sum(pairs) <= 2 * len(texts)
