"""Exact Jaccard self-join of documents on word shingles, as a metric-space join.

One minus the Jaccard similarity is a metric, so distances to a few pivots
rule out most pairs:

1. **Regions.** Every document joins the regions of its first shingles in one
   global order, rare shingles first. A document that may differ from a partner
   in ``m`` shingles joins ``m + 1`` regions, so two linked documents always
   meet in at least one (single shingles are the first pivots; the replicas are
   the window that the allowed distance opens).
2. **Pivots.** Each region takes one of its documents as pivot and measures the
   exact distance of the others to it. Linked ones form classes. The pivot is the
   document with the fewest rarer shingles than the region's: among near copies
   that is the least changed one, to which nearly all link that link to any, so a
   group needs about as many links as it has members.
3. **Recursion.** Documents of one class need no more comparing. A large region
   that still holds several classes is parted like the whole corpus, by an order
   of its own: shingles that are rare within the region come first. What most of
   its members share thus opens no region again, so regions shrink by a factor,
   not by a document, with every level.
4. **Pairs.** In small regions, pairs of different classes remain if their sizes,
   their places in the order and, by the triangle inequality, their distances to
   the pivot allow a link. These are compared exactly.

No link is lost and none is guessed. Identical sets count as one document
throughout, so groups of copies never form pairs. The global order comes from a
count sketch of fixed size over all shingles: any order gives right results,
and this one keeps widely shared passages out of most regions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import copies_for, free_memory, small_or_shuffled, stored
from cellscope.llm.text_arrays import mix, shingle_sets
from cellscope.operators.clusters import component_labels

#: Counters of the shingle sketch (one byte each, which stay at 255), and the rows it is summed in.
SKETCH_BITS = 24
SKETCH_SLICES = 64
#: Regions with more pairs to look at than so many documents have are parted again.
PAIR_REGION = 4096
_U = np.uint64


def _set_key(shingles: np.ndarray) -> int:
    """64 bits that stand for a whole set."""
    total = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=_U), len(shingles)], _U)
    return int(mix(mix(mix(total[:1]) + total[1:2]) + total[2:]).view(np.int64)[0])


def _outline(shingles: np.ndarray) -> bytes | None:
    """How many shingles fall into each of about as many hash ranges.

    The smaller counts of two outlines add up to at least what both sets share, so
    outlines rule out most pairs at a tenth of their texts' size.
    """
    counts = np.bincount((shingles >> _U(64 - _outline_bits(len(shingles)))).astype(np.int64),
                         minlength=1 << _outline_bits(len(shingles)))
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def _outline_bits(n: int) -> int:
    return max(n.bit_length() - 1, 1)


def _most_shared(a: bytes, b: bytes) -> int:
    one, two = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    while len(one) != len(two):  # fold the finer one
        if len(one) < len(two):
            one, two = two, one
        one = one.reshape(-1, 2).sum(1)
    return int(np.minimum(one, two).sum())


def _may_be_similar(share: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num, den = share
        for batch in batches:
            keep = [a is None or b is None or _most_shared(a, b) * (num + den) >= together * num
                    for together, a, b in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _profile(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint8)
        for batch in batches:
            keys, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            outlines: list[bytes | None] = [None] * len(batch)
            for row, shingles in shingle_sets(batch.column(1), size):
                sizes[row] = len(shingles)
                if len(shingles):
                    keys[row], outlines[row] = _set_key(shingles), _outline(shingles)
                    at = (shingles >> _U(64 - SKETCH_BITS)).astype(np.int64)
                    counts[at] += counts[at] < 255
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(keys), pa.nulls(len(batch), pa.int32()),
                 pa.array(outlines, pa.binary())], ["id", "n_shingles", "node", "slice", "counts"])
        n = SKETCH_SLICES
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                 pa.array(np.arange(n, dtype=np.int32)),
                 pa.array([zlib.compress(x, 1) for x in np.split(counts, n)], pa.binary())],
                ["id", "n_shingles", "node", "slice", "counts"])
        del counts
        free_memory()
    return run


def _sum_slices(table: pa.Table) -> pa.Table:
    total = np.zeros((1 << SKETCH_BITS) // SKETCH_SLICES, np.uint64)
    for counts in table["counts"]:
        total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
    levels = np.floor(2 * np.log2(np.maximum(total, 1))).astype(np.uint8)
    return pa.table({"slice": table["slice"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def _allowed_missing(n, share_num: int, share_den: int):
    """How many of its ``n`` shingles a document may lack in a linked partner."""
    return n - (n * share_num + share_den - 1) // share_den


def _region_entries(size: int, share: tuple[int, int], levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen = np.frombuffer(levels.value, np.uint8), set()
        for batch in batches:
            keys, nodes, sizes = [], [], []
            for _, shingles in shingle_sets(batch.column(0), size):
                if not len(shingles) or (node := _set_key(shingles)) in seen:
                    continue
                seen.add(node)
                level = order[(shingles >> _U(64 - SKETCH_BITS)).astype(np.int64)]
                kept = _allowed_missing(len(shingles), *share) + 1
                keys.append(shingles[np.argsort(level, kind="stable")[:kept]])
                nodes.append(node)
                sizes.append(len(shingles))
            if keys:
                lengths = [len(x) for x in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                     pa.array(np.concatenate([np.arange(x, dtype=np.int32) for x in lengths]))],
                    ["region", "node", "n", "place"])
        seen.clear()
        free_memory()
    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles in shingle_sets(batch.column(1), size):
                if len(shingles):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, 1), pa.array([len(shingles)], pa.int32()), pa.array([_set_key(shingles)]),
                         pa.ListArray.from_arrays([0, len(shingles)], pa.array(shingles.view(np.int64)))],
                        ["id", "n", "node", "shingles"])
        free_memory()
    return run


def _with_partner(entries: DataFrame, member: str, share: tuple[int, int]) -> DataFrame:
    """Entries of regions in which two different values of ``member`` may link.

    Of a linked pair, the smaller set has the first shingle that both share so early
    that what follows could link it to a set of its own size. Regions without such
    an entry have no pair, and larger sets need one of like size. Entries with so
    many earlier shingles that the rest can't link them even to the smallest such set
    go, too: copies with too many changes are in no pair with the others of their group.
    """
    num, den = share
    early = f"(n - place) * {num + den}L >= n * {2 * num}L"
    ends = entries.selectExpr(
        "*", f"min(if({early}, n, null)) over (partition by region) as _least",
        f"max(if({early}, n, null)) over (partition by region) as _most")
    left = ends.where(f"n >= _least and n * {num}L <= _most * {den}L and (n - place) * {num + den}L >= (n + _least) * {num}L")
    return left.selectExpr("*", f"min({member}) over (partition by region) as _lo", f"max({member}) over (partition by region) as _hi") \
        .where("_lo < _hi").drop("_lo", "_hi", "_least", "_most")


def part_regions(docs: DataFrame, regions: DataFrame, size: int, share: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Part each region ``(region, id, n, class)`` by the shingles that are rare within it.

    Returns the new regions and links ``(a, b)``. Two linked members share one of
    the first shingles of both in the region's own order, as in the whole corpus. If
    that is one that all members have, they share just these common ones; then both
    also link to the region's smallest set, which the sizes alone tell.
    """
    spark, (num, den) = docs.sparkSession, share
    # Shingles of one passage open regions of the same members, of which one is enough.
    same = regions.groupBy("region").agg(F.bit_xor(F.xxhash64("id")).alias("_x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("_y"))
    regions = stored(spark, regions.join(same.groupBy("_x", "_y").agg(F.min("region").alias("region")), "region")
                     .select("region", "id", "n", "class"), "large-regions")
    wanted = small_or_shuffled(stored(spark, regions.select("id").distinct(), "members"))
    sets = stored(spark, docs.join(wanted, "id").select("id", "text").mapInArrow(
        _whole_sets(size), "id long, n int, node long, shingles array<long>").dropDuplicates(["id", "node"]), "member-sets")

    members = regions.join(sets, ["id", "n"])
    whole = members.groupBy("region").agg(F.count(F.lit(1)).alias("members"), F.min(F.struct("n", "id")).alias("least"))
    rows = members.select("region", "id", "n", "node", "class", F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("region", "shingle").agg(F.count(F.lit(1)).alias("found")).where("found > 1").join(whole, "region")
    counts = stored(spark, counts, "shingle-counts")
    # Shingles of one member alone come first in the order and open no region: the others' places count from the end.
    placed = rows.join(counts.select("region", "shingle", "found", "members"), ["region", "shingle"]).selectExpr(
        "*", "n - row_number() over (partition by region, id, node order by found desc, shingle desc) as place")
    parts = placed.where(f"found < members and (n - place) * {den}L >= n * {num}L").select(
        F.xxhash64("region", "shingle").alias("region"), "id", "n", "place", "class", F.lit(None).cast("double").alias("distance"))

    common = counts.where("found = members").groupBy("region", "least").agg(F.count(F.lit(1)).alias("common"))
    links = regions.join(common, "region").where(
        f"id != least.id and common * {num + den}L >= (n + least.n) * {num}L").select(F.col("least.id").alias("a"), F.col("id").alias("b"))
    return stored(spark, _with_partner(parts, "class", share).distinct(), "regions"), stored(spark, links.distinct(), "links")


def _compare(size: int):
    """Distances of texts to the pivot text that comes before them in the sorted rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, key = np.empty(0, _U), None
        for batch in batches:
            keys, members = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            out: list[tuple[int, int, int, int]] = []
            for row, shingles in shingle_sets(batch.column(3), size):
                if members[row] is None:
                    pivot, key = shingles, keys[row]
                elif key == keys[row]:
                    common = len(np.intersect1d(pivot, shingles, assume_unique=True))
                    out.append((keys[row], members[row], common, len(pivot) + len(shingles) - common))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["a", "b", "common", "together"])
        free_memory()
    return run


def likely_pairs(pairs: DataFrame, outlines: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs of ids whose outlines leave room for a link."""
    one = outlines.selectExpr("id as a", "n as a_n", "outline as a_outline")
    two = outlines.selectExpr("id as b", "n as b_n", "outline as b_outline")
    return pairs.join(one, "a").join(two, "b").selectExpr("a", "b", "a_n + b_n as together", "a_outline", "b_outline") \
        .mapInArrow(_may_be_similar(share), "a long, b long").distinct()


def compare_pairs(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """``(a, b, common, together)``: sizes of the intersection and union for every pair of ids.

    The texts of all ``b`` travel to copies of the text of their ``a``, one
    copy for a bounded number of them, so a pivot with many partners is spread
    over tasks.
    """
    pairs = stored(docs.sparkSession, pairs, "likely-pairs")
    partners = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("_n"))
    copies = partners.select("a", copies_for("_n").alias("_copies"))
    members = pairs.join(copies, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("_copies")).cast("int").alias("copy"), "b", F.col("b").alias("id"))
    pivots = copies.select("a", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy"),
                           F.lit(None).cast("long").alias("b"), F.col("a").alias("id"))
    wanted = small_or_shuffled(stored(docs.sparkSession, members.unionByName(pivots), "pairs-to-compare"))
    texts = docs.join(wanted, "id").select("a", "copy", "b", "text")
    return texts.repartition("a", "copy").sortWithinPartitions("a", "copy", F.col("b").asc_nulls_first()) \
        .mapInArrow(_compare(size), "a long, b long, common long, together long")


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when ``share[1] * |A and B| >= share[0] * |A or B|`` for
    their sets of distinct shingles; ``component_id`` is the smallest id that
    links reach. A document without words (null or blank text) has no shingle
    and only itself. Rows that repeat an id are one document to the links and
    give one result row each; a row without id stays alone with a null
    component. Other columns of ``docs`` are ignored. Sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    num, den = share
    profile = stored(spark, docs.mapInArrow(
        _profile(shingle_words), "id long, n_shingles long, node long, slice int, counts binary"), "shingle-profile")
    outlines = profile.where("slice is null and id is not null").selectExpr("id", "n_shingles as n", "counts as outline")
    slices = profile.where("slice is not null").select("slice", "counts").groupBy("slice") \
        .applyInArrow(_sum_slices, "slice int, levels binary").orderBy("slice").collect()
    sets = profile.where("slice is null").select("id", "n_shingles", "node")
    levels = spark.sparkContext.broadcast(
        b"".join(bytes(x.levels) for x in slices) or bytes(1 << SKETCH_BITS))

    entries = docs.select("text").mapInArrow(
        _region_entries(shingle_words, share, levels), "region long, node long, n int, place int")
    shared = stored(spark, _with_partner(entries, "node", share).select("region", "node", "n", "place").distinct(), "regions")
    same_set = sets.where("n_shingles > 0 and id is not null").groupBy("node").agg(F.min("id").alias("id"))
    regions = stored(spark, shared.join(same_set, "node").select(
        "region", "id", "n", "place", F.col("id").alias("class"), F.lit(None).cast("double").alias("distance")), "regions")

    # Sets of a linked pair are of like size, and in the first region that both share, all that
    # they have in common lies from there on in the order.
    may_link = (f"least(a_n, b_n) * {den}L >= greatest(a_n, b_n) * {num}L and "
                f"least(a_n - a_place, b_n - b_place) * {num + den}L >= (a_n + b_n) * {num}L")
    links = small = None
    while True:
        pivots = regions.groupBy("region").agg(F.min(F.struct("place", "id", "n", "class")).alias("p"))
        pairs = regions.join(pivots, "region").where("id != p.id and class != p.class").select(
            F.col("p.id").alias("a"), F.col("p.n").alias("a_n"), F.col("p.place").alias("a_place"),
            F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("place").alias("b_place")) \
            .where(may_link).select("a", "b").distinct()
        measured = stored(spark, compare_pairs(docs, likely_pairs(pairs, outlines, share), shingle_words), "distances")
        found = measured.where(f"common * {den} >= together * {num}").select("a", "b")
        links = found if links is None else links.unionByName(found)
        classes = _classes(links)
        distances = measured.select("a", F.col("b").alias("id"), (1 - F.col("common") / F.col("together")).alias("_d"))
        settled = pivots.selectExpr("region", "p.id as a").join(classes.selectExpr("id as a", "label as _label"), "a", "left") \
            .select("region", "a", F.coalesce("_label", "a").alias("pivot_class"))
        # The pivot itself is settled; what is left of a region matters while it holds several classes.
        known = regions.join(settled, "region").where("id != a").join(distances, ["a", "id"], "left").join(classes, "id", "left") \
            .select("region", "id", "n", "place", F.coalesce("label", "id").alias("class"), F.col("_d").alias("distance"), "pivot_class")
        several = known.groupBy("region").agg(
            F.min("class").alias("_lo"), F.max("class").alias("_hi"),
            (F.count(F.lit(1)) * F.count_if(F.col("class") != F.col("pivot_class"))).alias("_pairs")).where("_lo < _hi")
        regions = stored(spark, known.join(several.select("region", "_pairs"), "region"), "regions")
        is_large = F.col("_pairs") > PAIR_REGION ** 2
        small = regions.where(~is_large) if small is None else small.unionByName(regions.where(~is_large))
        if regions.where(is_large).isEmpty():
            break
        regions, found = part_regions(docs, regions.where(is_large), shingle_words, share)
        links = links.unionByName(found)

    # One of a pair is outside the pivot's class, so a region with one large class has few pairs.
    one = small.where("class != pivot_class").selectExpr(
        "region", "id as a", "n as a_n", "place as a_place", "class as a_class", "distance as a_d")
    two = small.selectExpr("region", "id as b", "n as b_n", "place as b_place", "class as b_class", "distance as b_d", "pivot_class")
    pairs = one.join(two, "region").where(
        f"a_class != b_class and (a < b or b_class = pivot_class) and {may_link}"
        # Triangle inequality; the small margin is for rounding.
        f" and (a_d is null or b_d is null or abs(a_d - b_d) <= {1 - num / den + 1e-9})") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    measured = compare_pairs(docs, likely_pairs(pairs, outlines, share), shingle_words)
    links = links.unionByName(measured.where(f"common * {den} >= together * {num}").select("a", "b"))
    classes = _classes(stored(spark, links, "links"))
    return sets.join(same_set.withColumnRenamed("id", "_first"), "node", "left") \
        .join(classes.withColumnRenamed("id", "_first"), "_first", "left") \
        .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "_first"))
                .otherwise(F.col("id")).alias("component_id")).withColumnRenamed("id", id_col)


def _classes(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("a as src", "b as dst").unionByName(links.selectExpr("b as src", "a as dst")).distinct()
    return component_labels(edges.select(F.col("src").alias("id")).distinct(), edges)
