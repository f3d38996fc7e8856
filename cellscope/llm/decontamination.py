"""Benchmark passages in documents, found by winnowing.

A passage counts from 13 words on (a shorter benchmark item as a whole). Texts are
cut into overlapping runs of 8 words, and of every window of 13 words only the
smallest run hash is kept. Equal windows keep equal hashes, so every shared
passage of that length shows in a join of the two sides' fingerprints, which are
single numbers. Each hit is then extended to its whole window and compared word by
word. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import small_or_shuffled, stored

#: Words of a benchmark window, and of the runs that are hashed to find it.
WINDOW_WORDS, GRAM_WORDS = 13, 8

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same before A-Z are folded.
_RAW_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text: runs of digits, letters (A-Z as a-z) and everything beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAKS), "")


def _word_hashes(text: str) -> Column:
    """One hash per word. All letters are folded here, not A-Z alone: that is quicker and can only
    add hits, which the comparison of words takes away again. Words are folded one by one, as the
    small form of some letters depends on what follows them."""
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), _RAW_BREAKS), ""), lambda w: F.xxhash64(F.lower(w)))


def _smallest_hashes(hashes: Column, size: int) -> Column:
    """For every window of ``size`` words the smallest hash of its runs; none for fewer words.

    The arrays are handed on as lambda arguments, so each is computed once a row.
    """
    gram = min(GRAM_WORDS, size)

    def sliding(items: Column, length: int, of) -> Column:
        return F.when(F.size(items) < length, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(items) - length, F.lit(0))),
            lambda i: of(*(F.get(items, i + k) for k in range(length)))))

    runs = F.transform(F.array(hashes), lambda h: sliding(h, gram, F.xxhash64))
    if size == gram:
        return runs[0]
    return F.transform(runs, lambda g: sliding(g, size - gram + 1, F.least))[0]


def _windows(size: int) -> Column:
    """The words of every window of ``size`` words of ``text``, joined by spaces."""
    return F.transform(F.array(words("text")), lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - size), lambda i: F.concat_ws(" ", *(F.get(w, i + k) for k in range(size)))))[0]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, n_hit, item_ids)`` for every row of ``docs``.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window: ``window_words`` words in a row of an item, or all words of a shorter
    one. ``item_ids`` lists, as sorted strings, the items with such a window. Null
    and texts without words have no words and no hits, on either side. Rows
    repeating an id are judged each; repeated items count once. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = stored(spark, benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                   .withColumn("size", F.least(F.size(words("text")), F.lit(window_words))).where("size > 0"), "benchmark-items")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    sizes = sorted({window_words, *(x["size"] for x in items.select("size").distinct().collect())}, reverse=True)  # at most 13

    counted, hits = None, None
    for size in sizes:
        prints = small_or_shuffled(stored(spark, items.where(F.col("size") == size).select(
            F.explode(_smallest_hashes(_word_hashes("text"), size)).alias("print")).distinct().withColumn("found", F.lit(True)), "fingerprints"))
        if counted is None:
            # Place 0 holds the number of words, so one pass gives the hits and a row for each document.
            places = F.transform(F.array(_word_hashes("text")), lambda h: F.concat(F.array(F.size(h).cast("long")), _smallest_hashes(h, size)))[0]
            rows = texts.select("id", "text_key", F.posexplode(places).alias("at", "print"))
            first = stored(spark, rows.join(prints, "print", "left").where("at = 0 or found"), "fingerprint-hits")
            counted = first.where("at = 0").select("id", "text_key", F.col("print").alias("n_words"))
            found = first.where("at > 0 and found").select("text_key", (F.col("at") - 1).alias("at"))
        else:
            found = texts.select("text_key", F.posexplode(_smallest_hashes(_word_hashes("text"), size)).alias("at", "print")) \
                .join(prints, "print").select("text_key", "at")
        found = found.distinct().withColumn("size", F.lit(size))
        hits = found if hits is None else hits.unionByName(found)

    hits = stored(spark, hits.groupBy("text_key").agg(F.collect_list(F.struct("size", "at")).alias("places")), "passage-hits")
    window = F.transform(F.array(words("text")), lambda w: F.transform(F.col("places"), lambda p: F.struct(
        p["size"].alias("size"), p["at"].alias("at"), F.array_join(F.transform(
            F.sequence(F.lit(0), p["size"] - 1), lambda k: F.get(w, p["at"] + k)), " ").alias("window"))))[0]
    nominated = texts.join(small_or_shuffled(hits), "text_key").select("text_key", F.inline(window)).distinct()
    passages = None
    for size in sizes:
        part = items.where(F.col("size") == size).select("item", F.explode(_windows(size)).alias("window"))
        passages = part if passages is None else passages.unionByName(part)
    passages = small_or_shuffled(stored(spark, passages.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")), "passages"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        F.collect_list(F.struct("at", "size")), lambda p: F.sequence(p["at"], p["at"] + p["size"] - 1)))))
    judged = nominated.join(passages, "window").groupBy("text_key").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    return counted.join(judged, "text_key", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))
