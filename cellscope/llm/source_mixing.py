"""Mixing the documents of several sources to target weights.

Every source has a budget of words. Its documents are put in a random order
that reruns repeat (by a hash of their ids), and the mix takes them in that
order up to exactly the budget, going through the source again where the budget
is larger than the source.

The order is never laid out as a whole. Hashes are cut into ranges; sums per
source and range give the range in which a source's budget ends, and only the
documents of that one range are sorted and summed one by one. All others are
before or after the cut as a whole. A source that holds most of the documents
therefore costs no more than another.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from cellscope.llm.storage import small_or_shuffled, stored

#: Documents of a hash range, on average over all sources.
RANGE_DOCUMENTS = 20_000


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Runs of characters other than space and the controls 9 to 13; 0 for null."""
    return pc.fill_null(pc.count_substring_regex(texts.cast(pa.large_string()), "[^ \t-\r]+"), 0).cast(pa.int64())


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for sources in order of their code
    points with null last. The order runs over the sources, not the documents."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", (place % cycle + 1).cast("double"))


def budgets(sources: DataFrame, share: float = 1.0, most_passes: float = 3.0) -> DataFrame:
    """Add each source's ``target``.

    The targets share ``share`` of all words by ``weight``. None is above
    ``most_passes`` times its source's ``source_size``; what that leaves over goes
    to the others by their weights. ``sources`` has a row per source.
    """
    everything = Window.partitionBy()
    # The sources that reach their limit are those with the smallest limits per weight.
    before = Window.orderBy("_ratio", F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    limited = sources.withColumn("_limit", F.col("source_size") * F.lit(most_passes)) \
        .withColumn("_ratio", F.col("_limit") / F.col("weight")) \
        .withColumn("_words", F.sum("source_size").over(everything) * F.lit(share)) \
        .withColumn("_weights", F.sum("weight").over(everything)) \
        .withColumn("_left", F.col("_words") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) \
        .withColumn("_open", F.col("_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))) \
        .withColumn("_full", F.col("_left") >= F.col("_ratio") * F.col("_open"))
    full = {name: F.coalesce(F.sum(F.when(F.col("_full"), F.col(name))).over(everything), F.lit(0.0))
            for name in ("_limit", "weight")}
    per_weight = F.try_divide(F.col("_words") - full["_limit"], F.col("_weights") - full["weight"])
    return limited.withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(
        F.least(per_weight * F.col("weight"), F.col("_limit")))).select(*sources.columns, "target")


def mix_sources(docs: DataFrame, weigh=cyclic_weights, share: float = 1.0, most_passes: float = 3.0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words of each document the mix takes.

    ``weigh`` adds a positive ``weight`` to the rows of a table of ``source`` and
    ``source_size``. Returns, per document: its id, ``source``, ``size`` (words),
    ``source_size``, its source's ``target``, ``passes`` (how often the mix takes
    the whole document), ``part`` (the words it takes of the beginning once more)
    and ``taken`` (all words taken). The words taken of a source are its target
    without the fraction.

    A null source is a source of its own. Null and empty texts have no words and
    are taken as often as others, for nothing. Rows that repeat an id are
    documents of their own. Other columns are ignored. An empty table gives an
    empty one.
    """
    spark = docs.sparkSession
    sizes = stored(spark, docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"), _hash_of(id_col).alias("key")), "document-sizes")
    ranges = sizes.count() // RANGE_DOCUMENTS + 1
    # Keys are 62-bit numbers; the product stays exact enough to keep them in order.
    sizes = sizes.withColumn("range", F.floor(F.col("key") / F.lit(float(1 << 62)) * ranges).cast("long"))
    sums = stored(spark, sizes.groupBy("source", "range").agg(F.sum("size").alias("words")), "range-sizes")
    sources = budgets(weigh(sums.groupBy("source").agg(F.sum("words").alias("source_size"))), share, most_passes) \
        .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")) \
        .withColumn("rest", F.floor("target").cast("long") - F.col("passes") * F.col("source_size"))
    # The range in which a source's budget ends: the last one that begins before the end.
    begin = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    begins = sums.withColumn("begin", begin)
    cuts = begins.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))) \
        .where(F.col("begin") <= F.col("rest")) \
        .groupBy("s.source", "source_size", "target", "passes", "rest") \
        .agg(F.max_by(F.struct("range", "begin"), F.struct("range")).alias("cut"))
    cuts = small_or_shuffled(stored(spark, cuts, "source-budgets")).alias("c")
    placed = sizes.alias("d").join(cuts, F.col("d.source").eqNullSafe(F.col("c.source"))) \
        .select("d.*", "source_size", "target", "passes", "rest", "cut")
    whole = placed.where(F.col("range") != F.col("cut.range")) \
        .withColumn("part", F.when(F.col("range") < F.col("cut.range"), F.col("size")).otherwise(F.lit(0)))
    order = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("cut.begin") + F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = placed.where(F.col("range") == F.col("cut.range")) \
        .withColumn("part", F.greatest(F.least(F.col("rest") - ahead, F.col("size")), F.lit(0)))
    return whole.unionByName(cut).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        (F.col("passes") + F.when((F.col("part") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)).alias("passes"),
        F.when(F.col("part") < F.col("size"), F.col("part")).otherwise(F.lit(0)).alias("part"),
        (F.col("passes") * F.col("size") + F.col("part")).alias("taken"))


def _hash_of(id_col: str) -> Column:
    """A random number of 62 bits that an id always gets."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 2)
