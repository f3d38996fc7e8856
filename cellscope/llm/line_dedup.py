"""Removal of boilerplate lines that repeat across the pages of a host.

A line is boilerplate when a large share of its host's pages has it. Lines are
counted per host as hashes, once a page, with partial sums before the shuffle. How
many lines can pass the share is bounded by the lines of an average page, whatever
the host's size, so each host's boilerplate is one short list that is joined to
its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import BROADCAST_ROWS, stored

#: A line goes if at least this share of its host's pages, and so many pages, have it.
BOILERPLATE_SHARE, LEAST_PAGES = 0.2, 2

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_BLOCKS = r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|hr|tr|td|th|table|nav|article|section|header|footer|title|body|head|html)\b[^>]*>"


def visible_text(html: str) -> Column:
    """The text of a page with a line per block element."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN, ""), _BLOCKS, "\n")
    return F.regexp_replace(text, "<[^>]*>", "")


def _lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "[\r\n]+"), lambda x: F.trim(x)), lambda x: x != "")


def drop_boilerplate(pages: DataFrame, text: Column, host: Column, id_col: str = "page_id",
                     share: float = BOILERPLATE_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(id, host, text, n_lines, n_dropped)`` for every row of ``pages``.

    ``text`` keeps a page's other lines, trimmed and in order; blank lines go. A
    null text has no line; pages with a null host form a site of their own. Rows
    repeating an id are pages of their own.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"), _lines(text).alias("lines"))
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    # Line 0 stands for the page itself, so one pass counts pages and lines.
    counts = stored(spark, rows.select("host", F.explode(F.concat(F.array(F.lit(0).cast("long")), hashes)).alias("line"))
                    .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.when(F.col("line") == 0, 1).otherwise(least_pages)),
                    "line-counts")
    totals = counts.where("line = 0").select("host", F.col("n").alias("pages"))
    common = stored(spark, counts.where("line != 0").join(totals, "host").where(F.col("n") >= F.col("pages") * share)
                    .groupBy("host").agg(F.collect_list("line").alias("common")), "boilerplate")
    if (common.agg(F.sum(F.size("common"))).first()[0] or 0) <= BROADCAST_ROWS:
        common = F.broadcast(common)
    none = F.array().cast("array<bigint>")
    kept = F.filter("lines", lambda x: ~F.array_contains(F.coalesce("common", none), F.xxhash64(x)))
    return rows.join(common, "host", "left").withColumn("kept", kept).select(
        F.col("id").alias(id_col), "host", F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
