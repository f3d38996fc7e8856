"""URL verdicts from host and path rules and, where none fits, from gradient-boosted trees.

The rules label every URL that they fit. Trees on lexical features (length,
depth, digit share, character entropy, parameter counts, suffix statistics) learn
from these labels and judge the rest. Everything runs as DataFrame functions and
Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import sample_share, stored

ALLOW, BLOCK = "allow", "block"

#: (verdict, host and path prefix). A rule fits its host and all subdomains; the longest wins.
RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"))
#: About so many labelled URLs teach the trees.
TRAINING_URLS = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _first_fit(rules: tuple[tuple[str, str], ...], pick: int) -> Column:
    """The verdict (0) or the text (1) of the longest rule that fits ``host`` and ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x[1])):
        host, slash, rest = rule[1].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + rest)
        found = F.when(fits, rule[pick]).otherwise(found)
    return found


def _lexical_features() -> dict[str, Column]:
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    left_without = lambda pattern: F.length(F.regexp_replace(url, pattern, "")) / length
    share = lambda char: (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, char: total - F.when(char == "", 0.0).otherwise(share(char) * F.log2(F.greatest(share(char), F.lit(1e-9)))))
    return {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_depth": F.size(F.split("host", r"\.")), "path_depth": F.size(F.split("path", "/")),
        "digit_share": 1 - left_without("[0-9]"), "mark_share": left_without("[A-Za-z0-9]"), "entropy": entropy,
        "parameters": F.size(F.split(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[&;]")),
        "has_query": F.contains(url, F.lit("?")).cast("int"), "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "suffix_length": F.length(F.substring_index("host", ".", -1)),
    }


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id", url_col: str = "url",
               training_urls: int = TRAINING_URLS, trees: int = 10) -> DataFrame:
    """``(id, host, path, rule, verdict, block_score)`` for every row of ``pages``.

    ``rule`` is the longest rule that fits, or null; then the trees decide, and
    ``block_score`` is their chance of a block for every URL. A null URL, or one without
    ``://``, has an empty host and path and is judged by the trees like any other.
    If the rules label no URL, or all alike, the rest gets that one verdict
    (``allow`` if there is none). Rows repeating an id are judged each.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")) \
        .withColumns({"host": host_of("url"), "path": path_of("url")}) \
        .withColumns({"rule": _first_fit(rules, 1), "known": _first_fit(rules, 0), "suffix": F.substring_index("host", ".", -1)})
    parts = stored(spark, parts.withColumns(_lexical_features()), "url-features")
    # How common a suffix is says how telling it is; suffixes are aggregated before they are joined.
    suffixes = parts.groupBy("suffix").agg(F.log1p(F.count(F.lit(1))).alias("_n"))
    total = parts.count()
    parts = parts.join(suffixes, "suffix").withColumn("suffix_share", F.col("_n") / F.log1p(F.lit(max(total, 1))))
    sizes = {x["known"]: x["count"] for x in parts.where("known is not null").groupBy("known").count().collect()}  # two verdicts
    result = ["id", "host", "path", "rule"]
    if len(sizes) < 2:
        only = next(iter(sizes), ALLOW)
        return parts.select(*result, F.coalesce("known", F.lit(only)).alias("verdict"),
                            F.lit(float(only == BLOCK)).alias("block_score")).withColumnRenamed("id", id_col)
    assembler = VectorAssembler(inputCols=[*_lexical_features(), "suffix_share"], outputCol="features")
    sample = stored(spark, parts.where("known is not null").where(sample_share("id", sum(sizes.values()), training_urls)), "url-sample")
    labelled = assembler.transform(sample).select("features", (F.col("known") == BLOCK).cast("double").alias("label")).coalesce(4)
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(labelled)
    judged = model.transform(assembler.transform(parts))
    return judged.select(*result, F.coalesce("known", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"),
                         vector_to_array("probability")[1].alias("block_score")) \
        .withColumnRenamed("id", id_col)
