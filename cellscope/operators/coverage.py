"""Coverage statistics of located measurement lines.

Inputs are located lines: parsed report lines with the ``id``, ``xIndex``
and ``yIndex`` of their square. Means are exact and rounded to one decimal
with halves away from zero (see :mod:`cellscope.functions.numbers`); the
integer tenths of every rounded mean are kept in ``_t_*`` columns so that
weighted means of rounded values stay exact as well.

Skew: one serving cell may carry a large share of all lines. Every
statistic here is a hash aggregation with map-side partial aggregation;
the distinct report count is computed in two steps (by square, cell and
report first, then by square and cell), so no single task ever sees all
lines of a hot cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellscope.functions.numbers import exact_mean, mean_below, mean_tenths, merge_sums, rounded_ratio, sum_readings
from cellscope.operators.grid import Grid


def line_groups(located: DataFrame, keys: tuple[str, ...] = (), neighbours: bool = True) -> DataFrame:
    """Located lines reduced in one pass to what all coverage statistics need.

    Two kinds of rows come out of a single scan and shuffle: one per square,
    serving cell and report (``_by_report`` true; they count reports), and one
    per square, serving cell and carrier/PCI texts of both sides, with line
    counts and sums. :func:`serving_from` and :func:`neighbours_from` finish
    them. Without ``neighbours`` the second kind leaves the neighbours' texts
    and sums out, which is all that serving statistics take.
    """
    cell = [*keys, "id", "ecgi"]
    texts = ["LteScEarfcn", "LteScPci", *(["LteNcEarfcn", "LteNcPci"] if neighbours else [])]
    sums = [*_sums("Sc"), *(_sums("Nc") if neighbours else [])]
    return located.groupingSets([[*cell, "reportid"], [*cell, *texts]], *cell, "reportid", *texts).agg(
        (F.grouping("reportid") == 0).alias("_by_report"), *sums, F.count(F.lit(1)).alias("_n"))


def _sums(side: str) -> list[Column]:
    return [sum_readings(f"Lte{side}{value}").alias(f"_s_{side}{value}") for value in ("RSRP", "RSRQ")]


def serving_stats(located: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per square and serving cell (and any extra ``keys``, such as a day):
    distinct reports, line means of serving RSRP and RSRQ, and the group's
    smallest (carrier, PCI) text pair.

    Output: ``*keys, id, ecgi, LteScEarfcn, LteScPci, reportNum, LteScRSRP,
    LteScRSRQ`` plus ``_lines``, ``_t_rsrp``, ``_t_rsrq`` for later use.
    """
    return serving_from(line_groups(located, keys, neighbours=False), keys)


def serving_from(groups: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """:func:`serving_stats` from the rows of :func:`line_groups`."""
    of_lines = ~F.col("_by_report")
    per_cell = groups.groupBy(*keys, "id", "ecgi").agg(
        F.count(F.when(F.col("_by_report"), F.col("reportid"))).alias("reportNum"),
        F.sum(F.when(of_lines, F.col("_n"))).alias("_lines"),
        merge_sums("_s_ScRSRP", of_lines).alias("_s_rsrp"),
        merge_sums("_s_ScRSRQ", of_lines).alias("_s_rsrq"),
        F.min(F.when(of_lines, F.struct("LteScEarfcn", "LteScPci"))).alias("_pair"))
    return per_cell.select(
        *keys, "id", "ecgi",
        F.col("_pair")["LteScEarfcn"].alias("LteScEarfcn"),
        F.col("_pair")["LteScPci"].alias("LteScPci"),
        F.col("reportNum").cast("long"),
        (mean_tenths("_s_rsrp", "_lines") / F.lit(10.0)).alias("LteScRSRP"),
        (mean_tenths("_s_rsrq", "_lines") / F.lit(10.0)).alias("LteScRSRQ"),
        F.col("_lines").cast("long").alias("_lines"),
        mean_tenths("_s_rsrp", "_lines").alias("_t_rsrp"),
        mean_tenths("_s_rsrq", "_lines").alias("_t_rsrq"))


SERVING_COLUMNS = ("id", "ecgi", "LteScEarfcn", "LteScPci", "reportNum", "LteScRSRP", "LteScRSRQ")


def neighbour_stats(located: DataFrame) -> DataFrame:
    """Per square, neighbour carrier and PCI (as text): line count and line
    means of neighbour RSRP and RSRQ; plus ``_t_rsrp``, ``_t_rsrq``."""
    return _neighbour_means(located.groupBy("id", "LteNcEarfcn", "LteNcPci").agg(
        F.count(F.lit(1)).alias("reportNum"), *_sums("Nc")))


def neighbours_from(groups: DataFrame) -> DataFrame:
    """:func:`neighbour_stats` from the rows of :func:`line_groups`."""
    return _neighbour_means(groups.where(~F.col("_by_report")).groupBy("id", "LteNcEarfcn", "LteNcPci").agg(
        F.sum("_n").alias("reportNum"), merge_sums("_s_NcRSRP").alias("_s_NcRSRP"),
        merge_sums("_s_NcRSRQ").alias("_s_NcRSRQ")))


def _neighbour_means(groups: DataFrame) -> DataFrame:
    return groups.select(
        "id", "LteNcEarfcn", "LteNcPci", F.col("reportNum").cast("long"),
        (mean_tenths("_s_NcRSRP", "reportNum") / F.lit(10.0)).alias("LteNcRSRP"),
        (mean_tenths("_s_NcRSRQ", "reportNum") / F.lit(10.0)).alias("LteNcRSRQ"),
        mean_tenths("_s_NcRSRP", "reportNum").alias("_t_rsrp"),
        mean_tenths("_s_NcRSRQ", "reportNum").alias("_t_rsrq"))


NEIGHBOUR_COLUMNS = ("id", "LteNcEarfcn", "LteNcPci", "reportNum", "LteNcRSRP", "LteNcRSRQ")


def carrier_means(stats: DataFrame, carrier: str) -> DataFrame:
    """Per square and carrier: report-weighted means of the already rounded
    group means, rounded again, and the total weight."""
    sums = stats.groupBy("id", carrier).agg(
        F.sum(F.col("_t_rsrp") * F.col("reportNum")).alias("_n_rsrp"),
        F.sum(F.col("_t_rsrq") * F.col("reportNum")).alias("_n_rsrq"),
        F.sum("reportNum").alias("reportNumSum"))
    return sums.select("id", carrier,
                       rounded_ratio("_n_rsrp", "reportNumSum").alias("avgRSRP"),
                       rounded_ratio("_n_rsrq", "reportNumSum").alias("avgRSRQ"),
                       F.col("reportNumSum").cast("long"))


def grid_summary(serving: DataFrame, grid: Grid, with_mean: bool = False) -> DataFrame:
    """Per occupied square: its bounds as written in the grid table, total
    serving reports, number of serving cells, and optionally the
    report-weighted mean serving RSRP (``LteScRSRP``)."""
    aggs = [F.sum("reportNum").cast("long").alias("reportNum"),
            F.count("ecgi").cast("long").alias("scellNum")]
    if with_mean:
        aggs.append(F.sum(F.col("_t_rsrp") * F.col("reportNum")).alias("_n_rsrp"))
    per_square = serving.groupBy("id").agg(*aggs)
    out = per_square.join(grid.text, "id")
    cols = ["id", "latitudeMin", "latitudeMax", "longitudeMin", "longitudeMax",
            "reportNum", "scellNum"]
    if with_mean:
        out = out.withColumn("LteScRSRP", rounded_ratio("_n_rsrp", "reportNum"))
        cols.append("LteScRSRP")
    return out.select(*cols)


def raw_square_summary(located: DataFrame, grid: Grid) -> DataFrame:
    """Per occupied square, straight from lines: bounds text, exact unrounded
    mean serving RSRP, line count and distinct serving cells."""
    per_cell = located.groupBy("id", "ecgi").agg(
        F.count(F.lit(1)).alias("_n"), sum_readings("LteScRSRP").alias("_s"))
    per_square = per_cell.groupBy("id").agg(
        merge_sums("_s").alias("_s"),
        F.sum("_n").cast("long").alias("reportNum"),
        F.count("ecgi").cast("long").alias("scellNum"))
    return per_square.join(grid.text, "id").select(
        "id", "latitudeMin", "latitudeMax", "longitudeMin", "longitudeMax",
        exact_mean("_s", "reportNum").alias("LteScRSRP"), "reportNum", "scellNum")


def square_line_stats(located: DataFrame, threshold: float = -110.0) -> DataFrame:
    """Per square: lines, lines whose serving RSRP is at least
    ``threshold``, and the exact sum of serving RSRP."""
    return located.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("LteScRSRP") >= F.lit(threshold)).alias("good_lines"),
        sum_readings("LteScRSRP").alias("_s_rsrp"))


def coverage_probability(located: DataFrame, threshold: float = -110.0) -> DataFrame:
    """Per square: the share of lines whose serving RSRP meets ``threshold``."""
    stats = square_line_stats(located, threshold)
    return stats.select("id", F.col("lines").cast("long"), F.col("good_lines").cast("long"),
                        (F.col("good_lines") / F.col("lines")).alias("probability"))


def weak_squares(located: DataFrame, threshold: float = -110.0) -> DataFrame:
    """Squares whose exact mean serving RSRP is below ``threshold``."""
    stats = square_line_stats(located, threshold)
    return stats.where(mean_below("_s_rsrp", "lines", threshold)).select(
        "id", exact_mean("_s_rsrp", "lines").alias("meanRSRP"), F.col("lines").cast("long"))


def overlap_squares(located: DataFrame, margin: float = 6.0, min_neighbours: int = 3) -> DataFrame:
    """Per square: its reports, and those that hear at least
    ``min_neighbours`` neighbours on the serving carrier that are at most
    ``margin`` dB weaker than the serving cell.

    A report's neighbours are a set, so repeated lines and files delivered
    twice change nothing. Lines without a report id are left out.
    """
    close = ((F.col("LteNcPci") != "NIL") & (F.col("LteNcEarfcn") == F.col("LteScEarfcn"))
             & (F.col("LteNcRSRP") >= F.col("LteScRSRP") - F.lit(margin)))
    reports = located.where(F.col("reportid") != "NIL").groupBy("id", "ecgi", "reportid").agg(
        F.size(F.collect_set(F.when(close, F.struct("LteNcEarfcn", "LteNcPci")))).alias("close"))
    return reports.groupBy("id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("close") >= min_neighbours).alias("overlap_reports")) \
        .withColumn("overlap_share", F.col("overlap_reports") / F.col("reports"))


def cell_footprint(serving: DataFrame) -> DataFrame:
    """Per serving cell: squares served, reports (distinct per square) and
    lines, from the per-square serving statistics."""
    return serving.groupBy("ecgi").agg(
        F.count("id").cast("long").alias("squares"),
        F.sum("reportNum").cast("long").alias("reports"),
        F.sum("_lines").cast("long").alias("lines"))


def best_server(serving: DataFrame) -> DataFrame:
    """Per square: the serving cell with most reports (ties by lowest cell
    id text) and its share of the square's reports. A window partition is
    the handful of cells heard in one square."""
    square = Window.partitionBy("id")
    ranked = (serving
              .withColumn("_total", F.sum("reportNum").over(square))
              .withColumn("_rn", F.row_number().over(
                  square.orderBy(F.col("reportNum").desc(), F.col("ecgi").asc()))))
    return ranked.where(F.col("_rn") == 1).select(
        "id", "ecgi", "reportNum", (F.col("reportNum") / F.col("_total")).alias("share"))


def carrier_mix(serving: DataFrame) -> DataFrame:
    """Per square and serving carrier: reports and their share of the
    square's reports."""
    per_carrier = serving.groupBy("id", "LteScEarfcn").agg(
        F.sum("reportNum").cast("long").alias("reports"))
    square = Window.partitionBy("id")
    return per_carrier.withColumn(
        "share", F.col("reports") / F.sum("reports").over(square))


def approx_reports(located: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Per square and serving cell: a HyperLogLog estimate of distinct reports,
    for inputs too large for exact distinct counts. With 2^12 buckets the
    standard error is below 2%. Sketches of few reports take a few bytes only,
    and most squares hear a cell in few reports."""
    # Sketches skip empty text, which is a report id like any other, so they get its hash.
    report = F.when(F.col("reportid").isNotNull(), F.xxhash64("reportid"))
    return located.groupBy("id", "ecgi").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(report, log_buckets)).cast("double").alias("reportNumApprox"))


def approx_rsrp_quantiles(located: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per square: lines and approximate 10th, 50th and 90th percentiles of
    serving RSRP (rank error at most ``lines / accuracy``)."""
    q = located.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.percentile_approx("LteScRSRP", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("id", "lines", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def hourly_cell_rsrp(located: DataFrame) -> DataFrame:
    """Per serving cell and measured local hour (first 13 characters of the
    measurement time, ``yyyy-MM-dd HH``): lines and rounded mean serving
    RSRP. Lines whose time is not of that form are left out."""
    hour = F.substring("measured_at", 1, 13)
    valid = F.try_to_timestamp(hour, F.lit("yyyy-MM-dd HH")).isNotNull() & \
        hour.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}$")
    timed = located.where(valid).withColumn("hour", hour)
    sums = timed.groupBy("ecgi", "hour").agg(
        F.count(F.lit(1)).alias("lines"), sum_readings("LteScRSRP").alias("_s"))
    return sums.select("ecgi", "hour", F.col("lines").cast("long"),
                       (mean_tenths("_s", "lines") / F.lit(10.0)).alias("LteScRSRP"))
