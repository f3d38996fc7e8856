"""Resolving neighbour measurements to real cells.

A neighbour is reported by carrier (EARFCN) and PCI only, and that pair is
reused across the network. A neighbour group (square, carrier, PCI) is
resolved in two steps:

1. a serving cell heard in the same square with the same carrier and PCI
   text explains it (several such cells give several rows);
2. otherwise the nearest catalogue site with that carrier and PCI, by
   squared distance in square indexes, ties by lowest cell id; with no
   such site the group keeps a null cell id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.geo import grid_distance
from cellscope.operators.coverage import NEIGHBOUR_COLUMNS
from cellscope.operators.grid import Grid, square_indexes

#: Labels of the two resolution steps (output data, kept as written):
#: matched by a serving cell, matched by the nearest site.
SERVING_MATCH = "Scell匹配"
NEAREST_MATCH = "最近小区匹配"

#: Largest located-site table broadcast to the candidate joins; larger
#: catalogues are joined by shuffle.
BROADCAST_SITES_LIMIT = 1_000_000


def _sites_side(sites: DataFrame, site_count: int | None) -> DataFrame:
    if site_count is not None and site_count <= BROADCAST_SITES_LIMIT:
        return F.broadcast(sites)
    return sites


def serving_match(neighbours: DataFrame, serving: DataFrame) -> DataFrame:
    """Each neighbour group with the serving cells of the same square whose
    carrier and PCI text equal the group's (left join: unmatched groups
    keep a null ``ecgi``)."""
    cells = serving.select(F.col("id").alias("_sid"), F.col("LteScEarfcn").alias("_se"),
                           F.col("LteScPci").alias("_sp"), F.col("ecgi"))
    cond = ((F.col("id") == F.col("_sid")) & (F.col("LteNcEarfcn") == F.col("_se"))
            & (F.col("LteNcPci") == F.col("_sp")))
    return neighbours.join(cells, cond, "left").drop("_sid", "_se", "_sp")


def site_candidates(unmatched: DataFrame, sites: DataFrame, grid: Grid,
                    site_count: int | None = None) -> DataFrame:
    """Every located site whose carrier and PCI equal the group's text read
    as integers (text that is not an integer matches nothing), with its
    squared grid distance; a group without any keeps one row with null
    ``ecgi`` and ``distance``."""
    gx, gy = square_indexes(grid)
    groups = unmatched.withColumn("_gx", gx).withColumn("_gy", gy) \
        .withColumn("_e", F.col("LteNcEarfcn").try_cast("int")) \
        .withColumn("_p", F.col("LteNcPci").try_cast("int"))
    side = _sites_side(sites.select(F.col("ecgi").alias("_site"), F.col("earfcn").alias("_se"),
                                    F.col("pci").alias("_sp"), F.col("xIndex").alias("_sx"),
                                    F.col("yIndex").alias("_sy")), site_count)
    cond = (F.col("_e") == F.col("_se")) & (F.col("_p") == F.col("_sp"))
    joined = groups.join(side, cond, "left")
    return joined.select(*NEIGHBOUR_COLUMNS, F.col("_site").alias("ecgi"),
                         F.when(F.col("_site").isNotNull(),
                                grid_distance("_gx", "_gy", "_sx", "_sy")).alias("distance"),
                         *[c for c in unmatched.columns if c.startswith("_t_")])


def nearest_site(unmatched: DataFrame, sites: DataFrame, grid: Grid,
                 site_count: int | None = None) -> DataFrame:
    """The closest site of each group's carrier and PCI (ties by lowest cell
    id); a null ``ecgi`` without any.

    The sites of one carrier and PCI travel as one array, so a group stays one
    row: there is no expansion to candidates and no ranking.
    """
    gx, gy = square_indexes(grid)
    groups = unmatched.withColumn("_gx", gx).withColumn("_gy", gy) \
        .withColumn("_e", F.col("LteNcEarfcn").try_cast("int")) \
        .withColumn("_p", F.col("LteNcPci").try_cast("int"))
    reused = sites.groupBy(F.col("earfcn").alias("_se"), F.col("pci").alias("_sp")).agg(
        F.collect_set(F.struct("xIndex", "yIndex", "ecgi")).alias("_sites"))
    joined = groups.join(_sites_side(reused, site_count),
                         (F.col("_e") == F.col("_se")) & (F.col("_p") == F.col("_sp")), "left")
    closest = F.array_min(F.transform("_sites", lambda site: F.struct(
        grid_distance(F.col("_gx"), F.col("_gy"), site["xIndex"], site["yIndex"]).alias("distance"),
        site["ecgi"].alias("ecgi"))))
    return joined.select(*NEIGHBOUR_COLUMNS, closest["ecgi"].alias("ecgi"),
                         F.lit(NEAREST_MATCH).alias("matchType"))


def resolve_neighbours(neighbours: DataFrame, serving: DataFrame, sites: DataFrame,
                       grid: Grid, site_count: int | None = None) -> DataFrame:
    """Neighbour groups with their resolved cell and how it was found."""
    matched_all = serving_match(neighbours, serving)
    matched = matched_all.where(F.col("ecgi").isNotNull()) \
        .withColumn("matchType", F.lit(SERVING_MATCH))
    unmatched = matched_all.where(F.col("ecgi").isNull()).drop("ecgi")
    nearest = nearest_site(unmatched, sites, grid, site_count)
    cols = [*NEIGHBOUR_COLUMNS, "ecgi", "matchType"]
    return nearest.select(*cols).unionByName(matched.select(*cols))


def band_match(neighbours: DataFrame, sites: DataFrame, grid: Grid, reach: int = 2,
               site_count: int | None = None) -> DataFrame:
    """Each neighbour group with every site of equal carrier and PCI within
    ``reach`` squares on both axes (null ``ecgi`` when none), duplicates
    removed.

    Instead of comparing a group with every site of its PCI, each site is
    expanded to the (2*reach+1)^2 squares it can match and joined on the
    exact square indexes: a bounded equi-join.
    """
    gx, gy = square_indexes(grid)
    groups = neighbours.select(*NEIGHBOUR_COLUMNS).withColumn("_gx", gx).withColumn("_gy", gy) \
        .withColumn("_e", F.col("LteNcEarfcn").try_cast("int")) \
        .withColumn("_p", F.col("LteNcPci").try_cast("int"))
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    reachable = (sites.select(F.col("ecgi").alias("_site"), F.col("earfcn").alias("_se"),
                              F.col("pci").alias("_sp"), "xIndex", "yIndex")
                 .withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
                 .select("_site", "_se", "_sp", (F.col("xIndex") + F.col("_dx")).alias("_rx"),
                         (F.col("yIndex") + F.col("_dy")).alias("_ry"))
                 .distinct())
    side = _sites_side(reachable, None if site_count is None else site_count * (2 * reach + 1) ** 2)
    cond = ((F.col("_e") == F.col("_se")) & (F.col("_p") == F.col("_sp"))
            & (F.col("_gx") == F.col("_rx")) & (F.col("_gy") == F.col("_ry")))
    joined = groups.join(side, cond, "left")
    return joined.select(*NEIGHBOUR_COLUMNS, F.col("_site").alias("ecgi")).distinct()


def neighbour_relations(groups: DataFrame, resolved: DataFrame) -> DataFrame:
    """Measured relations between serving cells and resolved neighbour
    cells: each located line counts once per resolved row of its neighbour
    group. ``groups`` are the lines as reduced by
    :func:`cellscope.operators.coverage.line_groups`, so the join works on
    aggregated rows."""
    per_group = groups.where(~F.col("_by_report")).groupBy("id", "LteNcEarfcn", "LteNcPci", "ecgi").agg(
        F.sum("_n").alias("_lines")).withColumnRenamed("ecgi", "serving_ecgi")
    targets = resolved.where(F.col("ecgi").isNotNull()).select(
        "id", "LteNcEarfcn", "LteNcPci", F.col("ecgi").alias("neighbour_ecgi"))
    pairs = per_group.join(targets, ["id", "LteNcEarfcn", "LteNcPci"])
    return pairs.groupBy("serving_ecgi", "neighbour_ecgi").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count_distinct("id").cast("long").alias("squares"))


def unresolved_neighbours(resolved: DataFrame) -> DataFrame:
    """Carrier and PCI pairs left without a cell: squares and lines."""
    return resolved.where(F.col("ecgi").isNull()).groupBy("LteNcEarfcn", "LteNcPci").agg(
        F.count_distinct("id").cast("long").alias("squares"),
        F.sum("reportNum").cast("long").alias("lines"))
