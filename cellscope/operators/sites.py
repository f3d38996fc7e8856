"""Cell sites on the grid."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellscope.functions.geo import grid_distance
from cellscope.functions.numbers import is_finite_decimal, parse_number
from cellscope.functions.text import id_suffix
from cellscope.operators.grid import Grid, assign_squares

#: Columns of a located site.
LOCATED_SITE_COLUMNS = ("ecgi", "pci", "earfcn", "id", "xIndex", "yIndex")


def _complete(sites: DataFrame):
    return (F.col("pci").isNotNull() & F.col("earfcn").isNotNull()
            & is_finite_decimal("longitude") & is_finite_decimal("latitude"))


def _placed(sites: DataFrame, grid: Grid, keep_unlocated: bool) -> DataFrame:
    points = sites.withColumnRenamed("id", "_site_id").withColumn("_complete", _complete(sites)) \
        .withColumn("_lon", F.when(F.col("_complete"), parse_number("longitude"))) \
        .withColumn("_lat", F.when(F.col("_complete"), parse_number("latitude")))
    if not keep_unlocated:
        points = points.where(F.col("_complete"))
    return assign_squares(points, grid, "_lon", "_lat", keep_unlocated=keep_unlocated)


def locate_sites(sites: DataFrame, grid: Grid) -> DataFrame:
    """Complete sites that fall in a usable square: short cell id (last two
    segments of the global id), PCI, carrier, and the square. A cell listed
    twice gives two rows."""
    placed = _placed(sites, grid, keep_unlocated=False)
    return placed.select(id_suffix("ecgi", 2).alias("ecgi"), "pci", "earfcn", "id",
                         "xIndex", "yIndex")


def site_positions(sites: DataFrame, grid: Grid) -> DataFrame:
    """Short cell id, square and own coordinates (``lon``, ``lat``) of the
    sites that :func:`locate_sites` places."""
    return _placed(sites, grid, keep_unlocated=False).select(
        id_suffix("ecgi", 2).alias("ecgi"), "id", "xIndex", "yIndex",
        F.col("_lon").alias("lon"), F.col("_lat").alias("lat"))


def off_grid_sites(sites: DataFrame, grid: Grid) -> DataFrame:
    """Catalogue rows that cannot be placed: ``incomplete`` (no PCI or
    carrier, or a coordinate that is not a finite number) or ``outside``
    (no usable square)."""
    placed = _placed(sites, grid, keep_unlocated=True)
    reason = F.when(~F.col("_complete"), F.lit("incomplete")).otherwise(F.lit("outside"))
    return placed.where(F.col("id").isNull()).select(
        F.col("_site_id").alias("id"), "ecgi", reason.alias("reason"))


def latest_sites(sites: DataFrame) -> DataFrame:
    """One row per global cell id: the latest ``updated_at``, ties by the
    highest row id. Each window partition holds the few listings of one
    cell."""
    return _latest(sites, F.col("ecgi"))


def latest_cells(sites: DataFrame) -> DataFrame:
    """:func:`latest_sites` per short cell id, the one that measurement reports
    use: of networks that share a short id, the latest listing counts."""
    return _latest(sites, id_suffix("ecgi", 2))


def _latest(sites: DataFrame, cell: Column) -> DataFrame:
    order = Window.partitionBy(cell).orderBy(F.col("updated_at").desc_nulls_last(), F.col("id").desc())
    return sites.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def audit_catalogue(parsed: DataFrame, sites: DataFrame) -> DataFrame:
    """Every cell of the catalogue or the measured lines, and how the two fit.

    ``status`` is ``unlisted`` (measured, not in the catalogue), ``silent``
    (listed, no lines), ``agrees`` if the catalogue's carrier and PCI are the
    pair most lines of the cell have (ties: the smallest pair), else
    ``differs``. ``parsed`` are usable lines, on the grid or not.
    """
    pair = ["LteScEarfcn", "LteScPci"]
    counts = parsed.where(F.col("ecgi") != "NIL").groupBy("ecgi", *pair).agg(F.count(F.lit(1)).alias("n"))
    measured = counts.groupBy("ecgi").agg(
        F.sum("n").alias("lines"), F.min(F.struct((-F.col("n")).alias("n"), *pair)).alias("usual"))
    listed = latest_cells(sites).select(id_suffix("ecgi", 2).alias("ecgi"), "earfcn", "pci", F.lit(True).alias("listed"))
    earfcn, pci = F.col("usual.LteScEarfcn"), F.col("usual.LteScPci")
    agrees = (earfcn.try_cast("int") == F.col("earfcn")) & (pci.try_cast("int") == F.col("pci"))
    status = (F.when(F.col("listed").isNull(), "unlisted").when(F.col("lines").isNull(), "silent")
              .when(agrees, "agrees").otherwise("differs"))
    return listed.join(measured, "ecgi", "full").select(
        "ecgi", status.alias("status"), "earfcn", "pci", earfcn.alias("measured_earfcn"),
        pci.alias("measured_pci"), F.coalesce("lines", F.lit(0)).alias("lines"))


def close_pairs(left: DataFrame, right: DataFrame, same: list[str], max_distance: int) -> DataFrame:
    """Pairs of rows with equal ``same`` columns whose squares are at most
    ``max_distance`` apart (squared square indexes), as columns ``a_*`` and
    ``b_*`` and their ``distance``.

    Rows are binned into blocks one search radius wide, and each row of
    ``left`` is joined only with the rows of its own and the eight
    neighbouring blocks. Every pair within the radius shares or touches a
    block, so the result is exact.
    """
    block = isqrt(max_distance) + 1

    def binned(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bx", F.floor(F.col("xIndex") / block).cast("long")) \
            .withColumn("_by", F.floor(F.col("yIndex") / block).cast("long"))

    a = binned(left)
    a = a.select(*[F.col(c).alias(f"a_{c}") for c in a.columns])
    shifts = F.array(*[F.struct(F.lit(dx).alias("_dx"), F.lit(dy).alias("_dy"))
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    b = binned(right).select("*", F.inline(shifts)) \
        .withColumn("_bx", F.col("_bx") + F.col("_dx")).withColumn("_by", F.col("_by") + F.col("_dy")).drop("_dx", "_dy")
    b = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    condition = [F.col(f"a_{c}") == F.col(f"b_{c}") for c in [*same, "_bx", "_by"]]
    distance = grid_distance("a_xIndex", "a_yIndex", "b_xIndex", "b_yIndex")
    return a.join(b, condition).withColumn("distance", distance).where(F.col("distance") <= max_distance) \
        .drop("a__bx", "a__by", "b__bx", "b__by")


def confusable_pairs(located: DataFrame, max_distance: int = 400) -> DataFrame:
    """Pairs of different short cell ids with the same carrier and PCI whose
    closest placements are at most ``max_distance`` apart (squared square
    indexes)."""
    sites = located.select("ecgi", "earfcn", "pci", "xIndex", "yIndex")
    close = close_pairs(sites, sites, ["earfcn", "pci"], max_distance).where(F.col("a_ecgi") < F.col("b_ecgi"))
    return close.groupBy(F.col("a_ecgi").alias("ecgi_a"), F.col("b_ecgi").alias("ecgi_b"),
                         F.col("a_earfcn").alias("earfcn"), F.col("a_pci").alias("pci")) \
        .agg(F.min("distance").alias("distance"))
