"""Signal per tile of a zoomable map.

A tile of level 0 is one grid square; every higher level joins two by two
tiles of the level below. Each level is built from the one below, by adding
counts and exact sums, so the report lines are read once and a level has
about a quarter of the rows of the one it comes from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.numbers import exact_mean, merge_sums, sum_readings
from cellscope.operators.grid import Grid
from cellscope.session import shared_dir


def square_tiles(located: DataFrame) -> DataFrame:
    """Level 0 from located lines: ``tileX``, ``tileY``, ``lines``,
    ``squares`` and the sum of serving RSRP (``total``)."""
    return located.groupBy(F.col("xIndex").alias("tileX"), F.col("yIndex").alias("tileY")).agg(
        F.count(F.lit(1)).alias("lines"), F.lit(1).cast("long").alias("squares"),
        sum_readings("LteScRSRP").alias("total"))


def parent_tiles(tiles: DataFrame) -> DataFrame:
    """The next higher level of ``tiles``."""
    return tiles.groupBy(F.shiftright("tileX", 1).alias("tileX"), F.shiftright("tileY", 1).alias("tileY")).agg(
        F.sum("lines").alias("lines"), F.sum("squares").alias("squares"), merge_sums("total").alias("total"))


def top_level(grid: Grid) -> int:
    """The first level at which one tile covers the whole grid."""
    return (max(grid.nx, grid.ny, 1) - 1).bit_length()


def tile_levels(located: DataFrame, grid: Grid) -> list[DataFrame]:
    """The tiles of every level from 0 to :func:`top_level`, each kept in the
    shared checkpoint folder for the level above and for readers."""
    shared_dir(located.sparkSession)
    levels = [square_tiles(located).checkpoint()]
    for _ in range(top_level(grid)):
        levels.append(parent_tiles(levels[-1]).checkpoint())
    return levels


def zoom_levels(located: DataFrame, grid: Grid) -> DataFrame:
    """One row per level and tile with located lines: ``level, tileX, tileY,
    lines, squares, meanRSRP`` (the unrounded mean over the tile's lines)."""
    return reduce(DataFrame.unionByName, [
        tiles.select(F.lit(level).alias("level"), "tileX", "tileY", "lines", "squares",
                     exact_mean("total", "lines").alias("meanRSRP"))
        for level, tiles in enumerate(tile_levels(located, grid))])
