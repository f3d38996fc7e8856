"""Estimating coverage where no handset reported.

``gap_fill`` spreads measured square means into empty squares by repeated
neighbour averaging (a Jacobi relaxation with the measured squares held
fixed), from coarse tiles down to squares. ``fit_rsrp_model`` / ``predict_rsrp`` learn serving RSRP from the
distance and bearing between a square and its serving site with Spark ML
linear regression, and predict it for empty squares from the sites near
them. Both run as joins and aggregations over the square table; the
relaxation checkpoints its values every round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.grid import Grid
from cellscope.operators.pyramid import top_level
from cellscope.session import shared_dir

EARTH_RADIUS_M = 6_371_000.0


def _settle(tiles: DataFrame, tolerance: float, rounds: int) -> tuple[DataFrame, int]:
    """Average tiles ``(x, y, fixed, rsrp, changed)`` with their neighbours until none
    moves by more than ``tolerance``; ``rounds`` is the number of rounds before.

    Every tile sends its value to itself and its four neighbours, so a round is one aggregation.
    Its own value counts in the mean: without it, neighbours would swap high and low values for long.
    """
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx, dy in ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))])
    own = "dx = 0 and dy = 0"
    for step in count(rounds + 1):
        met = tiles.select("*", F.inline(steps)).groupBy((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")).agg(
            *[F.expr(f"max(if({own}, {name}, null))").alias(name) for name in ("fixed", "rsrp", "changed")],
            F.avg("rsrp").alias("_around")).where("changed is not null")
        moved = met.withColumn("_new", F.coalesce("fixed", "_around", "rsrp"))
        changes = F.col("_new").isNotNull() & (F.col("rsrp").isNull() | (F.abs(F.col("_new") - F.col("rsrp")) > tolerance))
        tiles = moved.select("x", "y", "fixed", F.col("_new").alias("rsrp"),
                             F.when(changes, F.lit(step)).otherwise(F.col("changed")).alias("changed")).checkpoint()
        if tiles.where(F.col("changed") == step).isEmpty():
            return tiles, step


def gap_fill(measured: DataFrame, grid: Grid, tolerance: float = 0.05) -> DataFrame:
    """Every grid square with a serving RSRP estimate.

    ``measured`` holds ``id`` and ``meanRSRP`` of squares with reports; they keep
    their value. Empty squares settle at the mean of their neighbours. Averaging
    alone moves values by one square a round, so a wide hole would take as many
    rounds as it is wide. Therefore tiles of two by two squares, of two by two of
    those and so on are settled first, from the first level without an empty tile
    down, and each level starts from the values of the one above.

    Output: ``id``, ``xIndex``, ``yIndex``, ``rsrp`` (null only if nothing is
    measured), ``measured``, ``rounds`` (the round that last moved the value by
    more than ``tolerance`` dB, counted over all levels; 0 if none did).
    """
    shared_dir(measured.sparkSession)
    levels = [grid.squares.select("id", F.col("xIndex").alias("x"), F.col("yIndex").alias("y")).join(
        measured.select("id", F.col("meanRSRP").alias("fixed")), "id", "left").select("x", "y", "fixed").checkpoint()]
    while len(levels) <= top_level(grid) and not levels[-1].where("fixed is null").isEmpty():
        levels.append(levels[-1].groupBy(F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y"))
                      .agg(F.avg("fixed").alias("fixed")).checkpoint())
    tiles, rounds = levels.pop().select("x", "y", "fixed", F.col("fixed").alias("rsrp"), F.lit(0).alias("changed")), 0
    while levels:
        above = tiles.select(F.col("x").alias("_x"), F.col("y").alias("_y"), "rsrp")
        finer = levels.pop().withColumns({"_x": F.shiftright("x", 1), "_y": F.shiftright("y", 1)}).join(above, ["_x", "_y"])
        tiles, rounds = _settle(finer.select("x", "y", "fixed", F.coalesce("fixed", "rsrp").alias("rsrp"), F.lit(0).alias("changed")),
                                tolerance, rounds)
    return tiles.select((F.lit(grid.nx) * F.col("y") + F.col("x") + 1).cast("int").alias("id"), F.col("x").alias("xIndex"),
                        F.col("y").alias("yIndex"), "rsrp", F.col("fixed").isNotNull().alias("measured"), F.col("changed").alias("rounds"))


def _square_centres(grid: Grid) -> DataFrame:
    return grid.squares.select(
        "id", "xIndex", "yIndex",
        ((F.col("longitudeMin") + F.col("longitudeMax")) / 2).alias("_clon"),
        ((F.col("latitudeMin") + F.col("latitudeMax")) / 2).alias("_clat"))


def distance_bearing(lon1: str, lat1: str, lon2: str, lat2: str) -> tuple:
    """Great-circle distance (metres) and initial bearing (radians) from
    point 1 (a site) to point 2 (a square centre)."""
    p1, p2 = F.radians(F.col(lat1)), F.radians(F.col(lat2))
    dl = F.radians(F.col(lon2) - F.col(lon1))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))
    bearing = F.atan2(F.sin(dl) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl))
    return dist, bearing


def _features(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    feats = df.withColumn("log_distance", F.log10(F.col("distance_m") + F.lit(10.0))) \
        .withColumn("sin_bearing", F.sin("bearing")).withColumn("cos_bearing", F.cos("bearing"))
    return VectorAssembler(inputCols=["log_distance", "sin_bearing", "cos_bearing"],
                           outputCol="features").transform(feats)


def training_rows(serving: DataFrame, sites: DataFrame, grid: Grid) -> DataFrame:
    """Per (serving cell, square): mean serving RSRP, line count as weight,
    and distance and bearing from the cell's site to the square centre.
    ``sites`` has ``ecgi`` (short id), ``lon``, ``lat``, one row per cell."""
    joined = serving.select("id", "ecgi", "LteScRSRP", F.col("_lines").alias("weight")) \
        .join(sites, "ecgi").join(_square_centres(grid), "id")
    dist, bearing = distance_bearing("lon", "lat", "_clon", "_clat")
    return joined.withColumn("distance_m", dist).withColumn("bearing", bearing)


def fit_rsrp_model(training: DataFrame):
    """Weighted linear regression of RSRP on log distance and bearing."""
    from pyspark.ml.regression import LinearRegression

    model = LinearRegression(featuresCol="features", labelCol="LteScRSRP", weightCol="weight",
                             regParam=0.01)
    return model.fit(_features(training))


def predict_rsrp(model, empty_squares: DataFrame, sites: DataFrame, grid: Grid,
                 reach: int = 20) -> DataFrame:
    """For each empty square, the site within ``reach`` squares (on both
    axes) with the highest predicted RSRP. The reach doubles for squares
    that have no site so near, until it spans the grid, so every square
    gets a prediction if any site exists."""
    shared_dir(empty_squares.sparkSession)
    left = empty_squares.select("id").distinct().checkpoint()
    found = None
    while True:
        best = _best_site_within(model, left, sites, grid, reach).checkpoint()
        found = best if found is None else found.unionByName(best)
        left = left.join(best, "id", "left_anti").checkpoint()
        if reach >= max(grid.nx, grid.ny) or left.isEmpty():
            return found
        reach *= 2


def _best_site_within(model, squares: DataFrame, sites: DataFrame, grid: Grid, reach: int) -> DataFrame:
    """The best predicted site of each square that has one within ``reach``.
    Sites are expanded over blocks of ``reach + 1`` squares, so each square
    meets only nearby sites."""
    block = reach + 1
    centres = _square_centres(grid).join(squares, "id") \
        .withColumn("_bx", F.floor(F.col("xIndex") / block)).withColumn("_by", F.floor(F.col("yIndex") / block))
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    near = sites.select("ecgi", "lon", "lat", F.col("xIndex").alias("_sx"), F.col("yIndex").alias("_sy"),
                        F.floor(F.col("xIndex") / block).alias("_sbx"),
                        F.floor(F.col("yIndex") / block).alias("_sby")) \
        .select("*", F.inline(shifts)) \
        .select("ecgi", "lon", "lat", "_sx", "_sy", (F.col("_sbx") + F.col("dx")).alias("_bx"),
                (F.col("_sby") + F.col("dy")).alias("_by"))
    pairs = centres.join(near, ["_bx", "_by"]).where(
        (F.abs(F.col("xIndex") - F.col("_sx")) <= reach) & (F.abs(F.col("yIndex") - F.col("_sy")) <= reach))
    dist, bearing = distance_bearing("lon", "lat", "_clon", "_clat")
    scored = model.transform(_features(pairs.withColumn("distance_m", dist).withColumn("bearing", bearing)))
    best = scored.groupBy("id").agg(F.max_by(F.struct("ecgi", "distance_m", "prediction"),
                                             F.col("prediction")).alias("_b"))
    return best.select("id", F.col("_b")["ecgi"].alias("ecgi"),
                       F.col("_b")["distance_m"].alias("distance_m"),
                       F.col("_b")["prediction"].alias("predictedRSRP"))

