"""The map grid and the point-in-square lookup.

The grid is a table of rectangles, each the product of a longitude
interval (its column) and a latitude interval (its row). The distinct
intervals of each axis, sorted numerically, give the column index ``x``
and row index ``y``; a square's id is ``nx * y + x + 1``.

Looking a point up is a range join. Spark would plan a pure range
condition as a nested-loop join, so each axis is turned into an
equi-join: the axis span is cut into buckets about one interval wide,
every bucket lists the intervals that touch it (highest index first), and
a point joins its bucket by hash and picks the first listed interval that
contains it. The bucket table has about as many rows as the axis has
intervals (the square root of the grid size), is size-checked, and is
broadcast, so the facts are never shuffled for the lookup. Intervals may
be uneven, have gaps or overlap; a point on a shared edge goes to the
higher index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellscope.functions.numbers import is_finite_decimal, parse_number

#: Text columns of a grid table.
GRID_COLUMNS = ("id", "longitudeMin", "longitudeMax", "latitudeMin", "latitudeMax")

#: Largest bucket table that is broadcast; beyond it the lookup becomes a
#: shuffled hash join on the bucket.
BROADCAST_BUCKETS_LIMIT = 2_000_000


class GridError(ValueError):
    """The grid table is malformed or inconsistent."""


@dataclass
class AxisLookup:
    """Bucketed interval list of one axis."""

    origin: float
    width: float
    buckets: DataFrame  # bucket bigint, cands array<struct<idx int, lo double, hi double>>
    size: int

    def bucket_of(self, value: Column) -> Column:
        return F.floor((value - F.lit(self.origin)) / F.lit(self.width)).cast("long")


@dataclass
class Grid:
    """A loaded, checked grid."""

    squares: DataFrame   # id, four bounds as doubles, xIndex, yIndex
    text: DataFrame      # id int and the four bounds as their original text
    axes: DataFrame      # axis 'lon'/'lat', idx, lo, hi
    nx: int
    ny: int
    lon: AxisLookup
    lat: AxisLookup


def axis_intervals(typed: DataFrame, lo: str, hi: str) -> DataFrame:
    """Distinct ``(lo, hi)`` intervals of one axis with their 0-based index
    in numeric order (by lo, then hi).

    The window has no partition key on purpose: it numbers the distinct
    intervals of one axis, at most a few thousand rows even for a grid of
    millions of squares.
    """
    distinct = typed.select(F.col(lo).alias("lo"), F.col(hi).alias("hi")).distinct()
    order = Window.orderBy("lo", "hi")
    return distinct.withColumn("idx", (F.row_number().over(order) - 1).cast("int")) \
        .select("idx", "lo", "hi")


def _lookup(axis: DataFrame, n: int, origin: float, top: float) -> AxisLookup:
    """Bucket table of an axis with ``n`` intervals spanning
    ``[origin, top]``. Buckets are ``(top - origin) / n`` wide, so there are
    at most ``n + 1`` of them; that bound decides the broadcast."""
    width = (top - origin) / n if n and top > origin else 1.0
    look = AxisLookup(origin=float(origin), width=float(width), buckets=axis, size=n + 1)
    first = look.bucket_of(F.col("lo"))
    last = look.bucket_of(F.col("hi"))
    exploded = axis.select(F.explode(F.sequence(first, last)).alias("bucket"),
                           F.struct("idx", "lo", "hi").alias("cand"))
    look.buckets = exploded.groupBy("bucket").agg(
        F.sort_array(F.collect_list("cand"), asc=False).alias("cands")).cache()
    return look


def load_grid(raw: DataFrame, validate: bool = True) -> Grid:
    """Type, index and check a grid table.

    Fails (``GridError``) when an id or bound does not parse, an id
    repeats, or an id differs from ``nx * yIndex + xIndex + 1``. The checks
    take two aggregation passes over the grid; the typed grid, its axes
    and the lookup buckets are cached for the queries that follow.
    """
    parse_ok = None
    for c in GRID_COLUMNS[1:]:
        ok = is_finite_decimal(F.col(c))
        parse_ok = ok if parse_ok is None else parse_ok & ok
    id_ok = F.trim(F.col("id")).try_cast("int").isNotNull()
    typed = raw.select(F.trim(F.col("id")).try_cast("int").alias("id"),
                       *[parse_number(F.col(c)).alias(c) for c in GRID_COLUMNS[1:]],
                       (parse_ok & id_ok).alias("_ok")).cache()
    stats = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_if(~F.col("_ok")).alias("bad"),
        F.count_distinct("longitudeMin", "longitudeMax").alias("nx"),
        F.count_distinct("latitudeMin", "latitudeMax").alias("ny"),
        F.min("longitudeMin").alias("lon_lo"), F.max("longitudeMax").alias("lon_hi"),
        F.min("latitudeMin").alias("lat_lo"), F.max("latitudeMax").alias("lat_hi")).first()
    if validate:
        if stats["bad"]:
            raise GridError(f"{stats['bad']} grid rows have ids or bounds that do not parse as numbers")
        if stats["ids"] != stats["rows"]:
            raise GridError(f"grid ids repeat: {stats['rows']} rows, {stats['ids']} distinct ids")
    typed = typed.drop("_ok")
    nx, ny = stats["nx"], stats["ny"]
    lon_axis = axis_intervals(typed, "longitudeMin", "longitudeMax").cache()
    lat_axis = axis_intervals(typed, "latitudeMin", "latitudeMax").cache()
    lon_key = lon_axis.withColumnRenamed("idx", "xIndex") \
        .withColumnRenamed("lo", "longitudeMin").withColumnRenamed("hi", "longitudeMax")
    lat_key = lat_axis.withColumnRenamed("idx", "yIndex") \
        .withColumnRenamed("lo", "latitudeMin").withColumnRenamed("hi", "latitudeMax")
    squares = (typed
               .join(F.broadcast(lon_key), ["longitudeMin", "longitudeMax"], "left")
               .join(F.broadcast(lat_key), ["latitudeMin", "latitudeMax"], "left")
               .select("id", *GRID_COLUMNS[1:], "xIndex", "yIndex")).cache()
    if validate:
        mismatched = squares.where(
            F.col("id") != F.lit(nx) * F.col("yIndex") + F.col("xIndex") + 1).limit(1).count()
        if mismatched:
            raise GridError(f"grid ids differ from nx*y + x + 1 (nx={nx})")
    text = raw.select(F.trim(F.col("id")).try_cast("int").alias("id"), *GRID_COLUMNS[1:])
    axes = lon_axis.withColumn("axis", F.lit("lon")).unionByName(
        lat_axis.withColumn("axis", F.lit("lat"))).select("axis", "idx", "lo", "hi")
    return Grid(squares=squares, text=text, axes=axes, nx=nx, ny=ny,
                lon=_lookup(lon_axis, nx, stats["lon_lo"], stats["lon_hi"]),
                lat=_lookup(lat_axis, ny, stats["lat_lo"], stats["lat_hi"]))


def _axis_index(df: DataFrame, look: AxisLookup, value: str, out: str, how: str) -> DataFrame:
    key = f"_{out}_bucket"
    buckets = look.buckets.withColumnRenamed("bucket", key).withColumnRenamed("cands", f"_{out}_cands")
    if look.size <= BROADCAST_BUCKETS_LIMIT:
        buckets = F.broadcast(buckets)
    joined = df.withColumn(key, look.bucket_of(F.col(value))).join(buckets, key, how)
    v = F.col(value)
    hit = F.get(F.filter(F.col(f"_{out}_cands"), lambda c: (c["lo"] <= v) & (v <= c["hi"])), 0)
    return joined.withColumn(out, hit["idx"]).drop(key, f"_{out}_cands")


def assign_squares(points: DataFrame, grid: Grid, lon: str = "UELongitude",
                   lat: str = "UELatitude", keep_origin_bins: bool = False,
                   keep_unlocated: bool = False) -> DataFrame:
    """Add ``id``, ``xIndex`` and ``yIndex`` of the square holding each point.

    A point is in column x when ``lo <= lon <= hi`` of that interval, and
    likewise for rows; on a shared edge the higher index wins. Points off
    the grid, and points in column 0 or row 0 (unless
    ``keep_origin_bins``), get no square: they are dropped, or kept with
    null square columns when ``keep_unlocated``.
    """
    how = "left" if keep_unlocated else "inner"
    out = _axis_index(points, grid.lon, lon, "xIndex", how)
    out = _axis_index(out, grid.lat, lat, "yIndex", how)
    low = 0 if keep_origin_bins else 1
    inside = (F.col("xIndex") >= low) & (F.col("yIndex") >= low)
    square = F.when(inside, F.lit(grid.nx) * F.col("yIndex") + F.col("xIndex") + 1)
    out = out.withColumn("id", square.cast("int")) \
        .withColumn("xIndex", F.when(inside, F.col("xIndex")).cast("int")) \
        .withColumn("yIndex", F.when(inside, F.col("yIndex")).cast("int"))
    if not keep_unlocated:
        out = out.where(F.col("id").isNotNull())
    return out


def square_indexes(grid: Grid, id_col: str = "id") -> tuple[Column, Column]:
    """Column and row index of a square id, by arithmetic on ``nx``."""
    zero_based = F.col(id_col) - 1
    return (F.pmod(zero_based, F.lit(grid.nx)).cast("int"),
            F.floor(zero_based / F.lit(grid.nx)).cast("int"))
