"""Coverage queries over a folder holding ``mr_lines``, ``grid_squares`` and
``cell_sites``.

Every function takes a session and the folder and returns a DataFrame.
The grid is loaded and checked once per call (a small eager step that also
fixes ``nx`` and the lookup buckets); everything else is lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.geo import grid_distance
from cellscope.functions.numbers import exact_mean
from cellscope.operators import coverage as cov
from cellscope.operators import neighbours as nb
from cellscope.operators import sites as st
from cellscope.operators.clusters import connected_squares
from cellscope.operators.estimation import fit_rsrp_model, gap_fill, predict_rsrp, training_rows
from cellscope.operators.grid import Grid, assign_squares, load_grid
from cellscope.session import last_change, shared_dir
from cellscope.sources.catalogue import catalogue_columns, read_grid_csv, read_grid_table, read_site_table
from cellscope.sources.events import table_path
from cellscope.sources.reports import (
    PARSED_COLUMNS,
    distinct_lines,
    file_day,
    known_id_lines,
    parse_lines,
    read_line_files,
    read_line_table,
    reject_lines,
)

LOCATED_COLUMNS = PARSED_COLUMNS + ("id", "xIndex", "yIndex")

#: Grids already loaded and checked, per application, grid table and the
#: table's last change. Every coverage query reads the grid, so its small
#: cached form (typed squares, axes, lookup buckets) is reused until the
#: table is written again.
_GRIDS: dict[tuple, Grid] = {}


class CoverageInputs:
    """The three coverage inputs of a folder, read with declared schemas.

    ``line_files`` (paths or globs of raw report files) and ``grid_csv`` take
    the place of the folder's line and grid tables; ``lines`` chooses among
    the lines read.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, line_files: list[str] | None = None,
                 grid_csv: str | None = None, lines: Column | None = None):
        self.spark = spark
        self.lines = read_line_files(spark, line_files) if line_files else \
            read_line_table(spark, table_path(tables_dir, "mr_lines"))
        if lines is not None:
            self.lines = self.lines.where(lines)
        self.grid_path = grid_csv or table_path(tables_dir, "grid_squares")
        self.grid_raw = read_grid_csv(spark, grid_csv) if grid_csv else read_grid_table(spark, self.grid_path)
        self.sites = read_site_table(spark, table_path(tables_dir, "cell_sites"))
        self._grid: Grid | None = None
        self._groups: DataFrame | None = None

    @property
    def grid(self) -> Grid:
        if self._grid is None:
            key = (self.spark.sparkContext.applicationId, self.grid_path, *last_change(self.spark, self.grid_path))
            if key not in _GRIDS:
                _GRIDS[key] = load_grid(self.grid_raw)
            self._grid = _GRIDS[key]
        return self._grid

    def located(self, keep_time: bool = False) -> DataFrame:
        return assign_squares(parse_lines(self.lines, keep_time), self.grid)

    def located_sites(self) -> DataFrame:
        return st.locate_sites(self.sites, self.grid)

    def serving(self) -> DataFrame:
        return cov.serving_stats(self.located())

    def neighbours(self) -> DataFrame:
        return cov.neighbour_stats(self.located())

    def line_groups(self) -> DataFrame:
        """The located lines, parsed and reduced once and kept in the shared
        checkpoint folder for all statistics built on them."""
        if self._groups is None:
            shared_dir(self.spark)
            self._groups = cov.line_groups(self.located()).checkpoint()
        return self._groups

    def serving_matches(self) -> DataFrame:
        groups = self.line_groups()
        return nb.serving_match(cov.neighbours_from(groups), cov.serving_from(groups))

    def resolved(self) -> DataFrame:
        groups = self.line_groups()
        return nb.resolve_neighbours(cov.neighbours_from(groups), cov.serving_from(groups),
                                     self.located_sites(), self.grid, self.site_count())

    def site_count(self) -> int:
        return self.sites.count()


# ---- report lines ------------------------------------------------------------

def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable report lines with the twelve typed fields."""
    return parse_lines(CoverageInputs(spark, tables_dir).lines)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable report lines with the reason."""
    return reject_lines(CoverageInputs(spark, tables_dir).lines)


def known_id_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines whose serving cell id and report id are present."""
    return known_id_lines(parse_lines(CoverageInputs(spark, tables_dir).lines))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw line once."""
    return distinct_lines(CoverageInputs(spark, tables_dir).lines)


# ---- grid and sites ------------------------------------------------------------

def loaded_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked grid with typed bounds and square indexes."""
    return CoverageInputs(spark, tables_dir).grid.squares


def grid_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two grid axes with their interval indexes."""
    return CoverageInputs(spark, tables_dir).grid.axes


def position_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct handset position of usable lines with its square."""
    inputs = CoverageInputs(spark, tables_dir)
    positions = parse_lines(inputs.lines).select("UELongitude", "UELatitude").distinct()
    return assign_squares(positions, inputs.grid).select(
        "UELongitude", "UELatitude", "id", "xIndex", "yIndex")


def located_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines with the square of their handset position."""
    return CoverageInputs(spark, tables_dir).located().select(*LOCATED_COLUMNS)


def located_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete catalogue sites placed on the grid."""
    return CoverageInputs(spark, tables_dir).located_sites()


def unplaced_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows that cannot be placed, and why."""
    inputs = CoverageInputs(spark, tables_dir)
    return st.off_grid_sites(inputs.sites, inputs.grid)


def site_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue columns the coverage job reads. In production this is
    :func:`cellscope.sources.catalogue.read_sites_jdbc`; here the Parquet
    export of the same table stands in."""
    return catalogue_columns(CoverageInputs(spark, tables_dir).sites)


def latest_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per cell."""
    return st.latest_sites(CoverageInputs(spark, tables_dir).sites)


def unlocated_positions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file day: usable lines, located lines and their difference."""
    inputs = CoverageInputs(spark, tables_dir)
    parsed = parse_lines(inputs.lines)
    tagged = assign_squares(parsed, inputs.grid, keep_unlocated=True)
    counts = tagged.groupBy(file_day().alias("day")).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count("id").alias("located_lines"))
    return counts.select("day", F.col("valid_lines").cast("long"), F.col("located_lines").cast("long"),
                         (F.col("valid_lines") - F.col("located_lines")).cast("long")
                         .alias("unlocated_lines"))


def confusable_sites(spark: SparkSession, tables_dir: str, max_distance: int = 400) -> DataFrame:
    """Nearby site pairs sharing carrier and PCI."""
    return st.confusable_pairs(CoverageInputs(spark, tables_dir).located_sites(), max_distance)


# ---- coverage tables -----------------------------------------------------------

def serving_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per square and serving cell: reports and rounded mean RSRP/RSRQ."""
    return CoverageInputs(spark, tables_dir).serving().select(*cov.SERVING_COLUMNS)


def neighbour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per square and neighbour carrier/PCI: lines, means and resolved cell."""
    return CoverageInputs(spark, tables_dir).resolved()


def grid_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied square: bounds text, reports and serving cells."""
    inputs = CoverageInputs(spark, tables_dir)
    return cov.grid_summary(inputs.serving(), inputs.grid)


def serving_carrier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per square and serving carrier: weighted mean RSRP/RSRQ."""
    return cov.carrier_means(CoverageInputs(spark, tables_dir).serving(), "LteScEarfcn")


def neighbour_carrier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per square and neighbour carrier: weighted mean RSRP/RSRQ of the
    neighbour groups before resolution."""
    return cov.carrier_means(CoverageInputs(spark, tables_dir).neighbours(), "LteNcEarfcn")


def raw_grid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per square from lines: bounds, exact mean RSRP, lines, cells."""
    inputs = CoverageInputs(spark, tables_dir)
    return cov.raw_square_summary(inputs.located(), inputs.grid)


def grid_mean_rsrp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid summary plus the report-weighted mean serving RSRP."""
    inputs = CoverageInputs(spark, tables_dir)
    return cov.grid_summary(inputs.serving(), inputs.grid, with_mean=True)


def grid_preview(spark: SparkSession, tables_dir: str, rows: int = 100) -> DataFrame:
    """The grid summary rows of the ``rows`` smallest square ids (a top-k:
    each task keeps its own smallest ids before the final merge)."""
    return grid_coverage(spark, tables_dir).orderBy("id").limit(rows)


def daily_serving_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving coverage per collection day."""
    located = CoverageInputs(spark, tables_dir).located().withColumn("day", file_day())
    return cov.serving_stats(located, keys=("day",)).select("day", *cov.SERVING_COLUMNS)


def coverage_probability(spark: SparkSession, tables_dir: str, threshold: float = -110.0) -> DataFrame:
    """Per square, the share of lines with serving RSRP >= ``threshold``."""
    return cov.coverage_probability(CoverageInputs(spark, tables_dir).located(), threshold)


def weak_squares(spark: SparkSession, tables_dir: str, threshold: float = -110.0) -> DataFrame:
    """Squares whose mean serving RSRP is below ``threshold``."""
    return cov.weak_squares(CoverageInputs(spark, tables_dir).located(), threshold)


def weak_clusters(spark: SparkSession, tables_dir: str, threshold: float = -110.0) -> DataFrame:
    """Weak squares grouped into edge-connected coverage holes."""
    inputs = CoverageInputs(spark, tables_dir)
    weak = cov.weak_squares(inputs.located(), threshold).select("id")
    return connected_squares(weak, inputs.grid)


def cell_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per serving cell: squares, reports and lines."""
    return cov.cell_footprint(CoverageInputs(spark, tables_dir).serving())


def cell_hourly_rsrp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per serving cell and measured hour: lines and mean RSRP."""
    return cov.hourly_cell_rsrp(CoverageInputs(spark, tables_dir).located(keep_time=True))


def best_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dominant serving cell of each square."""
    return cov.best_server(CoverageInputs(spark, tables_dir).serving())


def carrier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per square, each serving carrier's share of reports."""
    return cov.carrier_mix(CoverageInputs(spark, tables_dir).serving())


def approx_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reports per square and serving cell."""
    return cov.approx_reports(CoverageInputs(spark, tables_dir).located())


def approx_rsrp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate serving RSRP percentiles per square."""
    return cov.approx_rsrp_quantiles(CoverageInputs(spark, tables_dir).located())


def overshooting_cells(spark: SparkSession, tables_dir: str, radius2: int = 100) -> DataFrame:
    """Serving cells heard far from their own site.

    Lines are reduced to per (cell, square) counts first. A cell's site is the
    latest catalogue row of its short id, in whichever network; a cell whose
    latest row cannot be placed is left out.
    """
    inputs = CoverageInputs(spark, tables_dir)
    serving = inputs.serving().select("ecgi", "id", "_lines")
    own = st.locate_sites(st.latest_cells(inputs.sites), inputs.grid).select(
        "ecgi", F.col("xIndex").alias("_sx"), F.col("yIndex").alias("_sy"))
    gx, gy = (F.pmod(F.col("id") - 1, F.lit(inputs.grid.nx)),
              F.floor((F.col("id") - 1) / F.lit(inputs.grid.nx)))
    joined = serving.join(own, "ecgi").withColumn(
        "_d", grid_distance(gx, gy, F.col("_sx"), F.col("_sy")))
    out = joined.groupBy("ecgi").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.max("_d").cast("long").alias("max_distance"),
        F.sum(F.when(F.col("_d") > radius2, F.col("_lines")).otherwise(0)).cast("long").alias("far_lines"))
    return out.withColumn("far_share", F.col("far_lines") / F.col("lines"))


def gap_filled_rsrp(spark: SparkSession, tables_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Every grid square with measured or neighbour-averaged serving RSRP."""
    inputs = CoverageInputs(spark, tables_dir)
    stats = cov.square_line_stats(inputs.located())
    measured = stats.select("id", exact_mean("_s_rsrp", "lines").alias("meanRSRP"))
    return gap_fill(measured, inputs.grid, tolerance)


def _model_sites(inputs: CoverageInputs) -> DataFrame:
    """Each cell's latest placed site, one per short id, with its own coordinates."""
    placed = st.site_positions(st.latest_sites(inputs.sites), inputs.grid)
    return placed.groupBy("ecgi").agg(F.min(F.struct("id", "xIndex", "yIndex", "lon", "lat")).alias("_p")) \
        .select("ecgi", "_p.xIndex", "_p.yIndex", "_p.lon", "_p.lat")


def rsrp_prediction(spark: SparkSession, tables_dir: str, reach: int = 20) -> DataFrame:
    """Predicted best serving RSRP for squares without reports.

    A weighted linear model of serving RSRP on log distance and bearing to
    the serving site is fitted on per (cell, square) means, then applied to
    every empty square and the sites within ``reach`` squares of it, or
    further away where there are none; the best prediction wins.
    """
    inputs = CoverageInputs(spark, tables_dir)
    serving = inputs.serving()
    sites = _model_sites(inputs).persist()
    model = fit_rsrp_model(training_rows(serving, sites.select("ecgi", "lon", "lat"), inputs.grid))
    empty = inputs.grid.squares.select("id").join(serving.select("id").distinct(), "id", "left_anti")
    return predict_rsrp(model, empty, sites, inputs.grid, reach)


# ---- neighbour resolution --------------------------------------------------------

def neighbour_serving_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour groups with the serving cells that explain them."""
    return CoverageInputs(spark, tables_dir).serving_matches().select(*cov.NEIGHBOUR_COLUMNS, "ecgi")


def _unmatched(inputs: CoverageInputs) -> DataFrame:
    return inputs.serving_matches().where(F.col("ecgi").isNull()).drop("ecgi")


def neighbour_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched neighbour groups with every same-carrier, same-PCI site."""
    inputs = CoverageInputs(spark, tables_dir)
    cands = nb.site_candidates(_unmatched(inputs), inputs.located_sites(), inputs.grid,
                               inputs.site_count())
    return cands.select(*cov.NEIGHBOUR_COLUMNS, "ecgi", F.col("distance").cast("long"))


def nearest_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched neighbour groups resolved to their nearest site."""
    inputs = CoverageInputs(spark, tables_dir)
    return nb.nearest_site(_unmatched(inputs), inputs.located_sites(), inputs.grid, inputs.site_count())


def band_matches(spark: SparkSession, tables_dir: str, reach: int = 2) -> DataFrame:
    """Neighbour groups with every matching site within ``reach`` squares."""
    inputs = CoverageInputs(spark, tables_dir)
    return nb.band_match(inputs.neighbours(), inputs.located_sites(), inputs.grid, reach,
                         inputs.site_count())


def neighbour_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving cell to resolved neighbour cell relations."""
    inputs = CoverageInputs(spark, tables_dir)
    return nb.neighbour_relations(inputs.line_groups(), inputs.resolved())


def unresolved_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier and PCI pairs left unresolved."""
    return nb.unresolved_neighbours(CoverageInputs(spark, tables_dir).resolved())



# --------------------------------------------------------------------------
# The same results in SQL over views named after the tables.


def _number_ok(field: str) -> str:
    text = f"trim({field}, ' ')"
    return (f"(coalesce(regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)"
            f" AND coalesce(isfinite(TRY_CAST({text} AS DOUBLE)), false))")


def _int_text(field: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({field}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({field}) AS INTEGER) END")


_NUMBER_CHECK = " AND ".join(_number_ok(f"f[{p + 1}]") for p in (8, 9, 10, 11, 34, 35))

#: Report lines split into fields, each with its reject reason (null when usable).
LINES_SQL = f"""
WITH raw AS (
  SELECT file_name, line_no, value, string_split(value, '|') AS f FROM mr_lines
), checked AS (
  SELECT *, CASE WHEN len(f) < 36 THEN 'short' WHEN NOT ({_NUMBER_CHECK}) THEN 'bad_number' END AS reason
  FROM raw
), parsed AS (
  SELECT file_name, line_no, f[6] AS ecgi, f[7] AS reportid,
         TRY_CAST(trim(f[9], ' ') AS DOUBLE) AS LteScRSRP, TRY_CAST(trim(f[10], ' ') AS DOUBLE) AS LteNcRSRP,
         TRY_CAST(trim(f[11], ' ') AS DOUBLE) AS LteScRSRQ, TRY_CAST(trim(f[12], ' ') AS DOUBLE) AS LteNcRSRQ,
         f[17] AS LteScEarfcn, f[18] AS LteScPci, f[19] AS LteNcEarfcn, f[20] AS LteNcPci,
         TRY_CAST(trim(f[35], ' ') AS DOUBLE) AS UELongitude, TRY_CAST(trim(f[36], ' ') AS DOUBLE) AS UELatitude,
         f[1] AS measured_at
  FROM checked WHERE reason IS NULL
), g AS (
  SELECT TRY_CAST(trim(id) AS INTEGER) AS id,
         TRY_CAST(trim(longitudeMin, ' ') AS DOUBLE) AS lon_lo, TRY_CAST(trim(longitudeMax, ' ') AS DOUBLE) AS lon_hi,
         TRY_CAST(trim(latitudeMin, ' ') AS DOUBLE) AS lat_lo, TRY_CAST(trim(latitudeMax, ' ') AS DOUBLE) AS lat_hi,
         longitudeMin, longitudeMax, latitudeMin, latitudeMax
  FROM grid_squares
), lon_axis AS (
  SELECT lo, hi, CAST(row_number() OVER (ORDER BY lo, hi) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT lon_lo AS lo, lon_hi AS hi FROM g)
), lat_axis AS (
  SELECT lo, hi, CAST(row_number() OVER (ORDER BY lo, hi) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT lat_lo AS lo, lat_hi AS hi FROM g)
), dims AS (
  SELECT (SELECT count(*) FROM lon_axis) AS nx
), pos AS (
  SELECT DISTINCT UELongitude, UELatitude FROM parsed
), px AS (
  SELECT p.UELongitude, p.UELatitude, max(a.idx) AS x FROM pos p JOIN lon_axis a
    ON p.UELongitude >= a.lo AND p.UELongitude <= a.hi GROUP BY 1, 2
), py AS (
  SELECT p.UELongitude, p.UELatitude, max(a.idx) AS y FROM pos p JOIN lat_axis a
    ON p.UELatitude >= a.lo AND p.UELatitude <= a.hi GROUP BY 1, 2
), squares AS (
  SELECT px.UELongitude, px.UELatitude, CAST(dims.nx * py.y + px.x + 1 AS INTEGER) AS id,
         px.x AS xIndex, py.y AS yIndex
  FROM px JOIN py ON px.UELongitude = py.UELongitude AND px.UELatitude = py.UELatitude, dims
  WHERE px.x >= 1 AND py.y >= 1
), located AS (
  SELECT p.*, s.id, s.xIndex, s.yIndex FROM parsed p
  JOIN squares s ON p.UELongitude = s.UELongitude AND p.UELatitude = s.UELatitude
), serving AS (
  SELECT id, ecgi, m.e AS LteScEarfcn, m.p AS LteScPci, reportNum, lines,
         CAST(sign(s_rsrp) AS BIGINT) * ((2 * abs(s_rsrp) + 100 * lines) // (200 * lines)) AS t_rsrp,
         CAST(sign(s_rsrq) AS BIGINT) * ((2 * abs(s_rsrq) + 100 * lines) // (200 * lines)) AS t_rsrq
  FROM (SELECT id, ecgi, min({{'e': LteScEarfcn, 'p': LteScPci}}) AS m,
               CAST(count(DISTINCT reportid) AS BIGINT) AS reportNum, count(*) AS lines,
               sum(CAST(round(LteScRSRP * 1000) AS BIGINT)) AS s_rsrp,
               sum(CAST(round(LteScRSRQ * 1000) AS BIGINT)) AS s_rsrq
        FROM located GROUP BY id, ecgi)
), neighbours AS (
  SELECT id, LteNcEarfcn, LteNcPci, reportNum,
         CAST(sign(s_rsrp) AS BIGINT) * ((2 * abs(s_rsrp) + 100 * reportNum) // (200 * reportNum)) AS t_rsrp,
         CAST(sign(s_rsrq) AS BIGINT) * ((2 * abs(s_rsrq) + 100 * reportNum) // (200 * reportNum)) AS t_rsrq
  FROM (SELECT id, LteNcEarfcn, LteNcPci, CAST(count(*) AS BIGINT) AS reportNum,
               sum(CAST(round(LteNcRSRP * 1000) AS BIGINT)) AS s_rsrp,
               sum(CAST(round(LteNcRSRQ * 1000) AS BIGINT)) AS s_rsrq
        FROM located GROUP BY id, LteNcEarfcn, LteNcPci)
), sites_placed AS (
  SELECT s.id AS site_id, s.ecgi AS full_ecgi, regexp_extract(s.ecgi, '([^-]*-)?[^-]*$') AS ecgi, s.pci, s.earfcn,
         s.lon, s.lat, s.complete
  FROM (SELECT *, pci IS NOT NULL AND earfcn IS NOT NULL AND {_number_ok('longitude')} AND {_number_ok('latitude')} AS complete,
               TRY_CAST(trim(longitude, ' ') AS DOUBLE) AS lon, TRY_CAST(trim(latitude, ' ') AS DOUBLE) AS lat
        FROM cell_sites) s
), site_x AS (
  SELECT p.site_id, max(a.idx) AS x FROM sites_placed p JOIN lon_axis a
    ON p.complete AND p.lon >= a.lo AND p.lon <= a.hi GROUP BY 1
), site_y AS (
  SELECT p.site_id, max(a.idx) AS y FROM sites_placed p JOIN lat_axis a
    ON p.complete AND p.lat >= a.lo AND p.lat <= a.hi GROUP BY 1
), sites AS (
  SELECT p.site_id, p.ecgi, p.pci, p.earfcn, CAST(dims.nx * y.y + x.x + 1 AS INTEGER) AS id,
         x.x AS xIndex, y.y AS yIndex
  FROM sites_placed p JOIN site_x x ON p.site_id = x.site_id JOIN site_y y ON p.site_id = y.site_id, dims
  WHERE x.x >= 1 AND y.y >= 1
), matched AS (
  SELECT n.*, s.ecgi FROM neighbours n LEFT JOIN serving s
    ON n.id = s.id AND n.LteNcEarfcn = s.LteScEarfcn AND n.LteNcPci = s.LteScPci
), candidates AS (
  SELECT m.id, m.LteNcEarfcn, m.LteNcPci, m.reportNum, m.t_rsrp, m.t_rsrq, s.ecgi,
         CAST(((m.id - 1) % dims.nx - s.xIndex) * ((m.id - 1) % dims.nx - s.xIndex)
              + ((m.id - 1) // dims.nx - s.yIndex) * ((m.id - 1) // dims.nx - s.yIndex) AS BIGINT) AS distance
  FROM (SELECT * FROM matched WHERE ecgi IS NULL) m CROSS JOIN dims
  LEFT JOIN sites s ON {_int_text('m.LteNcEarfcn')} = s.earfcn AND {_int_text('m.LteNcPci')} = s.pci
), nearest AS (
  SELECT id, LteNcEarfcn, LteNcPci, reportNum, t_rsrp, t_rsrq, ecgi FROM (
    SELECT *, row_number() OVER (PARTITION BY id, LteNcEarfcn, LteNcPci
                                 ORDER BY distance ASC NULLS LAST, ecgi ASC NULLS LAST) AS rn
    FROM candidates) WHERE rn = 1
), resolved AS (
  SELECT id, LteNcEarfcn, LteNcPci, reportNum, t_rsrp / 10.0 AS LteNcRSRP, t_rsrq / 10.0 AS LteNcRSRQ,
         ecgi, '最近小区匹配' AS matchType FROM nearest
  UNION ALL
  SELECT id, LteNcEarfcn, LteNcPci, reportNum, t_rsrp / 10.0, t_rsrq / 10.0, ecgi, 'Scell匹配'
  FROM matched WHERE ecgi IS NOT NULL
)
"""

_PARSED_COLS = ("file_name, line_no, ecgi, reportid, LteScRSRP, LteNcRSRP, LteScRSRQ, LteNcRSRQ, "
                "LteScEarfcn, LteScPci, LteNcEarfcn, LteNcPci, UELongitude, UELatitude")

#: Usable lines, typed.
PARSED_LINES_SQL = LINES_SQL + f"SELECT {_PARSED_COLS} FROM parsed"

#: Quarantined lines and their reasons.
REJECTED_LINES_SQL = LINES_SQL + "SELECT file_name, line_no, reason, value FROM checked WHERE reason IS NOT NULL"

#: Usable lines with both ids present.
KNOWN_ID_PARSED_LINES_SQL = LINES_SQL + (
    f"SELECT {_PARSED_COLS} FROM parsed WHERE ecgi <> 'NIL' AND reportid <> 'NIL'")

#: Distinct raw lines.
DEDUPLICATED_LINES_SQL = "SELECT DISTINCT file_name, line_no, value FROM mr_lines"

#: The typed grid with indexes.
LOADED_GRID_SQL = LINES_SQL + """
SELECT g.id, g.lon_lo AS longitudeMin, g.lon_hi AS longitudeMax, g.lat_lo AS latitudeMin, g.lat_hi AS latitudeMax,
       x.idx AS xIndex, y.idx AS yIndex
FROM g JOIN lon_axis x ON g.lon_lo = x.lo AND g.lon_hi = x.hi JOIN lat_axis y ON g.lat_lo = y.lo AND g.lat_hi = y.hi
"""

#: Both axes.
GRID_AXES_SQL = LINES_SQL + """
SELECT 'lon' AS axis, idx, lo, hi FROM lon_axis UNION ALL SELECT 'lat', idx, lo, hi FROM lat_axis
"""

#: Distinct positions with their squares.
POSITION_SQUARES_SQL = LINES_SQL + "SELECT UELongitude, UELatitude, id, xIndex, yIndex FROM squares"

#: Located lines.
LOCATED_LINES_SQL = LINES_SQL + f"SELECT {_PARSED_COLS}, id, xIndex, yIndex FROM located"

#: Placed sites.
LOCATED_SITES_SQL = LINES_SQL + "SELECT ecgi, pci, earfcn, id, xIndex, yIndex FROM sites"

#: Sites that cannot be placed.
UNPLACED_SITES_SQL = LINES_SQL + """
SELECT site_id AS id, full_ecgi AS ecgi, CASE WHEN NOT complete THEN 'incomplete' ELSE 'outside' END AS reason
FROM sites_placed WHERE site_id NOT IN (SELECT site_id FROM sites)
"""

#: The catalogue columns.
SITE_CATALOGUE_SQL = "SELECT id, ecgi, pci, earfcn, longitude, latitude FROM cell_sites"

#: Latest row per cell.
LATEST_CATALOGUE_SQL = """
SELECT id, ecgi, cell_name, pci, earfcn, longitude, latitude, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ecgi ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn
  FROM cell_sites) WHERE rn = 1
"""

#: Unlocated lines per file day.
UNLOCATED_POSITIONS_PER_DAY_SQL = LINES_SQL + """
SELECT v.day, v.n AS valid_lines, coalesce(l.n, 0) AS located_lines, v.n - coalesce(l.n, 0) AS unlocated_lines
FROM (SELECT substr(file_name, 1, 8) AS day, CAST(count(*) AS BIGINT) AS n FROM parsed GROUP BY 1) v
LEFT JOIN (SELECT substr(file_name, 1, 8) AS day, CAST(count(*) AS BIGINT) AS n FROM located GROUP BY 1) l
  ON v.day = l.day
"""

#: Nearby sites sharing carrier and PCI.
CONFUSABLE_SITES_SQL = LINES_SQL + """
SELECT a.ecgi AS ecgi_a, b.ecgi AS ecgi_b, a.earfcn, a.pci,
       min(CAST((a.xIndex - b.xIndex) * (a.xIndex - b.xIndex) + (a.yIndex - b.yIndex) * (a.yIndex - b.yIndex) AS BIGINT)) AS distance
FROM sites a JOIN sites b ON a.earfcn = b.earfcn AND a.pci = b.pci AND a.ecgi < b.ecgi
GROUP BY 1, 2, 3, 4
HAVING min((a.xIndex - b.xIndex) * (a.xIndex - b.xIndex) + (a.yIndex - b.yIndex) * (a.yIndex - b.yIndex)) <= 400
"""

#: Serving coverage.
SERVING_COVERAGE_SQL = LINES_SQL + """
SELECT id, ecgi, LteScEarfcn, LteScPci, reportNum, t_rsrp / 10.0 AS LteScRSRP, t_rsrq / 10.0 AS LteScRSRQ FROM serving
"""

#: Neighbour coverage with resolved cells.
NEIGHBOUR_COVERAGE_SQL = LINES_SQL + "SELECT * FROM resolved"

#: Grid summary.
GRID_COVERAGE_SQL = LINES_SQL + """
SELECT s.id, g.latitudeMin, g.latitudeMax, g.longitudeMin, g.longitudeMax, s.reportNum, s.scellNum
FROM (SELECT id, CAST(sum(reportNum) AS BIGINT) AS reportNum, CAST(count(DISTINCT ecgi) AS BIGINT) AS scellNum
      FROM serving GROUP BY id) s JOIN g ON s.id = g.id
"""


def _carrier_sql(source: str, carrier: str) -> str:
    return LINES_SQL + f"""
SELECT id, {carrier},
       CAST(sign(n_rsrp) AS BIGINT) * ((2 * abs(n_rsrp) + w) // (2 * w)) / 10.0 AS avgRSRP,
       CAST(sign(n_rsrq) AS BIGINT) * ((2 * abs(n_rsrq) + w) // (2 * w)) / 10.0 AS avgRSRQ,
       CAST(w AS BIGINT) AS reportNumSum
FROM (SELECT id, {carrier}, sum(t_rsrp * reportNum) AS n_rsrp, sum(t_rsrq * reportNum) AS n_rsrq,
             sum(reportNum) AS w FROM {source} GROUP BY id, {carrier})
"""


#: Report-weighted means per square and serving carrier.
SERVING_CARRIER_COVERAGE_SQL = _carrier_sql("serving", "LteScEarfcn")
#: Line-weighted means per square and neighbour carrier.
NEIGHBOUR_CARRIER_COVERAGE_SQL = _carrier_sql("neighbours", "LteNcEarfcn")

#: Per-square summary straight from lines.
RAW_GRID_SUMMARY_SQL = LINES_SQL + """
SELECT s.id, g.latitudeMin, g.latitudeMax, g.longitudeMin, g.longitudeMax, s.LteScRSRP, s.reportNum, s.scellNum
FROM (SELECT id, sum(CAST(round(LteScRSRP * 1000) AS BIGINT)) / (count(*) * 1000.0) AS LteScRSRP,
             CAST(count(*) AS BIGINT) AS reportNum, CAST(count(DISTINCT ecgi) AS BIGINT) AS scellNum
      FROM located GROUP BY id) s JOIN g ON s.id = g.id
"""

#: Grid summary with the report-weighted mean serving RSRP.
GRID_MEAN_RSRP_SQL = LINES_SQL + """
SELECT s.id, g.latitudeMin, g.latitudeMax, g.longitudeMin, g.longitudeMax, s.reportNum, s.scellNum,
       CAST(sign(n) AS BIGINT) * ((2 * abs(n) + reportNum) // (2 * reportNum)) / 10.0 AS LteScRSRP
FROM (SELECT id, CAST(sum(reportNum) AS BIGINT) AS reportNum, CAST(count(DISTINCT ecgi) AS BIGINT) AS scellNum,
             sum(t_rsrp * reportNum) AS n FROM serving GROUP BY id) s JOIN g ON s.id = g.id
"""

#: The first hundred grid summary rows by id.
GRID_PREVIEW_SQL = GRID_COVERAGE_SQL.rstrip() + "\nORDER BY s.id LIMIT 100\n"

#: Serving coverage per collection day.
DAILY_SERVING_COVERAGE_SQL = LINES_SQL + """
SELECT day, id, ecgi, m.e AS LteScEarfcn, m.p AS LteScPci, reportNum,
       CAST(sign(s1) AS BIGINT) * ((2 * abs(s1) + 100 * n) // (200 * n)) / 10.0 AS LteScRSRP,
       CAST(sign(s2) AS BIGINT) * ((2 * abs(s2) + 100 * n) // (200 * n)) / 10.0 AS LteScRSRQ
FROM (SELECT substr(file_name, 1, 8) AS day, id, ecgi, min({'e': LteScEarfcn, 'p': LteScPci}) AS m,
             CAST(count(DISTINCT reportid) AS BIGINT) AS reportNum, count(*) AS n,
             sum(CAST(round(LteScRSRP * 1000) AS BIGINT)) AS s1, sum(CAST(round(LteScRSRQ * 1000) AS BIGINT)) AS s2
      FROM located GROUP BY 1, 2, 3)
"""

#: Share of lines meeting -110 dBm per square.
COVERAGE_PROBABILITY_SQL = LINES_SQL + """
SELECT id, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(LteScRSRP >= -110) AS BIGINT) AS good_lines,
       count_if(LteScRSRP >= -110) / count(*) AS probability
FROM located GROUP BY id
"""

#: Squares whose mean serving RSRP is below -110 dBm.
WEAK_SQUARES_SQL = LINES_SQL + """
SELECT id, s / (n * 1000.0) AS meanRSRP, CAST(n AS BIGINT) AS lines FROM (
  SELECT id, sum(CAST(round(LteScRSRP * 1000) AS BIGINT)) AS s, count(*) AS n FROM located GROUP BY id)
WHERE s < n * -110000
"""

#: Per serving cell footprint.
CELL_FOOTPRINTS_SQL = LINES_SQL + """
SELECT ecgi, CAST(count(DISTINCT id) AS BIGINT) AS squares, CAST(sum(reportNum) AS BIGINT) AS reports,
       CAST(sum(lines) AS BIGINT) AS lines FROM serving GROUP BY ecgi
"""

#: Per cell and measured hour.
CELL_HOURLY_RSRP_SQL = LINES_SQL + """
SELECT ecgi, hour, CAST(n AS BIGINT) AS lines,
       CAST(sign(s) AS BIGINT) * ((2 * abs(s) + 100 * n) // (200 * n)) / 10.0 AS LteScRSRP
FROM (SELECT ecgi, substr(measured_at, 1, 13) AS hour, count(*) AS n,
             sum(CAST(round(LteScRSRP * 1000) AS BIGINT)) AS s
      FROM located
      WHERE regexp_full_match(substr(measured_at, 1, 13), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
        AND try_strptime(substr(measured_at, 1, 13), '%Y-%m-%d %H') IS NOT NULL
      GROUP BY 1, 2)
"""

#: Dominant serving cell per square.
BEST_SERVERS_SQL = LINES_SQL + """
SELECT id, ecgi, reportNum, share FROM (
  SELECT id, ecgi, reportNum, reportNum / sum(reportNum) OVER (PARTITION BY id) AS share,
         row_number() OVER (PARTITION BY id ORDER BY reportNum DESC, ecgi ASC) AS rn
  FROM serving) WHERE rn = 1
"""

#: Serving carrier shares per square.
CARRIER_MIX_SQL = LINES_SQL + """
SELECT id, LteScEarfcn, reports, reports / sum(reports) OVER (PARTITION BY id) AS share FROM (
  SELECT id, LteScEarfcn, CAST(sum(reportNum) AS BIGINT) AS reports FROM serving GROUP BY 1, 2)
"""

#: Cells heard far from their own site.
OVERSHOOTING_CELLS_SQL = LINES_SQL + """
, latest AS (
  SELECT id FROM (SELECT id, row_number() OVER (PARTITION BY regexp_extract(ecgi, '([^-]*-)?[^-]*$')
                                                ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn
                  FROM cell_sites) WHERE rn = 1
), own AS (
  SELECT s.ecgi, s.xIndex AS x, s.yIndex AS y FROM sites s WHERE s.site_id IN (SELECT id FROM latest)
), d AS (
  SELECT l.ecgi, CAST((l.xIndex - o.x) * (l.xIndex - o.x) + (l.yIndex - o.y) * (l.yIndex - o.y) AS BIGINT) AS dist
  FROM located l JOIN own o ON l.ecgi = o.ecgi
)
SELECT ecgi, CAST(count(*) AS BIGINT) AS lines, max(dist) AS max_distance,
       CAST(count_if(dist > 100) AS BIGINT) AS far_lines, count_if(dist > 100) / count(*) AS far_share
FROM d GROUP BY ecgi
"""

#: Neighbour groups with their serving-cell matches.
NEIGHBOUR_SERVING_MATCHES_SQL = LINES_SQL + """
SELECT id, LteNcEarfcn, LteNcPci, reportNum, t_rsrp / 10.0 AS LteNcRSRP, t_rsrq / 10.0 AS LteNcRSRQ, ecgi FROM matched
"""

#: Candidate sites of unmatched groups.
NEIGHBOUR_CANDIDATES_SQL = LINES_SQL + """
SELECT id, LteNcEarfcn, LteNcPci, reportNum, t_rsrp / 10.0 AS LteNcRSRP, t_rsrq / 10.0 AS LteNcRSRQ, ecgi,
       CASE WHEN ecgi IS NOT NULL THEN distance END AS distance FROM candidates
"""

#: Nearest site of unmatched groups.
NEAREST_SITES_SQL = LINES_SQL + """
SELECT id, LteNcEarfcn, LteNcPci, reportNum, t_rsrp / 10.0 AS LteNcRSRP, t_rsrq / 10.0 AS LteNcRSRQ, ecgi,
       '最近小区匹配' AS matchType FROM nearest
"""

#: Sites within two squares of each neighbour group.
BAND_MATCHES_SQL = LINES_SQL + """
SELECT DISTINCT n.id, n.LteNcEarfcn, n.LteNcPci, n.reportNum, n.t_rsrp / 10.0 AS LteNcRSRP,
       n.t_rsrq / 10.0 AS LteNcRSRQ, s.ecgi
FROM neighbours n CROSS JOIN dims
LEFT JOIN sites s ON """ + _int_text("n.LteNcEarfcn") + " = s.earfcn AND " + _int_text("n.LteNcPci") + """ = s.pci
  AND abs((n.id - 1) % dims.nx - s.xIndex) <= 2 AND abs((n.id - 1) // dims.nx - s.yIndex) <= 2
"""

#: Serving to neighbour cell relations.
NEIGHBOUR_RELATIONS_SQL = LINES_SQL + """
SELECT l.ecgi AS serving_ecgi, r.ecgi AS neighbour_ecgi, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT l.id) AS BIGINT) AS squares
FROM located l JOIN resolved r ON l.id = r.id AND l.LteNcEarfcn = r.LteNcEarfcn AND l.LteNcPci = r.LteNcPci
WHERE r.ecgi IS NOT NULL GROUP BY 1, 2
"""

#: Unresolved carrier and PCI pairs.
UNRESOLVED_NEIGHBOURS_SQL = LINES_SQL + """
SELECT LteNcEarfcn, LteNcPci, CAST(count(DISTINCT id) AS BIGINT) AS squares, CAST(sum(reportNum) AS BIGINT) AS lines
FROM resolved WHERE ecgi IS NULL GROUP BY 1, 2
"""
