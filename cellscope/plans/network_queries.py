"""Queries for planning and checking the network: PCI plans, the catalogue
against what handsets measure, interference, map tiles, and the grid lookup
for SQL users.

As in :mod:`cellscope.plans.coverage_queries`, every function takes a session
and the folder of input tables, and a SQL statement of the same result stands
below where SQL can express it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.numbers import is_finite_decimal, parse_number
from cellscope.operators import coverage as cov
from cellscope.operators import sites as st
from cellscope.operators.grid_function import create_grid_function
from cellscope.operators.pci_plan import replan_pcis
from cellscope.operators.pyramid import zoom_levels
from cellscope.plans.coverage_queries import LINES_SQL, CoverageInputs
from cellscope.sources.reports import parse_lines


def planned_pcis(spark: SparkSession, tables_dir: str, max_distance: int = 400) -> DataFrame:
    """A PCI for every placed cell that no close cell on its carrier shares."""
    inputs = CoverageInputs(spark, tables_dir)
    return replan_pcis(st.locate_sites(st.latest_cells(inputs.sites), inputs.grid), max_distance)


def catalogue_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue cells and measured cells side by side, with their agreement."""
    inputs = CoverageInputs(spark, tables_dir)
    return st.audit_catalogue(parse_lines(inputs.lines), inputs.sites)


def overlap_squares(spark: SparkSession, tables_dir: str, margin: float = 6.0, min_neighbours: int = 3) -> DataFrame:
    """Per square, the share of reports with several equally strong cells."""
    return cov.overlap_squares(CoverageInputs(spark, tables_dir).located(), margin, min_neighbours)


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, squares and mean serving RSRP per tile of every zoom level."""
    inputs = CoverageInputs(spark, tables_dir)
    return zoom_levels(inputs.located(), inputs.grid)


def catalogue_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The square of every catalogue row, looked up by a SQL statement."""
    inputs = CoverageInputs(spark, tables_dir)
    lookup = create_grid_function(spark, inputs.grid)
    positions = inputs.sites.select("id", *[
        F.when(is_finite_decimal(c), parse_number(c)).alias(c) for c in ("longitude", "latitude")])
    return spark.sql(f"""
        SELECT id, square.id AS squareId, square.xIndex, square.yIndex
        FROM (SELECT id, {lookup}(longitude, latitude) AS square FROM {{positions}})""", positions=positions)


#: Catalogue rows and measured cells, and how they agree.
CATALOGUE_AUDIT_SQL = LINES_SQL + """
, listed AS (
  SELECT regexp_extract(ecgi, '([^-]*-)?[^-]*$') AS cell, earfcn, pci FROM cell_sites
  QUALIFY row_number() OVER (PARTITION BY cell ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
), pairs AS (
  SELECT ecgi AS cell, LteScEarfcn AS e, LteScPci AS p, count(*) AS n FROM parsed WHERE ecgi <> 'NIL' GROUP BY ALL
), measured AS (
  SELECT cell, e, p, sum(n) OVER (PARTITION BY cell) AS n FROM pairs
  QUALIFY row_number() OVER (PARTITION BY cell ORDER BY pairs.n DESC, e, p) = 1
)
SELECT coalesce(l.cell, m.cell) AS ecgi,
       CASE WHEN l.cell IS NULL THEN 'unlisted' WHEN m.cell IS NULL THEN 'silent'
            WHEN TRY_CAST(m.e AS INTEGER) = l.earfcn AND TRY_CAST(m.p AS INTEGER) = l.pci THEN 'agrees'
            ELSE 'differs' END AS status,
       l.earfcn, l.pci, m.e AS measured_earfcn, m.p AS measured_pci, CAST(coalesce(m.n, 0) AS BIGINT) AS lines
FROM listed l FULL JOIN measured m ON l.cell = m.cell
"""

#: Reports per square, and those with three or more close neighbours.
OVERLAP_SQUARES_SQL = LINES_SQL + """
, reports AS (
  SELECT id, ecgi, reportid, count(DISTINCT CASE
           WHEN LteNcPci <> 'NIL' AND LteNcEarfcn = LteScEarfcn AND LteNcRSRP >= LteScRSRP - 6
           THEN {'e': LteNcEarfcn, 'p': LteNcPci} END) AS close
  FROM located WHERE reportid <> 'NIL' GROUP BY ALL
)
SELECT id, count(*) AS reports, count_if(close >= 3) AS overlap_reports,
       count_if(close >= 3) / count(*) AS overlap_share
FROM reports GROUP BY id
"""

#: Tiles of every level, each computed from the lines.
MAP_TILES_SQL = LINES_SQL + """
, levels AS (
  SELECT unnest(generate_series(0, CAST(ceil(log2(greatest(
    (SELECT count(*) FROM lon_axis), (SELECT count(*) FROM lat_axis)))) AS INTEGER))) AS level
)
SELECT CAST(level AS INTEGER) AS level, CAST(xIndex >> level AS INTEGER) AS tileX, CAST(yIndex >> level AS INTEGER) AS tileY,
       count(*) AS lines, count(DISTINCT id) AS squares,
       sum(CAST(round(LteScRSRP * 1000) AS BIGINT)) / (count(*) * 1000.0) AS meanRSRP
FROM located CROSS JOIN levels GROUP BY ALL
"""

#: The square of every catalogue row; -1 where it has none.
CATALOGUE_SQUARES_SQL = LINES_SQL + f"""
, points AS (
  SELECT site_id, max(x.idx) AS x, max(y.idx) AS y
  FROM sites_placed p
  JOIN lon_axis x ON p.lon >= x.lo AND p.lon <= x.hi JOIN lat_axis y ON p.lat >= y.lo AND p.lat <= y.hi
  GROUP BY site_id HAVING max(x.idx) >= 1 AND max(y.idx) >= 1
)
SELECT c.id, CAST(coalesce(nx * y + x + 1, -1) AS INTEGER) AS squareId, coalesce(x, -1) AS xIndex, coalesce(y, -1) AS yIndex
FROM cell_sites c CROSS JOIN dims LEFT JOIN points ON site_id = c.id
"""
