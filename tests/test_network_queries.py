"""PCI plans, catalogue audit, interference, map tiles, outages and the SQL
grid lookup, against SQL, sequential versions and hand-worked rows. All small
rows are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellscope.functions.numbers import exact_mean, mean_below, mean_tenths, sum_readings
from cellscope.operators import coverage as cov
from cellscope.operators import outages, pyramid
from cellscope.operators import sites as st
from cellscope.operators.grid import assign_squares, load_grid
from cellscope.operators.grid_function import create_grid_function
from cellscope.operators.pci_plan import PCI_COUNT, replan_pcis
from cellscope.plans import jobs
from cellscope.plans import kpi_queries as kq
from cellscope.plans import network_queries as nq
from cellscope.session import scratch_path
from cellscope.sources.catalogue import SITE_SCHEMA
from cellscope.sources.events import EVENT_SCHEMA
from tests.conftest import assert_same_rows

CASES = [
    (kq.outage_periods, kq.OUTAGE_PERIODS_SQL),
    (nq.catalogue_audit, nq.CATALOGUE_AUDIT_SQL),
    (nq.overlap_squares, nq.OVERLAP_SQUARES_SQL),
    (nq.map_tiles, nq.MAP_TILES_SQL),
    (nq.catalogue_squares, nq.CATALOGUE_SQUARES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sf_mid, sql)


# ---- PCI plans -------------------------------------------------------------------

def _plan_in_order(cells, max_distance):
    """The plan made one cell after another."""
    def close(a, b):
        return a[2] == b[2] and (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2 <= max_distance

    new = {}
    for cell in sorted(cells):
        if not any(new.get(other[0]) == cell[1] and close(cell, other) for other in cells):
            new[cell[0]] = cell[1]
    for cell in sorted(cells):
        if cell[0] not in new:
            taken = {new[other[0]] for other in cells if other[0] in new and close(cell, other)}
            new[cell[0]] = next((n for n in range(PCI_COUNT) if n not in taken), None)
    return new


CELLS = "ecgi string, pci int, earfcn int, xIndex int, yIndex int"


def _plan(spark, cells, max_distance):
    return {r.ecgi: r.new_pci for r in replan_pcis(spark.createDataFrame(cells, CELLS), max_distance).collect()}


def test_pci_plan_equals_the_sequential_plan(spark):
    rnd = random.Random(5)
    cells = [(f"{i:03d}-1", rnd.randrange(4), rnd.choice([1300, 1300, 38400]), rnd.randrange(14), rnd.randrange(14))
             for i in range(150)]
    got = _plan(spark, cells, 8)
    assert got == _plan_in_order(cells, 8)
    again = [(c[0], got[c[0]], *c[2:]) for c in cells]
    assert _plan(spark, again, 8) == got


def test_pci_plan_of_a_chain(spark):
    chain = [(f"{i:02d}", 7, 1300, 2 * i, 1) for i in range(9)]
    assert _plan(spark, chain, 4) == _plan_in_order(chain, 4)


def test_pci_plan_of_a_crowded_square_runs_out_of_numbers(spark):
    crowd = [(f"{i:04d}", i % 3, 1300, 5, 5) for i in range(PCI_COUNT + 20)]
    got = _plan(spark, crowd, 4)
    assert got == _plan_in_order(crowd, 4)
    assert sum(n is None for n in got.values()) == 20


def test_pci_plan_of_nothing(spark):
    assert _plan(spark, [], 4) == {}


# ---- outages ---------------------------------------------------------------------

def _events(spark, rows):
    return spark.createDataFrame(
        [(f"hbase01-{ms}-{i}", None, None, "1-2-9", "M1", result, None, None) for i, (ms, result) in enumerate(rows)],
        EVENT_SCHEMA)


def _outages(spark, rows, least=1, segment_ms=10):
    tables = {"attach_events": _events(spark, rows)}
    attach = (outages.kpi.KPIS[0],)
    found = outages.outage_periods(tables, least, attach, segment_ms).select(
        F.unix_millis("first_failure"), F.unix_millis("last_failure"), F.unix_millis("restored_at"), "failures")
    return sorted(tuple(r) for r in found.collect())


def test_outages_by_hand(spark):
    # A failure at a success's instant belongs to no run; a null result is a failure.
    rows = [(1, "REJECT"), (3, "SUCCESS"), (3, "REJECT"), (5, None), (5, "ABORT"), (48, "success"), (71, "SUCCESS"),
            (72, "REJECT")]
    assert _outages(spark, rows) == [(1, 1, 3, 1), (5, 48, 71, 3), (72, 72, None, 1)]
    assert _outages(spark, rows, least=3) == [(5, 48, 71, 3)]
    assert _outages(spark, [(5, "REJECT"), (95, "REJECT")]) == [(5, 95, None, 2)]
    assert _outages(spark, []) == []


def test_outages_do_not_depend_on_segments(spark):
    rnd = random.Random(2)
    rows = [(rnd.randrange(400), rnd.choice(["SUCCESS", "REJECT", "REJECT", "ABORT"])) for _ in range(250)]
    successes = sorted({ms for ms, result in rows if result == "SUCCESS"})
    runs = {}
    for ms, result in rows:
        if ms not in successes:
            runs.setdefault(next((s for s in successes if s > ms), None), []).append(ms)
    want = sorted((min(r), max(r), end, len(r)) for end, r in runs.items())
    for segment_ms in (1, 7, 100, 10_000):
        assert _outages(spark, rows, 1, segment_ms) == want


def test_outage_tasks_stay_small_when_events_grow(spark, monkeypatch):
    seen, in_segments = [], outages._runs_in_segments

    def counted(instants):
        seen.append(instants.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return in_segments(instants)

    monkeypatch.setattr(outages, "_runs_in_segments", counted)
    monkeypatch.setattr(outages, "TASK_EVENTS", 100)
    rows = [(ms, "REJECT" if ms % 7 else "SUCCESS") for ms in range(1, 4000)]
    assert len(_outages(spark, rows)) == 572
    assert seen[0] <= 300


# ---- exact means -----------------------------------------------------------------

@pytest.mark.parametrize("texts", [
    ["-102.6", "-102.7"], ["0.04999", "0.05001"], ["0.049999999", "0.05"], ["-0.05", "-0.05"], ["-0.04999", "-0.05"],
    ["1e20", "-95.5"], ["1e20", "-1e20", "-95.5", "-96.4"], ["-95.12345", "-95.17655", "-95.15"], ["0"], ["999999.95"]])
def test_means_are_exact(spark, texts):
    total = spark.createDataFrame([(float(t),) for t in texts], "v double").agg(
        sum_readings("v").alias("s"), F.count("v").alias("n"))
    mean = sum(Fraction(t) for t in texts) / len(texts)
    size = abs(mean) * 10
    tenths = int(size + Fraction(1, 2)) * (1 if mean >= 0 else -1)
    got = total.select(mean_tenths("s", "n"), exact_mean("s", "n"), mean_below("s", "n", -95.15)).first()
    assert got[0] == float(tenths)
    assert got[1] == pytest.approx(float(mean), rel=1e-14)
    assert got[2] == (mean < Fraction("-95.15"))


# ---- grid lookup and tiles --------------------------------------------------------

def _grid(spark, xs, ys):
    rows = [(str((len(xs) - 1) * y + x + 1), str(xs[x]), str(xs[x + 1]), str(ys[y]), str(ys[y + 1]))
            for y in range(len(ys) - 1) for x in range(len(xs) - 1)]
    return load_grid(spark.createDataFrame(
        rows, "id string, longitudeMin string, longitudeMax string, latitudeMin string, latitudeMax string"))


def test_sql_lookup_on_uneven_axes(spark):
    rnd = random.Random(4)
    xs, ys = ([0, *sorted(round(rnd.uniform(0, 9), 2) for _ in range(n)), 10] for n in (9, 5))
    grid = _grid(spark, xs, ys)
    axis = [float("nan"), float("inf"), float("-inf"), None, -1.0, 10.0, 11.0, 1e300]
    points = spark.createDataFrame(
        [(i, rnd.choice([*axis, *map(float, xs), *[rnd.uniform(0, 10)] * 9]),
          rnd.choice([*axis, *map(float, ys), *[rnd.uniform(0, 10)] * 9])) for i in range(400)],
        "n int, lon double, lat double")
    name = create_grid_function(spark, grid, "test_square")
    got = spark.sql(f"SELECT n, {name}(lon, lat) AS s FROM {{points}}", points=points).collect()
    usable = points.where("abs(lon) < 100 AND abs(lat) < 100")
    want = {r.n: (r.id, r.xIndex, r.yIndex) for r in assign_squares(usable, grid, "lon", "lat").collect()}
    assert {r.n: tuple(r.s) for r in got} == {n: want.get(n, (-1, -1, -1)) for n in range(400)}
    assert want


def test_tiles_of_odd_sized_grids(spark):
    grid = _grid(spark, range(6), range(4))
    located = spark.createDataFrame([(1, 1, -80.0), (4, 1, -90.0), (4, 1, -91.0), (4, 2, -70.0)],
                                    "xIndex int, yIndex int, LteScRSRP double")
    got = {(r.level, r.tileX, r.tileY): (r.lines, r.squares, r.meanRSRP)
           for r in pyramid.zoom_levels(located, grid).collect()}
    assert pyramid.top_level(grid) == 3
    assert got == {
        (0, 1, 1): (1, 1, -80.0), (0, 4, 1): (2, 1, -90.5), (0, 4, 2): (1, 1, -70.0),
        (1, 0, 0): (1, 1, -80.0), (1, 2, 0): (2, 1, -90.5), (1, 2, 1): (1, 1, -70.0),
        (2, 0, 0): (1, 1, -80.0), (2, 1, 0): (3, 2, -251 / 3), (3, 0, 0): (4, 3, -82.75)}
    assert pyramid.zoom_levels(located.limit(0), grid).count() == 0


# ---- catalogue and interference ----------------------------------------------------

def test_catalogue_audit_statuses(spark):
    parsed = spark.createDataFrame(
        [("1-1", "1300", "7"), ("1-1", "1300", "7"), ("1-1", "1300", "6"), ("2-1", "1300", "9"), ("2-1", "1300", "8"),
         ("3-1", "NIL", "NIL"), ("NIL", "1300", "7"), ("9-9", "1300", "5")],
        "ecgi string, LteScEarfcn string, LteScPci string")
    sites = spark.createDataFrame(
        [(1, "46-0-1-1", None, 3, 1300, None, None, None), (2, "46-1-1-1", None, 7, 1300, None, None, None),
         (3, "46-0-2-1", None, 9, 1300, None, None, None), (4, "46-0-3-1", None, None, 1300, None, None, None),
         (5, "46-0-4-1", None, 1, 1300, None, None, None)], SITE_SCHEMA)
    got = {r.ecgi: tuple(r)[1:] for r in st.audit_catalogue(parsed, sites).collect()}
    assert got == {
        "1-1": ("agrees", 1300, 7, "1300", "7", 3), "2-1": ("differs", 1300, 9, "1300", "8", 2),
        "3-1": ("differs", 1300, None, "NIL", "NIL", 1), "4-1": ("silent", 1300, 1, None, None, 0),
        "9-9": ("unlisted", None, None, "1300", "5", 1)}


def test_repeated_lines_do_not_change_overlap(spark):
    lines = [(6, "a", "r1", "1", n, "1", -80.0, rsrp) for n, rsrp in
             (("7", -86.0), ("8", -85.0), ("9", -70.0), ("10", -86.5))]
    lines += [(6, "a", "r2", "1", "7", "1", -80.0, -81.0), (6, "a", "r2", "1", "NIL", "1", -80.0, -81.0),
              (6, "a", "r2", "1", "8", "2", -80.0, -81.0), (6, "a", "NIL", "1", "8", "1", -80.0, -81.0)]
    located = spark.createDataFrame(lines, "id int, ecgi string, reportid string, LteScEarfcn string, LteNcPci string, "
                                           "LteNcEarfcn string, LteScRSRP double, LteNcRSRP double")
    for delivered in (located, located.unionByName(located)):
        assert [tuple(r) for r in cov.overlap_squares(delivered).collect()] == [(6, 2, 1, 0.5)]


# ---- coverage runs ----------------------------------------------------------------

def test_failed_refresh_is_never_seen(spark, sf_small):
    root = scratch_path(spark, "coverage")
    jobs.refresh_coverage(spark, sf_small, root)
    before = sorted(map(str, jobs.live_coverage_rows(spark, root).collect()))
    tables = {name: table.limit(1) for name, table in jobs.live_coverage(spark, root).items()}
    tables["grid"] = tables["grid"].where(F.raise_error(F.lit("made to fail")).isNull())
    with pytest.raises(PySparkException, match="made to fail"):
        jobs.publish_tables(spark, tables, root)
    assert before and sorted(map(str, jobs.live_coverage_rows(spark, root).collect())) == before


def test_coverage_from_chosen_days_and_a_reordered_csv(spark, sf_small):
    reports, grid, root = (scratch_path(spark, name) for name in ("reports", "grid-csv", "coverage"))
    lines = spark.read.parquet(f"{sf_small}/mr_lines.parquet")
    for (day,) in lines.select(F.substring("file_name", 1, 8)).distinct().collect():
        lines.where(F.col("file_name").startswith(day)).select("value").write.text(f"{reports}/{day}")
    squares = spark.read.parquet(f"{sf_small}/grid_squares.parquet")
    squares.select("latitudeMax", "latitudeMin", F.lit("x").alias("note"), "id", "longitudeMin", "longitudeMax") \
        .write.option("header", True).csv(grid)
    days = {tuple(days or ()): sorted(map(str, jobs.coverage_from_files(
        spark, sf_small, reports, grid, days, root).collect())) for days in (None, ["20240304", "20240306"])}
    jobs.refresh_coverage(spark, sf_small, root)
    assert days[()] == sorted(map(str, jobs.live_coverage_rows(spark, root).collect()))
    assert 0 < len(days["20240304", "20240306"]) < len(days[()])
