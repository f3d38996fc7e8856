"""Small hand-worked cases: KPI counting rules, the grid lookup's edges, the
coverage pipeline on one square, exact rounding, and the cluster search
against a brute-force flood fill. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cellscope.functions.time import last_full_hour
from cellscope.operators import coverage as cov
from cellscope.operators import kpi
from cellscope.operators import neighbours as nb
from cellscope.operators.clusters import connected_squares
from cellscope.operators.estimation import fit_rsrp_model, gap_fill, predict_rsrp, training_rows
from cellscope.operators.grid import GridError, assign_squares, load_grid
from cellscope.operators.sites import locate_sites, site_positions
from cellscope.plans.coverage_queries import CoverageInputs
from cellscope.sources.events import EVENT_SCHEMA, salted_range_condition
from cellscope.sources.reports import LINE_SCHEMA, parse_lines, reject_lines

HOUR = (1709604000000, 1709607600000)


def _events(spark, rows):
    key = f"hbase03-{HOUR[0] + 1000}"
    data = [(f"{key}-{i}", "2024-03-05", "10", tai, mme, result, trig, None)
            for i, (tai, mme, result, trig) in enumerate(rows)]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_kpi_counting_rules(spark):
    attach = _events(spark, [
        ("460-00-100", "M1", "SUCCESS", None), ("460-01-100", "M1", "REJECT", None),
        ("460-00-100", "M1", None, None), ("460-00-200", "M1", "REJECT", None),
        ("460-00-100", None, "SUCCESS", None), (None, "M2", "SUCCESS", None),
        ("460-00-100", "M1", "success", None)])
    service = _events(spark, [
        ("460-00-100", "M1", "SUCCESS", "UE"), ("460-00-100", "M1", "SUCCESS", "PAGING"),
        ("460-00-100", "M1", "REJECT", "PAGING"), ("460-00-100", "M1", "SUCCESS", None)])
    tables = {"attach_events": attach, "service_request_events": service,
              "bearer_events": attach.limit(0), "tau_events": attach.limit(0)}
    rows = kpi.hour_kpis(tables, *HOUR, "2024-03-05", "10").collect()
    got = sorted((r.application, r.mme_info, r.parameterValue, r.totalSample, r.succSample) for r in rows)
    # Area 200 has no success, both null-key rows vanish, 'success' is not a success.
    assert got == [("ATTACH成功率", "M1", "100", 4, 1), ("Service建立成功率", "M1", "100", 4, 3),
                   ("寻呼成功率", "M1", "100", 2, 1)]


def test_last_full_hour_labels():
    assert last_full_hour("2024-03-05T03:30:00Z") == (*HOUR, "2024-03-05", "10")
    assert last_full_hour("2024-03-04T16:00:00Z")[2:] == ("2024-03-04", "23")


def test_salted_range_keeps_only_listed_buckets(spark):
    keys = [(k,) for k in (f"hbase01-{HOUR[0]}-1", f"hbase24-{HOUR[1] - 1}-2", f"hbase24-{HOUR[1]}-3",
                           f"hbase25-{HOUR[0] + 5}-4", f"hbase00-{HOUR[0] + 5}-5", "junk")]
    df = spark.createDataFrame(keys, "row_key string")
    kept = sorted(r.row_key for r in df.where(salted_range_condition(*HOUR)).collect())
    assert kept == [f"hbase01-{HOUR[0]}-1", f"hbase24-{HOUR[1] - 1}-2"]


def _grid(spark, n=4, edges=None):
    edges = edges or list(range(n + 1))
    rows = []
    for y in range(n):
        for x in range(n):
            rows.append((str(n * y + x + 1), str(edges[x]), str(edges[x + 1]), str(edges[y]), str(edges[y + 1])))
    return spark.createDataFrame(rows, "id string, longitudeMin string, longitudeMax string, "
                                       "latitudeMin string, latitudeMax string")


def test_grid_lookup_edges(spark):
    grid = load_grid(_grid(spark))
    pts = spark.createDataFrame([(1.5, 1.5), (3.5, 2.5), (4.0, 4.0), (2.0, 1.5), (0.5, 2.5),
                                 (4.5, 1.5), (float("nan"), 1.5)], "lon double, lat double")
    got = {(r.lon, r.lat): (r.id, r.xIndex, r.yIndex)
           for r in assign_squares(pts.where(~F.isnan("lon")), grid, "lon", "lat").collect()}
    assert got == {(1.5, 1.5): (6, 1, 1), (3.5, 2.5): (12, 3, 2), (4.0, 4.0): (16, 3, 3),
                   (2.0, 1.5): (7, 2, 1)}
    kept = assign_squares(pts.where(~F.isnan("lon")), grid, "lon", "lat", keep_origin_bins=True)
    assert (9, 0, 2) in {(r.id, r.xIndex, r.yIndex) for r in kept.collect()}


def test_grid_lookup_matches_brute_force_on_uneven_axes(spark):
    rnd = random.Random(7)
    edges = sorted({round(rnd.uniform(-5, 5), 3) for _ in range(12)})
    n = len(edges) - 1
    grid = load_grid(_grid(spark, n, edges))
    pts = [(rnd.choice([rnd.uniform(-6, 6), rnd.choice(edges)]), rnd.choice([rnd.uniform(-6, 6), rnd.choice(edges)]))
           for _ in range(300)]
    got = {(r.lon, r.lat): r.id for r in assign_squares(
        spark.createDataFrame(pts, "lon double, lat double"), grid, "lon", "lat").collect()}

    def index(v):
        hits = [i for i in range(n) if edges[i] <= v <= edges[i + 1]]
        return max(hits) if hits else None

    want = {}
    for lon, lat in pts:
        x, y = index(lon), index(lat)
        if x is not None and y is not None and x >= 1 and y >= 1:
            want[(lon, lat)] = n * y + x + 1
    assert got == want


def test_grid_load_rejects_inconsistent_ids(spark):
    bad = _grid(spark).withColumn("id", F.when(F.col("id") == "6", "7").otherwise(F.col("id")))
    with pytest.raises(GridError):
        load_grid(bad)


def _line(ecgi, rid, pci, sc_rsrp, nc_pci, nc_rsrp, lon=1.5, lat=1.5):
    fields = [""] * 36
    fields[5], fields[6], fields[8], fields[9] = ecgi, rid, sc_rsrp, nc_rsrp
    fields[10] = fields[11] = "-10"
    fields[16], fields[17], fields[18], fields[19] = "100", pci, "100", nc_pci
    fields[34], fields[35] = str(lon), str(lat)
    return "|".join(fields)


def test_coverage_pipeline_on_one_square(spark):
    grid = load_grid(_grid(spark))
    text = [_line("10-1", "r1", "1", "-80", "2", "-90"), _line("10-1", "r1", "1", "-80", "7", "-100"),
            _line("10-1", "r1", "1", "-80", "9", "-110"), _line("10-1", "r2", "1", "-100", "2", "-93"),
            _line("10-2", "r3", "2", "-95", "7", "-101"), _line("10-2", "r4", "2", "-60", "NIL", "NIL")]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(text)], LINE_SCHEMA)
    located = assign_squares(parse_lines(lines), grid)
    serving = cov.serving_stats(located)
    got = {r.ecgi: (r.id, r.reportNum, r.LteScRSRP) for r in serving.collect()}
    assert got == {"10-1": (6, 2, -85.0), "10-2": (6, 1, -95.0)}
    sites = spark.createDataFrame(
        [(1, "460-00-20-1", "n", 7, 100, "2.5", "1.5", None), (2, "460-00-21-1", "n", 7, 100, "3.5", "3.5", None),
         (3, "460-00-19-1", "n", 7, 100, "0.5", "1.5", None)],
        "id long, ecgi string, cell_name string, pci int, earfcn int, longitude string, latitude string, "
        "updated_at timestamp")
    placed = locate_sites(sites, grid)
    assert sorted(r.ecgi for r in placed.collect()) == ["20-1", "21-1"]
    resolved = nb.resolve_neighbours(cov.neighbour_stats(located), serving, placed, grid, 3)
    got = {r.LteNcPci: (r.reportNum, r.LteNcRSRP, r.ecgi, r.matchType) for r in resolved.collect()}
    assert got == {"2": (2, -91.5, "10-2", nb.SERVING_MATCH), "7": (2, -100.5, "20-1", nb.NEAREST_MATCH),
                   "9": (1, -110.0, None, nb.NEAREST_MATCH)}
    summary = cov.grid_summary(serving, grid).collect()
    assert [(r.id, r.reportNum, r.scellNum) for r in summary] == [(6, 3, 2)]
    carrier = cov.carrier_means(serving, "LteScEarfcn").collect()
    assert [(r.avgRSRP, r.avgRSRQ, r.reportNumSum) for r in carrier] == [(-88.3, -10.0, 3)]
    ncarrier = cov.carrier_means(cov.neighbour_stats(located), "LteNcEarfcn").collect()
    assert [(r.avgRSRP, r.avgRSRQ, r.reportNumSum) for r in ncarrier] == [(-98.8, -10.0, 5)]


def test_nearest_site_ties_and_unreadable_pci(spark):
    grid = load_grid(_grid(spark))
    groups = spark.createDataFrame(
        [(6, "100", pci, 1, -90.0, -10.0) for pci in ("7", "07", "7x", "8")],
        "id int, LteNcEarfcn string, LteNcPci string, reportNum long, LteNcRSRP double, LteNcRSRQ double")
    # Square 6 is at (1, 1): two sites at distance 1, one farther, listed out of order.
    sites = spark.createDataFrame(
        [("31-1", 7, 100, 2, 1), ("30-1", 7, 100, 1, 2), ("10-1", 7, 100, 3, 3), ("31-1", 7, 100, 2, 1)],
        "ecgi string, pci int, earfcn int, xIndex int, yIndex int")
    got = {r.LteNcPci: r.ecgi for r in nb.nearest_site(groups, sites, grid).collect()}
    assert got == {"7": "30-1", "07": "30-1", "7x": None, "8": None}


def test_coverage_statistics_parse_lines_once(spark, sf_small):
    inputs = CoverageInputs(spark, sf_small)
    relations = nb.neighbour_relations(inputs.line_groups(), inputs.resolved())
    assert "mr_lines" not in relations._jdf.queryExecution().toString()


def test_exact_half_rounding(spark):
    # Means that land exactly on a half round away from zero.
    text = [_line("c", "a", "1", "-102.6", "1", "-1"), _line("c", "b", "1", "-102.7", "1", "-1")]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(text)], LINE_SCHEMA)
    grid = load_grid(_grid(spark))
    row = cov.serving_stats(assign_squares(parse_lines(lines), grid)).first()
    assert row.LteScRSRP == -102.7


def test_rejects_reasons(spark):
    # Made-up malformed lines: blank, short, header words, NaN and spaced numbers.
    good = _line("c", "r", "1", " -95 ", "1", "-90")
    rows = ["", "a|b|c", good.replace(" -95 ", "LteScRSRP"), good.replace(" -95 ", "NaN"), good,
            good.replace(" -95 ", "1d")]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(rows)], LINE_SCHEMA)
    reasons = sorted((r.line_no, r.reason) for r in reject_lines(lines).collect())
    assert reasons == [(0, "short"), (1, "short"), (2, "bad_number"), (3, "bad_number"), (5, "bad_number")]
    parsed = parse_lines(lines).collect()
    assert [(r.line_no, r.LteScRSRP) for r in parsed] == [(4, -95.0)]


def test_clusters_match_flood_fill(spark):
    n = 12
    grid = load_grid(_grid(spark, n))
    rnd = random.Random(3)
    weak = sorted(rnd.sample(range(1, n * n + 1), 60))
    got = {r.id: (r.cluster_id, r.cluster_size) for r in
           connected_squares(spark.createDataFrame([(i,) for i in weak], "id int"), grid).collect()}
    cells = set(weak)
    want = {}
    for start in weak:
        if start in want:
            continue
        comp, stack = set(), [start]
        while stack:
            c = stack.pop()
            if c in comp:
                continue
            comp.add(c)
            x, y = (c - 1) % n, (c - 1) // n
            for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                if 0 <= x + dx < n and 0 <= y + dy < n and n * (y + dy) + x + dx + 1 in cells:
                    stack.append(n * (y + dy) + x + dx + 1)
        for c in comp:
            want[c] = (min(comp), len(comp))
    assert got == want


def test_approx_reports_within_tolerance(spark, sf_mid):
    from cellscope.plans import coverage_queries as q

    exact = {(r.id, r.ecgi): r.reportNum for r in q.serving_coverage(spark, sf_mid).collect()}
    approx = {(r.id, r.ecgi): r.reportNumApprox for r in q.approx_reports(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_wide_hole_fills_in_few_rounds(spark):
    """Two measured columns, 200 squares apart: the values between them fall evenly."""
    nx, ny = 202, 3
    grid = load_grid(spark.createDataFrame(
        [(str(nx * y + x + 1), str(x), str(x + 1), str(y), str(y + 1)) for y in range(ny) for x in range(nx)],
        "id string, longitudeMin string, longitudeMax string, latitudeMin string, latitudeMax string"))
    measured = spark.createDataFrame([(nx * y + x + 1, -60.0 - 40.0 * (x > 0)) for y in range(ny) for x in (0, nx - 1)],
                                     "id int, meanRSRP double")
    filled = {(r.xIndex, r.yIndex): r for r in gap_fill(measured, grid).collect()}
    assert len(filled) == nx * ny and all(r.id == nx * y + x + 1 for (x, y), r in filled.items())
    assert max(r.rounds for r in filled.values()) <= 60
    assert all(abs(r.rsrp - (-60 - 40 * x / (nx - 1))) < 4 for (x, _), r in filled.items())
    assert {x for (x, _), r in filled.items() if r.measured} == {0, nx - 1}
    assert {r.rsrp for r in gap_fill(measured.limit(0), grid).collect()} == {None}


def test_rsrp_prediction_reaches_squares_far_from_any_site(spark):
    grid = load_grid(_grid(spark, n=50))
    sites = spark.createDataFrame([("1-1", 1.0, 1.0, 0, 0), ("1-2", 4.0, 1.0, 3, 0)],
                                  "ecgi string, lon double, lat double, xIndex int, yIndex int")
    serving = spark.createDataFrame([(1, "1-1", -70.0, 5), (4, "1-1", -90.0, 5), (4, "1-2", -70.0, 5), (9, "1-2", -95.0, 5)],
                                    "id int, ecgi string, LteScRSRP double, _lines long")
    model = fit_rsrp_model(training_rows(serving, sites.select("ecgi", "lon", "lat"), grid))
    empty = grid.squares.select("id").where("id > 10")
    rows = predict_rsrp(model, empty, sites, grid).collect()
    # The last square is 46 squares from the nearest site.
    assert sorted(r.id for r in rows) == list(range(11, 2501))
    assert all(r.predictedRSRP is not None and r.ecgi in ("1-1", "1-2") for r in rows)


def test_site_positions_keep_the_catalogue_coordinates(spark):
    grid = load_grid(_grid(spark))
    sites = spark.createDataFrame([(1, "460-00-7-1", 3, 1300, " 1.25 ", "2.75"), (2, "460-00-7-2", 3, 1300, "9", "2.75")],
                                  "id long, ecgi string, pci int, earfcn int, longitude string, latitude string")
    assert [(r.ecgi, r.lon, r.lat) for r in site_positions(sites, grid).collect()] == [("7-1", 1.25, 2.75)]
