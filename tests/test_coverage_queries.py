"""Coverage, grid, site and neighbour queries against their SQL statements."""

from __future__ import annotations

import pytest

from cellscope.plans import coverage_queries as q
from tests.conftest import assert_same_rows

CASES = [
    (q.parsed_lines, q.PARSED_LINES_SQL),
    (q.rejected_lines, q.REJECTED_LINES_SQL),
    (q.known_id_parsed_lines, q.KNOWN_ID_PARSED_LINES_SQL),
    (q.deduplicated_lines, q.DEDUPLICATED_LINES_SQL),
    (q.loaded_grid, q.LOADED_GRID_SQL),
    (q.grid_axes, q.GRID_AXES_SQL),
    (q.position_squares, q.POSITION_SQUARES_SQL),
    (q.located_lines, q.LOCATED_LINES_SQL),
    (q.located_sites, q.LOCATED_SITES_SQL),
    (q.unplaced_sites, q.UNPLACED_SITES_SQL),
    (q.site_catalogue, q.SITE_CATALOGUE_SQL),
    (q.latest_catalogue, q.LATEST_CATALOGUE_SQL),
    (q.unlocated_positions_per_day, q.UNLOCATED_POSITIONS_PER_DAY_SQL),
    (q.confusable_sites, q.CONFUSABLE_SITES_SQL),
    (q.serving_coverage, q.SERVING_COVERAGE_SQL),
    (q.neighbour_coverage, q.NEIGHBOUR_COVERAGE_SQL),
    (q.grid_coverage, q.GRID_COVERAGE_SQL),
    (q.serving_carrier_coverage, q.SERVING_CARRIER_COVERAGE_SQL),
    (q.neighbour_carrier_coverage, q.NEIGHBOUR_CARRIER_COVERAGE_SQL),
    (q.raw_grid_summary, q.RAW_GRID_SUMMARY_SQL),
    (q.grid_mean_rsrp, q.GRID_MEAN_RSRP_SQL),
    (q.grid_preview, q.GRID_PREVIEW_SQL),
    (q.daily_serving_coverage, q.DAILY_SERVING_COVERAGE_SQL),
    (q.coverage_probability, q.COVERAGE_PROBABILITY_SQL),
    (q.weak_squares, q.WEAK_SQUARES_SQL),
    (q.cell_footprints, q.CELL_FOOTPRINTS_SQL),
    (q.cell_hourly_rsrp, q.CELL_HOURLY_RSRP_SQL),
    (q.best_servers, q.BEST_SERVERS_SQL),
    (q.carrier_mix, q.CARRIER_MIX_SQL),
    (q.overshooting_cells, q.OVERSHOOTING_CELLS_SQL),
    (q.neighbour_serving_matches, q.NEIGHBOUR_SERVING_MATCHES_SQL),
    (q.neighbour_candidates, q.NEIGHBOUR_CANDIDATES_SQL),
    (q.nearest_sites, q.NEAREST_SITES_SQL),
    (q.band_matches, q.BAND_MATCHES_SQL),
    (q.neighbour_relations, q.NEIGHBOUR_RELATIONS_SQL),
    (q.unresolved_neighbours, q.UNRESOLVED_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sf_mid, sql)
