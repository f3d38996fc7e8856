"""Queries that write tables or run streams, against their SQL statements;
reruns and restarts must not change the results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellscope.plans import coverage_queries as cq
from cellscope.plans import jobs
from cellscope.plans import kpi_queries as kq
from cellscope.session import scratch_path
from cellscope.sources.events import read_event_tables
from cellscope.operators import kpi
from cellscope.operators.event_audit import table_counts
from cellscope.sources.sinks import merge_by_key, overwrite_partitions
from cellscope.streaming import coverage_stream, kpi_stream
from tests.conftest import assert_same_rows

CASES = [
    (jobs.backfill_hourly_kpis, kq.EVERY_HOUR_KPIS_SQL),
    (jobs.upsert_hourly_kpis, kq.EVERY_HOUR_KPIS_SQL),
    (kpi_stream.stream_hourly_kpis, kq.EVERY_HOUR_KPIS_SQL),
    (kpi_stream.stream_hourly_kpis_with_lateness, kq.ON_TIME_HOURLY_KPIS_SQL),
    (kpi_stream.stream_too_late_rows, kpi_stream.TOO_LATE_ROWS_SQL),
    (jobs.append_last_hour_kpis, kq.LAST_HOUR_KPIS_SQL),
    (jobs.replace_serving_coverage, cq.SERVING_COVERAGE_SQL),
    (jobs.replace_neighbour_coverage, cq.NEIGHBOUR_COVERAGE_SQL),
    (jobs.replace_grid_coverage, cq.GRID_COVERAGE_SQL),
    (jobs.replace_serving_carrier_coverage, cq.SERVING_CARRIER_COVERAGE_SQL),
    (jobs.replace_neighbour_carrier_coverage, cq.NEIGHBOUR_CARRIER_COVERAGE_SQL),
    (jobs.quarantine_lines, cq.REJECTED_LINES_SQL),
    (jobs.deduplicate_report_lines, cq.DEDUPLICATED_LINES_SQL),
    (jobs.daily_serving_partitions, cq.DAILY_SERVING_COVERAGE_SQL),
    (jobs.export_grid_csv, cq.GRID_COVERAGE_SQL),
    (coverage_stream.stream_grid_summary, cq.GRID_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sf_small, sql)


def test_two_runs_append_twice_and_replace_once(spark, sf_small):
    results, serving, rejects = (scratch_path(spark, name) for name in ("kpi-results", "scell", "rejects"))
    for _ in range(2):
        hour = jobs.append_last_hour_kpis(spark, sf_small, results).count()
        squares = jobs.replace_serving_coverage(spark, sf_small, serving, rejects).count()
    assert hour and spark.read.parquet(results).count() == 2 * hour
    assert_same_rows(jobs.current_table(spark, serving), sf_small, cq.SERVING_COVERAGE_SQL)
    assert jobs.current_table(spark, serving).count() == squares
    assert_same_rows(jobs.current_table(spark, rejects), sf_small, cq.REJECTED_LINES_SQL)


def test_repeated_merge_changes_nothing(spark, sf_small):
    path = scratch_path(spark, "merge-twice")
    first = jobs.upsert_hourly_kpis(spark, sf_small, path)
    before = sorted(tuple(r) for r in first.collect())
    rerun = kpi.hourly_kpis(read_event_tables(spark, sf_small))
    merge_by_key(spark, path, rerun, jobs.KPI_SCHEMA, jobs.KPI_KEY, jobs.HOUR_PARTITIONS)
    after = sorted(tuple(r) for r in jobs.read_hourly_kpis(spark, path).collect())
    assert after == before


def test_stream_restart_does_not_double_count(spark, sf_small):
    target = scratch_path(spark, "stream-target")
    checkpoint = scratch_path(spark, "stream-checkpoint")
    once = sorted(tuple(r) for r in kpi_stream.stream_hourly_kpis(spark, sf_small, target, checkpoint).collect())
    again = sorted(tuple(r) for r in kpi_stream.stream_hourly_kpis(spark, sf_small, target, checkpoint).collect())
    assert once == again and once


def test_coverage_stream_counts_repeated_files_once(spark, sf_small):
    """The lines delivered twice, in two runs over the same tables."""
    folder, keys, rejects, progress = (scratch_path(spark, x) for x in ("lines", "keys", "line-rejects", "line-progress"))
    spark.read.parquet(f"{sf_small}/grid_squares.parquet").write.parquet(f"{folder}/grid_squares.parquet")
    lines = spark.read.parquet(f"{sf_small}/mr_lines.parquet")
    for _ in range(2):
        lines.write.mode("append").parquet(f"{folder}/mr_lines.parquet")
        summary = coverage_stream.stream_grid_summary(spark, folder, keys, rejects, progress)
        assert_same_rows(summary, sf_small, cq.GRID_COVERAGE_SQL)


def test_partitions_are_written_as_few_files(spark):
    path = scratch_path(spark, "few-files")
    overwrite_partitions(spark.range(0, 1000, 1, 16).selectExpr("id", "id % 3 as part"), path, ["part"])
    written = spark.read.parquet(path)
    assert written.count() == 1000 and len(written.inputFiles()) == 3


def test_refresh_switches_all_tables(spark, sf_small):
    root = scratch_path(spark, "refresh")
    counts = {r.table_name: r.rows for r in jobs.refresh_coverage(spark, sf_small, root).collect()}
    assert set(counts) == {"ncell", "scell", "grid", "scell_avg", "ncell_avg", "rejects"}
    grid = jobs.live_coverage(spark, root)["grid"]
    assert grid.count() == counts["grid"] == cq.grid_coverage(spark, sf_small).count()


@pytest.mark.parametrize("newest_first", [False, True])
def test_files_over_several_runs_lose_no_row(spark, sf_small, newest_first):
    """The tables delivered as two files each, in either order, over two runs."""
    folder, target, checkpoint = (scratch_path(spark, x) for x in ("split", "counts", "progress"))
    late = [scratch_path(spark, x) for x in ("late-counts", "late-progress")]
    tables = read_event_tables(spark, sf_small)
    for newer in (newest_first, not newest_first):
        for name, df in tables.items():
            middle = df.select(F.expr("percentile(unix_millis(cell_ts), 0.5)")).first()[0]
            part = df.where((F.unix_millis("cell_ts") >= middle) == F.lit(newer))
            part.write.mode("append").parquet(f"{folder}/{name}.parquet")
        rows = kpi_stream.stream_hourly_kpis_with_lateness(spark, folder, 60, target, checkpoint)
        too_late = kpi_stream.stream_too_late_rows(spark, folder, 60, *late)
    assert_same_rows(rows, sf_small, kq.ON_TIME_HOURLY_KPIS_SQL)
    assert_same_rows(too_late, sf_small, kpi_stream.TOO_LATE_ROWS_SQL)


def test_empty_table_has_a_count(spark, sf_small):
    tables = read_event_tables(spark, sf_small)
    tables["tau_events"] = tables["tau_events"].limit(0)
    assert {r.table_name: r.rows for r in table_counts(tables).collect()}["tau_events"] == 0
