"""The batch jobs: computing results and writing them where they belong.

``run_hourly_kpis`` and ``refresh_coverage`` are the two production jobs
(hourly KPIs appended to a results table; the five coverage tables
replaced together). The other functions are the repeatable writes built on
them: hour-partitioned backfills, merges by key, a de-duplicated line
table, day-partitioned coverage and a CSV export. Each takes a session and
the folder of input tables; output locations default to new folders under
the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.operators import coverage as cov
from cellscope.operators import kpi
from cellscope.operators import neighbours as nb
from cellscope.plans import coverage_queries, kpi_queries
from cellscope.plans.coverage_queries import CoverageInputs
from cellscope.session import build_session, scratch_path, shared_dir
from cellscope.sources.events import read_event_tables
from cellscope.sources.reports import LINE_SCHEMA, day_files, distinct_lines, file_day, reject_lines
from cellscope.sources.sinks import (
    merge_by_key,
    overwrite_partitions,
    read_partitioned,
    table_row_counts,
    write_jdbc,
    write_single_csv,
)

#: Schema of the hourly KPI results table.
KPI_SCHEMA = T.StructType([
    T.StructField("date_id", T.StringType()), T.StructField("hour_id", T.StringType()),
    T.StructField("eventName", T.StringType()), T.StructField("application", T.StringType()),
    T.StructField("mme_info", T.StringType()), T.StructField("parameter", T.StringType()),
    T.StructField("parameterValue", T.StringType()),
    T.StructField("totalSample", T.LongType()), T.StructField("succSample", T.LongType()),
])
KPI_KEY = ["date_id", "hour_id", "eventName", "application", "mme_info", "parameterValue"]
HOUR_PARTITIONS = ["date_id", "hour_id"]


def run_hourly_kpis(spark: SparkSession, tables_dir: str, url: str, table: str,
                    as_of: str = kpi_queries.DEFAULT_AS_OF,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The hourly job: the five KPIs of the last full hour before ``as_of``,
    appended to a database table in batches of 1,000 rows. Appending the
    same hour twice stores it twice; use :func:`backfill_hourly_kpis` or
    :func:`upsert_hourly_kpis` for repeatable runs."""
    rows = kpi_queries.last_hour_kpis(spark, tables_dir, as_of)
    write_jdbc(rows, url, table, "append", properties)
    return rows


def append_last_hour_kpis(spark: SparkSession, tables_dir: str, path: str | None = None,
                          as_of: str = kpi_queries.DEFAULT_AS_OF) -> DataFrame:
    """Append the KPIs of the last full hour to the results table at ``path``
    (a new folder by default) and return them. They are computed once."""
    path = path or scratch_path(spark, "kpi-results")
    shared_dir(spark)
    rows = kpi_queries.last_hour_kpis(spark, tables_dir, as_of).checkpoint()
    rows.write.mode("append").parquet(path)
    return rows


def write_hourly_kpis(rows: DataFrame, path: str) -> None:
    """Write KPI rows partitioned by local date and hour, replacing exactly
    the hours present in ``rows``: a rerun of an hour replaces it, and a
    run that stops before its commit leaves the stored hours as they were,
    so running it again neither loses nor duplicates hours."""
    overwrite_partitions(rows.select(*[f.name for f in KPI_SCHEMA.fields]), path, HOUR_PARTITIONS)


def read_hourly_kpis(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, KPI_SCHEMA, [f.name for f in KPI_SCHEMA.fields])


def backfill_hourly_kpis(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """KPIs of every hour in the events, written hour-partitioned to
    ``path`` (a new folder by default) and read back."""
    path = path or scratch_path(spark, "kpi-hourly")
    write_hourly_kpis(kpi.hourly_kpis(read_event_tables(spark, tables_dir)), path)
    return read_hourly_kpis(spark, path)


def upsert_hourly_kpis(spark: SparkSession, tables_dir: str, path: str | None = None,
                       day: str = "2024-03-05") -> DataFrame:
    """Build the hourly results table, then recompute every hour of ``day``
    and merge it in by key, as a rerun would; return the merged table,
    which holds one row per key."""
    path = path or scratch_path(spark, "kpi-hourly-merged")
    tables = read_event_tables(spark, tables_dir)
    write_hourly_kpis(kpi.hourly_kpis(tables), path)
    rerun = kpi.hourly_kpis(tables).where(F.col("date_id") == day)
    merge_by_key(spark, path, rerun, KPI_SCHEMA, KPI_KEY, HOUR_PARTITIONS)
    return read_hourly_kpis(spark, path)


def deduplicate_report_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write each distinct raw report line once, partitioned by file day,
    as the line table later runs read; return it."""
    path = path or scratch_path(spark, "mr-lines-dedup")
    inputs = CoverageInputs(spark, tables_dir)
    lines = distinct_lines(inputs.lines).withColumn("day", file_day())
    overwrite_partitions(lines, path, ["day"])
    return spark.read.schema(LINE_SCHEMA).parquet(path).select("file_name", "line_no", "value")


def daily_serving_partitions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Serving coverage per collection day, written partitioned by day (a
    rerun replaces its days) and read back."""
    path = path or scratch_path(spark, "coverage-daily-serving")
    inputs = CoverageInputs(spark, tables_dir)
    located = inputs.located().withColumn("day", file_day())
    daily = cov.serving_stats(located, keys=("day",)).select("day", *cov.SERVING_COLUMNS)
    overwrite_partitions(daily, path, ["day"])
    schema = T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("ecgi", T.StringType()),
        T.StructField("LteScEarfcn", T.StringType()), T.StructField("LteScPci", T.StringType()),
        T.StructField("reportNum", T.LongType()), T.StructField("LteScRSRP", T.DoubleType()),
        T.StructField("LteScRSRQ", T.DoubleType()), T.StructField("day", T.StringType())])
    return read_partitioned(spark, path, schema, ["day", *cov.SERVING_COLUMNS])


def export_grid_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the grid summary as one CSV file with a header and read it back
    with the summary's types."""
    path = path or scratch_path(spark, "grid-summary-csv")
    inputs = CoverageInputs(spark, tables_dir)
    summary = cov.grid_summary(inputs.serving(), inputs.grid)
    write_single_csv(summary, path)
    schema = T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("latitudeMin", T.StringType()),
        T.StructField("latitudeMax", T.StringType()), T.StructField("longitudeMin", T.StringType()),
        T.StructField("longitudeMax", T.StringType()), T.StructField("reportNum", T.LongType()),
        T.StructField("scellNum", T.LongType())])
    return spark.read.option("header", True).schema(schema).csv(path)


#: The five coverage tables: the folder each is written to, and what readers call it.
COVERAGE_TABLES = {"ncell": "coverage_neighbour", "scell": "coverage_serving", "grid": "coverage_grid",
                   "scell_avg": "coverage_serving_carrier", "ncell_avg": "coverage_neighbour_carrier"}


def replace_table(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Replace the table at ``root`` and return it as written.

    The rows go to a new ``root/run=<id>`` folder; once they are complete,
    ``root/CURRENT`` names it. Readers find the old table or the new one, and
    earlier runs stay until someone removes them.
    """
    root = root.rstrip("/")
    run = scratch_path(spark, "run").rsplit("/", 1)[-1]
    rows.write.mode("errorifexists").parquet(f"{root}/run={run}")
    _write_marker(spark, f"{root}/CURRENT", run)
    return current_table(spark, root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The table that :func:`replace_table` last wrote to ``root``."""
    run = spark.read.text(f"{root.rstrip('/')}/CURRENT").first()[0].strip()
    return spark.read.parquet(f"{root.rstrip('/')}/run={run}")


def replace_serving_coverage(spark: SparkSession, tables_dir: str, root: str | None = None,
                             rejects_root: str | None = None) -> DataFrame:
    """Replace the serving-cell coverage table, and the quarantine of the lines it could not use."""
    quarantine_lines(spark, tables_dir, rejects_root)
    return replace_table(spark, coverage_queries.serving_coverage(spark, tables_dir),
                         root or scratch_path(spark, "coverage-scell"))


def replace_neighbour_coverage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the neighbour-cell coverage table."""
    return replace_table(spark, coverage_queries.neighbour_coverage(spark, tables_dir),
                         root or scratch_path(spark, "coverage-ncell"))


def replace_grid_coverage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the grid summary table."""
    return replace_table(spark, coverage_queries.grid_coverage(spark, tables_dir),
                         root or scratch_path(spark, "coverage-grid"))


def replace_serving_carrier_coverage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of serving means per square and carrier."""
    return replace_table(spark, coverage_queries.serving_carrier_coverage(spark, tables_dir),
                         root or scratch_path(spark, "coverage-scell-avg"))


def replace_neighbour_carrier_coverage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of neighbour means per square and carrier."""
    return replace_table(spark, coverage_queries.neighbour_carrier_coverage(spark, tables_dir),
                         root or scratch_path(spark, "coverage-ncell-avg"))


def quarantine_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the quarantine table of unusable report lines."""
    return replace_table(spark, coverage_queries.rejected_lines(spark, tables_dir),
                         root or scratch_path(spark, "line-rejects"))


def coverage_tables(inputs: CoverageInputs) -> dict[str, DataFrame]:
    """The five coverage outputs from one reduction of the located lines."""
    groups = inputs.line_groups()
    serving, neighbours = cov.serving_from(groups), cov.neighbours_from(groups)
    return {
        "ncell": nb.resolve_neighbours(neighbours, serving, inputs.located_sites(), inputs.grid,
                                       inputs.site_count()),
        "scell": serving.select(*cov.SERVING_COLUMNS),
        "grid": cov.grid_summary(serving, inputs.grid),
        "scell_avg": cov.carrier_means(serving, "LteScEarfcn"),
        "ncell_avg": cov.carrier_means(neighbours, "LteNcEarfcn"),
    }


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Replace the tables under ``root`` together; returns where each lies.

    They are written under ``root/run=<id>/``. Only when every write has
    committed does ``root/CURRENT`` name the new run, so readers see either
    all old tables or all new ones, and a run that fails is never seen.
    """
    run = scratch_path(spark, "run").rsplit("/", 1)[-1]
    written = {name: f"{root.rstrip('/')}/run={run}/{name}" for name in tables}
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(written[name])
    _write_marker(spark, f"{root.rstrip('/')}/CURRENT", run)
    return written


def refresh_coverage(spark: SparkSession, tables_dir: str, root: str | None = None,
                     line_files: list[str] | None = None, grid_csv: str | None = None) -> DataFrame:
    """The coverage job: from raw lines, grid and sites to all five coverage
    tables, replaced together by :func:`publish_tables`.

    The lines and the grid come from the folder's tables, or from raw report
    files and a CSV file where these are given. The located lines are reduced
    once and checkpointed (to the shared checkpoint folder, so a lost executor
    does not send the five writes back to the raw text). Rejected lines go to a
    quarantine table of the same run. Returns the tables written with their row
    counts.
    """
    inputs = CoverageInputs(spark, tables_dir, line_files, grid_csv)
    tables = {**coverage_tables(inputs), "rejects": reject_lines(inputs.lines)}
    return table_row_counts(spark, publish_tables(spark, tables, root or scratch_path(spark, "coverage")))


def live_coverage(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five coverage tables of the live run under ``root``.

    The run is looked up once for all five, so they belong together even if a
    refresh goes live in between.
    """
    run = spark.read.text(f"{root.rstrip('/')}/CURRENT").first()[0].strip()
    return {name: spark.read.parquet(f"{root.rstrip('/')}/run={run}/{name}") for name in COVERAGE_TABLES}


def live_coverage_rows(spark: SparkSession, root: str) -> DataFrame:
    """:func:`live_coverage` as one table: ``table_name`` and, where a table
    has them, the square, carrier, PCI, cell, match type, reports, serving
    cells and means."""
    columns = {"table_name": "string", "id": "int", "earfcn": "string", "pci": "string", "ecgi": "string",
               "matchType": "string", "reports": "bigint", "scellNum": "bigint", "rsrp": "double", "rsrq": "double"}
    names = {"LteScEarfcn": "earfcn", "LteNcEarfcn": "earfcn", "LteScPci": "pci", "LteNcPci": "pci",
             "reportNum": "reports", "reportNumSum": "reports", "LteScRSRP": "rsrp", "LteNcRSRP": "rsrp",
             "avgRSRP": "rsrp", "LteScRSRQ": "rsrq", "LteNcRSRQ": "rsrq", "avgRSRQ": "rsrq"}
    rows = []
    for name, table in live_coverage(spark, root).items():
        table = table.withColumnsRenamed(names).withColumn("table_name", F.lit(COVERAGE_TABLES[name]))
        rows.append(table.select(*[(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c)
                                   for c, kind in columns.items()]))
    return reduce(DataFrame.unionByName, rows)


def coverage_from_files(spark: SparkSession, tables_dir: str, reports_dir: str, grid_csv: str,
                        days: list[str] | None = None, root: str | None = None) -> DataFrame:
    """The coverage job over its raw inputs: the report files of the given
    collection days (``yyyyMMdd``; all by default) in ``reports_dir``, a grid
    CSV and the catalogue in ``tables_dir``. Returns the tables it wrote, as
    :func:`live_coverage_rows`."""
    root = root or scratch_path(spark, "coverage-files")
    refresh_coverage(spark, tables_dir, root, day_files(reports_dir, days), grid_csv)
    return live_coverage_rows(spark, root)


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Replace a one-line marker file through a rename that overwrites, so
    readers always find the old or the new line."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    temp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(temp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(temp), fs.makeQualified(target), how)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m cellscope.plans.jobs kpi|coverage ...``."""
    parser = argparse.ArgumentParser(prog="cellscope")
    sub = parser.add_subparsers(dest="job", required=True)
    k = sub.add_parser("kpi", help="append the last full hour's KPIs to a JDBC table")
    k.add_argument("tables_dir")
    k.add_argument("url")
    k.add_argument("table")
    k.add_argument("--as-of", default=datetime.now(timezone.utc).isoformat(), help="the last full hour before this instant; now by default")
    k.add_argument("--properties", default="{}", help="JSON of JDBC options (user, password, driver)")
    c = sub.add_parser("coverage", help="rebuild the five coverage tables under a folder")
    c.add_argument("tables_dir")
    c.add_argument("root")
    c.add_argument("--line-files", nargs="+", help="raw report files or globs, instead of the table mr_lines")
    c.add_argument("--grid-csv", help="grid as CSV with a header, instead of the table grid_squares")
    args = parser.parse_args(argv)
    spark = build_session(f"cellscope-{args.job}")
    if args.job == "kpi":
        run_hourly_kpis(spark, args.tables_dir, args.url, args.table, args.as_of,
                        json.loads(args.properties))
    else:
        refresh_coverage(spark, args.tables_dir, args.root, args.line_files, args.grid_csv).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
