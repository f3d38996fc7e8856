"""The grid summary kept current while report files stream in.

New report files are parsed as they arrive. Unusable lines are appended to
a quarantine table; usable lines are placed on the grid (a static,
broadcast lookup) and each batch appends its distinct (square, serving
cell, report) keys to a key table. The stream keeps no state, however many
reports it has seen: keys that several batches share, or that a batch wrote
again after a restart, are counted once when the table is read. The summary
itself (reports per square summed over cells, distinct cells per square) is
a batch aggregation over the key table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import coverage as cov
from cellscope.operators.grid import assign_squares, load_grid
from cellscope.session import scratch_path
from cellscope.sources.catalogue import read_grid_table
from cellscope.sources.events import table_path
from cellscope.sources.reports import LINE_SCHEMA, parse_lines, reject_lines


def line_stream(spark: SparkSession, folder: str, name: str = "mr_lines") -> DataFrame:
    """Raw report lines of table ``name`` in ``folder`` as a stream (see
    :func:`cellscope.streaming.kpi_stream.stream_source` for the pattern)."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("basePath", folder.rstrip("/"))
            .parquet(f"{folder.rstrip('/')}/{name}.parque[t]"))


def stream_grid_summary(spark: SparkSession, tables_dir: str, keys_path: str | None = None,
                        rejects_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Process every available report file and return the grid summary of
    all lines seen so far. Pass the same paths again to resume."""
    keys_path = keys_path or scratch_path(spark, "coverage-stream-keys")
    rejects_path = rejects_path or scratch_path(spark, "coverage-stream-rejects")
    checkpoint = (checkpoint or scratch_path(spark, "coverage-stream-checkpoint")).rstrip("/")
    grid = load_grid(read_grid_table(spark, table_path(tables_dir, "grid_squares")))
    lines = line_stream(spark, tables_dir)

    quarantine = (reject_lines(lines).writeStream.format("parquet")
                  .option("path", rejects_path)
                  .option("checkpointLocation", f"{checkpoint}/rejects")
                  .trigger(availableNow=True).start())
    keys = assign_squares(parse_lines(lines), grid).select("id", "ecgi", "reportid")
    spark.createDataFrame([], keys.schema).write.mode("append").parquet(keys_path)  # there even without any input
    distinct = (keys.writeStream
                .foreachBatch(lambda batch, _: batch.distinct().write.mode("append").parquet(keys_path))
                .option("checkpointLocation", f"{checkpoint}/keys")
                .trigger(availableNow=True).start())
    quarantine.awaitTermination()
    distinct.awaitTermination()
    return summary_from_keys(spark.read.schema(keys.schema).parquet(keys_path).distinct(), grid)


def summary_from_keys(keys: DataFrame, grid) -> DataFrame:
    """Grid summary from distinct (square, cell, report) keys."""
    per_cell = keys.groupBy("id", "ecgi").agg(F.count("reportid").cast("long").alias("reportNum"))
    return cov.grid_summary(per_cell, grid)
