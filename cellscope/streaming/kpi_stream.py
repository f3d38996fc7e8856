"""Hourly KPIs maintained by Structured Streaming.

Event rows arrive as new files in the event tables' folders. A streaming
aggregation keeps, per local hour, table, node and area, the attempt and
success counts (all rows and paging rows). In update mode every
micro-batch emits the groups it changed with their full new counts, and
the batch is upserted into a Parquet results table partitioned by hour:
late rows simply update their own hour. Progress lives in the checkpoint
folder, and because each upsert writes complete counts, replaying a batch
after a restart rewrites the same values: nothing is lost or counted
twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.time import DEFAULT_OFFSET_MINUTES, HOUR_MS, date_label, hour_label
from cellscope.operators import kpi
from cellscope.plans.kpi_queries import EVENTS_SQL
from cellscope.session import scratch_path
from cellscope.sources.events import EVENT_SCHEMA, EVENT_TABLES, union_event_tables
from cellscope.sources.sinks import merge_by_key

GROUP_KEYS = ["hour_idx", "table_name", "mme_info", "tac"]


def stream_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows of table ``name`` in ``folder`` as a stream.

    A file stream watches a folder for new files. When the table is a
    single Parquet file next to others, a one-character class turns its
    path into a pattern (``name.parque[t]``) and ``basePath`` keeps the
    folder as the root, so exactly that table is followed.
    """
    return (spark.readStream.schema(EVENT_SCHEMA)
            .option("basePath", folder.rstrip("/"))
            .parquet(f"{folder.rstrip('/')}/{name}.parque[t]"))


def _counts_schema(measures: tuple[str, ...]) -> T.StructType:
    fields = [T.StructField("hour_idx", T.LongType()), T.StructField("table_name", T.StringType()),
              T.StructField("mme_info", T.StringType()), T.StructField("tac", T.StringType())]
    for name in measures:
        fields += [T.StructField(f"{name}__all", T.LongType()),
                   T.StructField(f"{name}__paging", T.LongType())]
    return T.StructType(fields)


def _upsert_batches(target: str, schema: T.StructType):
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if not _exists(spark, target):
            rows.write.mode("overwrite").partitionBy("hour_idx").parquet(target)
        else:
            merge_by_key(spark, target, rows, schema, GROUP_KEYS, ["hour_idx"])
    return upsert


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed Parquet write exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def _run(counts: DataFrame, target: str, checkpoint: str, schema: T.StructType) -> None:
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_upsert_batches(target, schema))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _events(spark: SparkSession, tables_dir: str, offset_minutes: int) -> DataFrame:
    streams = {name: stream_source(spark, tables_dir, name) for name in EVENT_TABLES}
    return kpi.placeable(kpi.with_event_time(union_event_tables(streams), offset_minutes)) \
        .where(F.col("hour_idx").isNotNull())


def _kpi_rows(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    grouped = spark.read.schema(schema).parquet(target)
    counts = kpi.expand_kpis(grouped)
    return kpi.kpi_rows(counts, date_label("hour_idx"), hour_label("hour_idx"))


def stream_hourly_kpis(spark: SparkSession, tables_dir: str, target: str | None = None,
                       checkpoint: str | None = None,
                       offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Run the streaming KPI aggregation over the event tables (until all
    available files are processed) and return the KPI rows of the results
    table. ``target`` and ``checkpoint`` default to new folders under the
    session's checkpoint folder; pass the same ones again to resume."""
    target = target or scratch_path(spark, "kpi-stream-counts")
    checkpoint = checkpoint or scratch_path(spark, "kpi-stream-checkpoint")
    measures = kpi.default_measures()
    counts = kpi.table_counts(_events(spark, tables_dir, offset_minutes), measures=measures)
    schema = _counts_schema(tuple(measures))
    _run(counts, target, checkpoint, schema)
    return _kpi_rows(spark, target, schema)


def _write_batches(target: str, late_rows: str, offset_minutes: int, lateness_minutes: int):
    """Write each micro-batch's partial counts, and apart from them the rows
    that came too late to count, as new files.

    A batch replayed after a failure gets further files under its number;
    readers take one attempt, so nothing counts twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        close_ms = (F.col("hour_idx") + 1) * F.lit(HOUR_MS) + F.lit((lateness_minutes - offset_minutes) * 60_000)
        on_time = F.coalesce(F.col("cell_ts") < F.timestamp_millis(close_ms), F.lit(False))
        part = f"batch={batch_id}/attempt={uuid.uuid4().hex}"
        batch.where(~on_time).select(*LATE_SCHEMA.names).write.parquet(f"{late_rows}/{part}")
        counts = kpi.table_counts(batch.where(on_time))
        counts.write.parquet(f"{target}/{part}")
    return write


#: A row set aside as too late: the event as stored, its table and its local hour.
LATE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("hour_idx", T.LongType()),
                            *EVENT_SCHEMA.fields])


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What :func:`_write_batches` wrote to ``path``, one attempt of each batch."""
    fields = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    parts = spark.read.schema(fields).parquet(path)
    chosen = parts.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return parts.join(chosen, ["batch", "attempt"]).select(*schema.names)


def _split_by_closing(spark: SparkSession, tables_dir: str, lateness_minutes: int, target: str, late_rows: str,
                      checkpoint: str | None, offset_minutes: int) -> None:
    """Process the event files not seen yet."""
    checkpoint = checkpoint or scratch_path(spark, "kpi-stream-closing-checkpoint")
    streams = {name: stream_source(spark, tables_dir, name) for name in EVENT_TABLES}
    events = kpi.with_event_time(union_event_tables(streams), offset_minutes).where(F.col("hour_idx").isNotNull())
    events.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True) \
        .foreachBatch(_write_batches(target, late_rows, offset_minutes, lateness_minutes)).start().awaitTermination()


def stream_hourly_kpis_with_lateness(spark: SparkSession, tables_dir: str, lateness_minutes: int = 60,
                                     target: str | None = None, checkpoint: str | None = None,
                                     offset_minutes: int = DEFAULT_OFFSET_MINUTES,
                                     late_rows: str | None = None) -> DataFrame:
    """Streaming KPIs that close each hour ``lateness_minutes`` after it
    ends.

    A row counts when it was written (``cell_ts``) before its hour's close,
    in whatever file, order or run it arrives; other rows go to the table
    ``late_rows``. Each micro-batch adds its partial counts to ``target``;
    nothing is kept in memory between batches. Pass the same locations again
    to resume.
    """
    target = target or scratch_path(spark, "kpi-stream-closing-counts")
    late_rows = late_rows or scratch_path(spark, "kpi-stream-late-rows")
    _split_by_closing(spark, tables_dir, lateness_minutes, target, late_rows, checkpoint, offset_minutes)
    parts = _read_batches(spark, target, _counts_schema(tuple(kpi.default_measures())))
    counts = parts.groupBy(*GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in parts.columns if "__" in c])
    placed = counts.where("mme_info is not null and tac is not null")
    return kpi.kpi_rows(kpi.expand_kpis(placed), date_label("hour_idx"), hour_label("hour_idx"))


def stream_too_late_rows(spark: SparkSession, tables_dir: str, lateness_minutes: int = 60,
                         late_rows: str | None = None, checkpoint: str | None = None,
                         offset_minutes: int = DEFAULT_OFFSET_MINUTES, target: str | None = None) -> DataFrame:
    """Per table and local hour, the rows that
    :func:`stream_hourly_kpis_with_lateness` set aside in the table
    ``late_rows`` because they were written after the hour closed."""
    target = target or scratch_path(spark, "kpi-stream-closing-counts")
    late_rows = late_rows or scratch_path(spark, "kpi-stream-late-rows")
    _split_by_closing(spark, tables_dir, lateness_minutes, target, late_rows, checkpoint, offset_minutes)
    late = _read_batches(spark, late_rows, LATE_SCHEMA).groupBy("table_name", "hour_idx").agg(
        F.count(F.lit(1)).alias("late_rows"))
    return late.select("table_name", date_label("hour_idx").alias("date_id"), hour_label("hour_idx").alias("hour_id"),
                       "late_rows")


#: Rows per table and local hour written an hour or more after their hour ended.
TOO_LATE_ROWS_SQL = EVENTS_SQL + """
SELECT table_name, key_date AS date_id, key_hour AS hour_id, CAST(count(*) AS BIGINT) AS late_rows
FROM labelled WHERE hour_idx IS NOT NULL
  AND epoch_us(cell_ts) >= ((hour_idx + 1) * 3600000 - 28800000 + 3600000) * 1000
GROUP BY table_name, key_date, key_hour
"""
