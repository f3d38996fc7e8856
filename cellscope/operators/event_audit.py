"""Data-quality views of the event tables: what the KPI job cannot place,
what arrives late, and how the stored labels and results look."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.time import (
    DEFAULT_OFFSET_MINUTES,
    HOUR_MS,
    date_label,
    hour_end_ms,
    hour_index,
    hour_label,
    key_instant_ms,
)
from cellscope.operators.kpi import is_success
from cellscope.sources.events import union_event_tables


def _timed(tables: dict[str, DataFrame], offset_minutes: int) -> DataFrame:
    events = union_event_tables(tables)
    events = events.withColumn("hour_idx", hour_index(key_instant_ms("row_key"), offset_minutes))
    return events.where(F.col("hour_idx").isNotNull())


def _labels() -> list:
    return [date_label("hour_idx").alias("date_id"), hour_label("hour_idx").alias("hour_id")]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats and nulls included; 0 for an empty one."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def result_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and stored result text (null is its own value)."""
    return (union_event_tables(tables).groupBy("table_name", "result")
            .agg(F.count(F.lit(1)).alias("rows")))


def null_key_audit(tables: dict[str, DataFrame],
                   offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Per table and local hour: all rows, and rows whose node, tracking area
    or result is missing."""
    counts = _timed(tables, offset_minutes).groupBy("table_name", "hour_idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("mme_info").isNull()).alias("null_mme"),
        F.count_if(F.col("tai").isNull()).alias("null_tai"),
        F.count_if(F.col("result").isNull()).alias("null_result"))
    return counts.select("table_name", *_labels(), "rows", "null_mme", "null_tai", "null_result")


def late_event_audit(tables: dict[str, DataFrame],
                     offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Per table and local hour: rows, rows written at or after the hour's
    end (missed by the hourly run), and rows written an hour or more after."""
    events = _timed(tables, offset_minutes)
    end_us = hour_end_ms("hour_idx", offset_minutes) * F.lit(1000)
    written = F.unix_micros(F.col("cell_ts"))
    counts = events.groupBy("table_name", "hour_idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(written >= end_us).alias("late_rows"),
        F.count_if(written >= end_us + F.lit(HOUR_MS * 1000)).alias("very_late_rows"))
    return counts.select("table_name", *_labels(), "rows", "late_rows", "very_late_rows")


def label_mismatch(tables: dict[str, DataFrame],
                   offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Rows whose stored date or hour label is missing or differs from the
    local hour of the key instant. A narrow filter: no shuffle."""
    events = _timed(tables, offset_minutes).withColumn("key_date_id", date_label("hour_idx")) \
        .withColumn("key_hour_id", hour_label("hour_idx"))
    differs = (F.col("date_id").isNull() | F.col("hour_id").isNull()
               | (F.col("date_id") != F.col("key_date_id"))
               | (F.col("hour_id") != F.col("key_hour_id")))
    return events.where(differs).select("table_name", "row_key", "date_id", "hour_id",
                                        "key_date_id", "key_hour_id")


def node_hourly_load(tables: dict[str, DataFrame],
                     offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Attempts and successes per table, local hour and node (a missing node
    is its own group)."""
    counts = _timed(tables, offset_minutes).groupBy("table_name", "hour_idx", "mme_info").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(is_success()).alias("successes"))
    return counts.select("table_name", *_labels(), "mme_info", "attempts", "successes")
