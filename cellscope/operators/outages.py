"""Outages: unbroken runs of failed attempts between successes.

Time is cut into segments, and the events of a node, area and segment meet in
one of as many tasks as the number of events asks for, so a task's memory does
not grow with the tables. There they are counted per instant first, so repeats
cost one row, and the instants of a group (a KPI, node and area) are put in
order within each segment; a group that holds most of the events is spread over
as many tasks as it has segments. A run that starts and ends
within a segment is complete there. Of the others a segment only passes on
the failures before its first success and after its last one, and these few
rows are joined over the group's segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellscope.functions.time import key_instant_ms
from cellscope.functions.text import id_suffix
from cellscope.operators import kpi
from cellscope.sources.events import union_event_tables

GROUP = ["eventName", "application", "mme_info", "tac"]

#: Length of a segment. With instants in milliseconds, ten minutes bound what
#: a task puts in order, and a group has about 50,000 segments a year.
SEGMENT_MS = 600_000
#: About how many events a task counts and puts in order (under 300 MB of its memory).
TASK_EVENTS = 100_000


def _runs_in_segments(instants: DataFrame) -> DataFrame:
    """Per group, segment and run: its failures, the success before it
    (``opened_ms``; null for what precedes the segment's first success) and the
    success after it within the segment (``closed_ms``)."""
    segment = [*GROUP, "segment"]
    success = F.when(F.col("succSample") > 0, F.col("event_ms"))
    failed = F.col("succSample") == 0
    run = F.count(success).over(Window.partitionBy(*segment).orderBy("event_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    runs = instants.withColumn("run", run).groupBy(*segment, "run").agg(
        F.min(success).alias("opened_ms"),
        F.coalesce(F.sum(F.when(failed, F.col("totalSample"))), F.lit(0)).alias("failures"),
        F.min(F.when(failed, F.col("event_ms"))).alias("first_ms"),
        F.max(F.when(failed, F.col("event_ms"))).alias("last_ms"))
    return runs.withColumn("closed_ms", F.lead("opened_ms").over(Window.partitionBy(*segment).orderBy("run")))


def _runs_over_segments(runs: DataFrame) -> DataFrame:
    """The runs that touch a segment's start or end, joined over segments."""
    before = F.col("opened_ms").isNull()
    after = ~before & F.col("closed_ms").isNull()

    def part(where: Column) -> Column:
        return F.struct(*[total(F.when(where, F.col(name))).alias(name) for name, total in (
            ("failures", F.sum), ("first_ms", F.min), ("last_ms", F.max))])

    segments = runs.groupBy(*GROUP, "segment").agg(
        F.min("opened_ms").alias("success_ms"), part(before).alias("head"), part(after).alias("tail"))
    # A segment with a success ends one run and begins the next.
    earlier = Window.partitionBy(*GROUP).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    numbered = segments.withColumn("number", F.count("success_ms").over(earlier))
    ends = F.struct("number", "head.*", F.col("success_ms").alias("closed_ms"))
    begins = F.struct((F.col("number") + 1).alias("number"), "tail.*", F.lit(None).cast("long").alias("closed_ms"))
    return numbered.select(*GROUP, F.inline(F.array(ends, begins))).groupBy(*GROUP, "number").agg(
        F.sum("failures").alias("failures"), F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"), F.min("closed_ms").alias("closed_ms"))


def outage_periods(tables: dict[str, DataFrame], min_failures: int = 3,
                   kpis: tuple[kpi.KpiDefinition, ...] = kpi.KPIS, segment_ms: int = SEGMENT_MS) -> DataFrame:
    """One row per KPI, node, area and run of at least ``min_failures`` failed
    attempts strictly between two successes (or before the first or after the
    last): its outermost instants, when service was restored (null if it was
    not) and the number of failures, repeats included. A failure at the very
    instant of a success belongs to no run."""
    stored = union_event_tables({name: tables[name] for name in kpi.tables_of(kpis)})
    events = kpi.placeable(stored) \
        .withColumn("event_ms", key_instant_ms("row_key")).withColumn("tac", id_suffix("tai")) \
        .where(F.col("event_ms").isNotNull()) \
        .withColumn("segment", F.floor(F.col("event_ms") / segment_ms)) \
        .select("table_name", "mme_info", "tac", "segment", "event_ms", "result", "l_service_req_trigger") \
        .repartition(stored.count() // TASK_EVENTS + 1, "mme_info", "tac", "segment")
    keys = ("segment", "event_ms")
    instants = kpi.expand_kpis(kpi.table_counts(events, kpis, keys), kpis, keys)
    runs = _runs_in_segments(instants)
    complete = runs.where(F.col("opened_ms").isNotNull() & F.col("closed_ms").isNotNull()) \
        .select(*GROUP, "failures", "first_ms", "last_ms", "closed_ms")
    found = complete.unionByName(_runs_over_segments(runs).drop("number")).where(
        (F.col("failures") >= min_failures) & (F.col("failures") > 0))
    return found.select(
        "eventName", "application", "mme_info", F.col("tac").alias("parameterValue"),
        F.timestamp_millis("first_ms").alias("first_failure"), F.timestamp_millis("last_ms").alias("last_failure"),
        F.timestamp_millis("closed_ms").alias("restored_at"), F.col("failures").cast("long"))
