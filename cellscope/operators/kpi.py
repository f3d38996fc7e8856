"""Signalling KPIs: attempt and success counts per core node and area code.

A KPI is an event table, a label and optionally a restriction to paging
service requests. All KPIs of a query are computed in **one pass**: the
event tables are unioned, filtered and aggregated once per (period, table,
node, area) with conditional counts, and each aggregated row is then
expanded into the KPIs it feeds. Partial aggregation happens before the
shuffle, so a hot area or node costs one row per map task, not one per
event.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellscope.functions.text import id_suffix
from cellscope.functions.time import (
    DEFAULT_OFFSET_MINUTES,
    date_label,
    hour_end_ms,
    hour_index,
    hour_label,
    key_instant_ms,
)
from cellscope.sources.events import salted_range_condition, union_event_tables


@dataclass(frozen=True)
class KpiDefinition:
    """One KPI: the procedure's event name, its output label, the table of
    attempts it counts, and whether only paging-triggered rows count."""

    event_name: str
    application: str
    table: str
    paging_only: bool = False


#: The five KPIs with their event names and output labels (the labels are
#: output data and stay exactly as written): attach, service set-up over all
#: triggers, dedicated bearer set-up, tracking-area update, and paging, which
#: is the service requests whose trigger is present and not 'UE'.
KPIS = (
    KpiDefinition("L_ATTACH", "ATTACH成功率", "attach_events"),
    KpiDefinition("L_SERVICE_REQUEST", "Service建立成功率", "service_request_events"),
    KpiDefinition("L_DEDICATED_BEARER_ACTIVATE", "专载建立成功率", "bearer_events"),
    KpiDefinition("L_TAU", "TAU成功率", "tau_events"),
    KpiDefinition("L_SERVICE_REQUEST", "寻呼成功率", "service_request_events", paging_only=True),
)

#: Text of the only successful result.
SUCCESS = "SUCCESS"
#: Service-request trigger that is not paging.
UE_TRIGGER = "UE"

#: Columns of the KPI result table, in order.
KPI_COLUMNS = ("date_id", "hour_id", "eventName", "application", "mme_info",
               "parameter", "parameterValue", "totalSample", "succSample")


def kpis_named(*applications: str) -> tuple[KpiDefinition, ...]:
    """The KPIs with the given labels, in the order of :data:`KPIS`."""
    return tuple(k for k in KPIS if k.application in applications)


def is_success(result: str = "result") -> Column:
    """Exactly 'SUCCESS' (case and spaces matter); null is no success."""
    return F.coalesce(F.col(result) == F.lit(SUCCESS), F.lit(False))


def is_paging(trigger: str = "l_service_req_trigger") -> Column:
    """A service request triggered by the network: trigger present and not
    exactly 'UE'."""
    return F.coalesce(F.col(trigger) != F.lit(UE_TRIGGER), F.lit(False))


def tables_of(kpis: tuple[KpiDefinition, ...]) -> tuple[str, ...]:
    seen: list[str] = []
    for k in kpis:
        if k.table not in seen:
            seen.append(k.table)
    return tuple(seen)


def with_event_time(events: DataFrame, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Add ``event_ms`` (instant from the row key), ``hour_idx`` (its local
    hour) and ``tac`` (area code of ``tai``)."""
    return (events
            .withColumn("event_ms", key_instant_ms("row_key"))
            .withColumn("hour_idx", hour_index("event_ms", offset_minutes))
            .withColumn("tac", id_suffix("tai")))


def default_measures() -> dict[str, Column]:
    """Attempts (``totalSample``) and successes (``succSample``)."""
    return {"totalSample": F.lit(True), "succSample": is_success()}


def table_counts(events: DataFrame, kpis: tuple[KpiDefinition, ...] = KPIS,
                 keys: tuple[str, ...] = ("hour_idx",),
                 measures: dict[str, Column] | None = None,
                 group_cols: tuple[str, ...] = ("mme_info", "tac")) -> DataFrame:
    """One aggregation per (keys, table, groups) with, for every measure,
    the count over all rows (``<name>__all``) and over paging rows
    (``<name>__paging``). Works on batch and streaming input alike."""
    measures = measures or default_measures()
    used = events.where(F.col("table_name").isin(list(tables_of(kpis))))
    paging = is_paging()
    aggs = []
    for name, cond in measures.items():
        aggs.append(F.count_if(cond).alias(f"{name}__all"))
        aggs.append(F.count_if(cond & paging).alias(f"{name}__paging"))
    return used.groupBy(*keys, "table_name", *group_cols).agg(*aggs)


def expand_kpis(grouped: DataFrame, kpis: tuple[KpiDefinition, ...] = KPIS,
                keys: tuple[str, ...] = ("hour_idx",), measures: tuple[str, ...] = ("totalSample", "succSample"),
                group_cols: tuple[str, ...] = ("mme_info", "tac")) -> DataFrame:
    """Turn per-table counts into one row per KPI the table feeds. The first
    measure is the attempt count: KPI rows where it is zero (a group with
    no paging rows, say) are not emitted."""
    entries = []
    for k in kpis:
        part = "paging" if k.paging_only else "all"
        entries.append(F.when(
            F.col("table_name") == F.lit(k.table),
            F.struct(F.lit(k.event_name).alias("eventName"),
                     F.lit(k.application).alias("application"),
                     *[F.col(f"{name}__{part}").alias(name) for name in measures])))
    expanded = grouped.select(
        *keys, *group_cols,
        F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return expanded.where(F.col(measures[0]) > 0)


def kpi_counts(events: DataFrame, kpis: tuple[KpiDefinition, ...] = KPIS,
               keys: tuple[str, ...] = ("hour_idx",),
               measures: dict[str, Column] | None = None,
               group_cols: tuple[str, ...] = ("mme_info", "tac")) -> DataFrame:
    """Conditional counts per KPI and group in one aggregation.

    ``events`` is a union of event tables with ``table_name``, the ``keys``
    and ``group_cols``. ``measures`` maps output names to row conditions;
    the default counts attempts and successes.
    """
    measures = measures or default_measures()
    grouped = table_counts(events, kpis, keys, measures, group_cols)
    return expand_kpis(grouped, kpis, keys, tuple(measures), group_cols)


def placeable(events: DataFrame) -> DataFrame:
    """Rows the KPIs can place: node and tracking area present."""
    return events.where(F.col("mme_info").isNotNull() & F.col("tai").isNotNull())


def kpi_rows(counts: DataFrame, date_id: Column, hour_id: Column | None,
             keep_zero_success: bool = False) -> DataFrame:
    """Shape counts as KPI result rows. Groups without a success are left
    out unless ``keep_zero_success``."""
    rows = counts if keep_zero_success else counts.where(F.col("succSample") > 0)
    cols = [date_id.alias("date_id")]
    if hour_id is not None:
        cols.append(hour_id.alias("hour_id"))
    cols += [F.col("eventName"), F.col("application"), F.col("mme_info"),
             F.lit("tac").alias("parameter"), F.col("tac").alias("parameterValue"),
             F.col("totalSample").cast("long"), F.col("succSample").cast("long")]
    return rows.select(*cols)


def _union_for(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...]) -> DataFrame:
    return union_event_tables({name: tables[name] for name in tables_of(kpis)})


def hour_kpis(tables: dict[str, DataFrame], start_ms: int, end_ms: int,
              date_id: str, hour_id: str, kpis: tuple[KpiDefinition, ...] = KPIS,
              keep_zero_success: bool = False,
              offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """KPIs of one hour ``[start_ms, end_ms)``, labelled ``date_id`` and
    ``hour_id``.

    Each table is cut to the hour by its salted key ranges (pushed down to
    the scan) and by the exact instant of the key.
    """
    cut = {}
    for name in tables_of(kpis):
        df = tables[name].where(salted_range_condition(start_ms, end_ms))
        cut[name] = df
    events = with_event_time(_union_for(cut, kpis), offset_minutes)
    events = placeable(events.where((F.col("event_ms") >= start_ms) & (F.col("event_ms") < end_ms)))
    counts = kpi_counts(events, kpis, keys=())
    return kpi_rows(counts, F.lit(date_id), F.lit(hour_id), keep_zero_success)


def stored_hour_kpis(tables: dict[str, DataFrame], date_id: str, hour_id: str,
                     kpis: tuple[KpiDefinition, ...] = KPIS,
                     keep_zero_success: bool = False) -> DataFrame:
    """KPIs of the rows whose stored ``date_id`` and ``hour_id`` labels equal
    the given text; the key time is ignored."""
    events = _union_for(tables, kpis).where(
        (F.col("date_id") == date_id) & (F.col("hour_id") == hour_id))
    events = placeable(events.withColumn("tac", id_suffix("tai")))
    counts = kpi_counts(events, kpis, keys=())
    return kpi_rows(counts, F.lit(date_id), F.lit(hour_id), keep_zero_success)


def hourly_kpis(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...] = KPIS,
                keep_zero_success: bool = False,
                offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """KPIs for every local hour present in the events; each event counts in
    the hour of its key instant, late rows included."""
    events = placeable(with_event_time(_union_for(tables, kpis), offset_minutes))
    counts = kpi_counts(events.where(F.col("hour_idx").isNotNull()), kpis)
    return kpi_rows(counts, date_label("hour_idx"), hour_label("hour_idx"), keep_zero_success)


def hourly_kpis_with_rate(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...] = KPIS,
                          offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """:func:`hourly_kpis` plus ``succRate = succSample / totalSample``."""
    rows = hourly_kpis(tables, kpis, offset_minutes=offset_minutes)
    return rows.withColumn("succRate", F.col("succSample") / F.col("totalSample"))


def daily_kpis(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...] = KPIS,
               offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """KPIs per local date of the key instants."""
    events = placeable(with_event_time(_union_for(tables, kpis), offset_minutes))
    events = events.where(F.col("hour_idx").isNotNull()).withColumn(
        "day_idx", F.floor(F.col("hour_idx") / 24).cast("long"))
    counts = kpi_counts(events, kpis, keys=("day_idx",))
    day = F.date_format(F.date_from_unix_date(F.col("day_idx").cast("int")), "yyyy-MM-dd")
    return kpi_rows(counts, day, None)


def zero_success_groups(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...] = KPIS,
                        offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Hourly node/area groups with attempts but no success: the outages
    the KPI rows leave out."""
    events = placeable(with_event_time(_union_for(tables, kpis), offset_minutes))
    counts = kpi_counts(events.where(F.col("hour_idx").isNotNull()), kpis)
    return counts.where(F.col("succSample") == 0).select(
        date_label("hour_idx").alias("date_id"), hour_label("hour_idx").alias("hour_id"),
        "eventName", "application", "mme_info", F.col("tac").alias("parameterValue"),
        F.col("totalSample").cast("long"))


def late_restatement(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...] = KPIS,
                     offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """KPI groups whose counts change once late rows are included.

    A row is on time when it was written (``cell_ts``) before its event's
    local hour ended. On-time and final counts come from the same pass.
    """
    events = placeable(with_event_time(_union_for(tables, kpis), offset_minutes))
    events = events.where(F.col("hour_idx").isNotNull())
    on_time = F.coalesce(
        F.unix_micros(F.col("cell_ts")) < hour_end_ms("hour_idx", offset_minutes) * F.lit(1000),
        F.lit(False))
    success = is_success()
    measures = {"final_total": F.lit(True), "final_succ": success,
                "on_time_total": on_time, "on_time_succ": on_time & success}
    counts = kpi_counts(events, kpis, measures=measures)
    return counts.where(F.col("final_total") != F.col("on_time_total")).select(
        date_label("hour_idx").alias("date_id"), hour_label("hour_idx").alias("hour_id"),
        "eventName", "application", "mme_info", F.col("tac").alias("parameterValue"),
        *[F.col(c).cast("long") for c in ("on_time_total", "on_time_succ", "final_total", "final_succ")])


def top_failure_areas(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...] = KPIS,
                      top: int = 10, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Per local hour and KPI, the ``top`` area codes with the most failed
    attempts over all nodes (null result is a failure), ties by area code.

    The ranking window runs over already aggregated (hour, KPI, area)
    rows; Spark plans it with a per-partition group limit before the
    shuffle, so each window partition holds at most ``top`` rows per task.
    """
    events = with_event_time(_union_for(tables, kpis), offset_minutes)
    events = events.where(F.col("hour_idx").isNotNull() & F.col("tai").isNotNull())
    counts = kpi_counts(events, kpis, measures={"attempts": F.lit(True), "failures": ~is_success()},
                        group_cols=("tac",))
    ranked = counts.where(F.col("failures") > 0).withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("hour_idx", "eventName", "application")
            .orderBy(F.col("failures").desc(), F.col("tac").asc())))
    return ranked.where(F.col("rank") <= top).select(
        date_label("hour_idx").alias("date_id"), hour_label("hour_idx").alias("hour_id"),
        "eventName", "application", F.col("rank").cast("int"),
        F.col("tac").alias("parameterValue"), F.col("failures").cast("long"))


def outage_alarms(tables: dict[str, DataFrame], kpis: tuple[KpiDefinition, ...] = KPIS,
                  history_hours: int = 24, min_attempts: int = 5, min_history: int = 30,
                  drop: float = 0.5, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Node/area groups whose hourly success ratio falls sharply below their
    own recent history.

    For every hour with at least ``min_attempts`` attempts, the baseline is
    the pooled success ratio of the same KPI, node and area over the
    previous ``history_hours`` hours (at least ``min_history`` attempts).
    An hour is flagged when its ratio is below the baseline by ``drop`` or
    more. Zero-success hours, which the KPI rows omit, are included: they
    are the outages. The window runs over aggregated hourly rows, one
    partition per KPI group holding one row per hour.
    """
    events = placeable(with_event_time(_union_for(tables, kpis), offset_minutes))
    counts = kpi_counts(events.where(F.col("hour_idx").isNotNull()), kpis)
    history = (Window.partitionBy("eventName", "application", "mme_info", "tac")
               .orderBy("hour_idx").rangeBetween(-history_hours, -1))
    scored = (counts
              .withColumn("hist_total", F.sum("totalSample").over(history))
              .withColumn("hist_succ", F.sum("succSample").over(history))
              .withColumn("succRate", F.col("succSample") / F.col("totalSample"))
              .withColumn("baselineRate", F.col("hist_succ") / F.col("hist_total")))
    flagged = scored.where(
        (F.col("totalSample") >= min_attempts) & (F.col("hist_total") >= min_history)
        & (F.col("baselineRate") - F.col("succRate") >= drop))
    return flagged.select(
        date_label("hour_idx").alias("date_id"), hour_label("hour_idx").alias("hour_id"),
        "eventName", "application", "mme_info", F.col("tac").alias("parameterValue"),
        F.col("totalSample").cast("long"), F.col("succSample").cast("long"),
        "succRate", "baselineRate", F.col("hist_total").cast("long").alias("historyAttempts"))
