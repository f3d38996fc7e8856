"""KPI queries over a folder of event tables.

Each function takes a session and the folder holding the event tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the four tables (as views named after them); the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.functions.time import last_full_hour
from cellscope.operators import event_audit, kpi, outages
from cellscope.sources.events import read_event_tables, salted_range_scan

#: Instant a one-hour run reports for unless told otherwise; its last full
#: local hour is 2024-03-05 10:00-11:00 (UTC+8).
DEFAULT_AS_OF = "2024-03-05T03:30:00Z"
#: Key-time range of that hour in epoch milliseconds.
DEFAULT_RANGE_MS = (1709604000000, 1709607600000)


def _tables(spark: SparkSession, tables_dir: str, kpis=kpi.KPIS) -> dict[str, DataFrame]:
    return read_event_tables(spark, tables_dir, kpi.tables_of(kpis))


def last_hour_kpis(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                   applications: tuple[str, ...] | None = None) -> DataFrame:
    """The KPIs of the last full local hour before ``as_of``; all five, or
    those whose labels are given."""
    kpis = kpi.kpis_named(*applications) if applications else kpi.KPIS
    start, end, date_id, hour_id = last_full_hour(as_of)
    return kpi.hour_kpis(_tables(spark, tables_dir, kpis), start, end, date_id, hour_id, kpis)


def last_hour_attach(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Attach attempts and successes of the last full hour."""
    return last_hour_kpis(spark, tables_dir, as_of, ("ATTACH成功率",))


def last_hour_service(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Service-request set-ups (all triggers) of the last full hour."""
    return last_hour_kpis(spark, tables_dir, as_of, ("Service建立成功率",))


def last_hour_bearer(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dedicated bearer activations of the last full hour."""
    return last_hour_kpis(spark, tables_dir, as_of, ("专载建立成功率",))


def last_hour_tau(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tracking-area updates of the last full hour."""
    return last_hour_kpis(spark, tables_dir, as_of, ("TAU成功率",))


def last_hour_paging(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paging-triggered service requests of the last full hour."""
    return last_hour_kpis(spark, tables_dir, as_of, ("寻呼成功率",))


def every_hour_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five KPIs for every local hour in the events."""
    return kpi.hourly_kpis(_tables(spark, tables_dir))


def every_hour_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly KPIs with their success ratio."""
    return kpi.hourly_kpis_with_rate(_tables(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five KPIs per local day."""
    return kpi.daily_kpis(_tables(spark, tables_dir))


def stored_label_kpis(spark: SparkSession, tables_dir: str, date: str = "2024-03-05",
                      hour: str = "10") -> DataFrame:
    """The five KPIs of the rows stored with the given date and hour labels."""
    return kpi.stored_hour_kpis(_tables(spark, tables_dir), date, hour)


def zero_success_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly groups with attempts and no success."""
    return kpi.zero_success_groups(_tables(spark, tables_dir))


def late_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI groups whose counts change once late rows arrive."""
    return kpi.late_restatement(_tables(spark, tables_dir))


def top_failure_areas(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per hour and KPI, the area codes with most failures."""
    return kpi.top_failure_areas(_tables(spark, tables_dir), top=top)


def outage_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose success ratio collapses against the group's history."""
    return kpi.outage_alarms(_tables(spark, tables_dir))


def outage_periods(spark: SparkSession, tables_dir: str, min_failures: int = 3) -> DataFrame:
    """Unbroken runs of failed attempts, from first failure to restored service."""
    return outages.outage_periods(_tables(spark, tables_dir), min_failures)


def null_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and hour, rows with a missing node, area or result."""
    return event_audit.null_key_audit(read_event_tables(spark, tables_dir))


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and hour, rows written after their hour ended."""
    return event_audit.late_event_audit(read_event_tables(spark, tables_dir))


def label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stored labels disagree with their key time."""
    return event_audit.label_mismatch(read_event_tables(spark, tables_dir))


def node_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per node, hour and table."""
    return event_audit.node_hourly_load(read_event_tables(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event table."""
    return event_audit.table_counts(read_event_tables(spark, tables_dir))


def result_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and stored result."""
    return event_audit.result_profile(read_event_tables(spark, tables_dir))


def attach_key_range(spark: SparkSession, tables_dir: str,
                     start_ms: int = DEFAULT_RANGE_MS[0], end_ms: int = DEFAULT_RANGE_MS[1]) -> DataFrame:
    """Attach rows whose salted key falls in ``[start_ms, end_ms)``."""
    table = read_event_tables(spark, tables_dir, ("attach_events",))["attach_events"]
    return salted_range_scan(table, start_ms, end_ms).drop("l_service_req_trigger")


# --------------------------------------------------------------------------
# The same results in SQL over views named after the tables.

#: All event rows with their table, key instant, local hour and area code.
EVENTS_SQL = """
WITH ev AS (
  SELECT 'attach_events' AS table_name, row_key, date_id, hour_id, tai, mme_info, result,
         CAST(NULL AS VARCHAR) AS l_service_req_trigger, cell_ts FROM attach_events
  UNION ALL
  SELECT 'service_request_events', row_key, date_id, hour_id, tai, mme_info, result,
         l_service_req_trigger, cell_ts FROM service_request_events
  UNION ALL
  SELECT 'bearer_events', row_key, date_id, hour_id, tai, mme_info, result,
         CAST(NULL AS VARCHAR), cell_ts FROM bearer_events
  UNION ALL
  SELECT 'tau_events', row_key, date_id, hour_id, tai, mme_info, result,
         CAST(NULL AS VARCHAR), cell_ts FROM tau_events
), t AS (
  SELECT *, (event_ms + 28800000) // 3600000 AS hour_idx
  FROM (SELECT *, TRY_CAST(split_part(row_key, '-', 2) AS BIGINT) AS event_ms,
               string_split(tai, '-')[-1] AS tac FROM ev)
), labelled AS (
  SELECT *, strftime(DATE '1970-01-01' + CAST(hour_idx // 24 AS INTEGER), '%Y-%m-%d') AS key_date,
         CAST(hour_idx % 24 AS VARCHAR) AS key_hour,
         epoch_us(cell_ts) < ((hour_idx + 1) * 3600000 - 28800000) * 1000 AS on_time,
         coalesce(result = 'SUCCESS', false) AS ok
  FROM t WHERE hour_idx IS NOT NULL
), k AS (
  SELECT 'L_ATTACH' AS eventName, 'ATTACH成功率' AS application, * FROM labelled WHERE table_name = 'attach_events'
  UNION ALL SELECT 'L_SERVICE_REQUEST', 'Service建立成功率', * FROM labelled WHERE table_name = 'service_request_events'
  UNION ALL SELECT 'L_DEDICATED_BEARER_ACTIVATE', '专载建立成功率', * FROM labelled WHERE table_name = 'bearer_events'
  UNION ALL SELECT 'L_TAU', 'TAU成功率', * FROM labelled WHERE table_name = 'tau_events'
  UNION ALL SELECT 'L_SERVICE_REQUEST', '寻呼成功率', * FROM labelled WHERE table_name = 'service_request_events'
    AND l_service_req_trigger IS NOT NULL AND l_service_req_trigger <> 'UE'
)
"""

#: Hourly KPI rows for every hour.
EVERY_HOUR_KPIS_SQL = EVENTS_SQL + """
SELECT key_date AS date_id, key_hour AS hour_id, eventName, application, mme_info, 'tac' AS parameter,
       tac AS parameterValue, CAST(count(*) AS BIGINT) AS totalSample, CAST(count_if(ok) AS BIGINT) AS succSample
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL
GROUP BY key_date, key_hour, eventName, application, mme_info, tac
HAVING count_if(ok) > 0
"""

#: Hourly KPI rows with the success ratio.
EVERY_HOUR_SUCCESS_RATE_SQL = EVENTS_SQL + """
SELECT key_date AS date_id, key_hour AS hour_id, eventName, application, mme_info, 'tac' AS parameter,
       tac AS parameterValue, CAST(count(*) AS BIGINT) AS totalSample, CAST(count_if(ok) AS BIGINT) AS succSample,
       count_if(ok) / count(*) AS succRate
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL
GROUP BY key_date, key_hour, eventName, application, mme_info, tac
HAVING count_if(ok) > 0
"""


def _last_hour_sql(applications: tuple[str, ...]) -> str:
    names = ", ".join(f"'{a}'" for a in applications)
    return EVENTS_SQL + f"""
SELECT '2024-03-05' AS date_id, '10' AS hour_id, eventName, application, mme_info, 'tac' AS parameter,
       tac AS parameterValue, CAST(count(*) AS BIGINT) AS totalSample, CAST(count_if(ok) AS BIGINT) AS succSample
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL AND application IN ({names})
  AND event_ms >= 1709604000000 AND event_ms < 1709607600000
GROUP BY eventName, application, mme_info, tac
HAVING count_if(ok) > 0
"""


#: KPI rows of the last full hour before the default instant.
LAST_HOUR_KPIS_SQL = _last_hour_sql(tuple(k.application for k in kpi.KPIS))
LAST_HOUR_ATTACH_SQL = _last_hour_sql(("ATTACH成功率",))
LAST_HOUR_SERVICE_SQL = _last_hour_sql(("Service建立成功率",))
LAST_HOUR_BEARER_SQL = _last_hour_sql(("专载建立成功率",))
LAST_HOUR_TAU_SQL = _last_hour_sql(("TAU成功率",))
LAST_HOUR_PAGING_SQL = _last_hour_sql(("寻呼成功率",))

#: Hourly KPI rows over the rows written before their hour closed (one
#: hour after it ended).
ON_TIME_HOURLY_KPIS_SQL = EVENTS_SQL + """
SELECT key_date AS date_id, key_hour AS hour_id, eventName, application, mme_info, 'tac' AS parameter,
       tac AS parameterValue, CAST(count(*) AS BIGINT) AS totalSample, CAST(count_if(ok) AS BIGINT) AS succSample
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL
  AND epoch_us(cell_ts) < ((hour_idx + 1) * 3600000 - 28800000 + 3600000) * 1000
GROUP BY key_date, key_hour, eventName, application, mme_info, tac
HAVING count_if(ok) > 0
"""

#: KPI rows per local day.
DAILY_KPIS_SQL = EVENTS_SQL + """
SELECT key_date AS date_id, eventName, application, mme_info, 'tac' AS parameter,
       tac AS parameterValue, CAST(count(*) AS BIGINT) AS totalSample, CAST(count_if(ok) AS BIGINT) AS succSample
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL
GROUP BY key_date, eventName, application, mme_info, tac
HAVING count_if(ok) > 0
"""

#: KPI rows of the rows stored as 2024-03-05, hour 10.
STORED_LABEL_KPIS_SQL = EVENTS_SQL.replace("FROM t WHERE hour_idx IS NOT NULL", "FROM t") + """
SELECT date_id, hour_id, eventName, application, mme_info, 'tac' AS parameter,
       tac AS parameterValue, CAST(count(*) AS BIGINT) AS totalSample, CAST(count_if(ok) AS BIGINT) AS succSample
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL AND date_id = '2024-03-05' AND hour_id = '10'
GROUP BY date_id, hour_id, eventName, application, mme_info, tac
HAVING count_if(ok) > 0
"""

#: Hourly groups without any success.
ZERO_SUCCESS_GROUPS_SQL = EVENTS_SQL + """
SELECT key_date AS date_id, key_hour AS hour_id, eventName, application, mme_info,
       tac AS parameterValue, CAST(count(*) AS BIGINT) AS totalSample
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL
GROUP BY key_date, key_hour, eventName, application, mme_info, tac
HAVING count_if(ok) = 0
"""

#: On-time against final counts, where they differ.
LATE_RESTATEMENT_SQL = EVENTS_SQL + """
SELECT key_date AS date_id, key_hour AS hour_id, eventName, application, mme_info, tac AS parameterValue,
       CAST(count_if(on_time) AS BIGINT) AS on_time_total, CAST(count_if(on_time AND ok) AS BIGINT) AS on_time_succ,
       CAST(count(*) AS BIGINT) AS final_total, CAST(count_if(ok) AS BIGINT) AS final_succ
FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL
GROUP BY key_date, key_hour, eventName, application, mme_info, tac
HAVING count(*) <> count_if(on_time)
"""

#: Ten areas with most failures per hour and KPI.
TOP_FAILURE_AREAS_SQL = EVENTS_SQL + """
SELECT date_id, hour_id, eventName, application, CAST(rnk AS INTEGER) AS rank, parameterValue, failures
FROM (
  SELECT key_date AS date_id, key_hour AS hour_id, eventName, application, tac AS parameterValue,
         CAST(count_if(NOT ok) AS BIGINT) AS failures,
         row_number() OVER (PARTITION BY key_date, key_hour, eventName, application
                            ORDER BY count_if(NOT ok) DESC, tac ASC) AS rnk
  FROM k WHERE tai IS NOT NULL
  GROUP BY key_date, key_hour, eventName, application, tac
  HAVING count_if(NOT ok) > 0
) WHERE rnk <= 10
"""

#: Runs of three or more failed attempts between successes.
OUTAGE_PERIODS_SQL = EVENTS_SQL + """
, instants AS (
  SELECT eventName, application, mme_info, tac, event_ms, bool_or(ok) AS restored, count(*) AS n
  FROM k WHERE mme_info IS NOT NULL AND tai IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, max(CASE WHEN restored THEN event_ms END) OVER (w ROWS UNBOUNDED PRECEDING) AS since,
         min(CASE WHEN restored THEN event_ms END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS until
  FROM instants WINDOW w AS (PARTITION BY eventName, application, mme_info, tac ORDER BY event_ms)
)
SELECT eventName, application, mme_info, tac AS parameterValue, make_timestamp(min(event_ms) * 1000) AS first_failure,
       make_timestamp(max(event_ms) * 1000) AS last_failure, make_timestamp(until * 1000) AS restored_at,
       CAST(sum(n) AS BIGINT) AS failures
FROM marked WHERE NOT restored GROUP BY eventName, application, mme_info, tac, since, until HAVING sum(n) >= 3
"""

#: Missing keys per table and hour.
NULL_KEY_AUDIT_SQL = EVENTS_SQL + """
SELECT table_name, key_date AS date_id, key_hour AS hour_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(mme_info IS NULL) AS BIGINT) AS null_mme, CAST(count_if(tai IS NULL) AS BIGINT) AS null_tai,
       CAST(count_if(result IS NULL) AS BIGINT) AS null_result
FROM labelled GROUP BY table_name, key_date, key_hour
"""

#: Late rows per table and hour.
LATE_EVENT_AUDIT_SQL = EVENTS_SQL + """
SELECT table_name, key_date AS date_id, key_hour AS hour_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(NOT on_time) AS BIGINT) AS late_rows,
       CAST(count_if(epoch_us(cell_ts) >= ((hour_idx + 1) * 3600000 - 28800000 + 3600000) * 1000) AS BIGINT) AS very_late_rows
FROM labelled GROUP BY table_name, key_date, key_hour
"""

#: Rows whose stored labels differ from the key time.
LABEL_MISMATCH_SQL = EVENTS_SQL + """
SELECT table_name, row_key, date_id, hour_id, key_date AS key_date_id, key_hour AS key_hour_id
FROM labelled
WHERE date_id IS NULL OR hour_id IS NULL OR date_id <> key_date OR hour_id <> key_hour
"""

#: Attempts per node, hour and table.
NODE_HOURLY_LOAD_SQL = EVENTS_SQL + """
SELECT table_name, key_date AS date_id, key_hour AS hour_id, mme_info,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(ok) AS BIGINT) AS successes
FROM labelled GROUP BY table_name, key_date, key_hour, mme_info
"""

#: Rows per table.
TABLE_COUNTS_SQL = """
SELECT 'attach_events' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM attach_events
UNION ALL SELECT 'service_request_events', CAST(count(*) AS BIGINT) FROM service_request_events
UNION ALL SELECT 'bearer_events', CAST(count(*) AS BIGINT) FROM bearer_events
UNION ALL SELECT 'tau_events', CAST(count(*) AS BIGINT) FROM tau_events
"""

#: Rows per table and result text.
RESULT_PROFILE_SQL = EVENTS_SQL + """
SELECT table_name, result, CAST(count(*) AS BIGINT) AS rows FROM ev GROUP BY table_name, result
"""

#: Attach rows of the default key range in any salt bucket.
ATTACH_KEY_RANGE_SQL = """
SELECT row_key, date_id, hour_id, tai, mme_info, result, cell_ts
FROM attach_events a
WHERE EXISTS (
  SELECT 1 FROM range(1, 25) b(n)
  WHERE a.row_key >= 'hbase' || lpad(CAST(n AS VARCHAR), 2, '0') || '-1709604000000'
    AND a.row_key < 'hbase' || lpad(CAST(n AS VARCHAR), 2, '0') || '-1709607600000')
"""

