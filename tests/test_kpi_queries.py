"""KPI queries against their SQL statements, and hand-worked cases."""

from __future__ import annotations

import pytest

from cellscope.plans import kpi_queries as q
from tests.conftest import assert_same_rows

CASES = [
    (q.last_hour_kpis, q.LAST_HOUR_KPIS_SQL),
    (q.last_hour_attach, q.LAST_HOUR_ATTACH_SQL),
    (q.last_hour_service, q.LAST_HOUR_SERVICE_SQL),
    (q.last_hour_bearer, q.LAST_HOUR_BEARER_SQL),
    (q.last_hour_tau, q.LAST_HOUR_TAU_SQL),
    (q.last_hour_paging, q.LAST_HOUR_PAGING_SQL),
    (q.every_hour_kpis, q.EVERY_HOUR_KPIS_SQL),
    (q.every_hour_success_rate, q.EVERY_HOUR_SUCCESS_RATE_SQL),
    (q.daily_kpis, q.DAILY_KPIS_SQL),
    (q.stored_label_kpis, q.STORED_LABEL_KPIS_SQL),
    (q.zero_success_groups, q.ZERO_SUCCESS_GROUPS_SQL),
    (q.late_restatement, q.LATE_RESTATEMENT_SQL),
    (q.top_failure_areas, q.TOP_FAILURE_AREAS_SQL),
    (q.null_key_audit, q.NULL_KEY_AUDIT_SQL),
    (q.late_event_audit, q.LATE_EVENT_AUDIT_SQL),
    (q.label_mismatch, q.LABEL_MISMATCH_SQL),
    (q.node_hourly_load, q.NODE_HOURLY_LOAD_SQL),
    (q.table_counts, q.TABLE_COUNTS_SQL),
    (q.result_profile, q.RESULT_PROFILE_SQL),
    (q.attach_key_range, q.ATTACH_KEY_RANGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sf_mid, sql)
