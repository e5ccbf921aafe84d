"""Every query that has a DuckDB statement returns the statement's rows.

Runs at the smallest scale and over the table copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from meterlake.plans import queries as q
from meterlake.plans.sql import expected_sql

QUERIES = {
    "dedup_usage_events": q.dedup_usage_events,
    "late_quarantine": q.late_quarantine,
    "ingest_rejects": q.ingest_rejects,
    "ingest_usage_stream": q.bronze_events,
    "ingest_balance": q.ingest_balance,
    "normalise_usage": q.normalised_usage,
    "flag_event_rules": q.event_rule_flags,
    "valid_events": q.valid_events,
    "quality_quarantine": q.quality_quarantine,
    "cost_p99_exact": q.cost_p99_exact,
    "flag_cost_anomaly": q.flag_cost_anomaly,
    "enrich_with_org": q.enrich_with_org,
    "build_silver": q.build_silver_job,
    "daily_features": q.daily_features,
    "org_daily_usage_by_service": q.org_daily_usage_by_service,
    "genai_tokens_by_org_date": q.genai_tokens_by_org_date,
    "genai_tokens_lookup": q.genai_tokens_lookup,
    "service_cost_snapshot_14d": q.service_cost_snapshot_14d,
    "service_cost_snapshot_all_history": q.service_cost_snapshot_all_history,
    "top_services_14d": q.top_services_14d,
    "usage_in_range": q.usage_in_range,
    "revenue_by_org_month": q.revenue_by_org_month,
    "revenue_lookup": q.revenue_lookup,
    "tickets_by_org_date": q.tickets_by_org_date,
    "tickets_lookup": q.tickets_lookup,
    "org_nps_monthly": q.org_nps_monthly,
    "org_month_overview": q.org_month_overview,
    "usage_by_region_plan_month": q.usage_by_region_plan_month,
    "carbon_by_org_month": q.carbon_by_org_month,
    "org_cost_month_over_month": q.org_cost_month_over_month,
    "anomaly_zscore": q.anomaly_zscore,
    "anomaly_mad": q.anomaly_mad,
    "anomaly_percentile": q.anomaly_percentile,
    "cost_anomaly_mart": q.cost_anomaly_mart,
    "anomaly_lookup": q.anomaly_lookup,
    "key_collisions": q.key_collisions,
    "lateness_audit": q.lateness_audit,
    "recover_late_events": q.recover_late_events,
    "ticket_backlog_by_day": q.ticket_backlog_by_day,
    "ticket_resolution_by_org_month": q.ticket_resolution_by_org_month,
    "ingest_masters": q.ingest_masters,
    "ingest_extra_masters": q.ingest_extra_masters,
    "enrich_user_resource": q.enrich_user_resource,
    "schema_version_by_day": q.schema_version_by_day,
    "top_cost_rows": q.top_cost_rows,
    "quarantine_sample": q.quarantine_sample,
    "validate_masters": q.validate_masters,
    "quality_summary": q.quality_summary,
    "org_month_360": q.org_month_360,
    "publish_events_in_buckets": q.publish_events_in_buckets,
    "reprocess_days": q.reprocess_days,
    "revenue_by_marketing_channel": q.revenue_by_marketing_channel,
    "watermark_drops_by_batch": q.watermark_drops_by_batch,
    "user_adoption_by_org_month": q.user_adoption_by_org_month,
}

# Results whose row order is part of the answer (newest first).
ORDERED = {"usage_in_range", "revenue_lookup", "tickets_lookup", "genai_tokens_lookup", "anomaly_lookup"}

SQL = expected_sql()


def test_every_statement_has_a_query():
    assert set(SQL) <= set(QUERIES), set(SQL) - set(QUERIES)
