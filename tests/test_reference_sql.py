"""Each query against its independent DuckDB formulation, on tables with nulls, copies and repeated keys."""

import pytest

from clickweave.plans import enrich, login, marketing, orders, people, risk, traffic
from clickweave.sources import access_log, ingest
from clickweave.streaming import conversions, jobs
from clickweave.testing import diff_rows, duckdb_frame

CASES = [
    (access_log.text_scan, access_log.TEXT_SCAN_SQL),
    (access_log.ingest_access_log, access_log.INGEST_ACCESS_LOG_SQL),
    (access_log.access_log_quarantine, access_log.ACCESS_LOG_QUARANTINE_SQL),
    (traffic.filter_page_requests, access_log.FILTER_PAGE_REQUESTS_SQL),
    (ingest.ingest_user_behavior, ingest.INGEST_USER_BEHAVIOR_SQL),
    (ingest.ingest_login_events, ingest.INGEST_LOGIN_EVENTS_SQL),
    (ingest.ingest_ad_clicks, ingest.INGEST_AD_CLICKS_SQL),
    (ingest.ingest_order_events, ingest.INGEST_ORDER_EVENTS_SQL),
    (ingest.ingest_receipts, ingest.INGEST_RECEIPTS_SQL),
    (ingest.ingest_marketing_events, ingest.INGEST_MARKETING_EVENTS_SQL),
    (ingest.ingest_person_events, ingest.INGEST_PERSON_EVENTS_SQL),
    (traffic.filter_page_views, traffic.FILTER_PAGE_VIEWS_SQL),
    (marketing.filter_promotion_events, marketing.FILTER_PROMOTION_EVENTS_SQL),
    (orders.filter_payments, orders.FILTER_PAYMENTS_SQL),
    (traffic.pv_hourly, traffic.PV_HOURLY_SQL),
    (traffic.pv_salted_partials, traffic.PV_SALTED_PARTIALS_SQL),
    (traffic.uv_hourly, traffic.UV_HOURLY_SQL),
    (traffic.uv_bitmap, traffic.UV_BITMAP_SQL),
    (traffic.uv_running, traffic.UV_RUNNING_SQL),
    (traffic.traffic_hourly_summary, traffic.TRAFFIC_HOURLY_SUMMARY_SQL),
    (traffic.page_counts_sliding, traffic.PAGE_COUNTS_SLIDING_SQL),
    (traffic.hot_pages_topn, traffic.HOT_PAGES_TOPN_SQL),
    (traffic.hot_pages_report, traffic.HOT_PAGES_REPORT_SQL),
    (traffic.item_counts_sliding, traffic.ITEM_COUNTS_SLIDING_SQL),
    (traffic.hot_items_topn, traffic.HOT_ITEMS_TOPN_SQL),
    (traffic.hot_items_report, traffic.HOT_ITEMS_REPORT_SQL),
    (traffic.allowed_lateness_counts, traffic.ALLOWED_LATENESS_COUNTS_SQL),
    (traffic.late_events, traffic.LATE_EVENTS_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_total_sliding, marketing.MARKETING_TOTAL_SLIDING_SQL),
    (marketing.ad_click_cap, marketing.AD_CLICK_CAP_SQL),
    (marketing.ad_blacklist, marketing.AD_BLACKLIST_SQL),
    (marketing.ad_clicks_by_province, marketing.AD_CLICKS_BY_PROVINCE_SQL),
    (marketing.marketing_funnel_job, marketing.MARKETING_FUNNEL_SQL),
    (risk.account_risk_job, risk.ACCOUNT_RISK_SQL),
    (jobs.shop_visit_job, jobs.SHOP_VISIT_SQL),
    (conversions.ad_conversion_job, conversions.AD_CONVERSION_SQL),
    (jobs.visitor_retention_job, jobs.VISITOR_RETENTION_SQL),
    (login.login_fail_pairs, login.LOGIN_FAIL_PAIRS_SQL),
    (login.login_fail_runs, login.LOGIN_FAIL_RUNS_SQL),
    (orders.order_paid, orders.ORDER_PAID_SQL),
    (orders.order_timeout, orders.ORDER_TIMEOUT_SQL),
    (orders.order_payment_audit, orders.ORDER_PAYMENT_AUDIT_SQL),
    (orders.tx_interval_join, orders.TX_INTERVAL_JOIN_SQL),
    (orders.tx_reconcile, orders.TX_RECONCILE_SQL),
    (orders.tx_unmatched_pays, orders.TX_UNMATCHED_PAYS_SQL),
    (orders.tx_unmatched_receipts, orders.TX_UNMATCHED_RECEIPTS_SQL),
    (people.ttl_running_count, people.TTL_RUNNING_COUNT_SQL),
    (people.jdbc_upsert, people.JDBC_UPSERT_SQL),
    (enrich.broadcast_enrich, enrich.BROADCAST_ENRICH_SQL),
    (enrich.jdbc_user_snapshot, enrich.JDBC_USER_SNAPSHOT_SQL),
    (enrich.jdbc_score_snapshot, enrich.JDBC_SCORE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["odd"])
def test_matches_reference_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    actual = query(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert diff_rows(actual, expected) == ""
