"""Log, store, changelog, catalogue and customer jobs against their reference SQL
on the sf0.01 tables."""

import pytest

from conftest import assert_matches_sql
from streamtally.plans import audits, audits_sql, buyers, catalog, changelog, customers, links, logs, logs_sql, tables_sql

CASES = [
    (logs, logs_sql, "access_log_dedup"), (logs, logs_sql, "late_access_lines"), (logs, logs_sql, "traffic_profile"),
    (logs, logs_sql, "traffic_profile_hourly"), (logs, logs_sql, "request_metrics_5s"),
    (logs, logs_sql, "request_metrics_hourly"), (logs, logs_sql, "duration_histogram"),
    (logs, logs_sql, "error_rate_alert_windows"), (links, logs_sql, "store_error_rate_by_route"),
    (changelog, tables_sql, "current_totals_from_changelog"), (changelog, tables_sql, "changelog_replay_dedup"),
    (changelog, tables_sql, "changelog_regressions"), (customers, tables_sql, "customer_duplicate_ids"),
    (catalog, tables_sql, "product_price_by_category"), (catalog, tables_sql, "product_catalog_load"),
    (audits, audits_sql, "order_feed_quality"), (audits, audits_sql, "revenue_restatement"), (audits, audits_sql, "revenue_changelog_replay_check"),
    (buyers, audits_sql, "products_bought_together"),
]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, duck, base, module, sql_module, name):
    df = getattr(module, name)(spark, base)
    assert_matches_sql(df, duck, getattr(sql_module, name.upper() + "_SQL"), rel=1e-9)
