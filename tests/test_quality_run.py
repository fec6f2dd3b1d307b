"""The quality run reports every declared check once, with the failures its own report finds."""

from __future__ import annotations

from subscriber_analytics.plans import layers, quality, table_tests
from subscriber_analytics.sources.bronze import read_source

GROUPS = {"not_null", "unique", "relationships", "validation", "value_set", "pattern", "temporal_order", "freshness",
          "audit", "check", "table", "row_values", "invoice_bounds"}
CHECKS = {"usage_duplicate_keys", "assignment_ranges", "invoice_month_sequence", "paid_invoice_reconciliation",
          "usage_missing_days", "usage_moving_outliers", "region_impact_outliers", "usage_trend",
          "usage_daily_anomalies", "usage_type_distribution"}


def test_quality_run_reports_every_check(spark, small_dir):
    rows = layers.quality_test_run(spark, small_dir).collect()
    found = {r.test_name: r for r in rows}
    assert len(found) == len(rows)
    assert GROUPS <= {name.split(".")[0] for name in found}
    assert {f"check.{name}" for name in CHECKS} <= set(found)
    for r in rows:
        expected = "PASS" if r.failures == 0 else "ERROR" if r.severity == "error" else "WARN"
        assert (r.status, r.warn, r.error) == (expected, expected == "WARN", expected == "ERROR")

    missing = quality.usage_missing_days(read_source(spark, small_dir, "nwk_usage")).count()
    assert found["check.usage_missing_days"].failures == missing
    for r in table_tests.run_generic_table_tests(spark, small_dir).collect():
        assert found[f"table.{r.test}"].failures == r.failures
