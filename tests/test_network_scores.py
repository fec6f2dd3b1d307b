"""Churn-risk score and service reliability on hand-worked rows (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from subscriber_analytics.plans import network_marts

AS_OF = dt.date(2024, 7, 1)
DAY, TIME = dt.date, dt.datetime

ASSIGNMENTS = "assignment_id long, customer_id long, customer_key string, service_key string, start_date date, end_date date, status string, start_date_key int"
OUTAGES = "outage_id long, assignment_id long, outage_type string, start_time timestamp_ntz, end_time timestamp_ntz"
USAGE = "assignment_id long, usage_date date, usage_date_key int, usage_type string, data_consumed decimal(18,2), usage_peak decimal(18,2), usage_cost decimal(18,2)"
TICKETS = "ticket_id long, customer_id long, customer_key string, subject string, priority string, created_date timestamp_ntz, created_date_key int, time_to_resolution_seconds long"
CUSTOMERS = "customer_id long, customer_key string, status string, customer_segment string, customer_tier string, city string, state string, country string"
SERVICES = "service_key string, service_type string, service_name string, monthly_cost decimal(18,2)"


def star_of(spark, **rows) -> dict:
    schemas = {"factserviceassignment": ASSIGNMENTS, "factnetworkoutage": OUTAGES, "factnetworkusage": USAGE,
               "factsupportticket": TICKETS, "dimcustomer": CUSTOMERS, "dimservice": SERVICES}
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in schemas.items()}


def usage(assignment, day, consumed, peak=1, cost=1):
    return (assignment, day, 1, "Total", Decimal(consumed), Decimal(peak), Decimal(cost))


def test_service_reliability(spark):
    star = star_of(
        spark,
        dimcustomer=[(1, "k1", "Active", "SMB", "Gold", "Bonn", "NW", "DE")],
        dimservice=[("s", "Internet", "Fiber", None)],
        factserviceassignment=[(1, 1, "k1", "s", DAY(2023, 7, 1), None, "Active", 1),
                               (2, 1, "k1", "s", DAY(2024, 6, 10), None, "Active", 1),
                               (3, 1, "k1", "s", DAY(2022, 6, 30), None, "Active", 1),
                               (4, 1, "k1", "s", DAY(2024, 1, 1), DAY(2024, 2, 10), "Terminated", 1)],
        # A Saturday morning and a Monday evening.
        factnetworkoutage=[(1, 1, "Unplanned", TIME(2024, 6, 1, 10), TIME(2024, 6, 1, 22)),
                           (2, 1, "Planned", TIME(2023, 8, 7, 20), TIME(2023, 8, 7, 21))],
        factnetworkusage=[usage(1, DAY(2024, 6, 20), 10), usage(1, DAY(2024, 6, 20), 30), usage(1, DAY(2024, 5, 1), 20)],
        factsupportticket=[(1, 1, "k1", "x", "High", TIME(2024, 6, 21), 1, 7200), (2, 1, "k1", "x", "Low", TIME(2024, 1, 1), 1, None)])
    found = {r.assignment_id: r for r in network_marts.service_reliability(star, AS_OF).collect()}
    # Too short a tenure, and a start before the last 24 months.
    assert set(found) == {1, 4}
    r = found[1]
    assert (r.tenure_days, r.total_outages, r.unplanned_outages, r.planned_outages) == (366, 2, 1, 1)
    assert (r.weekend_outages, r.business_hours_outages, r.days_since_last_outage) == (1, 1, 30)
    assert (r.avg_outage_minutes, r.longest_outage_minutes, r.recent_outages_90d) == (390.0, 720, 1)
    assert (r.usage_days, r.usage_days_30d, r.days_since_last_usage) == (2, 1, 11)
    assert (float(r.avg_data_consumed), float(r.avg_data_consumed_30d)) == (20.0, 20.0)
    assert r.usage_volatility == pytest.approx(200 ** 0.5)
    assert (r.total_tickets, r.tickets_90d, r.days_since_last_ticket) == (2, 1, 10)
    # 12 of 2160 hours down; no critical ticket; 2 of 366 days used.
    assert float(r.availability_pct) == pytest.approx(100 - 100 * 12 / 2160)
    assert (float(r.mtbf_days), float(r.mttr_hours), float(r.support_score)) == (366.0, 13.0, 90.0)
    score = 0.6 * (100 - 100 * 12 / 2160) + 0.25 * 90 + 0.15 * (200 / 366 * 1.25)
    assert float(r.reliability_score) == pytest.approx(score)
    assert (r.meets_availability_sla, r.meets_mttr_sla, r.reliability_risk) == (False, False, "Low")
    quiet = found[4]
    assert (quiet.total_outages, quiet.days_since_last_outage, float(quiet.availability_pct)) == (0, None, 100.0)
