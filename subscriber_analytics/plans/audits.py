"""Audits of the KPI outputs: recomputed ratios, value ranges, adoption
against acquisition cost, and churn-risk and alert invariants.

Each audit returns failure counts, one row per check, so a report over
any number of KPI rows is one aggregate per check.  Two checks cannot pass
by construction and are reported, never asserted: a weighted composite can
be smaller than one of its components, and with no score history the top
alert severity (and its priority floor of 70) is out of reach.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_date
from subscriber_analytics.operators.reshape import with_scalars
from subscriber_analytics.plans import kpis, risk
from subscriber_analytics.plans.star import PublishedStar
from subscriber_analytics.session import AS_OF
from subscriber_analytics.sources.bronze import read_source

TOLERANCE = 0.01


def _count(df: DataFrame, audit: str, check: str, bad) -> DataFrame:
    return _counts(df, audit, {check: bad})


def _counts(df: DataFrame, audit: str, checks: dict) -> DataFrame:
    """Failure counts of several checks over one table in a single aggregate,
    returned as one row per check."""
    names = list(checks)
    agg = df.agg(*[F.count(F.when(F.coalesce(checks[n], F.lit(False)), 1)).alias(f"c{i}")
                   for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").cast("long").alias("failures"))
                      for i, n in enumerate(names)])
    return agg.select(F.explode(pairs).alias("p")).select(
        F.lit(audit).alias("audit"), "p.check_name", "p.failures")


def audit_kpi_formulas(arpu: DataFrame, retention: DataFrame, cac: DataFrame, adoption: DataFrame,
                       ltv: DataFrame) -> DataFrame:
    """Recompute each ratio from its parts; flag differences over 0.01."""
    parts = [
        _count(arpu, "kpi_formulas", "arpu_ratio",
               (F.col("total_customers") > 0)
               & (F.abs(F.col("total_revenue") / F.col("total_customers") - F.col("arpu")) > TOLERANCE)),
        _count(retention, "kpi_formulas", "retention_ratio",
               (F.col("customers_start") > 0)
               & (F.abs(F.col("customers_retained") / F.col("customers_start") - F.col("retention_rate")) > TOLERANCE)),
        _count(cac, "kpi_formulas", "acquisition_cost_ratio",
               (F.col("acquired_customers") > 0)
               & (F.abs(F.col("total_budget") / F.col("acquired_customers")
                        - F.col("customer_acquisition_cost")) > TOLERANCE)),
        _count(adoption, "kpi_formulas", "adoption_ratio",
               (F.col("total_customers") > 0)
               & (F.abs(F.col("customers_using_service") / F.col("total_customers")
                        - F.col("adoption_rate")) > TOLERANCE)),
        _count(ltv, "kpi_formulas", "lifetime_value_sign",
               (F.col("lifetime_value") < 0)
               | ((F.col("total_revenue") == 0) & (F.col("lifetime_value") != 0))
               | ((F.col("total_revenue") > 0) & (F.col("lifetime_value") <= 0))),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def audit_kpi_ranges(retention: DataFrame, adoption: DataFrame, cac: DataFrame, ltv: DataFrame) -> DataFrame:
    """Rates outside [0, 1]; negative acquisition cost or lifetime value."""
    parts = [
        _count(retention, "kpi_ranges", "retention_rate_0_1", ~F.col("retention_rate").between(0, 1)),
        _count(adoption, "kpi_ranges", "adoption_rate_0_1", ~F.col("adoption_rate").between(0, 1)),
        _count(cac, "kpi_ranges", "acquisition_cost_negative", F.col("customer_acquisition_cost") < 0),
        _count(ltv, "kpi_ranges", "lifetime_value_negative", F.col("lifetime_value") < 0),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def audit_kpi_consistency(adoption: DataFrame, cac: DataFrame) -> DataFrame:
    """(service, cost row) pairs where adoption is under 20% while the
    acquisition cost exceeds 1.5x the mean cost.

    The pair count is the number of low-adoption services times the number
    of high-cost rows, so no pairs are formed.
    """
    costs = cac.select(F.col("customer_acquisition_cost").alias("c"))
    mean = costs.agg(F.avg("c").alias("_mean"))
    high = with_scalars(costs, mean).agg(F.count(F.when(F.col("c") > 1.5 * F.col("_mean"), 1)).alias("_high"))
    low = adoption.agg(F.count(F.when(F.col("adoption_rate") < 0.2, 1)).alias("_low"))
    return with_scalars(low, high).select(
        F.lit("kpi_consistency").alias("audit"), F.lit("low_adoption_high_cost").alias("check_name"),
        (F.col("_low") * F.col("_high")).cast("long").alias("failures"))


def audit_risk_scores(scores: DataFrame, as_of=AS_OF) -> DataFrame:
    """Six invariants of the churn-risk score."""
    a = lit_date(as_of)
    s = F.col("churn_risk_score")
    level = risk.risk_level(s)
    comps = ["network_incident_score", "support_ticket_score", "usage_decline_score", "service_quality_score"]
    return _counts(scores, "risk_scores", {
        "score_range": ~s.between(0, 100),
        "level_matches_score": F.col("risk_level") != level,
        "component_above_composite": F.greatest(*[F.col(c) for c in comps]) > s,
        "unplanned_above_total": F.col("unplanned_outages") > F.col("outage_count"),
        "scored_month": F.col("analysis_month") != F.add_months(F.trunc(a, "month"), -1),
        "decline_without_drop": (F.col("usage_decline_score") > 0)
        & (F.col("prev_month_usage").isNull() | (F.col("monthly_usage") >= F.col("prev_month_usage"))),
    })


def audit_alerts(alerts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Eight invariants of the retention alerts."""
    a = lit_date(as_of)
    level, change = F.col("risk_level"), F.col("score_change")
    rev = F.col("monthly_revenue")
    expected = (F.when((level == "Critical") & (change > 10), "Immediate Action Required")
                .when((level == "Critical") | ((level == "High") & (change > 15)), "High Priority")
                .when(level == "High", "Medium Priority")
                .when((level == "Medium") & (rev > 500), "Low Priority").otherwise("Monitor"))
    return _counts(alerts, "alerts", {
        "low_risk_included": level == "Low",
        "severity_matches_rules": F.col("alert_severity") != expected,
        "critical_priority_floor": (F.col("alert_severity") == "Immediate Action Required")
        & (F.col("contact_priority") < 70),
        "missing_action": F.col("primary_action").isNull() | F.col("secondary_action").isNull(),
        "revenue_at_risk_range": F.col("revenue_at_risk") <= 0,
        "contact_within_a_week": F.col("recommended_contact_date") > F.date_add(a, 7),
        "contact_in_past": F.col("recommended_contact_date") < a,
        "high_value_priority": F.col("customer_tier").isin("Gold", "Platinum") & (F.col("contact_priority") < 20),
    })


def kpi_audits(kpi_tables: dict, as_of=AS_OF) -> DataFrame:
    t = kpi_tables
    return reduce(lambda x, y: x.unionByName(y), [
        audit_kpi_formulas(t["arpu"], t["retention"], t["acquisition_cost"], t["adoption"], t["lifetime_value"]),
        audit_kpi_ranges(t["retention"], t["adoption"], t["acquisition_cost"], t["lifetime_value"]),
        audit_kpi_consistency(t["adoption"], t["acquisition_cost"]),
        audit_risk_scores(t["churn_risk"], as_of),
        audit_alerts(t["alerts"], as_of),
    ])


def kpi_tables(spark: SparkSession, base_dir: str, as_of=AS_OF) -> dict:
    """The KPI outputs as lazy DataFrames over the raw sources."""
    def src(n):
        return read_source(spark, base_dir, n)

    star = PublishedStar(spark, base_dir, as_of)
    history = risk.network_churn_risk_score(star, as_of, history=True,
                                            peak_reads=risk.validated_reads(spark, base_dir))
    return {
        "arpu": kpis.arpu(src("bil_invoices")),
        "retention": kpis.retention_rate(src("prv_service_assignments")),
        "lifetime_value": kpis.lifetime_value(src("crm_customers"), src("bil_invoices"), as_of),
        "acquisition_cost": kpis.acquisition_cost(src("mkt_campaigns"), src("mkt_campaign_targets")),
        "adoption": kpis.service_adoption(src("prv_services"), src("crm_customers"), src("prv_service_assignments")),
        "churn_risk": history.filter(F.col("analysis_month") == F.add_months(F.trunc(lit_date(as_of), "month"), -1)),
        "alerts": risk.early_warning_alerts(history, star, as_of),
    }


def run_kpi_audits(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_audits(kpi_tables(spark, base_dir))
