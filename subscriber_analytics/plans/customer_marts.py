"""Customer-analytics marts: customer-360, segment analysis, value /
behaviour / lifecycle labels and their performance.

All read the conformed star (:mod:`star`).  ``as_of`` stands in for the
current date, so reruns give the same answer.

Scale notes: every summary is one ``groupBy(customer_key)`` over a fact,
and the usage summary first reduces meter reads to one row per
(assignment, day) before meeting the assignment fact, so the hot metered
link collapses map-side and the join carries no skew.  The per-customer
summaries are then joined to the customer dimension on the same key, which
AQE plans as shuffle joins co-partitioned on ``customer_key``.  Segment
medians use a bounded-memory quantile sketch (relative rank error 1e-5)
instead of collecting whole segments into one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.functions.exprs import lit_date
from subscriber_analytics.functions.keys import id_key
from subscriber_analytics.plans.star import PublishedStar, rows_since
from subscriber_analytics.session import AS_OF

# Accuracy of the segment-median sketch: rank error at most 1/accuracy.
MEDIAN_ACCURACY = 100_000


def _months_back(as_of, n: int):
    return F.add_months(lit_date(as_of), -n)


def customer_revenue(fact_invoice: DataFrame, as_of=AS_OF) -> DataFrame:
    d = F.col("invoice_date")
    amt = F.col("total_amount")
    return (fact_invoice.filter(F.col("date_key").isNotNull())
            .groupBy("customer_key").agg(
                F.count("invoice_id").alias("total_invoices"),
                F.sum(amt).alias("total_revenue"),
                F.avg(amt).alias("avg_invoice_amount"),
                F.min(d).alias("first_invoice_date"),
                F.max(d).alias("last_invoice_date"),
                F.sum(F.when(d >= _months_back(as_of, 12), amt).otherwise(0)).alias("revenue_last_12_months"),
                F.sum(F.when(d >= _months_back(as_of, 3), amt).otherwise(0)).alias("revenue_last_3_months")))


def customer_services(assignments: DataFrame, services: DataFrame) -> DataFrame:
    """Service counts, cost and sorted type list per customer."""
    svc = services.select("service_key", "monthly_cost", "service_type")
    j = assignments.filter(F.col("start_date_key").isNotNull()).join(svc, "service_key")
    return j.groupBy("customer_key").agg(
        F.count_distinct("service_key").alias("total_services"),
        F.count_distinct(F.when(F.col("status") == "Active", F.col("service_key"))).alias("active_services"),
        F.sum("monthly_cost").alias("total_monthly_cost"),
        F.array_join(F.array_sort(F.collect_set("service_type")), ", ").alias("service_types"),
        F.min("start_date").alias("first_service_date"),
        F.max(F.when(F.col("end_date_key").isNull(), F.col("start_date"))).alias("latest_service_start"))


def customer_support(tickets: DataFrame, as_of=AS_OF) -> DataFrame:
    created = F.to_date("created_date")
    return (tickets.filter(F.col("created_date_key").isNotNull())
            .groupBy("customer_key").agg(
                F.count("ticket_id").alias("total_tickets"),
                F.count(F.when(F.col("priority") == "High", F.col("ticket_id"))).alias("high_priority_tickets"),
                F.count(F.when(F.col("status") == "Resolved", F.col("ticket_id"))).alias("resolved_tickets"),
                F.count(F.when(created >= _months_back(as_of, 6), F.col("ticket_id"))).alias("tickets_last_6_months"),
                F.avg(F.when(F.col("resolution_date_key").isNotNull(),
                             F.datediff(F.to_date("resolution_date"), created))).alias("avg_resolution_days")))


def customer_campaigns(targets: DataFrame) -> DataFrame:
    responded = F.count_distinct(F.when(F.col("response_flag"), F.col("campaign_id")))
    targeted = F.count_distinct("campaign_id")
    return (targets.filter(F.col("assigned_date_key").isNotNull())
            .groupBy("customer_key").agg(
                targeted.alias("total_campaigns_targeted"),
                responded.alias("campaigns_responded"),
                F.when(targeted > 0, responded * 100.0 / targeted).otherwise(0.0).alias("campaign_response_rate"),
                F.max("assigned_date").alias("last_campaign_date")))


def daily_usage_per_assignment(usage: DataFrame, since=None) -> DataFrame:
    """Meter reads reduced to one row per assignment and day.

    Partial aggregation runs before the shuffle, so an assignment holding a
    third of all reads sends only one row per day and partition.
    """
    u = usage.filter(F.col("usage_date_key").isNotNull())
    if since is not None:
        u = rows_since(u, "usage_date", since)
    return u.groupBy("assignment_id", "usage_date").agg(
        F.sum("data_consumed").alias("data_consumed"), F.count(F.lit(1)).alias("reads"),
        F.sum("usage_cost").alias("usage_cost"), F.max("usage_peak").alias("usage_peak"))


def customer_usage(usage: DataFrame, assignments: DataFrame, as_of=AS_OF) -> DataFrame:
    """Usage of the last 12 months per customer.

    The days of all assignments are spread once, by the short customer id; the
    hashed key is worked out for the finished rows.
    """
    daily = daily_usage_per_assignment(usage, _months_back(as_of, 12)).drop("usage_peak")
    owners = assignments.select("assignment_id", "customer_id")
    days = (daily.join(owners, "assignment_id").drop("assignment_id").repartition("customer_id")
            .groupBy("customer_id", "usage_date").agg(
                *[F.sum(c).alias(c) for c in ("data_consumed", "reads", "usage_cost")]))
    return days.groupBy("customer_id").agg(
        F.sum("data_consumed").alias("total_data_consumed"),
        (F.sum("data_consumed") / F.sum("reads")).alias("avg_monthly_data_consumed"),
        F.sum("usage_cost").alias("total_usage_cost"),
        F.count("usage_date").alias("usage_days_recorded")).select(
            id_key("customer_id").alias("customer_key"), "total_data_consumed", "avg_monthly_data_consumed",
            "total_usage_cost", "usage_days_recorded")


def customer_360(star: dict, as_of=AS_OF) -> DataFrame:
    """One row per current customer with every summary and the churn flags.

    Churned: status Churned, last invoice over 3 months before ``as_of``, or
    no active service among held services.  At risk: Active and either no
    3-month revenue while holding services, 3+ tickets in 6 months, or
    12-month revenue under a tenth of all-time revenue.  Flags read the
    summaries before missing values become 0.
    """
    a = lit_date(as_of)
    base = star["dimcustomer"].filter(F.col("is_current") == 1).select(
        "customer_key", "customer_id", "first_name", "last_name", "email", "phone",
        "customer_segment", "customer_tier", "status", "start_date", "city", "state", "country")
    rev = customer_revenue(star["fact_invoice"], as_of)
    svc = customer_services(star["factserviceassignment"], star["dimservice"])
    sup = customer_support(star["factsupportticket"], as_of)
    camp = customer_campaigns(star["fact_campaign_target"])
    use = customer_usage(star["factnetworkusage"], star["factserviceassignment"], as_of)
    j = (base.join(rev, "customer_key", "left").join(svc, "customer_key", "left")
         .join(sup, "customer_key", "left").join(camp, "customer_key", "left")
         .join(use, "customer_key", "left"))
    churned = (F.when(F.col("status") == "Churned", 1)
               .when(F.col("last_invoice_date") < F.add_months(a, -3), 1)
               .when(F.col("active_services") == 0, 1).otherwise(0))
    active = F.col("status") == "Active"
    at_risk = (F.when(active & (F.col("revenue_last_3_months") == 0) & (F.col("total_services") > 0), 1)
               .when(active & (F.col("tickets_last_6_months") >= 3), 1)
               .when(active & (F.col("revenue_last_12_months") < F.col("total_revenue") * 0.1), 1)
               .otherwise(0))
    tenure = F.datediff(a, F.col("start_date"))

    def z(c, default=0):
        return F.coalesce(F.col(c), F.lit(default))

    return j.select(
        "customer_key", "customer_id", "first_name", "last_name", "email", "phone",
        "customer_segment", "customer_tier", "status", "start_date", "city", "state", "country",
        z("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        z("revenue_last_12_months").cast("decimal(28,2)").alias("revenue_last_12_months"),
        z("revenue_last_3_months").cast("decimal(28,2)").alias("revenue_last_3_months"),
        z("avg_invoice_amount").cast("double").alias("avg_invoice_amount"),
        z("total_invoices").cast("long").alias("total_invoices"),
        "first_invoice_date", "last_invoice_date",
        z("total_services").cast("long").alias("total_services"),
        z("active_services").cast("long").alias("active_services"),
        z("total_monthly_cost").cast("decimal(28,2)").alias("total_monthly_cost"),
        "service_types", "first_service_date", "latest_service_start",
        z("total_tickets").cast("long").alias("total_tickets"),
        z("high_priority_tickets").cast("long").alias("high_priority_tickets"),
        z("resolved_tickets").cast("long").alias("resolved_tickets"),
        z("tickets_last_6_months").cast("long").alias("tickets_last_6_months"),
        z("avg_resolution_days").cast("double").alias("avg_resolution_days"),
        z("total_campaigns_targeted").cast("long").alias("total_campaigns_targeted"),
        z("campaigns_responded").cast("long").alias("campaigns_responded"),
        z("campaign_response_rate").cast("double").alias("campaign_response_rate"),
        "last_campaign_date",
        z("total_data_consumed").cast("decimal(28,2)").alias("total_data_consumed_12m"),
        z("avg_monthly_data_consumed").cast("double").alias("avg_monthly_data_consumed"),
        z("total_usage_cost").cast("decimal(28,2)").alias("total_usage_cost_12m"),
        z("usage_days_recorded").cast("long").alias("usage_days_recorded"),
        churned.alias("is_churned"), at_risk.alias("churn_risk_flag"),
        tenure.alias("customer_tenure_days"),
        F.when(tenure > 0, F.col("total_revenue").cast("double") / (tenure / 365.25))
         .otherwise(0.0).alias("annual_revenue_per_customer"),
        F.when(F.col("total_services") > 0, F.col("active_services") * 100.0 / F.col("total_services"))
         .otherwise(0.0).alias("service_utilization_rate"),
        F.when(F.col("total_tickets") > 0, F.col("resolved_tickets") * 100.0 / F.col("total_tickets"))
         .otherwise(100.0).alias("support_resolution_rate"),
        F.lit(as_of).cast("date").alias("as_of_date"))


def segment_priority(avg_rev_12m, churn_pct):
    r, c = avg_rev_12m, churn_pct
    return (F.when((r >= 2000) & (c <= 5), 10).when((r >= 1500) & (c <= 10), 9)
            .when((r >= 1000) & (c <= 15), 8).when(r >= 1000, 6)
            .when((r >= 500) & (c <= 10), 7).when(r >= 500, 5)
            .when(c <= 20, 4).otherwise(3))


def segment_analysis(c360: DataFrame) -> DataFrame:
    """Per segment and tier: counts, churn and risk shares, revenue, engagement, priority."""
    g = c360.groupBy("customer_segment", "customer_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum(F.when(F.col("status") == "Active", 1).otherwise(0)).alias("active_customers"),
        F.sum("is_churned").alias("churned_customers"),
        F.sum("churn_risk_flag").alias("at_risk_customers"),
        F.sum("total_revenue").alias("total_segment_revenue"),
        F.sum("revenue_last_12_months").alias("revenue_last_12_months"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_customer_revenue"),
        F.avg(F.col("revenue_last_12_months").cast("double")).alias("avg_customer_revenue_12m"),
        F.percentile_approx(F.col("total_revenue").cast("double"), 0.5, MEDIAN_ACCURACY).alias("median_customer_revenue"),
        F.sum("total_monthly_cost").alias("total_monthly_recurring_revenue"),
        F.avg("total_services").alias("avg_services_per_customer"),
        F.avg("active_services").alias("avg_active_services"),
        F.avg(F.col("total_monthly_cost").cast("double")).alias("avg_monthly_cost"),
        F.avg("customer_tenure_days").alias("avg_tenure_days"),
        F.avg("total_tickets").alias("avg_tickets_per_customer"),
        F.avg("tickets_last_6_months").alias("avg_recent_tickets"),
        F.avg(F.col("total_data_consumed_12m").cast("double")).alias("avg_data_consumption"),
        F.avg("campaign_response_rate").alias("avg_campaign_response_rate"),
        F.avg("service_utilization_rate").alias("avg_service_utilization"))
    n = F.col("customer_count")
    churn_pct = F.col("churned_customers") * 100.0 / n
    return g.filter(n > 0).select(
        "customer_segment", "customer_tier", "customer_count", "active_customers",
        "churned_customers", "at_risk_customers",
        churn_pct.alias("churn_rate"), (F.col("at_risk_customers") * 100.0 / n).alias("at_risk_rate"),
        "total_segment_revenue", "revenue_last_12_months", "avg_customer_revenue",
        "avg_customer_revenue_12m", "median_customer_revenue", "total_monthly_recurring_revenue",
        "avg_services_per_customer", "avg_active_services", "avg_monthly_cost", "avg_tenure_days",
        "avg_tickets_per_customer", "avg_recent_tickets", "avg_data_consumption",
        "avg_campaign_response_rate", "avg_service_utilization",
        (F.col("revenue_last_12_months").cast("double") / n).alias("revenue_per_customer"),
        F.when(F.col("total_segment_revenue") > 0,
               F.col("revenue_last_12_months").cast("double") * 100.0 / F.col("total_segment_revenue").cast("double"))
         .otherwise(0.0).alias("revenue_concentration_12m"),
        segment_priority(F.col("avg_customer_revenue_12m"), churn_pct).alias("segment_priority_score"))


def customer_segments(c360: DataFrame) -> DataFrame:
    """Value, behaviour and lifecycle labels per customer."""
    r = F.col("revenue_last_12_months")
    t = F.col("customer_tenure_days")
    value = (F.when((r >= 2000) & (F.col("total_services") >= 3), "High Value Multi-Service")
             .when(r >= 2000, "High Value Single-Service")
             .when(r >= 1000, "Medium Value").when(r >= 500, "Low Value")
             .when(r > 0, "Minimal Value").otherwise("No Recent Revenue"))
    behaviour = (F.when(F.col("is_churned") == 1, "Churned").when(F.col("churn_risk_flag") == 1, "At Risk")
                 .when((t >= 365) & (r > 0), "Loyal").when((t < 365) & (r > 0), "New")
                 .otherwise("Inactive"))
    lifecycle = (F.when(t <= 90, "Onboarding").when(t <= 365, "Growing")
                 .when((t <= 1095) & (r > 0), "Mature").when((t > 1095) & (r > 0), "Veteran")
                 .otherwise("Dormant"))
    return c360.select("customer_key", "customer_id", "customer_segment", "customer_tier",
                       "revenue_last_12_months", "total_services", "customer_tenure_days",
                       "is_churned", "churn_risk_flag", value.alias("value_segment"),
                       behaviour.alias("behavioral_segment"), lifecycle.alias("lifecycle_stage"))


def segment_performance(segments: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    churned = F.count(F.when(F.col("is_churned") == 1, 1))
    risky = F.count(F.when(F.col("churn_risk_flag") == 1, 1))
    return segments.groupBy("value_segment", "behavioral_segment", "lifecycle_stage").agg(
        n.alias("segment_size"), F.sum("revenue_last_12_months").alias("total_revenue"),
        F.avg(F.col("revenue_last_12_months").cast("double")).alias("avg_revenue"),
        churned.alias("churned_count"), risky.alias("at_risk_count"),
        (churned * 100.0 / n).alias("churn_rate"), (risky * 100.0 / n).alias("at_risk_rate"))


def run_customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_360(PublishedStar(spark, base_dir))


def run_segment_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_analysis(run_customer_360(spark, base_dir))


def run_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(run_customer_360(spark, base_dir))


def run_segment_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_performance(run_customer_segments(spark, base_dir))
